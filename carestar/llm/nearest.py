"""Exact nearest neighbours by a block matrix join.

Queries and candidates are dealt into blocks, and each pair of blocks is one
task. There an int8 product of the two blocks gives every cosine with a bound
on its rounding error; only pairs that can still be among a query's best are
computed from the original vectors in double precision. Heaps merge what the
blocks found for each query.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
#: Pairs computed in double precision at once.
_PAIRS = 1 << 16


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors."""
    table = table.sort_by("vec_id").combine_chunks()
    flat = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table.column("vec_id").to_numpy(), flat.reshape(table.num_rows, -1).astype(np.float64)


def _quantised(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 steps of the unit vectors (as floats whose products stay exact), the step sizes, and what rounding leaves."""
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    step = np.abs(unit).max(1, keepdims=True) / 127
    steps = np.rint(unit / step)
    exact = np.float32 if rows.shape[1] * 127 ** 2 < 1 << 24 else np.float64
    return steps.astype(exact), step, np.linalg.norm(unit - steps * step, axis=1)


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, candidate position, cosine) of each query's k nearest here; ties go to the first candidate."""
    q, q_step, q_off = _quantised(queries)
    q_norm = np.linalg.norm(queries, axis=1)
    found = [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
    floor = np.full(len(queries), -np.inf)
    for at in range(0, len(ids), QUERY_BLOCK):
        part = vectors[at:at + QUERY_BLOCK]
        c, c_step, c_off = _quantised(part)
        near = (q @ c.T) * (q_step * c_step.T)
        error = q_off[:, None] + (1 + q_off[:, None]) * c_off + 1e-9
        near[query_ids[:, None] == ids[at:at + QUERY_BLOCK]] = -np.inf
        if len(part) > k:
            floor = np.maximum(floor, np.partition(near - error, len(part) - k, axis=1)[:, len(part) - k])
        rows, columns = np.nonzero((near + error >= floor[:, None]) & (near > -np.inf))
        norm = np.linalg.norm(part, axis=1)
        scores = [(queries[rows[s:s + _PAIRS]] * part[columns[s:s + _PAIRS]]).sum(1)
                  / (q_norm[rows[s:s + _PAIRS]] * norm[columns[s:s + _PAIRS]]) for s in range(0, len(rows), _PAIRS)]
        found = [np.concatenate([old, *new]) for old, new in zip(found, ([rows], [columns + at], scores))]
        order = np.lexsort((found[1], -found[2], found[0]))
        found = [column[order] for column in found]
        first = np.searchsorted(found[0], found[0])
        best = np.arange(len(first)) - first < k
        found = [column[best] for column in found]
    return found[0], found[1], found[2]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the k rows of largest cosine for every row that is_query names.

    All other rows are candidates; ties go to the smaller vec_id. Rows without
    id or vector, zero vectors and those with NULL or non-finite components
    take no part. A repeated vec_id counts once, with the smallest of its
    vectors. Vectors of different lengths are never compared.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite)
            .where(F.exists("embedding", lambda x: x != 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
            .withColumn("dims", F.size("embedding")))
    n, n_queries = rows.select(F.count("*"), F.count(F.when(is_query, 1))).first()
    down, across = -(-n_queries // QUERY_BLOCK) or 1, -(-n // CANDIDATE_BLOCK) or 1
    block = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = rows.where(is_query).withColumn("down", block(down)).withColumn("across", every(across))
    right = rows.select(*[F.col(c).alias(c) for c in rows.columns], block(across).alias("across"), every(down).alias("down"))

    def block_pair(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        columns = [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        if queries.num_rows and candidates.num_rows:
            (query_ids, q), (ids, c) = _matrix(queries), _matrix(candidates)
            row, column, score = best_in_block(query_ids, q, ids, c, k)
            columns = [query_ids[row], ids[column], score]
        return pa.table([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    def merge(found: pa.Table) -> pa.Table:
        best = heapq.nsmallest(k, zip((-s for s in found["score"].to_pylist()), found["vec_id"].to_pylist()))
        return pa.table({"query_id": pa.array([found["query_id"][0].as_py()] * len(best), pa.int64()),
                         "rank": pa.array(range(1, len(best) + 1), pa.int32()),
                         "vec_id": pa.array([i for _, i in best], pa.int64()), "score": pa.array([-s for s, _ in best])})

    keys = ("dims", "down", "across")
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        block_pair, "query_id long, vec_id long, score double")
    return pairs.groupBy("query_id").applyInArrow(merge, "query_id long, rank int, vec_id long, score double")
