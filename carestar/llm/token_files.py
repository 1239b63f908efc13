"""Token ids of a corpus in fixed-width packed blocks.

Every id takes the fewest bits that hold the vocabulary. A block is one row of
a Parquet dataset: the documents it holds, where each one's ids start, and the
packed ids, so numpy unpacks a whole block at once and one document can be
read without its neighbours. Spark commits the files, hence a lost executor
costs only its own blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from carestar.llm.tokens import encode_texts, load_tokenizer, text_slices

#: Ids in a block, unless one document has more.
BLOCK_IDS = 1 << 18
BLOCKS = ("shard int, shard_start long, first_doc_id long, last_doc_id long, bits int, n_ids long, "
          "doc_ids array<long>, doc_starts array<long>, packed binary")
_ARROW = pa.schema([("shard", pa.int32()), ("shard_start", pa.int64()), ("first_doc_id", pa.int64()),
                    ("last_doc_id", pa.int64()), ("bits", pa.int32()), ("n_ids", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64())), ("packed", pa.binary())])


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids (uint32) one after the other in `bits` bits each, lowest bit first."""
    if bits % 8 == 0:
        return ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :bits // 8].tobytes()
    return np.packbits((ids[:, None] >> np.arange(bits, dtype=np.uint32)).astype(np.uint8) & 1, bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids start to stop of a packed block, touching only their bytes."""
    first, last = start * bits // 8, -(-stop * bits // 8)
    raw = np.frombuffer(packed, np.uint8, last - first, first)
    if bits % 8 == 0:
        wide = np.zeros((stop - start, 4), np.uint8)
        wide[:, :bits // 8] = raw.reshape(-1, bits // 8)
        return wide.view("<u4").ravel()
    shift = start * bits - first * 8
    each = np.unpackbits(raw, bitorder="little")[shift:shift + (stop - start) * bits].reshape(-1, bits)
    return (each.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(1, dtype=np.uint32)


def write_token_files(docs: DataFrame, path: str, end_id: int, tokenizer_dir: str | None = None) -> None:
    """Write the ids of every whole text, then end_id, in ascending order of doc_id.

    A NULL text counts as empty. NULL ids come first; rows that repeat a
    doc_id all stay, in order of their text. An empty table gives files
    without blocks. Columns besides doc_id and text are not read.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = (load_tokenizer(tokenizer_dir).get_vocab_size() - 1).bit_length()
        shard, before = TaskContext.get().partitionId(), 0
        for part in text_slices(batches):
            doc_ids = part.column("doc_id").to_pylist()
            ids, counts = encode_texts(part.column("text").to_pylist(), tokenizer_dir)
            ids = np.insert(ids, np.cumsum(counts), end_id)
            ends = np.cumsum(counts + 1)
            row = 0
            while row < len(doc_ids):
                start = int(ends[row - 1]) if row else 0
                stop = max(row + 1, int(np.searchsorted(ends, start + BLOCK_IDS, side="right")))
                own = ids[start:ends[stop - 1]]
                starts = np.concatenate(([0], ends[row:stop - 1] - start))
                yield pa.RecordBatch.from_pylist([dict(
                    shard=shard, shard_start=before, first_doc_id=doc_ids[row], last_doc_id=doc_ids[stop - 1], bits=bits,
                    n_ids=len(own), doc_ids=doc_ids[row:stop], doc_starts=starts.tolist(), packed=pack(own, bits))], _ARROW)
                before += len(own)
                row = stop

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for b in batch.to_pylist():
            starts = [*b["doc_starts"], b["n_ids"]]
            ids = unpack(b["packed"], b["bits"], 0, b["n_ids"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([b["shard"]] * len(b["doc_ids"]), pa.int32()), pa.array(b["doc_ids"], pa.int64()),
                 pa.array([b["shard_start"] + s for s in starts[:-1]], pa.int64()),
                 pa.array([ids[s:e].tobytes() for s, e in zip(starts, starts[1:])], pa.binary())],
                ["shard", "doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (little-endian uint32) of every document."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))  # one row per file
    docs = blocks.mapInArrow(_documents, "shard int, doc_id long, start long, ids binary")
    return docs.join(F.broadcast(shards), "shard").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "ids")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document (of each row, if its doc_id repeats); other blocks are skipped by their id range."""
    near = spark.read.schema(BLOCKS).parquet(path).where(
        (F.col("first_doc_id").isNull() | (F.col("first_doc_id") <= doc_id)) & (F.col("last_doc_id") >= doc_id))
    found = []
    for b in near.orderBy("shard", "shard_start").toLocalIterator():
        ends = [*b.doc_starts[1:], b.n_ids]
        found += [unpack(b.packed, b.bits, s, e) for i, s, e in zip(b.doc_ids, b.doc_starts, ends) if i == doc_id]
    return found
