"""Ranked search of whole texts for the terms of given items, without an index of the documents.

All terms of the items form one Aho-Corasick automaton that every task
receives. Each term stands between blanks there, and a text's separators turn
into blanks, so only whole terms match. One scan of the documents counts how
many hold each term and how long texts are; a second one scores them. An
automaton's match leads to the items that hold the term, and every task keeps
only its best documents of each item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window, functions as F

from carestar.llm.tokens import ranges, text_slices

#: Items whose terms are searched at once; more are taken in blocks, each with its own scans.
ITEMS = 4096
#: Text bytes and cells (document, item) worked on at once.
SLICE, CELLS = 2 << 20, 1 << 22
#: Weight of a text's length against the mean, in percent.
LENGTH_PERCENT = 75
#: A to Z in lower case; other ASCII characters than letters and digits as blanks. Bytes from 128 on belong to terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_NO_ID = np.iinfo(np.int64).max


def folded(text: str | None) -> bytes:
    """The text's terms (letters, digits and whatever is not ASCII) between single separators, A-Z in lower case."""
    return b" %b " % (text or "").encode().translate(_FOLD)


class Terms:
    """The items' distinct terms, and for each the items that hold it with its number of occurrences there."""

    def __init__(self, texts: list[str | None]):
        items: dict[bytes, list[tuple[int, int]]] = {}
        for item, text in enumerate(texts):
            for term, times in Counter(folded(text).split()).items():
                items.setdefault(term, []).append((item, times))
        self.n_items, self.size = len(texts), len(items)
        self.counts = np.array([len(held) for held in items.values()], np.int64)
        self.items, self.times = np.array([pair for held in items.values() for pair in held], np.int64).reshape(-1, 2).T
        self.automaton = ahocorasick.Automaton()
        for number, term in enumerate(items):
            self.automaton.add_word(f" {term.decode('latin-1')} ", number)
        self.automaton.make_automaton()

    def count(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of terms of each text; then text, term and frequency of every term found."""
        lengths, found = [], []
        for text in texts:
            plain = folded(text)
            blank = np.frombuffer(plain, np.uint8) == 32
            lengths.append(int(np.count_nonzero(blank[:-1] & ~blank[1:])))
            hits = self.automaton.iter(plain.decode("latin-1")) if self.size else ()
            found.append(np.fromiter(map(itemgetter(1), hits), np.int64))
        row = np.repeat(np.arange(len(found)), [len(own) for own in found])
        cells, frequency = np.unique(row * max(1, self.size) + np.concatenate([*found, np.zeros(0, np.int64)]), return_counts=True)
        return np.array(lengths, np.int64), cells // max(1, self.size), cells % max(1, self.size), frequency


def best_first(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of each item, equal ones by doc."""
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    place = np.arange(len(item)) - np.searchsorted(item, item)
    return item[place < k], score[place < k], doc[place < k]


def _statistics(docs: DataFrame, terms) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all of them, and documents that hold each of the terms."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = terms.value
        totals = np.zeros(known.size + 2, np.int64)
        for part in text_slices(batches, SLICE):
            lengths, _, term, _ = known.count(part.column("text").to_pylist())
            totals[:2] += np.count_nonzero(lengths), lengths.sum()
            totals[2:] += np.bincount(term, minlength=known.size)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], ["number", "n"])

    totals = np.zeros(terms.value.size + 2, np.int64)
    for row in docs.select("text").mapInArrow(counted, "number long, n long").groupBy("number").agg(F.sum("n")).collect():
        totals[row[0]] = row[1]  # at most one row for each term of the block
    return int(totals[0]), int(totals[1]), totals[2:]


def _rank_block(docs: DataFrame, items: list[Row], k: int) -> DataFrame:
    terms = docs.sparkSession.sparkContext.broadcast(Terms([item.text for item in items]))
    n_docs, n_terms, holding = _statistics(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    item_ids = pa.array([item.item_id for item in items], pa.int64())

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = terms.value
        firsts = np.cumsum(known.counts) - known.counts
        rows_at_once = max(1, CELLS // known.n_items)
        best = (np.zeros(0, np.int64),) * 3
        least = np.ones(known.n_items, np.int64)
        for part in text_slices(batches, SLICE):
            for start in range(0, part.num_rows, rows_at_once):
                own = part.slice(start, rows_at_once)
                lengths, row, term, frequency = known.count(own.column("text").to_pylist())
                size = np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * n * n_docs // max(1, n_terms) for n in lengths.tolist()], np.int64)
                value = weights[term] * (1_000_000_000 * frequency // (1000 * frequency + 8 * size[row]))
                held = known.counts[term]
                at = ranges(firsts[term], held)
                scores = np.zeros(own.num_rows * known.n_items, np.int64)
                np.add.at(scores, np.repeat(row, held) * known.n_items + known.items[at], np.repeat(value, held) * known.times[at])
                scores = scores.reshape(-1, known.n_items)
                row, item = np.nonzero(scores >= least)
                docs_ = own.column("doc_id").fill_null(_NO_ID).to_numpy()
                best = best_first(*map(np.concatenate, zip(best, (item, scores[row, item], docs_[row]))), k)
                full = np.flatnonzero(np.bincount(best[0], minlength=known.n_items) == k)
                least[full] = best[1][np.searchsorted(best[0], full, side="right") - 1]
        item, score, doc = best
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), item_ids.take(pa.array(item)), pa.array(doc, mask=doc == _NO_ID), pa.array(score)],
            ["item", "item_id", "doc_id", "score"])

    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return (docs.select("doc_id", "text").mapInArrow(scored, "item long, item_id long, doc_id long, score long")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents that score highest for each item: item_id, rank (from 1), doc_id, score.

    A rare term weighs more, further occurrences count less, and long texts
    need more of them. Scores above 0 only; equal ones go by doc_id, NULL
    last. A NULL text has no terms. Repeated documents all take part;
    repeated items count once, and items that share an id are ranked each. No
    documents or no items give an empty table. Other columns are not read.
    """
    rest = items.select("item_id", "text").distinct().toLocalIterator()
    ranked = [_rank_block(docs, block, k) for block in iter(lambda: list(islice(rest, ITEMS)), [])]
    if not ranked:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = ranked[0]
    for more in ranked[1:]:
        found = found.unionAll(more)
    return found
