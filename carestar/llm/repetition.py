"""Quality rules on repetition inside a text.

A suffix array over a text's words brings equal passages together. The longest
common prefix of neighbours tells how far they agree; the spans of all
repeated passages of at least `shortest` words are united. A text fails when
they cover too much of it or when one passage repeats at length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carestar.llm.tokens import text_slices

#: Words of a passage that counts as repeated.
SHORTEST = 5
#: Percent of words that repeated passages may cover.
MOST_COVERED = 20
#: Words that a single repeated passage may have.
LONGEST = 100
FEWEST_WORDS = 10
SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\r\v\f"

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, longest_repeat long, "
            "base_failed boolean, kept boolean")


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, int]:
    found, rank = np.unique(keys, return_inverse=True)
    return rank.astype(np.int64), len(found)


def repeated_passages(words: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """For each position (int64 word codes), how many words from there on occur elsewhere too; 0 below `shortest`."""
    n = len(words)
    found = np.zeros(n, np.int64)
    if n <= shortest:
        return found
    mixed = words.astype(np.uint64)
    windows = mixed[:n - shortest + 1].copy()
    for k in range(1, shortest):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + mixed[k:n - shortest + 1 + k]
    ordered = np.sort(windows)
    if not (ordered[1:] == ordered[:-1]).any():
        return found
    # Prefix doubling: ranks by the first one, two, four ... words, until all suffixes differ.
    length, (rank, distinct) = 1, _ranks(words)
    levels = [(length, rank)]
    while distinct < n:
        after = np.full(n, -1, np.int64)  # a suffix that ends here comes first
        after[:max(0, n - length)] = rank[length:]
        rank, distinct = _ranks(rank * (n + 1) + after + 1)
        length *= 2
        levels.append((length, rank))
    suffixes = np.argsort(rank)
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(n - 1, np.int64)
    for length, rank in reversed(levels):
        a, b = left + common, right + common
        inside = np.maximum(a, b) + length <= n
        common += length * (inside & (rank[np.minimum(a, n - 1)] == rank[np.minimum(b, n - 1)]))
    common[common < shortest] = 0
    np.maximum.at(found, left, common)
    np.maximum.at(found, right, common)
    return found


def covered(lengths: np.ndarray) -> int:
    """Words inside the union of [position, position + length)."""
    ends = np.maximum.accumulate(np.arange(len(lengths)) + lengths)
    return int((ends > np.arange(len(lengths))).sum())


def measure(text: str | None) -> tuple:
    """MEASURES of one text."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    lengths = repeated_passages(np.fromiter(map(hash, words), np.int64, len(words)))
    n, repeated, longest = len(words), covered(lengths), int(lengths.max(initial=0))
    failed = n < FEWEST_WORDS or 100 * repeated > MOST_COVERED * n
    return (n, len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated, longest, failed, not failed and longest <= LONGEST)


def _batch(texts: pa.Array) -> list[pa.Array]:
    types = [pa.int64()] * 6 + [pa.bool_()] * 2
    return [pa.array(column, t) for column, t in zip(zip(*map(measure, texts.to_pylist())), types)]


def repetition_measures(docs: DataFrame) -> DataFrame:
    """doc_id and MEASURES of every row.

    A NULL or empty text has no words and fails. Repeated rows all stay;
    columns besides doc_id and text are not read.
    """
    names = ["doc_id", *(m.split()[0] for m in MEASURES.split(", "))]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *_batch(part.column("text"))], names)

    return docs.select("doc_id", "text").mapInArrow(measured, f"doc_id long, {MEASURES}")


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The rows whose text the rules keep, with all their columns; NULL and empty texts are too short and go."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield part.filter(_batch(part.column("text"))[-1])

    return docs.mapInArrow(kept, docs.schema)
