"""Harmonic packing of tokenized documents into training sequences.

A piece of n tokens belongs to the class of its reciprocal, capacity // n, and
a sequence of that class takes exactly that many pieces. Classes fill on their
own, so every task packs what it reads without seeing other tasks' documents
and no text is shuffled. A document is cut where its rest would leave more
than a small part of its sequences empty: off comes the largest half, quarter,
eighth ... of the capacity that fits, which fills its class without a gap.
What a task's classes have left at its end is fitted into shared sequences,
largest pieces first.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from carestar.llm.tokens import encode_texts, text_slices

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_NAMES = [column.split()[0] for column in PIECES.split(", ")]
_TYPES = [pa.int64()] * 6 + [pa.binary()]


def cuts(n: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document of n tokens, in order.

    No class leaves more than a 32nd of the capacity (a power of two) empty.
    """
    lengths = [capacity] * (n // capacity)
    n %= capacity
    while n:
        piece = n
        if capacity % n > capacity // 32:
            piece = 1 << (n.bit_length() - 1)
        lengths.append(piece)
        n -= piece
    return lengths


def fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of the lengths by bin: the largest first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        at = bisect_left(room, (lengths[k], -1))
        left, b = room.pop(at) if at < len(room) else (capacity, len(bins))
        if b == len(bins):
            bins.append([])
        bins[b].append(k)
        insort(room, (left - lengths[k], b))
    return bins


def pack_sequences(docs: DataFrame, end_id: int, capacity: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece of every document: where it starts there, its ids, its sequence and its place in that.

    Each text is encoded whole and end_id added; a NULL text counts as empty.
    Rows that repeat are packed each; an empty table gives no piece. Columns
    besides doc_id and text are not read. Sequences are padded to the capacity.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 36
        open_: dict[int, list[tuple]] = defaultdict(list)
        done: list[tuple] = []

        def close(members: list[tuple]) -> None:
            nonlocal next_id
            offset = 0
            for doc_id, start, length, total, ids in members:
                done.append((doc_id, start, length, total, next_id, offset, ids))
                offset += length
            next_id += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * len(_NAMES)
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], _NAMES)

        for part in text_slices(batches):
            ids, counts = encode_texts(part.column("text").to_pylist(), tokenizer_dir)
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            at = 0
            for doc_id, total in zip(part.column("doc_id").to_pylist(), (counts + 1).tolist()):
                start = 0
                for length in cuts(total, capacity):
                    group = open_[capacity // length]
                    group.append((doc_id, start, length, total, ids[at + start:at + start + length].tobytes()))
                    start += length
                    if len(group) == capacity // length:
                        close(open_.pop(capacity // length))
                at += total
            yield flush()
        rest = [piece for group in open_.values() for piece in group]
        for members in fit([piece[2] for piece in rest], capacity):
            close([rest[k] for k in members])
        yield flush()

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)
