"""Finding license notices in texts, also altered ones.

The notices' word triples are winnowed: of every two neighbours the one with
the smaller hash is kept, so any four words that a text shares with a notice
hit the inverted index of what was kept. Hits on about the same diagonal
propose a place; an alignment inside a narrow band around it then tells which
of the notice's words are there and where they begin and end. Pieces of one
notice that follow each other, say around a page header, are chained. The words that
tell a notice from its relatives must be among those found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from carestar.llm.license_notices import NOTICES
from carestar.llm.tokens import text_slices

#: Words by which a text may run ahead of or behind a notice.
BAND = 4
#: Words that an alignment must match to be part of a chain, and words that may stand between two parts.
LEAST_PART, GAP = 4, 100
#: "Not licensed under ..." names no license.
NEGATIONS, GRANTS = {b"not", b"never"}, {b"licensed", b"released"}
#: Share of a notice's words that must match.
LEAST_COVERAGE = 0.75
MATCHES = "license string, coverage double, matched_words int, start int, end int, matched_text string"

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _words(text: bytes) -> list[bytes]:
    """Words in lower case without ASCII punctuation."""
    return text.translate(_LOWER, _PUNCTUATION).split()


def _triples(words: list[bytes]) -> np.ndarray:
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    odd = np.uint64(0x9E3779B97F4A7C15)
    return (codes[:-2] * odd + codes[1:-1]) * odd + codes[2:]


@lru_cache(maxsize=1)
def _index() -> tuple[list[list[bytes]], list[list[int]], np.ndarray, list[list[tuple[int, int]]]]:
    """Words of every notice; places of each of its telling words as bits; the kept hashes in ascending order; where
    each occurs (notice, word)."""
    notices, places = [_words(text.encode()) for _, text, _ in NOTICES], {}
    telling = [[sum(1 << i for i, word in enumerate(words) if word == own) for own in _words(marks.encode())]
               for words, (_, _, marks) in zip(notices, NOTICES)]
    for k, words in enumerate(notices):
        hashes = _triples(words)
        for at in sorted({min((i, i + 1), key=lambda j: hashes[j]) for i in range(len(hashes) - 1)} or {0}):
            places.setdefault(int(hashes[at]), []).append((k, at))
    kept = sorted(places)
    return notices, telling, np.array(kept, np.uint64), [places[h] for h in kept]


def align(notice: list[bytes], words: list[bytes], shift: int) -> tuple[int, int, int]:
    """Best local alignment with words near notice[i] = words[i + shift]: matched notice words as bits, first and last one in the text."""
    best = (0, 0, 0, 0)
    row: dict[int, tuple[int, int, int, int]] = {}
    for i, word in enumerate(notice):
        last, row = row, {}
        for j in range(max(0, i + shift - BAND), min(len(words), i + shift + BAND + 1)):
            score, matched, first, end = last.get(j - 1, (0, 0, j, j))
            if word == words[j]:
                here = (score + 2, matched | 1 << i, first if matched else j, j)
            else:
                here = max((score - 1, matched, first, end), *((s - 1, m, f, e) for s, m, f, e in (
                    last.get(j, (0, 0, j, j)), row.get(j - 1, (0, 0, j, j)))))
            if here[0] > 0:
                row[j] = here
                best = max(best, here)
    return best[1:]


def chain(parts: set[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Parts of one notice (first and last word in the text, matched bits), those that continue an earlier one joined to it."""
    chains: list[tuple[int, int, int]] = []
    for first, last, matched in sorted(parts):
        lowest = (matched & -matched).bit_length()
        for k in range(len(chains) - 1, max(-1, len(chains) - 5), -1):
            begin, end, before = chains[k]
            if end < first <= end + GAP and lowest > before.bit_length() - BAND and (matched & ~before).bit_count() >= LEAST_PART:
                chains[k] = (begin, last, before | matched)
                break
        else:
            chains.append((first, last, matched))
    return chains


def scan(text: str | None) -> list[dict]:
    """MATCHES of one text, in order; of notices that overlap the one with most matched words."""
    raw = (text or "").encode()
    words = _words(raw)
    notices, telling, kept, places = _index()
    if len(words) < 3:
        return []
    hashes = _triples(words)
    slots = np.minimum(np.searchsorted(kept, hashes), len(kept) - 1)
    hits = np.nonzero(kept[slots] == hashes)[0]
    if not len(hits):
        return []
    parts: dict[int, set[tuple[int, int, int]]] = {}
    for k, near in sorted({(k, (int(j) - i) // BAND) for j in hits for k, i in places[slots[j]]}):
        matched, first, last = align(notices[k], words, near * BAND + BAND // 2)
        if matched.bit_count() >= min(LEAST_PART, len(notices[k]) - 1):
            parts.setdefault(k, set()).add((first, last, matched))
    found = set()
    for k, own in parts.items():
        for first, last, bits in chain(own):
            matched = bits.bit_count()
            denied = any(words[j] in NEGATIONS and words[j + 1] in GRANTS for j in range(max(0, first - 2), last))
            if matched >= LEAST_COVERAGE * len(notices[k]) and all(bits & place for place in telling[k]) and not denied:
                found.add((matched, -first, last, matched / len(notices[k]), NOTICES[k][0]))
    spans = [m.span() for m in _WORD.finditer(raw) if m.group().translate(None, _PUNCTUATION)]
    taken, matches = [], []
    for matched, first, last, coverage, license_ in sorted(found, reverse=True):
        if all(last < a or -first > b for a, b in taken):
            taken.append((-first, last))
            start, end = spans[-first][0], spans[last][1]
            own = raw[start:end].decode()
            at = len(raw[:start].decode())
            matches.append(dict(license=license_, coverage=coverage, matched_words=matched, start=at, end=at + len(own),
                                matched_text=own))
    return sorted(matches, key=lambda m: m["start"])


def find_licenses(docs: DataFrame) -> DataFrame:
    """doc_id and MATCHES: one row for each notice in a text, start and end in characters.

    Texts that are NULL, empty or without a notice give no row; repeated rows
    give theirs each. Only doc_id and text are read.
    """
    types = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.int32(), pa.string()]
    names = ["doc_id", *(m.split()[0] for m in MATCHES.split(", "))]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = [{"doc_id": doc_id, **match} for doc_id, text in zip(part.column("doc_id").to_pylist(),
                                                                        part.column("text").to_pylist()) for match in scan(text)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, types))))

    return docs.select("doc_id", "text").mapInArrow(scanned, f"doc_id long, {MATCHES}")
