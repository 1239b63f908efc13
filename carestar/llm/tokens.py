"""Token ids of whole texts by a public tokenizer, merging each distinct pre-token once.

A byte-level BPE tokenizer first splits a text by a pattern and then merges
every such pre-token by itself. Corpora repeat pre-tokens, hence the
tokenizer's model runs once per distinct pre-token that a process meets, and
numpy gathers the ids of all texts. The result equals encoding every text whole.
"""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

#: Text bytes worked on at once in a task; bounds its memory. Longer texts are encoded in stretches of so many characters.
SLICE_BYTES = 1 << 20
#: What a row costs besides its text.
ROW_BYTES = 256
#: Above so many pieces a process forgets their ids after a slice.
KEPT = 1 << 18
#: The split pattern of the 50k byte-level vocabulary.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters beyond the first 65,536, for which the faster pattern below does not hold.
_FAR = re.compile("[\U00010000-\U0010ffff]")


@lru_cache(maxsize=2)
def load_tokenizer(folder: str | None = None) -> Tokenizer:
    """The 50k byte-level tokenizer of folder ($TOKENIZER_DIR by default), read once per process.

    Strings of special tokens count as ordinary text.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


@lru_cache(maxsize=1)
def _near_pre_token() -> re.Pattern:
    """PRE_TOKEN for texts without far characters, its classes written out; the standard module runs it several times as fast."""
    near = "".join(map(chr, range(0x10000)))
    letters, numbers, spaces = ("".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in regex.findall(kind, near))
                                for kind in (r"\p{L}+", r"\p{N}+", r"\s+"))
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
                      f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


def _byte_letters() -> str:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return "".join(chr(b if b in printable else 256 + others.index(b)) for b in range(256))


BYTE_LETTERS = _byte_letters()


def text_slices(batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds at most `limit` bytes of text, a row counted as ROW_BYTES more; a longer text stands alone."""
    for batch in batches:
        start = size = 0
        for row, length in enumerate(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()):
            length += ROW_BYTES
            if size and size + length > limit:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if start < batch.num_rows:
            yield batch.slice(start)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, its count of them, all in a row."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


class KnownPieces(dict):
    """Numbers of the pieces seen so far; each one's ids are found once and lie in a row with those of the others."""

    def __init__(self, encode: Callable[[str], Iterable[int]]):
        self.encode, self.ids, self.ends = encode, array("I"), array("q", [0])

    def __missing__(self, piece: str) -> int:
        self.ids.extend(self.encode(piece))
        self.ends.append(len(self.ids))
        self[piece] = number = len(self)
        return number

    def numbers(self, pieces: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, pieces), np.int32, len(pieces))

    def gather(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of numbered pieces in a row (uint32) and the number of ids of each. Forgets the pieces if they are many."""
        ends = np.array(self.ends)
        counts = np.diff(ends)[numbers]
        found = np.array(self.ids, np.uint32)[ranges(ends[numbers], counts)]
        if len(self) > KEPT:
            self.clear()
            self.ids, self.ends = array("I"), array("q", [0])
        return found, counts


@lru_cache(maxsize=2)
def _known(folder: str | None) -> KnownPieces:
    merge = load_tokenizer(folder).model.tokenize
    return KnownPieces(lambda piece: [t.id for t in merge(charmap_decode(piece.encode(), "strict", BYTE_LETTERS)[0])])


def encode_pieces(pieces: list[str], folder: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pre-tokens in a row (uint32) and the number of ids of each."""
    known = _known(folder)
    return known.gather(known.numbers(pieces))


def pre_tokens(text: str) -> Iterator[list[str]]:
    """The text's pre-tokens, in lists that cover about SLICE_BYTES characters each."""
    at, reach = 0, SLICE_BYTES
    pattern = PRE_TOKEN if not text.isascii() and _FAR.search(text) else _near_pre_token()
    while at < len(text):
        stop = at + reach
        pieces = pattern.findall(text, at, stop)
        end = min(stop, len(text))
        while pieces and stop - 2 < end < len(text):  # what lies beyond the stretch may change these
            end -= len(pieces.pop())
        reach = SLICE_BYTES if pieces else 2 * reach
        at = end
        yield pieces


def gather_texts(known: KnownPieces, split: Iterable[Iterable[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of texts in a row and the number of ids of each, from each one's pieces in one or more lists."""
    numbers, sizes = [np.zeros(0, np.int32)], []
    for lists in split:
        before = len(numbers)
        numbers += map(known.numbers, lists)
        sizes.append(sum(map(len, numbers[before:])))
    ids, counts = known.gather(np.concatenate(numbers))
    return ids, np.diff(np.append(0, np.cumsum(counts))[np.append(0, np.cumsum(sizes, dtype=np.int64))])


def encode_texts(texts: list[str | None], folder: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row (uint32) and the number of ids of each text; NULL counts as empty."""
    return gather_texts(_known(folder), (pre_tokens(text or "") for text in texts))
