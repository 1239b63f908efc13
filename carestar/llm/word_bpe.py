"""Encoding and decoding with a lower-case word vocabulary, also of texts that no white space splits.

White space always separates the vocabulary's words, so each distinct run of
other characters is encoded once for a batch of texts; Latin texts are split
into single words, which repeat more often. A word of great length
(a dump in base 64, a script without blanks) is cut into pieces that are
encoded in parallel, and the pieces are joined like a tree: around each join a
window of growing size is encoded again, until its first and last token are
those that the two sides have there. Then every pair of neighbours is one that
the merges leave apart, so the whole equals encoding the word at once.
"""

from __future__ import annotations

import json
import os
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models

from carestar.llm.tokens import BYTE_LETTERS, KnownPieces, gather_texts, text_slices

FILE = "word_bpe_49k.json"
#: Text bytes worked on at once.
SLICE = 1 << 20
#: Byte letters of a word that are encoded as one piece.
PIECE = 4096
#: Tokens on either side of a join that are encoded again at first.
WINDOW = 4
_RUN = regex.compile(r"\S+")
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: What leaves a text to the tokenizer's own rules: letters beyond extended Latin, and whatever may be a special token.
_NOT_PLAIN = regex.compile(r"[^\x00-\u024F]|<\|")


class WordTokenizer:
    """The vocabulary's tokenizer, and its merges alone for pieces that do not end a word."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
        self.inner = Tokenizer(models.BPE(model["vocab"], merges))
        self.end = model["end_of_word_suffix"]
        size = self.whole.get_vocab_size()
        self.letters = [self.whole.id_to_token(k) or "" for k in range(size)]
        special = [token.content for token in self.whole.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special)))
        self.known = KnownPieces(self.encode_piece)

    def encode(self, text: str) -> list[int]:
        """Ids of a text, words of any length included."""
        if len(text) <= PIECE:
            return self.whole.encode(text, add_special_tokens=False).ids
        ids, at = [], 0
        for match in chain(self.special.finditer(text), [None]):
            part = self.whole.normalizer.normalize_str(text[at:match.start() if match else None])
            for word, _ in self.whole.pre_tokenizer.pre_tokenize_str(part):
                ids += self.encode_word(word)
            if match:
                ids.append(self.whole.token_to_id(match.group()))
                at = match.end()
        return ids

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of a plain word, or of a run after a blank, which may be several words."""
        return self.encode(piece) if piece[0] == " " else self.encode_word(charmap_decode(piece.encode(), "strict", BYTE_LETTERS)[0])

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word given in byte letters."""
        if len(word) <= PIECE:
            return [token.id for token in self.whole.model.tokenize(word)]
        cuts = range(0, len(word), PIECE)
        parts = [e.ids for e in self.inner.encode_batch([word[at:at + PIECE] for at in cuts[:-1]], add_special_tokens=False)]
        parts.append([token.id for token in self.whole.model.tokenize(word[cuts[-1]:])])
        while len(parts) > 1:
            parts = [self.join(*parts[k:k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
        return parts[0]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The ids of two neighbouring pieces of a word as if they had been encoded together."""
        size = WINDOW
        while True:
            first, last = max(0, len(left) - size), min(len(right), size)
            inside = "".join(self.letters[k] for k in chain(left[first:], right[:last]))
            if inside.endswith(self.end):
                again = [token.id for token in self.whole.model.tokenize(inside.removesuffix(self.end))]
            else:
                again = self.inner.encode(inside, add_special_tokens=False).ids
            if (first == 0 or again[0] == left[first]) and (last == len(right) or again[-1] == right[last - 1]):
                return left[:first] + again + right[last:]
            size *= 2


@lru_cache(maxsize=2)
def load_tokenizer(folder: str | None = None) -> WordTokenizer:
    """The tokenizer of folder ($TOKENIZER_DIR by default), read once per process."""
    return WordTokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], FILE))


def encode_texts(texts: list[str | None], folder: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row and the number of ids of each; NULL counts as empty."""
    def split(text: str) -> list[str]:
        return [" " + run for run in _RUN.findall(text)] if _NOT_PLAIN.search(text) else _WORD.findall(text.lower())

    return gather_texts(load_tokenizer(folder).known, ([split(text or "")] for text in texts))


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id and ids of every whole text.

    A NULL or empty text has no ids; strings of special tokens become those
    tokens. Repeated rows all stay, an empty table gives an empty one, and
    columns besides doc_id and text are not read.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, SLICE):
            ids, counts = encode_texts(part.column("text").to_pylist(), tokenizer_dir)
            ends = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)))],
                                             ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The rows of encode_documents with text, their tokens joined by blanks; NULL ids stay NULL."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = pa.array(load_tokenizer(tokenizer_dir).letters, pa.string())
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                lists = part.column("ids")
                ends = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0)))).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), letters.take(lists.flatten()))
                text = pc.if_else(pc.is_valid(lists), pc.binary_join(tokens, " "), None)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, text], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, text string")
