"""Token counts that follow edits without encoding the whole text again.

Each document keeps a segment tree over its pre-tokens: a leaf holds the
characters and tokens of a short run of pre-tokens, an inner node the sums
below it. All edits of a text are applied in one pass: each finds its leaves
by descending the sums, only those leaves and what borders on them are split
and merged again, and the sums on their paths are corrected. Pre-tokens further away cannot change: the split pattern looks
at most two characters past a pre-token's end, and from any common boundary on
it splits old and new text alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from carestar.llm.tokens import PRE_TOKEN, encode_pieces, text_slices

#: Pre-tokens in a leaf.
LEAF = 32
#: Characters before an edit whose pre-tokens may depend on it.
CONTEXT = 4
#: Text bytes worked on at once; the trees need their pre-tokens one by one.
SLICE = 4 << 20
EDITS = "array<struct<start:int,end:int,text:string>>"


class TokenTree:
    """Sums of (characters, tokens) over runs of pre-tokens; node 1 is the root, leaves fill the second half."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def of_leaves(cls, leaves: np.ndarray) -> TokenTree:
        half = 1 << max(0, len(leaves) - 1).bit_length()
        nodes = np.zeros((2 * half, 2), np.int32)
        nodes[half:half + len(leaves)] = leaves
        while half > 1:
            half //= 2
            nodes[half:2 * half] = nodes[2 * half:4 * half].reshape(half, 2, 2).sum(1)
        return cls(nodes)

    @property
    def tokens(self) -> int:
        return int(self.nodes[1, 1])

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character (the last one with text, if it lies behind all) and the leaf's first."""
        node, start, half = 1, 0, len(self.nodes) // 2
        char = min(char, int(self.nodes[1, 0]) - 1)
        while node < half:
            node *= 2
            if char - start >= self.nodes[node, 0]:
                start += int(self.nodes[node, 0])
                node += 1
        return node, start

    def set_leaves(self, leaves: list[int], sums: np.ndarray) -> None:
        """Replace leaves and correct the sums above them."""
        self.nodes[leaves] = sums
        nodes = np.unique(np.array(leaves, np.int64) // 2)
        while len(nodes) and nodes[-1]:
            self.nodes[nodes] = self.nodes[2 * nodes] + self.nodes[2 * nodes + 1]
            nodes = np.unique(nodes // 2)

    def edit(self, text: str, edits: list[tuple[int, int, str]], tokenizer_dir: str | None = None) -> tuple[str, int]:
        """Replace text[start:end] by new for each (start, end, new) at once; they don't overlap.

        Returns the new text and how many pre-tokens were encoded for it.
        """
        edits, parts, at = sorted(edits, key=lambda e: e[:2]), [], 0
        for start, end, new in edits:
            parts += text[at:start], new
            at = end
        edited = "".join(parts) + text[at:]
        pieces, ends, firsts, emptied = [], [0], [], []
        chars, shift, k = [], 0, 0
        if not text:
            pieces, k = PRE_TOKEN.findall(edited), len(edits)
            firsts, chars, ends = [len(self.nodes) // 2], [len(edited)], [0, len(pieces)]
        while k < len(edits):
            first, begin = self.leaf_at(max(0, edits[k][0] - CONTEXT))
            last, behind = first, begin + int(self.nodes[first, 0])
            at = begin = begin + shift
            matches = PRE_TOKEN.finditer(edited, at)
            while True:
                while k < len(edits) and edits[k][0] - CONTEXT < behind:  # it may change these leaves
                    start, end, new = edits[k]
                    shift += len(new) - (end - start)
                    if end >= behind:
                        last, behind = self.leaf_at(end)
                        behind += int(self.nodes[last, 0])
                    k += 1
                if at == behind + shift:
                    break
                if at > behind + shift:  # that boundary has gone: take the next leaf too
                    last += 1
                    behind += int(self.nodes[last, 0])
                else:
                    match = next(matches)
                    pieces.append(match.group())
                    at = match.end()
            firsts.append(first)
            chars.append(at - begin)
            ends.append(len(pieces))
            emptied += range(first + 1, last + 1)
        counts = encode_pieces(pieces, tokenizer_dir)[1] if pieces else np.zeros(0, np.int64)
        tokens = np.diff(np.append(0, np.cumsum(counts))[ends])
        self.set_leaves(firsts + emptied, np.concatenate([np.stack([chars, tokens], 1), np.zeros((len(emptied), 2), np.int64)]))
        return edited, len(pieces)


def token_trees(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, text, n_tokens and tree (the nodes' sums) of every whole text.

    A NULL or empty text has no tokens. Repeated rows all stay; columns
    besides doc_id and text are not read.
    """
    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, SLICE):
            split = [PRE_TOKEN.findall(text or "") for text in part.column("text").to_pylist()]
            pieces = list(chain.from_iterable(split))
            both = np.stack([np.fromiter(map(len, pieces), np.int64, len(pieces)), encode_pieces(pieces, tokenizer_dir)[1]], 1)
            built, at = [], 0
            for own in split:
                leaves = both[at:at + len(own)]
                built.append(TokenTree.of_leaves(np.add.reduceat(leaves, np.arange(0, len(own), LEAF)) if own else leaves))
                at += len(own)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text"), pa.array([t.tokens for t in built], pa.int64()),
                 pa.array([t.nodes.tobytes() for t in built], pa.binary())], ["doc_id", "text", "n_tokens", "tree"])

    return docs.select("doc_id", "text").mapInArrow(trees, "doc_id long, text string, n_tokens long, tree binary")


def apply_edits(trees: DataFrame, edits: Column | Callable[[str | None], list[dict]], tokenizer_dir: str | None = None) -> DataFrame:
    """token_trees after edits: the new text, n_tokens and tree, with n_tokens_before and n_encoded.

    `edits` holds each document's edits, array<struct<start, end, text>> in
    characters of the old text, not overlapping; NULL means none, and
    insertions at one place keep their order. It may also
    be a function that finds them in a text. n_encoded counts the pre-tokens
    that had to be encoded again.
    """
    find = None if isinstance(edits, Column) else edits
    given = F.lit(None).cast(EDITS) if find else edits

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, SLICE):
            texts, tokens, trees_, encoded = [], [], [], []
            for text, before, nodes, own in zip(*(part.column(c).to_pylist() for c in ("text", "n_tokens", "tree", "edits"))):
                total, own = 0, find(text) if find else own
                if own:
                    tree = TokenTree(np.frombuffer(nodes, np.int32).reshape(-1, 2).copy())
                    text, total = tree.edit(text or "", [(e["start"], e["end"], e["text"] or "") for e in own], tokenizer_dir)
                    before, nodes = tree.tokens, tree.nodes.tobytes()
                for column, value in zip((texts, tokens, trees_, encoded), (text, before, nodes, total)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(texts, pa.string()), pa.array(tokens, pa.int64()),
                 pa.array(trees_, pa.binary()), part.column("n_tokens"), pa.array(encoded, pa.int64())],
                ["doc_id", "text", "n_tokens", "tree", "n_tokens_before", "n_encoded"])

    return trees.select("doc_id", "text", "n_tokens", "tree", given.alias("edits")).mapInArrow(
        edited, "doc_id long, text string, n_tokens long, tree binary, n_tokens_before long, n_encoded long")


def cut_repeated_lines(text: str | None) -> list[dict]:
    """Edits that drop every line equal to an earlier one of the text; neighbours go in one edit."""
    seen, edits, at = set(), [], 0
    for line in (text or "").splitlines(keepends=True):
        end = at + len(line)
        if line.strip() and line.rstrip("\r\n") in seen:
            if edits and edits[-1]["end"] == at:
                edits[-1]["end"] = end
            else:
                edits.append({"start": at, "end": end, "text": ""})
        seen.add(line.rstrip("\r\n"))
        at = end
    return edits
