"""Scoring texts with a log-bilinear language model.

Every word that training has seen a few times has vectors of its own. A linear
combination of the vectors of the two words before predicts the next one in
two steps: first its class, then the word within the class. The most frequent
words are classes by themselves; the others form classes of neighbours by
frequency, so that both steps choose among about the square root of the
vocabulary. All rarer words count as one, inside which their corpus counts decide.

Noise-contrastive estimation trains the model on every token, where the texts
lie: the tasks start from the same parameters, and their results are averaged,
each word's by how often a task met it. Scores are true probabilities: matrix products
with all vectors of a step normalise it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pandas.util import hash_array
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from carestar.llm.tokens import text_slices
from carestar.session import ensure_checkpoint_dir

#: Words seen less often have no vectors of their own.
LEAST_COUNT = 5
#: The counts and vectors that every task holds are those of the most frequent words: at least so many, and so many
#: times the fourth root of the corpus's tokens. That is 70,000 words for 100 million tokens and 1.4 million for 15 trillion.
AT_HAND, GROWTH = 1 << 16, 700
SIZE = 16
#: Training goes through a small corpus again until it has learned from so many tokens.
LEAST_LEARNED = 2_000_000
ROUNDS, BATCH, NOISE, NOISE_INSIDE, RATE = 2, 4096, 64, 8, 1.0
#: Tokens of the texts that one training task reads, about; fewer would send more parameters than they teach.
TASK_TOKENS = 1 << 22
#: Rows of parameters that are averaged together.
BLOCK = 1024
#: Tokens scored at once, and rows of a matrix product, so that it stays in a processor's cache.
STRETCH, ROWS = 1 << 17, 256

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: The code of a text's end; no word is empty.
_END = hash_array(np.array([b""], object), categorize=False).view(np.int64)


def token_codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, an end after each text, and the number of tokens of each text."""
    words, ends = [], [0]
    for text in texts:
        words += (text or "").encode().translate(_LOWER).split()
        words.append(b"")
        ends.append(len(words))
    return hash_array(np.array(words, object), categorize=False).view(np.int64), np.diff(ends)


@dataclass(frozen=True)
class LanguageModel:
    """Counts and parameters. `words` are the words at hand by code, `place` their rank by frequency.

    Unit 0 is any word without vectors, unit k the k-th most frequent word.
    """
    n_tokens: int
    n_words: int
    words: np.ndarray
    place: np.ndarray
    counts: np.ndarray
    before: np.ndarray  # vectors of units as context
    after: np.ndarray  # vectors and bias of units within their class
    heads: np.ndarray  # vectors and bias of classes
    weights: np.ndarray  # of the last word and the one before it

    @classmethod
    def untrained(cls, n_tokens: int, n_words: int, codes: np.ndarray, counts: np.ndarray) -> LanguageModel:
        """A model that predicts by frequency; codes and counts are those of the words at hand, most frequent first."""
        own = counts[counts >= LEAST_COUNT]
        share = np.append(max(1, n_tokens - own.sum()), own) / max(1, n_tokens)
        rng, order = np.random.default_rng(5), np.argsort(codes)
        vectors = lambda n: rng.normal(0, 0.1, (n, SIZE)).astype(np.float32)
        model = cls(n_tokens, n_words, codes[order], order, counts[order], vectors(len(share)),
                    np.zeros((len(share), SIZE + 1), np.float32), np.zeros((0, 0)), np.full((2, SIZE), 0.5, np.float32))
        of_class = np.add.reduceat(share, model.starts[:-1])
        model.after[:, SIZE] = np.log(share / of_class[model.class_of(np.arange(len(share)))])
        return replace(model, heads=np.column_stack([vectors(len(of_class)), np.log(of_class)]).astype(np.float32))

    @cached_property
    def side(self) -> int:
        """How many units are classes by themselves, and how many each other class holds."""
        return isqrt(len(self.before) - 1) + 1

    @cached_property
    def starts(self) -> np.ndarray:
        """The first unit of each class, and the number of units."""
        n = len(self.before)
        return np.concatenate([np.arange(min(self.side, n)), np.arange(self.side, n, self.side), [n]])

    def class_of(self, units: np.ndarray) -> np.ndarray:
        return np.where(units < self.side, units, self.side - 1 + units // self.side)

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unit of each token, and its count (-1 if it isn't at hand)."""
        if not len(self.words):
            return np.zeros(len(codes), np.int64), np.full(len(codes), -1)
        at, order = np.empty(len(codes), np.int64), np.argsort(codes)
        at[order] = np.searchsorted(self.words, codes[order])  # in order, neighbours end close together
        at = np.minimum(at, len(self.words) - 1)
        known = self.words[at] == codes
        unit = self.place[at] + 1
        return np.where(known & (unit < len(self.before)), unit, 0), np.where(known, self.counts[at], -1)

    def contexts(self, units: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The units one and two before each token; ends stand before a text."""
        end = int(self.look_up(_END)[0][0])
        starts = np.cumsum(counts) - counts
        last, second = np.roll(units, 1), np.roll(units, 2)
        last[starts] = second[starts] = end
        second[starts[counts > 1] + 1] = end
        return last, second

    def log_probabilities(self, units: np.ndarray, last: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Natural log of P(unit | the two before), normalised over all units."""
        context, row = np.unique(second * len(self.before) + last, return_inverse=True)
        second, last = np.divmod(context, len(self.before))
        hidden = np.ones((len(context), SIZE + 1), np.float32)  # the last column meets the bias
        hidden[:, :SIZE] = self.before[last] * self.weights[0] + self.before[second] * self.weights[1]
        classes = self.class_of(units)
        result = np.einsum("ij,ij->i", hidden.take(row, 0), self.heads.take(classes, 0))
        total = np.empty(len(context), np.float32)
        for at in range(0, len(context), ROWS):
            total[at:at + ROWS] = _log_sum(hidden[at:at + ROWS] @ self.heads.T)
        result -= total[row]
        order = np.argsort(classes, kind="stable")
        order = order[np.searchsorted(classes[order], self.side):]
        for own in np.split(order, np.nonzero(np.diff(classes[order]))[0] + 1) if len(order) else []:
            start, stop = self.starts[classes[own[0]]:][:2]
            for at in range(0, len(own), ROWS):
                some = own[at:at + ROWS]
                scores = hidden.take(row[some], 0) @ self.after[start:stop].T
                result[some] += scores[np.arange(len(some)), units[some] - start] - _log_sum(scores)
        return result


def _log_sum(scores: np.ndarray) -> np.ndarray:
    """log(sum(exp(row))) of each row."""
    with np.errstate(over="ignore", divide="ignore"):
        total = np.exp(scores) @ np.ones(scores.shape[1], np.float32)
        result = np.log(total)
    extreme = ~((total > 1e-20) & (total < 1e30))
    if extreme.any():  # beyond what single precision holds without a shift
        top = scores[extreme].max(1, keepdims=True)
        result[extreme] = np.log(np.exp(scores[extreme] - top).sum(1)) + top[:, 0]
    return result


class Trainer:
    """Noise-contrastive steps from a model's parameters; counts how often each row of them was met."""

    def __init__(self, model: LanguageModel, rate: float, seed: int):
        self.model, self.rate, self.rng = model, rate, np.random.default_rng(seed)
        self.own = [p.copy() for p in (model.before, model.after, model.heads, model.weights)]
        self.squares = [np.full_like(p, 1e-3) for p in self.own]
        self.met = [np.zeros(len(p), np.float32) for p in self.own]
        self.noise = np.exp(model.heads[:, SIZE].astype(float))
        if model.n_tokens:  # of classes, by the counts of their words
            share = np.append(0, np.sort(model.counts)[::-1][:len(model.before) - 1])
            share[0] = max(1, model.n_tokens - share.sum())
            self.noise = np.add.reduceat(share.astype(float), model.starts[:-1])
        self.noise /= self.noise.sum()
        self.log_noise = np.log(NOISE * self.noise).astype(np.float32)

    def _add(self, which: int, index: np.ndarray, rows: np.ndarray, met: np.ndarray | None = None) -> None:
        """One adaptive step along rows[k] for parameters index[k], which may repeat; met[k] tokens (1 by default) are summed in a row."""
        order = np.argsort(index)
        index = index[order]
        starts = np.append(0, np.nonzero(np.diff(index))[0] + 1)
        found, times = index[starts], np.diff(np.append(starts, len(index)))
        step, again = rows.take(order[starts], 0), times > 1
        if again.any():  # summing costs more than copying, and most rows come once
            ends = np.cumsum(times[again])
            step[again] = np.add.reduceat(rows.take(order[np.repeat(again, times)], 0), ends - times[again])
        squares = self.squares[which].take(found, 0) + step * step
        self.squares[which][found] = squares
        step *= self.rate
        step /= np.sqrt(squares)
        self.own[which][found] = self.own[which].take(found, 0) + step
        self.met[which][found] += times if met is None else np.add.reduceat(met[order], starts)

    def learn(self, units: np.ndarray, last: np.ndarray, second: np.ndarray) -> None:
        """One step on a batch of tokens and the two before each. Tokens of a class share the noise words inside it."""
        before, after, heads, weights = self.own
        order = np.argsort(units)
        units, last, second = units[order], last[order], second[order]  # so that every class lies in a row
        near, far = before.take(last, 0), before.take(second, 0)
        hidden = np.ones((len(units), SIZE + 1), np.float32)
        hidden[:, :SIZE] = near * weights[0] + far * weights[1]
        classes, false = self.model.class_of(units), self.rng.choice(len(heads), NOISE, p=self.noise)
        firsts = np.append(0, np.nonzero(np.diff(classes))[0] + 1)
        true, noise = heads.take(classes, 0), heads[false]
        up = _surprise(np.einsum("ij,ij->i", hidden, true) - self.log_noise[classes])
        down = -_surprise(self.log_noise[false] - hidden @ noise.T)
        to_hidden = up[:, None] * true + down @ noise
        steps = [(2, np.append(classes[firsts], false), np.concatenate([np.add.reduceat(up[:, None] * hidden, firsts), down.T @ hidden]),
                  np.append(np.diff(np.append(firsts, len(units))), np.ones(NOISE, int)))]
        inside = np.searchsorted(units, self.model.side)
        if inside < len(units):
            units, own, firsts = units[inside:], hidden[inside:], firsts[firsts >= inside] - inside
            start, stop = self.model.starts[classes[inside:][firsts]], self.model.starts[classes[inside:][firsts] + 1]
            times = np.diff(np.append(firsts, len(units)))
            false = start[:, None] + (self.rng.random((len(start), NOISE_INSIDE)) * (stop - start)[:, None]).astype(np.int64)
            true, noise = after.take(units, 0), np.repeat(after.take(false, 0), times, 0)
            log_noise = np.repeat(np.log(NOISE_INSIDE / (stop - start)).astype(np.float32), times)
            up = _surprise(np.einsum("ij,ij->i", own, true) - log_noise)
            down = -_surprise(log_noise[:, None] - np.einsum("ij,ikj->ik", own, noise))
            to_hidden[inside:] += up[:, None] * true + np.einsum("ik,ikj->ij", down, noise)
            of_noise = np.add.reduceat((down[:, :, None] * own[:, None]).reshape(len(own), -1), firsts)
            steps.append((1, np.append(units, false), np.concatenate([up[:, None] * own, of_noise.reshape(-1, SIZE + 1)])))
        to_hidden = to_hidden[:, :SIZE]
        steps.append((0, np.append(last, second), np.concatenate([to_hidden * weights[0], to_hidden * weights[1]])))
        steps.append((3, np.arange(2), np.stack([np.einsum("ij,ij->j", to_hidden, near), np.einsum("ij,ij->j", to_hidden, far)])))
        for step in steps:
            self._add(*step)

    def read(self, texts: list[str | None], passes: int, part: int = 0, parts: int = 1) -> None:
        """Steps on every token, `passes` times on each; or on those of one of the parts into which whole texts are dealt out."""
        if parts > 1:
            texts = [text for text in texts if xxhash.xxh3_64_intdigest(text or "") % parts == part]
        codes, counts = token_codes(texts)
        units = self.model.look_up(codes)[0]
        last, second = self.model.contexts(units, counts)
        order = self.rng.permuted(np.tile(np.arange(len(units)), (passes, 1)), axis=1).ravel()
        for at in range(0, len(order), BATCH):
            some = order[at:at + BATCH]
            self.learn(units[some], last[some], second[some])


def _surprise(scores: np.ndarray) -> np.ndarray:
    """1 - sigmoid, shared out over a batch: how wrong it was to doubt a true word, or with the sign turned, to believe a false one."""
    result = np.tanh(scores * 0.5)
    result -= 1
    result *= -0.5 / BATCH
    return result


def _averages(texts: DataFrame, model: LanguageModel, passes: int, part: int) -> LanguageModel:
    """The model after every task has learned its own texts' tokens of one round; each row of parameters is averaged by how often a task met it."""
    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(model, RATE / (part + 1), (part << 32) + TaskContext.get().partitionId())
        for some in text_slices(batches):
            trainer.read(some.column("text").to_pylist(), passes, part, ROUNDS)
        for which, (own, met) in enumerate(zip(trainer.own, trainer.met)):
            for at in range(0, len(own), BLOCK):
                weight = met[at:at + BLOCK, None]
                if weight.any():
                    rows = np.hstack([own[at:at + BLOCK] * weight, weight])
                    yield pa.RecordBatch.from_arrays([pa.array([which], pa.int32()), pa.array([at], pa.int64()), pa.array([rows.tobytes()])],
                                                     ["which", "at", "rows"])

    def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for which, at, rows in zip(*(column.to_pylist() for column in batch.columns)):
                sums[which, at] = sums.get((which, at), 0) + np.frombuffer(rows, np.float32).astype(float)
        for (which, at), rows in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([which], pa.int32()), pa.array([at], pa.int64()),
                                              pa.array([rows.astype(np.float32).tobytes()])], ["which", "at", "rows"])

    schema = "which int, at long, rows binary"
    parameters = [p.copy() for p in (model.before, model.after, model.heads, model.weights)]
    for r in texts.mapInArrow(learned, schema).repartition("which", "at").mapInArrow(averaged, schema).collect():
        own = parameters[r.which]
        rows = np.frombuffer(r.rows, np.float32).reshape(-1, own.shape[1] + 1)
        met = rows[:, -1] > 0
        own[r.at:r.at + BLOCK][met] = rows[met, :-1] / rows[met, -1:]
    return replace(model, **dict(zip(("before", "after", "heads", "weights"), parameters)))


def fit_language_model(docs: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """The model of all texts of docs, and the count of every word (word, n)."""
    ensure_checkpoint_dir(docs)
    texts = docs.select("text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found, n = np.unique(token_codes(part.column("text").to_pylist())[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n, pa.int64())], ["word", "n"])

    words = texts.mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    n_tokens, n_words = words.select(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    steps = words.groupBy(F.floor(F.log2("n") * 16).alias("step")).count().orderBy(F.desc("step")).collect()  # by frequency
    enough = np.searchsorted(np.cumsum([s["count"] for s in steps]), max(AT_HAND, GROWTH * n_tokens ** 0.25), side="right")
    least = steps[enough - 1].step if enough else np.inf
    top = words.where(F.floor(F.log2("n") * 16) >= F.lit(float(least))).collect()
    top.sort(key=lambda r: (-r.n, r.word))
    model = LanguageModel.untrained(n_tokens, n_words, np.array([r.word for r in top], np.int64), np.array([r.n for r in top], np.int64))
    for k in range(ROUNDS if n_tokens else 0):
        model = _averages(texts.coalesce(-(-n_tokens // TASK_TOKENS)), model, -(-LEAST_LEARNED // n_tokens), k)
    return model, words


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every row after learning from those that are not held_out.

    Tokens are words in ASCII lower case and a text's end. Returns doc_id,
    held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by add-one word frequencies) and score
    (log10 probability by the model). NULL texts count as empty; repeated rows are scored each;
    without any text to learn from, all words are equally unknown.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model, words = fit_language_model(docs.where("NOT held_out"))
    with_vectors = model.place < len(model.before) - 1
    others, other_words = model.n_tokens - int(model.counts[with_vectors].sum()), model.n_words - int(with_vectors.sum())

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and one for each of its words whose count isn't at hand."""
        next_row = TaskContext.get().partitionId() << 36
        for part in text_slices(batches):
            codes, sizes = token_codes(part.column("text").to_pylist())
            units, counts = model.look_up(codes)
            starts = np.cumsum(sizes) - sizes
            sums = lambda values: np.add.reduceat(values.astype(float), starts)
            log_counts = np.log10(np.maximum(counts, 0) + 1)
            tokens = np.stack([units, *model.contexts(units, sizes)])
            own = np.concatenate([model.log_probabilities(*tokens[:, at:at + STRETCH]) for at in range(0, len(units), STRETCH)]) / np.log(10)
            own = own + (units == 0) * (log_counts - np.log10(others + other_words + 1))
            rows = next_row + np.arange(len(sizes))
            next_row += len(sizes)
            rare = counts < 0
            owner, word = np.repeat(rows, sizes)[rare], codes[rare]
            n = len(owner)
            numbers = lambda values, kind: pa.concat_arrays([pa.array(values, kind), pa.nulls(n, kind)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([rows, owner])), pa.array(np.concatenate([rows * 0x9E3779B1, word])),
                 pa.array(np.repeat([False, True], [len(rows), n])),
                 pa.concat_arrays([part.column("doc_id"), pa.nulls(n, pa.int64())]),
                 pa.concat_arrays([part.column("held_out"), pa.nulls(n, pa.bool_())]), numbers(sizes, pa.int64()),
                 numbers(sums(counts > 0).astype(np.int64), pa.int64()), numbers(sums(log_counts), pa.float64()),
                 numbers(sums(own), pa.float64())],
                ["row", "word", "rare", "doc_id", "held_out", "n_tokens", "n_known", "base", "own"])

    rows = docs.mapInArrow(scored, "row long, word long, rare boolean, doc_id long, held_out boolean, n_tokens long, "
                                   "n_known long, base double, own double")
    joined = rows.join(words, "word", "left").withColumn("n", F.when(F.col("rare"), F.coalesce("n", F.lit(0))))
    rarer = F.coalesce(F.sum(F.log10(F.col("n") + 1)), F.lit(0.0))
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.count(F.when(F.col("n") > 0, 1))).alias("n_known"), F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.sum("base") + rarer - F.sum("n_tokens") * float(np.log10(model.n_tokens + model.n_words + 1))).alias("base_score"),
        (F.sum("own") + rarer).alias("score")).drop("row")
