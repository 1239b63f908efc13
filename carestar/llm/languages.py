"""Language identification by the nearest centroid of letter n-grams.

A text becomes the normalised TF-IDF vector of its hashed byte trigrams. Every
language has a few centroids, found by clustering the vectors of a bounded,
balanced sample of labelled documents; the language of the centroid with the
largest cosine wins. A text much further from it than that language's own documents
are is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carestar.llm.tokens import text_slices

DIMENSIONS = 4096
#: Labelled documents of one language that the model is fitted on, about.
SAMPLE = 400
CLUSTERS = 4
#: A text is rejected below this share of the cosine that all but a twentieth of its language's documents reach.
LEAST_SHARE = 0.3
UNKNOWN = "und"

# ASCII letters in lower case; other ASCII characters all count as one separator.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 0 for b in range(256))


def trigram_counts(texts: list[str | None]) -> np.ndarray:
    """Hashed trigram counts of every whole text, one row each; runs of separators have none."""
    rows = np.zeros((len(texts), DIMENSIONS), np.float32)
    for k, text in enumerate(texts):
        codes = np.frombuffer(b"\0%b\0" % (text or "").encode().translate(_LETTERS), np.uint8).astype(np.uint32)
        grams = (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) % DIMENSIONS
        rows[k] = np.bincount(grams, minlength=DIMENSIONS)
    rows[:, 0] = 0
    return rows


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray  # one row per centroid
    owner: np.ndarray  # position in languages of each centroid
    least: np.ndarray  # cosine below which a text is not in the language, for each language

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language of each text, its cosine to the nearest centroid and whether it is rejected.

        Texts without a letter are UNKNOWN with 0 and rejected. A model without languages can't tell
        any other text from them and rejects none.
        """
        known = np.fromiter(map(has_letter, texts), bool, len(texts))
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), ~known
        near = _unit(np.log1p(trigram_counts(texts)) * self.idf) @ self.centroids.T
        best = near.argmax(1)
        found = [self.languages[self.owner[b]] if k else UNKNOWN for b, k in zip(best, known)]
        score = np.where(known, np.clip(near.max(1), 0, 1), 0).astype(float)
        return found, score, ~known | (score < self.least[self.owner[best]])


def _cluster(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Up to k unit centroids by cosine; each start lies furthest from those before."""
    centres = rows[:1]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(1).argmin()]])
    for _ in range(rounds):
        own = (rows @ centres.T).argmax(1)
        centres = _unit(np.stack([rows[own == c].sum(0) if (own == c).any() else centres[c] for c in range(len(centres))]))
    return centres


def _least_cosine(rows: np.ndarray) -> float:
    """The limit for a language by its documents' vectors; each half is compared with the other's centroids."""
    if len(rows) < 2:
        return 0.0
    halves = rows[::2], rows[1::2]
    cosines = [(own @ _cluster(other, CLUSTERS).T).max(1) for own, other in (halves, halves[::-1])]
    return LEAST_SHARE * float(np.percentile(np.concatenate(cosines), 5))


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on about `sample` documents of every non-NULL lang, chosen by a hash of doc_id.

    Rows without text or label don't take part; without any labelled text the
    model knows no language. Only the sample's vectors reach the driver.
    """
    labelled = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & (F.trim("text") != ""))
    counts = labelled.groupBy("lang").count()
    chosen = (labelled.join(F.broadcast(counts), "lang")  # one row per language
              .where(F.pmod(F.xxhash64("doc_id", "text"), F.col("count")) < sample).select("text", "lang"))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = np.log1p(trigram_counts(part.column("text").to_pylist())).astype(np.float16)
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([r.tobytes() for r in rows], pa.binary())],
                                             ["lang", "vector"])

    found = sorted(chosen.mapInArrow(vectors, "lang string, vector binary").collect())
    languages = sorted({row.lang for row in found})
    if not found:
        return LanguageModel([], np.zeros(0), np.zeros((0, 0)), np.zeros(0, int), np.zeros(0))
    rows = np.stack([np.frombuffer(row.vector, np.float16) for row in found]).astype(np.float32)
    label = np.array([languages.index(row.lang) for row in found])
    idf = np.log((1 + len(rows)) / (1 + (rows > 0).sum(0))).astype(np.float32) + 0.1
    rows = _unit(rows * idf)
    centres = [_cluster(rows[label == k], CLUSTERS) for k in range(len(languages))]
    mixed = np.random.default_rng(5).permutation(len(rows))  # they are sorted by their vectors
    least = np.array([_least_cosine(rows[mixed][label[mixed] == k]) for k in range(len(languages))])
    return LanguageModel(languages, idf, np.vstack(centres), np.repeat(np.arange(len(languages)), [len(c) for c in centres]), least)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (cosine, 0 to 1) and rejected of every row.

    Texts without a letter (NULL and empty ones too) are UNKNOWN with score 0
    and rejected. Repeated rows all stay; only doc_id and text are read.
    """
    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found, score, rejected = model.predict(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.string()), pa.array(score),
                                              pa.array(rejected)], ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select("doc_id", "text").mapInArrow(
        predicted, "doc_id long, lang_pred string, score double, rejected boolean")


def drop_unknown_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows whose text is near one of the model's languages, with all their columns.

    If the model has none, all texts with a letter stay.
    """
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield part.filter(pa.array(~model.predict(part.column("text").to_pylist())[2]))

    return docs.mapInArrow(kept, docs.schema)
