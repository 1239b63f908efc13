"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from carestar.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def ranked_one_by_one(docs, items, k):
    terms = [(doc_id, Counter(TERM.findall((text or "").translate(UPPER)))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(own) for _, own in terms), sum(own.total() for _, own in terms)
    holding = Counter(term for _, own in terms for term in own)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, own in terms:
            size = 25 + 75 * own.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1))) * (10**9 * own[term] // (1000 * own[term] + 8 * size))
                        for term in TERM.findall((text or "").translate(UPPER)) if term in own)
            if score:
                scores.append((-score, doc_id is None, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("block", [4096, 3])
def test_ranks_equal_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "ITEMS", block)
    monkeypatch.setattr(lexical_search, "CELLS", 50)
    rnd = random.Random(1)
    words = ["a", "B", "b", "Éa", "éa", "x1", "日本", "the", "THE", "c-d", "e_f", "\x1c", "\x85"]
    docs = [(k, rnd.choice([" ", ", ", ""]).join(rnd.choices(words, k=rnd.randint(0, 30)))) for k in range(200)]
    docs += [(7, docs[7][1]), (200, None), (None, "a b the"), (201, "the " * 5000)]
    items = [(k, " ".join(rnd.choices(words, k=rnd.randint(1, 6)))) for k in range(7)] + [(7, None), (8, "-- !"), (9, "nowhere")]
    frame = spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    got = lexical_search.rank_documents(frame, asked, k=4).collect()
    assert sorted(map(tuple, got)) == sorted(ranked_one_by_one(docs, items, 4))
    assert lexical_search.rank_documents(frame.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(frame, asked.limit(0)).count() == 0
