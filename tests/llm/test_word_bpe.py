"""Word tokens against the tokenizer's own encoding and decoding of every text whole."""

import random

import numpy as np

from carestar.llm import word_bpe

#: Made up for the test: cases, white space, composed letters, strings of special tokens and parts of them.
ODD_TEXTS = ["", None, " \n ", "It's WE'RE 'll 12", "é J̌ İ ΣΣ 가", "a\x1cb\x85c　d", "x<|endoftext|>Y <|startoftext|",
             "=='s==", "日本語です", "\U0001f600‍"]


def whole(text):
    return word_bpe.load_tokenizer().whole.encode(text or "", add_special_tokens=False).ids


def long_runs():
    """Texts without white space: one letter, random letters, other scripts, repeated words, symbols and specials."""
    rnd = random.Random(1)
    words = ["the", "ing", "ation", "inter", "n", "ss", "é", "日", "er"]
    runs = ["a" * 5001, "".join(rnd.choices("ACGT", k=6000)), "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=7000))]
    runs += ["".join(rnd.choices(words, k=900)) for _ in range(30)]
    return runs + [runs[3] + "<|endoftext|>" + runs[4] + "'s" + "=" * 300 + "1" * 80]


def test_ids_equal_encoding_every_text_whole(monkeypatch):
    for piece in (4096, 64, 5):
        monkeypatch.setattr(word_bpe, "PIECE", piece)
        word_bpe.load_tokenizer.cache_clear()
        texts = ODD_TEXTS + long_runs() + [" ".join(long_runs()[:5])]
        ids, counts = word_bpe.encode_texts(texts)
        at = 0
        for text, n in zip(texts, counts):
            assert ids[at:at + n].tolist() == whole(text)
            at += n


def test_every_latin_character():
    texts = [f"A{chr(c)}B {chr(c)}'s" for c in range(0x250)]
    ids, counts = word_bpe.encode_texts(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [whole(text) for text in texts]


def test_documents_round_trip(spark):
    rows = [(k, text, "x") for k, text in enumerate(ODD_TEXTS)] + [(None, "no id", "x"), (1, "again", "x"), (1, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    tokenizer = word_bpe.load_tokenizer().whole
    got = word_bpe.decode_documents(word_bpe.encode_documents(docs)).collect()
    assert sorted((r.doc_id or -1, r.ids, r.text) for r in got) == sorted(
        (k or -1, whole(text), tokenizer.decode(whole(text), skip_special_tokens=False)) for k, text, _ in rows)
    assert word_bpe.encode_documents(docs.limit(0)).count() == 0
