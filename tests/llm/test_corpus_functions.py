"""The corpus operators' cores against brute-force versions on small rows."""

import random
import time
from collections import Counter

import numpy as np
import pytest

from carestar.llm import languages, license_notices, licenses, mixing, near_duplicates, nearest, neural_lm, packing, repetition, token_counts, token_files, tokens

#: Made up for the test: white space of every kind, contractions, long runs, other scripts, a special token's string.
ODD_TEXTS = ["", " ", "  a", "a  b\n\nc", "a\n", "it's we're 'll x'", "a\0b", "\xa0\n\nb a\xa0 b", "\t\tx ", "日本 語　です", "<|endoftext|>",
             "é" * 3000, None]


def encoded(text):
    return tokens.load_tokenizer().encode(text or "", add_special_tokens=False).ids


def test_ids_equal_encoding_every_text_whole():
    ids, counts = tokens.encode_texts(ODD_TEXTS * 2)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [encoded(t) for t in ODD_TEXTS * 2]


def test_common_texts_split_faster_and_alike():
    near = [chr(k) for k in range(0x10000) if not 0xD800 <= k < 0xE000]
    random.Random(4).shuffle(near)
    for text in ("".join(near), " ".join(near), "a".join(near), "1 ".join(near), "".join(near) + "\U00020000 \U0001D7CE\U0001F600"):
        assert sum(tokens.pre_tokens(text), []) == tokens.PRE_TOKEN.findall(text)
    text, seconds = "Some words, 12 of them; é and ñ too.\n" * 20_000, []
    for split in (tokens.PRE_TOKEN.findall, lambda t: list(tokens.pre_tokens(t))):
        began = time.process_time()
        split(text)
        seconds.append(time.process_time() - began)
    assert seconds[1] < 0.75 * seconds[0]


def test_long_texts_are_encoded_in_stretches(monkeypatch):
    rnd = random.Random(1)
    text = "".join(rnd.choices(["word", " ", "  ", "\n", "'re", "é", "12", "!?", "a" * 40], k=3000))
    for reach in (1, 7, 1000):
        monkeypatch.setattr(tokens, "SLICE_BYTES", reach)
        assert tokens.encode_texts([text])[0].tolist() == encoded(text)


def test_tree_follows_random_edits(monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF", 3)
    rnd = random.Random(3)
    pieces = ["a", "b", " ", "  ", "\n", "'", "s", "re", "é", "1", ".", "日", "\t", "word ", " the"]
    for _ in range(200):
        text = "".join(rnd.choices(pieces, k=rnd.randint(0, 100)))
        split = tokens.PRE_TOKEN.findall(text)
        leaves = np.array([(len(p), len(encoded(p))) for p in split]).reshape(-1, 2)
        tree = token_counts.TokenTree.of_leaves(np.add.reduceat(leaves, np.arange(0, len(split), 3)) if split else leaves)
        for _ in range(4):
            edits, at, expected = [], 0, ""
            for start in sorted(rnd.randint(0, len(text)) for _ in range(rnd.choice([1, 1, 2, 9]))):
                if start >= at:
                    end = min(len(text), start + rnd.choice([0, 1, 3, 20]))
                    edits.append((start, end, "".join(rnd.choices(pieces, k=rnd.randint(0, 4)))))
                    expected += text[at:start] + edits[-1][2]
                    at = end
            expected += text[at:]
            text, _ = tree.edit(text, edits)
            assert text == expected and tree.tokens == len(encoded(text))
            assert tree.nodes[1].tolist() == tree.nodes[len(tree.nodes) // 2:].sum(0).tolist()


def test_time_of_edits_grows_with_the_text():
    line = "a line of a log file that comes again\n"
    seconds = []
    for n in (4000, 40_000):  # every other line goes
        text = "".join(f"{i} {line}{line}" for i in range(n))
        edits = [(e["start"], e["end"], e["text"]) for e in token_counts.cut_repeated_lines(text)]
        assert len(edits) == n - 1
        split = token_counts.PRE_TOKEN.findall(text)
        lengths = np.fromiter(map(len, split), np.int64)
        leaves = np.stack([lengths, tokens.encode_pieces(split)[1]], 1)
        tree = token_counts.TokenTree.of_leaves(np.add.reduceat(leaves, np.arange(0, len(split), token_counts.LEAF)))
        began = time.process_time()
        edited, _ = tree.edit(text, edits)
        seconds.append(time.process_time() - began)
        assert tree.tokens == tokens.encode_texts([edited])[1][0]
    assert seconds[1] < 30 * seconds[0]


def test_repeated_passages_match_brute_force():
    rnd = random.Random(5)
    for _ in range(300):
        words = [rnd.randint(0, rnd.choice([1, 3, 8])) for _ in range(rnd.randint(0, 40))]
        grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        inside = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(5)}
        longest = max((k for k in range(5, len(words)) if max(
            Counter(tuple(words[i:i + k]) for i in range(len(words) - k + 1)).values()) > 1), default=0)
        found = repetition.repeated_passages(np.array(words, np.int64))
        assert (repetition.covered(found), found.max(initial=0)) == (len(inside), longest)


@pytest.mark.parametrize("bits", [5, 16, 17, 24, 31])
def test_packed_ids_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_files.unpack(packed, bits, 0, 1001) == ids).all()
    assert (token_files.unpack(packed, bits, 13, 500) == ids[13:500]).all()


def test_cuts_leave_little_room():
    for n in range(1, 5000):
        lengths = packing.cuts(n, 2048)
        assert sum(lengths) == n and all(2048 % length <= 64 for length in lengths)


def test_water_fill():
    assert mixing.water_fill([10, 100, 50], [3, 1, 2], 240, 2) == [20, 120, 100]
    assert mixing.water_fill([0, 10], [1, 1], 15, 2) == [0, 15]
    assert mixing.water_fill([], [], 0, 2) == []


def test_nearest_in_block_with_ties():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16))
    vectors[500:900] = vectors[7]
    ids, queries = np.arange(3000), np.arange(0, 3000, 50)
    row, column, score = nearest.best_in_block(queries, vectors[queries], ids, vectors, 5)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for k, q in enumerate(queries):
        cosines = np.round(unit @ unit[q], 12)
        cosines[q] = -9
        assert column[row == k].tolist() == np.lexsort((ids, -cosines))[:5].tolist()


def test_licenses_also_with_changes():
    text = "é Licensed under the Apache Licence, Version 2.0.\nSomething else. Released under the MIT License. End"
    found = licenses.scan(text)
    assert [m["license"] for m in found] == ["Apache-2.0", "MIT"]
    assert all(text[m["start"]:m["end"]] == m["matched_text"] for m in found)
    assert licenses.scan("the license of this text is not named") == licenses.scan(None) == []


def test_every_notice_is_told_from_its_relatives():
    for license_, text, _ in license_notices.NOTICES:
        assert [m["license"] for m in licenses.scan(f"Some words before. {text} Some words after.")] == [license_]


def test_notice_around_a_page_header_and_denied_licenses():
    mit = next(text for name, text, _ in license_notices.NOTICES if name == "MIT" and len(text) > 99)
    words = mit.split()
    header = "page 12 of 40 the project's handbook printed in spring by its own authors".split()
    for cut in (20, 45, 70):
        found = licenses.scan(" ".join(words[:cut] + header + words[cut:]))
        assert [(m["license"], m["matched_words"]) for m in found] == [("MIT", len(words))]
    assert licenses.scan("This work is not licensed under the MIT License.") == []
    assert licenses.scan("Released under the BSD License.") == []


@pytest.mark.parametrize("n_words", [0, 1, 2, 5, 17, 1000])
def test_probabilities_sum_to_one_and_match_brute_force(n_words):
    rng = np.random.default_rng(n_words)
    counts = np.sort(rng.integers(5, 900, n_words))[::-1]
    model = neural_lm.LanguageModel.untrained(int(counts.sum()) + 30, n_words + 20, rng.permutation(n_words), counts)
    n = len(model.before)
    assert n == n_words + 1
    by_frequency = np.exp(neural_lm.replace(model, before=model.before * 0).log_probabilities(np.arange(n), *np.zeros((2, n), int)))
    assert by_frequency == pytest.approx(np.append(30, counts) / model.n_tokens, rel=1e-3)
    model.after[:], model.heads[:] = rng.normal(0, 1, model.after.shape), rng.normal(0, 1, model.heads.shape)
    last, second = n // 2, n - 1
    found = np.exp(model.log_probabilities(np.arange(n), np.full(n, last), np.full(n, second)))
    hidden = np.append(model.before[last] * model.weights[0] + model.before[second] * model.weights[1], 1)
    of_class, inside = np.exp(model.heads @ hidden), np.exp(model.after @ hidden)
    expected = []
    for k, (start, stop) in enumerate(zip(model.starts, model.starts[1:])):
        expected += list(of_class[k] / of_class.sum() * inside[start:stop] / inside[start:stop].sum())
    assert found == pytest.approx(expected, rel=1e-3) and found.sum() == pytest.approx(1, abs=1e-4)


def test_rare_words_learn_what_stands_before_them():
    # Made up for the test: each of 400 words is always followed by its own partner.
    rnd = random.Random(6)
    texts = [" ".join(f"a{k} b{k}" for k in rnd.choices(range(400), k=50)) for _ in range(600)]
    codes, sizes = neural_lm.token_codes(texts)
    words, counts = np.unique(codes, return_counts=True)
    order = np.argsort(-counts)
    model = neural_lm.LanguageModel.untrained(len(codes), len(words), words[order], counts[order])
    trainer = neural_lm.Trainer(model, 1.0, 1)
    trainer.read(texts, 20)
    trained = neural_lm.replace(model, **dict(zip(("before", "after", "heads", "weights"), trainer.own)))
    units = model.look_up(codes)[0]
    score = [m.log_probabilities(units, *m.contexts(units, sizes)).mean() for m in (model, trained)]
    assert score[1] > score[0] + 1


def test_training_learns_from_every_token():
    texts = [" ".join(f"w{n}" for n in range(k)) for k in (0, 1, 2, 9, 5000)] + [None]
    codes, sizes = neural_lm.token_codes(texts)
    words, counts = np.unique(codes, return_counts=True)
    model = neural_lm.LanguageModel.untrained(len(codes), len(words), words, counts + neural_lm.LEAST_COUNT)
    learned = []
    trainer = neural_lm.Trainer(model, 1.0, 1)
    trainer.learn = lambda *tokens: learned.append(np.stack(tokens))
    for part in range(neural_lm.ROUNDS):
        trainer.read(texts, 3, part, neural_lm.ROUNDS)
    units = model.look_up(codes)[0]
    expected = np.stack([units, *model.contexts(units, sizes)])
    assert sorted(np.hstack(learned).T.tolist()) == sorted(expected.T.tolist() * 3)


def test_each_round_splits_only_its_own_texts(monkeypatch):
    texts = [f"text number {k}" for k in range(100)] + [None]
    codes, sizes = neural_lm.token_codes(texts)
    words, counts = np.unique(codes, return_counts=True)
    trainer = neural_lm.Trainer(neural_lm.LanguageModel.untrained(len(codes), len(words), words, counts), 1.0, 1)
    split, whole = [], neural_lm.token_codes
    monkeypatch.setattr(neural_lm, "token_codes", lambda some: split.extend(some) or whole(some))
    for part in range(neural_lm.ROUNDS):
        trainer.read(texts, 1, part, neural_lm.ROUNDS)
    assert sorted(split, key=str) == sorted(texts, key=str)


def test_shingles_and_similarity():
    a = near_duplicates.shingles("A b c d e f", 5)
    assert len(a) == 2 and (a == near_duplicates.shingles("a B  c\nd e f", 5)).all()
    assert len(near_duplicates.shingles("a b", 5)) == 1 and len(near_duplicates.shingles(" ", 5)) == 0
    assert near_duplicates.similar_sets(np.arange(9), np.arange(1, 10), 80) and not near_duplicates.similar_sets(np.arange(9), np.arange(2, 11), 80)


def test_parities_never_overrate_a_difference():
    rng = np.random.default_rng(3)
    for size, only in ((5, 1), (200, 60), (250, 10), (3000, 900)):
        a = np.unique(rng.integers(0, 1 << 63, size + only).astype(np.uint64))
        found = near_duplicates.least_difference(near_duplicates.parities(a), near_duplicates.parities(a[only:]))
        assert only / 2 <= found <= only


def test_language_needs_a_letter():
    assert languages.has_letter("12 é") and not languages.has_letter("12 ... !") and not languages.has_letter(None)


def test_blocks_of_a_shingle_give_the_pairs_of_all_its_documents():
    rng = np.random.default_rng(5)
    n, percent = 400, 80
    size = np.sort(rng.integers(20, 60, n))
    rest, label = size - rng.integers(0, 5, n), rng.integers(0, 30, n)
    node = rng.permutation(n)

    def likely(x, y):
        return (label[x] != label[y] and 100 * min(size[x], size[y]) >= percent * max(size[x], size[y])
                and (100 + percent) * min(rest[x], rest[y]) >= percent * (size[x] + size[y]))

    expected = {tuple(sorted((int(node[x]), int(node[y])))) for x in range(n) for y in range(x) if likely(x, y)}
    block, found = np.arange(n) // 150, set()
    for low in range(3):
        for high in range(low, 3):
            cell = np.nonzero((block == low) | (block == high))[0]
            pairs = near_duplicates.sharing_pairs(np.zeros(len(cell), int), *(x[cell] for x in (node, label, size, rest)), percent, block[cell])
            found |= set(map(tuple, pairs.tolist()))
    whole = near_duplicates.sharing_pairs(np.zeros(n, int), node, label, size, rest, percent)
    assert found == set(map(tuple, whole.tolist()))
    assert expected <= found


def test_short_parities_never_overrate_a_difference():
    rng = np.random.default_rng(6)
    sets = [np.unique(rng.integers(0, 1 << 63, k).astype(np.uint64)) for k in (1, 40, 3000, 9000)]
    short = near_duplicates.short_parities([near_duplicates.parities(s) for s in sets])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            assert np.bitwise_count(short[i] ^ short[j]).sum() <= len(np.setxor1d(a, b))
