"""Corpus operators as Spark jobs: odd rows, empty tables, clashing columns, copies and held-out accuracy."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carestar.llm import (jobs, languages, licenses, mixing, near_duplicates, nearest, neural_lm, packing, repetition, token_counts,
                          token_files)
from carestar.session import scratch_path
from conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string, n_tokens string"


def made_up(spark, rows):
    """Rows of (doc_id, text, lang, source) with columns whose names the operators also use."""
    return spark.createDataFrame([(*row, 1, "x", None, "z") for row in rows], SCHEMA)


def sentence(rnd, n=120):
    return " ".join("".join(rnd.choices("abcdefgh", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Made up for the test: NULLs in every column, empty and very long texts, repeated rows."""
    rnd = random.Random(1)
    text = sentence(rnd)
    rows = [(1, text, "en", "a"), (1, text, "en", "a"), (2, text + " end", None, None), (3, None, "en", "a"), (4, "", None, "b"),
            (None, sentence(rnd), None, "b"), (5, sentence(rnd, 40000), "fr", "b"), (6, "!!! 12", "fr", None)]
    return made_up(spark, rows)


OPERATORS = {
    "counts": lambda d: token_counts.apply_edits(token_counts.token_trees(d), token_counts.cut_repeated_lines),
    "copies": near_duplicates.near_duplicates,
    "languages": lambda d: languages.identify_languages(d, languages.fit_languages(d)),
    "repetition": repetition.repetition_measures,
    "mix": mixing.plan_mix,
    "scores": lambda d: neural_lm.score_texts(d, F.col("doc_id") == 1),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_document_however_odd(spark, odd, name):
    assert OPERATORS[name](odd).count() == odd.count()
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_edits_from_a_column(spark):
    trees = token_counts.token_trees(made_up(spark, [(1, "one two three", None, None), (2, None, None, None)]))
    edits = F.expr("array(struct(0 AS start, 0 AS end, 'so ' AS text))")
    got = {r.doc_id: (r.text, r.n_tokens) for r in token_counts.apply_edits(trees, edits).collect()}
    assert got == {1: ("so one two three", 4), 2: ("so ", 2)}


def test_near_copies_share_a_component(spark):
    rnd = random.Random(2)
    base = sentence(rnd, 200).split()
    rows = []
    for k in range(300):  # copies of one text, each with some words changed; then texts of their own
        words = list(base)
        for _ in range(k % 4):
            words[rnd.randrange(200)] = "changed"
        rows.append((k, " ".join(words), None, None))
    rows += [(k, sentence(rnd), None, None) for k in range(300, 340)]
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(made_up(spark, rows)).collect()}
    sets = {k: near_duplicates.shingles(text, 5) for k, text, _, _ in rows}
    label = {k: k for k in sets}
    for _ in range(4):
        for k in sets:
            label[k] = min(label[j] for j in sets if j == k or near_duplicates.similar_sets(sets[k], sets[j], 80))
    assert {k: r.component_id for k, r in found.items()} == label
    kept = near_duplicates.drop_near_duplicates(made_up(spark, rows + rows[:3]))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label.values()))


@pytest.mark.parametrize("texts", [150, 600])
def test_copies_inside_a_template_family_are_found(spark, texts):
    rnd = random.Random(texts)
    base = sentence(rnd, 1600).split()
    rows, slots = [], range(3, 1595, 6)
    for k in range(0, texts, 2):  # two texts share 82 percent with each other and 74 with all others
        same = {at: f"pair{k}" for at in rnd.sample(slots, 8)}
        for own in (k, k + 1):
            new = same | {at: f"own{own}" for at in rnd.sample([s for s in slots if s not in same], 16)}
            rows.append((own, " ".join(new.get(at, word) for at, word in enumerate(base)), None, None))
    found = near_duplicates.near_duplicates(made_up(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k - k % 2 for k in range(texts)}


def test_token_files_round_trip(spark, odd):
    from test_corpus_functions import encoded
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(odd.repartition(3), path, 2)
    at = 0
    texts = sorted(((r.doc_id or 0, r.text or "") for r in odd.collect()), key=lambda r: r[0])
    for (doc_id, text), row in zip(texts, token_files.read_token_files(spark, path).orderBy("start").collect()):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ((row.doc_id or 0), row.start, ids) == (doc_id, at, encoded(text) + [2])
        at += len(ids)
    assert [x.tolist() for x in token_files.read_document(spark, path, 2)] == [encoded(next(t for k, t in texts if k == 2)) + [2]]


def test_packing_places_every_id_once(spark, odd):
    pieces = packing.pack_sequences(odd.where("doc_id IS NOT NULL").distinct(), 1).toPandas()
    for _, own in pieces.sort_values("start").groupby("doc_id"):
        assert own.length.sum() == own.doc_tokens.iloc[0] and (own.start == own.length.cumsum() - own.length).all()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.length.sum() <= 2048 and (own.offset == own.length.cumsum() - own.length).all()


def test_mix_meets_its_targets_to_the_word(spark):
    rnd = random.Random(4)
    docs = made_up(spark, [(k, sentence(rnd, rnd.randint(1, 60)), None, rnd.choice(["a", "a", "b", None])) for k in range(300)])
    taken = "passes * size + part"
    for r in mixing.plan_mix(docs).groupBy("doc.source").agg(F.expr(f"sum({taken})").alias("n"), F.first("target").alias("t")).collect():
        assert abs(r.n - r.t) <= 0.5
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    words = mixed.select(F.sum(mixing.words_in(F.col("text")))).first()[0]
    assert words == mixing.plan_mix(docs).selectExpr(f"sum({taken})").first()[0]


def test_nearest_leaves_out_broken_vectors(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.1]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [None, 1.0]), (6, [1.0, 0.0, 0.0]),
            (None, [1.0, 0.0]), (7, [0.0, 1.0]), (1, [2.0, 0.1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest_vectors(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(0, 1, 1), (0, 2, 7)]
    assert nearest.nearest_vectors(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_held_out_documents(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    guessed = jobs.document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert guessed.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    scores = jobs.text_probabilities(spark, folder).where("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    assert scores[0] > scores[1]


def test_languages_never_learned_are_rejected(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    model = languages.fit_languages(docs.where("doc_id % 2 = 0"))
    rnd = random.Random(4)
    others = ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
              "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
              "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
              "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心。",
              " ".join("".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(100))]
    assert model.predict(others)[2].all()
    own = [r.text for r in docs.where("doc_id % 2 = 1 AND lang IS NOT NULL AND length(text) > 20").collect()]
    assert model.predict(own)[2].mean() < 0.01


def test_without_labels_texts_with_letters_stay(spark):
    docs = made_up(spark, [(1, "some words", None, None), (2, "12 ...", None, None), (3, None, None, None)])
    kept = languages.drop_unknown_languages(docs, languages.fit_languages(docs))
    assert [r.doc_id for r in kept.collect()] == [1]


def test_licenses_of_odd_rows(spark, odd):
    assert licenses.find_licenses(odd).count() == 0


def test_pipeline_packs_what_its_stages_keep(spark):
    assert corpus_pipeline.run(spark, data_dir("sf0.001")).count() > 0


def test_form_letters_of_one_template_are_linked_only_to_their_copies(spark):
    words = [f"w{i}" for i in range(60)]  # made up for the test
    letters = []
    for i in range(2200):  # more than one block of documents that share a shingle
        at = i % 3
        letters.append((i, " ".join(words[:at] + [f"own{i}x{k}" for k in range(8)] + words[at + 8:])))
    copies = [(5000 + i, letters[i * 100][1] + " end") for i in range(22)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(letters + copies, "doc_id long, text string"), words=5).collect()
    assert {r.doc_id: r.component_id for r in got if not r.kept} == {5000 + i: i * 100 for i in range(22)}
    assert len(got) == 2222


def test_a_task_of_likely_links_runs_one_python_function(spark):
    """Regions over several partitions meet their centre, and no task holds two Python workers for it."""
    row = np.arange(near_duplicates.VALUES).astype(">u2").tobytes()
    other = (np.arange(near_duplicates.VALUES) + 1000).astype(">u2").tobytes()
    nodes = spark.createDataFrame([(k, bytearray(row)) for k in range(3000)] + [(3000, bytearray(other))], "node long, signature binary")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pairs = near_duplicates.likely_links(nodes.checkpoint(), 80)[0]
        found = {(r.a, r.b) for r in pairs.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    linked = {k for pair in found for k in pair}
    assert linked == set(range(3000)) and all(a < b for a, b in found)
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_the_plan_of_a_mix_needs_no_python_worker(spark):
    docs = made_up(spark, [(k, "some words here", "en", source) for k, source in enumerate(["a", "b", None])]).checkpoint()
    tree = mixing.plan_mix(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "LocalRelation" in tree
