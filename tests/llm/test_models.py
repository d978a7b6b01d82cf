"""Vector search against brute force, and the classifiers by held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadro.llm import corpus_jobs, toxicity, vector_search
from quadro.llm.language_id import codewords, fit_language_model, identify_languages
from quadro.llm.toxicity import fit_toxicity, score_toxicity
from quadro.llm.vector_search import nearest_vectors, threshold_top_k
from quadro.sources.stored import read_table


@pytest.mark.parametrize("scale", [3, 10**9])
def test_threshold_search_equals_brute_force(scale):
    rng = np.random.default_rng(scale)
    # skewed, so that bounds stop early; small integers, so that scores tie
    vectors = (rng.exponential(1, (700, 5)) ** 3 * scale).astype(np.int64)
    ids, queries = np.arange(0, 1400, 2), np.array([0, 10, 400])
    found = threshold_top_k(vectors[queries // 2], queries, vectors, ids, 9)
    for query, (got, score) in zip(queries, found, strict=True):
        exact = vectors.astype(object) @ vectors[query // 2].astype(object)
        order = sorted((k for k in range(700) if ids[k] != query), key=lambda k: (-exact[k], k))[:9]
        assert sorted(zip(got, score, strict=True), key=lambda x: (-x[1], x[0])) == [(ids[k], exact[k]) for k in order]


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.5]), (1, [0.5, 0.5]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [2.0]), (6, []), (7, [float("inf")])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(frame, F.col("vec_id") == 0, 20).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 5, 64 * 128), (2, 1, 64 * 32 + 32 * 32), (3, 6, 0)]
    assert nearest_vectors(frame.limit(0), F.col("vec_id") == 0, 20).count() == 0


def test_every_block_and_pass_of_queries_is_searched(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES", 40)
    monkeypatch.setattr(vector_search, "QUERIES", 7)
    monkeypatch.setattr(vector_search, "SENT", 60)
    rng = np.random.default_rng(5)
    vectors = {k: rng.integers(-3, 4, 6).tolist() for k in range(300)}
    # a repeated id: both rows can be found, and the smaller vector is asked
    rows = [*vectors.items(), (10, [9] * 6), (301, None), (302, [1.0, None]), (303, [float("nan")])]
    rows = [(k, None if v is None else [None if x is None else float(x) for x in v]) for k, v in rows]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3), F.col("vec_id") % 10 == 0, 8, scale=1)
    expected = []
    for q in range(0, 300, 10):
        others = [(-int(np.dot(vectors[q], v)), k) for k, v in [*vectors.items(), (10, [9] * 6)] if k != q]
        expected += [(q, rank, k, -score) for rank, (score, k) in enumerate(sorted(others)[:8], 1)]
    assert sorted(map(tuple, found.collect())) == expected


def test_codewords_tell_languages_apart():
    for n in (2, 4, 9, 40):
        codes = codewords(n)
        distance = (codes[:, None] != codes[None]).sum(2) + 99 * np.eye(n, dtype=int)
        assert distance.min() >= (1 if n == 2 else 2)


def test_languages_of_held_out_documents(spark, medium):
    found = corpus_jobs.document_languages(spark, medium).where("held_out")
    known = found.join(read_table(spark, medium, "documents").select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL")
    right, all_rows = known.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right > 0.97 * all_rows


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 !", "de"), (5, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.score > 0) for r in identify_languages(frame, fit_language_model(frame)).collect()}
    assert found == {1: ("en", True), 2: ("de", True), 3: ("und", False), 4: ("und", False), 5: ("und", False)}
    nothing = fit_language_model(frame.limit(0))
    assert {r.lang_pred for r in identify_languages(frame, nothing).collect()} == {"und"}


def test_toxic_words_are_learned_and_odd_texts_scored(spark):
    rng = np.random.default_rng(2)
    words = [f"word{k}" for k in range(60)]

    def text(toxic: int) -> str:
        # "grunk" and "vlarp" are made-up insults
        return " ".join([*rng.choice(words, 30), *(["grunk", "vlarp"] * toxic), *rng.choice(words, 10)])

    rows = [(k, text(k % 2), "en", k % 2) for k in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    languages = fit_language_model(frame)
    net = fit_toxicity(frame, frame, languages)
    fresh = spark.createDataFrame([(k, text(k % 2)) for k in range(40)] + [(90, None), (91, ""), (92, "grunk " * 50_000)], "doc_id long, text string")
    found = {r.doc_id: r for r in score_toxicity(fresh, net, languages).collect()}
    assert sum(found[k].predicted == k % 2 for k in range(40)) >= 39
    assert found[90].score == found[91].score and found[90].predicted == 0 and found[92].predicted == 1
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found.values())
    unlabelled = fit_toxicity(frame, frame.where("toxic = 0"), languages)
    assert {r.score for r in score_toxicity(fresh, unlabelled, languages).collect()} == {0.0}


def test_long_labelled_texts_and_all_shares_are_learned_from(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARE", 110)
    rng = np.random.default_rng(6)
    words = [f"lengthyword{k}" for k in range(60)]
    # made-up insults, in texts of more than 20,000 bytes only
    rows = [(k, " ".join([*rng.choice(words, 1700 if k % 10 == 0 else 20), *(["grunk", "vlarp"] * (k % 10 == 0))]), "en", int(k % 10 == 0)) for k in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    languages = fit_language_model(frame)
    fresh = spark.createDataFrame([(k, " ".join([*rng.choice(words, 20), *(["grunk", "vlarp"] * (k % 2))])) for k in range(40)], "doc_id long, text string")
    found = score_toxicity(fresh, fit_toxicity(frame, frame, languages), languages).collect()
    assert sum(r.predicted == r.doc_id % 2 for r in found) >= 39


def test_long_texts_train_in_pieces(monkeypatch):
    rng = np.random.default_rng(8)
    net = toxicity.ToxicityNet.fresh(rng)
    texts = [np.vstack([rng.integers(0, 900, (n, 2)), np.full((2, 2), len(net.words) - 1)]) for n in (1, 40, 7, 3)]
    whole = net._gradients(texts, np.array([0, 1, 0, 1]))
    monkeypatch.setattr(toxicity, "_PIECE", 5)
    for a, b in zip(whole, net._gradients(texts, np.array([0, 1, 0, 1])), strict=True):
        np.testing.assert_allclose(a, b, atol=1e-5)


def test_toxicity_of_held_out_documents(spark, medium):
    found = corpus_jobs.document_toxicity(spark, medium).where("held_out")
    labelled = found.join(read_table(spark, medium, "labels").select("doc_id", "toxic"), "doc_id").where("toxic IS NOT NULL")
    both, taken, toxic = labelled.agg(F.sum(F.col("predicted") * F.col("toxic")), F.sum("predicted"), F.sum("toxic")).first()
    # some thirty toxic texts to learn from
    assert both >= 0.9 * taken and both >= 0.6 * toxic
