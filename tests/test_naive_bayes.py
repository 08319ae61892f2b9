"""Naive Bayes fitting and scoring against hand-computed values and a brute-force fit."""

import math

import pytest
from pyspark.sql import functions as F

import brute
from moderato.functions.text import clean_text
from moderato.operators import naive_bayes as nb


def test_hand_computed_weights(spark):
    # Three clean documents with feature counts (3,0,1), (2,1,0), (1,0,0) and one
    # toxic document (0,4,1), summed per class.
    counts = spark.createDataFrame([("g0", 6, 0), ("g1", 1, 4), ("g2", 1, 1)], "ngram string, count_clean long, count_toxic long")
    train = spark.createDataFrame([(0,), (0,), (0,), (1,)], "label int")
    comp = nb.fit(train, "complement", counts=counts)
    odds = {r.ngram: r.log_odds for r in comp.weights.collect()}
    assert [odds["g0"], odds["g1"], odds["g2"]] == pytest.approx([-1.627456, 1.234744, 0.318454], abs=1e-6)
    margin = odds["g0"] + odds["g1"]
    assert 1 / (1 + math.exp(-margin)) == pytest.approx(0.403065, abs=1e-6)
    multi = nb.fit(train, "multinomial", counts=counts)
    assert 1 / (1 + math.exp(-(margin + multi.margin_offset))) == pytest.approx(0.183723, abs=1e-6)
    assert 1 / (1 + math.exp(-multi.margin_offset)) == pytest.approx(0.25)
    assert comp.margin_offset == 0.0


def test_fit_refuses_one_class(spark):
    train = spark.createDataFrame([("a b", 0), ("c", 0)], "text string, label int")
    with pytest.raises(nb.FitError):
        nb.fit(train)


# Made-up comments for the test.
DOCS = [
    ("xin chào bạn", 0),
    ("hôm nay trời đẹp quá", 0),
    ("đồ ngu vãiii", 1),
    ("Ngu NGU ngu 😡", 1),
    ("bạn <b>rất</b> tốt", 0),
    ("", 0),
    ("cà phê sữa đá", 0),
    ("thằng ngốc", 1),
]


def test_fit_and_predict_match_brute_force(spark):
    train = spark.createDataFrame(DOCS, "text string, label int")
    model = nb.fit(train)
    expected = brute.fit(DOCS)
    got = {r.ngram: r for r in model.weights.collect()}
    assert set(got) == set(expected)
    for g, (c0, c1, lo) in expected.items():
        assert (got[g].count_clean, got[g].count_toxic) == (c0, c1)
        assert got[g].log_odds == pytest.approx(lo, abs=1e-12)

    queries = ["ngu quá", "xin chào", "", "7777 8888", "NGUUU ngu", "bạn <i>ngu</i>"]
    docs = spark.createDataFrame(list(enumerate(queries)), "id long, text string").withColumn(
        "cleaned", clean_text(F.col("text"))
    )
    scored = {r.id: r for r in nb.predict(docs, model, "id").collect()}
    weights = {g: v for g, v in expected.items()}
    for i, q in enumerate(queries):
        m = brute.margin(q, weights)
        assert scored[i].margin == pytest.approx(m, abs=1e-6)
        assert scored[i].p_toxic == pytest.approx(brute.sigmoid(m), abs=1e-6)
    assert scored[2].p_toxic == 0.5 and scored[3].margin == 0.0


def test_equal_counts_give_identical_margins(spark):
    train = spark.createDataFrame(DOCS, "text string, label int")
    model = nb.fit(train)
    texts = ["ngu bạn tốt", "tốt bạn ngu", "bạn ngu tốt"] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn(
        "cleaned", clean_text(F.col("text"))
    ).repartition(7)
    margins = {r.margin for r in nb.predict(docs, model, "id").collect()}
    assert len(margins) == 1


def test_seed_weights_score_words(spark):
    seeds = spark.createDataFrame([(g, 1.0) for g in brute.word_ngrams("ngu")], "ngram string, weight double")
    model = nb.weights_only_model(seeds)
    docs = spark.createDataFrame([(1, "ngu ngu"), (2, "xin")], "id long, text string").withColumn(
        "cleaned", clean_text(F.col("text"))
    )
    got = {r.id: r.margin for r in nb.predict(docs, model, "id").collect()}
    assert got == {1: 18.0, 2: 0.0}
