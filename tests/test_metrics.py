"""Precision-recall curve, average precision, threshold rules and class scores."""

import random

import pytest
from pyspark.sql import functions as F

import brute
from moderato.operators import metrics as M

EXAMPLE = [(0.1, 0), (0.35, 1), (0.4, 0), (0.8, 1)]


def scores(spark, rows):
    return spark.createDataFrame(rows, "p_toxic double, label int")


def test_example_curve(spark):
    curve = M.pr_curve(scores(spark, EXAMPLE)).orderBy("threshold").collect()
    assert [r.threshold for r in curve] == [0.1, 0.35, 0.4, 0.8]
    assert [r.precision for r in curve] == pytest.approx([1 / 2, 2 / 3, 1 / 2, 1.0])
    assert [r.recall for r in curve] == pytest.approx([1.0, 1.0, 0.5, 0.5])
    assert [r.f1 for r in curve] == pytest.approx([2 / 3, 4 / 5, 1 / 2, 2 / 3], abs=1e-8)


def test_example_selection(spark):
    curve = M.pr_curve(scores(spark, EXAMPLE))
    assert M.average_precision(curve).first().average_precision == pytest.approx(5 / 6)
    assert M.best_f1_point(curve).first().threshold == 0.35
    floor = M.precision_floor_point(curve, 0.8).first()
    assert floor.reachable and floor.threshold == 0.8 and floor.recall == 0.5


def test_ties_go_to_lowest_threshold(spark):
    rows = [(0.2, 1), (0.5, 0), (0.5, 1), (0.9, 1), (0.95, 0)]
    curve = M.pr_curve(scores(spark, rows))
    expected = brute.pr_curve(rows)
    best = max(expected, key=lambda r: (r[5], -r[0]))
    assert M.best_f1_point(curve).first().threshold == best[0]


def test_no_positives(spark):
    rows = [(0.2, 0), (0.7, 0)]
    curve = M.pr_curve(scores(spark, rows))
    assert all(r.recall == 0.0 for r in curve.collect())
    assert M.average_precision(curve).first().average_precision is None
    best = M.best_f1_point(curve).first()
    assert best.threshold is None and best.f1 is None
    floor = M.precision_floor_point(curve).first()
    assert floor.reachable is False and floor.threshold is None


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bucketed_curve_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = [(round(rng.random(), 3), int(rng.random() < 0.3)) for _ in range(600)]
    rows += [(1.0, 1)] * 20 + [(0.0, 0)] * 15
    curve = {r.threshold: r for r in M.pr_curve(scores(spark, rows), buckets=16).collect()}
    expected = brute.pr_curve(rows)
    assert len(curve) == len(expected)
    for t, tp, fp, p, r, f1 in expected:
        got = curve[t]
        assert (got.tp, got.fp) == (tp, fp)
        assert got.precision == pytest.approx(p) and got.recall == pytest.approx(r) and got.f1 == pytest.approx(f1)
    ap = M.average_precision(M.pr_curve(scores(spark, rows), buckets=16)).first().average_precision
    assert ap == pytest.approx(brute.average_precision(rows))


def test_grouped_curve_keeps_groups_apart(spark):
    rows = [("a", s, y) for s, y in EXAMPLE] + [("b", 0.5, 1), ("b", 0.6, 0)]
    df = spark.createDataFrame(rows, "g string, p_toxic double, label int")
    ap = {r.g: r.average_precision for r in M.average_precision(M.pr_curve(df, group_cols=["g"]), ["g"]).collect()}
    assert ap["a"] == pytest.approx(5 / 6)
    assert ap["b"] == pytest.approx(brute.average_precision([(0.5, 1), (0.6, 0)]))


def test_class_scores_zero_denominators(spark):
    df = spark.createDataFrame([("dev", 0, 0), ("dev", 0, 0)], "split string, label int, pred int")
    counts = M.confusion_counts(df, F.col("pred") == 1, group_col="split", groups=["dev", "test"])
    rows = {r.split: r for r in M.with_class_scores(counts).collect()}
    assert rows["dev"].tn == 2 and rows["dev"].precision == 0.0 and rows["dev"].f1 == 0.0
    assert rows["test"].tp == 0 and rows["test"].recall == 0.0
    long = M.confusion_matrix_long(counts, "split").collect()
    assert len(long) == 8


def test_majority_label_tie_goes_to_clean(spark):
    assert M.majority_label(spark.createDataFrame([(0,), (1,)], "label int")) == 0
    assert M.majority_label(spark.createDataFrame([(1,), (1,), (0,)], "label int")) == 1
