"""Bootstrap intervals of PR-AUC against resampling row by row."""

import random

import numpy as np
import pytest

import brute
from moderato.operators import bootstrap
from moderato.operators import metrics as M


def averages(spark, rows, **settings):
    curve = M.pr_curve(spark.createDataFrame(rows, "split string, p_toxic double, label int"), group_cols=["split"])
    found = bootstrap.resampled_average_precision(curve, "split", **settings).collect()
    return {(r["split"], r["resample"]): r["average_precision"] for r in found}


def scored(n, seed):
    r = random.Random(seed)
    labels = [int(r.random() < 0.2) for _ in range(n)]
    # Some scores are shared by many rows.
    return [(r.choice([1.0, round(min(1.0, max(0.0, r.gauss(0.4 + 0.2 * y, 0.2))), 2)]), y) for y in labels]


@pytest.mark.parametrize("stretch_rows", [7, 20_000])
def test_interval_matches_resampled_rows(spark, monkeypatch, stretch_rows):
    monkeypatch.setattr(bootstrap, "STRETCH_ROWS", stretch_rows)
    rows = scored(200, 1)
    mine = np.array(list(averages(spark, [("dev", *row) for row in rows], resamples=1000).values()))
    r = random.Random(2)
    plain = np.array([brute.average_precision(r.choices(rows, k=len(rows))) for _ in range(4000)])
    assert np.quantile(plain, 0.005) <= np.quantile(mine, 0.025) <= np.quantile(plain, 0.045)
    assert np.quantile(plain, 0.955) <= np.quantile(mine, 0.975) <= np.quantile(plain, 0.995)
    assert mine.mean() == pytest.approx(plain.mean(), abs=0.01)


def test_equal_seeds_give_equal_rows(spark):
    rows = [("dev", *row) for row in scored(300, 3)] + [("test", *row) for row in scored(50, 4)]
    first = averages(spark, rows, resamples=50, seed=7)
    assert averages(spark, rows[::-1], resamples=50, seed=7) == first
    assert averages(spark, rows, resamples=50, seed=8) != first


def test_resamples_without_a_toxic_row_are_left_out(spark):
    few = averages(spark, [("dev", 0.5, 1), ("dev", 0.4, 0), ("dev", 0.6, 0)], resamples=500)
    assert 300 < len(few) < 400 and all(v > 0 for v in few.values())
    assert averages(spark, [("dev", 0.5, 0)], resamples=5) == {}
