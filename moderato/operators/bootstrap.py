"""Bootstrap intervals of PR-AUC, drawn by distinct score instead of by row.

Rows with equal score and label are exchangeable, so a resample is a multinomial
draw of how often each (score, label) pair occurs. It is drawn in two steps: first how
many rows of each label every stretch of the score axis gets, then how these spread
over the stretch's scores. The first step is small and tells each stretch what lies
above it, so all stretches are worked on at once and none needs another's draws.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moderato.session import cut_lineage

#: Rows on one stretch of the score axis; a single score with more rows stays whole.
STRETCH_ROWS = 20_000


def _partial_sums(cells: dict[str, list[tuple[int, int, int]]], group_col: str, resamples: int, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """``cells`` lists the stretches of each group, from the highest scores down, with
    their rows of label 1 and 0."""

    def resample(points: pd.DataFrame) -> pd.DataFrame:
        group, stretch = points[group_col].iloc[0], int(points["stretch"].iloc[0])
        own = cells[group]
        at = [s for s, _, _ in own].index(stretch)
        rows = np.array([n for _, *both in own for n in both], dtype=np.int64)
        # Each stretch repeats this first step with the same numbers.
        first = np.random.default_rng([seed, len(own), int(rows.sum())])
        spread = first.multinomial(rows.sum(), rows / rows.sum(), size=resamples).reshape(resamples, -1, 2)
        above = spread[:, :at].sum(axis=1)
        all_toxic = spread[:, :, 0].sum(axis=1)

        points = points.sort_values("threshold", ascending=False)
        counts = points[["positives", "negatives"]].to_numpy(np.float64)
        shares = counts / np.maximum(counts.sum(axis=0), 1)
        second = np.random.default_rng([seed, stretch, len(own), int(rows.sum())])
        parts = np.zeros(resamples)
        for i in np.flatnonzero(all_toxic):
            toxic, clean = (
                second.multinomial(n, shares[:, k]) if n else np.zeros(len(shares), np.int64) for k, n in enumerate(spread[i, at])
            )
            tp = above[i, 0] + toxic.cumsum()
            found = toxic > 0
            parts[i] = (toxic[found] * (tp[found] / (tp + above[i, 1] + clean.cumsum())[found])).sum() / all_toxic[i]
        out = pd.DataFrame({group_col: group, "stretch": stretch, "resample": np.arange(resamples), "part": parts})
        return out[all_toxic > 0]

    return resample


def resampled_average_precision(curve: DataFrame, group_col: str, resamples: int = 1000, seed: int = 42) -> DataFrame:
    """(group, resample, average_precision) of ``resamples`` resamples of each group's rows.

    ``curve`` is a precision-recall curve by ``group_col``. A resample has as many rows as its
    group; those without a row of label 1 are left out. Equal curves and seeds give equal
    results, however the curve is partitioned.
    """
    rows_down_to = F.col("tp") + F.col("fp")
    points = cut_lineage(
        curve.select(group_col, "threshold", "positives", "negatives", F.floor((rows_down_to - 1) / STRETCH_ROWS).alias("stretch"))
    )
    sizes = points.groupBy(group_col, "stretch").agg(F.sum("positives").alias("toxic"), F.sum("negatives").alias("clean"))
    cells: dict[str, list[tuple[int, int, int]]] = {}
    # A row per 20,000 comments.
    for row in sizes.orderBy(group_col, "stretch").collect():
        cells.setdefault(row[group_col], []).append((row["stretch"], row["toxic"], row["clean"]))
    drawn = points.groupBy(group_col, "stretch").applyInPandas(
        _partial_sums(cells, group_col, resamples, seed), f"{group_col} string, stretch long, resample long, part double"
    )
    # Summed in one order, so that rounding is the same on every run.
    parts = F.array_sort(F.collect_list(F.struct("stretch", "part")))
    return drawn.groupBy(group_col, "resample").agg(
        F.aggregate(parts, F.lit(0.0), lambda total, p: total + p["part"]).alias("average_precision")
    )
