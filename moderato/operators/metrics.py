"""Classification metrics over score tables.

Inputs are DataFrames of (group..., score, label) or (group..., predicted,
label) with label 1 the toxic (positive) class. Everything is an aggregate
grouped by the caller's group columns (split, model, cut), so one pass serves
every group. The precision-recall curve never runs a global ordered window in a
single task: distinct scores are partitioned by range, cumulated inside each
partition and shifted by what lies in the partitions above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moderato.session import broadcast_if_small, cut_lineage

F1_EPSILON = 1e-9  # added to the curve F1's denominator


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, 0.0 when the denominator is 0."""
    return F.when(denominator == 0, F.lit(0.0)).otherwise(numerator.cast("double") / denominator)


def groups_frame(spark, group_col: str, values) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], f"{group_col} string")


def confusion_counts(
    scored: DataFrame,
    predicted: Column,
    label_col: str = "label",
    group_col: str | None = None,
    groups=None,
) -> DataFrame:
    """Per group: tp, fp, fn, tn. With ``groups`` every listed group gets a row."""
    pred = predicted.cast("int")
    label = F.col(label_col)
    aggs = [
        F.count_if((label == 1) & (pred == 1)).alias("tp"),
        F.count_if((label == 0) & (pred == 1)).alias("fp"),
        F.count_if((label == 1) & (pred == 0)).alias("fn"),
        F.count_if((label == 0) & (pred == 0)).alias("tn"),
    ]
    if group_col is None:
        return scored.agg(*aggs)
    counts = scored.groupBy(group_col).agg(*aggs)
    if groups is not None:
        listed = groups_frame(scored.sparkSession, group_col, groups)
        counts = F.broadcast(listed).join(counts, group_col, "left").na.fill(0, ["tp", "fp", "fn", "tn"])
    return counts


def with_class_scores(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 of the toxic class; each is 0 on a zero denominator."""
    precision = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return (
        counts.withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn(
            "f1",
            safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
        )
    )


def confusion_matrix_long(counts: DataFrame, group_col: str) -> DataFrame:
    """tp/fp/fn/tn columns to one row per (group, actual, predicted)."""
    return counts.select(
        group_col,
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("n")),
                F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("n")),
                F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("n")),
                F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("n")),
            )
        ),
    )


def pr_curve(
    scores: DataFrame,
    score_col: str = "p_toxic",
    label_col: str = "label",
    group_cols: list[str] | None = None,
    buckets: int | None = None,
    n_groups: int | None = None,
) -> DataFrame:
    """One point per distinct score of each group: predict toxic when score >= threshold.

    Columns: group..., threshold, positives and negatives (rows of label 1 and 0 at
    exactly this score), tp, fp, precision, recall (0 when the group has no positive) and
    f1 = 2PR / (P + R + 1e-9). No end point without a threshold is added.
    ``buckets`` sets the number of score ranges worked on at once; by default it follows
    the session's shuffle partitions and the data. ``n_groups``, when the caller knows it,
    bounds the per-bucket offset table without counting it.
    """
    group_cols = list(group_cols or [])
    by_score = scores.groupBy(*group_cols, F.col(score_col).alias("threshold")).agg(
        F.count_if(F.col(label_col) == 1).alias("positives"),
        F.count_if(F.col(label_col) == 0).alias("negatives"),
    )
    ranges = by_score.repartitionByRange(*([buckets] if buckets else []), "threshold")
    # Written once, so that every later step sees the same ranges.
    grouped = cut_lineage(ranges.withColumn("bucket", F.spark_partition_id()))

    per_bucket = grouped.groupBy(*group_cols, "bucket").agg(
        F.sum("positives").alias("bucket_pos"), F.sum("negatives").alias("bucket_neg")
    )
    higher = Window.partitionBy(*group_cols).orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = per_bucket.select(
        *group_cols,
        "bucket",
        F.coalesce(F.sum("bucket_pos").over(higher), F.lit(0)).alias("pos_above"),
        F.coalesce(F.sum("bucket_neg").over(higher), F.lit(0)).alias("neg_above"),
        F.sum("bucket_pos").over(whole).alias("total_pos"),
    )
    # At most a row for each bucket and group.
    known = grouped.rdd.getNumPartitions() * (n_groups or 1) if (not group_cols or n_groups) else None
    offsets = broadcast_if_small(offsets, 1_000_000, rows=known)

    running = Window.partitionBy(*group_cols, "bucket").orderBy(F.desc("threshold")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    curve = grouped.join(offsets, [*group_cols, "bucket"]).select(
        *group_cols,
        "threshold",
        "positives",
        "negatives",
        (F.col("pos_above") + F.sum("positives").over(running)).alias("tp"),
        (F.col("neg_above") + F.sum("negatives").over(running)).alias("fp"),
        "total_pos",
    )
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = safe_ratio(F.col("tp"), F.col("total_pos"))
    return (
        curve.withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn(
            "f1",
            2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(F1_EPSILON)),
        )
    )


def average_precision(curve: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Step-sum PR-AUC: sum over thresholds of positives(t) / P * precision(t); null when P = 0."""
    group_cols = list(group_cols or [])
    aggs = [
        F.max("total_pos").alias("positives"),
        F.sum(F.col("positives") * F.col("precision")).alias("_weighted"),
    ]
    summed = curve.groupBy(*group_cols).agg(*aggs) if group_cols else curve.agg(*aggs)
    return summed.select(
        *group_cols,
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.when(F.col("positives") > 0, F.col("_weighted") / F.col("positives")).alias("average_precision"),
    )


def best_f1_point(curve: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """The point with the highest curve F1; ties go to the lowest threshold.

    All values are null when the group has no positive. Without group columns
    exactly one row comes back.
    """
    group_cols = list(group_cols or [])
    point = F.struct("threshold", "precision", "recall", "f1")
    order = F.struct(F.col("f1"), -F.col("threshold"))
    usable = curve.filter(F.col("total_pos") > 0)
    agg = F.max_by(point, order).alias("best")
    picked = usable.groupBy(*group_cols).agg(agg) if group_cols else usable.agg(agg)
    return picked.select(*group_cols, "best.threshold", "best.precision", "best.recall", "best.f1")


def precision_floor_point(curve: DataFrame, floor: float = 0.80) -> DataFrame:
    """Highest recall among points with precision >= floor; ties to the lowest threshold.

    Always one row: floor, reachable, threshold, precision, recall.
    """
    point = F.struct("threshold", "precision", "recall")
    order = F.struct(F.col("recall"), -F.col("threshold"))
    picked = curve.filter(F.col("precision") >= F.lit(floor)).agg(F.max_by(point, order).alias("p"))
    return picked.select(
        F.lit(float(floor)).alias("floor"),
        F.col("p").isNotNull().alias("reachable"),
        F.col("p.threshold").alias("threshold"),
        F.col("p.precision").alias("precision"),
        F.col("p.recall").alias("recall"),
    )


def majority_label(train: DataFrame, label_col: str = "label") -> int:
    """The most frequent label; a tie goes to 0."""
    row = train.agg(
        F.count_if(F.col(label_col) == 0).alias("n0"), F.count_if(F.col(label_col) == 1).alias("n1")
    ).first()
    return 1 if row["n1"] > row["n0"] else 0
