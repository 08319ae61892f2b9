"""Calibration: margins to probabilities that match how often texts really are toxic."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_calibration(scores: DataFrame) -> IsotonicRegressionModel | None:
    """The non-decreasing function of ``margin`` closest to ``label`` in squared error.

    Straight lines join neighbouring margins, and the ends keep their values outside. Equal
    margins count as one point weighted by its rows. Without any row there is no calibration.
    """
    points = scores.groupBy("margin").agg(F.avg(F.col("label").cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("rows"))
    if points.isEmpty():
        return None
    return IsotonicRegression(featuresCol="margin", labelCol="share", weightCol="rows", predictionCol="p_calibrated").fit(points)


def calibrate(scores: DataFrame, calibration: IsotonicRegressionModel | None) -> DataFrame:
    """``scores`` with ``p_calibrated``, null without a calibration."""
    if calibration is None:
        return scores.withColumn("p_calibrated", F.lit(None).cast("double"))
    return calibration.transform(scores)


def squared_errors(calibrated: DataFrame) -> DataFrame:
    """One row: comments, and the mean squared error of p_toxic and of p_calibrated."""
    return calibrated.agg(
        F.count(F.lit(1)).alias("comments"),
        F.avg(F.pow(F.col("p_toxic") - F.col("label"), F.lit(2.0))).alias("error_of_p_toxic"),
        F.avg(F.pow(F.col("p_calibrated") - F.col("label"), F.lit(2.0))).alias("error_of_p_calibrated"),
    )
