"""Model store: weight tables, settings, the locked threshold and reports.

Writes never replace existing files: a model folder is written once. A model folder holds ``weights`` (Parquet, one row per n-gram), ``settings``
(one JSON record) and, once evaluation has locked it, ``threshold`` (one JSON
record). Keeping the threshold beside its model means a retrained model is never
paired with a stale threshold. Reading a folder without a model fails.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from moderato.operators.naive_bayes import NaiveBayesModel

WEIGHT_COLUMNS = ("ngram", "count_clean", "count_toxic", "theta_clean", "theta_toxic", "log_odds")
SETTINGS_SCHEMA = (
    "variant string, alpha double, ngram_min int, ngram_max int, vocabulary_size bigint, "
    "docs_clean bigint, docs_toxic bigint"
)
THRESHOLD_SCHEMA = "operating_threshold double, selection_rule string, date string"


class ModelNotFound(FileNotFoundError):
    """The folder holds no saved model or threshold."""


def save_model(model: NaiveBayesModel, model_dir: str) -> None:
    spark = model.weights.sparkSession
    model.weights.select(*WEIGHT_COLUMNS).write.mode("errorifexists").parquet(f"{model_dir}/weights")
    settings = model.settings()
    spark.createDataFrame([tuple(settings.values())], SETTINGS_SCHEMA).coalesce(1).write.mode("errorifexists").json(
        f"{model_dir}/settings"
    )


def _read(spark: SparkSession, reader, what: str, path: str) -> DataFrame:
    try:
        return reader(path)
    except AnalysisException as err:
        raise ModelNotFound(f"no {what} at {path}") from err


def load_model(spark: SparkSession, model_dir: str) -> NaiveBayesModel:
    settings_rows = _read(spark, spark.read.schema(SETTINGS_SCHEMA).json, "model settings", f"{model_dir}/settings").collect()
    if len(settings_rows) != 1:
        raise ModelNotFound(f"no model settings at {model_dir}/settings")
    s = settings_rows[0]
    weights = _read(spark, spark.read.parquet, "model weights", f"{model_dir}/weights")
    return NaiveBayesModel(
        weights=weights.select(*WEIGHT_COLUMNS),
        variant=s["variant"],
        alpha=s["alpha"],
        n_min=s["ngram_min"],
        n_max=s["ngram_max"],
        vocabulary_size=s["vocabulary_size"],
        docs_clean=s["docs_clean"],
        docs_toxic=s["docs_toxic"],
    )


def save_threshold(spark: SparkSession, model_dir: str, threshold: float | None, rule: str, date: str) -> None:
    record = spark.createDataFrame([(threshold, rule, date)], THRESHOLD_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").json(f"{model_dir}/threshold")


def load_threshold_record(spark: SparkSession, model_dir: str) -> DataFrame:
    record = _read(spark, spark.read.schema(THRESHOLD_SCHEMA).json, "threshold", f"{model_dir}/threshold")
    rows = record.collect()
    if len(rows) != 1:
        raise ModelNotFound(f"no threshold record at {model_dir}/threshold")
    return spark.createDataFrame(rows, THRESHOLD_SCHEMA)


def load_threshold(spark: SparkSession, model_dir: str) -> float | None:
    return load_threshold_record(spark, model_dir).first()["operating_threshold"]


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Write a one-row nested report as JSON and read it back with the same schema."""
    report.coalesce(1).write.mode("errorifexists").json(path)
    return report.sparkSession.read.schema(report.schema).json(path)


def flatten_fields(report: DataFrame, name: str) -> DataFrame:
    """(report, field, value): every leaf of a one-row nested report that has a value.

    Fields are dotted paths through structs and maps; values are JSON text.
    """

    def leaves(path: Column, dtype, col: Column) -> Column:
        if isinstance(dtype, StructType):
            return F.concat(*[leaves(F.concat(path, F.lit(f".{f.name}")), f.dataType, col[f.name]) for f in dtype.fields])
        if isinstance(dtype, MapType):
            inner = F.transform(F.map_entries(col), lambda e: leaves(F.concat(path, F.lit("."), e["key"]), dtype.valueType, e["value"]))
            return F.flatten(inner)
        # JSON is written for arrays only, so a value goes in as the one element of an array.
        text = F.when(col.isNotNull(), F.regexp_extract(F.to_json(F.array(col)), r"(?s)^\[(.*)\]$", 1))
        return F.array(F.struct(path.alias("field"), text.alias("value")))

    pairs = F.concat(*[leaves(F.lit(f.name), f.dataType, F.col(f.name)) for f in report.schema.fields])
    return report.select(F.lit(name).alias("report"), F.inline(F.filter(pairs, lambda p: p["value"].isNotNull())))
