"""The labelled comment corpus: loading, validation, canonical form, export.

The raw corpus has one row per exported line of a train, dev or test file
(``comment_id``, ``split``, ``free_text``, ``label_id``). Raw split names
``validation`` and ``valid`` both mean dev. Label ids are 0 clean, 1 offensive
and 2 hate; the model only needs clean versus toxic, so 1 and 2 become label 1.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moderato.functions.text import clean_text

CANONICAL_SPLITS = ("train", "dev", "test")
DEV_ALIASES = ("validation", "valid")
VALID_LABEL_IDS = (0, 1, 2)
REQUIRED_COLUMNS = ("free_text", "label_id")
# Training and evaluation read a missing text as this literal.
TRAINING_NULL_TEXT = "nan"


class CorpusError(ValueError):
    """The corpus lacks a required column, a split's rows, or valid labels."""


def canonical_split(split: Column) -> Column:
    """Raw split name to canonical: validation and valid become dev; others stay."""
    return F.when(split.isin(*DEV_ALIASES), F.lit("dev")).otherwise(split)


def raw_split_names(split: str) -> tuple[str, ...]:
    """Raw split names that mean the canonical ``split``."""
    return (split, *DEV_ALIASES) if split == "dev" else (split,)


RAW_CANONICAL_NAMES = tuple(n for s in CANONICAL_SPLITS for n in raw_split_names(s))


def label_valid(label_id: Column) -> Column:
    return label_id.isNotNull() & label_id.isin(*VALID_LABEL_IDS)


def binary_label(label_id: Column) -> Column:
    """1 for a label id above 0, 0 at or below 0, null for null."""
    return F.when(label_id > 0, F.lit(1)).when(label_id <= 0, F.lit(0))


def require_columns(raw: DataFrame, columns=REQUIRED_COLUMNS) -> None:
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise CorpusError(f"corpus lacks required columns {missing}; has {raw.columns}")


def load_split(raw: DataFrame, split: str) -> DataFrame:
    """Every raw row of one canonical split, as read, in the canonical schema.

    The name is matched exactly ('Train' is not train); an unknown name fails.
    Repeated lines stay and labels are not checked.
    """
    if split not in CANONICAL_SPLITS:
        raise CorpusError(f"unknown split {split!r}; expected one of {list(CANONICAL_SPLITS)}")
    require_columns(raw)
    return raw.filter(F.col("split").isin(*raw_split_names(split))).select(
        "comment_id",
        "free_text",
        "label_id",
        F.col("free_text").alias("text"),
        binary_label(F.col("label_id")).alias("label"),
    )


def load_all_splits(raw: DataFrame) -> DataFrame:
    """Train, dev and test in one table tagged by canonical split; other names are left out."""
    require_columns(raw)
    split = canonical_split(F.col("split"))
    return raw.filter(F.col("split").isin(*RAW_CANONICAL_NAMES)).select(
        split.alias("split"),
        "comment_id",
        "free_text",
        "label_id",
        F.col("free_text").alias("text"),
        binary_label(F.col("label_id")).alias("label"),
    )


def validate_splits(raw: DataFrame) -> DataFrame:
    """Per canonical split: row counts and whether it has rows and only labels 0, 1 and 2.

    Always one row each for train, dev and test; rows under other split names are
    not counted. ``bad_values`` lists the distinct labels outside 0, 1 and 2.
    """
    require_columns(raw)
    bad = F.col("label_id").isNotNull() & ~label_valid(F.col("label_id"))
    counts = raw.groupBy(canonical_split(F.col("split")).alias("split")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label_id").isNull()).alias("null_labels"),
        F.count_if(bad).alias("bad_labels"),
        F.array_sort(F.collect_set(F.when(bad, F.col("label_id").cast("int")))).alias("bad_values"),
        F.count_if(F.col("free_text").isNull()).alias("null_texts"),
    )
    expected = raw.sparkSession.createDataFrame([(s,) for s in CANONICAL_SPLITS], "split string")
    report = expected.join(counts, "split", "left").na.fill(0, ["rows", "null_labels", "bad_labels", "null_texts"])
    return report.select(
        "split",
        "rows",
        "null_labels",
        "bad_labels",
        F.coalesce("bad_values", F.array().cast("array<int>")).alias("bad_values"),
        "null_texts",
        ((F.col("rows") >= 1) & (F.col("null_labels") == 0) & (F.col("bad_labels") == 0)).alias("ok"),
    )


def quarantine_reason(split: Column, label_id: Column) -> Column:
    """Why a raw row cannot enter the corpus, or null when it can."""
    return F.when(~split.isin(*CANONICAL_SPLITS), F.lit("unknown_split")).when(
        ~label_valid(label_id), F.lit("invalid_label")
    )


def valid_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with a canonical split and a valid label, one per comment_id."""
    require_columns(raw)
    split = canonical_split(F.col("split"))
    # Written as plain IN lists so that both conditions reach the Parquet scan.
    keep = F.col("split").isin(*RAW_CANONICAL_NAMES) & F.col("label_id").isin(*VALID_LABEL_IDS)
    return raw.filter(keep).withColumn("split", split).dropDuplicates(["comment_id"])


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Raw rows kept out of the corpus, each with its reason."""
    split = canonical_split(F.col("split"))
    reason = quarantine_reason(split, F.col("label_id"))
    return raw.select("*", split.alias("canonical_split"), reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def labelled_corpus(raw: DataFrame) -> DataFrame:
    """The canonical corpus: one row per distinct valid comment_id.

    Columns comment_id, split, free_text, text, label_id, label; extra input
    columns pass through after them.
    """
    rows = valid_rows(raw)
    extra = [c for c in rows.columns if c not in ("comment_id", "split", "free_text", "label_id")]
    return rows.select(
        "comment_id",
        "split",
        "free_text",
        F.col("free_text").alias("text"),
        "label_id",
        binary_label(F.col("label_id")).alias("label"),
        *extra,
    )


def canonicalize_labels(raw: DataFrame, null_text: str = TRAINING_NULL_TEXT) -> DataFrame:
    """Model input: comment_id, canonical split, text (null filled) and binary label."""
    return labelled_corpus(raw).select(
        "comment_id",
        "split",
        F.coalesce(F.col("free_text"), F.lit(null_text)).alias("text"),
        "label",
    )


def check_splits_have_rows(corpus: DataFrame) -> dict[str, int]:
    """Rows per canonical split; fails when train, dev or test has none."""
    counts = {r["split"]: r["n"] for r in corpus.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    empty = [s for s in CANONICAL_SPLITS if counts.get(s, 0) == 0]
    if empty:
        raise CorpusError(f"no valid rows in split(s) {empty}")
    return counts


def ingest(raw: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Validate, canonicalise and persist the corpus.

    Fails before writing when a split has no valid row. Writes the per-split
    validation report, the corpus partitioned by split and the quarantined rows
    with their reasons under ``out_dir``, and returns the read-back corpus, quarantine and
    per-split validation report.
    """
    require_columns(raw)
    corpus = labelled_corpus(raw)
    spark = raw.sparkSession
    check_splits_have_rows(corpus)
    validate_splits(raw).write.mode("errorifexists").parquet(f"{out_dir}/report")
    corpus.write.mode("errorifexists").partitionBy("split").parquet(f"{out_dir}/corpus")
    quarantined_rows(raw).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    written = spark.read.parquet(f"{out_dir}/corpus")
    return {
        "corpus": written.select(*corpus.columns),
        "quarantine": spark.read.parquet(f"{out_dir}/quarantine"),
        "report": spark.read.parquet(f"{out_dir}/report"),
    }


def materialize_clean_corpus(raw: DataFrame, out_dir: str, replace: bool = False) -> DataFrame:
    """Write the canonical corpus with cleaned text, partitioned by split.

    With ``replace`` a rerun replaces the table; callers pass it only for a
    location the library manages itself. Otherwise an existing table is an error.
    """
    corpus = canonicalize_labels(raw).select(
        "comment_id", "split", "label", "text", clean_text(F.col("text")).alias("cleaned")
    )
    corpus.write.mode("overwrite" if replace else "errorifexists").partitionBy("split").parquet(out_dir)
    return raw.sparkSession.read.parquet(out_dir).select("comment_id", "split", "label", "text", "cleaned")


EXPORT_COLUMNS = ("comment_id", "free_text", "label_id")


def export_raw_splits(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the raw corpus as one UTF-8 CSV folder per split, dev renamed.

    Quoting keeps commas, quotes, newlines, tabs and edge spaces; nulls are empty
    fields. Returns one row per written folder with its row count, read back.
    """
    require_columns(raw)
    out = raw.select(canonical_split(F.col("split")).alias("split"), *EXPORT_COLUMNS)
    (
        out.write.mode("errorifexists")
        .partitionBy("split")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out_dir)
    )
    back = read_exported_splits(raw.sparkSession, out_dir)
    return back.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def read_exported_splits(spark, out_dir: str) -> DataFrame:
    """Read folders written by ``export_raw_splits`` with the same CSV dialect."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema("comment_id bigint, free_text string, label_id int, split string")
        .csv(out_dir)
    )


def _files_by_header(spark, folder: str) -> list[list[str]]:
    """The CSV files of a folder, grouped by their first line."""
    lines = spark.read.text(folder).filter("_metadata.file_block_start = 0")
    placed = lines.select("_metadata.file_path", "value", F.monotonically_increasing_id().alias("place"))
    headers = placed.groupBy("file_path").agg(F.min_by("value", "place").alias("header"))
    # Spark gives paths as URLs and takes them as they are.
    return [[unquote(file) for file in row["files"]] for row in headers.groupBy("header").agg(F.collect_list("file_path").alias("files")).collect()]


def read_csv_splits(spark, csv_dir: str) -> DataFrame:
    """Read the folders train, dev and test (or ``split=train`` and so on) of CSV files.

    Columns are found by each file's own header. An empty field is null; all other text
    stays as it is, but where records end in CR LF, Spark reads line breaks inside
    fields as LF. Rows of files without comment_id get a free id each.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    parts = []
    for split in CANONICAL_SPLITS:
        folder = f"{csv_dir}/{{split=,}}{split}"
        try:
            layouts = _files_by_header(spark, folder)
        except AnalysisException as err:
            raise CorpusError(f"no files for split {split} in {csv_dir}") from err
        # Spark takes the first file's header for all files of a read.
        for files in layouts if len(layouts) > 1 else [folder]:
            part = reader.csv(files)
            require_columns(part)
            numbered = "comment_id" in part.columns
            parts.append(
                part.select(
                    (F.expr("try_cast(comment_id AS bigint)") if numbered else F.lit(None).cast("bigint")).alias("comment_id"),
                    F.lit(split).alias("split"),
                    F.when(F.col("free_text") != "", F.col("free_text")).alias("free_text"),
                    F.expr("try_cast(label_id AS int)").alias("label_id"),
                    F.lit(not numbered).alias("unnumbered"),
                )
            )
    rows = reduce(DataFrame.union, parts)
    # Free ids are negative, so they never meet a given one.
    number = F.when(F.col("unnumbered"), -1 - F.monotonically_increasing_id()).otherwise(F.col("comment_id"))
    return rows.withColumn("comment_id", number).drop("unnumbered")
