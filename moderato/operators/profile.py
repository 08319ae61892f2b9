"""Corpus profiling: sizes, class balance, lengths and frequent n-grams.

Each profile is one aggregate pass grouped by split or class; rankings use a
window limited per group, so no step orders the whole corpus in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moderato.functions.text import token_count
from moderato.operators.metrics import groups_frame, safe_ratio
from moderato.operators.ngrams import lowered_words, ngram_occurrences_and_docs
from moderato.sources.corpus import CANONICAL_SPLITS, canonical_split

TOXIC_BAND = (0.13, 0.22)


def class_distribution(corpus: DataFrame, splits=CANONICAL_SPLITS) -> DataFrame:
    """Per split: n, clean, toxic and both shares; an absent class counts 0."""
    counts = corpus.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == 0).alias("clean"),
        F.count_if(F.col("label") == 1).alias("toxic"),
    )
    listed = F.broadcast(groups_frame(corpus.sparkSession, "split", splits))
    filled = listed.join(counts, "split", "left").na.fill(0, ["n", "clean", "toxic"])
    return filled.select(
        "split",
        "n",
        "clean",
        "toxic",
        safe_ratio(F.col("clean"), F.col("n")).alias("clean_ratio"),
        safe_ratio(F.col("toxic"), F.col("n")).alias("toxic_ratio"),
    )


def balance_check(distribution: DataFrame, lo: float = TOXIC_BAND[0], hi: float = TOXIC_BAND[1], strict: bool = False) -> DataFrame:
    """Add ``in_band``: lo <= toxic_ratio <= hi. Strict mode fails on any split out of band."""
    checked = distribution.withColumn("in_band", F.col("toxic_ratio").between(F.lit(lo), F.lit(hi)))
    if strict:
        bad = [r["split"] for r in checked.filter(~F.col("in_band")).select("split").collect()]
        if bad:
            raise ValueError(f"toxic share outside [{lo}, {hi}] in split(s) {bad}")
    return checked


def label_id_counts(raw: DataFrame) -> DataFrame:
    """Raw rows per (canonical split, raw label_id), nulls and unknown ids included."""
    split = canonical_split(F.col("split")).alias("split")
    counts = raw.groupBy(split, "label_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("comment_id").alias("distinct_comments")
    )
    per_split = Window.partitionBy("split")
    return counts.select(
        "split", "label_id", "rows", "distinct_comments", (F.col("rows") / F.sum("rows").over(per_split)).alias("share")
    )


def text_lengths(corpus: DataFrame, null_text: str = "nan") -> DataFrame:
    """Raw text length in code points and in white-space tokens."""
    text = F.coalesce(F.col("free_text"), F.lit(null_text))
    return corpus.select(
        "comment_id",
        "split",
        "label",
        F.length(text).cast("bigint").alias("n_chars"),
        token_count(text).cast("bigint").alias("n_tokens"),
    )


def length_summary(lengths: DataFrame) -> DataFrame:
    """Per label and measure: count, mean, sample std, min, interpolated quartiles, max."""
    long = lengths.select(
        "label",
        F.inline(
            F.array(
                F.struct(F.lit("n_chars").alias("measure"), F.col("n_chars").cast("double").alias("value")),
                F.struct(F.lit("n_tokens").alias("measure"), F.col("n_tokens").cast("double").alias("value")),
            )
        ),
    )
    return long.groupBy("label", "measure").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile("value", 0.25).alias("q25"),
        F.percentile("value", 0.5).alias("q50"),
        F.percentile("value", 0.75).alias("q75"),
        F.max("value").alias("max"),
    )


def top_ngrams_by_class(corpus: DataFrame, top: int = 20, min_docs: int = 5, null_text: str = "nan", n_min: int = 2, n_max: int = 4) -> DataFrame:
    """Most frequent n-grams per label among those in at least ``min_docs`` documents.

    Text is only lowercased. Ranked by occurrences descending, then n-gram in
    code-point order; ranks 1 to ``top``.
    """
    text = F.coalesce(F.col("free_text"), F.lit(null_text))
    stats = ngram_occurrences_and_docs(
        corpus.select("label", text.alias("t")), lowered_words(F.col("t")), ["label"], n_min, n_max
    ).filter(F.col("docs") >= min_docs)
    order = Window.partitionBy("label").orderBy(F.desc("occurrences"), F.col("ngram"))
    return (
        stats.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top)
        .select("label", F.col("rank").cast("int").alias("rank"), "ngram", F.col("occurrences").alias("count"), "docs")
    )


def side_by_side(ranked: DataFrame) -> DataFrame:
    """Clean and toxic rankings aligned by rank; a shorter ranking gives nulls."""
    clean = ranked.filter(F.col("label") == 0).select("rank", F.col("ngram").alias("clean_ngram"), F.col("count").alias("clean_count"))
    toxic = ranked.filter(F.col("label") == 1).select("rank", F.col("ngram").alias("toxic_ngram"), F.col("count").alias("toxic_count"))
    return clean.join(toxic, "rank", "full_outer").select("rank", "clean_ngram", "clean_count", "toxic_ngram", "toxic_count")


def split_preview(loaded: DataFrame, per_split: int = 3) -> DataFrame:
    """Per split: its row count, the loaded columns and its first comments by id."""
    columns = F.array(*[F.lit(c) for c in loaded.columns])
    sizes = loaded.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    # dense_rank lets repeated lines share a rank; the rank filter is applied per
    # map task before the shuffle, so only a few rows per split move.
    order = Window.partitionBy("split").orderBy("comment_id")
    top = (
        loaded.withColumn("rank", F.dense_rank().over(order))
        .filter(F.col("rank") <= per_split)
        .dropDuplicates(["split", "comment_id"])
    )
    return top.join(sizes, "split").select(
        "split", "rows", columns.alias("columns"), F.col("rank").cast("int").alias("rank"),
        "comment_id", "free_text", "label_id", "label",
    )
