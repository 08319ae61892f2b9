"""Documents to training ids: drop toxic, repeated and contaminated texts, mask secrets, encode.

``run(spark, folder)`` works through the stages over the table ``documents``. Each
stage reads what its predecessor wrote, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.llm import decontamination, jobs, near_duplicates, secrets, sentence_pieces, toxicity
from moderato.llm.storage import stored
from moderato.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not, learned from the table ``labels``."""
    machine = toxicity.learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, machine)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, at a similarity of 0.8 or more."""
    return near_duplicates.without_near_duplicates(docs, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat items of the table ``benchmark``."""
    return decontamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; all documents stay."""
    masked = secrets.without_secrets(docs, jobs.tokenizer_file(jobs.TOKEN_RANKS))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of every text, ready for training."""
    encoded = sentence_pieces.piece_ids(docs.select("doc_id", "lang", "source", "text"), jobs.tokenizer_file(jobs.PIECE_MODEL))
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
