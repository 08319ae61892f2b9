"""A stored moderation history and its upkeep when the mask list grows.

A history folder holds revisions under ``rows``: the moderated messages, then for each
later change the rows it replaced. The newest row of a message counts. A change writes only
the rows that it touches, and one that was stopped is completed by running it again.
"""

from __future__ import annotations

import datetime
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.functions import text as T
from moderato.operators import moderation as MOD
from moderato.session import cut_lineage
from moderato.sources.chat import utc_day

HISTORY_COLUMNS = ("msg_id", "text", "display", "p_toxic", "blocked", "flagged", "spans")
HISTORY_SCHEMA = (
    "msg_id long, text string, display string, p_toxic double, blocked boolean, flagged boolean, "
    f"spans {MOD.SPAN_TYPE}, revision string"
)
FIRST_REVISION = "0"


def save_history(moderated: DataFrame, history_dir: str) -> None:
    """Begin a history with the moderated messages; an existing one is an error."""
    moderated.select(*HISTORY_COLUMNS).write.parquet(f"{history_dir}/rows/revision={FIRST_REVISION}")


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The current row of every message."""
    rows = spark.read.schema(HISTORY_SCHEMA).parquet(f"{history_dir}/rows")
    first = rows.filter(F.col("revision") == FIRST_REVISION).select(*HISTORY_COLUMNS)
    changed = rows.filter(F.col("revision") != FIRST_REVISION)
    newest = changed.groupBy("msg_id").agg(F.max_by(F.struct(*HISTORY_COLUMNS), "revision").alias("row")).select("row.*")
    return first.join(newest.select("msg_id"), "msg_id", "left_anti").select(*HISTORY_COLUMNS).union(newest)


def old_and_new_words(lexicon: DataFrame, since: datetime.datetime | None = None) -> tuple[list[str], list[str]]:
    """Mask words added before ``since`` and the others; by default those of the latest UTC day are new.

    A word with several entries is as old as its first.
    """
    masked = lexicon.filter(F.col("list_name") == "mask")
    if since is None:
        last = masked.agg(F.max(utc_day("added_at")).alias("day")).first()["day"]
        is_old = utc_day("added_at") < F.lit(last).cast("date")
    else:
        is_old = F.col("added_at") < F.lit(since)
    words = masked.groupBy("word").agg(F.bool_or(is_old).alias("old")).collect()
    return tuple(sorted(r["word"] for r in words if r["old"] is old) for old in (True, False))


def remask_history(spark: SparkSession, history_dir: str, lexicon: DataFrame, since: datetime.datetime | None = None) -> DataFrame:
    """Mask the words added since ``since`` in a stored history; returns the messages that changed.

    Only masks and flags change, never a probability or a block verdict, so no model is
    needed. A second run finds nothing left to change.
    """
    old, new = old_and_new_words(lexicon, since)
    tokens = F.filter(MOD.piece_pairs("text"), lambda p: ~T.is_whitespace_piece(p["orig"]))

    def added(token):
        forms = T.lexicon_forms(token["norm"])
        return F.when(F.exists(forms, lambda f: MOD.in_lexicon(f, old)), F.array().cast("array<string>")).otherwise(
            F.filter(forms, lambda f: MOD.in_lexicon(f, new))
        )

    # Only texts that hold a new word can change.
    candidates = MOD.with_nfc(read_history(spark, history_dir)).filter(MOD.may_match(F.col("nfc_text"), new))
    hits = candidates.withColumn("added", F.transform(tokens, added))
    unmasked = F.exists(F.arrays_zip("added", "spans"), lambda t: (F.size(t["added"]) > 0) & ~t["spans"]["toxic"])
    spans = F.transform("spans", lambda s, i: s.withField("toxic", s["toxic"] | (F.size(F.get("added", i)) > 0)))
    # Written before the history changes, since it is read from there.
    changed = cut_lineage(
        hits.filter(unmasked)
        .withColumn("spans", spans)
        .withColumnsRenamed({"display": "old_display", "flagged": "was_flagged"})
        .withColumn("display", MOD.masked_display("text"))
        .withColumn("flagged", F.lit(True))
    )
    if not changed.isEmpty():
        revision = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        changed.select(*HISTORY_COLUMNS).write.parquet(f"{history_dir}/rows/revision={revision}")
    return changed.select(
        "msg_id", "old_display", F.col("display").alias("new_display"),
        F.array_sort(F.array_distinct(F.flatten("added"))).alias("added_words"), (~F.col("was_flagged")).alias("newly_flagged"),
    )
