"""Session settings and shared locations.

Jobs that write tables (model store, reports, stream history) write under the
cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir``; a machine-local folder is only ever chosen for a
local-mode session where that setting is unset.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings a moderation job expects; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoint files of intermediates that went out of scope are removed by Spark.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings above, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName("moderato")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this application.

    Uses ``spark.checkpoint.dir`` when the cluster names one. Only a local-mode
    session without that setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="moderato-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing location for one run of a job, under the shared
    checkpoint folder; the job's writers create it."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used where one intermediate feeds several actions, so a lost executor costs a
    re-read of the checkpoint rather than a recomputation from the sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int, rows: int | None = None) -> DataFrame:
    """Broadcast hint for a side proven to hold at most ``max_rows`` rows.

    Larger sides are returned unhinted, so the join falls back to a shuffle
    (or to the adaptive planner's own runtime size check).
    """
    if rows is None:
        rows = df.count()
    return F.broadcast(df) if rows <= max_rows else df


# Keys that ``attach`` may broadcast because they are frequent; a key beyond them has
# less than this share of all rows.
MAX_FREQUENT_KEYS = 100_000


def attach(rows: DataFrame, table: DataFrame, key: str, max_rows: int, max_frequent: int = MAX_FREQUENT_KEYS) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row per key; null where it has none.

    ``uses`` of ``table`` says how many of ``rows`` have the key and is left out of the
    result. Up to ``max_rows`` keys are broadcast. Of a larger table only the frequent keys
    are, fewer than ``max_frequent`` whatever the data, and the rest is shuffled; no task
    then gets all rows of a frequent key. ``table`` is read several times, ``rows`` twice
    at most.
    """
    size = table.agg(F.count(F.lit(1)).alias("keys"), F.sum("uses").alias("uses")).first()
    if size["keys"] <= max_rows:
        return rows.join(F.broadcast(table.drop("uses")), key, "left")
    is_frequent = F.col("uses") * F.lit(max_frequent) > F.lit(size["uses"])
    frequent = F.broadcast(table.filter(is_frequent).drop("uses"))
    others = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return rows.join(frequent, key).unionByName(others.join(table.filter(~is_frequent).drop("uses"), key, "left"))
