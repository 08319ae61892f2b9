"""Shuffled shards of a training set, by a two-pass external shuffle.

The first pass scatters the rows evenly over buckets that fit into a task's memory.
The second shuffles each bucket by itself, with Fisher-Yates, and writes it. A shard's
buckets one after another are a random order of all its rows, however large it is.

A row's shard follows from its ``doc_id`` and the number of shards alone: for every
shard the id has a random weight, and the heaviest shard takes it. So one more shard
takes rows from all others, and no row moves between those.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moderato.llm.storage import free_name, stored
from moderato.session import broadcast_if_small
from moderato.sources.tables import read_table

SHARDS = 24
#: Text bytes that a bucket holds, about. A task holds a few copies of its bucket at once.
BUCKET_BYTES = 16 << 20
#: Buckets whose first slots are broadcast. With more, the join shuffles.
BROADCAST_BUCKETS = 1_000_000


def shard_of(key: Column, n_shards: int, seed: int = 1) -> Column:
    """The shard of a key, from 0 to ``n_shards`` - 1."""
    weights = F.transform(
        F.sequence(F.lit(0), F.lit(n_shards - 1)),
        lambda shard: F.struct(F.xxhash64(F.lit(seed), key, shard).alias("weight"), shard.alias("shard")),
    )
    return F.array_max(weights)["shard"]


def row_key() -> Column:
    """What decides on a row's shard: its ``doc_id``, or its text if it has none."""
    return F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text:"), F.coalesce("text", F.lit(""))))


def text_size(text: Column) -> Column:
    """Bytes that a text takes in a shard: its UTF-8 bytes and an 8-byte length."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def _shuffle_bucket(seed: int, shard: str, bucket: str, ticket: str, slot: str) -> Callable[[pa.Table], pa.Table]:
    def shuffle(rows: pa.Table) -> pa.Table:
        # Rows arrive in any order; tickets give the same start on every run.
        start = np.argsort(rows[ticket].to_numpy(), kind="stable")
        own = [seed, rows[shard][0].as_py(), rows[bucket][0].as_py()]
        order = np.random.default_rng(own).permutation(start)
        return rows.take(pa.array(order)).drop_columns([ticket]).append_column(slot, pa.array(np.arange(len(order))))

    return shuffle


def shuffled_shards(docs: DataFrame, n_shards: int = SHARDS, seed: int = 1, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Deal the rows of ``docs(doc_id, text)`` into ``n_shards`` shards and shuffle each.

    Returns the rows and columns of ``docs`` and, under free names starting with these,
    shard, bucket and slot: the row's place in its shard, without gaps from 0. The result
    is written bucket by bucket.

    Rows that repeat a ``doc_id`` share its shard; however many there are, they spread over
    its buckets. A row without ``doc_id`` is dealt by its text. Null texts have no bytes.
    The same seed, settings and input files give the same shards in the same order. An empty
    table gives an empty result.
    """
    shard, bucket, slot, ticket = (free_name(docs, name) for name in ("shard", "bucket", "slot", "ticket"))
    # A ticket is random and a row's own, also among equal rows. It depends on where the row
    # is read, so it is written before rows are sent by it: a repeated task can't change it.
    drawn = stored(
        docs.withColumn(shard, shard_of(row_key(), n_shards, seed)).withColumn(
            ticket, F.xxhash64(F.lit(seed), F.lit("bucket"), F.monotonically_increasing_id())
        ),
        "scattered",
        "zstd",
    )
    buckets = drawn.groupBy(shard).agg(F.ceil(F.sum(text_size(F.col("text"))) / bucket_bytes).alias(bucket))
    placed = drawn.join(broadcast_if_small(buckets, BROADCAST_BUCKETS, n_shards), shard).withColumn(
        bucket, F.pmod(ticket, bucket).cast("long")
    )
    columns = [*docs.columns, shard, bucket]
    schema = T.StructType([*placed.select(*columns).schema, T.StructField(slot, T.LongType())])
    shuffled = placed.select(*columns, ticket).groupBy(shard, bucket).applyInArrow(
        _shuffle_bucket(seed, shard, bucket, ticket, slot), schema
    )
    written = stored(shuffled, "shards", "zstd")
    sizes = written.groupBy(shard, bucket).agg(F.count("*").alias("size"))
    before = Window.partitionBy(shard).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored(sizes.select(shard, bucket, F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first")), "first_slots")
    first = free_name(docs, "first")
    placed_last = written.join(broadcast_if_small(firsts.withColumnRenamed("first", first), BROADCAST_BUCKETS), [shard, bucket])
    return placed_last.withColumn(slot, F.col(slot) + F.col(first)).select(*columns, slot)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 24 shuffled shards, and show where each would lie with one more."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return shuffled_shards(docs).select(
        "doc_id",
        text_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(row_key(), SHARDS + 1).alias("grown_shard"),
    )
