"""Chat messages: the arrival log of deliveries.

A message can be delivered more than once (same msg_id and values, later
``received_at``) and a delivery can be logged twice. Moderation works on one
row per msg_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHAT_SCHEMA = (
    "msg_id bigint, room_id bigint, user_id bigint, sent_at timestamp, "
    "received_at timestamp, text string"
)

MICROS_PER_DAY = 86_400_000_000


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(MICROS_PER_DAY)).cast("int"))


def dedupe_deliveries(chat: DataFrame) -> DataFrame:
    """One row per msg_id with its delivery count and first and last receive times.

    Deliveries of one msg_id should agree in room, sender, send time and text;
    where they do not, the first delivery's values are kept, so the result never
    depends on row order. Partial aggregation collapses repeats before the
    shuffle by msg_id.
    """
    return chat.groupBy("msg_id").agg(
        F.min_by("room_id", "received_at").alias("room_id"),
        F.min_by("user_id", "received_at").alias("user_id"),
        F.min_by("sent_at", "received_at").alias("sent_at"),
        F.min_by("text", "received_at").alias("text"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def distinct_messages(chat: DataFrame, *columns: str) -> DataFrame:
    """One row per msg_id with ``columns``, all taken from its first delivery."""
    aggs = [
        F.min(c).alias(c) if c == "received_at" else F.min_by(c, "received_at").alias(c)
        for c in columns
    ]
    return chat.groupBy("msg_id").agg(*aggs)
