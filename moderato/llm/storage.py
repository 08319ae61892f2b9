"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moderato.session import work_dir

#: Bytes that a writing task gathers in memory before they go to its file.
ROW_GROUP_BYTES = 16 << 20


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps then read what they need of it, and a lost executor costs a new
    read instead of the work behind the table. Each call writes to a folder of
    its own. ``compression`` names a Parquet codec, if not the session's own.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
