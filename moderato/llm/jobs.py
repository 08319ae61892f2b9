"""Jobs over the tables of a folder that need a tokenizer's files.

The files lie in the folder that the environment variable TOKENIZER_DIR names.
They are read once where the job starts and sent to the executors.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from moderato.llm import secrets, sentence_pieces
from moderato.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to piece ids and decode them again."""
    return sentence_pieces.encoded_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(PIECE_MODEL))


def scan_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find secrets in every document."""
    return secrets.secret_counts(read_table(spark, tables_dir, "documents"), tokenizer_file(TOKEN_RANKS))
