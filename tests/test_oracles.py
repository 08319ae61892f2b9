"""Jobs compared with SQL stating their result, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from moderato.plans import corpus_jobs, message_jobs, model_jobs

CASES = [
    (corpus_jobs.load_split, corpus_jobs.TRAIN_SPLIT_ROWS_SQL),
    (corpus_jobs.load_all_splits, corpus_jobs.ALL_SPLIT_ROWS_SQL),
    (corpus_jobs.canonicalize_labels, corpus_jobs.CANONICAL_LABELS_SQL),
    (corpus_jobs.class_distribution, corpus_jobs.CLASS_COUNTS_SQL),
    (corpus_jobs.class_balance_check, corpus_jobs.TOXIC_BAND_SQL),
    (corpus_jobs.label_id_counts, corpus_jobs.RAW_LABEL_COUNTS_SQL),
    (corpus_jobs.text_lengths, corpus_jobs.RAW_TEXT_LENGTHS_SQL),
    (corpus_jobs.length_summary, corpus_jobs.TRAIN_LENGTH_SUMMARY_SQL),
    (message_jobs.dedupe_deliveries, message_jobs.FIRST_DELIVERY_SUMMARY_SQL),
    (model_jobs.majority_baseline, model_jobs.MAJORITY_BASELINE_SQL),
    (corpus_jobs.split_preview, corpus_jobs.SPLIT_PREVIEW_SQL),
]


def duck(tables, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("comment_splits", "chat_messages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "timestamp"):
        return round(v.timestamp(), 6)
    return v


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_tables, odd_tables, job, sql, which):
    tables = small_tables if which == "small" else odd_tables
    cols, expected = duck(tables, sql)
    got = job(spark, tables).select(*cols).collect()
    key = lambda row: tuple((x is None, str(x)) for x in row)
    a = sorted((tuple(norm(v) for v in r) for r in got), key=key)
    b = sorted((tuple(norm(v) for v in r) for r in expected), key=key)
    assert a == b
