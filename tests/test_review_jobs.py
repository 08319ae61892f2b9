import datetime
import re

import pytest
from pyspark.sql import functions as F

from moderato.plans import corpus_jobs, message_jobs, review_jobs
from moderato.plans.workspace import Workspace
from moderato.sources import store
from moderato.sources.corpus import CorpusError


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def model_dir(spark, small_tables):
    return Workspace(spark, small_tables).save_primary("2024-01-01")


def test_days_in_several_runs_equal_one_run(spark, small_tables, model_dir, tmp_path):
    whole = review_jobs.moderate_days_with_saved_model(spark, small_tables, model_dir)
    want = rows(whole)
    messages = message_jobs.dedupe_deliveries(spark, small_tables)
    assert len(want) == messages.count() == len({r[1] for r in want})
    days = sorted({r[0] for r in want})
    out = str(tmp_path / "days")
    half = len(days) // 2
    for part in (days[half:], days[:half], days[:1]):
        found = review_jobs.moderate_days_with_saved_model(spark, small_tables, model_dir, part, out)
        assert rows(found) == [r for r in want if r[0] in part]
    assert rows(review_jobs.moderated_days(spark, out)) == want
    first = messages.select("msg_id", F.unix_seconds("first_received_at")).collect()
    utc = {i: datetime.datetime.fromtimestamp(s, datetime.UTC).date() for i, s in first}
    assert all(utc[r[1]] == r[0] for r in want)


def test_moderation_needs_a_saved_model(spark, small_tables, tmp_path):
    with pytest.raises(store.ModelNotFound):
        review_jobs.moderate_days_with_saved_model(spark, small_tables, str(tmp_path / "none"))


def test_misclassified_comments(spark, small_tables):
    found = review_jobs.misclassified_comments(spark, small_tables).collect()
    ws = Workspace(spark, small_tables)
    scores = ws.primary_scores.filter("split = 'dev'").collect()
    want = {r["comment_id"]: "missed" if r["label"] else "overblocked" for r in scores if (r["p_toxic"] >= ws.threshold) != (r["label"] == 1)}
    assert {r["comment_id"]: r["error"] for r in found} == want and len(found) == len(want)
    for r in found:
        blank = not (r["free_text"] or "").strip()
        assert (r["top_word"] is None) == blank or r["top_word"] in r["free_text"]
        assert (r["label_id"] > 0) == (r["error"] == "missed")


def test_disguises_of_a_word(spark):
    got = spark.range(1).select(*[c.alias(n) for n, c in review_jobs.disguises(F.lit("đeaI")).items()]).first().asDict()
    assert got == {"plain": "đeaI", "elongated": "đeaIIIII", "spaced": "đ e a I", "starred": "đ***", "digits": "đ341"}


def test_disguise_recall_laws(spark, data_root):
    found = {(r["disguise"], r["policy"]): r for r in review_jobs.disguise_recall(spark, f"{data_root}/sf0.01").collect()}
    assert len(found) == 15 and len({r["comments"] for r in found.values()}) == 1
    plain = found["plain", "lexicon"]
    assert plain["comments"] > 0 and plain["recall"] == 1.0
    for name in ("plain", "elongated", "spaced", "starred", "digits"):
        assert found[name, "hybrid"]["caught"] >= max(found[name, p]["caught"] for p in ("classifier", "lexicon"))


def test_review_of_lexicon_words(spark, tmp_path):
    # Made-up comments and word lists.
    comments = [
        (1, "train", "foo bar", 1), (2, "train", "foo foo", 0), (3, "dev", "baz", 2), (4, "test", "foo", 1), (5, "dev", None, 0), (6, "dev", "foo baz", 0),
    ]
    spark.createDataFrame(comments, "comment_id long, split string, free_text string, label_id int").write.parquet(f"{tmp_path}/comment_splits.parquet")
    words = [("mask", "foo"), ("mask", "bar"), ("seed", "baz"), ("seed", "foo"), ("mask", "unseen")]
    spark.createDataFrame(words, "list_name string, word string").write.parquet(f"{tmp_path}/lexicon_words.parquet")
    assert rows(review_jobs.review_lexicon_words(spark, str(tmp_path))) == [
        ("bar", True, 1, 0, 1.0, 0, 0), ("baz", False, 1, 1, 0.5, 1, 0), ("foo", True, 1, 2, 1 / 3, 0, 2), ("unseen", True, 0, 0, None, 0, 0),
    ]


def test_csv_corpus_equals_the_table(spark, small_tables):
    columns = ["comment_id", "split", "free_text", "label_id", "label"]
    table = corpus_jobs.ingest_labelled_corpus(spark, small_tables).withColumn("free_text", F.when(F.col("free_text") != "", F.col("free_text")))
    assert rows(corpus_jobs.ingest_csv_corpus(spark, small_tables)) == rows(table.select(*columns))


def test_csv_files_of_one_folder_with_different_columns(spark, tmp_path):
    # Made-up files, also with names that need escaping in a URL.
    for name, text in {
        "train/a b%20c.csv": "comment_id,free_text,label_id\n1,one,0\n",
        "train/b+.csv": "label_id,extra,comment_id,free_text\n2,x,2,two\n1,x,3,three\n",
        "train/c.csv": "free_text,label_id\nfour,1\n",
        "dev/a.csv": "comment_id,free_text,label_id\n5,five,0\n",
        "test/a.csv": "comment_id,free_text,label_id\n6,six,0\n",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    found = corpus_jobs.ingest_csv_corpus(spark, "", str(tmp_path)).select("comment_id", "free_text", "label_id").collect()
    assert {(r.free_text, r.label_id, r.comment_id if r.comment_id > 0 else None) for r in found} == {
        ("one", 0, 1), ("two", 2, 2), ("three", 1, 3), ("four", 1, None), ("five", 0, 5), ("six", 0, 6)
    }


def test_csv_files_of_other_layouts(spark, tmp_path):
    # Made-up files: other column orders, an extra column, line breaks and missing ids.
    for split, text in {
        "train": 'extra,label_id,free_text\nx,1," a, ""b""\r\nc "\ny,0,\nz,7,NA\n',
        "dev": "free_text,label_id\nNA,2\n",
        "test": 'label_id,free_text\n0,""\n',
        "other": "free_text,label_id\nleft out,0\n",
    }.items():
        (tmp_path / split).mkdir()
        (tmp_path / split / "part.csv").write_bytes(text.encode())
    found = corpus_jobs.ingest_csv_corpus(spark, "", str(tmp_path))
    assert rows(found.select("split", "free_text", "label_id", "label")) == sorted(
        [("train", ' a, "b"\r\nc ', 1, 1), ("train", None, 0, 0), ("dev", "NA", 2, 1), ("test", None, 0, 0)], key=repr
    )
    assert found.select("comment_id").distinct().count() == 4
    (tmp_path / "dev" / "part.csv").write_text("free_text,label_id\nNA,9\n")
    with pytest.raises(CorpusError, match=re.escape("dev")):
        corpus_jobs.ingest_csv_corpus(spark, "", str(tmp_path))


def test_hard_cases_are_found_as_typed(spark, tmp_path):
    # Made-up comments that disguise made-up words.
    texts = [
        " n a\tm e x", "a n a m e", "naaaame NAAAME!", "n*m* **** n*mes", "n4m3 name", "n a b m e", "ná*e", None, "name", "t a o  t.aoo", "tooo t0o", "na me",
    ]
    comments = [(i, "train", text, i % 3) for i, text in enumerate(texts)] + [(90, "dev", "n4m3", 1)]
    spark.createDataFrame(comments, "comment_id long, split string, free_text string, label_id int").write.parquet(f"{tmp_path}/comment_splits.parquet")
    spark.createDataFrame([("mask", "name"), ("mask", "too"), ("mask", "to"), ("seed", "me")], "list_name string, word string").write.parquet(f"{tmp_path}/lexicon_words.parquet")
    found = review_jobs.collect_hard_cases(spark, str(tmp_path)).collect()
    assert sorted((r["comment_id"], r["category"], r["word"], r["spelling"]) for r in found) == [
        (0, "spaced_letters", "name", "n a\tm e"),
        (1, "spaced_letters", "name", "n a m e"),
        (2, "elongation", "name", "naaaame"),
        (3, "stars_swapped", "name", "n*m*"),
        (4, "digits_for_letters", "name", "n4m3"),
        (10, "digits_for_letters", "too", "t0o"),
        (10, "elongation", "to", "tooo"),
    ]
    assert all(r["text"] == texts[r["comment_id"]] and r["label"] == int(r["comment_id"] % 3 > 0) for r in found)
