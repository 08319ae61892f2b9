"""N-gram counts per document."""

from collections import Counter

from pyspark.sql import functions as F

import brute
from moderato.operators.ngrams import doc_ngram_counts
from moderato.plans.model_jobs import count_vectorize


def test_counts_stay_in_the_row_of_their_document(spark, capsys):
    texts = {1: "aaaa aa ab", 2: "", 3: None, 4: "\U0001d49c\U0001d49cx a a"}
    docs = spark.createDataFrame(list(texts.items()), "id bigint, text string")
    counts = doc_ngram_counts(docs, "id", F.filter(F.split("text", " "), lambda w: w != ""))
    expected = {(i, g): n for i, text in texts.items() for g, n in Counter(brute.doc_ngrams(text or "")).items()}
    rows = counts.collect()
    assert {(r.id, r.ngram): r.n for r in rows} == expected
    assert len(rows) == len(expected)
    counts.explain()
    plan = capsys.readouterr().out
    assert "Generate" in plan and "Exchange" not in plan and "Aggregate" not in plan


def test_vectorized_comments_are_counted_where_they_are(spark, tmp_path, capsys):
    comments = [(1, "train", "ab", 0), (2, "train", "abab cd", 1), (3, "dev", "abab xy", 0), (4, "test", "zz", 1)]
    columns = "comment_id bigint, split string, free_text string, label_id int"
    spark.createDataFrame(comments, columns).write.parquet(f"{tmp_path}/comment_splits.parquet")
    vectors = count_vectorize(spark, str(tmp_path))
    known = {g for text in ("ab", "abab cd") for g in brute.doc_ngrams(text)}
    expected = {(3, g): n for g, n in Counter(brute.doc_ngrams("abab xy")).items() if g in known}
    assert {(r.comment_id, r.ngram): r.n for r in vectors.collect()} == expected
    vectors.explain()
    assert "Aggregate" not in capsys.readouterr().out
