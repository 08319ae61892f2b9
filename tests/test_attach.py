"""Lookups of frequent keys, and scoring that relies on them."""

from pyspark.sql import functions as F

from moderato.operators import metrics as M
from moderato.operators import moderation as MOD
from moderato.operators import naive_bayes as nb
from moderato.session import attach


def test_frequent_keys_are_looked_up_like_the_rest(spark):
    keys = ["hot"] * 500 + ["warm"] * 40 + [f"k{i}" for i in range(60)] + [None, "unlisted"]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key string").repartition(5)
    table = rows.filter("key IS NOT NULL AND key <> 'unlisted'").groupBy("key").agg(F.count("*").alias("uses")).withColumn("value", F.length("key"))
    want = sorted((i, k, None if k in (None, "unlisted") else len(k)) for i, k in enumerate(keys))
    for max_rows, max_frequent in ((1000, 10), (0, 10), (0, 1), (0, 100_000)):
        found = attach(rows, table, "key", max_rows, max_frequent).select("id", "key", "value").collect()
        assert sorted(map(tuple, found)) == want


def test_scores_do_not_depend_on_broadcast_limits(spark, monkeypatch):
    # Made-up comments and messages.
    train = spark.createDataFrame([("xau lam nhe", 1), ("vui ve nhe", 0), ("rat xau", 1), ("rat vui", 0)], "text string, label int")
    model = nb.fit(train)
    texts = ["  xau   vui\tXAU ", "vui <b a> ve", "", None, "\U0001F600 \U0001F600", "nhe " * 50, "xau\n", "à xau"]
    messages = spark.createDataFrame(list(enumerate(texts)), "msg_id long, text string")
    want = sorted(map(repr, MOD.explain(messages, model, 0.5, ["xau"]).collect()))
    assert any("***" in r for r in want)
    monkeypatch.setattr(nb, "MAX_BROADCAST_WORDS", 0)
    monkeypatch.setattr(nb, "MAX_BROADCAST_NGRAMS", 0)
    assert sorted(map(repr, MOD.explain(messages, model, 0.5, ["xau"]).collect())) == want


def test_curve_is_the_same_for_any_number_of_ranges(spark):
    rows = [(g, (i * 37 % 101) / 101, int(i % 3 == 0)) for g in ("a", "b") for i in range(400 if g == "a" else 7)]
    scores = spark.createDataFrame(rows, "g string, p_toxic double, label int")
    curves = [sorted(map(tuple, M.pr_curve(scores, group_cols=["g"], buckets=n).drop("bucket").collect())) for n in (None, 1, 3, 300)]
    assert all(c == curves[0] for c in curves)
