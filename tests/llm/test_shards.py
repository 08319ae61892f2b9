"""Shards: every row once, slots without gaps, and few moves when a shard is added."""

from collections import Counter, defaultdict

from moderato.llm.shards import shuffled_shards

DOCS = "doc_id long, text string, Shard string"


def rows_by_shard(df):
    shards = defaultdict(list)
    for row in df.collect():
        shards[row["shard_"]].append(row)
    return {shard: sorted(rows, key=lambda row: row["slot"]) for shard, rows in shards.items()}


def test_rows_are_dealt_once_and_shuffled(spark):
    rows = [(i, f"text {i} é", "kept") for i in range(600)]
    rows += [(5, "hot", "kept")] * 500 + [(None, "no id", "kept"), (None, None, None), (9000, None, None), (9001, "", None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5, "doc_id")
    made = shuffled_shards(docs, n_shards=4, bucket_bytes=1000)
    assert made.columns == [*docs.columns, "shard_", "bucket", "slot"]
    shards = rows_by_shard(made)
    assert Counter((r["doc_id"], r["text"], r["Shard"]) for part in shards.values() for r in part) == Counter(rows)
    for part in shards.values():
        assert [row["slot"] for row in part] == list(range(len(part)))
    # Equal rows share a shard, yet no bucket of it holds them all.
    hot = {(row["shard_"], row["bucket"]) for part in shards.values() for row in part if row["text"] == "hot"}
    assert len({shard for shard, _ in hot}) == 1 and len(hot) > 4
    sizes = Counter((row["shard_"], row["bucket"]) for part in shards.values() for row in part)
    assert max(sizes.values()) < 130
    ids = [row["doc_id"] for row in shards[0] if row["doc_id"] is not None]
    assert ids != sorted(ids)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    docs = spark.createDataFrame([(i, "x", None) for i in range(2000)], DOCS)
    before = {r["doc_id"]: r["shard_"] for r in shuffled_shards(docs, n_shards=7).collect()}
    after = {r["doc_id"]: r["shard_"] for r in shuffled_shards(docs, n_shards=8).collect()}
    assert {after[i] for i in after if after[i] != before[i]} == {7}
    assert all(150 < n < 350 for n in Counter(after.values()).values())


def test_equal_runs_give_equal_orders(spark, tmp_path):
    spark.range(300).selectExpr("id as doc_id", "'x' as text").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    one, other = ({r["doc_id"]: (r["shard"], r["slot"]) for r in shuffled_shards(docs, 3, seed).collect()} for seed in (1, 1))
    assert one == other
    assert one != {r["doc_id"]: (r["shard"], r["slot"]) for r in shuffled_shards(docs, 3, seed=2).collect()}


def test_empty_table(spark):
    assert shuffled_shards(spark.createDataFrame([], DOCS)).collect() == []
