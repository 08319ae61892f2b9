import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from moderato.llm import near_duplicates as N
from moderato.llm.components import connected_components
from moderato.llm.words import SPACED, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text):
    own = WORD.findall(text.lower() if text else "")
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def expected(rows):
    """The smallest reachable id of every row, from all pairs."""
    sets = {i: shingle_set(t) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y) and group[a] < group[b]:
                    group[b], changed = group[a], True
    return {i: (len(sets[i]), group[i]) for i in sets}


def near_copies(seed):
    r = random.Random(seed)
    rows = []
    for size in (6, 40, 150):
        base = [f"w{r.randint(0, 10**6)}" for _ in range(size)]
        for _ in range(18):
            own = list(base)
            for _ in range(r.randint(0, max(1, size // 25))):
                own[r.randrange(size)] = f"n{r.randint(0, 10**6)}"
            rows.append(" ".join(own))
    return [*rows, None, "", " \n ", "one two", "ONE  two", "one two three", "a " * 50, "a " * 90]


def test_groups_match_all_pairs(spark):
    rows = list(enumerate(near_copies(1), 3))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("x")).withColumn("bits", F.lit(1))
    found = {r["doc_id"]: r for r in N.near_duplicates(docs).collect()}
    want = expected(rows)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == want
    assert all(r["kept"] == (i == r["component_id"]) for i, r in found.items())


@pytest.mark.parametrize("seed", [2, 3])
def test_pairs_beyond_the_hubs_are_found(spark, monkeypatch, seed):
    # No comparison with a hub confirms anything, so all links come from rare shingles.
    real, calls = N._confirm, []

    def confirm(percent):
        calls.append(percent)
        return real(1000 if len(calls) == 1 else percent)

    monkeypatch.setattr(N, "_confirm", confirm)
    rows = list(enumerate(near_copies(seed)))
    found = N.near_duplicates(spark.createDataFrame(rows + rows[::2], "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected(rows)
    assert len(calls) == 2


def test_repeated_rows_and_missing_ids(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(2, text), (2, text), (None, text), (1, text)], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in N.near_duplicates(docs).collect())
    assert found == [(0, 0, True), (1, 1, True), (2, 1, False), (2, 1, False)]
    kept = N.without_near_duplicates(docs)
    assert kept.schema == docs.schema and sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1]


def test_training_texts_keep_no_copies_at_a_similarity_of_80(spark):
    own = [f"w{i}" for i in range(100)]
    # Each changed word is in 5 of the 96 shingles: 86 of 106 are equal, then 81 of 111.
    rows = [(k, " ".join(f"x{k}" if i in at else w for i, w in enumerate(own))) for k, at in enumerate([(), (30, 60), (20, 50, 80)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 2]
    assert N.without_near_duplicates(docs).count() == 3


@pytest.mark.parametrize("percent", [80, 85, 90, 100])
def test_bands_miss_few_pairs_at_the_limit(percent):
    assert (1 - (percent / 100) ** N.BAND_ROWS) ** N.bands_for(percent) <= 1e-5
    assert N.bands_for(85) == N.BANDS and N.margin_for(85) == N.ESTIMATE_MARGIN


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert N.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("share", [0.5, 0.85, 1.0])
def test_estimates_are_near_the_similarity(spark, share):
    r = random.Random(4)
    same = [f"s{r.random()}" for _ in range(3000)]
    own = [[f"{k}{r.random()}" for _ in range(round(3000 * (1 / share - 1) / 2))] for k in "ab"]
    texts = pa.array([" ".join(same + x) for x in own])
    sets = [s for g in words(texts, SPACED) for s in N.shingles(g)]
    packed = N._packed(np.array([N._minima(s) for s in sets])).view(np.int64).tolist()
    row = spark.createDataFrame([tuple(packed)], "a array<long>, b array<long>")
    exact = len(np.intersect1d(*sets)) / len(np.union1d(*sets))
    assert abs(row.select(N.estimated_similarity(F.col("a"), F.col("b"))).first()[0] - exact) < N.ESTIMATE_MARGIN


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(5, x) for x in (7, 8, 9)] + [(3, 3), (8, 5), (None, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    want = {i: 10 for i in range(10, 41)} | {i: 5 for i in (5, 7, 8, 9)}
    assert {r["node"]: r["component"] for r in found.collect()} == want
    assert found.count() == len(want)
