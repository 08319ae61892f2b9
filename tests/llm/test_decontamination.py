import random
import re

import pyarrow as pa
import pytest

from moderato.llm import decontamination as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, matches string, lang string"


def expected(text, items):
    """Number of words, hit places and item ids by comparing every stretch with every window."""
    own, hit, names = WORD.findall((text or "").lower()), set(), set()
    for name, item in items:
        theirs = WORD.findall((item or "").lower())
        size = min(13, len(theirs))
        for i in range(len(theirs) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == theirs[i : i + size]:
                    hit.update(range(j, j + size))
                    names |= {str(name)} if name is not None else set()
    return len(own), hit, names


def random_texts(seed, n):
    r = random.Random(seed)
    texts = [" ".join(r.choice("ab") for _ in range(r.randint(0, 40))) for _ in range(n)]
    return [*texts, None, "", "...", "a " * 60]


def test_windows_match_brute_force(spark):
    items = list(enumerate(["a b " * 8, "b a a b a b b a a a b b a b a", "b b b", "", None, "a b " * 8])) + [(None, "a a b b")]
    texts = random_texts(3, 60)
    docs = spark.createDataFrame([(i, t, "own", "en") for i, t in enumerate(texts)], DOCS)
    found = D.benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string"), "found").collect()
    assert len(found) == len(texts)
    for row in found:
        n, hit, names = expected(row["text"], items)
        places = {k for s in row["found"]["hits"] for k in range(s["start"], s["end"])}
        assert (row["found"]["n_words"], places, set(row["found"]["items"])) == (n, hit, names)


def test_blocks_of_items_add_up(spark, monkeypatch):
    items = spark.createDataFrame([(i, t) for i, t in enumerate(random_texts(5, 8))], "item_id long, text string")
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(random_texts(6, 20))], DOCS)
    whole = D.benchmark_matches(docs, items).collect()
    monkeypatch.setattr(D, "BLOCK_WORDS", 5)
    merged = D.benchmark_matches(docs, items).collect()
    for a, b in zip(whole, merged, strict=True):
        places = [{k for s in r["matches"]["hits"] for k in range(s["start"], s["end"])} for r in (a, b)]
        assert places[0] == places[1] and a["matches"]["items"] == b["matches"]["items"]


def test_only_contaminated_rows_go_and_columns_stay(spark):
    passage = "q w e r t z u i o p a s d"
    rows = [(1, passage, "x", "en"), (2, passage + " n" * 300, "x", None), (3, None, None, None), (None, passage.upper(), "x", "en")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = D.without_contaminated(docs, spark.createDataFrame([(7, passage)], "item_id long, text string"))
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3]


@pytest.mark.parametrize("items", [[], [(1, None)], [(1, "")]])
def test_without_benchmark_texts_nothing_is_contaminated(spark, items):
    docs = spark.createDataFrame([(1, "a b c", "", ""), (2, None, "", "")], DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert [r["matches"]["n_words"] for r in D.benchmark_matches(docs, benchmark).orderBy("doc_id").collect()] == [3, 0]
    assert D.without_contaminated(docs, benchmark).count() == 2
    assert D.benchmark_matches(docs.limit(0), benchmark).count() == 0


def test_longest_matches(spark):
    docs = spark.createDataFrame([(5, "x a b c y"), (4, "b c d"), (9, None)], "doc_id long, text string")
    found = D.longest_matches(docs, spark.createDataFrame([(1, "a b c d e")], "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [("1", 0, 3, 5, 1), ("1", 1, 3, 4, 0), ("1", 2, 2, 4, 1), ("1", 3, 1, 4, 2)]


def test_suffixes_are_sorted():
    items = D._block(["1"], ["a b a b b a c"])
    shard = D.Shard(pa.array(["a b a b a", "b b z a", None, "c a b"]), items)
    suffixes = [shard.text[i:].tolist() for i in shard.order]
    longest = int(items.limits[-1])
    assert [s[:longest] for s in suffixes] == sorted(s[:longest] for s in suffixes)
