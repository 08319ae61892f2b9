"""Cleaning, splitting and masking of single texts."""

import pytest
from pyspark.sql import functions as F

import brute
from moderato.functions import text as T
from moderato.operators import moderation as MOD

CLEANING = [
    ("Cà Phê Sữa Đá", "cà phê sữa đá"),
    ("Đồ NGUuuu vãiii 😡 http://x.co", "đồ ngu vãi"),
    ("cooool", "col"),
    ("cool", "cool"),
    ("😡😡😡", ""),
    ("à", "à"),
    ("c*** 1000", "c* 10"),
    ("x<br>y &amp; z", "x y &amp; z"),
    ("1 < 2 and 3 > 2", "1 2"),
    ("see WWW.Example.org/a now", "see now"),
    ("httppp://x", "http://x"),
    ("a\u00a0\u001fb", "a b"),
    (" x\u3000", "x"),
    ("a\u200bb", "a\u200bb"),
    ("", ""),
    (None, ""),
]

# A tiny lexicon for the masking examples below.
LEXICON = ["ngu", "đm"]
MASKING = [
    ("đồ ngu vãi", "đồ *** vãi"),
    ("thằng ngu ơi", "thằng *** ơi"),
    ("Bạn nguuu thế", "Bạn *** thế"),
    ("Yêu mẹ", "Yêu mẹ"),
    ("đồ  ngu   vãi", "đồ  ***   vãi"),
    ("😡😡😡", "😡😡😡"),
    ("ngu! đ.m", "*** ***"),
    ("Nguyễn ngủ nguy", "Nguyễn ngủ nguy"),
    ("ok😡ngu", "***"),
    ("ngu,ngu", "ngu,ngu"),
    ("n\u200bg\u200bu", "***"),
    ("n\u200dg\u200du", "n\u200dg\u200du"),
    ("ngủ", "ngủ"),
    ("", ""),
    (None, ""),
]


def frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, text string")


def test_cleaning_examples(spark):
    df = frame(spark, [a for a, _ in CLEANING])
    got = {r.id: r.c for r in df.select("id", T.clean_text(F.col("text")).alias("c")).collect()}
    for i, (raw, expected) in enumerate(CLEANING):
        assert got[i] == expected, raw
        assert brute.clean(raw) == expected, raw


def test_steps_end_in_clean_text(spark):
    df = frame(spark, [a for a, _ in CLEANING])
    steps = T.clean_steps(F.col("text"))
    rows = df.select(*[c.alias(k) for k, c in steps.items()], T.clean_text(F.col("text")).alias("whole")).collect()
    for r in rows:
        assert r.cleaned == r.whole
        assert r.guarded is not None


def test_nfc_gate_skips_stable_text(spark):
    df = frame(spark, ["abc", "Cà Phê", "à", "Å", "😡 x", "가"])
    rows = df.select("id", T.nfc_may_change(F.col("text")).alias("g"), T.nfc(F.col("text")).alias("n")).orderBy("id").collect()
    assert [r.g for r in rows] == [False, False, True, True, False, True]
    import unicodedata

    assert [r.n for r in rows] == [unicodedata.normalize("NFC", t) for t in ["abc", "Cà Phê", "à", "Å", "😡 x", "가"]]


def test_char_ngrams(spark):
    row = spark.range(1).select(
        T.char_ngrams(F.lit("a")).alias("one"), T.char_ngrams(F.lit("abc")).alias("three"), T.char_ngrams(F.lit("ab")).alias("two")
    ).first()
    assert row.one == [" a", "a ", " a "]
    assert len(row.three) == 9 and len(row.two) == 6
    assert sorted(row.three) == sorted(brute.word_ngrams("abc"))


@pytest.mark.parametrize("n_min,n_max", [(1, 3), (2, 5), (3, 3)])
def test_char_ngram_lengths(spark, n_min, n_max):
    got = spark.range(1).select(T.char_ngrams(F.lit("xyzw"), n_min, n_max).alias("g")).first().g
    assert sorted(got) == sorted(brute.word_ngrams("xyzw", n_min, n_max))


def test_masking_examples(spark):
    df = MOD.with_nfc(frame(spark, [a for a, _ in MASKING]))
    got = {r.id: r.display for r in MOD.censor(df, LEXICON).collect()}
    for i, (raw, expected) in enumerate(MASKING):
        assert got[i] == expected, raw
        assert brute.masked(raw, set(LEXICON)) == expected, raw


def test_lexicon_match_words_in_order(spark):
    df = MOD.with_nfc(frame(spark, ["ngu x NGUUU, đ.m", "", None, "tams ngu"]))
    rows = {r.id: r for r in MOD.lexicon_match(df, LEXICON).collect()}
    assert rows[0].words == ["ngu", "NGUUU,", "đ.m"] and rows[0].hits == 3 and rows[0].hit
    assert rows[1].words == [] and not rows[1].hit
    assert rows[2].words == [] and rows[2].hits == 0
    assert rows[3].words == ["ngu"]


def test_highlight_escapes_and_wraps(spark):
    df = MOD.with_nfc(frame(spark, ["<b> ngu & 'x'\"", None]))
    rows = {r.id: r.html for r in MOD.highlight_html(df, LEXICON).collect()}
    assert rows[0] == (
        MOD.HTML_OPEN + "&lt;b&gt; " + MOD.HIGHLIGHT_OPEN + "ngu" + MOD.HIGHLIGHT_CLOSE + " &amp; &#x27;x&#x27;&quot;" + MOD.HTML_CLOSE
    )
    assert rows[1] == MOD.HTML_OPEN + MOD.HTML_CLOSE


def test_token_offsets_are_code_points(spark):
    texts = ["😡 ab\tc", "  lead", "", None, "x" * 3000 + " y", "a\u3000b"]
    rows = MOD.tokenize_spans(frame(spark, texts), "id", "text").collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.id, []).append((r.pos, r.word, r.start, r.end))
    for i, t in enumerate(texts):
        expected = [(p, w, s, e) for p, (w, s, e) in enumerate(brute.tokens(t))]
        assert sorted(by_id.get(i, [])) == expected
