"""Generated texts: cleaning, tokens and masking agree with the brute-force versions."""

import hypothesis.strategies as st
from hypothesis import HealthCheck, given, settings
from pyspark.sql import functions as F

import brute
from moderato.functions import text as T
from moderato.operators import moderation as MOD

# Building blocks chosen to hit every cleaning rule: letters with composed and
# decomposed accents, digits, stars and punctuation, emoji and joiners, every
# kind of white space, tag and link fragments, and repeated letters.
PIECES = [
    "a", "b", "n", "g", "u", "\u0111", "\u01a1", "\u01b0", "\u00e0", "a\u0300", "u\u0309", "A", "\u0110", "NGU",
    "1", "0", "*", ".", ",", "!", "<", ">", "<b>", "</i>", "&amp;", "http://", "https://x.y/", "www.", "WWW.",
    "\U0001F621", "\U0001F525", "\u2764\ufe0f", "\u200d", "\u200b", "\ufe0f", "\U0001F44D\U0001F3FD",
    " ", "  ", "\t", "\n", "\r\n", "\u00a0", "\u3000", "\u001f", "\u2009", "\u0085", "\u2000",
    "ngu", "nguuu", "\u0111m", "\u0111.m", "ooooo", "xyz", "\uff54", "t\u0338", "\u212b", "\u1100\u1161",
]
TEXTS = st.lists(st.sampled_from(PIECES), min_size=0, max_size=12).map("".join)
LEXICON = ["ngu", "\u0111m", "xyz"]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXTS, min_size=80, max_size=80))
def test_generated_texts(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)] + [(len(texts), None)]
    df = MOD.with_nfc(spark.createDataFrame(rows, "id long, text string"))
    out = MOD.censor(MOD.lexicon_match(df, LEXICON), LEXICON).select(
        "id", "text", T.clean_text(F.col("text")).alias("cleaned"), "display", "words"
    )
    lexicon = set(LEXICON)
    for r in out.collect():
        assert r.cleaned == brute.clean(r.text), repr(r.text)
        assert r.display == brute.masked(r.text, lexicon), repr(r.text)
        expected = [w for w, _, _ in brute.tokens(r.text) if brute.is_listed(w, lexicon)]
        assert r.words == expected, repr(r.text)
    spans = MOD.tokenize_spans(spark.createDataFrame(rows, "id long, text string"), "id", "text").collect()
    got = {}
    for s in spans:
        got.setdefault(s.id, []).append((s.pos, s.word, s.start, s.end))
    for i, t in rows:
        assert sorted(got.get(i, [])) == [(p, w, a, b) for p, (w, a, b) in enumerate(brute.tokens(t))], repr(t)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="abđơ😡*. ", min_size=1, max_size=8), min_size=30, max_size=30))
def test_generated_word_ngrams(spark, words):
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "id long, w string")
    got = {r.id: r.g for r in df.select("id", T.char_ngrams(F.col("w")).alias("g")).collect()}
    for i, w in enumerate(words):
        assert sorted(got[i]) == sorted(brute.word_ngrams(w))
