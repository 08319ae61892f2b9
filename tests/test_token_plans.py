"""What the jobs on message tokens send through shuffles, and which texts they look at closely."""

import datetime

from pyspark.sql import functions as F

from moderato.functions import text as T
from moderato.operators import moderation as MOD
from moderato.operators import naive_bayes as nb
from moderato.plans import history_jobs, message_jobs
from moderato.plans.workspace import Workspace
from moderato.session import cut_lineage


def shuffles_of_tokens(df, generator="explode"):
    """The shuffles in ``df``'s plan that come after a text was split into rows."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    found = []
    for i, line in enumerate(lines):
        if f"Generate {generator}(" in line:
            depth = depths[i]
            for above, upper in zip(reversed(lines[:i]), reversed(depths[:i]), strict=True):
                if upper < depth:
                    depth = upper
                    found += [above.strip()] if "Exchange" in above else []
    return found


def optimised_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def kept_frames(monkeypatch, module):
    """The frames that ``module`` writes as intermediates from now on."""
    seen = []

    def keep(df):
        seen.append(df)
        return cut_lineage(df)

    monkeypatch.setattr(module, "cut_lineage", keep)
    return seen


def test_only_texts_that_may_hold_a_listed_word_are_checked_by_token(spark):
    # Texts made up for the test.
    texts = {"xin chào": False, "NGUUU, x": True, "ng<b u>u": True, "n.g.u": True, "ngu ngốc": True, "ngux": False, "": False, None: False}
    df = MOD.with_nfc(spark.createDataFrame([(t,) for t in texts], "text string"))
    found = {r["text"]: r["may"] for r in df.select("text", MOD.may_match(F.col("nfc_text"), ["ngu"]).alias("may")).collect()}
    assert found == texts


def test_lexicon_form_keeps_every_letter_of_the_alphabet(spark):
    letters = {c for c in map(chr, range(0x20, 0x1F00)) if c.isprintable() and c == c.lower()}
    kept = {c for c in letters if c in T.LEXICON_ALPHABET[6:] or c in "0123456789" or "a" <= c <= "z"}
    df = spark.createDataFrame([(c,) for c in letters], "c string")
    assert {r["c"] for r in df.filter(T.lexicon_form(F.col("c")) == F.col("c")).collect()} == kept


def test_tokens_are_scored_where_their_message_lies(spark):
    train = spark.createDataFrame([("ba bo", 0), ("xu ba", 1)], "text string, label int")
    msgs = spark.createDataFrame([(1, "ba  xu"), (2, None)], "msg_id long, text string")
    explained = MOD.explain(msgs, nb.fit(train), 0.5, ["xu"])
    assert shuffles_of_tokens(explained, "posexplode") == []
    spans = {r["msg_id"]: [(s["word"], s["start"], s["end"], s["toxic"]) for s in r["spans"]] for r in explained.collect()}
    assert spans == {1: [("ba", 0, 2, False), ("xu", 4, 6, True)], 2: []}


def test_word_scores_shuffle_words_without_their_messages(spark, small_tables, monkeypatch):
    seen = []

    def keep(df):
        seen.append(df)
        return cut_lineage(df)

    monkeypatch.setattr(message_jobs, "cut_lineage", keep)
    message_jobs.word_scores(spark, small_tables)
    shuffles = shuffles_of_tokens(seen[0])
    assert shuffles and not any("msg_id" in shuffle for shuffle in shuffles)


def test_only_messages_that_may_hold_a_new_word_are_masked_again(spark, tmp_path, monkeypatch):
    msgs = spark.createDataFrame([(i, t, t, 0.1, False, False, []) for i, t in enumerate(["xu ba", "ba"])], history_jobs.HISTORY_SCHEMA.rsplit(",", 1)[0])
    spans = F.transform(F.split("text", " "), lambda w: F.struct(w.alias("word"), F.lit(0).alias("start"), F.lit(2).alias("end"), F.lit(0.0).alias("score"), F.lit(False).alias("toxic")))
    history_jobs.save_history(msgs.withColumn("spans", spans), f"{tmp_path}/history")
    day = datetime.datetime(2026, 1, 1, tzinfo=datetime.UTC)
    lexicon = spark.createDataFrame([("xu", "mask", day)], "word string, list_name string, added_at timestamp")
    asked = []

    def none(text, words):
        asked.append(words)
        return F.lit(False)

    with monkeypatch.context() as patched:
        patched.setattr(MOD, "may_match", none)
        assert history_jobs.remask_history(spark, f"{tmp_path}/history", lexicon).isEmpty()
    assert asked == [["xu"]]
    assert [r["new_display"] for r in history_jobs.remask_history(spark, f"{tmp_path}/history", lexicon).collect()] == ["*** ba"]


def test_verdicts_clean_each_message_once(spark, small_tables):
    assert "regexp_replace" not in optimised_plan(message_jobs.message_verdicts(Workspace(spark, small_tables)))


def test_masks_and_flags_need_no_offsets(spark):
    train = spark.createDataFrame([("ba bo", 0), ("xu ba", 1)], "text string, label int")
    msgs = spark.createDataFrame([(1, "ba  xu"), (2, None), (3, "bo")], "msg_id long, text string")
    masked = MOD.explain(msgs, nb.fit(train), None, ["xu"]).select("msg_id", "display", "flagged")
    assert "token_starts" not in optimised_plan(masked)
    assert {tuple(r) for r in masked.collect()} == {(1, "ba  ***", True), (2, "", False), (3, "bo", False)}


def test_flag_reasons_write_flagged_messages_only(spark, small_tables, monkeypatch):
    written = kept_frames(monkeypatch, message_jobs)
    reasons = message_jobs.flag_reasons(spark, small_tables)
    assert not reasons.isEmpty()
    assert "text" not in written[-1].columns and written[-1].filter("not flagged").isEmpty()
