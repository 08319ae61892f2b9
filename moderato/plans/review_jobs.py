"""Jobs that review what a trained model and the word lists do to comments and messages."""

from __future__ import annotations

import datetime
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.functions import text as T
from moderato.operators import moderation as MOD
from moderato.plans.workspace import Workspace, today
from moderato.session import cut_lineage, work_dir
from moderato.sources import store
from moderato.sources.chat import utc_day
from moderato.sources.corpus import labelled_corpus


# --- moderation by day --------------------------------------------------------------


def moderate_days_with_saved_model(
    spark: SparkSession,
    tables_dir: str,
    model_dir: str | None = None,
    days: list[datetime.date] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Moderate the messages of some days (default all) with a model saved earlier.

    Nothing is trained when ``model_dir`` is given; a folder without a model or
    threshold fails. A message belongs to the UTC day of its first delivery. Rows
    go to ``out_dir``, partitioned by run and day; ``moderated_days`` reads them.
    Returns the rows of the days processed.
    """
    ws = Workspace(spark, tables_dir)
    model_dir = model_dir or ws.save_primary(today())
    model, threshold = store.load_model(spark, model_dir), store.load_threshold(spark, model_dir)
    msgs = ws.messages("text", "received_at").select("msg_id", "text", utc_day("received_at").alias("day"))
    if days is not None:
        msgs = msgs.filter(F.col("day").isin(*days))
    moderated = MOD.explain(msgs, model, threshold, ws.mask_words, "msg_id", "text", ["day"])
    out_dir = out_dir or work_dir(spark, "moderated_days")
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    moderated.select("day", "msg_id", "display", "p_toxic", "blocked", "flagged").write.partitionBy("day").parquet(
        f"{out_dir}/rows/run={run}"
    )
    # A run counts once its days are listed; a null stands for all days.
    listed = spark.createDataFrame([(d,) for d in (days if days is not None else [None])], "day date")
    listed.coalesce(1).write.parquet(f"{out_dir}/runs/run={run}")
    current = moderated_days(spark, out_dir)
    return current if days is None else current.filter(F.col("day").isin(*days))


def moderated_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """The moderated messages under ``out_dir``: of each day, the rows of its last finished run."""
    runs = spark.read.schema("day date, run string").parquet(f"{out_dir}/runs")
    whole = runs.filter(F.col("day").isNull()).agg(F.max("run").alias("whole_run"))
    by_day = runs.filter(F.col("day").isNotNull()).groupBy("day").agg(F.max("run").alias("day_run"))
    rows = spark.read.schema(
        "msg_id long, display string, p_toxic double, blocked boolean, flagged boolean, run string, day date"
    ).parquet(f"{out_dir}/rows")
    return (
        rows.join(by_day, "day", "left")
        .join(whole, F.col("run") == F.greatest("day_run", "whole_run"))
        .select("day", "msg_id", "display", "p_toxic", "blocked", "flagged")
    )


# --- comments ----------------------------------------------------------------------------


def misclassified_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dev comment the primary model gets wrong at the locked threshold.

    ``top_word`` is the token that pushed most towards the error: the highest score
    of an overblocked comment, the lowest of a missed one, the first in the text on
    ties. Without a threshold no comment counts as wrong.
    """
    ws = Workspace(spark, tables_dir)
    blocked = F.col("p_toxic") >= F.lit(ws.threshold).cast("double")
    error = F.when((F.col("label") == 1) & ~blocked, "missed").when((F.col("label") == 0) & blocked, "overblocked")
    wrong = (
        ws.primary_scores.filter(F.col("split") == "dev")
        .select("comment_id", error.alias("error"), F.col("p_toxic").alias("model_p"))
        .filter(F.col("error").isNotNull())
    )
    texts = labelled_corpus(ws.raw_corpus).select("comment_id", "free_text", "label_id")
    explained = MOD.explain(
        texts.join(wrong, "comment_id"), ws.primary, ws.threshold, ws.mask_words, "comment_id", "free_text",
        ["error", "label_id", "model_p"],
    )
    sign = F.when(F.col("error") == "missed", 1.0).otherwise(-1.0)
    ranked = F.transform("spans", lambda s, i: F.struct((sign * s["score"]).alias("push"), i.alias("i"), s["word"], s["score"]))
    return explained.withColumn("top", F.array_min(ranked)).select(
        "comment_id", "error", "label_id", "free_text", F.col("model_p").alias("p_toxic"),
        F.col("top.word").alias("top_word"), F.col("top.score").alias("top_score"),
        F.exists("spans", lambda s: s["toxic"]).alias("lexicon_hit"),
    )


def disguises(word: Column) -> dict[str, Column]:
    """The usual ways to write a listed word so that filters miss it."""
    return {
        "plain": word,
        "elongated": F.concat(word, F.repeat(F.right(word, F.lit(1)), F.lit(4))),
        "spaced": F.regexp_replace(word, r"(?s)(.)(?!\z)", "$1 "),
        "starred": F.concat(F.left(word, F.lit(1)), F.repeat(F.lit("*"), F.length(word) - 1)),
        "digits": F.translate(word, "aeioAEIO", "43104310"),
    }


def _is_listed(pair: Column, lexicon: list[str]) -> Column:
    return ~T.is_whitespace_piece(pair["orig"]) & MOD.token_matches(pair["norm"], lexicon)


def disguise_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of toxic dev comments still caught once their listed words are disguised.

    A row per disguise and policy: the classifier alone, the lexicon alone, or either.
    """
    ws = Workspace(spark, tables_dir)
    lexicon = ws.mask_words
    toxic = labelled_corpus(ws.raw_corpus).filter((F.col("split") == "dev") & (F.col("label") == 1) & F.col("free_text").isNotNull())
    pairs = F.transform(
        MOD.piece_pairs("free_text"),
        lambda p: F.struct(p["orig"].alias("orig"), p["norm"].alias("norm"), _is_listed(p, lexicon).alias("listed")),
    )
    listed = cut_lineage(
        MOD.with_nfc(toxic, "free_text").select("comment_id", pairs.alias("pieces")).filter(F.exists("pieces", lambda p: p["listed"]))
    )

    def disguised(name: str) -> Column:
        written = F.transform("pieces", lambda p: F.when(p["listed"], disguises(p["norm"])[name]).otherwise(p["orig"]))
        return F.struct(F.lit(name).alias("disguise"), F.array_join(written, "").alias("text"))

    names = list(disguises(F.lit("")))
    copies = listed.select("comment_id", F.inline(F.array(*[disguised(n) for n in names])))
    copies = copies.withColumn("copy_id", F.concat_ws(":", "comment_id", "disguise"))
    moderated = MOD.explain(copies, ws.primary, ws.threshold, lexicon, "copy_id", "text", ["disguise"])
    counts = moderated.groupBy("disguise").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("blocked")).alias("classifier"),
        F.count_if(F.exists("spans", lambda s: s["toxic"])).alias("lexicon"),
        F.count_if(F.col("flagged")).alias("hybrid"),
    )
    policies = ("classifier", "lexicon", "hybrid")
    caught = F.array(*[F.struct(F.lit(p).alias("policy"), F.col(p).alias("caught")) for p in policies])
    return (
        spark.createDataFrame([(n,) for n in names], "disguise string")
        .join(counts, "disguise", "left")
        .na.fill(0, ["comments", *policies])
        .select("disguise", "comments", F.inline(caught))
        .select(
            "disguise", "policy", "comments", "caught",
            F.when(F.col("comments") > 0, F.col("caught") / F.col("comments")).otherwise(0.0).alias("recall"),
        )
    )


def collect_hard_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train comments that disguise a masked word, as labelled test cases for the moderation.

    A row per comment, kind of disguise and word, with the first such spelling as typed:
    letters set apart, letters repeated, letters starred out or digits in place of letters.
    """
    ws = Workspace(spark, tables_dir)
    listed = ws.mask_words
    words = F.broadcast(spark.createDataFrame([(w,) for w in listed], "word string"))
    comments = labelled_corpus(ws.raw_corpus).filter((F.col("split") == "train") & F.col("free_text").isNotNull())
    tokens = F.transform(
        F.filter(MOD.piece_pairs("free_text"), lambda p: ~T.is_whitespace_piece(p["orig"])),
        lambda p: F.struct(p["norm"], F.regexp_replace(F.lower(p["norm"]), f"[^*{T.LEXICON_ALPHABET}]", "").alias("plain")),
    )
    read = cut_lineage(MOD.with_nfc(comments, "free_text").select("comment_id", "free_text", "label", tokens.alias("tokens")))

    single = read.select("comment_id", F.posexplode("tokens").alias("at", "token")).select("comment_id", "at", "token.*")
    nothing = F.array().cast("array<struct<category:string,word:string>>")

    def spelt(category: str, word: Column) -> Column:
        return F.struct(F.lit(category).alias("category"), word.alias("word"))

    as_digits = F.array(spelt("digits_for_letters", F.translate("plain", "4310", "aeio")))
    as_elongated = F.transform(T.lexicon_forms(F.col("norm")), lambda form: spelt("elongation", form))
    ways = F.concat(
        F.when(F.col("plain").rlike("[4310]"), as_digits).otherwise(nothing),
        F.when(F.col("plain").rlike(r"([^*])\1\1"), as_elongated).otherwise(nothing),
    )
    of_one_token = single.select("comment_id", "at", F.inline(ways)).join(words, "word")
    starred = single.filter(F.col("plain").contains("*") & F.col("plain").rlike("[^*]")).join(
        words, (F.length("plain") == F.length("word")) & F.like("word", F.replace("plain", F.lit("*"), F.lit("_")))
    )
    # One character per token, a blank for tokens of any other length.
    letters = F.array_join(F.transform("tokens", lambda t: F.when(F.length(t["plain"]) == 1, t["plain"]).otherwise(" ")), "")
    apart = read.select("comment_id", letters.alias("letters")).filter(F.col("letters").rlike("[^ ]{2}"))
    lengths = F.array(*[F.lit(n) for n in sorted({len(w) for w in listed if len(w) > 1})]).cast("array<int>")
    starts = apart.select("comment_id", "letters", F.explode(F.sequence(F.lit(0), F.length("letters") - 2)).alias("at"))
    spaced = starts.select("comment_id", "at", F.explode(F.transform(lengths, lambda n: F.substring("letters", F.col("at") + 1, n))).alias("word"))

    found = (
        of_one_token.select("comment_id", "category", "word", "at")
        .union(starred.select("comment_id", F.lit("stars_swapped"), "word", "at"))
        .union(spaced.join(words, "word").select("comment_id", F.lit("spaced_letters"), "word", "at"))
        .groupBy("comment_id", "category", "word")
        .agg(F.min("at").alias("at"))
    )
    # Tokens and white space take turns in a text, which may begin with either.
    pieces = T.pieces(F.col("free_text"))
    first = 2 * F.col("at") + 1 + T.is_whitespace_piece(F.get(pieces, F.lit(0))).cast("int")
    n_tokens = F.when(F.col("category") == "spaced_letters", F.length("word")).otherwise(1)
    return found.join(read, "comment_id").select(
        "comment_id", "category", "word", F.array_join(F.slice(pieces, first, 2 * n_tokens - 1), "").alias("spelling"),
        F.col("free_text").alias("text"), "label",
    )


def review_lexicon_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxic and clean train and dev comments that each masked or proposed word hits.

    ``only_toxic`` and ``only_clean`` count those that hold no other masked word:
    what masking a proposal adds, or dropping a masked word loses.
    """
    ws = Workspace(spark, tables_dir)
    on_mask = F.bool_or(F.col("list_name") == "mask").alias("on_mask")
    reviewed = ws.lexicon.filter(F.col("list_name").isin("mask", "seed") & F.col("word").isNotNull()).groupBy("word").agg(on_mask)
    masked = ws.mask_words
    listed = sorted({*masked, *MOD.lexicon_words(ws.lexicon, "seed")})
    comments = MOD.with_nfc(labelled_corpus(ws.raw_corpus).filter(F.col("split").isin("train", "dev")), "free_text")
    tokens = F.filter(MOD.piece_pairs("free_text"), lambda p: ~T.is_whitespace_piece(p["orig"]))
    forms = F.array_distinct(F.flatten(F.transform(tokens, lambda p: T.lexicon_forms(p["norm"]))))
    found = comments.select("label", F.filter(forms, lambda f: MOD.in_lexicon(f, listed)).alias("found"))
    hits = found.select("label", F.filter("found", lambda f: MOD.in_lexicon(f, masked)).alias("masked"), F.explode("found").alias("word"))
    alone = ~F.exists("masked", lambda m: m != F.col("word"))
    toxic, clean = F.col("label") == 1, F.col("label") == 0
    counts = hits.groupBy("word").agg(
        F.count_if(toxic).alias("toxic_comments"),
        F.count_if(clean).alias("clean_comments"),
        F.count_if(toxic & alone).alias("only_toxic"),
        F.count_if(clean & alone).alias("only_clean"),
    )
    numbers = ["toxic_comments", "clean_comments", "only_toxic", "only_clean"]
    share = F.try_divide("toxic_comments", F.col("toxic_comments") + F.col("clean_comments"))
    return reviewed.join(counts, "word", "left").na.fill(0, numbers).select(
        "word", "on_mask", "toxic_comments", "clean_comments", share.alias("toxic_share"), "only_toxic", "only_clean"
    )
