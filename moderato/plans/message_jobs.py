"""Jobs over chat messages: cleaning, tokens, masking, explanation and moderation.

Every job works on one row per msg_id: repeated deliveries are collapsed first
(a shuffle by msg_id with map-side partial aggregation), and the per-message
work that follows keeps that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moderato.functions import text as T
from moderato.operators import moderation as MOD
from moderato.operators import sketches as SK
from moderato.operators.naive_bayes import WEIGHT_SCALE, predict, word_units
from moderato.operators.ngrams import doc_ngram_counts
from moderato.plans.workspace import Workspace, today
from moderato.session import cut_lineage
from moderato.sources import store
from moderato.sources.chat import dedupe_deliveries as collapse_deliveries


# SQL stating the delivery collapse (DuckDB dialect), checked against the job in the tests.
FIRST_DELIVERY_SUMMARY_SQL = """
SELECT msg_id, arg_min_null(room_id, received_at) AS room_id, arg_min_null(user_id, received_at) AS user_id,
       arg_min_null(sent_at, received_at) AS sent_at, arg_min_null(text, received_at) AS text,
       count(*)::BIGINT AS deliveries, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM chat_messages GROUP BY msg_id
"""


def dedupe_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message with its delivery count and first and last receive times."""
    return collapse_deliveries(Workspace(spark, tables_dir).chat)


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned text of every message."""
    msgs = Workspace(spark, tables_dir).messages("text")
    return msgs.select("msg_id", T.clean_text(F.col("text")).alias("cleaned"))


def clean_text_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every intermediate result of the cleaning chain, per message."""
    msgs = Workspace(spark, tables_dir).messages("text")
    steps = T.clean_steps(F.col("text"))
    return msgs.select("msg_id", *[c.alias(name) for name, c in steps.items()])


def tokenize_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace tokens of every message with code-point offsets."""
    msgs = Workspace(spark, tables_dir).messages("text")
    return MOD.tokenize_spans(msgs, "msg_id", "text")


def char_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message, counts of the padded 2- to 4-grams of its cleaned words."""
    msgs = Workspace(spark, tables_dir).messages("text")
    return doc_ngram_counts(msgs, "msg_id", T.words(T.clean_text(F.col("text"))))


def lexicon_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message, the tokens that match the mask lexicon as whole words."""
    ws = Workspace(spark, tables_dir)
    msgs = MOD.with_nfc(ws.messages("text"))
    return MOD.lexicon_match(msgs, ws.mask_words).select("msg_id", "hit", F.col("hits").cast("int").alias("hits"), "words")


def censor_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its lexicon tokens masked; everything else verbatim."""
    ws = Workspace(spark, tables_dir)
    msgs = MOD.with_nfc(ws.messages("text"))
    return MOD.censor(msgs, ws.mask_words).select("msg_id", "display", F.col("masked").cast("int").alias("masked"))


def highlight_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message as escaped HTML with lexicon tokens highlighted."""
    ws = Workspace(spark, tables_dir)
    msgs = MOD.with_nfc(ws.messages("text"))
    return MOD.highlight_html(msgs, ws.mask_words).select("msg_id", "html")


def lexicon_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mask word: matching tokens credited to it, and distinct messages and rooms."""
    ws = Workspace(spark, tables_dir)
    lexicon = ws.mask_words
    msgs = MOD.with_nfc(ws.messages("room_id", "text"))
    tokens = msgs.select(
        "msg_id",
        "room_id",
        F.explode(F.filter(MOD.piece_pairs("text"), lambda p: ~T.is_whitespace_piece(p["orig"]))).alias("p"),
    )
    credited = tokens.select(
        "msg_id",
        "room_id",
        F.explode(F.filter(F.array_distinct(T.lexicon_forms(F.col("p.norm"))), lambda f: MOD.in_lexicon(f, lexicon))).alias("word"),
    )
    counts = credited.groupBy("word").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.count_distinct("msg_id").alias("messages"),
        F.count_distinct("room_id").alias("rooms"),
    )
    words = spark.createDataFrame([(w,) for w in lexicon], "word string")
    return F.broadcast(words).join(counts, "word", "left").na.fill(0, ["tokens", "messages", "rooms"])


def predict_proba(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin and p_toxic of every message under the complement model."""
    ws = Workspace(spark, tables_dir)
    msgs = cut_lineage(ws.messages("text").select("msg_id", T.clean_text(F.col("text")).alias("cleaned")))
    return predict(msgs, ws.complement, "msg_id").select("msg_id", "margin", "p_toxic")


def apply_threshold(spark: SparkSession, tables_dir: str, threshold: float | None = None) -> DataFrame:
    """Block verdicts at the locked threshold (or a given one), inclusive."""
    ws = Workspace(spark, tables_dir)
    t = threshold if threshold is not None else ws.threshold
    msgs = cut_lineage(ws.messages("text").select("msg_id", T.clean_text(F.col("text")).alias("cleaned")))
    scored = predict(msgs, ws.complement, "msg_id")
    blocked = F.col("p_toxic") >= F.lit(t) if t is not None else F.lit(None).cast("boolean")
    return scored.select("msg_id", "p_toxic", blocked.alias("blocked"))


def word_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message token with its summed n-gram log-odds and the number of messages that have it."""
    ws = Workspace(spark, tables_dir)
    # A message names each of its tokens once, so counting rows counts messages.
    used = ws.messages("text").select(F.explode(F.array_distinct(T.whitespace_tokens(F.col("text")))).alias("token"))
    counted = used.groupBy("token").agg(F.count(F.lit(1)).alias("messages"))
    tokens = cut_lineage(counted.withColumn("nfc_token", T.nfc(F.col("token"))))
    pieces = tokens.select("token", F.explode(T.words(T.clean_after_nfc(F.col("nfc_token")))).alias("word"))
    model = ws.complement
    units = word_units(pieces.select("word").distinct(), model.weights, model.n_min, model.n_max)
    scored = pieces.join(units, "word", "left").groupBy("token").agg(
        (F.sum(F.coalesce("units", F.lit(0))) / F.lit(WEIGHT_SCALE)).alias("score")
    )
    return tokens.join(scored, "token", "left").select(
        F.col("token").alias("word"), F.coalesce("score", F.lit(0.0)).alias("score"), "messages"
    )


# --- moderation ------------------------------------------------------------------------


def moderated_messages(ws: Workspace, keep: list[str] | None = None, model=None, threshold=None) -> DataFrame:
    """Verdicts, spans and masked text for one row per message."""
    model = model or ws.primary
    threshold = ws.threshold if threshold is None else threshold
    msgs = ws.messages("text", *(keep or []))
    return MOD.explain(msgs, model, threshold, ws.mask_words, "msg_id", "text", keep)


def message_verdicts(ws: Workspace, keep: list[str] | None = None) -> DataFrame:
    """Block verdict, lexicon hit and flag per message, without per-word spans.

    Gives the same verdicts as full moderation (the margin is the same integer
    sum of word scores) at the cost of one cleaning and one lexicon check per
    message and one score lookup per distinct word.
    """
    keep = keep or []
    matched = MOD.cleaned_and_matched(ws.messages("text", *keep), ws.mask_words, ["msg_id", *keep])
    scored = predict(matched, ws.primary, "msg_id")
    t = ws.threshold
    blocked = F.col("p_toxic") >= F.lit(t) if t is not None else F.lit(None).cast("boolean")
    return scored.select(
        "msg_id", *keep, "p_toxic", blocked.alias("blocked"), F.col("hit").alias("lexicon_hit"),
        (F.coalesce(blocked, F.lit(False)) | F.col("hit")).alias("flagged"),
    )


def explain_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability, block decision and one scored span per token, for every message."""
    ws = Workspace(spark, tables_dir)
    return moderated_messages(ws, model=ws.complement).select("msg_id", "p_toxic", "blocked", "spans")


def moderate_messages(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Moderate every message with the saved model and threshold and write the result table.

    The primary model and its locked threshold are saved, loaded back and used;
    the moderated rows are written as Parquet and returned as read back.
    """
    ws = Workspace(spark, tables_dir)
    model_dir = ws.save_primary(run_date or today())
    model = store.load_model(spark, model_dir)
    threshold = store.load_threshold(spark, model_dir)
    moderated = moderated_messages(ws, model=model, threshold=threshold).select(
        "msg_id", "text", "display", "p_toxic", "blocked", "flagged", "spans"
    )
    out = f"{model_dir}/moderated"
    moderated.write.mode("errorifexists").option("compression", "zstd").parquet(out)
    return spark.read.parquet(out)


def flag_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each flagged message was flagged: masked words by score, or classifier only."""
    ws = Workspace(spark, tables_dir)
    flagged = moderated_messages(ws).filter("flagged").select("msg_id", "p_toxic", "flagged", "spans")
    return MOD.flag_reasons(cut_lineage(flagged))


def room_flag_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per room: messages, blocked, lexicon hits, flagged, flagged share and senders."""
    ws = Workspace(spark, tables_dir)
    verdicts = message_verdicts(ws, keep=["room_id", "user_id"])
    return verdicts.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("blocked")).alias("blocked"),
        F.count_if(F.col("lexicon_hit")).alias("lexicon_hit"),
        F.count_if(F.col("flagged")).alias("flagged"),
        (F.count_if(F.col("flagged")) / F.count(F.lit(1))).alias("flagged_share"),
        F.count_distinct("user_id").alias("senders"),
    )


def top_flagged_users(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` senders with the most flagged messages (ties by user id)."""
    ws = Workspace(spark, tables_dir)
    verdicts = message_verdicts(ws, keep=["user_id"])
    per_user = verdicts.groupBy("user_id").agg(
        F.count_if(F.col("flagged")).alias("flagged"), F.count(F.lit(1)).alias("messages")
    ).filter(F.col("flagged") > 0)
    top = per_user.orderBy(F.desc("flagged"), F.col("user_id")).limit(k)
    order = Window.orderBy(F.desc("flagged"), F.col("user_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "user_id",
        "flagged",
        "messages",
        (F.col("flagged") / F.col("messages")).alias("flagged_share"),
    )


def hard_case_robustness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moderate every adversarial and stress input and check shape, offsets and masking."""
    ws = Workspace(spark, tables_dir)
    cases = ws.table("hard_cases").select(F.col("case_id").alias("msg_id"), "category", "label", "text")
    moderated = MOD.explain(cases, ws.primary, ws.threshold, ws.mask_words, "msg_id", "text", ["category", "label"])
    spans = F.col("spans")
    ordered = F.forall(
        F.sequence(F.lit(1), F.greatest(F.size(spans) - 1, F.lit(1))),
        lambda i: (F.size(spans) < 2) | (F.get(spans, i)["start"] >= F.get(spans, i - 1)["end"]),
    )
    shape_ok = F.col("p_toxic").between(0.0, 1.0) & F.forall(spans, lambda s: s["start"] < s["end"]) & ordered
    slices_ok = F.forall(spans, lambda s: F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"]) == s["word"])
    any_toxic = F.exists(spans, lambda s: s["toxic"])
    mask_ok = F.when(any_toxic, F.col("display").contains(MOD.MASK)).otherwise(
        F.col("display") == F.coalesce(F.col("text"), F.lit(""))
    )
    return moderated.select(
        F.col("msg_id").alias("case_id"),
        "category",
        "label",
        "p_toxic",
        "blocked",
        "flagged",
        F.size(spans).cast("int").alias("n_spans"),
        shape_ok.alias("shape_ok"),
        F.coalesce(slices_ok, F.lit(False)).alias("slices_ok"),
        F.coalesce(mask_ok, F.lit(False)).alias("mask_ok"),
    )


# --- approximate summaries --------------------------------------------------------------------


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of message length per room."""
    msgs = Workspace(spark, tables_dir).messages("room_id", "text")
    return SK.length_quantiles(msgs)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct n-grams of cleaned messages per room and overall."""
    msgs = Workspace(spark, tables_dir).messages("room_id", "text")
    cleaned = cut_lineage(msgs.select("msg_id", "room_id", T.clean_text(F.col("text")).alias("cleaned")))
    return SK.vocabulary_size(cleaned)


def approx_top_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter n-grams of all messages with their counts."""
    msgs = Workspace(spark, tables_dir).messages("text")
    cleaned = msgs.select("msg_id", T.clean_text(F.col("text")).alias("cleaned"))
    return SK.heavy_hitters(cleaned)
