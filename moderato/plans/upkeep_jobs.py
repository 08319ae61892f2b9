"""Jobs that keep a moderation model trustworthy: calibration, label checks, drift and what to label next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.functions import text as T
from moderato.operators import calibration as CAL
from moderato.operators import metrics as M
from moderato.operators import naive_bayes as nb
from moderato.operators.ngrams import word_ngrams
from moderato.plans.workspace import Workspace, today
from moderato.session import attach, broadcast_if_small, cut_lineage
from moderato.sources import store
from moderato.sources.chat import utc_day
from moderato.sources.corpus import TRAINING_NULL_TEXT, canonicalize_labels, labelled_corpus

FOLDS = 5


# --- calibration ------------------------------------------------------------------------


def calibrate_probabilities(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every dev and test comment with a probability that matches how often such comments are toxic.

    The calibration is learned on dev and saved in ``calibration`` beside the model, with its
    squared error on test in ``calibration_error``. ``model_dir`` names the folder of a model
    saved from the same tables; by default the primary model is saved first.
    """
    ws = Workspace(spark, tables_dir)
    model_dir = model_dir or ws.save_primary(today())
    scores = ws.primary_scores.filter(F.col("split").isin("dev", "test"))
    calibration = CAL.fit_calibration(scores.filter(F.col("split") == "dev"))
    if calibration is not None:
        calibration.save(f"{model_dir}/calibration")
    calibrated = CAL.calibrate(scores, calibration)
    store.write_report(CAL.squared_errors(calibrated.filter(F.col("split") == "test")), f"{model_dir}/calibration_error")
    return calibrated.select("comment_id", "split", "margin", "p_toxic", "p_calibrated")


# --- labels -----------------------------------------------------------------------------


def out_of_fold_margins(comments: DataFrame, folds: int = FOLDS) -> DataFrame:
    """(comment_id, label, margin): each comment scored by a complement model of the other folds.

    ``comments`` has comment_id, label, cleaned and fold. N-grams are counted once, by fold;
    what the other folds hold is the sum of their counts.
    """
    counted = [(f, label) for f in range(folds) for label in (0, 1)]
    per_word = comments.select("fold", "label", F.explode(T.words(F.col("cleaned"))).alias("word")).groupBy("word").agg(
        *[F.count_if((F.col("fold") == f) & (F.col("label") == label)).alias(f"n{label}_{f}") for f, label in counted]
    )
    grams = cut_lineage(word_ngrams(per_word))
    scored = []
    for fold in range(folds):
        clean, toxic = (sum((F.col(f"n{label}_{f}") for f in range(folds) if f != fold), F.lit(0)) for label in (0, 1))
        counts = grams.select("ngram", clean.alias("count_clean"), toxic.alias("count_toxic")).filter("count_clean + count_toxic > 0")
        model = nb.fit(comments.filter(F.col("fold") != fold), counts=counts)
        own = comments.filter(F.col("fold") == fold).select("comment_id", "label", "cleaned")
        scored.append(nb.predict(own, model, "comment_id").select("comment_id", "label", "margin"))
    together = scored[0]
    for part in scored[1:]:
        together = together.unionByName(part)
    return cut_lineage(together)


def median_margins(scores: DataFrame) -> dict[int, float | None]:
    """The median margin of each label; the mean of the two middle ones for an even number."""
    curve = cut_lineage(M.pr_curve(scores, "margin"))
    sizes = curve.agg(F.sum("positives").alias("1"), F.sum("negatives").alias("0")).first().asDict()
    medians = {}
    for label, rows, down_to in ((0, "negatives", "fp"), (1, "positives", "tp")):
        n = sizes[str(label)] or 0
        # Places counted from the highest margin; a point covers (down_to - rows, down_to].
        middle = [(F.col(down_to) >= place) & (F.col(down_to) - F.col(rows) < place) for place in ((n + 1) // 2, n // 2 + 1)]
        ends = curve.filter(middle[0] | middle[1]).agg(F.min("threshold").alias("low"), F.max("threshold").alias("high")).first()
        medians[label] = (ends["low"] + ends["high"]) / 2 if n else None
    return medians


def find_suspect_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train comments whose label the other train comments contradict.

    A comment is suspect when a model that saw neither it nor its copies scores it like a
    typical comment of the other label, or when a copy carries the other label. Comments
    with equal cleaned text are copies.
    """
    read = labelled_corpus(Workspace(spark, tables_dir).raw_corpus).filter(F.col("split") == "train")
    cleaned = T.clean_text(F.coalesce("free_text", F.lit(TRAINING_NULL_TEXT)))
    read = read.select("comment_id", "free_text", "label_id", "label", cleaned.alias("cleaned"))
    comments = cut_lineage(read.withColumn("text_key", F.sha2("cleaned", 256)))
    copies = cut_lineage(
        comments.groupBy("text_key").agg(
            F.count(F.lit(1)).alias("uses"),
            F.pmod(F.min("comment_id"), F.lit(FOLDS)).alias("fold"),
            F.count_if(F.col("label") == 0).alias("clean_copies"),
            F.count_if(F.col("label") == 1).alias("toxic_copies"),
        )
    )
    comments = cut_lineage(attach(comments, copies, "text_key", nb.MAX_BROADCAST_WORDS))
    margins = out_of_fold_margins(comments)
    medians = median_margins(margins)
    is_clean = F.col("label") == 0
    other_median = F.when(is_clean, F.lit(medians[1])).otherwise(F.lit(medians[0])).cast("double")
    contradicted = F.when(is_clean, F.col("margin") >= F.col("other_median")).otherwise(F.col("margin") <= F.col("other_median"))
    return (
        comments.join(margins.select("comment_id", "margin"), "comment_id")
        .withColumn("other_median", other_median)
        .withColumn("opposed_copies", F.when(is_clean, F.col("toxic_copies")).otherwise(F.col("clean_copies")))
        .filter(contradicted | (F.col("opposed_copies") > 0))
        .select("comment_id", "free_text", "label_id", "margin", "other_median", "opposed_copies")
    )


def select_messages_to_label(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """The ``k`` chat messages whose verdict was closest, each text once and none from the corpus.

    Closeness is the distance of a message's margin from the lowest margin that is blocked
    on dev. Without a locked threshold nothing is close, and no row comes back.
    """
    ws = Workspace(spark, tables_dir)
    blocked = (F.col("split") == "dev") & (F.col("p_toxic") >= F.lit(ws.threshold).cast("double"))
    cut = ws.primary_scores.filter(blocked).agg(F.min("margin").alias("cut")).first()["cut"]
    messages = ws.messages("text").withColumn("cleaned", T.clean_text(F.col("text"))).filter("cleaned <> ''")
    texts = messages.groupBy("cleaned").agg(
        F.min_by("text", "msg_id").alias("text"), F.min("msg_id").alias("msg_id"), F.count(F.lit(1)).alias("messages")
    )
    unseen = cut_lineage(texts.join(ws.trainer.docs.select("cleaned").distinct(), "cleaned", "left_anti"))
    scored = nb.predict(unseen, ws.primary, "msg_id").withColumn("cut_margin", F.lit(cut).cast("double"))
    closest = scored.filter("cut_margin IS NOT NULL").orderBy(F.abs(F.col("margin") - F.col("cut_margin")), "msg_id").limit(k)
    return closest.select("msg_id", "text", "margin", "cut_margin", "p_toxic", "messages")


# --- drift -------------------------------------------------------------------------------


def unknown_shares(texts: DataFrame, model: nb.NaiveBayesModel) -> DataFrame:
    """(day, unknown_share): n-gram occurrences that the model doesn't know, among all of the day."""
    used = cut_lineage(texts.select("day", F.explode(T.words(F.col("cleaned"))).alias("word")).groupBy("day", "word").agg(F.count(F.lit(1)).alias("n")))
    grams = used.groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    grams = grams.select("word", "uses", F.explode(T.char_ngrams(F.col("word"), model.n_min, model.n_max)).alias("ngram"))
    known = broadcast_if_small(model.weights.select("ngram", F.lit(1).alias("known")), nb.MAX_BROADCAST_NGRAMS, model.vocabulary_size)
    words = cut_lineage(
        grams.join(known, "ngram", "left").groupBy("word", "uses").agg(F.count(F.lit(1)).alias("grams"), F.count("known").alias("known"))
    )
    unknown = F.sum(F.col("n") * (F.col("grams") - F.col("known"))) / F.sum(F.col("n") * F.col("grams"))
    return attach(used, words, "word", nb.MAX_BROADCAST_WORDS).groupBy("day").agg(unknown.alias("unknown_share"))


def margin_shifts(scored: DataFrame, yardstick: DataFrame) -> DataFrame:
    """(day, margin_shift): the widest gap between the shares of margins up to any number, day against yardstick.

    The gap is widest at a margin of the day or just below it, so each day is compared there only.
    """
    own = M.pr_curve(scored.select("day", "margin", F.lit(1).alias("label")), "margin", group_cols=["day"])
    all_margins = yardstick.select("margin", F.lit(1).alias("label")).union(scored.select("margin", F.lit(0)))
    expected = M.pr_curve(all_margins, "margin").filter("total_pos > 0").select(
        "threshold", (F.col("tp") / F.col("total_pos")).alias("from_here"), ((F.col("tp") - F.col("positives")) / F.col("total_pos")).alias("above")
    )
    gap = F.greatest(
        F.abs(F.col("tp") / F.col("total_pos") - F.col("from_here")),
        F.abs((F.col("tp") - F.col("positives")) / F.col("total_pos") - F.col("above")),
    )
    return own.join(expected, "threshold").groupBy("day").agg(F.max(gap).alias("margin_shift"))


def monitor_traffic_drift(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """How far each day's messages have moved from the comments that the saved model was tuned on.

    A row per UTC day of first delivery, and one without a day for the dev comments as a
    yardstick. Nothing is trained when ``model_dir`` is given. Without dev comments the days
    have no ``margin_shift``; without a threshold nothing is blocked.
    """
    ws = Workspace(spark, tables_dir)
    model_dir = model_dir or ws.save_primary(today())
    model, threshold = store.load_model(spark, model_dir), store.load_threshold(spark, model_dir)
    messages = cut_lineage(
        ws.messages("text", "received_at").select("msg_id", utc_day("received_at").alias("day"), T.clean_text(F.col("text")).alias("cleaned"))
    )
    comments = canonicalize_labels(ws.raw_corpus).filter(F.col("split") == "dev")
    comments = cut_lineage(comments.select("comment_id", F.lit(None).cast("date").alias("day"), T.clean_text(F.col("text")).alias("cleaned")))
    scored = cut_lineage(nb.predict(messages, model, "msg_id").select("day", "margin", "p_toxic"))
    yardstick = cut_lineage(nb.predict(comments, model, "comment_id").select("day", "margin", "p_toxic"))

    blocked = F.count_if(F.col("p_toxic") >= F.lit(threshold).cast("double"))
    summary = [F.count(F.lit(1)).alias("messages"), F.try_divide(blocked, F.count(F.lit(1))).alias("blocked_share")]
    of_days = scored.groupBy("day").agg(*summary).join(margin_shifts(scored, yardstick), "day", "left")
    of_comments = yardstick.agg(*summary).select(F.lit(None).cast("date").alias("day"), "*", F.lit(0.0).alias("margin_shift"))
    rows = of_days.unionByName(of_comments)
    unknown = unknown_shares(messages.select("day", "cleaned").union(comments.select("day", "cleaned")), model)
    unknown = unknown.withColumnRenamed("day", "of_day")
    return rows.join(unknown, F.col("day").eqNullSafe(F.col("of_day")), "left").select(
        "day", "messages", F.coalesce("unknown_share", F.lit(0.0)).alias("unknown_share"),
        F.coalesce("blocked_share", F.lit(0.0)).alias("blocked_share"), "margin_shift",
    )
