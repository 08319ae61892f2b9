"""Jobs that train, select, evaluate and apply the classifier.

Each job takes a session and the folder holding the input tables and returns a
DataFrame; jobs that persist something write under the session's shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moderato.operators import metrics as M
from moderato.operators.estimator import TextNaiveBayes
from moderato.operators import naive_bayes as nb
from moderato.operators.ngrams import doc_ngram_counts, ngram_occurrences_and_docs, word_ngrams
from moderato.functions.text import clean_text, words
from moderato.plans import training as TR
from moderato.plans.workspace import Workspace, today
from moderato.session import cut_lineage, work_dir
from moderato.sources import store

EVAL_SPLITS = ("dev", "test")
ALL_SPLITS = ("train", "dev", "test")


# --- vocabulary and fitting -------------------------------------------------------


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct n-grams of the train split with occurrences and document counts."""
    ws = Workspace(spark, tables_dir)
    train = ws.trainer.train.select("comment_id", "cleaned")
    stats = ngram_occurrences_and_docs(train, words(F.col("cleaned")), [])
    return stats.select("ngram", F.col("occurrences").cast("bigint"), F.col("docs").cast("bigint"))


def count_vectorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train-vocabulary n-gram counts of every dev and test comment; unseen n-grams dropped."""
    ws = Workspace(spark, tables_dir)
    vocab = nb.model_weights_for_join(ws.complement).select("ngram")
    docs = ws.trainer.docs.filter(F.col("split").isin(*EVAL_SPLITS))
    return doc_ngram_counts(docs, "comment_id", words(F.col("cleaned"))).join(vocab, "ngram", "left_semi").select("comment_id", "ngram", "n")


def fit_complement_nb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complement Naive Bayes weights: class counts and toxic log-odds per n-gram."""
    model = Workspace(spark, tables_dir).complement
    return model.weights.select("ngram", "count_clean", "count_toxic", "log_odds")


def fit_multinomial_nb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial Naive Bayes: per-class log-probabilities and the empirical log prior odds."""
    model = Workspace(spark, tables_dir).trainer.model("multinomial", 1.0, 2, 4)
    return model.weights.select(
        "ngram", "theta_clean", "theta_toxic", F.lit(model.log_prior_odds).alias("log_prior_odds")
    )


def ngram_log_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxic-minus-clean log-probability per vocabulary n-gram (positive leans toxic)."""
    return Workspace(spark, tables_dir).complement.weights.select("ngram", "log_odds")


def top_toxic_ngrams(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` n-grams weighted most toward toxic."""
    weights = Workspace(spark, tables_dir).complement.weights
    top = weights.orderBy(F.desc("log_odds"), F.col("ngram")).limit(n)
    order = Window.orderBy(F.desc("log_odds"), F.col("ngram"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "ngram", "log_odds")


def seed_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fallback weights of 1.0 for every n-gram of the seed word list."""
    ws = Workspace(spark, tables_dir)
    seeds = ws.lexicon.filter(F.col("list_name") == "seed").select("word").distinct()
    cleaned = seeds.select(F.explode(words(clean_text(F.col("word")))).alias("word")).distinct()
    grams = word_ngrams(cleaned.withColumn("_n", F.lit(1)), 2, 4)
    return grams.select("ngram", F.lit(1.0).alias("weight"))


# --- scoring the corpus -------------------------------------------------------------


def block_corpus_documents(spark: SparkSession, tables_dir: str, cut: float = 0.5) -> DataFrame:
    """Margin, p_toxic and the verdict at ``cut`` for every labelled comment."""
    scores = Workspace(spark, tables_dir).complement_scores
    return scores.select("comment_id", "split", "margin", "p_toxic", (F.col("p_toxic") >= F.lit(cut)).alias("blocked"))


def probability_saturation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often p_toxic is exactly 0 or 1, per split and label."""
    scores = Workspace(spark, tables_dir).complement_scores
    return scores.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("p_toxic") == 1.0).alias("at_one"),
        F.count_if(F.col("p_toxic") == 0.0).alias("at_zero"),
        F.max("margin").alias("max_margin"),
        F.min("margin").alias("min_margin"),
    )


# --- curves and thresholds ---------------------------------------------------------------


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dev precision-recall curve of the complement model, one point per distinct p_toxic."""
    scores = Workspace(spark, tables_dir).complement_scores.filter(F.col("split") == "dev")
    curve = M.pr_curve(scores.select("p_toxic", "label"))
    return curve.select("threshold", "tp", "fp", "precision", "recall", "f1")


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PR-AUC as a step sum, per evaluation split."""
    scores = Workspace(spark, tables_dir).complement_scores.filter(F.col("split").isin(*EVAL_SPLITS))
    curve = M.pr_curve(scores.select("split", "p_toxic", "label"), group_cols=["split"], n_groups=len(EVAL_SPLITS))
    ap = M.average_precision(curve, ["split"])
    listed = M.groups_frame(spark, "split", EVAL_SPLITS)
    return F.broadcast(listed).join(ap, "split", "left").select(
        "split", F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"), "average_precision"
    )


def best_f1_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dev cut with the highest curve F1 (ties to the lowest threshold)."""
    ws = Workspace(spark, tables_dir)
    return M.best_f1_point(M.pr_curve(ws.complement_scores.filter(F.col("split") == "dev").select("p_toxic", "label")))


def precision_floor_threshold(spark: SparkSession, tables_dir: str, floor: float = TR.PRECISION_FLOOR) -> DataFrame:
    """The dev cut with the highest recall at precision >= floor, or reachable = false."""
    ws = Workspace(spark, tables_dir)
    curve = M.pr_curve(ws.complement_scores.filter(F.col("split") == "dev").select("p_toxic", "label"))
    return M.precision_floor_point(curve, floor)


def _locked_counts(ws: Workspace, splits, scores: DataFrame | None = None) -> DataFrame:
    t = ws.threshold
    scores = (scores if scores is not None else ws.complement_scores).filter(F.col("split").isin(*splits))
    predicted = F.col("p_toxic") >= F.lit(t) if t is not None else F.lit(None).cast("boolean")
    return M.confusion_counts(scores, predicted, group_col="split", groups=splits)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True by predicted label counts at the locked threshold, dev and test, empty cells included."""
    ws = Workspace(spark, tables_dir)
    return M.confusion_matrix_long(_locked_counts(ws, EVAL_SPLITS), "split")


def toxic_class_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxic-class precision, recall and F1 at the locked threshold, dev and test."""
    ws = Workspace(spark, tables_dir)
    scored = M.with_class_scores(_locked_counts(ws, EVAL_SPLITS))
    return scored.select(
        "split",
        (F.col("tp") + F.col("fn")).alias("support"),
        (F.col("tp") + F.col("fp")).alias("predicted_toxic"),
        "precision",
        "recall",
        "f1",
    )


def split_metrics_at_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every split scored at the fixed cut 0.5 and at the locked threshold."""
    ws = Workspace(spark, tables_dir)
    t = ws.threshold
    scores = ws.complement_scores
    cuts = [("half", TR.COMPARISON_CUT), ("locked", t)]
    parts = []
    for name, value in cuts:
        predicted = F.col("p_toxic") >= F.lit(value) if value is not None else F.lit(None).cast("boolean")
        counts = M.with_class_scores(M.confusion_counts(scores, predicted, group_col="split", groups=ALL_SPLITS))
        parts.append(counts.select("split", F.lit(name).alias("cut"), F.lit(value).cast("double").alias("value"), "tp", "fp", "fn", "tn", "precision", "recall", "f1"))
    return parts[0].unionByName(parts[1])


# SQL stating the majority baseline (DuckDB dialect), checked against the job in the tests.
MAJORITY_BASELINE_SQL = """
WITH corpus AS (
  SELECT DISTINCT comment_id,
         CASE WHEN split IN ('validation', 'valid') THEN 'dev' ELSE split END AS split,
         CASE WHEN label_id > 0 THEN 1 ELSE 0 END AS label
  FROM comment_splits
  WHERE CASE WHEN split IN ('validation', 'valid') THEN 'dev' ELSE split END IN ('train', 'dev', 'test')
    AND label_id IN (0, 1, 2)),
majority AS (
  SELECT CASE WHEN count(*) FILTER (WHERE label = 1) > count(*) FILTER (WHERE label = 0) THEN 1 ELSE 0 END AS predicted
  FROM corpus WHERE split = 'train'),
splits(split) AS (VALUES ('dev'), ('test')),
counts AS (
  SELECT s.split, m.predicted,
         count(c.comment_id) FILTER (WHERE c.label = 1 AND m.predicted = 1)::BIGINT AS tp,
         count(c.comment_id) FILTER (WHERE c.label = 0 AND m.predicted = 1)::BIGINT AS fp,
         count(c.comment_id) FILTER (WHERE c.label = 1 AND m.predicted = 0)::BIGINT AS fn,
         count(c.comment_id) FILTER (WHERE c.label = 0 AND m.predicted = 0)::BIGINT AS tn
  FROM splits s CROSS JOIN majority m LEFT JOIN corpus c ON c.split = s.split
  GROUP BY s.split, m.predicted),
scored AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM counts)
SELECT split, predicted, tp, fp, fn, tn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM scored
"""


def majority_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A classifier that always predicts train's most frequent label, scored on dev and test."""
    ws = Workspace(spark, tables_dir)
    docs = ws.trainer.docs
    predicted = M.majority_label(docs.filter(F.col("split") == "train"))
    counts = M.confusion_counts(docs.filter(F.col("split").isin(*EVAL_SPLITS)), F.lit(predicted), group_col="split", groups=EVAL_SPLITS)
    return M.with_class_scores(counts).select(
        "split", F.lit(predicted).alias("predicted"), "tp", "fp", "fn", "tn", "precision", "recall", "f1"
    )


# --- selection -------------------------------------------------------------------------------


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate fitted on train: dev PR-AUC and dev F1 at a cut of 0.5."""
    return Workspace(spark, tables_dir).training.comparison


def select_model(spark: SparkSession, tables_dir: str, margin: float = TR.TIE_MARGIN) -> DataFrame:
    """The primary model: the PR-AUC leader unless the preferred candidate is within the margin."""
    ws = Workspace(spark, tables_dir)
    frame, _ = TR.select_model_frame(spark, ws.training.comparison, ws.candidates, margin)
    return frame


def comparison_report(ws: Workspace, run_date: str) -> DataFrame:
    """The model-comparison report as one nested row."""
    t = ws.training
    results = F.map_from_entries(
        F.collect_list(
            F.struct(
                "candidate",
                F.create_map(F.lit("pr_auc"), F.col("pr_auc"), F.lit("f1_toxic_at_0.5"), F.col("f1_at_half")),
            )
        )
    )
    first = t.candidates[0]
    return t.comparison.agg(results.alias("results")).select(
        F.lit(run_date).alias("date"),
        F.lit(42).alias("seed"),
        F.lit("char_wb").alias("analyzer"),
        F.array(F.lit(first.n_min), F.lit(first.n_max)).alias("ngram_range"),
        F.lit(first.alpha).alias("alpha"),
        F.lit(TR.COMPARISON_CUT).alias("reference_threshold"),
        F.lit("pr_auc").alias("primary_metric"),
        F.lit(TR.TIE_MARGIN).alias("tie_margin"),
        F.lit(t.selection["leader"]).alias("pr_auc_leader"),
        F.lit(t.selection["tie_broken"]).alias("tie_broken_by_design"),
        F.lit(t.selection["primary"]).alias("primary_model"),
        "results",
    )


def train_select_model(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Fit every candidate on train, compare on dev, choose the primary model and persist it.

    Saves the primary model's weights and settings and the comparison report;
    returns every candidate's scores and its place in the selection.
    """
    ws = Workspace(spark, tables_dir)
    run_date = run_date or today()
    t = ws.training
    model_dir = work_dir(spark, "model")
    store.save_model(t.model, model_dir)
    store.write_report(comparison_report(ws, run_date), f"{model_dir}/model_comparison")
    return t.comparison.select(
        "candidate", "pr_auc", "f1_at_half",
        (F.col("candidate") == F.lit(t.selection["leader"])).alias("is_leader"),
        (F.col("candidate") == F.lit(t.selection["primary"])).alias("is_primary"),
        F.lit(t.selection["tie_broken"]).alias("tie_broken"),
    )


# --- evaluation ------------------------------------------------------------------------------


def _metrics_rows(ws: Workspace, scores: DataFrame) -> DataFrame:
    """(split, system, threshold, pr_auc, tp, fp, fn, tn, precision, recall, f1) for dev and test,
    with ``scores`` judged at the locked threshold."""
    t = ws.threshold
    scores = scores.filter(F.col("split").isin(*EVAL_SPLITS))
    curve = M.pr_curve(scores.select("split", "p_toxic", "label"), group_cols=["split"], n_groups=len(EVAL_SPLITS))
    ap = M.average_precision(curve, ["split"]).select("split", F.col("average_precision").alias("pr_auc"))
    predicted = F.col("p_toxic") >= F.lit(t) if t is not None else F.lit(None).cast("boolean")
    model_counts = M.confusion_counts(scores, predicted, group_col="split", groups=EVAL_SPLITS)
    model = M.with_class_scores(model_counts).join(ap, "split", "left")
    if t is None:
        for c in ("tp", "fp", "fn", "tn"):
            model = model.withColumn(c, F.lit(None).cast("bigint"))
        for c in ("precision", "recall", "f1"):
            model = model.withColumn(c, F.lit(None).cast("double"))
    model = model.select(
        "split", F.lit("model").alias("system"), F.lit(t).cast("double").alias("threshold"), "pr_auc",
        "tp", "fp", "fn", "tn", "precision", "recall", "f1",
    )
    docs = ws.trainer.docs
    majority = M.majority_label(docs.filter(F.col("split") == "train"))
    base_counts = M.confusion_counts(docs.filter(F.col("split").isin(*EVAL_SPLITS)), F.lit(majority), group_col="split", groups=EVAL_SPLITS)
    baseline = M.with_class_scores(base_counts).select(
        "split", F.lit("majority_baseline").alias("system"), F.lit(None).cast("double").alias("threshold"),
        F.lit(None).cast("double").alias("pr_auc"), "tp", "fp", "fn", "tn", "precision", "recall", "f1",
    )
    return model.unionByName(baseline)


def metrics_report(rows: DataFrame, t: float | None, dev_curve: DataFrame, run_date: str, digits: str = ".6f") -> DataFrame:
    """The evaluation report as one nested row; its audit line shows the threshold ``t`` as ``digits`` says."""
    point = M.precision_floor_point(dev_curve, TR.PRECISION_FLOOR).first()
    floor = F.struct(
        F.lit(point["floor"]).cast("double").alias("floor"),
        F.lit(point["reachable"]).alias("reachable"),
        F.lit(point["threshold"]).cast("double").alias("threshold"),
        F.lit(point["precision"]).cast("double").alias("precision"),
        F.lit(point["recall"]).cast("double").alias("recall"),
    )

    def scores(system: str, split: str):
        picked = F.filter(F.col("_rows"), lambda r: (r["system"] == system) & (r["split"] == split))[0]
        return F.struct(picked["precision"].alias("precision"), picked["recall"].alias("recall"), picked["f1"].alias("f1"))

    def pr(split: str):
        return F.filter(F.col("_rows"), lambda r: (r["system"] == "model") & (r["split"] == split))[0]["pr_auc"]

    collected = rows.agg(F.collect_list(F.struct(*rows.columns)).alias("_rows"))
    shown = "none" if t is None else format(t, digits)
    audit = F.lit(f"test evaluated once on {run_date} at threshold={shown}")
    return collected.select(
        F.lit(t).cast("double").alias("operating_threshold"),
        F.lit(TR.REPORT_THRESHOLD_RULE).alias("threshold_selection_rule"),
        floor.alias("precision_floor_candidate"),
        F.struct(pr("dev").alias("dev"), pr("test").alias("test")).alias("pr_auc"),
        F.struct(scores("model", "dev").alias("dev"), scores("model", "test").alias("test")).alias("model_toxic_class"),
        F.struct(scores("majority_baseline", "dev").alias("dev"), scores("majority_baseline", "test").alias("test")).alias(
            "majority_baseline_toxic_class"
        ),
        audit.alias("audit"),
    )


def evaluate_lock_threshold(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Lock the threshold on dev, report model and majority baseline on dev and test, persist both.

    Writes the threshold record beside the primary model, the metrics report, the
    dev curve and the test confusion table; returns the per-split metric rows.
    """
    ws = Workspace(spark, tables_dir)
    run_date = run_date or today()
    rows = cut_lineage(_metrics_rows(ws, ws.primary_scores))
    model_dir = ws.save_primary(run_date)
    store.write_report(metrics_report(rows, ws.threshold, ws.dev_curve, run_date), f"{model_dir}/metrics")
    ws.dev_curve.select("threshold", "tp", "fp", "precision", "recall", "f1").write.mode("errorifexists").parquet(f"{model_dir}/dev_pr_curve")
    M.confusion_matrix_long(_locked_counts(ws, EVAL_SPLITS, ws.primary_scores), "split").write.mode("errorifexists").parquet(f"{model_dir}/confusion")
    return rows


def evaluation_report(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The one-row evaluation report of the complement model: its best threshold, floor candidate,
    PR-AUC and scores at the locked threshold, and the baseline's scores."""
    ws = Workspace(spark, tables_dir)
    rows = cut_lineage(_metrics_rows(ws, ws.complement_scores))
    locked, dev_curve = TR.lock_threshold(ws.complement_scores)
    report = metrics_report(rows, locked.threshold, dev_curve, run_date or today(), ".6g")
    return report.select(
        "operating_threshold",
        "threshold_selection_rule",
        F.struct(
            "precision_floor_candidate.floor",
            "precision_floor_candidate.reachable",
            "precision_floor_candidate.threshold",
            "precision_floor_candidate.precision",
            "precision_floor_candidate.recall",
        ).alias("precision_floor_candidate"),
        "pr_auc",
        "model_toxic_class",
        "majority_baseline_toxic_class",
        "audit",
    )


def threshold_roundtrip(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Save the locked threshold beside its model and read the record back."""
    ws = Workspace(spark, tables_dir)
    model_dir = ws.save_primary(run_date or today())
    return store.load_threshold_record(spark, model_dir)


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the complement model, reload it and return the reloaded weight table."""
    ws = Workspace(spark, tables_dir)
    model_dir = work_dir(spark, "model")
    store.save_model(ws.complement, model_dir)
    reloaded = store.load_model(spark, model_dir)
    if reloaded.settings() != ws.complement.settings():
        raise store.ModelNotFound(f"settings read back from {model_dir} differ from the saved model")
    docs = ws.trainer.docs.select("comment_id", "cleaned")
    fitted_scores = nb.predict(docs, ws.complement, "comment_id").select("comment_id", "margin")
    reloaded_scores = nb.predict(docs, reloaded, "comment_id").select("comment_id", "margin")
    differing = fitted_scores.exceptAll(reloaded_scores).limit(1).count()
    if differing:
        raise ValueError("the reloaded model scores the corpus differently from the fitted model")
    return reloaded.weights.select("ngram", "count_clean", "count_toxic", "log_odds")


def write_reports(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Persist the comparison and metrics reports; return every field as read back."""
    ws = Workspace(spark, tables_dir)
    run_date = run_date or today()
    out = work_dir(spark, "reports")
    comparison = store.write_report(comparison_report(ws, run_date), f"{out}/model_comparison_dev")
    rows = cut_lineage(_metrics_rows(ws, ws.primary_scores))
    metrics = store.write_report(metrics_report(rows, ws.threshold, ws.dev_curve, run_date), f"{out}/metrics")
    return store.flatten_fields(comparison, "comparison").unionByName(store.flatten_fields(metrics, "metrics"))


def fit_text_classifier(spark: SparkSession, tables_dir: str, variant: str = "complement", alpha: float = 1.0) -> DataFrame:
    """Fit a text classifier on train n-gram counts and score every dev and test comment.

    The classifier is an ML estimator (variant and smoothing are parameters);
    only train labels are read.
    """
    corpus = Workspace(spark, tables_dir).trainer.docs
    estimator = TextNaiveBayes(inputCol="text", labelCol="label", idCol="comment_id", variant=variant, smoothing=alpha)
    model = estimator.fit(corpus.filter(F.col("split") == "train").select("text", "label"))
    held_out = corpus.filter(F.col("split").isin(*EVAL_SPLITS)).select("comment_id", "split", "text")
    return model.transform(held_out).select("comment_id", "split", "p_toxic")
