"""Jobs over the labelled corpus: loading, validation, export and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.operators import profile as P
from moderato.operators import moderation as MOD
from moderato.operators import metrics as M
from moderato.plans.workspace import Workspace
from moderato.session import checkpoint_root, cut_lineage, work_dir
from moderato.sources import corpus as C


# SQL stating what the jobs below return (DuckDB dialect, over the raw tables),
# checked against them in the tests; each is named for what it computes.
CANONICAL_SPLIT_SQL = "CASE WHEN split IN ('validation', 'valid') THEN 'dev' ELSE split END"

TRAIN_SPLIT_ROWS_SQL = f"""
SELECT comment_id, free_text, label_id, free_text AS text,
       CASE WHEN label_id > 0 THEN 1 WHEN label_id <= 0 THEN 0 END AS label
FROM comment_splits WHERE {CANONICAL_SPLIT_SQL} = 'train'
"""

ALL_SPLIT_ROWS_SQL = f"""
SELECT {CANONICAL_SPLIT_SQL} AS split, comment_id, free_text, label_id, free_text AS text,
       CASE WHEN label_id > 0 THEN 1 WHEN label_id <= 0 THEN 0 END AS label
FROM comment_splits WHERE {CANONICAL_SPLIT_SQL} IN ('train', 'dev', 'test')
"""

CANONICAL_LABELS_SQL = f"""
SELECT DISTINCT comment_id, {CANONICAL_SPLIT_SQL} AS split, coalesce(free_text, 'nan') AS text,
       CASE WHEN label_id > 0 THEN 1 ELSE 0 END AS label
FROM comment_splits
WHERE {CANONICAL_SPLIT_SQL} IN ('train', 'dev', 'test') AND label_id IN (0, 1, 2)
"""

CLASS_COUNTS_SQL = f"""
WITH corpus AS ({CANONICAL_LABELS_SQL}),
splits(split) AS (VALUES ('train'), ('dev'), ('test')),
counts AS (
  SELECT split, count(*) AS n, count(*) FILTER (WHERE label = 0) AS clean,
         count(*) FILTER (WHERE label = 1) AS toxic
  FROM corpus GROUP BY split)
SELECT s.split, coalesce(n, 0)::BIGINT AS n, coalesce(clean, 0)::BIGINT AS clean,
       coalesce(toxic, 0)::BIGINT AS toxic,
       CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE clean / n END AS clean_ratio,
       CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE toxic / n END AS toxic_ratio
FROM splits s LEFT JOIN counts c USING (split)
"""

TOXIC_BAND_SQL = f"""
SELECT split, toxic_ratio, toxic_ratio BETWEEN 0.13 AND 0.22 AS in_band FROM ({CLASS_COUNTS_SQL})
"""

RAW_LABEL_COUNTS_SQL = f"""
SELECT split, label_id, rows, distinct_comments, rows / sum(rows) OVER (PARTITION BY split) AS share
FROM (SELECT {CANONICAL_SPLIT_SQL} AS split, label_id, count(*) AS rows,
             count(DISTINCT comment_id) AS distinct_comments
      FROM comment_splits GROUP BY 1, 2)
"""

SPLIT_PREVIEW_SQL = f"""
WITH loaded AS ({ALL_SPLIT_ROWS_SQL}),
sizes AS (SELECT split, count(*)::BIGINT AS rows FROM loaded GROUP BY split),
firsts AS (SELECT DISTINCT split, comment_id, free_text, label_id, label FROM loaded),
ranked AS (SELECT *, row_number() OVER (PARTITION BY split ORDER BY comment_id) AS rank FROM firsts)
SELECT r.split, s.rows, ['split', 'comment_id', 'free_text', 'label_id', 'text', 'label'] AS columns,
       r.rank::INTEGER AS rank, r.comment_id, r.free_text, r.label_id, r.label
FROM ranked r JOIN sizes s USING (split) WHERE r.rank <= 3
"""

# Python's white space: the Unicode White_Space property plus U+001C..U+001F.
WHITESPACE_CLASS_SQL = (
    "\\t\\n\\x{0B}\\x{0C}\\r\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)

RAW_TEXT_LENGTHS_SQL = f"""
SELECT DISTINCT comment_id, {CANONICAL_SPLIT_SQL} AS split, CASE WHEN label_id > 0 THEN 1 ELSE 0 END AS label,
       length(coalesce(free_text, 'nan'))::BIGINT AS n_chars,
       len(regexp_extract_all(coalesce(free_text, 'nan'), '[^{WHITESPACE_CLASS_SQL}]+'))::BIGINT AS n_tokens
FROM comment_splits
WHERE {CANONICAL_SPLIT_SQL} IN ('train', 'dev', 'test') AND label_id IN (0, 1, 2)
"""

TRAIN_LENGTH_SUMMARY_SQL = f"""
WITH lengths AS ({RAW_TEXT_LENGTHS_SQL}),
long AS (
  SELECT label, 'n_chars' AS measure, n_chars::DOUBLE AS value FROM lengths WHERE split = 'train'
  UNION ALL
  SELECT label, 'n_tokens', n_tokens::DOUBLE FROM lengths WHERE split = 'train')
SELECT label, measure, count(*)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY label, measure
"""


def load_split(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    """One canonical split of the raw corpus, every row as read; an unknown name fails."""
    return C.load_split(Workspace(spark, tables_dir).raw_corpus, split)


def load_all_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, dev and test in one table tagged by canonical split."""
    return C.load_all_splits(Workspace(spark, tables_dir).raw_corpus)


def validate_split(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Per split: row counts and whether it has rows and only labels 0, 1 and 2.

    In strict mode the job fails when any canonical split fails a check.
    """
    report = C.validate_splits(Workspace(spark, tables_dir).raw_corpus)
    if strict:
        failing = report.filter(~F.col("ok")).collect()
        if failing:
            told = (f"{r['split']}: {r['rows']} rows, {r['null_labels']} null and {r['bad_labels']} unknown labels" for r in failing)
            raise C.CorpusError("; ".join(told))
    return report


def canonicalize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input: one row per comment with canonical split, filled text and binary label."""
    return C.canonicalize_labels(Workspace(spark, tables_dir).raw_corpus)


def ingest_labelled_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, quarantine bad rows, write the corpus partitioned by split, return it read back."""
    ws = Workspace(spark, tables_dir)
    return C.ingest(ws.raw_corpus, work_dir(spark, "corpus"))["corpus"]


def ingest_csv_corpus(spark: SparkSession, tables_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Ingest the corpus from CSV folders, one per split; by default from a fresh export of the table."""
    if csv_dir is None:
        csv_dir = work_dir(spark, "export")
        C.export_raw_splits(Workspace(spark, tables_dir).table("comment_splits"), csv_dir)
    # Kept once, so that free ids are the same in every output.
    raw = cut_lineage(C.read_csv_splits(spark, csv_dir))
    corpus = C.ingest(raw, work_dir(spark, "corpus"))["corpus"]
    return corpus.select("comment_id", "split", "free_text", "label_id", "label")


def materialize_clean_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the canonical corpus with cleaned text partitioned by split; a rerun replaces it."""
    ws = Workspace(spark, tables_dir)
    if out_dir is not None:
        return C.materialize_clean_corpus(ws.raw_corpus, out_dir)
    # The default table lives in this application's own checkpoint folder, so a
    # rerun may replace it.
    own = f"{checkpoint_root(spark).rstrip('/')}/clean_corpus"
    return C.materialize_clean_corpus(ws.raw_corpus, own, replace=True)


def export_raw_splits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the raw corpus as one CSV folder per split, dev renamed; rows per folder."""
    ws = Workspace(spark, tables_dir)
    return C.export_raw_splits(ws.table("comment_splits"), out_dir or work_dir(spark, "export"))


def labelled(ws: Workspace) -> DataFrame:
    return C.labelled_corpus(ws.raw_corpus)


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and toxic comments per split with their shares."""
    return P.class_distribution(labelled(Workspace(spark, tables_dir)))


def class_balance_check(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Each split's toxic share checked against the 13%-22% band."""
    dist = P.class_distribution(labelled(Workspace(spark, tables_dir)))
    return P.balance_check(dist, strict=strict).select("split", "toxic_ratio", "in_band")


def label_id_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per split and raw label value, missing and unknown labels included."""
    return P.label_id_counts(Workspace(spark, tables_dir).raw_corpus)


def text_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw length of each comment in code points and white-space tokens."""
    return P.text_lengths(labelled(Workspace(spark, tables_dir)))


def length_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive statistics of train comment lengths per class."""
    lengths = P.text_lengths(labelled(Workspace(spark, tables_dir)))
    return P.length_summary(lengths.filter(F.col("split") == "train"))


def top_ngrams_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent train n-grams of each class (found in at least 5 comments)."""
    corpus = labelled(Workspace(spark, tables_dir)).filter(F.col("split") == "train")
    return P.top_ngrams_by_class(corpus)


def top_ngrams_side_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and toxic top n-gram rankings aligned by rank."""
    corpus = labelled(Workspace(spark, tables_dir)).filter(F.col("split") == "train")
    return P.side_by_side(P.top_ngrams_by_class(corpus))


def split_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each split's size, its columns and its first three comments."""
    return P.split_preview(C.load_all_splits(Workspace(spark, tables_dir).raw_corpus))


def profile_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split size, class counts, shares and band check; side outputs are written.

    The split preview, length summary and top n-grams per class are written as
    Parquet under the shared checkpoint folder.
    """
    ws = Workspace(spark, tables_dir)
    corpus = labelled(ws)
    out = work_dir(spark, "profile")
    P.split_preview(C.load_all_splits(ws.raw_corpus)).write.mode("errorifexists").parquet(f"{out}/split_preview")
    train = corpus.filter(F.col("split") == "train")
    P.length_summary(P.text_lengths(train)).write.mode("errorifexists").parquet(f"{out}/length_summary")
    P.top_ngrams_by_class(train).write.mode("errorifexists").parquet(f"{out}/top_ngrams_by_class")
    dist = P.balance_check(P.class_distribution(corpus))
    return dist.select(
        "split", F.col("n").alias("rows"), "clean", "toxic", "clean_ratio", "toxic_ratio", "in_band"
    )


def split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned texts that occur in more than one split, with comments per split.

    Identical comments in train and in dev or test let the model score held-out
    rows it has effectively seen, inflating dev and test metrics. One aggregate
    keyed by cleaned text; a text repeated across a large share of the corpus is
    combined map-side before the shuffle.
    """
    docs = Workspace(spark, tables_dir).trainer.docs
    per_text = docs.groupBy("cleaned").agg(
        F.count(F.lit(1)).alias("comments"),
        *[F.count_if(F.col("split") == s).alias(s) for s in C.CANONICAL_SPLITS],
    )
    splits_present = sum((F.col(s) > 0).cast("int") for s in C.CANONICAL_SPLITS)
    return per_text.filter(splits_present > 1).select("cleaned", "comments", *C.CANONICAL_SPLITS)


# --- masking and flagging policies on the corpus -------------------------------------------


def _dev_texts(ws: Workspace) -> DataFrame:
    corpus = labelled(ws).filter(F.col("split") == "dev")
    return corpus.select("comment_id", "label", F.coalesce(F.col("free_text"), F.lit("")).alias("text"))


def masking_audit(spark: SparkSession, tables_dir: str, cutoffs=(4.0, 5.0)) -> DataFrame:
    """Word-score cutoffs against the lexicon on dev: clean words masked, clean comments
    touched and toxic comments caught."""
    ws = Workspace(spark, tables_dir)
    explained = MOD.explain(_dev_texts(ws), ws.complement, None, ws.mask_words, "comment_id", "text", ["label"])
    def at_least(cutoff: float):
        return lambda s: s["score"] >= F.lit(cutoff)

    rules = [(f"cutoff_{c}", at_least(c)) for c in cutoffs] + [("lexicon", lambda s: s["toxic"])]
    key = {name: f"rule{i}" for i, (name, _) in enumerate(rules)}
    per_comment = explained.select(
        "label",
        F.size("spans").alias("tokens"),
        *[F.size(F.filter("spans", rule)).alias(key[name]) for name, rule in rules],
    )
    aggs = [F.sum(F.when(F.col("label") == 0, F.col("tokens")).otherwise(0)).alias("clean_tokens"),
            F.count_if(F.col("label") == 0).alias("clean_comments"),
            F.count_if(F.col("label") == 1).alias("toxic_comments")]
    for name, _ in rules:
        k = key[name]
        aggs += [
            F.sum(F.when(F.col("label") == 0, F.col(k)).otherwise(0)).alias(f"{k}__masked"),
            F.count_if((F.col("label") == 0) & (F.col(k) > 0)).alias(f"{k}__touched"),
            F.count_if((F.col("label") == 1) & (F.col(k) > 0)).alias(f"{k}__caught"),
        ]
    totals = per_comment.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule"),
                M.safe_ratio(F.col(f"{key[name]}__masked"), F.col("clean_tokens")).alias("clean_words_masked"),
                M.safe_ratio(F.col(f"{key[name]}__touched"), F.col("clean_comments")).alias("clean_comments_touched"),
                M.safe_ratio(F.col(f"{key[name]}__caught"), F.col("toxic_comments")).alias("toxic_caught"),
            )
            for name, _ in rules
        ]
    )
    return totals.select(F.inline(rows))


def policy_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifier, lexicon and hybrid flagging on dev: recall, clean-flag rate, extra catches."""
    ws = Workspace(spark, tables_dir)
    t = ws.threshold
    scores = ws.complement_scores.filter(F.col("split") == "dev").select("comment_id", "p_toxic")
    matched = MOD.lexicon_match(MOD.with_nfc(_dev_texts(ws)), ws.mask_words).select("comment_id", "label", "hit")
    classifier = F.coalesce(F.col("p_toxic") >= F.lit(t), F.lit(False)) if t is not None else F.lit(False)
    flags = matched.join(scores, "comment_id", "left").select(
        "label", classifier.alias("classifier"), F.col("hit").alias("lexicon")
    ).withColumn("hybrid", F.col("classifier") | F.col("lexicon"))
    policies = ("classifier", "lexicon", "hybrid")
    aggs = [F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")]
    for p in policies:
        aggs += [
            F.count_if(F.col(p)).alias(f"{p}__flagged"),
            F.count_if(F.col(p) & (F.col("label") == 1)).alias(f"{p}__tp"),
            F.count_if(F.col(p) & (F.col("label") == 0)).alias(f"{p}__fp"),
            F.count_if(F.col(p) & ~F.col("classifier") & (F.col("label") == 1)).alias(f"{p}__extra"),
        ]
    totals = flags.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(p).alias("policy"),
                F.col(f"{p}__flagged").alias("flagged"),
                M.safe_ratio(F.col(f"{p}__tp"), F.col("pos")).alias("recall"),
                M.safe_ratio(F.col(f"{p}__fp"), F.col("neg")).alias("clean_flag_rate"),
                F.col(f"{p}__extra").alias("extra_catches"),
            )
            for p in policies
        ]
    )
    return totals.select(F.inline(rows))
