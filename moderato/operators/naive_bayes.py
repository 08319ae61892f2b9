"""Naive Bayes text classifiers on character n-gram counts, as tables.

A fitted model is a weight table with one row per vocabulary n-gram
(count_clean, count_toxic, theta_clean, theta_toxic, log_odds) plus a handful of
settings. With two classes the complement and multinomial variants share the
log-odds and differ only by the multinomial class prior:

    theta_k(g)  = ln((c_k(g) + alpha) / (T_k + alpha * V))
    log_odds(g) = theta_1(g) - theta_0(g)
    margin(d)   = sum over known g of count(d, g) * log_odds(g)  [+ ln(n_1 / n_0)]
    p_toxic     = 1 / (1 + exp(-margin))

Scoring sums fixed-point weights (log-odds in units of 2^-32) as integers, so a
margin does not depend on the order in which a cluster adds its terms and
documents with equal n-gram counts get bit-identical scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moderato.functions.text import char_ngrams, clean_text, words
from moderato.operators.ngrams import word_ngrams
from moderato.session import attach, broadcast_if_small, cut_lineage

VARIANTS = ("complement", "multinomial")
WEIGHT_SCALE = float(2**32)


class FitError(ValueError):
    """Training data cannot produce a model (one class only, or no n-gram)."""


@dataclass
class NaiveBayesModel:
    """A fitted model: its weight table and settings."""

    weights: DataFrame
    variant: str
    alpha: float
    n_min: int
    n_max: int
    vocabulary_size: int
    docs_clean: int
    docs_toxic: int
    extra: dict = field(default_factory=dict)

    @property
    def log_prior_odds(self) -> float:
        return math.log(self.docs_toxic / self.docs_clean)

    @property
    def margin_offset(self) -> float:
        """Constant added to every margin: the class prior for multinomial, else 0."""
        return self.log_prior_odds if self.variant == "multinomial" else 0.0

    def settings(self) -> dict:
        return {
            "variant": self.variant,
            "alpha": float(self.alpha),
            "ngram_min": int(self.n_min),
            "ngram_max": int(self.n_max),
            "vocabulary_size": int(self.vocabulary_size),
            "docs_clean": int(self.docs_clean),
            "docs_toxic": int(self.docs_toxic),
        }


def class_word_counts(train: DataFrame, text_col: str = "text", label_col: str = "label") -> DataFrame:
    """(word, count_clean, count_toxic): occurrences of each cleaned word per class."""
    return (
        train.select(F.col(label_col).alias("_label"), F.explode(words(clean_text(F.col(text_col)))).alias("word"))
        .groupBy("word")
        .agg(
            F.count_if(F.col("_label") == 0).alias("count_clean"),
            F.count_if(F.col("_label") == 1).alias("count_toxic"),
        )
    )


def ngram_class_counts(train: DataFrame, n_min: int = 2, n_max: int = 4, text_col: str = "text") -> DataFrame:
    """(ngram, count_clean, count_toxic) over the training documents."""
    return word_ngrams(class_word_counts(train, text_col), n_min, n_max)


def fit(
    train: DataFrame,
    variant: str = "complement",
    alpha: float = 1.0,
    n_min: int = 2,
    n_max: int = 4,
    text_col: str = "text",
    counts: DataFrame | None = None,
) -> NaiveBayesModel:
    """Fit on ``train`` (text, label 0/1). Fails on a single class or an empty vocabulary.

    ``counts`` may pass an n-gram count table already computed for the same
    training rows and n-gram lengths, so several candidates share one count pass.
    """
    if variant not in VARIANTS:
        raise FitError(f"unknown variant {variant!r}; expected one of {VARIANTS}")
    docs = train.agg(
        F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1")
    ).first()
    if not docs["n0"] or not docs["n1"]:
        raise FitError(f"training data needs both labels; got {docs['n0']} clean and {docs['n1']} toxic")
    if counts is None:
        counts = cut_lineage(ngram_class_counts(train, n_min, n_max, text_col))
    totals = counts.agg(
        F.count(F.lit(1)).alias("V"),
        F.sum("count_clean").alias("T0"),
        F.sum("count_toxic").alias("T1"),
    ).first()
    vocabulary = int(totals["V"])
    if vocabulary == 0:
        raise FitError("training data has no n-gram")
    t0, t1 = float(totals["T0"]), float(totals["T1"])
    theta_clean = F.log((F.col("count_clean") + F.lit(alpha)) / F.lit(t0 + alpha * vocabulary))
    theta_toxic = F.log((F.col("count_toxic") + F.lit(alpha)) / F.lit(t1 + alpha * vocabulary))
    weights = counts.select(
        "ngram",
        F.col("count_clean").cast("bigint").alias("count_clean"),
        F.col("count_toxic").cast("bigint").alias("count_toxic"),
        theta_clean.alias("theta_clean"),
        theta_toxic.alias("theta_toxic"),
    ).withColumn("log_odds", F.col("theta_toxic") - F.col("theta_clean"))
    return NaiveBayesModel(
        weights=weights,
        variant=variant,
        alpha=float(alpha),
        n_min=int(n_min),
        n_max=int(n_max),
        vocabulary_size=vocabulary,
        docs_clean=int(docs["n0"]),
        docs_toxic=int(docs["n1"]),
    )


def weights_only_model(weights: DataFrame, n_min: int = 2, n_max: int = 4) -> NaiveBayesModel:
    """A scoring-only model from fallback weights (ngram, weight).

    Used when a classifier has no per-n-gram weights: a word's score is then the
    sum of the weights of its n-grams (1.0 each for the seed list).
    """
    table = weights.select(
        "ngram",
        F.lit(0).cast("bigint").alias("count_clean"),
        F.lit(0).cast("bigint").alias("count_toxic"),
        F.lit(None).cast("double").alias("theta_clean"),
        F.lit(None).cast("double").alias("theta_toxic"),
        F.col("weight").cast("double").alias("log_odds"),
    )
    return NaiveBayesModel(table, "complement", 0.0, n_min, n_max, table.count(), 1, 1)


def fixed_point(weight: Column) -> Column:
    """A weight in integer units of 2^-32."""
    return F.round(weight * F.lit(WEIGHT_SCALE)).cast("bigint")


def word_units(distinct_words: DataFrame, weights: DataFrame, n_min: int, n_max: int, weight_col: str = "log_odds") -> DataFrame:
    """(word, units): a word's summed n-gram weights in fixed point; unknown n-grams add 0.

    Every distinct word is expanded once and keeps its other columns. The join to the weight table is left to
    the adaptive planner, which broadcasts it when its runtime size is small and
    shuffles both sides by n-gram otherwise.
    """
    grams = distinct_words.select("*", F.explode(char_ngrams(F.col("word"), n_min, n_max)).alias("ngram"))
    w = weights.select("ngram", fixed_point(F.col(weight_col)).alias("_units"))
    return (
        grams.join(w, "ngram", "left")
        .groupBy(*distinct_words.columns)
        .agg(F.sum(F.coalesce(F.col("_units"), F.lit(0))).alias("units"))
    )


# Largest weight and word-score tables (rows, roughly 50 bytes each) sent whole to
# every task; beyond these the joins shuffle both sides instead.
MAX_BROADCAST_NGRAMS = 1_000_000
MAX_BROADCAST_WORDS = 1_000_000


def model_weights_for_join(model: NaiveBayesModel) -> DataFrame:
    """The weight table, hinted for broadcast when its known size is within bounds."""
    return broadcast_if_small(model.weights, MAX_BROADCAST_NGRAMS, rows=model.vocabulary_size)


def stored_word_units(occurrences: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """(word, uses, units) of every distinct word of ``occurrences``, written once.

    ``uses`` sums the column of that name, or counts rows where there is none.
    """
    uses = F.sum("uses") if "uses" in occurrences.columns else F.count(F.lit(1))
    distinct_words = occurrences.groupBy("word").agg(uses.alias("uses"))
    return cut_lineage(word_units(distinct_words, model_weights_for_join(model), model.n_min, model.n_max))


def probability(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def summed_units(doc_words: DataFrame, units: DataFrame, id_col: str, name: str = "units") -> DataFrame:
    """(id, name): the summed units of each document's words."""
    scored = attach(doc_words, units, "word", MAX_BROADCAST_WORDS)
    return scored.groupBy(id_col).agg(F.sum(F.coalesce(F.col("units"), F.lit(0))).alias(name))


def predict(docs: DataFrame, model: NaiveBayesModel, id_col: str, cleaned_col: str = "cleaned") -> DataFrame:
    """Margin and p_toxic for every document of ``docs`` (one row per id).

    ``docs`` carries already cleaned text; documents with no known n-gram get
    the bare offset (margin 0, p 0.5 for complement) and are never dropped.
    """
    doc_words = docs.select(id_col, F.explode(words(F.col(cleaned_col))).alias("word"))
    sums = summed_units(doc_words, stored_word_units(doc_words, model), id_col, "_units")
    margin = F.coalesce(F.col("_units"), F.lit(0)) / F.lit(WEIGHT_SCALE) + F.lit(model.margin_offset)
    return (
        docs.join(sums, id_col, "left")
        .withColumn("margin", margin)
        .withColumn("p_toxic", probability(F.col("margin")))
        .drop("_units")
    )
