"""Training, model selection and threshold locking, as Spark jobs.

The order is fixed: fit every candidate on train only, compare them on dev,
pick the primary model by the tie rule, lock the operating threshold on dev
only, and only then report on test. Test labels never feed a choice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moderato.functions.text import clean_text, words
from moderato.operators import metrics as M
from moderato.operators import naive_bayes as nb
from moderato.operators.ngrams import word_ngrams
from moderato.session import cut_lineage
from moderato.sources.corpus import canonicalize_labels

COMPARISON_CUT = 0.5  # fixed yardstick for the secondary F1 in model comparison
TIE_MARGIN = 0.01
PRECISION_FLOOR = 0.80
THRESHOLD_RULE = "max F1 on the toxic class, selected on dev only"
REPORT_THRESHOLD_RULE = "max F1 on the toxic (positive) class, dev only"


@dataclass(frozen=True)
class Candidate:
    name: str
    variant: str
    alpha: float
    n_min: int
    n_max: int
    preferred: bool
    position: int


DEFAULT_CANDIDATES = (
    Candidate("complement_nb", "complement", 1.0, 2, 4, True, 1),
    Candidate("multinomial_nb", "multinomial", 1.0, 2, 4, False, 2),
)


def read_candidates(candidates: DataFrame) -> list[Candidate]:
    """The candidate list, a configuration table with a row per model to fit."""
    out = [
        Candidate(r["candidate"], r["variant"], float(r["alpha"]), int(r["ngram_min"]), int(r["ngram_max"]), bool(r["preferred"]), int(r["position"]))
        for r in candidates.collect()
    ]
    return sorted(out, key=lambda c: c.position)


def prepared_corpus(raw: DataFrame) -> DataFrame:
    """Canonical corpus rows with cleaned text, materialised once for every later pass."""
    docs = canonicalize_labels(raw).withColumn("cleaned", clean_text(F.col("text")))
    return cut_lineage(docs)


class Trainer:
    """Fits and scores candidates over one prepared corpus, sharing work between them.

    Candidates with the same smoothing and n-gram lengths share one count table
    and one scoring pass: their margins differ only by the class-prior offset.
    """

    def __init__(self, docs: DataFrame):
        self.docs = docs
        self.train = docs.filter(F.col("split") == "train")
        self._counts: dict = {}
        self._models: dict = {}
        self._base_scores: dict = {}

    def counts(self, n_min: int, n_max: int) -> DataFrame:
        key = (n_min, n_max)
        if key not in self._counts:
            exploded = self.train.select("label", F.explode(words(F.col("cleaned"))).alias("word"))
            per_word = exploded.groupBy("word").agg(
                F.count_if(F.col("label") == 0).alias("count_clean"),
                F.count_if(F.col("label") == 1).alias("count_toxic"),
            )
            self._counts[key] = cut_lineage(word_ngrams(per_word, n_min, n_max))
        return self._counts[key]

    def model(self, variant: str = "complement", alpha: float = 1.0, n_min: int = 2, n_max: int = 4) -> nb.NaiveBayesModel:
        key = (variant, alpha, n_min, n_max)
        if key not in self._models:
            # The weights are a projection of the materialised counts.
            self._models[key] = nb.fit(self.train, variant, alpha, n_min, n_max, counts=self.counts(n_min, n_max))
        return self._models[key]

    def candidate_model(self, c: Candidate) -> nb.NaiveBayesModel:
        return self.model(c.variant, c.alpha, c.n_min, c.n_max)

    def scores(self, model: nb.NaiveBayesModel) -> DataFrame:
        """(comment_id, split, label, margin, p_toxic) for every corpus comment."""
        key = (model.alpha, model.n_min, model.n_max)
        if key not in self._base_scores:
            zero_offset = nb.NaiveBayesModel(
                model.weights, "complement", model.alpha, model.n_min, model.n_max,
                model.vocabulary_size, model.docs_clean, model.docs_toxic,
            )
            scored = nb.predict(self.docs.select("comment_id", "split", "label", "cleaned"), zero_offset, "comment_id")
            self._base_scores[key] = cut_lineage(scored.select("comment_id", "split", "label", "margin"))
        base = self._base_scores[key]
        margin = F.col("margin") + F.lit(model.margin_offset)
        return base.select("comment_id", "split", "label", margin.alias("margin")).withColumn(
            "p_toxic", nb.probability(F.col("margin"))
        )


def compare_models(trainer: Trainer, candidates: list[Candidate]) -> DataFrame:
    """Per candidate: dev PR-AUC and dev toxic-class F1 at a cut of 0.5."""
    parts = []
    for c in candidates:
        dev = trainer.scores(trainer.candidate_model(c)).filter(F.col("split") == "dev")
        tagged = dev.select(F.lit(c.name).alias("candidate"), "p_toxic", "label")
        parts.append(tagged)
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    curve = M.pr_curve(scored, group_cols=["candidate"], n_groups=len(candidates))
    ap = M.average_precision(curve, ["candidate"])
    at_half = M.with_class_scores(
        M.confusion_counts(scored, F.col("p_toxic") >= F.lit(COMPARISON_CUT), group_col="candidate")
    )
    meta = trainer.docs.sparkSession.createDataFrame(
        [(c.name, c.variant, c.position) for c in candidates], "candidate string, variant string, position int"
    )
    return (
        F.broadcast(meta)
        .join(ap.select("candidate", F.col("average_precision").alias("pr_auc")), "candidate", "left")
        .join(at_half.select("candidate", F.col("f1").alias("f1_at_half")), "candidate", "left")
        .select("candidate", "variant", "position", "pr_auc", F.coalesce("f1_at_half", F.lit(0.0)).alias("f1_at_half"))
    )


def select_primary(results: list[dict], candidates: list[Candidate], margin: float = TIE_MARGIN) -> dict:
    """Best PR-AUC leads (exact tie to the lower position); the preferred candidate
    wins when it is within ``margin`` of the leader."""
    by_name = {r["candidate"]: r for r in results}
    ordered = sorted(candidates, key=lambda c: c.position)

    def ap(c):
        v = by_name[c.name]["pr_auc"]
        return float("-inf") if v is None else v

    leader = ordered[0]
    for c in ordered[1:]:
        if ap(c) > ap(leader):
            leader = c
    preferred = next((c for c in ordered if c.preferred), None)
    gap = None
    tie_broken = False
    if preferred is not None:
        gap = ap(leader) - ap(preferred)
        tie_broken = leader.name != preferred.name and gap <= margin
    primary = preferred if tie_broken else leader
    return {"leader": leader.name, "primary": primary.name, "tie_broken": tie_broken, "gap": gap}


def select_model_frame(spark, comparison: DataFrame, candidates: list[Candidate], margin: float = TIE_MARGIN) -> tuple[DataFrame, dict]:
    """The selection as a one-row DataFrame, from the (small) comparison table."""
    chosen = select_primary([r.asDict() for r in comparison.collect()], candidates, margin)
    frame = spark.createDataFrame(
        [(chosen["leader"], chosen["primary"], chosen["tie_broken"], chosen["gap"])],
        "leader string, primary string, tie_broken boolean, gap double",
    )
    return frame, chosen


@dataclass
class TrainingResult:
    trainer: Trainer
    candidates: list
    comparison: DataFrame
    selection: dict
    primary: Candidate
    model: nb.NaiveBayesModel


def train_select(trainer: Trainer, candidates: list[Candidate]) -> TrainingResult:
    """Fit every candidate on train, compare on dev and pick the primary model."""
    comparison = cut_lineage(compare_models(trainer, candidates))
    _, chosen = select_model_frame(trainer.docs.sparkSession, comparison, candidates)
    primary = next(c for c in candidates if c.name == chosen["primary"])
    return TrainingResult(trainer, candidates, comparison, chosen, primary, trainer.candidate_model(primary))


@dataclass
class LockedThreshold:
    threshold: float | None
    precision: float | None
    recall: float | None
    f1: float | None


def lock_threshold(scores: DataFrame) -> tuple[LockedThreshold, DataFrame]:
    """Best-F1 cut on dev scores only; returns it with the dev curve."""
    dev = scores.filter(F.col("split") == "dev").select("p_toxic", "label")
    curve = cut_lineage(M.pr_curve(dev))
    row = M.best_f1_point(curve).first()
    locked = LockedThreshold(row["threshold"], row["precision"], row["recall"], row["f1"])
    return locked, curve
