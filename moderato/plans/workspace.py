"""Inputs and trained artifacts of one run over a folder of tables.

Jobs share this object so that, within one job, the corpus is cleaned once, each
model is fitted once and the threshold is locked once. Everything is derived
from the tables on demand; nothing is read before a job needs it.
"""

from __future__ import annotations

import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.operators import moderation as MOD
from moderato.plans import training as TR
from moderato.session import work_dir
from moderato.sources import store
from moderato.sources.chat import distinct_messages
from moderato.sources.tables import read_table


class Workspace:
    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    # --- tables ------------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def raw_corpus(self) -> DataFrame:
        return self.table("comment_splits").select("comment_id", "split", "free_text", "label_id")

    @cached_property
    def chat(self) -> DataFrame:
        return self.table("chat_messages")

    def messages(self, *columns: str) -> DataFrame:
        """One row per msg_id with ``columns``, taken from its first delivery."""
        needed = ["msg_id", "received_at", *[c for c in columns if c != "received_at"]]
        return distinct_messages(self.chat.select(*needed), *columns)

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.table("lexicon_words")

    @cached_property
    def mask_words(self) -> list[str]:
        return MOD.lexicon_words(self.lexicon, "mask")

    @cached_property
    def candidates(self) -> list[TR.Candidate]:
        return TR.read_candidates(self.table("model_candidates"))

    # --- training -----------------------------------------------------------------

    @cached_property
    def trainer(self) -> TR.Trainer:
        return TR.Trainer(TR.prepared_corpus(self.raw_corpus))

    @cached_property
    def training(self) -> TR.TrainingResult:
        return TR.train_select(self.trainer, self.candidates)

    @cached_property
    def complement(self):
        """Complement Naive Bayes with the default settings, fitted on train."""
        return self.trainer.model("complement", 1.0, 2, 4)

    @cached_property
    def complement_scores(self) -> DataFrame:
        return self.trainer.scores(self.complement)

    @cached_property
    def primary(self):
        return self.training.model

    @cached_property
    def primary_scores(self) -> DataFrame:
        return self.trainer.scores(self.primary)

    @cached_property
    def _lock(self):
        return TR.lock_threshold(self.primary_scores)

    @property
    def locked(self) -> TR.LockedThreshold:
        """The best-F1 cut on dev scores of the primary model."""
        return self._lock[0]

    @property
    def dev_curve(self) -> DataFrame:
        """The dev precision-recall curve the threshold was locked on."""
        return self._lock[1]

    @property
    def threshold(self) -> float | None:
        return self.locked.threshold

    def save_primary(self, run_date: str) -> str:
        """Save the primary model with its locked threshold; returns the model folder."""
        model_dir = work_dir(self.spark, "model")
        store.save_model(self.primary, model_dir)
        store.save_threshold(self.spark, model_dir, self.threshold, TR.THRESHOLD_RULE, run_date)
        return model_dir


def today() -> str:
    return datetime.date.today().isoformat()
