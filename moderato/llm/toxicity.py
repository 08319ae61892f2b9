"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct words and the first bytes of each, so that
inflected and compounded forms share evidence. Every term is hashed to a bucket
with a weight and a short vector; the products of vectors score pairs of terms,
which tells an insult next to its target from either word alone.

The machine is fitted on a bounded sample of labelled texts, in small batches
with steps adapted to each weight. Scoring runs over all texts where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.llm.storage import free_name
from moderato.llm.words import ALPHANUMERIC, Words, mix, prefix_hashes, words
from moderato.sources.tables import read_table

BUCKETS = 1 << 20
PREFIX_BYTES = (4, 6)
FACTORS = 4
#: Labelled texts to learn from, at most; chosen by a hash of their ids.
SAMPLE = 20_000
EPOCHS, BATCH, STEP, DECAY = 5, 128, 0.5, 1e-4


def _terms(group: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the distinct terms of each text, one text after the other, and their limits."""
    kinds = [group.hashes, *(mix(prefix_hashes(group, n) + np.uint64(n)) for n in PREFIX_BYTES)]
    text = group.text_of_word().astype(np.uint64) * np.uint64(BUCKETS)
    keys = np.unique(np.concatenate([text + kind % np.uint64(BUCKETS) for kind in kinds]))
    limits = np.searchsorted(keys, np.arange(group.last - group.first + 1, dtype=np.uint64) * np.uint64(BUCKETS))
    return (keys % np.uint64(BUCKETS)).astype(np.int32), limits


@dataclass
class FactorizationMachine:
    bias: float
    #: For each bucket its weight, then its vector.
    table: np.ndarray

    def margins(self, buckets: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """The score of each text before the logistic function; texts without terms get the bias."""
        return self._parts(buckets, limits)[0]

    def _parts(self, buckets: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        rows = self.table[buckets]
        n = np.diff(limits)
        # Each text's terms share one unit of length, so long texts don't outweigh short ones.
        x = np.repeat(1 / np.sqrt(np.maximum(n, 1)), n).astype(np.float32)[:, None]
        own = rows * x
        sums = np.zeros((len(n), rows.shape[1]), np.float32)
        squares = np.zeros(len(n), np.float32)
        full = n > 0
        if full.any():
            at = limits[:-1][full]
            sums[full] = np.add.reduceat(own, at, axis=0)
            squares[full] = np.add.reduceat((own[:, 1:] ** 2).sum(axis=1), at)
        return self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2, sums, own, x


def fit_machine(texts: list[np.ndarray], toxic: np.ndarray, seed: int = 1) -> FactorizationMachine:
    """Fit on the term buckets of each text and its 0/1 labels.

    A fifth of the texts is kept back to place the even score: where nearly all
    clean texts end, or halfway from there to where most toxic ones begin.
    """
    random = np.random.default_rng(seed)
    order = random.permutation(len(texts))
    back, used = order[: len(order) // 5], order[len(order) // 5 :]
    machine = _descend([texts[i] for i in used], toxic[used], random)
    if len(back) and 0 < toxic[back].sum() < len(back):
        margins = np.concatenate([_margins(machine, [texts[k] for k in back[i : i + BATCH]]) for i in range(0, len(back), BATCH)])
        clean, found = margins[toxic[back] == 0], margins[toxic[back] > 0]
        end, begin = np.quantile(clean, 0.999), np.quantile(found, 0.05)
        machine.bias -= float(max(end, (end + begin) / 2))
    return machine


def _margins(machine: FactorizationMachine, texts: list[np.ndarray]) -> np.ndarray:
    return machine.margins(np.concatenate(texts), np.concatenate([[0], np.cumsum([len(t) for t in texts])]))


def _descend(texts: list[np.ndarray], toxic: np.ndarray, random: np.random.Generator) -> FactorizationMachine:
    table = random.normal(0, 0.01, (BUCKETS, 1 + FACTORS)).astype(np.float32)
    table[:, 0] = 0
    machine = FactorizationMachine(0.0, table)
    # Both labels weigh the same in total, however rare toxic texts are.
    share = np.clip(toxic.mean() if len(toxic) else 0.5, 0.01, 0.99)
    weights = np.where(toxic > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    # Starting high keeps terms of a few texts from being learned by heart.
    seen = np.full_like(table, 1.0)
    for _ in range(EPOCHS if len(texts) else 0):
        order = random.permutation(len(texts))
        for i in range(0, len(order), BATCH):
            batch = order[i : i + BATCH]
            buckets = np.concatenate([texts[k] for k in batch])
            n = np.array([len(texts[k]) for k in batch])
            margins, sums, own, x = machine._parts(buckets, np.concatenate([[0], np.cumsum(n)]))
            wrong = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - toxic[batch]).astype(np.float32) * weights[batch]
            gradient = np.repeat(sums, n, axis=0) - own
            gradient[:, 0] = 1
            gradient *= x * np.repeat(wrong, n)[:, None]
            touched, place = np.unique(buckets, return_inverse=True)
            total = np.stack([np.bincount(place, gradient[:, k], len(touched)) for k in range(gradient.shape[1])], axis=1).astype(float)
            total += DECAY * table[touched]
            seen[touched] += total**2
            table[touched] -= STEP * total / np.sqrt(seen[touched])
            machine.bias -= STEP * float(wrong.mean())
    return machine


def _bucket_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in words(batch.column("text"), ALPHANUMERIC):
            buckets, limits = _terms(group)
            lists = pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(buckets))
            labels = batch.column("toxic").slice(group.first, group.last - group.first)
            yield pa.RecordBatch.from_arrays([labels, lists], ["toxic", "terms"])


def _label_and_length(row: tuple[np.ndarray, int]) -> tuple[int, int]:
    return row[1], len(row[0])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorizationMachine:
    """Learn from ``labels(doc_id, toxic)`` and the texts of ``docs(doc_id, text)``.

    Uses at most ``sample`` labelled documents, the first by a hash of their ids;
    labels other than 0 and 1 are left out. Without any label, every text later
    gets an even score.
    """
    chosen = (
        labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(sample)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.select("toxic", "text").mapInArrow(_bucket_lists, "toxic int, terms array<int>").toArrow()
    pairs = [(t.values.to_numpy(), y) for t, y in zip(rows["terms"], rows["toxic"].to_pylist(), strict=True)]
    # Partitions arrive in no fixed order; the fit should not depend on it. Texts are
    # compared by their terms only among those of one length, to hold few copies at once.
    found = []
    for _, alike in groupby(sorted(pairs, key=_label_and_length), key=_label_and_length):
        found += sorted(alike, key=lambda r: r[0].tobytes())
    return fit_machine([t for t, _ in found], np.array([y for _, y in found], np.float32))


def toxicity_scores(docs: DataFrame, machine: FactorizationMachine, name: str = "score") -> DataFrame:
    """``docs`` with a score of ``text`` from 0 to 1, higher where it is likelier toxic.

    Every row of ``docs`` stays with all its columns; a column with the name of the
    new one is replaced. Null and empty texts have no terms and get the score that the
    machine gives before any evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast((machine.bias, machine.table))

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = FactorizationMachine(*shared.value)
        for part in texts:
            margins = [own.margins(*_terms(group)) for group in words(part, ALPHANUMERIC)]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([[], *margins]).astype(np.float64), -500, 500))))

    return docs.withColumn(name, score(F.col("text").cast("string")))


def without_toxic(docs: DataFrame, machine: FactorizationMachine, cut: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``cut``, columns as they were."""
    score = free_name(docs, "score")
    return toxicity_scores(docs, machine, score).filter(F.col(score) < cut).select(*docs.columns)


def is_held_out(doc_id: str, parts: int, held: int) -> F.Column:
    """Whether a document belongs to the part kept out of learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == held, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = is_held_out("doc_id", 5, 0)
    machine = learn_toxicity(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    return toxicity_scores(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
