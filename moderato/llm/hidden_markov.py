"""A hidden Markov language model and the exact likelihood of texts under it.

Hidden states emit word classes. The most frequent words are classes of their
own; all others are classed by how they end. Within such a class a word has the
probability of its count, with one place left for words never seen, so the model
gives every text a proper probability.

Training counts all words once, writes every text as its sequence of classes, and
then repeats Baum-Welch steps: each partition runs the scaled forward and backward
recursions over its texts, and the expected counts are summed over partitions.

Counts of frequent words are sent to the executors, within a fixed bound. Rarer
words meet their counts in a join; having few occurrences, they can't skew it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.llm.storage import stored
from moderato.llm.toxicity import is_held_out
from moderato.llm.words import SPACED, Words, suffix_hashes, words
from moderato.sources.tables import read_table

STATES, ITERATIONS = 8, 8
#: Classes by word ending, and frequent words that are classes of their own, at most.
ENDINGS, OWN_CLASSES = 1024, 30_000
ENDING_BYTES = 3
#: Words whose counts are sent to every executor, at most.
SENT_WORDS = 1_000_000
#: The end of a text is a word with this number instead of a hash.
END = np.uint64(0)
#: Words of the texts that go through the recursions together.
GROUP_WORDS = 500_000


def _endings(group: Words) -> np.ndarray:
    return (suffix_hashes(group, ENDING_BYTES) % np.uint64(ENDINGS)).astype(np.int32)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [(np.full(batch.num_rows, END), np.zeros(batch.num_rows, np.int32))]
        parts += [(g.hashes, _endings(g)) for g in words(batch.column("text"), SPACED)]
        found, first, n = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_counts=True)
        ending = np.concatenate([p[1] for p in parts])[first]
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(ending), pa.array(n)], ["word", "ending", "n"])


@dataclass
class Vocabulary:
    """Counts of the frequent words of the training texts, and totals of all."""

    words: np.ndarray
    counts: np.ndarray
    #: The class of each of these words.
    classes: np.ndarray
    n_classes: int
    #: By ending: the summed counts and number of its words, without those that are classes of their own.
    ending_tokens: np.ndarray
    ending_words: np.ndarray
    tokens: int
    distinct: int


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every word of ``texts(text)``, with its ending's class."""
    counted = texts.select("text").mapInArrow(_word_counts, "word long, ending int, n long")
    return stored(counted.groupBy("word").agg(F.sum("n").alias("n"), F.min("ending").alias("ending")), "word_counts")


def _least_count(counts: DataFrame, most: int) -> int:
    """The smallest count such that at most ``most`` words have it or more."""
    total = 0
    for row in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        total += row["count"]
        if total > most:
            return row["n"] + 1
    return 1


def _vocabulary(counts: DataFrame) -> tuple[Vocabulary, int]:
    own, sent = _least_count(counts, OWN_CLASSES), _least_count(counts, SENT_WORDS)
    table = counts.filter(F.col("n") >= sent).toArrow()
    found = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(found)
    n, ending = table["n"].to_numpy()[order], table["ending"].to_numpy()[order]
    frequent = n >= own
    classes = np.where(frequent, ENDINGS + np.cumsum(frequent) - 1, ending).astype(np.uint16)
    rest = {
        r["ending"]: r for r in counts.filter(F.col("n") < own).groupBy("ending").agg(F.sum("n").alias("n"), F.count("n").alias("words")).collect()
    }
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("n").alias("words")).first()
    tokens, distinct = (np.array([rest[i][name] if i in rest else 0 for i in range(ENDINGS)]) for name in ("n", "words"))
    vocabulary = Vocabulary(found[order], n, classes, ENDINGS + int(frequent.sum()), tokens, distinct, total["n"], total["words"])
    return vocabulary, sent


SEQUENCE_TYPE = "doc_id long, held_out boolean, n_tokens long, n_known long, counted double, spread double, classes binary, rare array<long>"


def _sequences(shared):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: Vocabulary = shared.value
        logs = np.log10(own.counts + 1.0)
        spread = np.concatenate([np.log10(own.ending_tokens + own.ending_words + 1.0), np.zeros(own.n_classes - ENDINGS)])
        for batch in batches:
            for group in words(batch.column("text"), SPACED):
                n = np.diff(group.bounds)
                # The end of each text becomes its last word.
                hashes, endings = (np.insert(x, group.bounds[1:], 0) for x in (group.hashes, _endings(group)))
                limits = group.bounds + np.arange(len(group.bounds))
                at = np.minimum(np.searchsorted(own.words, hashes), max(len(own.words) - 1, 0))
                known = own.words[at] == hashes if len(own.words) else np.zeros(len(hashes), bool)
                classes = endings.astype(np.uint16)
                counted = np.zeros(len(hashes))
                classes[known], counted[known] = own.classes[at[known]], logs[at[known]]
                # In a class of its own a word is certain; in others its count decides.
                within = np.where(classes < ENDINGS, counted, 0) - spread[classes]
                # Without training texts even the end of a text is unknown, and nothing is left to look up.
                rare = np.flatnonzero(~known & (hashes != END))
                starts = limits[:-1]
                raw = classes.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(group.first, len(n)),
                        batch.column("held_out").slice(group.first, len(n)),
                        pa.array(n + 1),
                        pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                        pa.array(np.add.reduceat(counted, starts)),
                        pa.array(np.add.reduceat(within, starts)),
                        pa.array([raw[2 * a : 2 * b] for a, b in zip(limits[:-1], limits[1:], strict=True)], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, limits), pa.int32()), pa.array(hashes[rare].view(np.int64))),
                    ],
                    ["doc_id", "held_out", "n_tokens", "n_known", "counted", "spread", "classes", "rare"],
                )

    return write


@dataclass
class HiddenMarkovModel:
    start: np.ndarray
    #: From each state (rows) to the next.
    moves: np.ndarray
    #: Of each class (rows) in each state.
    emits: np.ndarray


def first_model(classes: int, seed: int = 1) -> HiddenMarkovModel:
    random = np.random.default_rng(seed)
    emits = random.gamma(2.0, 1.0, (classes, STATES))
    moves = np.full((STATES, STATES), 0.3 / STATES) + 0.7 * np.eye(STATES)
    return HiddenMarkovModel(np.full(STATES, 1 / STATES), moves, emits / emits.sum(axis=0))


class Recursion:
    """The scaled forward recursion over texts side by side, longest first.

    Row ``offsets[t] + i`` holds word ``t`` of text ``i``; the texts that have a
    word ``t`` are the first ``active[t]``.
    """

    def __init__(self, model: HiddenMarkovModel, texts: list[np.ndarray]):
        n = np.array([len(x) for x in texts])
        self.active = len(n) - np.searchsorted(np.sort(n), np.arange(n.max()), "right")
        self.offsets = np.concatenate([[0], np.cumsum(self.active)])
        at = np.concatenate([self.offsets[:k] for k in n]) + np.repeat(np.arange(len(n)), n)
        self.seen = np.zeros(len(at), np.uint16)
        self.seen[at] = np.concatenate(texts)
        self.moves = model.moves.astype(np.float32)
        self.given = model.emits.astype(np.float32)[self.seen]
        self.ahead = np.empty_like(self.given)
        self.scale = np.empty(len(at), np.float32)
        self.likelihood = np.zeros(len(n))
        for t, (a, m) in enumerate(zip(self.offsets[:-1], self.active, strict=True)):
            if t:
                before = self.ahead[self.offsets[t - 1] : self.offsets[t - 1] + m] @ self.moves
            else:
                before = model.start.astype(np.float32)
            now = before * self.given[a : a + m]
            total = now.sum(axis=1)
            self.ahead[a : a + m] = now / total[:, None]
            self.scale[a : a + m] = total
            self.likelihood[:m] += np.log10(total)

    def expected(self, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of first states, moves and emitted classes."""
        after = np.ones_like(self.ahead)
        reached = self.given / self.scale[:, None]
        for t in range(len(self.active) - 2, -1, -1):
            a, m = self.offsets[t + 1], self.active[t + 1]
            reached[a : a + m] *= after[a : a + m]
            after[self.offsets[t] : self.offsets[t] + m] = reached[a : a + m] @ self.moves.T
        share = self.ahead * after
        later = np.arange(self.offsets[1], self.offsets[-1])
        earlier = later - np.repeat(self.active[:-1], self.active[1:])
        moves = self.moves * (self.ahead[earlier].T @ reached[later])
        emits = np.stack([np.bincount(self.seen, share[:, k], classes) for k in range(share.shape[1])], axis=1)
        return share[: self.active[0]].sum(axis=0), moves, emits


def _groups(column: pa.Array) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Texts as classes, longest first, in groups of bounded size, with their rows."""
    texts = [np.frombuffer(x.as_buffer(), np.uint16) for x in column]
    order = np.argsort([-len(x) for x in texts], kind="stable")
    ends = np.cumsum([len(texts[i]) for i in order])
    for part in np.split(order, np.flatnonzero(np.diff(ends // GROUP_WORDS)) + 1):
        if len(part):
            yield part, [texts[i] for i in part]


def baum_welch(sequences: DataFrame, model: HiddenMarkovModel) -> HiddenMarkovModel:
    """One step of training on all of ``sequences(classes)``."""
    shared = sequences.sparkSession.sparkContext.broadcast(model)
    n_classes = len(model.emits)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_classes + STATES + 1, STATES))
        for batch in batches:
            for _, texts in _groups(batch.column("classes")):
                start, moves, emits = Recursion(shared.value, texts).expected(n_classes)
                total += np.concatenate([emits, moves, start[None]])
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(total[rows, k]) for k in range(STATES))], ["row", *names])

    names = [f"state_{k}" for k in range(STATES)]
    counted = sequences.select("classes").mapInArrow(expect, "row long, " + ", ".join(f"{x} double" for x in names))
    table = counted.groupBy("row").agg(*(F.sum(x).alias(x) for x in names)).toArrow()
    total = np.zeros((n_classes + STATES + 1, STATES))
    total[table["row"].to_numpy()] = np.stack([table[x].to_numpy() for x in names], axis=1)
    # A little of everything stays possible in every state.
    emits = total[:n_classes] + 0.01
    moves, start = total[n_classes:-1] + 0.01, total[-1] + 0.01
    return HiddenMarkovModel(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def _likelihoods(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for rows, texts in _groups(batch.column("classes")):
                out[rows] = Recursion(shared.value, texts).likelihood
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out)], ["row", "likelihood"])

    return score


def text_likelihoods(docs: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Log10 probabilities of texts under models learned from those not held out.

    Takes ``doc_id``, ``text`` and ``held_out``. Returns a row per row: doc_id,
    held_out, n_tokens, n_known, train_tokens, base_score (single words, smoothed
    by one) and score (the hidden Markov model). A text's end counts as a token, so
    null and empty texts have one. A null ``held_out`` counts as false. If nothing
    is left to learn from, all words are unknown.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    counts = count_words(texts.filter(~F.col("held_out")))
    vocabulary, sent = _vocabulary(counts)
    context = docs.sparkSession.sparkContext
    written = texts.mapInArrow(_sequences(context.broadcast(vocabulary)), SEQUENCE_TYPE)
    sequences = stored(written.withColumn("row", F.monotonically_increasing_id()), "word_classes")
    model = first_model(vocabulary.n_classes)
    for _ in range(iterations):
        model = baum_welch(sequences.filter(~F.col("held_out")), model)
    scored = sequences.select("row", "classes").mapInArrow(_likelihoods(context.broadcast(model)), "row long, likelihood double")
    rare = (
        sequences.select("row", F.explode("rare").alias("word"))
        .join(counts.filter(F.col("n") < sent).select("word", "n"), "word")
        .groupBy("row")
        .agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_counted"), F.count("n").alias("rare_known"))
    )
    looked_up = F.coalesce("rare_counted", F.lit(0.0))
    even = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return (
        sequences.drop("classes", "rare")
        .join(scored, "row")
        .join(rare, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            (F.col("counted") + looked_up - F.col("n_tokens") * even).alias("base_score"),
            (F.col("likelihood") + F.col("spread") + looked_up).alias("score"),
        )
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, learning from six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return text_likelihoods(docs.withColumn("held_out", is_held_out("doc_id", 7, 2)))
