"""Near-duplicate documents by b-bit MinHash.

Every document becomes its set of distinct word shingles. Documents with equal
sets are one class and go on as one. For each class the minima of many hash
functions are taken; bands of them give the keys under which candidates meet,
and of each minimum only the lowest bits are kept, packed into a few integers.
Comparing packed signatures by bit counts, corrected for chance agreement,
drops poor candidates; the rest are confirmed on the full shingle sets.

Candidates of a key are not paired with each other. One of them is the hub, and a
document is compared with one of its keys' hubs, which joins a group of near copies
in one step per member. Where members of a key still belong to different groups,
those that share one of their rarest shingles are compared as well.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moderato.llm.components import connected_components
from moderato.llm.storage import stored
from moderato.llm.words import SPACED, Words, mix, words
from moderato.sources.tables import read_table

SHINGLE_WORDS = 5
#: Hash functions, and the bands that the first of their minima make up, at least.
MINIMA, BANDS, BAND_ROWS = 512, 40, 8
#: Bits kept of each minimum.
KEPT_BITS = 4
#: Candidates estimated this far below a threshold of 0.85 go unconfirmed: over four standard
#: deviations, so of links right at the threshold about one in 100,000 is lost to it.
ESTIMATE_MARGIN = 0.07

_random = np.random.default_rng(20)
_MULTIPLIERS = _random.integers(0, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)
_PLACES = _random.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_ROWS = _random.integers(0, 1 << 63, BAND_ROWS, dtype=np.uint64) | np.uint64(1)


def bands_for(percent: int) -> int:
    """The bands that documents right at ``percent`` need to share one but for one pair in
    100,000. There are minima for that down to 80; below, more pairs are missed."""
    apart = 1 - (percent / 100) ** BAND_ROWS
    needed = math.ceil(math.log(1e-5) / math.log(apart)) if 0 < apart < 1 else BANDS
    return min(max(needed, BANDS), MINIMA // BAND_ROWS)


def margin_for(percent: int) -> float:
    """``ESTIMATE_MARGIN``, widened as estimates scatter more at lower similarities."""

    def scatter(similarity: float) -> float:
        equal = similarity + (1 - similarity) * 2.0**-KEPT_BITS
        return math.sqrt(equal * (1 - equal))

    return ESTIMATE_MARGIN * max(1.0, scatter(percent / 100) / scatter(0.85))


def shingles(group: Words) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as hashes. A text of fewer words
    than a shingle has its whole word sequence as the only one."""
    n = np.diff(group.bounds)
    padded = np.concatenate([group.hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    total = np.zeros(len(group.hashes), np.uint64)
    for k, place in enumerate(_PLACES):
        total += padded[k : k + len(total)] * place
    total = mix(total)
    for start, count in zip(group.bounds, n, strict=False):
        if count >= SHINGLE_WORDS:
            yield np.unique(total[start : start + count - SHINGLE_WORDS + 1])
        else:
            own = group.hashes[start : start + count] * _PLACES[:count]
            yield mix(own.sum(keepdims=True, dtype=np.uint64)) if count else own


def _minima(values: np.ndarray) -> np.ndarray:
    short = (values >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 4096):
        np.minimum(least, (short[i : i + 4096, None] * _MULTIPLIERS).min(axis=0), out=least)
    return least


def _packed(minima: np.ndarray) -> np.ndarray:
    """The lowest bits of each document's minima (rows), side by side in 64-bit integers."""
    per = 64 // KEPT_BITS
    low = (minima & np.uint32((1 << KEPT_BITS) - 1)).astype(np.uint64).reshape(len(minima), -1, per)
    return (low << (np.arange(per, dtype=np.uint64) * np.uint64(KEPT_BITS))).sum(axis=2, dtype=np.uint64)


def _lists(values: np.ndarray) -> pa.Array:
    flat = pa.array(np.ascontiguousarray(values).view(np.int64).ravel())
    return pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, values.shape[1], dtype=np.int32), flat)


SIGNATURE_TYPE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, bits array<long>"


def _signatures(n_bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for group in words(batch.column("text"), SPACED):
                sizes, sums, xors, minima = [], [], [], []
                for own in shingles(group):
                    sizes.append(len(own))
                    sums.append(own.sum(dtype=np.uint64))
                    xors.append(np.bitwise_xor.reduce(own * _PLACES[0]))
                    minima.append(_minima(own))
                least = np.array(minima)
                rows = least[:, : n_bands * BAND_ROWS].reshape(len(least), n_bands, BAND_ROWS).astype(np.uint64)
                bands = mix((rows * _ROWS).sum(axis=2, dtype=np.uint64) + np.arange(n_bands, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(group.first, group.last - group.first),
                        pa.array(sizes, pa.int64()),
                        pa.array(np.array(sums, np.uint64).view(np.int64)),
                        pa.array(np.array(xors, np.uint64).view(np.int64)),
                        _lists(bands),
                        _lists(_packed(least)),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits"],
                )

    return sign


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity estimated from two packed signatures: the share of equal
    minima, less the agreement that kept bits show by chance."""
    ones = F.lit(sum(1 << i for i in range(0, 64, KEPT_BITS)))
    differing = F.lit(0)
    for i in range(MINIMA * KEPT_BITS // 64):
        x = a[i].bitwiseXOR(b[i])
        folded = x
        for shift in range(1, KEPT_BITS):
            folded = folded.bitwiseOR(F.shiftrightunsigned(x, shift))
        differing = differing + F.bit_count(folded.bitwiseAND(ones))
    chance = 2.0**-KEPT_BITS
    return (1 - differing / MINIMA - chance) / (1 - chance)


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 256):
                batch = whole.slice(i, 256)
                left, right = ([s for g in words(batch.column(c), SPACED) for s in shingles(g)] for c in ("text_a", "text_b"))
                linked = []
                for x, y in zip(left, right, strict=True):
                    shared = len(x) + len(y) - len(np.union1d(x, y))
                    linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    return confirm


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Takes rows with ``doc_id`` and ``text``; other columns are ignored. Returns a
    row per row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links, its own included) and kept (whether that is its own).

    Null and empty texts, and texts of white space, have no shingles and stay
    alone. Documents with the same words form a group under the smallest doc_id.
    Rows that repeat a doc_id are one document and get equal answers; a row
    without doc_id links with nothing and is kept, with a null component_id.
    An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(_signatures(bands_for(percent)), SIGNATURE_TYPE), "signatures")
    filled = signed.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = stored(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")), "classes")
    firsts = filled.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    links = _links(texts, firsts, percent)
    components = connected_components(links)
    named = classes.join(components.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "first_id").alias("component_id")
    )
    alone = F.col("n_shingles") == 0
    component = F.when(alone | F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        signed.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(named, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _links(texts: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) that connect all documents which confirmed pairs connect."""
    keys = firsts.select(F.explode("bands").alias("key"), F.col("doc_id").alias("id"))
    shared = keys.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count("*").alias("holders"))
    members = stored(keys.join(shared.filter("least < most").select("key", "holders"), "key"), "candidates")
    taking_part = members.select(F.col("id").alias("doc_id")).distinct()
    known = stored(
        texts.join(taking_part, "doc_id").join(firsts.select("doc_id", "bits", "n_shingles"), "doc_id").select(
            F.col("doc_id").alias("id"), "text", "n_shingles", "bits"
        ),
        "candidate_texts",
    )
    signatures = known.select("id", "n_shingles", "bits")

    def likely(pairs: DataFrame) -> DataFrame:
        both = pairs.join(signatures.toDF("a", "n", "bits_a"), "a").join(signatures.toDF("b", "m", "bits_b"), "b")
        # Sets of too different sizes can't be similar, whatever they share.
        similar_sizes = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
        estimate = estimated_similarity(F.col("bits_a"), F.col("bits_b"))
        return both.filter(similar_sizes & (estimate >= percent / 100 - margin_for(percent))).select("a", "b")

    def confirmed(pairs: DataFrame) -> DataFrame:
        sides = pairs.join(known.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
            known.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
        )
        return sides.mapInArrow(_confirm(percent), "a long, b long, linked boolean").filter("linked").select("a", "b")

    # The hub is the member that meets the most documents, as the least edited copy does.
    central = members.groupBy("id").agg(F.struct(F.sum("holders").alias("met"), "id").alias("hub"))
    hubs = members.join(central, "id").groupBy("key").agg(F.max("hub").alias("hub"))
    nearest = members.join(hubs, "key").filter("id != hub.id").groupBy("id").agg(F.max("hub").alias("hub"))
    pairs = nearest.select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct()
    links = stored(confirmed(likely(pairs)), "confirmed")
    apart = _apart(members, connected_components(links))
    if apart.isEmpty():
        return links
    rest = likely(_sharing_rare_shingles(known.join(apart, "id"), percent))
    return links.union(stored(confirmed(rest), "confirmed"))


def _apart(members: DataFrame, components: DataFrame) -> DataFrame:
    """Documents (id, component) with a key under which more than one component still meets."""
    now = members.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("component")
    )
    split = now.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
    return stored(now.join(split.select("key"), "key").select("id", "component").distinct(), "apart")


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, components = (batch.column(c).to_numpy() for c in ("id", "component"))
        for group in words(batch.column("text"), SPACED):
            own = list(shingles(group))
            sizes = np.array([len(s) for s in own])
            sums = np.array([s.sum(dtype=np.uint64) for s in own], np.uint64).view(np.int64)
            here = slice(group.first, group.last)
            columns = [np.repeat(x, sizes) for x in (ids[here], components[here], sizes, sums)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (*columns, np.concatenate(own).view(np.int64))], ["id", "component", "n", "set", "shingle"]
            )


def _sharing_rare_shingles(docs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) from different components that share one of their rarest shingles.

    Two sets as similar as ``percent`` differ in at most 100 - ``percent`` of a hundred
    shingles of either. So in any common order each has a shared one among its first
    that many and one more. With the rarest first, documents that share only a passage
    of many others don't meet.
    """
    once = docs.select("id", "component", "text").dropDuplicates(["id", "text"])
    rows = stored(once.mapInArrow(_shingle_rows, "id long, component long, n long, set long, shingle long"), "shingles")
    holders = rows.groupBy("shingle").agg(F.count("*").alias("holders"))
    rarest_first = Window.partitionBy("id", "set").orderBy("holders", "shingle")
    first = (
        rows.join(holders, "shingle")
        .withColumn("place", F.row_number().over(rarest_first))
        .filter((F.col("holders") > 1) & (F.col("place") <= F.floor((100 - percent) * F.col("n") / 100) + 1))
        .select("shingle", "id", "component", "n", "place")
    )
    first = stored(first, "rare_shingles")
    # In a pair from two components one lies outside the shingle's first component, so a
    # group that is joined already isn't paired with itself.
    least = first.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
    outside = first.join(least, "shingle").filter("component > least").drop("least", "most")
    other = first.toDF("shingle", "other", "other_component", "m", "other_place")
    # If this is the first shingle they share, only those that follow it can be shared too.
    most_shared = 1 + F.least(F.col("n") - F.col("place"), F.col("m") - F.col("other_place"))
    enough = (100 + percent) * most_shared >= percent * (F.col("n") + F.col("m"))
    return (
        outside.join(other, "shingle")
        .filter((F.col("component") > F.col("other_component")) & enough)
        .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))
        .distinct()
    )


def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near-duplicates, columns as they were."""
    dropped = near_duplicates(docs, percent).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table at a similarity of 0.85."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
