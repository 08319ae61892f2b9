"""Finding and removing documents that repeat benchmark texts.

The documents are cut into shards, and each shard gets a suffix array: the
sorted order of all places where a run of benchmark words starts. Every suffix
of every benchmark item is then looked up by binary search. The range that
starts with the same window of words gives all places to mark; the nearest
neighbour of the whole suffix is its longest verbatim match.

Only stretches made up of words that occur in the benchmark enter the suffix
array, since no match can reach past another word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.llm.storage import free_name
from moderato.llm.words import ALPHANUMERIC, words
from moderato.sources.tables import read_table

WINDOW = 13
#: Benchmark items are searched in blocks of about this many words.
BLOCK_WORDS = 250_000

MATCH_TYPE = "struct<n_words:long,hits:array<struct<start:long,end:long>>,items:array<string>>"


@dataclass
class Items:
    """A block of benchmark items as numbered words, with their distinct windows."""

    names: list[str | None]
    #: Word hashes in order; a word's number is its place here plus one.
    vocabulary: np.ndarray
    #: The words of all items, and where each item's begin.
    text: np.ndarray
    limits: np.ndarray

    @cached_property
    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start and length of one occurrence of each distinct window, then for all
        occurrences, ordered by window, their items and each window's limits."""
        n = np.diff(self.limits)
        at = np.concatenate([np.arange(a, a + max(1, k - WINDOW + 1)) for a, k in zip(self.limits, n, strict=False) if k] or [[]]).astype(np.int64)
        item = np.repeat(np.arange(len(n)), np.where(n > 0, np.maximum(1, n - WINDOW + 1), 0))
        size = np.minimum(n[item], WINDOW)
        padded = np.concatenate([self.text, np.zeros(WINDOW, self.text.dtype)])
        rows = padded[at[:, None] + np.arange(WINDOW)] * (np.arange(WINDOW) < size[:, None])
        _, first, same = np.unique(rows, axis=0, return_index=True, return_inverse=True)
        order = np.argsort(same.ravel(), kind="stable")
        return at[first], size[first], item[order], np.searchsorted(same.ravel()[order], np.arange(len(first) + 1))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of words; 0 for words that no item has."""
        out = np.zeros(len(hashes), np.int32)
        maybe = np.flatnonzero(self._seen[hashes & np.uint64(len(self._seen) - 1)])
        place = np.searchsorted(self.vocabulary, hashes[maybe])
        place[place == len(self.vocabulary)] = 0
        out[maybe] = np.where(self.vocabulary[place] == hashes[maybe], place + 1, 0) if len(self.vocabulary) else 0
        return out

    @cached_property
    def _seen(self) -> np.ndarray:
        seen = np.zeros(1 << 20, bool)
        seen[self.vocabulary & np.uint64(len(seen) - 1)] = True
        return seen


class Shard:
    """The suffix array of a column of texts, over the words of some benchmark items.

    Runs of fewer than ``least`` benchmark words are left out.
    """

    def __init__(self, texts: pa.Array, items: Items, least: int = 1):
        self.items = items
        numbers, places, bounds, before = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], 0
        for group in words(texts, ALPHANUMERIC):
            own = items.numbers(group.hashes)
            # Runs of known words end at other words and at the ends of texts.
            known = np.flatnonzero(own)
            text = np.searchsorted(group.bounds, known, "right")
            cut = np.flatnonzero((np.diff(known) != 1) | (np.diff(text) != 0)) + 1
            limits = np.concatenate([[0], cut, [len(known)]]) if len(known) else np.zeros(1, np.int64)
            long = np.diff(limits) >= least
            kept = known[np.repeat(long, np.diff(limits))]
            # A 0 after each run keeps matches from crossing into the next one.
            ends = np.cumsum(np.diff(limits)[long])
            numbers.append(np.insert(own[kept], ends, 0))
            places.append(np.insert(kept + before, ends, 0))
            bounds.append(group.bounds[1:] + before)
            before += len(group.hashes)
        self.text = np.concatenate([*numbers, [0]]).astype(np.int64)
        self.places = np.concatenate(places)
        self.bounds = np.concatenate(bounds)
        self.order = self._suffixes(int(np.diff(items.limits).max(initial=1)))

    def _suffixes(self, longest: int) -> np.ndarray:
        """Starts of suffixes in the order of their first ``longest`` words or more, by doubling."""
        rank, reach = self.text, 1
        while reach < longest and len(rank) > 1:
            after = np.zeros_like(rank)
            after[:-reach] = rank[reach:]
            distinct, rank = np.unique(rank * (rank.max() + 1) + after, return_inverse=True)
            rank = rank.astype(np.int64)
            reach *= 2
            if len(distinct) == len(rank) or reach >= len(rank):
                break
        order = np.argsort(rank, kind="stable")
        return order[self.text[order] > 0]

    def _shared(self, item: np.ndarray, suffix: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words stretches of items and of the shard have in common from their starts, up to ``most``."""
        shared = np.zeros(len(item), np.int64)
        going = np.flatnonzero(most > 0)
        while len(going):
            k = shared[going]
            going = going[self.items.text[item[going] + k] == self.text[suffix[going] + k]]
            shared[going] += 1
            going = going[shared[going] < most[going]]
        return shared

    def search(self, item: np.ndarray, size: np.ndarray, after: bool) -> np.ndarray:
        """Binary search for the first ``size`` words from ``item``: the place in the
        suffix array before, or ``after``, all suffixes that start with them."""
        low, high = np.zeros(len(item), np.int64), np.full(len(item), len(self.order), np.int64)
        while len(going := np.flatnonzero(low < high)):
            middle = (low[going] + high[going]) // 2
            suffix = self.order[middle]
            shared = self._shared(item[going], suffix, size[going])
            whole = shared == size[going]
            at = np.where(whole, 0, shared)
            right = np.where(whole, after, self.text[suffix + at] < self.items.text[item[going] + at])
            low[going[right]] = middle[right] + 1
            high[going[~right]] = middle[~right]
        return low

    def window_places(self) -> tuple[np.ndarray, np.ndarray]:
        """Every place where a window occurs, as (word of the column, number of the window)."""
        start, size, _, _ = self.items.windows
        low, high = self.search(start, size, False), self.search(start, size, True)
        n = high - low
        window = np.repeat(np.arange(len(start)), n)
        return self.places[self.order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]], window

    def longest(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every suffix of every item that has a match: its start, the length of
        the longest match and the word of the column where that begins."""
        start = np.arange(len(self.items.text))
        size = np.repeat(self.items.limits[1:], np.diff(self.items.limits)) - start
        if not len(self.order):
            return start[:0], start[:0], start[:0]
        at = self.search(start, size, False)
        sides = [self.order[np.clip(at - d, 0, len(self.order) - 1)] for d in (0, 1)]
        shared = np.array([self._shared(start, side, size) for side in sides])
        best = shared.argmax(axis=0)
        length = shared.max(axis=0)
        found = np.flatnonzero(length)
        return found, length[found], self.places[np.array(sides)[best, start]][found]


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The items of ``benchmark(item_id, text)`` in blocks of bounded size. Repeated rows count once."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text is not null").distinct()
    names, texts, size = [], [], 0
    for row in rows.orderBy("item_id", "text").toLocalIterator():
        names.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"]) // 5
        if size >= BLOCK_WORDS:
            yield _block(names, texts)
            names, texts, size = [], [], 0
    if names:
        yield _block(names, texts)


def _block(names: list[str | None], texts: list[str]) -> Items:
    hashes, limits = [], [0]
    for group in words(pa.array(texts, pa.string()), ALPHANUMERIC):
        hashes.append(group.hashes)
        limits += list(group.bounds[1:] + limits[-1])
    vocabulary, numbers = np.unique(np.concatenate(hashes), return_inverse=True)
    return Items(names, vocabulary, (numbers + 1).astype(np.int64), np.array(limits, np.int64))


def _matches(texts: pa.Array, earlier: pa.Array, items: Items) -> pa.Array:
    # Shorter runs than the shortest window can't hold one.
    shard = Shard(texts, items, int(items.windows[1].min(initial=WINDOW)))
    total = np.diff(shard.bounds)
    place, window = shard.window_places()
    change = np.zeros(int(shard.bounds[-1]) + 1, np.int64)
    np.add.at(change, place, 1)
    np.add.at(change, place + items.windows[1][window], -1)
    hit = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    # Spans end where texts end, even if the next text opens with a hit.
    edge = np.zeros(len(hit), bool)
    edge[shard.bounds] = True
    starts = np.flatnonzero(hit[1:-1] & (~hit[:-2] | edge[:-2]))
    ends = np.flatnonzero(hit[1:-1] & (~hit[2:] | edge[1:-1])) + 1
    text = np.searchsorted(shard.bounds, starts, "right") - 1
    spans: dict[int, list] = {}
    for t, a, b in zip(text.tolist(), (starts - shard.bounds[text]).tolist(), (ends - shard.bounds[text]).tolist(), strict=True):
        spans.setdefault(t, []).append((a, b))
    _, _, item, limits = items.windows
    found: dict[int, set] = {}
    pairs = np.unique(np.stack([np.searchsorted(shard.bounds, place, "right") - 1, window]), axis=1)
    for t, w in pairs.T.tolist():
        found.setdefault(t, set()).update(item[limits[w] : limits[w + 1]].tolist())
    rows = []
    for t, (n, past) in enumerate(zip(total.tolist(), earlier.to_pylist(), strict=True)):
        hits, names = spans.get(t, []), {items.names[i] for i in found.get(t, ())} - {None}
        if past:
            hits = _merged(hits + [(s["start"], s["end"]) for s in past["hits"]])
            names |= set(past["items"])
        rows.append({"n_words": n, "hits": [{"start": a, "end": b} for a, b in hits], "items": sorted(names)})
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(span)), ("items", pa.list_(pa.string()))]))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, matches: str = "matches") -> DataFrame:
    """``docs`` with a column of what each ``text`` shares with benchmark items.

    The column holds the number of words, the stretches of words inside any
    occurrence of a window of 13 item words (a shorter item is one window), and the
    ids of the items with such windows, sorted. Words are runs of letters, digits
    and characters outside ASCII; A-Z count as lower case. Null and empty texts
    have no words. Items without text match nothing; items without id mark words
    but aren't listed. All rows and other columns stay; a column with the name of
    the new one is replaced.
    """
    found = docs.withColumn(matches, F.lit(None).cast(MATCH_TYPE))
    nothing = Items([], np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(1, np.int64))
    blocks = 0
    for blocks, items in enumerate(benchmark_blocks(benchmark), 1):
        found = found.withColumn(matches, _matcher(docs, items)(F.col("text").cast("string"), F.col(matches)))
    return found if blocks else found.withColumn(matches, _matcher(docs, nothing)(F.col("text").cast("string"), F.col(matches)))


def _matcher(docs: DataFrame, items: Items):
    shared = docs.sparkSession.sparkContext.broadcast(items)

    @F.arrow_udf(MATCH_TYPE)
    def match(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        return _matches(texts, earlier, shared.value)

    return match


def longest_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every word of every benchmark item, the longest verbatim match from there on.

    Rows: item_id, item_word, n_words, doc_id, doc_word (places count words from
    0). Of equally long matches the one with the smallest doc_id, then the
    earliest, is given. Item words that no document has are left out.
    """
    out = None
    kind = "item_id string, item_word long, n_words long, doc_id long, doc_word long"
    for items in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = shared.value
            for batch in batches:
                shard = Shard(batch.column("text"), own)
                start, length, place = shard.longest()
                item = np.searchsorted(own.limits, start, "right") - 1
                text = np.searchsorted(shard.bounds, place, "right") - 1
                columns = [
                    pa.array([own.names[i] for i in item], pa.string()),
                    pa.array(start - own.limits[item]),
                    pa.array(length),
                    batch.column("doc_id").take(pa.array(text)),
                    pa.array(place - shard.bounds[text]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "item_word", "n_words", "doc_id", "doc_word"])

        found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, kind)
        out = found if out is None else out.union(found)
    if out is None:
        return docs.sparkSession.createDataFrame([], kind)
    best = F.min(F.struct((-F.col("n_words")).alias("n"), "doc_id", "doc_word")).alias("best")
    return out.groupBy("item_id", "item_word").agg(best).select("item_id", "item_word", (-F.col("best.n")).alias("n_words"), "best.doc_id", "best.doc_word")


def is_contaminated(matches: str = "matches") -> F.Column:
    """Whether a twentieth or more of a text's words lie in benchmark windows."""
    n_hit = _n_hit(matches)
    return (n_hit > 0) & (20 * n_hit >= F.col(f"{matches}.n_words"))


def _n_hit(matches: str) -> F.Column:
    return F.aggregate(f"{matches}.hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text isn't contaminated by the benchmark, columns as they were."""
    matches = free_name(docs, "matches")
    return benchmark_matches(docs, benchmark, matches).filter(~is_contaminated(matches)).select(*docs.columns)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return benchmark_matches(docs, read_table(spark, tables_dir, "benchmark")).select(
        "doc_id",
        F.col("matches.n_words").alias("n_words"),
        _n_hit("matches").alias("n_hit"),
        F.size("matches.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("matches.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
