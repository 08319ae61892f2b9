"""License texts and notices inside documents.

Each license template is a sequence of words. Of the hashes of its runs of three
words a few are kept by winnowing, the least of every window, and put in an
index. Where a document's runs hit the index, the template is aligned with the
words around: within a band of shifts, so that changed, missing and added words
cost little time and don't break the match. The alignment tells how much of the
template is there, and where.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.llm.license_texts import LICENSE_TEXTS
from moderato.llm.words import ALPHANUMERIC, Words, mix, words
from moderato.sources.tables import read_table

RUN_WORDS, WINDOW = 3, 4
#: Least share of a template's words that makes a match.
LEAST_COVERAGE = 0.8
#: Shorter notices must be there whole, as a single other word can name another license.
LEAST_PARTIAL_WORDS = 15
#: Words by which the alignment may drift, as a share of the template, and at least.
BAND_SHARE, LEAST_BAND = 0.1, 2

MATCH_TYPE = "array<struct<license:string,coverage:double,start:long,end:long>>"
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _runs(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of words, by where they start."""
    n = max(0, len(hashes) - RUN_WORDS + 1)
    return mix(sum((hashes[k : k + n] * place for k, place in enumerate(_PLACES)), np.zeros(n, np.uint64)))


def winnowed(runs: np.ndarray) -> np.ndarray:
    """Places of the least run of every window; of fewer runs, of the least."""
    if len(runs) <= WINDOW:
        return np.array([runs.argmin()]) if len(runs) else np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(runs, WINDOW)
    return np.unique(np.arange(len(windows)) + windows.argmin(axis=1))


class LicenseIndex:
    """The winnowed runs of license templates, each with its templates and places."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        texts = pa.array([text for _, text in templates], pa.string())
        self.words = [g.hashes[a:b] for g in words(texts, ALPHANUMERIC) for a, b in zip(g.bounds[:-1], g.bounds[1:], strict=True)]
        entries = [(run, t, p) for t, own in enumerate(self.words) for runs in [_runs(own)] for p in winnowed(runs) for run in [runs[p]]]
        entries.sort()
        self.runs = np.array([e[0] for e in entries], np.uint64)
        self.where = [(t, int(p)) for _, t, p in entries]
        self.seen = np.zeros(1 << 16, bool)
        self.seen[self.runs & np.uint64(0xFFFF)] = True

    def candidates(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of runs that are in the index, with the limits of their entries."""
        at = np.flatnonzero(self.seen[runs & np.uint64(0xFFFF)])
        low, high = np.searchsorted(self.runs, runs[at], "left"), np.searchsorted(self.runs, runs[at], "right")
        hit = high > low
        return at[hit], low[hit], high[hit]


def align(template: list[int], text: list[int], start: int, band: int) -> tuple[int, int, int]:
    """The best local alignment of a template that begins near word ``start`` of a text.

    Returns the number of equal words and the limits of the stretch they span.
    Equal words count 2, changed, missing and added ones -1.
    """
    best, above = (0, 0, 0, 0), {}
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, start + i - band), min(len(text), start + i + band + 1)):
            score, equal, first = above.get(j - 1, (0, 0, j))
            same = word == text[j]
            cell = (score + 2, equal + 1, first) if same else (score - 1, equal, first)
            for other in (above.get(j), row.get(j - 1)):
                if other and other[0] - 1 > cell[0]:
                    cell = (other[0] - 1, *other[1:])
            if cell[0] > 0:
                row[j] = cell
                if cell[0] > best[0]:
                    best = (*cell, j + 1)
        above = row
    return best[1], best[2], best[3]


def _found(group: Words, index: LicenseIndex) -> dict[int, list[tuple[int, int, float, str]]]:
    """By text: first and last word of each license found, its coverage and name."""
    places, low, high = index.candidates(_runs(group.hashes))
    text = np.searchsorted(group.bounds, places, "right") - 1
    starts: dict[tuple[int, int], list[int]] = {}
    for t, p, a, b in zip(text.tolist(), (places - group.bounds[text]).tolist(), low.tolist(), high.tolist(), strict=True):
        for template, place in index.where[a:b]:
            starts.setdefault((t, template), []).append(p - place)
    found: dict[int, list[tuple[int, int, float, str, int]]] = {}
    for (t, template), own in starts.items():
        wanted = index.words[template].tolist()
        band = max(LEAST_BAND, round(BAND_SHARE * len(wanted)))
        last = None
        for start in sorted(set(own)):
            if last is not None and start - last <= band // 2:
                continue
            last = start
            # Only the words that the band can reach are looked at.
            base = max(0, start - band)
            a, b = group.bounds[t] + base, min(group.bounds[t + 1], group.bounds[t] + start + len(wanted) + band)
            equal, first, end = align(wanted, group.hashes[a:b].tolist(), start - base, band)
            if equal >= (LEAST_COVERAGE if len(wanted) >= LEAST_PARTIAL_WORDS else 1) * len(wanted):
                found.setdefault(t, []).append((base + first, base + end, equal / len(wanted), index.names[template], equal))
    return {t: _without_overlaps(own) for t, own in found.items()}


def _without_overlaps(found: list[tuple[int, int, float, str, int]]) -> list[tuple[int, int, float, str]]:
    """Of overlapping licenses the one with most words present, then the most complete, then the first by name."""
    chosen: list[tuple[int, int, float, str]] = []
    taken: set[int] = set()
    for one in sorted(found, key=lambda f: (-f[4], -f[2], f[3], f[0])):
        if taken.isdisjoint(range(one[0], one[1])):
            taken.update(range(one[0], one[1]))
            chosen.append(one[:4])
    return sorted(chosen)


def license_matches(docs: DataFrame, templates: list[tuple[str, str]] | None = None, matches: str = "licenses") -> DataFrame:
    """``docs`` with a column of the licenses in ``text``: name, coverage, start and end (exclusive) in code points.

    ``templates`` are pairs of a name and a text of three words or more; the
    default ones are common licenses and notices. Words are runs of letters, digits
    and characters outside ASCII; A-Z count as lower case. Null and empty texts have
    no licenses. All rows and other columns stay; a column with the name of the new
    one is replaced.
    """
    index = LicenseIndex(LICENSE_TEXTS if templates is None else templates)
    shared = docs.sparkSession.sparkContext.broadcast(index)
    fields = [("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]

    @F.arrow_udf(MATCH_TYPE)
    def match(texts: pa.Array) -> pa.Array:
        rows: list[list[dict]] = [[] for _ in range(len(texts))]
        for group in words(texts, ALPHANUMERIC):
            for t, found in _found(group, shared.value).items():
                at = group.text_starts[t]
                # Bytes that continue a character don't count as code points.
                points = np.concatenate([[0], np.cumsum((group.data[at : group.text_starts[t + 1]] & 0xC0) != 0x80)])
                for first, end, coverage, name in found:
                    a, b = group.starts[group.bounds[t] + first] - at, group.ends[group.bounds[t] + end - 1] - at
                    rows[group.first + t].append({"license": name, "coverage": coverage, "start": points[a], "end": points[b]})
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return docs.withColumn(matches, match(F.col("text").cast("string")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses named or quoted in every document: how many, and each with its place and coverage."""
    found = license_matches(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")
