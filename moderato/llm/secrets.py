"""Secrets in texts: assigned passwords, access keys, digests and random strings.

Three patterns find secrets by their form. Other random strings are found by how
badly a tokenizer compresses them: common words take several characters to a
token, random characters fewer than two. Long words of mixed characters with a
low ratio are reported unless they are identifiers that are meant to be public,
such as UUIDs, digests of a usual length and addresses. The user and password of a
URL are no address. Strings of letters must also be random without their capitals
and separators, since names like HAVE_SYS_PARAM_H take many tokens as well.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The pattern that the tokenizer's vocabulary was made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

#: Random strings have fewer characters to a token than this.
MOST_CHARACTERS_PER_TOKEN = 2.2
#: Letters alone, as lower-case words, must have fewer than this as well.
MOST_LETTERS_PER_TOKEN = 2.1
#: Lengths, in hex digits, of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
_PUBLIC = re.compile(
    "|".join(
        [
            r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
            *(rf"[0-9a-fA-F]{{{n}}}" for n in DIGEST_LENGTHS),
            r"[0-9_+/=-]+",
        ]
    )
)
_WORDS = re.compile(r"[A-Za-z]+([_/-]+[A-Za-z]+)*")
#: What stands before the host of a URL: a user, or a user and a password with any characters.
_URL_USER = re.compile(r"://((?:(?!://)[^\s/?#@:])*(?::(?:(?!://)[^\s@])*)?)@")

SPAN_TYPE = "array<struct<kind:string,start:long,end:long>>"
KINDS = ("assign", "access", "hex", "random")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )


def _is_random(string: str, ranks: bytes) -> bool:
    encoding = _encoding(ranks)
    if len(string) >= MOST_CHARACTERS_PER_TOKEN * len(encoding.encode_ordinary(string)):
        return False
    if not _WORDS.fullmatch(string):
        return True
    own = re.findall("[a-z]+", string.lower())
    return sum(map(len, own)) < MOST_LETTERS_PER_TOKEN * len(encoding.encode_ordinary(" " + " ".join(own)))


def find_secrets(text: str, ranks: bytes) -> list[tuple[int, int, int]]:
    """Spans (start, end, kind's place in KINDS) by start, then kind, in code points."""
    found = [(m.start(), m.end(), 0) for m in _ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    found.sort()
    starts, reach = [a for a, _, _ in found], list(accumulate((b for _, b, _ in found), max))
    users = [m.span(1) for m in _URL_USER.finditer(text)]
    user_starts = [a for a, _ in users]
    for m in _LONG.finditer(text):
        start, end = m.span()
        if text[max(0, start - 1) : start + 2] == "://":
            start += 2
        if _PUBLIC.fullmatch(text, start, end):
            continue
        if text[end : end + 1] == "@":
            user = bisect_right(user_starts, start) - 1
            if user < 0 or users[user][1] < end:
                continue
        # The known spans that begin before this string ends: does any reach into it?
        before = bisect_left(starts, end)
        if before and reach[before - 1] > start:
            continue
        if _is_random(text[start:end], ranks):
            found.append((start, end, 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def secret_spans(docs: DataFrame, ranks: bytes, spans: str = "secrets") -> DataFrame:
    """``docs`` with a column of the secrets in ``text``: kind, start and end (exclusive), in code points.

    Kinds are ``assign``, ``access``, ``hex`` and ``random``; spans of different
    kinds may overlap, but a random string is only reported where nothing else
    is. ``ranks`` is the content of a tokenizer's rank file. Null and empty texts
    have no spans. All rows and other columns stay; a column with the name of the
    new one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf(SPAN_TYPE)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = (find_secrets(t.as_py() or "", shared.value) for t in texts)
            yield pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in row] for row in rows], span)

    return docs.withColumn(spans, scan(F.col("text").cast("string")))


def without_secrets(docs: DataFrame, ranks: bytes, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping secrets become one.

    Texts without secrets, null ones included, stay as they are, and so do all
    other columns.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("string")
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((_masked(t.as_py(), shared.value, mask) for t in texts), pa.string())

    return docs.withColumn("text", masked(F.col("text").cast("string")))


def _masked(text: str | None, ranks: bytes, mask: str) -> str | None:
    parts, at = [], 0
    for start, end, _ in find_secrets(text or "", ranks):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_counts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document: how many secrets each pattern found, a digest of those, and all spans as text."""
    found = secret_spans(docs.select("doc_id", "text"), ranks)

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(kind) for kind in KINDS[:3]),
        F.sha2(_joined(F.filter("secrets", lambda s: s["kind"] != KINDS[3])), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
    )
