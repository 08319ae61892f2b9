"""Encoding texts to the ids of a SentencePiece model, and back.

In the models meant here no piece reaches across the start of a word, so each
word, with the blanks before it, is segmented by itself. A table of distinct
words keeps their ids; a text's ids are looked up word by word and joined in
order. That segments a frequent word once instead of at every occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = "▁"
#: The table of distinct words starts anew beyond these sizes, which bounds its memory.
TABLE_WORDS, TABLE_CHARACTERS = 400_000, 20_000_000
#: Texts handled at once, in characters.
GROUP_CHARACTERS = 500_000

_WORDS = re.compile(" ( *[^ ]*)")


@lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def segments_by_word(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether the model leaves texts as they are, marks their start and has no piece
    with a marker after another character, so that words can be segmented apart."""
    pieces = (processor.id_to_piece(i) for i in range(processor.vocab_size()))
    same = "ā Ａ  é"
    return processor.normalize(same) == MARKER + same.replace(" ", MARKER) and all(MARKER not in p.lstrip(MARKER) for p in pieces)


class WordTable:
    """Ids of distinct words, each word with the blanks that precede it but one."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        self.processor = processor
        self._clear()

    def _clear(self) -> None:
        self.places: dict[str, int] = {}
        self.characters = 0
        self.ids = np.zeros(0, np.int32)
        self.limits = np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end."""
        own = []
        for text in texts:
            text = text.replace(MARKER, " ")
            if "  " in text or text[:1] == " " or text[-1:] == " ":
                own.append(_WORDS.findall(" " + text))
            else:
                own.append(text.split(" ") if text else [])
        new = [w for w in set().union(*own) if w not in self.places]
        if len(self.places) + len(new) > TABLE_WORDS or self.characters > TABLE_CHARACTERS:
            self._clear()
            new = list(set().union(*own))
        if new:
            # A blank that ends a text has a piece of its own; alone, it would count as no text.
            blank = [self.processor.piece_to_id(MARKER)]
            found = [x if w else blank for w, x in zip(new, self.processor.encode(new, num_threads=1), strict=True)]
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new)), strict=True))
            self.characters += sum(map(len, new))
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.int32)])
            self.limits = np.concatenate([self.limits, self.limits[-1] + np.cumsum([len(x) for x in found])])
        place = self.places
        at = np.fromiter((place[w] for x in own for w in x), np.int64)
        starts, sizes = self.limits[at], self.limits[at + 1] - self.limits[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.cumsum([len(x) for x in own])] if own else ends[:0]


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size > GROUP_CHARACTERS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _id_lists(model: bytes, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The ids of all texts in order, a group of texts at a time."""
    processor = _processor(model)
    by_word, table, end = segments_by_word(processor), WordTable(processor), processor.eos_id()
    for group in (group for texts in batches for group in _groups(texts)):
        if by_word:
            found, ends = table.encode(group)
        else:
            lists = processor.encode(group, num_threads=1)
            found, ends = np.array([i for x in lists for i in x], np.int32), np.cumsum([len(x) for x in lists])
        closed = np.insert(found, ends, end)
        limits = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]).astype(np.int32)
        yield pa.ListArray.from_arrays(pa.array(limits), pa.array(closed.astype(np.int32)))


def _texts(model: bytes, lists: pa.Array) -> pa.Array:
    """The text that each list of ids stands for."""
    processor = _processor(model)
    rows = (x.values.to_numpy().tolist() if x.is_valid else [] for x in lists)
    return pa.array((processor.decode(x) for x in rows), pa.string())


def piece_ids(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with a column of the text's ids and, last, the model's end id.

    The ids are those that the SentencePiece library gives for the whole text. A
    null or empty text has the end id only. All rows and other columns stay; a
    column with the name of the new one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _id_lists(shared.value, batches)

    return docs.withColumn(ids, encode(F.col(text).cast("string")))


def decoded_text(docs: DataFrame, model: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the text that the model's ids stand for; null ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield _texts(shared.value, lists)

    return docs.withColumn(decoded, decode(F.col(ids)))


def piece_ids_and_text(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """The columns of :func:`piece_ids` and :func:`decoded_text` at once.

    One Python process a task does both, which takes half the memory of one for each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in _id_lists(shared.value, batches):
            yield pa.StructArray.from_arrays([lists, _texts(shared.value, lists)], ["ids", "decoded"])

    both = docs.withColumn("_both", encode_and_decode(F.col(text).cast("string")))
    return both.withColumns({ids: F.col("_both.ids"), decoded: F.col("_both.decoded")}).drop("_both")


def encoded_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: doc_id, number of ids, and digests of the ids and of the text decoded from them."""
    both = piece_ids_and_text(docs.select("doc_id", "text"), model)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
