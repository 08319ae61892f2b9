"""Fingerprints of documents as Merkle trees over paragraphs and sections.

Blank lines divide a text into sections, line breaks into paragraphs; running text
is also divided where sentences end, so that long paragraphs show where they
changed. Every section has a digest of its paragraphs' digests, and the root is a
digest of the sections'. Equal roots mean equal texts. Otherwise the sections that
differ, and in them the paragraphs, tell where the texts do.

A fingerprint is a string: the root, the short codes of the sections, and those of
the paragraphs, section by section.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moderato.llm.storage import free_name

#: Texts are cut behind these, so that the parts still make up the whole text.
SECTION_END, PARAGRAPH_END = r"(?<=\n\n)", r"(?<=\n|[.!?] )"
#: Hex digits that a fingerprint keeps of each section's and paragraph's digest.
CODE_DIGITS = 8


def with_fingerprint(docs: DataFrame, text: str, fingerprint: str) -> DataFrame:
    """``docs`` with the fingerprint of the column ``text``. A null is an empty text.

    All rows and other columns stay; a column with the name of the new one is replaced.
    """
    tree = free_name(docs, f"{fingerprint}_tree")

    def code(digest: Column) -> Column:
        return F.substring(digest, 1, CODE_DIGITS)

    paragraphs = F.transform(
        F.split(F.coalesce(F.col(text), F.lit("")), SECTION_END), lambda s: F.transform(F.split(s, PARAGRAPH_END), lambda p: F.md5(p))
    )
    sections = F.transform(
        F.col(tree), lambda s: F.struct(F.md5(F.array_join(s, "")).alias("digest"), F.array_join(F.transform(s, code), ".").alias("codes"))
    )
    written = F.concat_ws(
        ";",
        F.sha2(F.array_join(F.col(f"{tree}.digest"), ""), 256),
        F.array_join(F.transform(F.col(f"{tree}.digest"), code), ","),
        F.array_join(F.col(f"{tree}.codes"), ","),
    )
    return docs.withColumn(tree, paragraphs).withColumn(tree, sections).withColumn(fingerprint, written).drop(tree)


def _part(fingerprint: Column, i: int) -> Column:
    return F.split_part(fingerprint, F.lit(";"), F.lit(i))


def _paragraphs(fingerprint: Column) -> Column:
    return F.array_distinct(F.split(_part(fingerprint, 3), "[.,]"))


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1, the share of paragraphs that two fingerprints have in common."""
    left, right = _paragraphs(a), _paragraphs(b)
    shared = 2 * F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right))
    return F.when(_part(a, 1) == _part(b, 1), 1.0).otherwise(shared)


def _equal_run(a: Column, b: Column) -> Column:
    """How many elements two arrays have in common from their starts."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(a).cast("long"))


def _change(a: Column, b: Column, from_end: bool) -> Column:
    def parts(fingerprint: Column, i: int, by: str) -> Column:
        return F.split(_part(fingerprint, i), by)

    def ordered(array: Column) -> Column:
        return F.reverse(array) if from_end else array

    section = _equal_run(ordered(parts(a, 2, ",")), ordered(parts(b, 2, ",")))
    # Only the first section that differs is looked into.
    inside = [F.split(F.coalesce(F.get(ordered(parts(x, 3, ",")), section.cast("int")), F.lit("")), r"\.") for x in (a, b)]
    return F.struct(section.alias("section"), _equal_run(*map(ordered, inside)).alias("paragraph"))


def changed_part(a: Column, b: Column) -> Column:
    """Where two texts differ: ``first`` counts the sections, then the paragraphs of the
    next one, that are equal from the start; ``last`` does so from the end. Null for equal texts."""
    return F.when(_part(a, 1) != _part(b, 1), F.struct(_change(a, b, False).alias("first"), _change(a, b, True).alias("last")))


def compared_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint documents and their edited texts, and compare each with its edit and its neighbour.

    Takes ``doc_id``, ``text``, ``edited`` and ``next_text``. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next and
    changed, the place of the edit. Nulls are empty texts.
    """
    out = versions
    for text, name in (("text", "fingerprint"), ("edited", "edited_fingerprint"), ("next_text", "next_fingerprint")):
        out = with_fingerprint(out, text, name)
    return out.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        changed_part(F.col("fingerprint"), F.col("edited_fingerprint")).alias("changed"),
    )
