"""Fill-in-the-middle: rearrange texts so that a model learns to write their middle.

A text is cut at two random places between its tokens. Its middle then follows the
text around it, behind markers, in one of two orders:

- ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
- ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle

Some texts stay ``plain``. Counted repetition does the cutting: with n tokens in the
text and cuts after a and b of them, one pattern made for the row takes a tokens, then
b - a tokens, then the rest, and its replacement writes the parts in their new order.
The counted groups are possessive, so the match neither backtracks nor nests and takes
texts of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.llm.storage import free_name
from moderato.sources.tables import read_table

#: A token: a run of letters, or any other single character, line breaks included.
UNIT = "[A-Za-z]+|[^A-Za-z]"
PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK = "<P>", "<S>", "<M>"
_ANY_MARK = "<[PSM]>"


def _draw(key: Column, number: int) -> Column:
    """The row's random number ``number`` (1 to 8), from 0 to 2^32 - 1."""
    return F.conv(F.substring(F.sha2(key, 256), 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Rearrange every whole text of ``docs(doc_id, text)`` for fill-in-the-middle training.

    Returns the rows and columns of ``docs`` and, under free names starting with these,
    n_units (tokens in the text), form (``plain``, ``psm`` or ``spm``) and output (the
    text to train on). The cuts and the form follow from ``seed`` and ``doc_id`` alone, so
    rows that repeat a ``doc_id`` are cut at the same draws. ``plain_percent`` of the texts
    stay as they are, and so do empty texts and texts that hold a marker. ``spm_percent``
    of the others take the form ``spm``. A null text counts as empty, a null ``doc_id`` as
    an empty one. An empty table gives an empty result.
    """
    units, form, output = (free_name(docs, name) for name in ("n_units", "form", "output"))
    text = F.coalesce("text", F.lit(""))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    counted = docs.withColumn(units, F.regexp_count(text, F.lit(UNIT)).cast("long"))
    places = F.col(units) + 1
    one, other = _draw(key, 1) % places, _draw(key, 2) % places
    stays = (text == "") | text.rlike(_ANY_MARK) | (_draw(key, 3) % 100 >= 100 - plain_percent)
    formed = counted.withColumn(
        form, F.when(stays, "plain").when(_draw(key, 4) % 100 < spm_percent, "spm").otherwise("psm")
    )
    pattern = F.format_string(
        f"(?s)\\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*)\\z", F.least(one, other), F.abs(one - other)
    )
    order = F.when(F.col(form) == "spm", f"{SUFFIX_MARK}$3{PREFIX_MARK}$1{MIDDLE_MARK}$2").otherwise(
        f"{PREFIX_MARK}$1{SUFFIX_MARK}$3{MIDDLE_MARK}$2"
    )
    return formed.withColumn(output, F.when(F.col(form) == "plain", text).otherwise(F.regexp_replace(text, pattern, order)))


def parts(output: Column, form: Column) -> Column:
    """Prefix, middle and suffix of a rearranged text, as a struct; null for plain texts.

    Texts that hold a marker stay plain, and no marker begins as another ends, so each
    marker is found exactly where it was put.
    """
    cut = F.split(output, _ANY_MARK)
    prefix = F.when(form == "spm", cut[2]).otherwise(cut[1])
    suffix = F.when(form == "spm", cut[1]).otherwise(cut[2])
    return F.when(form != "plain", F.struct(prefix.alias("prefix"), cut[3].alias("middle"), suffix.alias("suffix")))


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    cut = parts(output, form)
    return F.when(form == "plain", output).otherwise(F.concat(cut["prefix"], cut["middle"], cut["suffix"]))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training, with digests of the
    output and of the text read back from it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    made = fill_in_middle(docs).withColumn("parts", parts(F.col("output"), F.col("form")))
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        F.length("parts.prefix").cast("long").alias("prefix_chars"),
        F.length("parts.middle").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
