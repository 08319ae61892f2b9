"""Character n-gram tables.

N-grams never cross words, so every count here is taken per distinct word and
then spread over the word's n-grams: the text is split into words once, words
are counted with map-side partial aggregation, and each distinct word is
expanded into n-grams a single time however often it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moderato.functions.text import WS, char_ngrams, clean_text, words


def cleaned_words(text: Column) -> Column:
    """Words of clean(text)."""
    return words(clean_text(text))


def lowered_words(text: Column) -> Column:
    """Words of the lowercased, otherwise raw text; white-space runs are one break."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), f"{WS}+"), lambda w: w != F.lit(""))


def word_ngrams(word_counts: DataFrame, n_min: int = 2, n_max: int = 4, word_col: str = "word") -> DataFrame:
    """Spread per-word measures over the word's n-grams.

    ``word_counts`` has one row per distinct word; every other column is a count
    that is multiplied by the n-gram's multiplicity inside the word. Returns
    (ngram, <same measures>) summed per n-gram.
    """
    measures = [c for c in word_counts.columns if c != word_col]
    exploded = word_counts.select(
        F.explode(char_ngrams(F.col(word_col), n_min, n_max)).alias("ngram"), *measures
    )
    return exploded.groupBy("ngram").agg(*[F.sum(m).alias(m) for m in measures])


def doc_ngram_counts(docs: DataFrame, id_col: str, words_col: Column, n_min: int = 2, n_max: int = 4) -> DataFrame:
    """(id, ngram, n): occurrences of each n-gram in each document, n >= 1.

    ``docs`` has one row per document. Its n-grams are sorted and counted inside that
    row, so nothing is shuffled or spilled. Documents with no word give no row.
    """
    grams = F.flatten(F.transform(words_col, lambda w: char_ngrams(w, n_min, n_max)))
    ordered = docs.select(id_col, F.sort_array(grams).alias("_grams"))
    places = F.slice(F.sequence(F.lit(0), F.size("_grams")), F.lit(1), F.size("_grams"))
    # Equal n-grams are neighbours: each run begins where an n-gram differs from the one before.
    starts = F.filter(places, lambda i: (i == 0) | (F.get("_grams", i) != F.get("_grams", i - 1)))
    runs = ordered.withColumn("_starts", starts)
    counted = F.transform(
        "_starts",
        lambda start, i: F.struct(
            F.get("_grams", start).alias("ngram"),
            (F.coalesce(F.get("_starts", i + 1), F.size("_grams")) - start).cast("bigint").alias("n"),
        ),
    )
    return runs.select(id_col, F.inline(counted))


def distinct_doc_ngrams(words_col: Column, n_min: int = 2, n_max: int = 4) -> Column:
    """The distinct n-grams of one document, as an array built inside the row."""
    return F.array_distinct(F.flatten(F.transform(words_col, lambda w: char_ngrams(w, n_min, n_max))))


def ngram_occurrences_and_docs(
    docs: DataFrame, words_col: Column, group_cols: list[str], n_min: int = 2, n_max: int = 4
) -> DataFrame:
    """Per group and n-gram: occurrences (with repeats) and documents containing it.

    Occurrences come from per-word counts expanded once per distinct word;
    document counts from each document's own distinct n-gram set. Both sides are
    aggregated by (group, n-gram) and then joined on that key.
    """
    with_words = docs.select(*group_cols, words_col.alias("_words"))
    word_counts = (
        with_words.select(*group_cols, F.explode("_words").alias("word"))
        .groupBy(*group_cols, "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    occurrences = (
        word_counts.select(*group_cols, F.explode(char_ngrams(F.col("word"), n_min, n_max)).alias("ngram"), "occurrences")
        .groupBy(*group_cols, "ngram")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    doc_counts = (
        with_words.select(*group_cols, F.explode(distinct_doc_ngrams(F.col("_words"), n_min, n_max)).alias("ngram"))
        .groupBy(*group_cols, "ngram")
        .agg(F.count(F.lit(1)).alias("docs"))
    )
    return occurrences.join(doc_counts, [*group_cols, "ngram"])
