"""Spelling variants: words one edit apart, found by walking tries level by level.

The words' tries are a table of edges. A walk is a row (word, rest, node, edits): the word
read up to its position, where ``rest`` begins, has led to ``node`` with so many edits. Each level joins all
walks with the edges that leave their nodes, and keeps those with at most one edit. A
walk that ends with a word after one edit has found a neighbour.

Three things keep the walks few:

- One edit leaves either the first or the second half of a word as it is. So one walk
  begins behind the first half, and another, in a trie of reversed words, behind the
  second. Neither passes the crowded edges at the root.
- Words of each length have tries of their own. A walk knows from the start whether its
  edit inserts, deletes or replaces a letter.
- Edges carry more letters in longer words, so from the middle to the end it is never
  more than ``LEVELS`` levels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.llm.storage import stored

#: A word: a run of ASCII letters and of characters from U+00C0 to U+00FF.
RUN = "[A-Za-z\u00C0-\u00FF]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Shorter and rarer words are left out: too many of them are one edit apart by chance.
MIN_CHARS, MIN_COUNT = 7, 2
#: A word is a variant of a neighbour at least this many times as frequent.
TIMES = 10
#: Edges from the middle of a word to its end, at most.
LEVELS = 4


def _spellings(words: DataFrame) -> DataFrame:
    """Every word as it is and reversed: (word, reversed, spelling)."""
    both = words.select("word", F.explode(F.array(F.lit(False), F.lit(True))).alias("reversed"))
    return both.withColumn("spelling", F.when(F.col("reversed"), F.reverse("word")).otherwise(F.col("word")))


def _start(length: Column) -> Column:
    """Letters that a word and a near one of ``length`` letters share if the edit is in the
    other part. The two parts cover words a letter shorter as well."""
    return F.floor((length - F.when(F.col("reversed"), 0).otherwise(1)) / 2).cast("int")


def _node(spelling: Column, depth: Column, length: Column) -> Column:
    """The node that the first ``depth`` letters lead to in the trie of ``length`` letters.
    Hashes only steer walks: neighbours are confirmed letter by letter."""
    return F.xxhash64(F.substring(spelling, F.lit(1), depth), length, F.col("reversed"))


def _sign(letters: Column) -> Column:
    """One of 64 bits, by the first two of the letters."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(F.substring(letters, 1, 2)), F.lit(64)))


def _edges(spellings: DataFrame) -> DataFrame:
    """Edges (node, letters, left, child, ending, signs): ``left`` counts the letters that follow
    until the words end, ``ending`` is the word that the edge completes, else null, and ``signs``
    holds the bits of what follows in any of its words."""
    length = F.length("spelling")
    start = _start(length)
    step = F.ceil((length - start) / LEVELS).cast("int")
    parts = spellings.withColumn("top", F.explode(F.sequence(start, length - 1, step))).withColumn(
        "bottom", F.least(F.col("top") + step, length)
    )
    return (
        parts.groupBy(
            _node(F.col("spelling"), F.col("top"), length).alias("node"),
            F.substring("spelling", F.col("top") + 1, F.col("bottom") - F.col("top")).alias("letters"),
            (length - F.col("bottom")).alias("left"),
            F.when(F.col("bottom") < length, _node(F.col("spelling"), F.col("bottom"), length)).alias("child"),
            F.when(F.col("bottom") == length, F.col("word")).alias("ending"),
        )
        .agg(F.bit_or(_sign(F.substring("spelling", F.col("bottom") + 1, length))).alias("signs"))
    )


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near) of the distinct, non-null ``words(word)`` that differ by exactly one
    inserted, deleted or replaced code point. Each pair comes once in each direction."""
    # Each pair is found once, from its longer word or, with equal lengths, from the first in
    # code-point order. Walks that look for longer words would be by far the most.
    spellings = _spellings(words)
    edges = stored(_edges(spellings), "trie_edges")
    near_length = F.explode(F.transform(F.array(F.lit(-1), F.lit(0)), lambda d: F.length("word") + d))
    start = _start(F.col("near_length"))
    walks = spellings.withColumn("near_length", near_length).select(
        "word",
        F.substring("spelling", start + 1, F.length("word")).alias("rest"),
        _node(F.col("spelling"), start, F.col("near_length")).alias("node"),
        F.lit(0).alias("edits"),
    )
    found = []
    for _ in range(LEVELS):
        walks = stored(_next_level(walks, edges), "walks")
        found.append(walks.filter("ending is not null").select("word", F.col("ending").alias("near")))
        walks = walks.filter("ending is null").drop("ending")
    pairs = reduce(DataFrame.union, found).distinct()
    pairs = pairs.filter(F.levenshtein("word", "near", 1) == 1)
    return pairs.union(pairs.select("near", "word"))


def _next_level(walks: DataFrame, edges: DataFrame) -> DataFrame:
    """All walks one edge further, with ``ending`` set where they have found a near word."""
    step = F.length("letters")
    # As long as a letter too many is still ahead, the remaining lengths differ.
    even = F.length("rest") - F.col("left")
    lengths = F.when((F.col("edits") == 1) | (step == even), F.array(step)).otherwise(F.array(step, even))
    taken = walks.join(edges, "node").withColumn("taken", F.explode(lengths))
    part = F.substring("rest", F.lit(1), F.col("taken"))
    same = part == F.col("letters")
    unedited = same & (F.col("edits") == 0) & F.col("ending").isNull()
    # After its edit a walk goes on only where the word's next letters may follow.
    follows = (F.col("taken") == even) & (_sign(F.substring("rest", F.col("taken") + 1, F.lit(2))).bitwiseAND(F.col("signs")) != 0)
    in_order = (part < F.col("letters")) | (F.col("taken") > step)
    edited = follows & F.when(F.col("edits") == 1, same).otherwise(in_order & (F.levenshtein(part, F.col("letters"), 1) == 1))
    return taken.filter(unedited | edited).select(
        "word",
        F.substring("rest", F.col("taken") + 1, F.length("rest")).alias("rest"),
        F.col("child").alias("node"),
        F.when(same, F.col("edits")).otherwise(1).alias("edits"),
        "ending",
    )


def word_occurrences(docs: DataFrame) -> DataFrame:
    """A row (doc_id, word) for every word of the whole texts ``docs(doc_id, text)``, with A-Z
    in lower case. Null and empty texts have none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(RUN), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def spelling_variants(occurrences: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """Group the words of ``occurrences(word)``, a row per occurrence, with their likely right spellings.

    Words of at least ``min_chars`` code points and ``min_count`` occurrences take part. Two
    are near if they differ by one code point. Returns a row per word: word, n (occurrences),
    n_near (near words), form and form_n (the most frequent near word and its occurrences, if
    it has at least ``TIMES`` as many as the word; else null) and root (where following forms
    from the word ends, the word itself if it has none). Among equally frequent near words the
    first in code-point order is taken. Null words are ignored, other columns too; an empty
    table gives an empty result.
    """
    long_enough = occurrences.select("word").filter(F.length("word") >= min_chars)
    words = stored(long_enough.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count), "words")
    near = near_words(words.select("word")).join(words.toDF("near", "near_n"), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.rank")).alias("form_n"))
    right = F.coalesce(F.col("form_n") >= TIMES * F.col("n"), F.lit(False))
    formed = stored(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(right, F.col("form")).alias("form"),
            F.when(right, F.col("form_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _last_forms(formed.filter("form is not null").select("word", "form"))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """The last form (word, root) that each word of ``forms(word, form)`` leads to. Forms get
    more frequent on the way, so there are no circles; each pass doubles the steps taken."""
    roots = forms.withColumnRenamed("form", "root")
    while True:
        onward = roots.toDF("root", "further")
        roots = stored(
            roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "roots",
        )
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")
