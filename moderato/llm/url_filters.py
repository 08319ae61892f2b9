"""Filtering URLs by rules on hosts and paths.

A rule names a host, with all its subdomains, and the start of a path. Each URL is
expanded into the rules that could fit it: every suffix of its host with every
start of its path. These meet the rules on a short prefix of their digests; the
full digests then confirm the match, and the longest fitting rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.sources.tables import read_table

#: Hex digits of a digest on which URLs and rules meet.
KEY_DIGITS = 8
#: What happens to URLs that no rule fits.
DEFAULT_VERDICT = "allow"

RULE_TYPE = "host string, path string, verdict string"
#: Keep the English part of one site and French pages of .org hosts; block a German section and all other .net hosts.
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _starts(path: Column, most: int) -> Column:
    """The starts of a path that end with a slash, and the path itself, of at most ``most`` slashes."""
    parts = F.split(path, "/", -1)
    slashes = F.size(parts) - 1
    upto = F.least(slashes, F.lit(most))
    whole = F.when(slashes <= most, F.array(path)).otherwise(F.array().cast("array<string>"))
    ended = F.transform(F.sequence(F.lit(1), upto), lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")))
    return F.array_distinct(F.concat(F.when(upto > 0, ended).otherwise(F.array().cast("array<string>")), whole))


def _suffixes(host: Column, most: int) -> Column:
    """The ends of a host that start a label, of at most ``most`` labels."""
    labels = F.split(host, r"\.", -1)
    return F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most))), lambda i: F.array_join(F.slice(labels, -i, i), ".")
    )


def judged_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Judge ``pages(page_id, url)`` by ``rules(host, path, verdict)``.

    Returns page_id, host, path, rule (host and path of the longest rule that fits,
    else null) and verdict (the rule's, else ``default``). Rule paths are whole
    paths or end with a slash. Of equally long rules the one with the longer host
    wins, and of equal rules with different verdicts ``block``. Rules with a null
    are left out. A null URL, or one without ``://``, has an empty host and path,
    which no rule fits. Pages that repeat both page_id and url give one row.
    """
    sized = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"),
        "verdict",
        F.size(F.split("host", r"\.", -1)).alias("labels"),
        (F.size(F.split("path", "/", -1)) - 1).alias("slashes"),
        F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("digest"),
    )
    # No longer host suffix or deeper path can equal a rule.
    most = sized.agg(F.coalesce(F.max("labels"), F.lit(1)).alias("labels"), F.coalesce(F.max("slashes"), F.lit(0)).alias("slashes")).first()
    keyed = sized.select(F.substring("digest", 1, KEY_DIGITS).alias("key"), "digest", "rule", "host_length", "verdict")
    urls = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    expanded = (
        urls.withColumn("suffix", F.explode(_suffixes(F.col("host"), most["labels"])))
        .withColumn("digest", F.explode(F.transform(_starts(F.col("path"), most["slashes"]), lambda p: F.sha2(F.concat_ws("\n", "suffix", p), 256))))
        .select("page_id", "url", "host", "path", F.substring("digest", 1, KEY_DIGITS).alias("key"), F.col("digest").alias("own_digest"))
    )
    fits = F.col("digest") == F.col("own_digest")
    rank = F.struct(F.length("rule").alias("length"), "host_length", (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")
    return (
        expanded.join(keyed, "key", "left")
        .groupBy("page_id", "url", "host", "path")
        .agg(F.max(F.when(fits, rank)).alias("best"))
        .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )


def filter_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by the site rules."""
    return judged_urls(read_table(spark, tables_dir, "pages"), spark.createDataFrame(SITE_RULES, RULE_TYPE))
