"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moderato.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every node in ``links(a, b)``: rows (node, component).

    Alternates two steps until no link changes: every node hands its smallest
    neighbour first to its larger neighbours, then to its smaller ones. Groups
    turn into stars around their smallest node, in about as many passes as the
    logarithm of the longest chain. Each pass writes its links, so no lineage
    builds up, and no node's neighbours are ever gathered in one place.
    Links with a null end and links of a node to itself are ignored.
    """
    edges = stored(_directed(links), "links")
    while True:
        large = _attach(edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), larger=True)
        small = stored(_directed(_attach(large.select(F.col("b").alias("a"), F.col("a").alias("b")), larger=False)), "links")
        if small.exceptAll(edges).isEmpty() and edges.exceptAll(small).isEmpty():
            break
        edges = small
    stars = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.union(stars.select("component", "component").distinct())


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from its smaller node ``a`` to its larger node ``b``."""
    return (
        links.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _attach(arcs: DataFrame, larger: bool) -> DataFrame:
    """For arcs (a, b): link the larger, or the smaller, neighbours of each node to
    the smallest of the node and its neighbours."""
    least = arcs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    joined = arcs.join(least, "a")
    if larger:
        return joined.filter(F.col("b") > F.col("a")).select(F.col("least").alias("a"), "b")
    return joined.select(F.col("least").alias("a"), "b").union(least.select(F.col("least").alias("a"), F.col("a").alias("b")))
