"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def _to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the least node among them and itself.

    With `larger_only` only neighbours above the node move, over links in
    both directions; otherwise the node and its lower neighbours do.
    """
    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    if larger_only:
        pairs = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    if larger_only:
        moved = pairs.filter("v > u").join(least, "u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    else:
        moved = pairs.join(least, "u").select(F.col("m").alias("a"), F.col("v").alias("b")).union(
            least.select(F.col("m").alias("a"), F.col("u").alias("b")))
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected links (a, b): rows (node, component), component the least node.

    Alternates two linear passes (large-star and small-star) until every node
    links straight to its component's least node; the number of passes grows
    with the logarithm of the graph's size.  Each pass is written to the
    shared scratch folder.
    """

    def state(table):
        return table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links, before = materialize(links.select("a", "b").filter("a != b").distinct(), "links"), None
    while (now := state(links)) != before:
        links = materialize(_to_least(_to_least(links, True), False), "links")
        before = now
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
