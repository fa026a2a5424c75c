"""Connected components of a graph given as a table of links, by alternating star contractions.

Each step links a node's neighbours to the smallest of them, first those above
the node, then those below. Links never grow in number, and every component
soon is a star around its smallest node. No component is gathered in one task:
a node with very many links is a skewed join key, which Spark splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segdrivers.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.min("u")).alias("least"))
    return both.filter("v > u").join(least, F.col("u") == F.col("node")).select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("least"))
    moved = links.join(least, F.col("u") == F.col("node")).filter("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.unionByName(least.select(F.col("node").alias("u"), F.col("least").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of `links` (u, v); a component is named by its smallest node."""
    down = links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    links, seen = materialize(down), None
    while True:
        # a star has its nodes link to one node that links to none
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        links = materialize(_small_star(_large_star(links)))
    centres = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
