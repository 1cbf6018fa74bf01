"""Connected components of a link table, as Spark joins and aggregates.

Each round replaces every link by links to the smallest neighbour, first from
the larger ends and then from the smaller ones, so components shrink to stars
in a number of rounds that grows with the logarithm of their size. No group is
gathered anywhere: a round only takes minima and joins them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.storage import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Smallest neighbour (or the node itself) of every node of directed links u -> v."""
    return links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))


def _round(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    larger = both.join(_to_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    down = larger.where("u != v").distinct()
    smallest = _to_smallest(down)
    return (down.join(smallest, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
            .unionByName(smallest.select("u", F.col("least").alias("v")))
            .where("u != v").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Nodes without links do not appear. Self-links and nulls are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    links = stored(links, "links")
    before = _state(links)
    while True:
        links = stored(_round(links), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
