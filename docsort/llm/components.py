"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from docsort.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Returns ``node, root`` for every node of the links ``a, b`` (longs), where root is the least node reachable.

    Alternating large-star and small-star steps: every node points its neighbours to the least of them. A chain
    halves with each pair of steps, the links never grow in number, and a hub's neighbours are joined, never collected.
    The joins are merge joins by hint, as a broadcast in each step would pile up on the driver.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = links.checkpoint(), None
    while (state := _state(links)) != before:
        before = state
        both = links.union(links.select("b", "a"))
        links = _star(both.where("b > a"), both)  # large star: greater neighbours
        links = _star(links, links).checkpoint()  # small star: lesser neighbours
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def _star(pointed: DataFrame, known: DataFrame) -> DataFrame:
    least = known.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    ends = pointed.join(least.hint("merge"), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return ends.where("a > b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
