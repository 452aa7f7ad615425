"""Connected components of a graph, however long its chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendara.session import checkpoint_dir


def _to_smallest(links: DataFrame) -> DataFrame:
    """Per node, its smallest neighbour or itself."""
    return links.groupBy("a").agg(F.min("b").alias("_m")).withColumn("_m", F.least("a", "_m"))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """`node` and `root` (the smallest node that its links lead to) for every node of `links` (a, b)
    that isn't its own root.

    Each round links all larger neighbours of a node to its smallest one, then all smaller
    neighbours, until every component is a star around its smallest node. Minima combine before
    the shuffle, and a node with very many links is one row on the other side of its join.
    """
    checkpoint_dir(links.sparkSession)
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = links.union(links.select("b", "a"))
        large = (both.join(_to_smallest(both), "a").filter("b > a AND b != _m")
                 .select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct())
        small = large.join(_to_smallest(large), "a")
        links = (small.filter("b != _m").select(F.col("b").alias("a"), F.col("_m").alias("b"))
                 .union(small.select("a", F.col("_m").alias("b"))).distinct().checkpoint())
