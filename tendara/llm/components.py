"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendara.llm.workspace import Workspace


def components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """node and component (its smallest reachable node) of every node in ``links`` (a, b).

    Every round, each node passes the smallest label among itself and its neighbours on to all of
    them, and then takes the label of its label, so that long chains take few rounds. Labels meet
    their neighbours by joins and partial minima; no component is gathered in one place.
    """
    both = links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct()
    both = work.save(both, f"{name}-links")
    labels = work.save(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node"), f"{name}-0")
    turn = 0
    while True:
        turn += 1
        heard = (both.join(labels, both["b"] == labels["node"]).select(F.col("a").alias("node"), "label")
                 .union(labels.select("node", "label")).groupBy("node").agg(F.min("label").alias("label")))
        jumped = (heard.alias("x").join(labels.alias("y"), F.col("x.label") == F.col("y.node"), "left")
                  .select("x.node", F.least("x.label", "y.label").alias("label")))
        new = work.save(jumped, f"{name}-{turn}")
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").filter("label != old").limit(1).count()
        labels = new
        work.drop(f"{name}-{turn - 1}")
        if not changed:
            work.drop(f"{name}-links")
            return labels.withColumnRenamed("label", "component")
