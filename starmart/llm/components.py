"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    `links` has bigint columns `a` and `b`. Returns `node` and `component`; nodes
    without links, and rows with nulls, do not appear. Each round takes over the
    smallest label next to a node and then that label's own label, so the number of
    rounds grows with the logarithm of the longest path. Labels are joined by shuffles
    only: broadcast in every round, they would pile up in the driver's memory.
    """
    both = links.where("a != b")
    both = stored(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("component")), "labels")
    while True:
        seen = both.join(labels.hint("merge"), F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        nearest = labels.join(seen.hint("merge"), F.col("node") == F.col("a")).select("node", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("far"))
        moved = nearest.join(jump.hint("merge"), "next", "left").select(
            "node", F.least("next", "far").alias("component"), (F.least("next", "far") != F.col("component")).alias("changed")
        )
        moved = stored(moved, "labels")
        labels = moved.drop("changed")
        if moved.where("changed").isEmpty():
            return labels
