"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.plans.reuse import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``edges`` (a, b): columns node, component.

    Each pass takes the smallest label among a node's neighbours and then that label's own
    label, so the distance covered at least doubles; it ends when nothing changes. Labels are
    written to the shared scratch folder between passes and never pass through the driver.
    """
    edges = edges.where("a <> b").select("a", "b")
    both = checkpointed(edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = checkpointed(both.groupBy("a").agg(F.min("b").alias("near")).select(F.col("a").alias("node"), F.least("a", "near").alias("component")))
    while True:
        heard = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "component")
        nearest = heard.unionAll(labels).groupBy("node").agg(F.min("component").alias("near"))
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        following = nearest.join(jump, "near").select("node", F.least("near", "far").alias("component"))
        before = labels.withColumnRenamed("component", "old")
        settled = checkpointed(following.join(before, "node"))
        labels = settled.select("node", "component")
        if settled.where("component <> old").isEmpty():
            return labels
