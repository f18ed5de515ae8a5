"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.lookup import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns a and b; returns node and component.  In each
    round a node takes the smallest label among its neighbours and then that
    label's own label, so that long chains shorten by half.  The labels are
    stored after each round.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")))
    while True:
        near = (edges.join(labels, edges["b"] == labels["node"]).groupBy(F.col("a").alias("from"))
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, labels["node"] == near["from"]).select(
            "node", F.least("component", "near").alias("component"), F.col("component").alias("before"))
        above = labels.select(F.col("node").alias("upper"), F.col("component").alias("upper_component"))
        after = stored(lower.join(above, lower["component"] == above["upper"])
                       .select("node", F.least("component", "upper_component").alias("component"), "before"))
        labels = after.select("node", "component")
        if after.where("component <> before").isEmpty():
            return labels
