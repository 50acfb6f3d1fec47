"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """node and component (the smallest node reachable) for every node of ``links`` (a, b).

    Every round takes the smallest label among the neighbours and then follows that label's own
    label, so chains shorten by half.  Labels are saved each round.
    """
    both = work.save(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{name}-links")
    labels = work.save(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")),
                       f"{name}-0")
    turn = 0
    while True:
        turn += 1
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                 F.least("component", "near").alias("label"))
        target = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        following = work.save(lower.join(target, "label").select(
            "node", F.least("label", "further").alias("component"), "old"), f"{name}-{turn}")
        labels = following.select("node", "component")
        if following.filter("component != old").isEmpty():
            return labels
