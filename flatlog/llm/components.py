"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for all nodes of ``a`` - ``b`` edges.

    Each round takes the smallest label among a node's neighbours, then that label's own label, so
    that long chains shorten by half at least.  Labels are checkpointed every round.
    """
    links = edges.select("a", "b").unionAll(edges.select("b", "a")).distinct().checkpoint()
    labels = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    labels = labels.select("node", F.least("node", "least").alias("component")).checkpoint()
    while True:
        nearby = (
            links.join(labels, F.col("a") == F.col("node")).groupBy("b").agg(F.min("component").alias("nearest"))
        )
        better = labels.join(nearby, F.col("node") == F.col("b")).select(
            "node", F.col("component").alias("before"), F.least("component", "nearest").alias("via")
        )
        onward = labels.select(F.col("node").alias("via"), F.col("component").alias("component"))
        moved = better.join(onward, "via").select("node", "before", "component").checkpoint()
        labels = moved.select("node", "component")
        if moved.where("component <> before").isEmpty():
            return labels
