"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node it is connected to.

    Each pass gives a node the smallest label among its neighbours and then the
    label of that label, so stars settle in two passes and chains in a number
    of passes that grows with the logarithm of their length. Only the minimum
    per node crosses the network, so a hub with very many links is no heavier
    than its share of the link table. Without links the result is empty.
    """
    both = (links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .where("a <> b").distinct().checkpoint())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
        "node", F.least("node", "low").alias("component")).checkpoint()
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("low")))
        hooked = labels.join(near, "node").select("node", "component", F.least("component", "low").alias("low"))
        of_low = labels.select(F.col("node").alias("low"), F.col("component").alias("lower"))
        moved = hooked.join(of_low, "low", "left").select(
            "node", F.col("component").alias("old"), F.least("low", "lower").alias("component")).checkpoint()
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
