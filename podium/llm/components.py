"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``.

    Each round points every node at its smallest neighbour and contracts the
    links onto those, so the number of rounds grows with the logarithm of the
    graph and a node with many links is only ever summed up, never gathered.
    Links to itself and repeated links do no harm; nodes without links are not
    returned.
    """
    links = materialize(links.select("a", "b").filter("a != b").distinct(), "components")
    labels = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component"))
        smallest = materialize(smallest, "components")
        if labels is None:
            labels = smallest
        else:
            onward = smallest.select(F.col("node").alias("component"), F.col("component").alias("next"))
            labels = labels.join(onward, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
            labels = materialize(labels, "components")
        to = smallest.select("node", "component")
        links = (
            links.join(to.toDF("a", "to_a"), "a").join(to.toDF("b", "to_b"), "b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).filter("a != b").distinct()
        )
        links = materialize(links, "components")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
