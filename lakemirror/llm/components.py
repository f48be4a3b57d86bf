"""Connected components of a graph that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node reachable) for each node of ``links`` (``a, b``).

    Each round maps every node to its smallest neighbour and links those instead, so that chains
    shrink by more than half and stars vanish at once. The rounds' maps, applied in turn, lead each
    node to its component. Sums run before the shuffle, so a node with many links is no burden.
    Links to itself and repeated links change nothing.
    """
    links = stored(links.select("a", "b").distinct(), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    while True:
        left = links.where("a <> b")
        both = left.union(left.select("b", "a"))
        lower = both.groupBy("a").agg(F.min("b").alias("to")).select(
            F.col("a").alias("from"), F.least("a", "to").alias("to"))
        lower = stored(lower, "lower-neighbours")
        if lower.isEmpty():
            return labels
        labels = stored(labels.join(lower, labels.component == lower["from"], "left")
                        .select("node", F.coalesce("to", "component").alias("component")), "labels")
        a, b = (lower.toDF(f"{c}_from", f"{c}_to") for c in "ab")
        links = stored(left.join(a, F.col("a") == F.col("a_from")).join(b, F.col("b") == F.col("b_from"))
                       .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
                       .where("a <> b").distinct(), "links")
