"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.tables import materialise


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node around it."""
    both = edges.select("high", "low").union(edges.select(F.col("low"), F.col("high"))).toDF("node", "near")
    centre = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
    return (both.join(centre, "node").where("near > node")
            .select(F.col("near").alias("high"), F.col("root").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    centre = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = edges.join(centre, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.union(centre.select("high", F.col("root").alias("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of every node with a link; ``component`` is the smallest node reachable.

    ``edges`` has two columns of one orderable type; direction, repeats, nulls and self-links do
    not matter. Large-star and small-star rounds alternate until the links stop changing, which
    takes a number of rounds logarithmic in the longest path. Each round is written to shared
    storage; a node with very many links is pre-aggregated before its shuffle.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = materialise(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                        .where("high > low").distinct(), "links")
    mark = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.hash("high", "low").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            return links.toDF("node", "component")
        mark = seen
        links = materialise(_small_star(_large_star(links)), "links")
