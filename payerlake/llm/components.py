"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerlake.llm.tables import stored


def _to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Reconnect each node's neighbours to the least node among them (edges ``a > b``).

    Both ways, a node reconnects its greater neighbours; else its smaller ones and itself.
    """
    near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = near.join(least, "a")
    if both_ways:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.withColumnRenamed("least", "b"))
    return moved.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for each end of the links ``a, b``; the component is its smallest id.

    Large-star and small-star steps alternate until every node points at its
    component's smallest one. No node ever gathers its neighbours in memory,
    and each round ends in a stored table.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    sign = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == sign:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        sign = now
        edges = stored(_to_least(_to_least(edges, True), False), "links")
