"""Connected components of a graph too large for one machine.

Alternates two steps until nothing changes: every node links its larger
neighbours to the smallest node it knows, then every node links its smaller
neighbours to the smallest among them.  Each step is an aggregation and a
join of written tables, so a hub never gathers its neighbours in one row, and
Spark can split its part of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize


def _larger_to_least(links: DataFrame) -> DataFrame:
    both = links.select("node", "other").union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = materialize(both.groupBy("node").agg(F.min("other").alias("least")), "least-neighbours")
    return both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.least("node", "least").alias("other"))


def _smaller_to_least(links: DataFrame) -> DataFrame:
    least = materialize(links.groupBy("node").agg(F.min("other").alias("least")), "least-neighbours")
    moved = links.join(least, "node").where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.union(least.select("node", F.col("least").alias("other")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)`` that has a
    neighbour and isn't the least of its component; ``component`` is the
    least node it can reach.  Repeated, reversed and self links are fine."""
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    stars, before = materialize(ends.distinct(), "links"), None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select("node", F.col("other").alias("component"))
        before = state
        stars = materialize(_smaller_to_least(materialize(_larger_to_least(stars), "links")).distinct(), "links")
