"""Chains of links followed to their end, whatever their length.

Each round joins every open chain with the one that starts where it stands,
so chains double in length and a chain of n links takes about log2(n) rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize


def follow_links(links: DataFrame) -> DataFrame:
    """``id, path, next, ending`` for each row of ``links(id, next)``, whose
    ids are distinct.

    ``path`` lists the ids met, the own one first.  ``ending`` is ``end`` if
    ``next``, where the path leads, is no id, and ``cycle`` if the path would
    come back to itself.
    """
    known = links.select(F.col("id").alias("next"), F.lit(True).alias("_known"))
    ending = F.when(F.col("next") == F.col("id"), "cycle").when(F.col("_known").isNull(), "end")
    state = materialize(links.join(known, "next", "left").select("id", F.array("id").alias("path"), "next", ending.alias("ending")), "chains")
    while state.where("ending is null").limit(1).count():
        rest = state.select(F.col("id").alias("next"), F.col("path").alias("_path"), F.col("next").alias("_next"), F.col("ending").alias("_ending"))
        whole = F.concat("path", "_path")
        longer = state.where("ending is null").join(rest, "next").select(
            "id",
            F.array_distinct(whole).alias("path"),
            F.col("_next").alias("next"),
            F.when(F.size(F.array_distinct(whole)) < F.size(whole), "cycle").otherwise(F.col("_ending")).alias("ending"),
        )
        state = materialize(state.where("ending is not null").unionByName(longer), "chains")
    return state
