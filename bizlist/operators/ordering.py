"""Dense positions in a sort order without funnelling rows into one task.

``Window.orderBy(...)`` with no partition moves every row to a single task,
and ``Window.partitionBy(g)`` does the same for a hot group.  ``with_rank``
instead range-partitions the rows on the full sort key and writes them once,
numbered inside each partition.  Partition sizes, offsets and group starts all
come from that written table: computing the partitions anew would draw other
boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize

_LOW_BITS = (1 << 33) - 1


def _sort_exprs(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "rank",
    group: Sequence[str] = (),
) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in ``order``.

    With ``group``, positions restart at 1 in every group, as a
    ``row_number()`` over ``partitionBy(group).orderBy(order)`` would, but a
    large group is spread over many tasks.  ``order`` should end with a
    unique tie-breaker when positions must be reproducible.
    """
    keys = [F.col(g) for g in group] + _sort_exprs(order)
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    n = max(int(parts), 1)
    # monotonically_increasing_id() holds the partition index in its upper
    # bits and the row's position within the partition in the lower 33.
    ordered = materialize(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))),
        "ranked",
    )
    # One row per partition: its row count and the rows of all earlier ones.
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0))
            - F.col("_n")
        ).alias("_offset"),
    )
    # One row per range partition: bounded by the partition count.
    ranked = ordered.join(F.broadcast(offsets), "_part").withColumn(
        "_global", F.col("_offset") + F.col("_local") + F.lit(1)
    )
    if group:
        first = ranked.groupBy(*group).agg(F.min("_global").alias("_first"))
        first = first.select(*[F.col(g).alias("_g_" + g) for g in group], "_first")
        cond = [ranked[g].eqNullSafe(first["_g_" + g]) for g in group]
        ranked = ranked.join(first, cond).withColumn(
            name, F.col("_global") - F.col("_first") + F.lit(1)
        )
        ranked = ranked.drop("_first", *["_g_" + g for g in group])
    else:
        ranked = ranked.withColumn(name, F.col("_global"))
    return ranked.drop("_mid", "_part", "_local", "_offset", "_global")
