"""Comparing item exports with each other and with the locations they name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``key, location_slug, change, record`` for each item that was ``added``,
    ``removed`` or ``changed`` between two exports of ``key, location_slug,
    record``.

    Equal rows of one export count once.  Of the old export only digests are
    shuffled.  ``record`` is the new one, null for removed items.
    """
    by = ["key", "location_slug"]
    before = old.select(*by, F.sha2("record", 256).alias("old")).groupBy(*by).agg(F.max("old").alias("old"))
    after = new.groupBy(*by).agg(F.max("record").alias("record"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("record").isNull(), "removed").when(F.sha2("record", 256) != F.col("old"), "changed")
    return before.join(after, by, "full").select(*by, change.alias("change"), "record").where("change is not null")


def import_conflicts(items: DataFrame, locations: DataFrame) -> DataFrame:
    """``problem, slug, rows`` for slugs that the directory would overwrite or
    not find on import.

    ``items`` has ``post_name, location_slug``, ``locations`` ``slug, parent``.
    """
    listed = locations.select("slug").distinct()

    def counted(problem: str, rows: DataFrame, slug: str) -> DataFrame:
        return rows.groupBy(F.col(slug).alias("slug")).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(problem).alias("problem"), "slug", "rows")

    found = [
        counted("item_repeated", items, "post_name").where("rows > 1"),
        counted("item_unplaced", items, "location_slug").join(listed.where("slug <> ''"), "slug", "left_anti"),
        counted("location_repeated", locations, "slug").where("rows > 1"),
        counted("parent_missing", locations.where("parent <> '-'"), "parent").join(listed, "slug", "left_anti"),
    ]
    return reduce(DataFrame.unionByName, [part.select("problem", "slug", "rows") for part in found])
