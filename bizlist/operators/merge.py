"""Merging keyed listing lines into businesses, and their provenance.

A business is every keyed line sharing one collation key.  Each field is
merged on its own with the collated maximum, so a merged row may combine
values from several lines and any text beats ''.  The aggregation is
partial (map-side) first, so a hot key such as a chain switchboard costs one
row per map task in the shuffle, not one row per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import ci_max, fold, slugify
from ..sources.tables import ENTITY_FIELDS, LISTING_FIELDS, materialize


def merged_fields() -> list[Column]:
    """The merge of each field.  Merging merged rows again gives the same."""
    return [F.min("id").alias("id"), *[ci_max(c).alias(c) for c in ENTITY_FIELDS[2:]]]


def merge_entities(keyed: DataFrame, repaired_cp: str | None = None) -> DataFrame:
    """One row per key: smallest id and the collated maximum of each field.

    With ``repaired_cp`` naming a column of ``keyed``, the same aggregation
    also returns ``cp_repaired``, the collated maximum of the line-level
    repaired postcodes, so both postcodes come from one shuffle.
    """
    aggs = merged_fields()
    if repaired_cp:
        aggs.append(ci_max(repaired_cp).alias("cp_repaired"))
    out = keyed.groupBy("key").agg(*aggs)
    cols = ENTITY_FIELDS + (["cp_repaired"] if repaired_cp else [])
    return out.select(*cols)


def branch_catalogue(keyed: DataFrame, least_branches: int = 5) -> DataFrame:
    """Merged businesses in which a shared key keeps its branches apart.

    A branch is a name in a city.  A key with ``least_branches`` of them or more,
    such as a switchboard's number, gives one row for each, any other key one
    row with an empty ``branch``.  ``lines`` counts the lines of each row.

    Lines are merged by branch once; keys with few branches are then merged from
    these rows, not from their lines.
    """
    branch = F.concat(slugify("name"), F.lit("|"), slugify("city"))
    by_branch = keyed.groupBy("key", branch.alias("branch")).agg(F.count(F.lit(1)).alias("lines"), *merged_fields())
    by_branch = materialize(by_branch, "branches")
    shared = by_branch.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_branches).select("key")
    whole = by_branch.join(shared, "key", "left_anti").groupBy("key").agg(F.sum("lines").alias("lines"), *merged_fields())
    apart = by_branch.join(shared, "key", "left_semi")
    return apart.unionByName(whole.withColumn("branch", F.lit(""))).select("key", "branch", "lines", *ENTITY_FIELDS[1:])


def dedupe_per_source(keyed: DataFrame) -> DataFrame:
    """Merging within each source: one row per (source_id, key)."""
    return keyed.groupBy("source_id", "key").agg(
        F.min("id").alias("id"),
        ci_max("merge_key").alias("merge_key"),
        ci_max("name").alias("name"),
        ci_max("address").alias("address"),
        ci_max("cp").alias("cp"),
    ).select("source_id", "key", "id", "merge_key", "name", "address", "cp")


def entity_sources(keyed: DataFrame, entities: DataFrame, sources: DataFrame) -> DataFrame:
    """Provenance in long form: one row per (key, source) that lists the key.

    ``id`` is the merged entity's id and ``label`` the source's label.
    """
    pairs = keyed.select("key", "source_id").distinct()
    return (
        pairs.join(entities.select("key", "id"), "key")
        .join(sources.select("source_id", "label"), "source_id")
        .select("key", "source_id", "id", "label")
    )


def merged_file_order():
    """Sort key of the merged and origin files: département, collated name, id
    (which two businesses share when a file repeats an id), key."""
    return [F.substring("cp", 1, 2), fold("name"), F.col("id"), F.col("key")]


def merge_recap(
    sources: DataFrame, keyed: DataFrame, entities: DataFrame, geocoded: DataFrame
) -> DataFrame:
    """The merge run's counts: lines per source, total, merged, duplicates,
    geocoded.  Returns ``metric, value``.
    """
    per_source = (
        sources.select("source_id", "label")
        .join(keyed.groupBy("source_id").agg(F.count(F.lit(1)).alias("n")), "source_id", "left")
        .select(F.concat(F.lit("lines:"), "label").alias("metric"), F.coalesce("n", F.lit(0)).alias("value"))
    )
    def metric(name, df, value):
        return df.agg(value.alias("value")).select(F.lit(name).alias("metric"), "value")

    total = metric("total", keyed, F.count(F.lit(1)))
    merged = metric("merged", entities, F.count(F.lit(1)))
    # Lines counted +1 and merged rows -1: one global sum gives the duplicates.
    signed = keyed.select(F.lit(1).alias("s")).unionByName(entities.select(F.lit(-1).alias("s")))
    duplicates = metric("duplicates", signed, F.coalesce(F.sum("s"), F.lit(0)))
    geo = metric("geocoded", geocoded, F.count_if(F.col("streetview") == "1"))
    totals = total.unionByName(merged).unionByName(duplicates).unionByName(geo)
    return per_source.unionByName(totals).select("metric", F.col("value").cast("bigint"))
