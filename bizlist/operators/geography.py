"""The geographic tree: slugs, postcode repair and the exported locations.

The tree (regions, départements, postcodes) has a fixed size of a few
thousand nodes whatever the number of listings, so it is joined by
broadcast after a check of its size; every job falls back to a shuffle join
if a tree ever exceeds the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold, slugify
from .chains import follow_links
from .ordering import with_rank

# Largest dimension table the jobs ship to every task.
BROADCAST_BYTES = 64 << 20


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its values take at most ``limit``
    bytes as text, with 16 more for each; above, the join stays a shuffle join.
    """
    size = F.octet_length(F.to_json(F.struct(*df.columns))) + 16 * len(df.columns)
    return F.broadcast(df) if (df.agg(F.sum(size)).first()[0] or 0) <= limit else df


def geo_slugs(geo: DataFrame) -> DataFrame:
    """Every node with its slug and its parent's slug.

    Slug: slugify(name), plus ``-`` + id for five-character (postcode) ids.
    The parent's slug is the smallest slug among nodes with the parent's id,
    ``-`` when there is none.  Returns ``id, name, parent, slug, slug_parent``.
    """
    slug = F.concat(
        slugify("name"),
        F.when(F.length("id") == 5, F.concat(F.lit("-"), F.col("id"))).otherwise(F.lit("")),
    )
    nodes = geo.select("id", "name", "parent", slug.alias("slug"))
    parent_slugs = nodes.groupBy(F.col("id").alias("parent")).agg(F.min("slug").alias("slug_parent"))
    return nodes.join(bounded_broadcast(parent_slugs), "parent", "left").select(
        "id", "name", "parent", "slug", F.coalesce("slug_parent", F.lit("-")).alias("slug_parent")
    )


def line_repair(keyed: DataFrame, geo: DataFrame, out: str = "cp_line") -> DataFrame:
    """Adds the repaired postcode of each line and how it was obtained.

    A postcode is known when its ``fold`` equals the ``fold`` of a geo id.
    Otherwise its first two characters + ``000`` is tried; failing that the
    line gets ``00000``.  Adds ``out`` and ``{out}_how`` (``known``,
    ``fallback`` or ``unknown``).
    """
    ids = bounded_broadcast(geo.select(fold("id").alias("_gid")).distinct())
    fallback = F.concat(F.substring("cp", 1, 2), F.lit("000"))
    with_keys = keyed.withColumn("_exact", fold("cp")).withColumn("_fb", fallback).withColumn(
        "_fbk", fold(F.col("_fb"))
    )
    exact = ids.select(F.col("_gid").alias("_exact"), F.lit(True).alias("_known"))
    fb = ids.select(F.col("_gid").alias("_fbk"), F.lit(True).alias("_fb_known"))
    joined = with_keys.join(exact, "_exact", "left").join(fb, "_fbk", "left")
    how = (
        F.when(F.col("_known"), F.lit("known"))
        .when(F.col("_fb_known"), F.lit("fallback"))
        .otherwise(F.lit("unknown"))
    )
    value = (
        F.when(F.col("_known"), F.col("cp"))
        .when(F.col("_fb_known"), F.col("_fb"))
        .otherwise(F.lit("00000"))
    )
    return joined.withColumn(out, value).withColumn(out + "_how", how).drop(
        "_exact", "_fb", "_fbk", "_known", "_fb_known"
    )


def used_locations(slugs: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Location rows of the export: used nodes plus two levels of ancestors.

    ``postcodes`` has one column ``cp_repaired``.  Returns the distinct
    ``slug, name, description, parent`` rows with ``rank``: roots first,
    then département ids (``D…``), then the rest, each by id, slug, name.
    """
    used = slugs.join(
        postcodes.select(F.col("cp_repaired").alias("id")).distinct(), "id", "left_semi"
    )
    level2 = slugs.join(used.select(F.col("parent").alias("id")).distinct(), "id", "left_semi")
    level3 = slugs.join(level2.select(F.col("parent").alias("id")).distinct(), "id", "left_semi")
    nodes = used.unionByName(level2).unionByName(level3).distinct()
    display = F.when(F.length("id") < 5, F.col("name")).otherwise(
        F.concat(F.col("name"), F.lit(" ("), F.col("id"), F.lit(")"))
    )
    tier = F.when(F.col("parent") == "-", 0).when(F.col("id").startswith("D"), 1).otherwise(2)
    rows = nodes.select(
        F.col("slug"),
        display.alias("name"),
        F.lit("").alias("description"),
        F.col("slug_parent").alias("parent"),
        F.struct(tier.alias("t"), F.col("id").alias("i")).alias("_order"),
    )
    # Distinct output rows; each keeps its first position in the order.
    rows = rows.groupBy("slug", "name", "description", "parent").agg(F.min("_order").alias("_order"))
    ranked = with_rank(rows, [F.col("_order.t"), F.col("_order.i"), F.col("slug"), F.col("name")])
    return ranked.select("slug", "name", "description", "parent", "rank")


def ancestor_paths(geo: DataFrame) -> DataFrame:
    """Each distinct id's chain of ancestors up to its root.

    The parent of an id is the smallest parent among its rows.  The walk
    stops when the parent is ``-`` (``root``), is no geo id (``dangling``)
    or is already on the path (``cycle``).  Returns
    ``id, path, depth, top, ending``.
    """
    walks = follow_links(geo.groupBy("id").agg(F.min("parent").alias("next")))
    ending = F.when(F.col("ending") == "cycle", "cycle").when(F.col("next") == "-", "root").otherwise("dangling")
    return walks.select(
        "id",
        F.array_join("path", ">").alias("path"),
        (F.size("path") - 1).cast("int").alias("depth"),
        F.element_at("path", -1).alias("top"),
        ending.alias("ending"),
    )
