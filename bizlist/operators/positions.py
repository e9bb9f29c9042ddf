"""Checks and estimates of business positions within their postcode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .geography import bounded_broadcast
from .ordering import with_rank

EARTH_KM = 6371.0088
UNKNOWN_POSTCODE = "00000"


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance on a sphere."""
    height = F.sin(F.radians(lat_b - lat_a) / 2)
    width = F.sin(F.radians(lon_b - lon_a) / 2)
    half_chord = height * height + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * width * width
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))


def _cell(side: float) -> Column:
    """The cube of ``side`` km that a point on the sphere lies in.  Cubes, unlike
    degrees, are as large near the poles and at the date line as elsewhere."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return F.struct(*[F.floor(axis * EARTH_KM / side).alias(name) for axis, name in zip(axes, "xyz")])


def misplaced(located: DataFrame, least_km: float = 30.0) -> DataFrame:
    """``key, cp, latitude, longitude, nearest_km``: businesses farther than
    ``least_km`` from every other one of their postcode, and those with
    impossible coordinates, whose ``nearest_km`` is null.

    ``located`` has one row a business with coordinates.  Two businesses in one
    small cell are near each other.  Only those alone in their cell are
    measured against their postcode; there are at most as many as cells on the
    earth, however many businesses a postcode has.
    """
    known = located.where(F.col("cp") != UNKNOWN_POSTCODE).select("key", "cp", "latitude", "longitude")
    known = materialize(known.where("latitude is not null and longitude is not null"), "located-businesses")
    possible = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    placed = known.where(possible)
    # A cube's diagonal, the farthest two points in it, stays below the limit.
    cells = placed.groupBy("cp", _cell(least_km / 1.75).alias("cell")).agg(
        F.count(F.lit(1)).alias("n"), *[F.min(c).alias(c) for c in ("key", "latitude", "longitude")]
    )
    alone = cells.where("n = 1").select("cp", *[F.col(c).alias(f"own_{c}") for c in ("key", "latitude", "longitude")])
    apart = distance_km(F.col("own_latitude"), F.col("own_longitude"), F.col("latitude"), F.col("longitude"))
    others = placed.join(bounded_broadcast(materialize(alone, "lone-businesses")), "cp").where("key <> own_key")
    nearest = others.groupBy("own_key", "cp", "own_latitude", "own_longitude").agg(F.min(apart).alias("nearest_km"))
    far = nearest.where(F.col("nearest_km") > least_km).toDF("key", "cp", "latitude", "longitude", "nearest_km")
    return far.unionByName(known.where(~possible).withColumn("nearest_km", F.lit(None).cast("double")))


def estimated_positions(coordinates: DataFrame) -> DataFrame:
    """``key, cp, latitude, longitude, neighbours`` for each business without
    coordinates: the medians of its postcode's latitudes and longitudes, each
    on its own, and the number of businesses they come from.

    Without neighbours or with an unknown postcode both are null.  The middle
    values are found by rank, so no task gathers a large postcode.
    """
    rows = materialize(coordinates.select("key", "cp", "latitude", "longitude"), "business-coordinates")
    has_both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    known = rows.where(has_both & (F.col("cp") != UNKNOWN_POSTCODE))
    found = known.groupBy("cp").agg(F.count(F.lit(1)).alias("neighbours"))
    for axis in ("latitude", "longitude"):
        ranked = with_rank(known.select("cp", axis), [axis], "place", group=["cp"])
        sizes = found.select("cp", "neighbours")
        middle = F.floor((F.col("neighbours") + 1) / 2), F.floor((F.col("neighbours") + 2) / 2)
        between = ranked.join(sizes, "cp").where(F.col("place").isin(*middle))
        found = found.join(between.groupBy("cp").agg(F.avg(axis).alias(axis)), "cp")
    missing = rows.where(~has_both).select("key", "cp").join(found, "cp", "left")
    return missing.select("key", "cp", "latitude", "longitude", F.coalesce("neighbours", F.lit(0)).cast("long").alias("neighbours"))
