"""The directory export: item fields, slugs, coordinates and the item table.

Every step works on one row per business (or per business and location)
and joins the per-business rollups by key: one aggregation and one join each.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import format_address, geo_tags, geocode_query, is_hit, reply_fields
from ..functions.text import WS_RUN, clean_field, fold, slugify
from .geography import bounded_broadcast
from .ordering import with_rank

DAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
# Two-letter day codes of the opening-hours entries, Monday first.
DAY_CODES = ["Mo", "Tu", "We", "Th", "Fr", "Sa", "Su"]


def opening_hours(hours: Column | str) -> list[Column]:
    """Seven columns of time ranges, Monday to Sunday.

    ``hours`` is pipe-joined.  An entry counts when it starts with a day
    code, whitespace and ``HH:MM-HH:MM``; anything after the range is
    ignored.  A day's ranges are joined with a space in input order.
    """
    hours = F.col(hours) if isinstance(hours, str) else hours
    entries = F.split(hours, r"\|", -1)
    cols = []
    for name, code in zip(DAYS, DAY_CODES):
        pattern = "^" + code + WS_RUN + r"(\d\d:\d\d-\d\d:\d\d)"
        ranges = F.transform(entries, _extractor(pattern))
        found = F.array_join(F.array_remove(ranges, ""), " ")
        cols.append(F.when(~F.contains(hours, F.lit(code)), "").otherwise(found).alias(name))
    return cols


def _extractor(pattern: str):
    return lambda e: F.regexp_extract(e, pattern, 1)


def opening_hours_by_day(entities: DataFrame) -> DataFrame:
    return entities.select("key", *opening_hours("hours"))


def latest_replies(replies: DataFrame) -> DataFrame:
    """The reply that stands for each query: the latest fetch, then the
    smallest HTTP status, then the smallest body (NULL first).

    Returns ``query, http_status, fetched_at, body, hit, latitude, longitude``.
    The pick is a minimum over one struct, aggregated map-side, so a query
    answered many times costs one row per map task in the shuffle.
    """
    pick = F.struct(
        (-F.unix_micros("fetched_at")).alias("t"),
        F.col("http_status").alias("http_status"),
        F.col("body").isNotNull().alias("has_body"),
        F.col("body").alias("body"),
        F.col("fetched_at").alias("fetched_at"),
    )
    best = replies.groupBy("query").agg(F.min(pick).alias("r"))
    fields = reply_fields(F.col("r.body"))
    hit = is_hit(F.col("r.http_status"), fields)
    return best.select(
        "query",
        F.col("r.http_status").alias("http_status"),
        F.col("r.fetched_at").alias("fetched_at"),
        F.col("r.body").alias("body"),
        hit.alias("hit"),
        F.when(hit, fields["lat"]).alias("latitude"),
        F.when(hit, fields["lng"]).alias("longitude"),
    )


def item_coordinates(entities: DataFrame, replies: DataFrame) -> DataFrame:
    """Export address, geocoder query and coordinates per business.

    ``entities`` carries ``cp_repaired``.  Returns ``key, address, query,
    latitude, longitude, streetview``.
    """
    addressed = entities.select(
        "key", format_address(F.col("address"), F.col("cp_repaired"), F.col("city")).alias("address")
    ).withColumn("query", geocode_query("address"))
    best = latest_replies(replies).select("query", "hit", "latitude", "longitude")
    joined = addressed.join(best, "query", "left")
    return joined.select(
        "key",
        "address",
        "query",
        F.col("latitude").cast("double"),
        F.col("longitude").cast("double"),
        F.when(F.col("hit"), F.lit("1")).otherwise(F.lit("0")).alias("streetview"),
    )


def item_geo_tags(coords: DataFrame) -> DataFrame:
    hits = coords.where(F.col("streetview") == "1")
    return hits.select("key", geo_tags(F.col("query"), F.col("latitude"), F.col("longitude")).alias("tags"))


def assign_slugs(entities: DataFrame, pure: bool = False) -> DataFrame:
    """A post name per business: namesakes get the postcode, then a counter.

    Within one bare slug, rows are ordered by collated name, repaired
    postcode and id.  The first gets the bare slug; the first later row of
    each postcode slug gets that slug; every other row gets ``bare-n``, with
    one counter ``n`` from 0 per bare slug.  With ``pure``, every row gets
    the bare slug.

    The positions come from range-partitioned ranks, which spread a very
    common or empty name over many tasks.  Returns ``key, post_name``.
    """
    base = entities.select(
        "key",
        slugify("name").alias("bare"),
        slugify(F.concat(F.col("name"), F.lit("-"), F.col("cp_repaired"))).alias("pc"),
        fold("name").alias("_fn"),
        "cp_repaired",
        "id",
    )
    if pure:
        return base.select("key", F.col("bare").alias("post_name"))
    order = ["_fn", "cp_repaired", "id", "key"]
    out = _spread_slug_positions(base, order)
    post = (
        F.when(F.col("rn") == 1, F.col("bare"))
        .when(F.col("k") == 1, F.col("pc"))
        .otherwise(F.concat(F.col("bare"), F.lit("-"), (F.col("n1") - 1).cast("string")))
    )
    return out.select("key", post.alias("post_name"))


def _spread_slug_positions(base: DataFrame, order: list[str]) -> DataFrame:
    """``rn``, ``k`` and ``n1`` of the slug rule from range-partitioned ranks.

    ``rn`` is the position in the bare group; ``k`` the position among the
    group's later rows with the same postcode slug; ``n1`` the running count
    of rows that get a counter.
    """
    pos = with_rank(with_rank(base, order, "rn", group=["bare"]), order, "pos", group=["bare", "pc"])
    first_pc = pos.where(F.col("rn") == 1).select("bare", F.col("pc").alias("_first_pc"))
    k = pos.join(first_pc, "bare", "left").withColumn(
        "k",
        F.when(F.col("rn") == 1, F.lit(None)).otherwise(
            F.col("pos") - F.when(F.col("pc") == F.col("_first_pc"), 1).otherwise(0)
        ),
    )
    k = k.withColumn("_counted", (F.col("rn") > 1) & (F.col("k") > 1))
    counted = with_rank(k.where("_counted"), order, "n1", group=["bare"]).select("key", "n1")
    return k.join(counted, "key", "left")


def post_date(as_of: _dt.datetime) -> Column:
    """The run time minus one day, ``yyyy-MM-dd HH:mm:ss``, equal on every row."""
    return F.lit((as_of - _dt.timedelta(days=1)).strftime("%Y-%m-%d %H:%M:%S"))


def item_text_columns(as_of: _dt.datetime, no_text: bool = False) -> list[Column]:
    """Title, status, content, excerpt and date columns of an item, from the
    business's ``name`` and ``additional``."""
    content = F.lit("") if no_text else clean_field("additional")
    excerpt = F.lit("") if no_text else clean_field(F.substring("additional", 1, 100))
    return [
        clean_field("name").alias("post_title"),
        F.lit("publish").alias("post_status"),
        content.alias("post_content"),
        excerpt.alias("post_excerpt"),
        post_date(as_of).alias("post_date"),
    ]


def item_text_fields(entities: DataFrame, as_of: _dt.datetime, no_text: bool = False) -> DataFrame:
    """Title, status, content, excerpt and date of each exported item."""
    return entities.select("key", *item_text_columns(as_of, no_text))


def attach_locations(entities: DataFrame, slugs: DataFrame) -> DataFrame:
    """Location slug of each business's repaired postcode.

    A postcode named by several geo rows gives several rows; a postcode with
    none gives one row with ''.  Returns ``key, location_slug``.
    """
    geo = slugs.select(F.col("id").alias("cp_repaired"), F.col("slug").alias("location_slug"))
    joined = entities.select("key", "cp_repaired").join(bounded_broadcast(geo), "cp_repaired", "left")
    return joined.select("key", F.coalesce("location_slug", F.lit("")).alias("location_slug"))


def export_order(located: DataFrame, entities: DataFrame) -> DataFrame:
    """Rank of each (business, location) row in the item export."""
    rows = located.join(entities.select("key", "name", "id", "cp_repaired"), "key")
    ranked = with_rank(rows, [fold("name"), F.col("cp_repaired"), F.col("id"), F.col("location_slug")])
    return ranked.select("key", "location_slug", "rank")
