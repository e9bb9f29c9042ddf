"""Jobs of the directory export: geography, rollups and the item table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import format_address, geo_tags, geocode_query, plain_decimal
from ..functions.text import clean_field, fold
from ..operators import attributes as attrs_ops
from ..operators import geography, profiling, publish
from ..operators.ordering import with_rank
from ..sources.tables import materialize, read_table
from .inputs import MergeInputs, merge_inputs, repaired_entities
from .merge_jobs import publish_view

# Run time the item dates are computed from when a job is not given one.
DEFAULT_AS_OF = _dt.datetime(2026, 8, 1, 0, 0, 0)


def geo_slugs(spark: SparkSession, base_dir: str) -> DataFrame:
    return geography.geo_slugs(read_table(spark, base_dir, "geo_nodes"))


def geo_ancestor_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return geography.ancestor_paths(read_table(spark, base_dir, "geo_nodes"))


def export_locations(spark: SparkSession, base_dir: str, m: MergeInputs | None = None) -> DataFrame:
    """Location rows, published as the ``locations`` view."""
    slugs = geography.geo_slugs(read_table(spark, base_dir, "geo_nodes"))
    # The used postcodes (at most one per geo id) feed three lookups: write
    # them once rather than merging three times.
    used = materialize(repaired_entities(spark, base_dir, m).select("cp_repaired").distinct(), "used-postcodes")
    return publish_view(geography.used_locations(slugs, used), "locations")


def phone_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return attrs_ops.phone_rollup(merge_inputs(spark, base_dir).keyed_attributes())


def category_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    m = merge_inputs(spark, base_dir)
    return attrs_ops.category_rollup(m.keyed_attributes(), read_table(spark, base_dir, "category_dictionary"))


def website_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return attrs_ops.website_rollup(merge_inputs(spark, base_dir).keyed_attributes())


def social_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return attrs_ops.social_links(merge_inputs(spark, base_dir).keyed_attributes())


def refresh_category_map(spark: SparkSession, base_dir: str, m: MergeInputs | None = None) -> DataFrame:
    m = m or merge_inputs(spark, base_dir)
    refreshed = attrs_ops.refresh_category_map(
        m.keyed_attributes(), read_table(spark, base_dir, "category_dictionary"), m.entities()
    )
    ranked = with_rank(refreshed, ["category_from"])
    return ranked.select("category_from", "category_to", "rank")


def category_map_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    return attrs_ops.category_closure(read_table(spark, base_dir, "category_dictionary"))


def opening_hours_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish.opening_hours_by_day(merge_inputs(spark, base_dir).entities())


def item_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish.item_coordinates(
        repaired_entities(spark, base_dir), read_table(spark, base_dir, "geocode_replies")
    )


def geocode_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geocoding queries for which the item export lacks coordinates."""
    replies = publish.latest_replies(read_table(spark, base_dir, "geocode_replies"))
    return profiling.geocode_requests(item_coordinates(spark, base_dir), replies)


def item_geo_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish.item_geo_tags(item_coordinates(spark, base_dir))


def assign_item_slugs(spark: SparkSession, base_dir: str, pure: bool = False) -> DataFrame:
    return publish.assign_slugs(repaired_entities(spark, base_dir), pure=pure)


def attach_item_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    slugs = geography.geo_slugs(read_table(spark, base_dir, "geo_nodes"))
    return publish.attach_locations(repaired_entities(spark, base_dir), slugs)


def item_export_order(spark: SparkSession, base_dir: str) -> DataFrame:
    entities = repaired_entities(spark, base_dir)
    slugs = geography.geo_slugs(read_table(spark, base_dir, "geo_nodes"))
    return publish.export_order(publish.attach_locations(entities, slugs), entities)


def item_text_fields(
    spark: SparkSession, base_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF, no_text: bool = False
) -> DataFrame:
    return publish.item_text_fields(merge_inputs(spark, base_dir).entities(), as_of, no_text)


ITEM_COLUMNS = [
    "post_name", "post_title", "post_status", "post_content", "post_excerpt", "post_author",
    "post_parent", "post_date", "comment_status", "ping_status", "post_image", "ait-items",
    "ait-locations", "subtitle", "featuredItem", "headerImage", "headerHeight", "address",
    "latitude", "longitude", "streetview", "telephone", "telephoneAdditional@number", "email",
    "showEmail", "contactOwnerBtn", "web", "webLinkLabel", "displayOpeningHours",
    "openingHoursMonday", "openingHoursTuesday", "openingHoursWednesday", "openingHoursThursday",
    "openingHoursFriday", "openingHoursSaturday", "openingHoursSunday", "openingHoursNote",
    "displaySocialIcons", "socialIconsOpenInNewWindow", "socialIcons@icon", "socialIcons@link",
    "displayGallery", "gallery@title", "gallery@image", "displayFeatures", "features@icon",
    "features@text", "features@desc",
]
"""The 48 columns of the directory item file, in file order."""

TEXT_COLUMNS = {
    "post_title", "post_content", "post_excerpt", "ait-items", "address", "telephone", "telephoneAdditional@number",
    "email", "web", "gallery@title",
}
"""Those that hold free text.  The others are slugs, numbers, dates and times,
which the field cleaning leaves as they are."""


def export_items(
    spark: SparkSession,
    base_dir: str,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    no_text: bool = False,
    pure_slugs: bool = False,
    geocode: bool = True,
    m: MergeInputs | None = None,
) -> DataFrame:
    """The item table: ``key``, ``rank`` (file order) and the 48 item columns.

    One row per business and location slug (a postcode shared by two places
    exports the business twice).  Every rollup is one aggregation joined by
    key; every text gets the field cleaning, once.
    """
    m = m or merge_inputs(spark, base_dir)
    # Every column family below reads the merged businesses or the keyed
    # attributes: write each once below the checkpoint root, which also
    # bounds what a lost executor has to recompute.
    entities = m.written_entities or materialize(repaired_entities(spark, base_dir, m), "item-entities")
    attrs = m.written_attributes or materialize(m.keyed_attributes(), "item-attributes")
    dictionary = read_table(spark, base_dir, "category_dictionary")
    slugs = geography.geo_slugs(read_table(spark, base_dir, "geo_nodes"))
    replies = publish.latest_replies(read_table(spark, base_dir, "geocode_replies"))

    # Row-wise columns of each business, computed in one projection.
    address = format_address(F.col("address"), F.col("cp_repaired"), F.col("city"))
    base = entities.select(
        "key", "id", "name", "mail", "cp_repaired", "additional",
        address.alias("address"),
        *publish.opening_hours("hours"),
    ).withColumn("query", geocode_query("address"))
    base = base.join(replies.select("query", "hit", "latitude", "longitude"), "query", "left")
    base = base.withColumn("streetview", F.when(F.col("hit"), F.lit("1")).otherwise(F.lit("0")))
    base = base.withColumn("tags", geo_tags(F.col("query"), F.col("latitude"), F.col("longitude")))
    base = base.join(attrs_ops.item_rollups(attrs, dictionary), "key", "left")
    base = base.join(publish.assign_slugs(entities, pure=pure_slugs), "key")
    located = base.join(
        geography.bounded_broadcast(slugs.select(F.col("id").alias("cp_repaired"), F.col("slug").alias("location_slug"))),
        "cp_repaired", "left",
    ).withColumn("location_slug", F.coalesce("location_slug", F.lit("")))
    # The file order needs two passes over the rows (sizes, then offsets):
    # write them once so the joins above run once.
    located = materialize(located, "item-rows")
    rows = with_rank(located, [fold("name"), F.col("cp_repaired"), F.col("id"), F.col("location_slug")])
    hit = F.col("streetview") == "1" if geocode else F.lit(False)
    values = {
        "post_name": F.col("post_name"),
        "post_title": F.col("name"),
        "post_status": F.lit("publish"),
        "post_content": F.lit("") if no_text else F.col("additional"),
        "post_excerpt": F.lit("") if no_text else F.substring("additional", 1, 100),
        "post_author": F.lit("1"),
        "post_parent": F.lit("0"),
        "post_date": publish.post_date(as_of),
        "comment_status": F.lit("closed"),
        "ping_status": F.lit("open"),
        "ait-items": F.coalesce("categories", F.lit("")),
        "ait-locations": F.col("location_slug"),
        "featuredItem": F.lit("1"),
        "address": F.col("address"),
        "latitude": F.when(hit, plain_decimal("latitude")).otherwise(F.lit("")),
        "longitude": F.when(hit, plain_decimal("longitude")).otherwise(F.lit("")),
        "streetview": F.when(hit, F.lit("1")).otherwise(F.lit("0")),
        "telephone": F.coalesce("telephone", F.lit("")),
        "telephoneAdditional@number": F.coalesce("telephone_additional", F.lit("")),
        "email": F.col("mail"),
        "showEmail": F.lit("1"),
        "contactOwnerBtn": F.lit("1"),
        "web": F.coalesce("web", F.lit("")),
        "displayOpeningHours": F.lit("1"),
        "openingHoursMonday": F.col("monday"),
        "openingHoursTuesday": F.col("tuesday"),
        "openingHoursWednesday": F.col("wednesday"),
        "openingHoursThursday": F.col("thursday"),
        "openingHoursFriday": F.col("friday"),
        "openingHoursSaturday": F.col("saturday"),
        "openingHoursSunday": F.col("sunday"),
        "displaySocialIcons": F.lit("1"),
        "socialIconsOpenInNewWindow": F.lit("0"),
        "displayGallery": F.lit("0"),
        "gallery@title": F.when(hit, F.col("tags")).otherwise(F.lit("")),
        "displayFeatures": F.lit("0"),
    }
    cols = [(clean_field(values[c]) if c in TEXT_COLUMNS else values.get(c, F.lit(""))).alias(c) for c in ITEM_COLUMNS]
    return rows.select("key", "rank", *cols)
