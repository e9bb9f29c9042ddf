"""Data-quality, coverage and provenance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import attributes as attrs_ops
from ..operators import geography, merge, profiling
from ..operators.coverage import sorted_extract_lines
from ..sources.sinks import write_sorted_extracts
from ..sources.tables import LISTING_FIELDS, read_table
from .inputs import merge_inputs, repaired_entities


def field_fill_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.field_fill_rates(read_table(spark, base_dir, "extract_listings"))


def city_postcode_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.city_postcode_mismatch(
        merge_inputs(spark, base_dir).keyed, read_table(spark, base_dir, "geo_nodes")
    )


def shared_phone_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.shared_phone_names(merge_inputs(spark, base_dir).keyed)


def website_host_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.website_host_counts(merge_inputs(spark, base_dir).keyed_attributes())


def email_domain_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.email_domain_counts(merge_inputs(spark, base_dir).keyed_attributes())


def name_keyed_namesakes(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.name_keyed_namesakes(merge_inputs(spark, base_dir).keyed)


def exact_duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.exact_duplicate_lines(read_table(spark, base_dir, "extract_listings"))


def duplicate_listing_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.duplicate_listing_groups(merge_inputs(spark, base_dir).keyed)


def top_merge_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.top_merge_keys(merge_inputs(spark, base_dir).keyed)


def _provenance(spark, base_dir):
    m = merge_inputs(spark, base_dir)
    return m, merge.entity_sources(m.keyed, m.entities(), m.sources)


def source_overlap_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.source_overlap_pairs(_provenance(spark, base_dir)[1])


def source_exclusive_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    m, prov = _provenance(spark, base_dir)
    return profiling.source_exclusive_entities(prov, m.sources)


def field_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.field_conflicts(merge_inputs(spark, base_dir).keyed)


def postcode_repair_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    m = merge_inputs(spark, base_dir)
    lines = geography.line_repair(m.keyed, read_table(spark, base_dir, "geo_nodes"))
    return profiling.postcode_repair_summary(lines, m.sources)


def orphan_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    m = merge_inputs(spark, base_dir)
    return profiling.orphan_attributes(m.keyed_attributes(), m.keyed)


def unmapped_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    m = merge_inputs(spark, base_dir)
    dictionary = read_table(spark, base_dir, "category_dictionary")
    return profiling.unmapped_categories(
        attrs_ops.business_categories(m.keyed_attributes()), attrs_ops.cleaned_dictionary(dictionary)
    )


def category_counts_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    m = merge_inputs(spark, base_dir)
    rollup = attrs_ops.category_rollup(m.keyed_attributes(), read_table(spark, base_dir, "category_dictionary"))
    return profiling.category_counts_by_department(rollup, repaired_entities(spark, base_dir, m))


def attribute_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.attribute_type_mix(read_table(spark, base_dir, "extract_attributes"))


def geocode_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.geocode_outcomes(read_table(spark, base_dir, "geocode_replies"))


def harvest_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    from ..operators.coverage import harvest_counts as counts

    return counts(read_table(spark, base_dir, "extract_listings"))


def sorted_extract_order(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Position of every listing line in its sorted extract.  With ``out_dir``
    the sorted extracts are written there too."""
    lines = sorted_extract_lines(read_table(spark, base_dir, "extract_listings"), LISTING_FIELDS)
    if out_dir:
        write_sorted_extracts(lines, out_dir)
    return lines.select("source_file", "rank", "id", "name")
