"""Jobs of the merge run: load, key, merge and trace provenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import merge, provenance
from ..operators.ordering import with_rank
from ..sources import extracts
from ..sources.tables import ENTITY_FIELDS
from .inputs import MergeInputs, merge_inputs, repaired_entities


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Makes ``df`` queryable from SQL under ``name`` for this session."""
    df.createOrReplaceTempView(name)
    return df


def discover_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_inputs(spark, base_dir).sources


def load_keyed_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed listing lines (malformed lines set aside), published as ``keyed_listings``."""
    return publish_view(merge_inputs(spark, base_dir).keyed, "keyed_listings")


def quarantine_extract_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    m = merge_inputs(spark, base_dir)
    return publish_view(extracts.quarantine_lines(m.listings, m.attributes, m.sources), "quarantined_lines")


def keyed_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_view(merge_inputs(spark, base_dir).keyed_attributes(), "keyed_attributes")


def merge_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged businesses, published as the ``entities`` view."""
    return publish_view(merge_inputs(spark, base_dir).entities().select(*ENTITY_FIELDS), "entities")


def branch_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged businesses, with the branches behind a shared key kept apart."""
    return merge.branch_catalogue(merge_inputs(spark, base_dir).keyed)


def dedupe_per_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge.dedupe_per_source(merge_inputs(spark, base_dir).keyed)


def entity_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    m = merge_inputs(spark, base_dir)
    return merge.entity_sources(m.keyed, m.entities(), m.sources)


def source_labels(m: MergeInputs) -> list[str]:
    """The labels of the sources by number: one for each extract pair."""
    return [r["label"] for r in m.sources.orderBy("source_id").select("label").collect()]


def origin_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Origin file rows: the entity columns, one ``X`` flag column per source
    label, and ``rank``, the row's position in the merged file's order."""
    m = merge_inputs(spark, base_dir)
    labels = source_labels(m)
    rows = provenance.origin_rows(m.entities(), provenance.source_sets(m.keyed), len(labels))
    ranked = with_rank(rows, merge.merged_file_order())
    flags = [F.col("flags")[i].alias(label) for i, label in enumerate(labels)]
    return ranked.select("id", "merge_key", "name", "address", "cp", *flags, "rank")


def source_combinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many merged businesses each exact set of sources lists."""
    return provenance.source_combinations(provenance.source_sets(merge_inputs(spark, base_dir).keyed))


def merged_file_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position of every merged business in the merged file: département
    (first two postcode characters), collated name, then id."""
    ranked = with_rank(merge_inputs(spark, base_dir).entities(), merge.merged_file_order())
    return ranked.select("key", "id", "rank")


def merge_recap(spark: SparkSession, base_dir: str) -> DataFrame:
    from ..operators.publish import item_coordinates
    from ..sources.tables import read_table

    m = merge_inputs(spark, base_dir)
    entities = m.entities()
    coords = item_coordinates(repaired_entities(spark, base_dir, m), read_table(spark, base_dir, "geocode_replies"))
    return merge.merge_recap(m.sources, m.keyed, entities, coords)


def repair_postcodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return repaired_entities(spark, base_dir).select("key", "cp", "cp_repaired")
