"""Shared building blocks of the jobs: the keyed tables every merge step reads.

Each function takes the session and the folder holding the stored tables and
returns lazy DataFrames; nothing runs until a job's result is written or
collected.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import geography, merge
from ..sources import extracts
from ..sources.tables import ENTITY_FIELDS, materialize, read_table


@dataclass
class MergeInputs:
    listings: DataFrame
    attributes: DataFrame
    sources: DataFrame
    keyed: DataFrame
    written_attributes: DataFrame | None = None
    written_entities: DataFrame | None = None

    def written(self) -> MergeInputs:
        """The same inputs with the keyed lines stored, for runs that read them
        many times."""
        stored = replace(self, sources=materialize(self.sources, "sources"))
        stored.keyed = materialize(extracts.keyed_listings(self.listings, stored.sources), "keyed-listings")
        stored.written_attributes = materialize(stored.keyed_attributes(), "keyed-attributes")
        return stored

    def of_sources(self, condition: str) -> MergeInputs:
        """The inputs from the sources that meet ``condition`` alone, under the
        numbers that they have among all."""
        sources = self.sources.where(condition)
        if self.written_attributes is None:
            return MergeInputs(self.listings, self.attributes, sources, extracts.keyed_listings(self.listings, sources))
        # Ids hold their source's number, so attributes have keys from their own source.
        of = lambda lines: lines.join(F.broadcast(sources.select("source_id")), "source_id", "left_semi")
        return MergeInputs(self.listings, self.attributes, sources, of(self.keyed), of(self.written_attributes))

    def keyed_attributes(self) -> DataFrame:
        if self.written_attributes is not None:
            return self.written_attributes
        return extracts.keyed_attributes(self.attributes, self.sources, self.keyed)

    def entities(self) -> DataFrame:
        if self.written_entities is not None:
            return self.written_entities.select(*ENTITY_FIELDS)
        return merge.merge_entities(self.keyed)


def merge_inputs(spark: SparkSession, base_dir: str, extracts_dir: str | None = None) -> MergeInputs:
    """The keyed tables of the stored extract lines or, with ``extracts_dir``,
    of the raw CSV extracts in that folder."""
    if extracts_dir:
        listings = materialize(extracts.read_extract_folder(spark, extracts_dir, "A"), "listing-lines")
        attributes = materialize(extracts.read_extract_folder(spark, extracts_dir, "B"), "attribute-lines")
    else:
        listings = read_table(spark, base_dir, "extract_listings")
        attributes = read_table(spark, base_dir, "extract_attributes")
    sources = extracts.discover_sources(listings, attributes)
    keyed = extracts.keyed_listings(listings, sources)
    return MergeInputs(listings, attributes, sources, keyed)


def repaired_entities(spark: SparkSession, base_dir: str, m: MergeInputs | None = None) -> DataFrame:
    """Merged businesses with both their merged ``cp`` and ``cp_repaired``.

    Lines are repaired against the geographic tree first, then one
    aggregation takes the collated maximum of both postcodes.
    """
    m = m or merge_inputs(spark, base_dir)
    if m.written_entities is not None:
        return m.written_entities
    geo = read_table(spark, base_dir, "geo_nodes")
    lines = geography.line_repair(m.keyed, geo)
    return merge.merge_entities(lines, repaired_cp="cp_line")
