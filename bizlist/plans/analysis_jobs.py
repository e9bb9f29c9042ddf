"""Estimates, near-duplicate detection, contact clusters and category prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx, category_model, clusters, similarity
from ..operators.attributes import category_rollup
from ..sources.tables import materialize, read_table
from .inputs import merge_inputs, repaired_entities

TEXT_COLUMNS = ["name", "additional"]


def approx_distinct_entities_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.distinct_entities_by_department(read_table(spark, base_dir, "extract_listings"))


def approx_heavy_merge_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.heavy_merge_keys(read_table(spark, base_dir, "extract_listings"))


def approx_page_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.page_size_quantiles(read_table(spark, base_dir, "stored_pages"))


def similar_business_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return similarity.similar_names(repaired_entities(spark, base_dir).select("key", "name", "cp_repaired"))


def transitive_business_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return clusters.connected_clusters(merge_inputs(spark, base_dir).keyed)


def _labelled_and_missing(spark: SparkSession, base_dir: str):
    m = merge_inputs(spark, base_dir)
    entities = m.entities().select("key", *TEXT_COLUMNS)
    cats = category_rollup(m.keyed_attributes(), read_table(spark, base_dir, "category_dictionary"))
    labelled = entities.join(
        cats.where(F.col("categories") != "").select(
            "key", F.split("categories", r"\|").getItem(0).alias("label")
        ),
        "key",
    )
    missing = entities.join(cats.where(F.col("categories") != "").select("key"), "key", "left_anti")
    # Training reads the labelled rows several times (word counts, label
    # counts, vocabulary): write them once instead of re-merging.
    return materialize(labelled, "labelled"), materialize(missing, "unlabelled")


def predict_missing_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled, missing = _labelled_and_missing(spark, base_dir)
    model = category_model.train(labelled, TEXT_COLUMNS)
    return category_model.predict(missing, model, TEXT_COLUMNS)


def category_model_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of the category model and the majority baseline."""
    labelled, _ = _labelled_and_missing(spark, base_dir)
    return category_model.holdout_accuracy(labelled, TEXT_COLUMNS)
