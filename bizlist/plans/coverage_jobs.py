"""National-run jobs: planning, resuming and consolidating searches.

``plan_searches`` and ``resume_pending_searches`` take one search request:
profile, term and location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import coverage
from ..operators import pages as page_ops
from ..sources.tables import read_table


def plan_searches(
    spark: SparkSession, base_dir: str, profile: str = "n118", term: str = "cafés", location: str = "france",
    base_url: str = "", km: int = 0,
) -> DataFrame:
    """Partitions of one search request, as a national run plans them."""
    communes = read_table(spark, base_dir, "search_communes")
    return coverage.plan_searches(spark, communes, profile, term, location, base_url, km)


def plan_pj_searches(spark: SparkSession, base_dir: str, term: str, location: str) -> DataFrame:
    """``pj``: one partition per département; its searches have no address."""
    return plan_searches(spark, base_dir, "pj", term, location)


def plan_mw_searches(spark: SparkSession, base_dir: str, term: str, location: str, base_url: str = "") -> DataFrame:
    """``mw``: one partition per commune."""
    return plan_searches(spark, base_dir, "mw", term, location, base_url)


def plan_n118_searches(
    spark: SparkSession, base_dir: str, term: str, location: str, base_url: str = "", km: int = 0
) -> DataFrame:
    """``n118``: one partition per commune or city district, within ``km``."""
    return plan_searches(spark, base_dir, "n118", term, location, base_url, km)


def resume_pending_searches(
    spark: SparkSession, base_dir: str, profile: str = "n118", term: str = "cafés", location: str = "france",
    base_url: str = "", km: int = 0,
) -> DataFrame:
    """The planned partitions of one search still lacking a completed shard pair."""
    plan = plan_searches(spark, base_dir, profile, term, location, base_url, km)
    return coverage.pending_partitions(plan, read_table(spark, base_dir, "shard_log"))


def consolidate_shard_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = read_table(spark, base_dir, "stored_pages")
    result = page_ops.result_page_fields(pages)
    detail = page_ops.detail_page_fields(pages)
    numbered = page_ops.number_listings(
        result, page_ops.detail_links(result), page_ops.validate_detail_pages(detail), pages
    )
    return coverage.consolidate_shard_ids(numbered)


def harvest_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start, end and partitions of each uninterrupted run in the shard log."""
    return coverage.harvest_sessions(read_table(spark, base_dir, "shard_log"))
