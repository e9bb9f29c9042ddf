"""Jobs over stored pages: classification, links, extraction and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import pages as ops
from ..operators import records
from ..sources import sinks
from ..sources.tables import LISTING_FIELDS, fresh_dir, materialize, read_table


def _pages(spark, base_dir):
    return read_table(spark, base_dir, "stored_pages")


def classify_result_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    status = ops.classify_result_pages(ops.result_page_fields(_pages(spark, base_dir)))
    return status.select("page_id", "profile", "status", "result_count_text")


def extract_detail_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.detail_links(ops.result_page_fields(_pages(spark, base_dir)))


def extract_next_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.next_pages(ops.result_page_fields(_pages(spark, base_dir)))


def validate_detail_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.validate_detail_pages(ops.detail_page_fields(_pages(spark, base_dir)))


def extract_company_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.company_facts(ops.detail_page_fields(_pages(spark, base_dir)))


def extract_pj_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.pj_phones(ops.detail_page_fields(_pages(spark, base_dir)))


def extract_detail_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.identity(ops.detail_page_fields(_pages(spark, base_dir)))


def extract_detail_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.detail_categories(ops.detail_page_fields(_pages(spark, base_dir)))


def repair_ocr_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.ocr_emails(read_table(spark, base_dir, "email_captures"))


def number_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = _pages(spark, base_dir)
    result = ops.result_page_fields(pages)
    detail = ops.detail_page_fields(pages)
    return ops.number_listings(result, ops.detail_links(result), ops.validate_detail_pages(detail), pages)


def search_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = _pages(spark, base_dir)
    result = ops.result_page_fields(pages)
    return ops.search_completeness(result, ops.classify_result_pages(result), ops.detail_links(result), pages)


def refetch_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page addresses that the stored searches still lack a good copy of."""
    pages = _pages(spark, base_dir)
    return ops.refetch_queue(ops.result_page_fields(pages), ops.detail_page_fields(pages))


def late_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.late_pages(_pages(spark, base_dir))


def pagination_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.pagination_chains(ops.result_page_fields(_pages(spark, base_dir)))


def _accepted(spark, base_dir):
    """Records of the accepted detail pages, and the numbering of all listings."""
    pages = _pages(spark, base_dir)
    result, detail = ops.result_page_fields(pages), ops.detail_page_fields(pages)
    numbered = ops.number_listings(result, ops.detail_links(result), ops.validate_detail_pages(detail), pages)
    return records.page_records(detail, read_table(spark, base_dir, "email_captures")), numbered


def extract_listing_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing extract lines with the search that each page was stored for."""
    lines = records.with_listing_id(*_accepted(spark, base_dir))
    return lines.select("page_id", "profile", "search", "partition_id", *LISTING_FIELDS)


def listing_extract_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.with_listing_id(*_accepted(spark, base_dir)).select("page_id", *LISTING_FIELDS)


def extract_attribute_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attribute extract lines with the profile of their page."""
    return records.attribute_lines(records.with_listing_id(*_accepted(spark, base_dir)), "page_id", "profile")


def attribute_extract_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.attribute_lines(records.with_listing_id(*_accepted(spark, base_dir)), "page_id")


def _set_rejected_aside(detail: DataFrame, out_dir: str) -> None:
    sinks.write_quarantine(ops.validate_detail_pages(detail).where("not accepted"), f"{out_dir}/rejected-pages")


def write_search_extracts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the A and B extract of every search with stored pages, and the
    rejected detail pages with their reason, below ``out_dir`` (by default a
    new folder below the checkpoint root).  Returns the lines written."""
    out = out_dir or fresh_dir(spark, "search-extracts")
    pages = _pages(spark, base_dir)
    result, detail = ops.result_page_fields(pages), ops.detail_page_fields(pages)
    _set_rejected_aside(detail, out)
    numbered = ops.number_listings(result, ops.detail_links(result), ops.validate_detail_pages(detail), pages)
    found = records.page_records(detail, read_table(spark, base_dir, "email_captures"))
    lines = records.search_extracts(found, numbered).withColumn("record", sinks.quoted_line("fields")).drop("fields")
    lines = materialize(lines, "extract-lines")
    sinks.write_search_extracts(lines, f"{out}/extracts")
    return lines


def catalogue_from_pages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Businesses merged straight from the stored pages.  Rejected detail pages
    are written with their reason below ``out_dir`` (by default a new folder
    below the checkpoint root)."""
    detail = ops.detail_page_fields(_pages(spark, base_dir))
    _set_rejected_aside(detail, out_dir or fresh_dir(spark, "catalogue"))
    found = records.page_records(detail, read_table(spark, base_dir, "email_captures"))
    return records.catalogue(found, read_table(spark, base_dir, "category_dictionary"))
