"""Business links matched with the detail pages fetched for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.pages import link_urls
from . import upsert_log

WAIT = "24 hours"
"""How long after its result page a detail page may be fetched."""

SCHEMA = "page_id long, pos int, detail_page_id long, profile string, url string, wait_seconds long"


def link_arrivals(spark: SparkSession, base_dir: str, state_dir: str, max_files: int | None = None, max_delay: str | None = None) -> DataFrame:
    """``page_id, pos, detail_page_id, profile, url, wait_seconds``: every link
    of a result page with each page of its address fetched in the 24 hours after.

    Pages may arrive in any order.  Without ``max_delay`` (such as ``2 days``)
    every page is remembered for good.  With it, a page that is older by more
    than that than the newest one may be missed, and pages that nothing can
    match any more are forgotten.  Calling again with the same ``state_dir``
    resumes: each batch writes its own part of the result once.
    """

    def pages() -> DataFrame:
        stored = upsert_log.table_stream(spark, base_dir, "stored_pages", max_files)
        return stored.withWatermark("fetched_at", max_delay) if max_delay else stored

    results = pages().where("page_no is not null").withColumn("links", link_urls())
    links = results.select("page_id", "profile", F.col("fetched_at").alias("linked_at"), F.posexplode("links").alias("pos", "url")).where("url is not null")
    details = pages().where("page_no is null").select(
        F.col("page_id").alias("detail_page_id"), F.col("profile").alias("_profile"), F.col("url").alias("_url"), "fetched_at"
    )
    in_time = (F.col("fetched_at") >= F.col("linked_at")) & (F.col("fetched_at") <= F.col("linked_at") + F.expr(f"interval {WAIT}"))
    met = links.join(details, (F.col("profile") == F.col("_profile")) & (F.col("url") == F.col("_url")) & in_time)
    wait = F.floor((F.unix_micros("fetched_at") - F.unix_micros("linked_at")) / 1_000_000)
    found = met.select("page_id", "pos", "detail_page_id", "profile", "url", wait.cast("long").alias("wait_seconds"))
    log_dir = f"{state_dir}/log"
    upsert_log.run_to_end(found, lambda batch, batch_id: upsert_log.write_batch(batch, log_dir, batch_id), f"{state_dir}/checkpoint")
    log = upsert_log.read_log(spark, log_dir)
    return spark.createDataFrame([], SCHEMA) if log is None else log.drop("batch_id")
