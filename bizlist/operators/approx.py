"""One-pass estimates over listing lines and stored pages.

* Distinct businesses per département: HyperLogLog sketches (Spark's
  DataSketches ``hll_sketch_agg``), exact while a sketch is small and within
  about 1% (lgK = 14) beyond.  Sketches merge, so per-file sketches can be
  kept and unioned later.
* Heavy merge keys: a Misra–Gries summary per task, built from Arrow
  batches and merged by summing; at most ``counters`` rows per task reach
  the shuffle, and every count is low by at most ``rows / (counters + 1)``.
* Page-size quantiles: ``percentile_approx`` with a rank error of 1/accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold, strip_ws
from ..sources.extracts import merge_key
from ..sources.tables import LISTING_FIELDS


def valid_lines(listings: DataFrame) -> DataFrame:
    """Lines with no NULL field that are not stray header lines."""
    ok = listings
    for c in LISTING_FIELDS:
        ok = ok.where(F.col(c).isNotNull())
    header = F.lit(True)
    for c in LISTING_FIELDS:
        header = header & (F.col(c) == c.upper())
    return ok.where(~header)


def line_identity(df: DataFrame) -> F.Column:
    return fold(merge_key(F.col("tel1"), F.col("tel2"), F.col("name")))


def distinct_entities_by_department(listings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct business identities per postcode département."""
    lines = valid_lines(listings)
    cp = strip_ws("cp")
    dept = F.when(F.length(cp) >= 2, F.substring(cp, 1, 2)).otherwise(F.lit(""))
    # The sketch skips empty strings, and '' is a real identity (no phone,
    # no name): every identity gets a one-character prefix.
    keyed = lines.select(dept.alias("department"), F.concat(F.lit("#"), line_identity(lines)).alias("identity"))
    return keyed.groupBy("department").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("identity", lg_k)).cast("double").alias("entities")
    )


def _misra_gries(counters: int):
    """``mapInArrow`` body: a Misra–Gries summary of column ``k`` per task,
    plus one row (``k`` NULL) holding the task's row count."""

    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        summary: dict = {}
        rows = 0
        for batch in batches:
            col = batch.column("k")
            rows += len(col)
            vc = pc.value_counts(col)
            for value, count in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
                summary[value] = summary.get(value, 0) + count
            if len(summary) > counters:
                # Subtract the (counters+1)-th largest count from all and
                # keep the positive ones: the standard mergeable reduction.
                cut = sorted(summary.values(), reverse=True)[counters]
                summary = {k: c - cut for k, c in summary.items() if c > cut}
        keys = list(summary.keys()) + [None]
        counts = list(summary.values()) + [rows]
        yield pa.RecordBatch.from_pydict(
            {"k": keys, "n": counts}, schema=pa.schema([("k", pa.string()), ("n", pa.int64())])
        )

    return run


def heavy_merge_keys(listings: DataFrame, min_share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Keys holding at least ``min_share`` of all lines, with estimated share.

    With ``counters = ceil(2 / error)``, each estimate is at most ``error/2``
    below the true share, so reporting estimates at or above
    ``min_share - error/2`` finds every heavy key and no key below
    ``min_share - error``.
    """
    counters = int(2 / error) + 1
    lines = valid_lines(listings)
    keys = lines.select(line_identity(lines).alias("k"))
    partial = keys.mapInArrow(_misra_gries(counters), "k string, n long")
    totals = partial.groupBy("k").agg(F.sum("n").alias("n"))
    all_rows = totals.where(F.col("k").isNull()).select(F.col("n").alias("_total"), F.lit(1).alias("_j"))
    shares = totals.where(F.col("k").isNotNull()).withColumn("_j", F.lit(1)).join(all_rows, "_j")
    est = shares.select(F.col("k").alias("key"), (F.col("n") / F.col("_total")).alias("share"))
    return est.where(F.col("share") >= min_share - error / 2)


def page_size_quantiles(pages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of page length per profile and page kind."""
    kind = F.when(F.col("page_no").isNotNull(), F.lit("result")).otherwise(F.lit("detail"))
    sized = pages.select("profile", kind.alias("kind"), F.length("html").alias("size"))
    q = sized.groupBy("profile", "kind").agg(
        F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select(
        "profile", "kind",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )
