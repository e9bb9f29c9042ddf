"""A stored entity table kept up to date as extract files arrive.

The store holds logs below its root folder, each written one batch at a time
into its own ``batch_id=N`` sub-folder:

* ``entities`` – the businesses whose keys a batch touched, merged from their
  stored rows and the batch's lines;
* ``ids``      – the smallest id of each business in each extract file;
* ``sources``  – the numbers of the extract files;
* ``applied``  – the parts of files a batch applied, written last, so a batch that
  stopped half-way is redone under the same id and a finished file is
  skipped when offered again.

Every field of a business is a maximum, so merging its stored row with new
lines gives the same as merging all its lines again.  Old lines are neither kept
nor read: a batch costs its own lines and the businesses they touch, also for a
switchboard number with very many lines.  The result equals a full merge of all
files, whatever the split into batches or their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.merge import merged_fields
from ..sources.extracts import keyed_listings, qualify_id
from ..sources.tables import ENTITY_FIELDS, materialize
from . import upsert_log


# Stored businesses are partitioned by a hash bucket of their key, so merging
# the keys of one batch reads only the buckets that batch touches.  A store
# keeps the bucket count it was created with (in its ``layout`` table).
DEFAULT_KEY_BUCKETS = 64


class EntityStore:
    def __init__(self, spark: SparkSession, root: str, key_buckets: int = DEFAULT_KEY_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        layout = upsert_log.read_log(spark, f"{self.root}/layout")
        if layout is None:
            spark.createDataFrame([(key_buckets,)], "key_buckets int").write.parquet(f"{self.root}/layout")
            self.key_buckets = key_buckets
        else:
            self.key_buckets = int(layout.first()["key_buckets"])

    def _bucket(self, key) -> F.Column:
        return F.pmod(F.xxhash64(key), F.lit(self.key_buckets)).cast("int")

    def _log(self, name: str) -> DataFrame | None:
        return upsert_log.read_log(self.spark, f"{self.root}/{name}")

    def applied_parts(self, batch_id: int) -> DataFrame:
        """The parts that other batches applied.  A batch that is run again under
        its own id does all its work again."""
        log = self._log("applied")
        if log is None:
            return self.spark.createDataFrame([], "part string")
        return log.where(F.col("batch_id") != batch_id).select("part").distinct()

    def apply(self, lines: DataFrame, sources: DataFrame, batch_id: int) -> None:
        """Upserts the businesses touched by new extract lines.

        ``lines`` are raw listing lines (``source_file`` and the 22 fields);
        ``sources`` numbers all extract pairs.  ``lines`` may name in ``part``
        what of an extract file they are; without it they are whole files.
        Parts already applied are skipped, so applying them twice changes
        nothing.
        """
        if "part" not in lines.columns:
            lines = lines.withColumn("part", F.col("source_file"))
        new = lines.join(self.applied_parts(batch_id), "part", "left_anti")
        files = F.broadcast(sources.select("source_id", F.col("path_a").alias("source_file")))
        keyed = keyed_listings(new, sources).withColumn("bucket", self._bucket(F.col("key"))).join(files, "source_id")
        upsert_log.write_batch(files, f"{self.root}/sources", batch_id)
        own = F.min(F.regexp_replace("id", "^[0-9]+-", "")).alias("own")
        arrived = materialize(keyed.groupBy("bucket", "key", "source_file").agg(own, *merged_fields()), "arrived-businesses")
        upsert_log.write_batch(arrived.select("key", "source_file", "own"), f"{self.root}/ids", batch_id)
        rows = arrived.select("bucket", *ENTITY_FIELDS)
        stored = self._log("entities")
        if stored is not None:
            # Joining on the partition column lets dynamic partition pruning skip
            # the buckets this batch did not touch.
            touched = rows.select("bucket", "key").distinct()
            before = stored.where(F.col("batch_id") < batch_id).join(touched, ["bucket", "key"], "left_semi")
            rows = rows.unionByName(before.select("bucket", *ENTITY_FIELDS))
        merged = rows.groupBy("bucket", "key").agg(*merged_fields()).withColumn("seq", F.lit(batch_id))
        # Written aside first: the target may be read while a batch is redone.
        merged = materialize(merged, "merged-businesses")
        merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/entities/batch_id={batch_id}")
        parts = new.select("part").distinct()
        upsert_log.write_batch(parts, f"{self.root}/applied", batch_id)

    def entities(self) -> DataFrame:
        log = self._log("entities")
        if log is None:
            return self.spark.createDataFrame([], ", ".join(f"{c} string" for c in ENTITY_FIELDS))
        merged = upsert_log.latest_by(log, ["key"], F.col("seq"), ENTITY_FIELDS[2:])
        return merged.join(self._ids(), "key").select(*ENTITY_FIELDS)

    def _ids(self) -> DataFrame:
        """``key, id`` under the newest numbering of the extract pairs, which
        a file that arrives later may have changed."""
        numbering = self._log("sources")
        newest = numbering.agg(F.max("batch_id")).first()[0]
        numbering = numbering.where(F.col("batch_id") == newest).select("source_file", "source_id")
        first = self._log("ids").groupBy("key", "source_file").agg(F.min("own").alias("own"))
        return first.join(F.broadcast(numbering), "source_file").groupBy("key").agg(F.min(qualify_id(F.col("source_id"), F.col("own"))).alias("id"))

    def next_batch_id(self) -> int:
        log = self._log("applied")
        if log is None:
            return 0
        last = log.agg(F.max("batch_id")).first()[0]
        return 0 if last is None else int(last) + 1


def stream_files_into(
    store: EntityStore, landing: str, sources: DataFrame, checkpoint_dir: str, files_per_batch: int = 1
) -> None:
    """Applies extract lines landing in ``landing`` (Parquet; an extract file
    may arrive in several) to the store as a stream, ``files_per_batch`` at a time.
    The stream's checkpoint records consumed files, so a restart does not
    reapply them; the store's own applied-file log guards replays too."""
    spark = store.spark
    # The source numbering is read by every batch: write it once.
    sources = materialize(sources, "stream-sources")
    schema = spark.read.option("recursiveFileLookup", "true").parquet(landing).schema
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
        .select("*", F.col("_metadata.file_path").alias("part"))
    )
    upsert_log.run_to_end(stream, lambda df, bid: store.apply(df, sources, bid), checkpoint_dir)
