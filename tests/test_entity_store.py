"""The stored entity table equals a full merge whatever the batch split,
order or replays."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bizlist.operators.merge import merge_entities
from bizlist.sources.extracts import discover_sources, keyed_listings
from bizlist.streaming.entities import EntityStore, stream_files_into

from compare import rows_of


def _inputs(spark, base):
    listings = spark.read.parquet(os.path.join(base, "extract_listings.parquet"))
    attributes = spark.read.parquet(os.path.join(base, "extract_attributes.parquet"))
    sources = discover_sources(listings, attributes)
    return listings, sources


def test_batches_in_any_order(spark, small_dir, tmp_path):
    listings, sources = _inputs(spark, small_dir)
    full = merge_entities(keyed_listings(listings, sources))
    ids = [r.source_id for r in sources.collect()]
    store = EntityStore(spark, str(tmp_path / "store"))
    late = [i for i in ids if i % 2 == 1]
    early = [i for i in ids if i % 2 == 0]
    for batch_id, chosen in enumerate([late, early, late]):
        files = sources.where(F.col("source_id").isin(chosen)).select(F.col("path_a").alias("source_file"))
        store.apply(listings.join(files, "source_file", "left_semi"), sources, batch_id)
        if batch_id == 1:  # a finished batch run again under its own id
            store.apply(listings.join(files, "source_file", "left_semi"), sources, batch_id)
    assert rows_of(store.entities().collect()) == rows_of(full.select(*store.entities().columns).collect())


def test_stream_of_files(spark, odd_dir, tmp_path):
    listings, sources = _inputs(spark, odd_dir)
    landing = str(tmp_path / "landing")
    for i, r in enumerate(sources.orderBy(F.col("source_id").desc()).collect()):
        listings.where(F.col("source_file") == r.path_a).write.parquet(f"{landing}/f{i}")
    store = EntityStore(spark, str(tmp_path / "store"))
    checkpoint = str(tmp_path / "ckpt")
    stream_files_into(store, landing, sources, checkpoint)
    stream_files_into(store, landing, sources, checkpoint)
    full = merge_entities(keyed_listings(listings, sources))
    assert rows_of(store.entities().collect()) == rows_of(full.select(*store.entities().columns).collect())


def test_parts_of_files_and_a_new_numbering(spark, small_dir, tmp_path):
    listings, sources = _inputs(spark, small_dir)
    full = merge_entities(keyed_listings(listings, sources))
    landing = str(tmp_path / "landing")
    listings.repartition(3, "id").write.parquet(landing)
    reversed_numbers = sources.withColumn("source_id", sources.select(F.max("source_id")).first()[0] - F.col("source_id"))
    store = EntityStore(spark, str(tmp_path / "store"))
    store.apply(listings.where("id < '3'").withColumn("part", F.lit("early")), reversed_numbers, 1000)
    late = EntityStore(spark, str(tmp_path / "late"))
    stream_files_into(late, landing, sources, str(tmp_path / "ckpt"))
    assert rows_of(late.entities().collect()) == rows_of(full.select(*late.entities().columns).collect())
    store.apply(listings.where("not id < '3'").withColumn("part", F.lit("rest")), sources, 1001)
    assert rows_of(store.entities().collect()) == rows_of(full.select(*store.entities().columns).collect())
