"""Reading the stored tables and the checkpoint location.

Every job takes the folder that holds the tables as an argument; nothing in
the library names a data folder of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

LISTING_FIELDS = [
    "id", "name", "address", "cp", "city", "creation", "siret", "type", "count",
    "owner", "tel1", "tel2", "tel3", "tel4", "mail", "web1", "web2", "web3",
    "web4", "hours", "business", "additional",
]
"""The 22 positional columns of a listing extract ("A" file), in file order."""

ATTRIBUTE_FIELDS = ["id", "type", "raw", "clean", "flag"]
"""The five positional columns of an attribute extract ("B" file)."""

ENTITY_FIELDS = ["key", "id", "merge_key"] + LISTING_FIELDS[1:]
"""Columns of a merged business: collation key, smallest id, merge key, 21 fields."""


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored table, ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage (written tables) or keep streaming state write
    below it.  When the
    session names none, a local-mode session (one machine) gets a fresh
    scratch folder and a cluster session uses the warehouse folder, which is
    shared storage; the choice is stored back into the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if spark.conf.get("spark.master", "").startswith("local"):
            import tempfile

            root = tempfile.mkdtemp(prefix="bizlist-checkpoints-")
        else:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            root = warehouse.rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def session_setting(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """A session setting that holds for the queries run inside."""
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def materialize(df: DataFrame, purpose: str, codec: str = "snappy") -> DataFrame:
    """Writes ``df`` as Parquet below the checkpoint root and reads it back.

    This cuts lineage in a single pass (``checkpoint()`` computes its input
    twice), keeps columnar pruning for later reads and gives the optimizer
    the table's real size.  The folder is new for every call.  ``codec`` names
    the compression: ``zstd`` takes less disk and more time than the default.
    """
    path = fresh_dir(df.sparkSession, purpose)
    # Spark then removes a query's shuffle files as soon as it ends.
    with session_setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path, compression=codec)
    return df.sparkSession.read.parquet(path)
