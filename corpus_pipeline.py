"""From raw documents to packed training sequences, stage by stage.

Each stage takes all documents that the one before kept.  Its result is
written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlist.llm import decontamination, language_id, packing, secret_scan, simhash
from bizlist.llm.jobs import ranks_file
from bizlist.sources.tables import materialize, read_table

LEAST_LANGUAGE_SCORE = 0.1
"""Below this, a text has next to nothing in common with any language."""


def in_a_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in.
    Texts without a letter, null ones too, go."""
    profiles = language_id.learn_profiles(language_id.labelled_sample(docs))
    told = language_id.identify_language(docs.withColumn("_doc", F.struct(*docs.columns)).select("_doc", "text"), profiles)
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return told.where(known).select("_doc.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a written row number, as ids may be missing or repeated."""
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first stored document of each group of near duplicates."""
    numbered = _numbered(docs)
    others = simhash.near_duplicates(numbered, "_row").where("_row <> component_id").select("_row")
    return numbered.join(others, "_row", "left_anti").select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten words in a row with a benchmark item."""
    numbered = _numbered(docs)
    hits = decontamination.benchmark_hits(numbered, read_table(spark, sf_dir, "benchmark"), "_row")
    return numbered.join(hits, "_row", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts blotted out."""
    numbered = _numbered(docs)
    clean = secret_scan.redact(numbered, secret_scan.scan_secrets(numbered, "_row"), "_row").drop("_row")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def in_packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of 2048."""
    pieces = packing.token_pieces(docs, ranks_file())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("language identification", in_a_known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("secret removal", without_secrets),
    ("sequence packing", in_packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the documents that pass all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
