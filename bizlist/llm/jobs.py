"""The corpus operators applied to whole stored tables."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.geography import bounded_broadcast
from ..sources.tables import fresh_dir, materialize, read_table
from . import (
    conversations,
    decontamination,
    language_id,
    licence_scan,
    line_quality,
    line_repeats,
    lm_scoring,
    packing,
    repeats,
    secret_scan,
    simhash,
    vector_codes,
    warc,
)


def ranks_file() -> str:
    """The rank file of the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, base_dir, "documents"), ranks_file())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def held_out(docs: DataFrame):
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, told by profiles learnt on the documents
    that aren't held out."""
    docs = read_table(spark, base_dir, "documents")
    profiles = language_id.learn_profiles(language_id.labelled_sample(docs.where(~held_out(docs))))
    told = language_id.identify_language(docs.select("doc_id", "text"), profiles)
    return told.select("doc_id", held_out(told).alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's words that occur in runs of ten benchmark words."""
    found = decontamination.contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an
    earlier document has."""
    left = repeats.drop_repeats(read_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality counts, and whether it is mostly content."""
    docs = read_table(spark, base_dir, "documents")
    model = line_quality.learn_lines(docs, read_table(spark, base_dir, "labels"))
    judged = line_quality.judge_documents(docs, model)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored page as read back from WARC archives written for it."""
    folder = fresh_dir(spark, "archives")
    warc.write_archives(read_table(spark, base_dir, "pages"), folder)

    def page(record_id: str):
        return F.regexp_extract(record_id, r"<urn:page:(-?\d+)>", 1).try_cast("long")

    read = warc.read_archives(spark, folder).select(
        page("record_id").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )
    records = materialize(read, "archived-pages")
    responses = records.where("refers_to is null")
    revisits = records.where("refers_to is not null").drop("payload_bytes")
    sizes = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes")
    return responses.unionByName(revisits.join(sizes, "refers_to", "left"))


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every credential-like string in the documents, judged."""
    return secret_scan.scan_secrets(read_table(spark, base_dir, "documents"))


def licence_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passage of a document that states a known licence."""
    return licence_scan.scan_licences(read_table(spark, base_dir, "documents"))


def target_likeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's loss under a model of the documents labelled as good
    quality, less that under a model of all documents."""
    docs = read_table(spark, base_dir, "documents")
    good = read_table(spark, base_dir, "labels").where("quality = 1")
    return lm_scoring.score_documents(docs, good)


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every complete vector's code of 16 bytes, its error, the error of all
    vectors with the same label, and a digest of the codebooks."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.learn_codebooks(vectors)
    coded = vector_codes.encode_vectors(vectors, books).select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error")
    codes = materialize(coded, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    found = codes.join(bounded_broadcast(by_label), F.col("label").eqNullSafe(F.col("_label")))
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def documents_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the long lines that at least
    five documents share, each kept in the last of them."""
    left = line_repeats.drop_repeated_lines(read_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def line_digests(rows: DataFrame, key: str, place: str, line: str) -> DataFrame:
    """``_key, sha256`` of each key's lines in order of ``place``, joined by
    newlines.  Lines are hashed as they come, so a key may have any number."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, digests, running = [], [], None
        for batch in batches:
            for value, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if running is None or value != keys[-1]:
                    if running is not None:
                        digests.append(running.hexdigest())
                    keys.append(value)
                    running = hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(text.as_py().encode())
            if len(digests) > 10_000:
                yield pa.RecordBatch.from_pydict({"_key": pa.array(keys[:-1], batch.schema.field(0).type), "sha256": digests})
                keys, digests = keys[-1:], []
        if running is not None:
            yield pa.RecordBatch.from_pydict({"_key": pa.array(keys, batch.schema.field(0).type), "sha256": [*digests, running.hexdigest()]})

    kind = rows.schema[key].dataType.simpleString()
    sorted_rows = rows.repartition(key).sortWithinPartitions(key, place).select(F.col(key).alias("_key"), F.col(line).alias("line"))
    return sorted_rows.mapInArrow(digest, f"_key {kind}, sha256 string")


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """The faults of every conversation in ``turns``, the cheapest edits that
    mend it, and a digest of the repaired turns."""
    summary, mended = conversations.repair_conversations(turns)
    lines = mended.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = line_digests(lines, "conv_id", "place", "line")
    joined = summary.join(digests, F.col("conv_id").eqNullSafe(F.col("_key")), "left").drop("_key")
    return joined.withColumn("repaired_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))).drop("sha256")
