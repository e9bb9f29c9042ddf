"""The columns that the jobs derive from the operators' results, by definition."""

import hashlib
import os
import struct
import zlib

import pytest
import xxhash
from bizlist.llm import jobs
from tokenizers import Tokenizer

from .rows import documents, prose

TEXTS = [prose(1, 80), prose(1, 80) + " end", None, "", prose(3, 30) + "\n" + prose(4, 60), "Two Words"]
ITEMS = [(5, prose(3, 30)), (12, prose(3, 30)), (7, prose(9, 30))]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, TEXTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    vectors = [(i, [((7 * i + 3 * j) % 11) / 10 for j in range(32)], i % 2 or None) for i in range(40)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    pages = [(1, "http://a.example/", "same"), (2, None, "same"), (3, "u", None), (None, "u", "same")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_checksums_of_token_ids(spark, stored):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, r in by_id(jobs.packed_sequences(spark, stored)).items():
        ids = tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids + [0]
        assert (r["length"], r["ids_crc32"]) == (len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))


def test_fingerprints_in_hexadecimal(spark, stored):
    rows = by_id(jobs.near_duplicate_documents(spark, stored))
    assert rows[5]["fingerprint"] == f"{xxhash.xxh64_intdigest('two words', seed=42):016x}"
    assert rows[2]["fingerprint"] == rows[3]["fingerprint"] == "0" * 16 and rows[3]["component_id"] == 2


def test_digests_of_items_and_texts(spark, stored):
    rows = by_id(jobs.benchmark_contamination(spark, stored))
    assert [tuple(rows[4])[1:], tuple(rows[2])[1:]] == [(90, 30, 2, sha("12,5"), True), (0, 0, 0, sha(""), False)]
    left = by_id(jobs.documents_without_repeats(spark, stored))
    assert tuple(left[1])[1:] == (81, 80, sha("end")) and left[2]["kept_sha256"] == sha("") and left[0]["kept_sha256"] == sha(TEXTS[0])
    lines = by_id(jobs.documents_without_shared_lines(spark, stored))
    assert all(tuple(lines[i])[1:] == ((t or "").count("\n") + 1, 0, sha(t or "")) for i, t in enumerate(TEXTS))


def test_archived_pages_and_revisits(spark, stored):
    found = jobs.archived_pages(spark, stored).select("page_id", "payload_bytes", "record_type", "refers_to").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, 4, "revisit", 2), (2, 4, "response", None), (3, 0, "response", None), (None, 4, "response", None)], key=str)


def test_vector_codes_and_label_errors(spark, stored):
    rows = by_id(jobs.compressed_vectors(spark, stored), "vec_id")
    assert len(rows) == 40 and all(len(r["code"]) == 32 for r in rows.values())
    assert all(r["label_error"] == sum(o["error"] for j, o in rows.items() if j % 2 == i % 2) for i, r in rows.items())
