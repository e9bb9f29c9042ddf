"""The stages on a small made-up corpus, and on stored tables."""

import os

import corpus_pipeline
from bizlist.llm.packing import least_bins
from bizlist.sources.tables import read_table

from .rows import documents, prose


def test_each_stage_decides(spark, scratch_dir):
    item = prose(50, 40)
    secret = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # made up for the test
    texts = [prose(i, 120) for i in range(6)]
    texts += [texts[0], f"{prose(7, 50)} {item}", f'{prose(8, 60)} token = "{secret}" end', None, "", "123 456 !", texts[1].upper()]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id = 2")).union(docs.where("doc_id = 3").selectExpr("null", "text", "lang", "source", "n_chars"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in docs.collect())
    assert list(kept.values()) == [
        [-1, 0, 1, 2, 2, 3, 4, 5, 6, 7, 8, 12],
        [0, 1, 2, 3, 4, 5, 7, 8],
        [0, 1, 2, 3, 4, 5, 8],
        [0, 1, 2, 3, 4, 5, 8],
    ]
    (row,) = docs.where("doc_id = 8").collect()
    assert row["text"] == texts[8].replace(secret, "[SECRET]") and row["n_chars"] == len(row["text"])
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert sorted({-1 if r["doc_id"] is None else r["doc_id"] for r in packed.collect()}) == kept["secret removal"][:]


def test_secrets_of_documents_without_an_id(spark):
    secrets = [f"{i}f86d081884c7d659a2feaa0c55ad015a3bf4f1b" for i in range(4)]  # made up for the test
    docs = documents(spark, [f'{prose(i, 20)} token = "{s}" end' for i, s in enumerate(secrets)])
    unnamed = docs.selectExpr("if(doc_id < 2, null, 5L) as doc_id", "text", "lang", "source", "n_chars")
    texts = [r["text"] for r in corpus_pipeline.without_secrets(spark, unnamed, "").collect()]
    assert sorted(texts) == sorted(f'{prose(i, 20)} token = "[SECRET]" end' for i in range(4))


def test_documents_without_an_id_are_judged_one_by_one(spark, scratch_dir):
    item = prose(50, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    texts = [prose(1, 90), prose(2, 90), f"{item} {prose(3, 50)}", prose(1, 90)]
    for shared in ("null", "5L"):
        docs = documents(spark, texts).selectExpr(f"cast({shared} as long) as doc_id", "text", "lang", "source", "n_chars")
        clean = corpus_pipeline.without_benchmark_passages(spark, docs, scratch_dir)
        assert sorted(r["text"] for r in clean.collect()) == sorted([texts[0], texts[1], texts[3]])
        left = corpus_pipeline.without_near_duplicates(spark, docs, scratch_dir)
        assert sorted(r["text"] for r in left.collect()) == sorted(texts[:3])


def test_no_documents(spark, scratch_dir, small_dir):
    docs = read_table(spark, small_dir, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0


def test_stored_documents(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).toPandas()
    assert rows["doc_id"].nunique() > 0.7 * read_table(spark, small_dir, "documents").count()
    assert rows["sequence_id"].nunique() <= 1.01 * least_bins(rows["length"].to_numpy(), 2048) + 1
