"""Scores against models counted in plain Python, and on held-out labels."""

import math
from collections import Counter

import pyarrow as pa
import pytest
from bizlist.llm.lm_scoring import score_documents, words_of

from .rows import documents, prose


def plain_scores(texts, targets, mix=0.5):
    """Mean loss differences by definition, with all words and pairs known."""
    words = [(t or "").lower().split() for t in texts]
    kinds = sorted({w for ws in words for w in ws})

    def model(chosen):
        alone = Counter(w for ws in chosen for w in ws)
        pairs = Counter(p for ws in chosen for p in zip(["", *ws], ws))
        before = Counter(a for ws in chosen for a in ["", *ws[:-1]] if ws)
        total = sum(alone.values())
        return lambda a, b: mix * pairs[a, b] / max(before[a], 1) + (1 - mix) * (alone[b] + 1) / (total + len(kinds) + 1)

    target, whole = model([ws for ws, t in zip(words, targets) if t]), model(words)
    return [sum(math.log(whole(*p)) - math.log(target(*p)) for p in zip(["", *ws], ws)) / len(ws) if ws else None for ws in words]


def test_against_plain_models(spark):
    texts = [prose(i, 60, 40 if i % 2 else 80) for i in range(12)] + [None, "", "Same same SAME", "same", prose(99, 30_000, 30), prose(3, 60)]
    docs = documents(spark, texts).selectExpr("*", "'x' as n_words", "'y' as word", "'z' as _key").repartition(3)
    rows = {r["doc_id"]: r for r in score_documents(docs, docs.where("doc_id % 2 = 1")).collect()}
    for i, expected in enumerate(plain_scores(texts, [i % 2 for i in range(len(texts))])):
        assert rows[i]["n_words"] == len((texts[i] or "").split())
        assert rows[i]["loss_difference"] == (None if expected is None else pytest.approx(expected, abs=1e-4))


def test_rare_words_count_in_a_large_corpus(spark):
    texts = [prose(i, 60_000, 30) for i in range(4)] + ["rare words here", "other words there"]
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r["loss_difference"] for r in score_documents(docs, docs.where("doc_id in (0, 4)")).collect()}
    for i, expected in enumerate(plain_scores(texts, [i in (0, 4) for i in range(6)])):
        assert rows[i] == pytest.approx(expected, abs=1e-4)


def test_texts_outside_the_corpus(spark):
    docs = documents(spark, ["a b a b", "a c"])
    (row,) = score_documents(documents(spark, ["c new"]), docs.where("doc_id = 1"), corpus=docs).collect()
    # 6 and 2 words in all, 3 kinds and the unknown one; c is there once in both.
    assert row["n_words"] == 2 and row["loss_difference"] == pytest.approx(math.log(6 / 10))


def test_many_blocks_give_the_same_scores(spark):
    texts = [prose(i, 50 + i, 60) for i in range(40)] + [None, "", "word " * 3000]
    docs = documents(spark, texts).repartition(4)
    found = score_documents(docs, docs.where("doc_id % 3 = 1"), block_bytes=500, bucket_bytes=2000)
    rows = {r["doc_id"]: r["loss_difference"] for r in found.collect()}
    assert len(rows) == len(texts)
    for i, expected in enumerate(plain_scores(texts, [i % 3 == 1 for i in range(len(texts))])):
        assert rows[i] == (None if expected is None else pytest.approx(expected, abs=1e-9))


def test_white_space_at_the_end_stays_off_the_last_word():
    for i in range(3000):
        words, sizes = words_of(pa.array([f"é{i} " * (i % 50 + 1)]))
        assert set(words.to_pylist()) == {f"é{i}"} and sizes.tolist() == [i % 50 + 1]


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b d"), (1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    rows = score_documents(docs, docs.where("doc_id = 1")).collect()
    expected = plain_scores([r["text"] for r in docs.collect()], [False, False, True, True, False])
    assert sorted((r["doc_id"] or 0, r["n_words"]) for r in rows) == [(0, 3), (0, 3), (1, 2), (1, 2), (2, 0)]
    assert sorted(r["loss_difference"] for r in rows if r["n_words"]) == pytest.approx(sorted(e for e in expected if e is not None))


def test_empty_tables_and_no_target(spark):
    docs = documents(spark, ["a b", None])
    none = docs.where("false")
    assert score_documents(none, docs).count() == 0
    assert score_documents(docs, none).count() == 2


def test_held_out_quality(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    good = labels.where("doc_id % 4 <> 0 and quality = 1")
    rows = score_documents(docs, good).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    good, poor = ([r["loss_difference"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert sum(g < p for g in good for p in poor) > 0.8 * len(good) * len(poor)
