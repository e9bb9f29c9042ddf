"""Line labels against all labellings, counts by definition, held-out verdicts."""

import itertools
import re
from collections import Counter

import numpy as np
from bizlist.llm import jobs
from bizlist.llm.line_quality import FEATURES, LineModel, fit_lines, judge_documents, learn_lines

from .rows import documents, prose


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    again = {i + j for i, r in enumerate(runs) if often[r] > 1 for j in range(3)}
    lines = text.split("\n")
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(again)


def test_counts_by_definition(spark):
    texts = [None, "", "a b c a b c", "é ü | x\n\n \nsame line\nsame line\n same line", prose(1, 30_000, 40), "x " * 60, prose(2, 80), "a\x0bb\x0cc\rd #<>"]
    docs = documents(spark, texts).selectExpr("*", "'x' as kept", "'y' as _judged", "1 as n_words")
    rows = judge_documents(docs, fit_lines([], [])).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in rows} == {i: counts(t) for i, t in enumerate(texts)}
    for r in rows:
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert r["kept"] != r["base_failed"]
    assert judge_documents(docs.where("false"), fit_lines([], [])).count() == 0


def test_labels_are_the_best_of_all():
    pick = np.random.default_rng(3)
    for _ in range(50):
        model = LineModel(pick.normal(size=len(FEATURES)), pick.normal(size=(2, 2)) * 2)
        lines = pick.normal(size=(6, len(FEATURES)))

        def score(kinds):
            return lines @ model.weights @ np.array(kinds) + sum(model.follows[a, b] for a, b in zip(kinds, kinds[1:]))

        assert tuple(model.label(lines)) == max(itertools.product((0, 1), repeat=6), key=score)


def test_held_out_documents(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    held = labels.where("doc_id % 3 = 0")
    model = learn_lines(docs, labels.where("doc_id % 3 <> 0"))
    rows = judge_documents(docs, model).join(held, "doc_id").where("not base_failed").collect()
    good = [r["kept"] for r in rows if r["quality"] == 1]
    poor = [r["kept"] for r in rows if r["quality"] == 0]
    assert sum(good) >= 0.98 * len(good) and sum(poor) <= 0.2 * len(poor)
    assert jobs.judged_documents(spark, small_dir).count() == docs.count()
