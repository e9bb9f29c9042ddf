"""Licence statements against Dice coefficients of all runs of words."""

import re

from bizlist.llm import jobs
from bizlist.llm.licence_scan import TEMPLATES, scan_licences

from .rows import documents, prose


def split(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def likest(text):
    """The greatest Dice coefficient of any run of words with each licence."""
    words, best = split(text), {}
    for name, template in TEMPLATES:
        own = split(template)
        pairs = set(zip(own, own[1:]))
        for i in range(max(len(words) - len(own), 0) + 1):
            run = words[i : i + len(own)]
            run = set(zip(run, run[1:]))
            best[name] = max(best.get(name, 0), 2 * len(run & pairs) / (len(run) + len(pairs)))
    return {name: dice for name, dice in best.items() if dice >= 0.8}


def stated(spark, texts):
    found = [set() for _ in texts]
    docs = documents(spark, texts).selectExpr("*", "'x' as place", "'y' as passage", "'z' as own")
    for r in scan_licences(docs).collect():
        assert 0.8 <= r["dice"] <= 1 and split(texts[r["doc_id"]])[r["place"] :][: len(r["passage"].split())] == r["passage"].split()
        found[r["doc_id"]].add(r["licence"])
    return found


def test_against_all_runs_of_words(spark):
    notice = TEMPLATES[8][1]
    texts = [
        "\n".join([prose(1, 30), "Released under the MIT License.", prose(2, 5)]),
        "LICENSED UNDER THE APACHE LICENSE -- VERSION 2.0!!",
        f"{prose(3, 9)}\n\n{notice[:90]}\n{notice[90:]}\n\n{prose(4, 9)}",
        f"{prose(6, 60)} This work is licensed under the GNU General Public License, version 3. " * 2,
        "Released under\nthe BSD License of\n\n" * 2,
        None, "", "\n\n", "word",
        prose(5, 5_000),
        "the license plate was released under the bridge",
        *(t for _, t in TEMPLATES),
    ]
    for text, found in zip(texts, stated(spark, texts)):
        best = likest(text)
        assert found <= set(best) and bool(found) == bool(best)
        assert not best or max(best, key=best.get) in found or len({n for n in best if best[n] == max(best.values())}) > 1
    assert scan_licences(documents(spark, texts).where("false")).count() == 0


def test_statements_within_sentences(spark):
    texts = [
        "This project is licensed under the MIT License.",
        "Copyright 2020 Ann Bee. Licensed under the Apache License, Version 2.0.",
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.",
        "Parts are released under the MIT License, others are licensed under the Apache License, Version 2.0.",
        "Released under the BSD License of",
    ]
    assert stated(spark, texts) == [{"MIT"}, {"Apache-2.0"}, {"CC-BY-NC-4.0", "CC-BY-4.0"}, {"MIT", "Apache-2.0"}, set()]


def test_repeated_rows_and_passages_change_nothing(spark):
    text = f"{prose(1, 9)}\n\nReleased under\nthe MIT License.\n\n"
    docs = documents(spark, [text, text * 3])
    once, again = (sorted((r["doc_id"], r["licence"], r["dice"]) for r in scan_licences(d).collect()) for d in (docs, docs.union(docs)))
    assert once == [(0, "MIT", 1.0), (1, "MIT", 1.0)] and again == sorted(once * 2)


def test_stated_licences(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    marked = docs.where("text rlike '(?m)^(Licensed under|Released under|This work is licensed under) '").count()
    assert jobs.licence_statements(spark, small_dir).select("doc_id").distinct().count() >= marked > 0
