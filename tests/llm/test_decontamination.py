"""Benchmark passages against a search of every window in every document."""

import re

from bizlist.llm.decontamination import benchmark_hits, contamination

from .rows import documents, prose

GAP = re.compile("[\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def split(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [w for w in GAP.split(lower) if w]


def search(text, items, n=10):
    """(words, words hit, items) by looking for every window everywhere."""
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        own = split(item_text)
        for i in range(max(len(own) - n + 1, 1) if own else 0):
            window = own[i : i + n]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_against_full_search(spark):
    items = [(1, prose(1, 40)), (2, "Short ITEM, here"), (3, None), (4, " -- "), (10, prose(2, 25)), (11, prose(1, 40)), (12, "Été à la PLAGE où " + prose(3, 9)), (13, "w0 " * 12)]
    long = prose(1, 40)
    texts = [
        f"{prose(5, 30)} {long} {prose(6, 20)}",
        long.upper().replace(" ", "\n--"),
        " ".join(long.split()[3:12]),
        " ".join(long.split()[3:13]),
        "a short item here, short-item-here",
        None,
        "",
        "!?",
        "w0 " * 30,
        prose(2, 25) + " " + prose(2, 25),
        items[6][1],
        items[6][1].lower(),
        "ÉTÉ À LA PLAGE OÙ " + prose(3, 9),
        prose(8, 30_000) + " " + long,
    ]
    docs = documents(spark, texts).selectExpr("*", "'x' as item", "'y' as words", "'z' as item_id")
    found = contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    rows = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()}
    assert rows == {i: search(t, items) for i, t in enumerate(texts)}


def test_empty_tables_and_missing_ids(spark):
    docs = documents(spark, [prose(1, 40), None])
    items = spark.createDataFrame([(None, prose(1, 40))], "item_id long, text string")
    assert [r["n_hit"] for r in contamination(docs, items).collect()] == [0, 0]
    assert contamination(docs.where("false"), items).count() == 0
    assert benchmark_hits(docs, items.where("false")).count() == 0
    unnamed = docs.selectExpr("cast(null as long) as doc_id", "text")
    assert sorted(r["n_hit"] for r in contamination(unnamed.limit(1), items.selectExpr("7L as item_id", "text")).collect()) == [40]


def test_rows_without_an_id_or_with_the_same(spark):
    item = prose(1, 40)
    rows = [(None, "two words"), (None, item), (4, item), (4, prose(2, 30)), (4, f"{item} {item}")]
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = contamination(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"]) for r in found) == [(0, 2, 0), (0, 40, 40), (4, 30, 0), (4, 40, 40), (4, 80, 80)]
