"""Removal of shared lines against a plain count of all lines."""

import string

import numpy as np
from bizlist.llm.line_repeats import drop_repeated_lines, seen_again
from pyspark.sql import functions as F

from .rows import documents, prose

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(texts, least_docs=5):
    """Kept text of each document, whose ids rise from 0."""
    keys = [[line.strip(" \t\n\v\f\r").translate(LOWER) for line in (t or "").split("\n")] for t in texts]
    holders = {}
    for i, lines in enumerate(keys):
        for key in set(lines):
            holders.setdefault(key, []).append(i)
    lost = lambda key, i: len(key) >= 40 and len(holders[key]) >= least_docs and holders[key][-1] != i
    return ["\n".join(line for line, key in zip((t or "").split("\n"), keys[i]) if not lost(key, i)) for i, t in enumerate(texts)]


def shared_texts():
    menu = "Home | Products | About us | Contact | ÉTÉ | Imprint"
    texts = [prose(i, 12) + "\n" + (menu if i % 3 else menu.upper().replace("É", "É") + " \r") + "\n" + prose(i + 100, 9) for i in range(40)]
    texts += ["short line\n" * 3] * 8 + [None, "", "\n\n", menu + "\n" + menu, "x" * 39, "x" * 200_000]
    texts += [prose(999, 15) + "\nend"] * 4  # one document too few
    return texts + [prose(998, 15), "  " + prose(998, 15).upper() + "\t"] * 3


def test_shared_lines_stay_in_the_last_document(spark):
    texts = shared_texts()
    docs = documents(spark, texts).repartition(7)
    expected = plain(texts)
    for bits in (1 << 27, 1 << 16):  # the small filter suspects most lines
        found = {r["doc_id"]: r for r in drop_repeated_lines(docs, bits=bits).collect()}
        assert [found[i]["kept"] for i in range(len(texts))] == expected
        assert [found[i]["n_lines"] for i in found] == [len((texts[i] or "").split("\n")) for i in found]
        assert all(r["n_dropped"] == r["n_lines"] - (len(r["kept"].split("\n")) if r["kept"] or r["n_lines"] > r["n_dropped"] else 0) for r in found.values())


def test_rows_without_an_id_and_repeated_ids(spark):
    line = "This very line stands in each of the documents here"
    rows = [(None, line), (None, line), (3, line), (3, line), (2, line), (1, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit(1)).withColumn("dropped", F.lit(2))
    found = sorted((r["doc_id"] or 0, r["n_dropped"], r["kept"]) for r in drop_repeated_lines(docs).collect())
    assert found == [(0, 1, ""), (0, 1, ""), (1, 0, "other"), (2, 1, ""), (3, 0, line), (3, 0, line)]
    assert drop_repeated_lines(docs.where("doc_id = 77")).collect() == []


def test_second_filter_holds_what_occurs_again(spark):
    hashes = spark.range(1000).select(F.xxhash64(F.col("id") % 800).alias("h")).repartition(6)
    again = seen_again(hashes, 1 << 16)
    repeated = seen_again(hashes.distinct(), 1 << 16)
    assert 300 <= np.unpackbits(again).sum() <= 500 and np.unpackbits(repeated).sum() < 60
