"""Packed sequences: exact token round trip, no overlap, few sequences."""

import os
import random

import numpy as np
import pytest
from bizlist.llm.jobs import ranks_file
from bizlist.llm.packing import best_fit_decreasing, least_bins, pack, token_pieces
from tokenizers import Tokenizer

from .rows import documents, prose


def check_packed(rows, capacity):
    """Sequences are filled from 0 without gap or overlap."""
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_pieces_hold_the_documents_ids(spark):
    texts = ["Hello world", None, "", prose(5, 3000), "é ü  \n\n 中文 🙂 a<|endoftext|>b \x00", "don't 1234", " " * 50]
    docs = documents(spark, texts).selectExpr("*", "'x' as length", "'y' as key")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = {}
    for r in token_pieces(docs, ranks_file(), capacity=256).orderBy("doc_id", "piece").collect():
        got = pieces.setdefault(r["doc_id"], [])
        assert r["piece"] == 0 or r["length"] == 256
        assert r["start"] == len(got) and len(r["ids"]) == 4 * r["length"]
        got += np.frombuffer(r["ids"], "<u4").tolist()
    for i, text in enumerate(texts):
        assert pieces[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_very_long_white_space(spark):
    texts = [" " * 2_000_000, "\n" * 2_000_000 + "end", "word " + " \t" * 600_000]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = token_pieces(documents(spark, texts), ranks_file()).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        got = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces if r["doc_id"] == i])
        assert got.tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [0]


@pytest.mark.parametrize("group_pieces", [100_000, 300])
def test_packing_is_whole_and_tight(spark, group_pieces):
    pick = random.Random(7)
    lengths = [pick.choice([2048, pick.randint(1, 2048), pick.randint(1, 300)]) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "id long, length long, offset string")
    rows = pack(pieces, group_pieces=group_pieces).collect()
    assert sorted((r["id"], r["length"]) for r in rows) == list(enumerate(lengths))
    assert check_packed(rows, 2048) <= 1.01 * least_bins(np.array(lengths), 2048) + 1
    assert pack(pieces.where("false")).count() == 0


def test_bound_holds_for_small_cases():
    def fewest(lengths, capacity, bins=()):
        if not lengths:
            return len(bins)
        first, rest = lengths[0], lengths[1:]
        tries = [fewest(rest, capacity, (*bins, first))]
        for i, b in enumerate(bins):
            if b + first <= capacity:
                tries.append(fewest(rest, capacity, (*bins[:i], b + first, *bins[i + 1 :])))
        return min(tries)

    pick = random.Random(1)
    for _ in range(60):
        lengths = [pick.randint(1, 12) for _ in range(6)]
        best = fewest(lengths, 12)
        assert least_bins(np.array(lengths), 12) <= best <= best_fit_decreasing(np.array(lengths), 12)[0].max() + 1
    assert least_bins(np.array([7, 7, 7]), 12) == 3
