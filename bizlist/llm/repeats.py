"""Passages repeated word for word across documents.

Every document is cut into blocks of eight words, and of each five blocks in
a row the one with the least hash is indexed.  All other documents are probed
with their rolling eight-word windows, thinned by the same rule: of five that
follow on each other the least.  A repeat of 50 words holds five whole blocks,
so the indexed one among them is also probed.  Around such anchors, windows
of 50 words are compared by a 96-bit hash; adjoining equal windows make up a
repeat in its whole length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize

_BASES = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_MIX = np.uint64(0xD6E8FEB86659FD93)


class RollingHash:
    """Hashes of all runs of words, from sums weighted by powers of an odd
    base modulo 2**64."""

    def __init__(self, base: int) -> None:
        self.base = base
        self._grow(1 << 12)

    def _grow(self, size: int) -> None:
        powers = [np.full(size, b, np.uint64) for b in (self.base, pow(self.base, -1, 1 << 64))]
        for p in powers:
            p[0] = 1
            np.multiply.accumulate(p, out=p)
        self.powers, self.inverses = powers

    def __call__(self, words: np.ndarray, length: int) -> np.ndarray:
        if len(words) > len(self.powers):
            self._grow(2 * len(words))
        sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.powers[: len(words)], out=sums[1:])
        return (sums[length:] - sums[:-length]) * self.inverses[: len(words) - length + 1]


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(0)), np.uint64, len(words))


def _window_blocks(window: int, block: int) -> int:
    """Whole blocks in any ``window`` words, wherever they start."""
    return (window + 1) // block - 1


def anchor_places(blocks: np.ndarray, window: int, block: int, aligned: bool) -> np.ndarray:
    """Where the chosen ones of a document's rolling block hashes start: the
    least of each run of blocks.  ``aligned``: only runs of the blocks that
    the document is cut into."""
    run = _window_blocks(window, block)
    starts = np.arange(0, len(blocks) - (run - 1) * block, block if aligned else 1)
    mixed = blocks * _MIX
    least = np.argmin([mixed[starts + i * block] for i in range(run)], axis=0)
    return np.unique(starts + least * block)


_ROWS = 500_000


def _batches(parts: Iterator[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Joins the columns of many small parts into batches."""
    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += len(part["hash"])
        if rows >= _ROWS:
            yield pa.RecordBatch.from_pydict({n: np.concatenate([p[n] for p in held]) for n in part})
            held, rows = [], 0
    if held:
        yield pa.RecordBatch.from_pydict({n: np.concatenate([p[n] for p in held]) for n in held[0]})


def _anchors(docs: DataFrame, window: int, block: int, aligned: bool) -> DataFrame:
    """``hash, doc, place`` of the anchors in ``docs(doc, text)``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        rolling = RollingHash(_BASES[0])
        for batch in batches:
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
                words = word_hashes(text.as_py())
                if len(words) >= window:
                    blocks = rolling(words, block)
                    places = anchor_places(blocks, window, block, aligned)
                    yield {"hash": blocks[places].view(np.int64), "doc": np.full(len(places), doc), "place": places.astype(np.int32)}

    return docs.mapInArrow(lambda batches: _batches(find(batches)), "hash long, doc long, place int")


def _windows(spots: DataFrame, window: int, block: int) -> DataFrame:
    """``hash, check, doc, place`` of all windows around anchors, for rows of
    ``doc, text, places``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        first, second = map(RollingHash, _BASES)
        for batch in batches:
            for doc, text, places in zip(batch.column("doc").to_pylist(), batch.column("text"), batch.column("places")):
                words = word_hashes(text.as_py())
                anchors = places.values.to_numpy()
                last = len(words) - window
                edges = np.zeros(last + 2, np.int64)
                np.add.at(edges, np.maximum(anchors + block - window, 0), 1)
                np.add.at(edges, np.minimum(anchors, last) + 1, -1)
                near = np.flatnonzero(np.cumsum(edges[:-1]))
                yield {
                    "hash": first(words, window)[near].view(np.int64),
                    "check": (second(words, window)[near] >> np.uint64(32)).astype(np.uint32).view(np.int32),
                    "doc": np.full(len(near), doc),
                    "place": near.astype(np.int32),
                }

    return spots.mapInArrow(lambda batches: _batches(find(batches)), "hash long, check int, doc long, place int")


def repeated_windows(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50, block: int = 8) -> DataFrame:
    """``doc, places``: the starts of each document's windows of ``window``
    words that a document with a smaller key also has."""
    named = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    index = materialize(_anchors(named, window, block, aligned=True), "repeat-index")
    # Sums are written before they are joined: Spark can then split a hash that
    # very many documents share.
    first = materialize(index.groupBy("hash").agg(F.min("doc").alias("first")), "repeat-index-first")
    hits = materialize(_anchors(named, window, block, aligned=False).join(first, "hash").where("doc > first").drop("first"), "repeat-hits")
    last = materialize(hits.groupBy("hash").agg(F.max("doc").alias("last")), "repeat-hits-last")
    met = index.join(last, "hash").where("doc < last").drop("last")
    spots = hits.union(met).groupBy("doc").agg(F.collect_set("place").alias("places"))
    windows = materialize(_windows(named.join(spots, "doc"), window, block), "repeat-windows")
    content = ["hash", "check"]
    shared = windows.groupBy(*content).agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").drop("last")
    return windows.join(materialize(shared, "repeat-windows-first"), content).where("doc > first").groupBy("doc").agg(F.collect_set("place").alias("places"))


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """``key, n_words, n_removed, kept`` for each row of ``docs``.

    A word goes if it lies in ``window`` words in a row that also occur in a
    document with a smaller key; ``kept`` has the others, joined by single
    spaces.  What counts is the text as given, not what is left of it.  Words
    are separated by ASCII white space and compared as they are; a null text
    has none.  Rows without a key keep all words; equal keys are one document.
    """

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = []
        for value, starts in zip(texts, places):
            words = (value or "").encode("utf-8", "surrogatepass").split()
            if starts is None:
                rows.append((len(words), 0, b" ".join(words).decode("utf-8", "surrogatepass")))
                continue
            edges = np.zeros(len(words) + 1, np.int64)
            edges[starts] += 1
            edges[starts + window] -= 1
            kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
            rows.append((len(words), len(words) - len(kept), b" ".join([words[i] for i in kept]).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    found = materialize(repeated_windows(docs, key, text, window), "repeats")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    joined = rows.join(found, F.col("key").cast("long") == F.col("doc"), "left")
    return joined.select("key", cut("text", "places").alias("cut")).select(F.col("key").alias(key), "cut.*")
