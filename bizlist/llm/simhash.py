"""Near-duplicate documents by SimHash fingerprints.

A fingerprint's 64 bits are cut into 32 segments of two, and each segment is
mapped to its number of set bits.  The Manhattan distance of two such count
vectors never exceeds the number of differing bits, so fingerprints within
``max_distance`` bits agree on the counts of most groups of segments.  Each
choice of groups that may agree is a grid; fingerprints in one cell of a grid
are compared, first by Manhattan distance, then bit by bit.

Counts are kept in unary code (none: 00, one: 01, two: 11), in which the
Manhattan distance is the number of differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .components import connected_components

SEED = 42
_SEGMENTS = 32
_EVEN = 0x5555555555555555
_CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned fingerprint of the whole text: a bit is set if it is set in
    over half of the hashes of all shingles, repeats included.  Words are
    separated by ASCII white space and compared with A-Z in lower case.  A
    text of fewer words is one shingle; no words give 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _CHUNK):
        bits = np.unpackbits(hashes[start : start + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n, bitorder="little").tobytes(), "little")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint as a long with the same 64 bits."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(simhash(t, shingle_words)) for t in texts], dtype="int64")

    return compute(text)


def _unary_counts(bits: Column) -> Column:
    """Bits set in each segment, in unary code."""
    upper = F.shiftrightunsigned(bits, 1)
    some = bits.bitwiseOR(upper).bitwiseAND(F.lit(_EVEN))
    both = bits.bitwiseAND(upper).bitwiseAND(F.lit(_EVEN))
    return some.bitwiseOR(F.shiftleft(both, 1))


def grid_masks(max_distance: int, groups: int) -> list[int]:
    """One mask for each choice of segment groups that may agree: of
    ``groups`` groups, ``max_distance`` differing bits touch at most as many."""
    bounds = [2 * (i * _SEGMENTS // groups) for i in range(groups + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(bounds, bounds[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(masks, groups - max_distance)]


def linked(bits: np.ndarray, counts: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join up all fingerprints of a cell that chains of near ones
    connect: each is linked to the one it was first reached from, so there
    are fewer links than fingerprints."""
    left, froms, tos = np.arange(len(bits)), [], []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(counts[left] ^ counts[at]) <= max_distance
            near[near] = np.bitwise_count(bits[left[near]] ^ bits[at]) <= max_distance
            if near.any():
                found, left = left[near], left[~near]
                froms.append(np.full(len(found), at))
                tos.append(found)
                reached.extend(found)
    return (np.concatenate(froms), np.concatenate(tos)) if froms else (left[:0], left[:0])


def _compare_cells(max_distance: int):
    """Links within each cell of rows sorted by cell."""

    def cells(rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        new = np.zeros(len(rows["cell"]), bool)
        for name in ("grid", "cell", "pair"):
            new[1:] |= rows[name][1:] != rows[name][:-1]
        starts = np.flatnonzero(np.concatenate(([True], new[1:], [True])))
        sizes = np.diff(starts)
        bits, counts, node = rows["bits"].view(np.uint64), rows["counts"].view(np.uint64), rows["node"]
        two = starts[:-1][sizes == 2]
        near = np.bitwise_count(counts[two] ^ counts[two + 1]) <= max_distance
        two = two[near][np.bitwise_count(bits[two[near]] ^ bits[two[near] + 1]) <= max_distance]
        yield pa.RecordBatch.from_pydict({"a": node[two], "b": node[two + 1]})
        for start, size in zip(starts[:-1][sizes > 2], sizes[sizes > 2]):
            own = slice(start, start + size)
            a, b = linked(bits[own], counts[own], max_distance)
            yield pa.RecordBatch.from_pydict({"a": node[own][a], "b": node[own][b]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            rows = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
            rows = {n: np.concatenate((held[n], v)) for n, v in rows.items()} if held else rows
            if not len(rows["cell"]):
                continue
            # The last cell may go on in the next batch.
            last = np.ones(len(rows["cell"]), bool)
            for name in ("grid", "cell", "pair"):
                last &= rows[name] == rows[name][-1]
            cut = len(last) - int(last.sum())
            if cut:
                yield from cells({n: v[:cut] for n, v in rows.items()})
            held = {n: v[cut:] for n, v in rows.items()}
        if held:
            yield from cells(held)

    return compare


def near_links(prints: DataFrame, max_distance: int = 3, groups: int = 6, cell_rows: int = 20_000) -> DataFrame:
    """``a, b``: links between the nodes of ``prints(node, bits)``, distinct
    fingerprints, that connect all within ``max_distance`` bits of each other.

    A cell of more than ``cell_rows`` fingerprints is cut into blocks, and
    every two blocks meet in a task of their own, so no task holds more than
    two blocks' worth and none of the links is lost.
    """
    masks = grid_masks(max_distance, groups)
    coded = prints.withColumn("counts", _unary_counts(F.col("bits")))
    cells = coded.select("node", "bits", "counts", F.posexplode(F.array(*(F.col("counts").bitwiseAND(F.lit(m)) for m in masks))).alias("grid", "cell"))
    crowded = cells.groupBy("grid", "cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    blocks = F.ceil(F.col("n") / cell_rows).cast("int")
    own = F.pmod(F.xxhash64("bits"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = (
        cells.join(crowded, ["grid", "cell"])
        .select("grid", "cell", "node", "bits", "counts", blocks.alias("blocks"), own.alias("own"), other.alias("other"))
        .withColumn("pair", F.least("own", "other").cast("long") * F.col("blocks") + F.greatest("own", "other"))
        .select("grid", "cell", "pair", "node", "bits", "counts")
    )
    together = ["grid", "cell", "pair"]
    return dealt.repartition(*together).sortWithinPartitions(*together).mapInArrow(_compare_cells(max_distance), "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``key, bits, component_id`` for each row of ``docs``.

    ``bits`` is the fingerprint as a long; ``component_id`` the smallest key
    reachable over links of at most ``max_distance`` differing bits, the own
    one included.  Null and empty texts have fingerprint 0 and link like any
    other.  A row without a key gets the component of its fingerprint, null
    if no row with a key is in it.  Keys are whole numbers.
    """
    prints = materialize(docs.select(F.col(key).cast("long").alias("node"), fingerprints(F.col(text), shingle_words).alias("bits")), "fingerprints")
    distinct = materialize(prints.groupBy("bits").agg(F.min("node").alias("node")), "distinct-fingerprints")
    named = distinct.where("node is not null")
    components = connected_components(near_links(named, max_distance))
    of_bits = distinct.join(components, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(of_bits, "bits").select(F.col("node").alias(key), "bits", "component_id")
