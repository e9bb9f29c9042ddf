"""Lines that many documents share, such as menus and notices.

Two Bloom filters are built over all lines, one of the hashes seen once and
one of those seen again.  Lines whose hash isn't in the second occur once and
are never shuffled.  Only the others, suspected repeats, are counted by their
exact text, and the document that keeps each of them is chosen.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.geography import bounded_broadcast
from ..sources.tables import materialize

FILTER_BITS = 1 << 27
"""Bits of a filter, 16 MiB, whatever the number of lines.  The more lines
there are, the more that occur once are suspected; the result stays the same."""

_SEGMENT_BYTES = 1 << 13


def line_key(line: Column) -> Column:
    """What makes two lines equal: no white space around them, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), string.ascii_uppercase, string.ascii_lowercase)


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two places in a filter for each hash, from its two halves."""
    whole = hashes.view(np.uint64)
    return np.stack((whole % np.uint64(bits), (whole >> np.uint64(32)) * np.uint64(0x9E3779B1) % np.uint64(bits))).astype(np.int64)


def _held(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def _set(bitmap: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, places >> 3, np.uint8(1) << (places & 7).astype(np.uint8))


def seen_again(hashes: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """The filter of all numbers in the one column of ``hashes`` that occur more
    than once.

    Each task fills its own two filters.  They are merged segment by segment:
    a bit set by two tasks belongs to the second filter too.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            values, counts = np.unique(batch.column(0).to_numpy(), return_counts=True)
            places = _places(values, bits)
            repeated = (counts > 1) | (_held(once, places[0]) & _held(once, places[1]))
            _set(again, places[:, repeated].ravel())
            _set(once, places.ravel())
        yield from _segments(once, again)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, once, again = None, None, None
        for batch in batches:
            for number, one, two in zip(*(batch.column(i).to_pylist() for i in range(3))):
                one, two = (np.frombuffer(b, np.uint8) for b in (one, two))
                if number != segment:
                    if segment is not None:
                        yield _segment([segment], [once], [again])
                    segment, once, again = number, one, two
                else:
                    once, again = once | one, again | two | (once & one)
        if segment is not None:
            yield _segment([segment], [once], [again])

    schema = "segment int, once binary, again binary"
    filled = hashes.mapInArrow(fill, schema)
    merged = filled.repartition("segment").sortWithinPartitions("segment").mapInArrow(merge, schema)
    whole = np.zeros(bits // 8, np.uint8)
    for number, part in merged.select("segment", "again").where(F.col("again") != F.lit(bytes(_SEGMENT_BYTES))).collect():
        whole[number * _SEGMENT_BYTES : (number + 1) * _SEGMENT_BYTES] = np.frombuffer(part, np.uint8)
    return whole


def _segments(once: np.ndarray, again: np.ndarray) -> Iterator[pa.RecordBatch]:
    parts = once.reshape(-1, _SEGMENT_BYTES), again.reshape(-1, _SEGMENT_BYTES)
    used = np.flatnonzero(parts[0].any(axis=1))
    for start in range(0, len(used), 256):
        chosen = used[start : start + 256]
        yield _segment(chosen, parts[0][chosen], parts[1][chosen])


def _segment(numbers, once, again) -> pa.RecordBatch:
    columns = [pa.array(numbers, pa.int32()), *(pa.array([row.tobytes() for row in part], pa.binary()) for part in (once, again))]
    return pa.RecordBatch.from_arrays(columns, names=["segment", "once", "again"])


def repeated_lines(docs: DataFrame, key: str, text: str, least_chars: int, least_docs: int, bits: int) -> DataFrame:
    """``row, line`` for each line key of a numbered document that is to lose
    the lines of that key."""
    lines = docs.select("row", F.col(key).alias("doc"), F.explode(F.split(text, "\n")).alias("line"))
    long = lines.withColumn("line", line_key(F.col("line"))).where(F.char_length("line") >= least_chars).withColumn("hash", F.xxhash64("line"))
    shared = docs.sparkSession.sparkContext.broadcast(seen_again(long.select("hash"), bits))

    @F.pandas_udf("boolean")
    def suspected(hashes: pd.Series) -> pd.Series:
        places = _places(hashes.to_numpy(), bits)
        return pd.Series(_held(shared.value, places[0]) & _held(shared.value, places[1]))

    found = materialize(long.where(suspected("hash")).select("row", "doc", "line").distinct(), "suspected-lines")
    counts = found.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("doc").alias("keeper"))
    repeated = materialize(counts.where(F.col("n") >= least_docs).select("line", "keeper"), "repeated-lines")
    return found.join(bounded_broadcast(repeated), "line").where(~F.col("doc").eqNullSafe(F.col("keeper"))).select("row", "line")


def drop_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_chars: int = 40, least_docs: int = 5, bits: int = FILTER_BITS
) -> DataFrame:
    """``key, n_lines, n_dropped, kept`` for each row of ``docs``.

    Lines of at least ``least_chars`` characters that ``least_docs`` documents
    or more have stay only in the one with the greatest ``key``, there as often
    as they occur.  Every row counts as a document.  Rows that share the
    greatest key all keep the line; a null key is the smallest.  A null or empty
    text is one empty line.
    """
    chosen = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    numbered = materialize(chosen, "numbered-documents")
    repeated = repeated_lines(numbered, "_key", "_text", least_chars, least_docs, bits)
    dropped = repeated.groupBy("row").agg(F.collect_set("line").alias("dropped"))
    lines = F.split("_text", "\n")
    left = F.filter(lines, lambda line: ~F.array_contains("dropped", line_key(line)))
    changed = F.col("dropped").isNotNull()
    kept = numbered.join(dropped, "row", "left").select(
        F.col("_key").alias(key), F.size(lines).cast("long").alias("n_lines"), F.when(changed, left).alias("left"), "_text"
    )
    return kept.select(
        key,
        "n_lines",
        F.when(F.col("left").isNull(), F.lit(0)).otherwise(F.col("n_lines") - F.size("left")).cast("long").alias("n_dropped"),
        F.when(F.col("left").isNull(), F.col("_text")).otherwise(F.array_join("left", "\n")).alias("kept"),
    )
