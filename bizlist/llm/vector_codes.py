"""Vectors as short codes: product quantisation with exact nearest entries.

Vectors become integers and are cut into equal parts.  Every part has a
codebook of its own, and a vector's code holds the number of the nearest entry
for each part.

The nearest entry is found by following lists of neighbours.  Every entry
keeps the others in order of their distance from it.  A search walks the list
of the best entry so far, jumps to the list of any better one it meets, and
ends where the list is more than twice as far away as the part itself: by the
triangle inequality nothing nearer can follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 29
"""Integer components are held within this bound, so that sums of squares fit
in 64 bits.  It takes components of over a million to reach it."""


class Codebooks:
    """``entries[part, entry]`` are the integer components of each entry."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        apart = ((entries[:, :, None] - entries[:, None]) ** 2).sum(-1)
        itself = np.arange(entries.shape[1])
        apart[:, itself, itself] = -1
        order = np.argsort(apart, axis=2, kind="stable")[:, :, 1:]
        end = np.zeros((*order.shape[:2], 1), np.int64)
        self.neighbours = np.concatenate((order, end), axis=2)
        # Past twice the distance means past four times its square.
        reach = (np.take_along_axis(apart, order, axis=2) + 3) >> 2
        self.reach = np.concatenate((reach, end + np.iinfo(np.int64).max), axis=2)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector and part the number of the nearest entry, the lower
        of two equally near, and its squared distance."""
        n_parts, size, width = self.entries.shape
        queries = vectors.reshape(-1, width)
        part = np.tile(np.arange(n_parts), len(vectors))
        best = np.zeros(len(queries), np.int64)
        distance = ((queries - self.entries[part, best]) ** 2).sum(1)
        place = np.zeros(len(queries), np.int64)
        visited = np.zeros((len(queries), size), bool)
        visited[:, 0] = True
        going = np.arange(len(queries))
        while len(going):
            lists = part[going], best[going], place[going]
            near = distance[going] >= self.reach[lists]
            going, other = going[near], self.neighbours[lists][near]
            place[going] += 1
            new = ~visited[going, other]
            met, other = going[new], other[new]
            visited[met, other] = True
            apart = ((queries[met] - self.entries[part[met], other]) ** 2).sum(1)
            better = (apart < distance[met]) | ((apart == distance[met]) & (other < best[met]))
            moved = met[better]
            best[moved], distance[moved], place[moved] = other[better], apart[better], 0
        return best.reshape(-1, n_parts), distance.reshape(-1, n_parts)


def integer_parts(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    """``[vector, part, component]``: components times ``scale``, rounded down."""
    flat = np.asarray(vectors.flatten(), np.float64)
    whole = np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int64)
    return whole.reshape(len(vectors), parts, -1)


def complete_vectors(vectors: DataFrame, vector: str = "embedding", size: int | None = None) -> DataFrame:
    """The rows whose vector has components, all of them finite numbers, and
    ``size`` of them if that is given."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    long_enough = F.size(vector) > 0 if size is None else F.size(vector) == size
    return vectors.where(F.col(vector).isNotNull() & long_enough & finite)


def learn_codebooks(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> Codebooks:
    """Codebooks of ``entries`` entries for each of ``parts`` parts.

    They start as the complete vectors with the smallest keys, null keys last.
    In every round all parts go to their nearest entry, and each entry becomes
    the mean of its parts, rounded down; one without parts stays.  Vectors that
    repeat count as often as they occur; those of another length than the first
    one don't count.  With fewer vectors than ``entries`` the codebooks are as
    short, and without any they are empty.
    """
    chosen = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    order = F.col("key").asc_nulls_last(), F.col("vector")
    smallest = complete_vectors(chosen, "vector").orderBy(*order).first()
    if smallest is None:
        return Codebooks(np.zeros((parts, 0, 0), np.int64))
    size = len(smallest["vector"])
    if size % parts:
        raise ValueError(f"{size} components can't be cut into {parts} equal parts")
    complete = complete_vectors(chosen, "vector", size)
    first = [r["vector"] for r in complete.orderBy(*order).limit(entries).collect()]
    books = Codebooks(integer_parts(pa.array(first), parts, scale).transpose(1, 0, 2))
    for _ in range(rounds):
        books = _means(complete, books, scale)
    return books


def _means(complete: DataFrame, books: Codebooks, scale: int) -> Codebooks:
    n_parts, size, width = books.entries.shape
    columns = [f"c{i}" for i in range(width)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width + 1, n_parts * size), np.int64)
        for batch in batches:
            cut = integer_parts(batch.column(0), n_parts, scale)
            slots = (books.nearest(cut)[0] + np.arange(n_parts) * size).ravel()
            order = np.argsort(slots, kind="stable")
            used, starts = np.unique(slots[order], return_index=True)
            sums[0, used] += np.diff(np.append(starts, len(slots)))
            sums[1:, used] += np.add.reduceat(cut.reshape(-1, width)[order], starts).T if len(slots) else 0
        used = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (used, *sums[:, used])], names=["slot", "n", *columns])

    schema = ", ".join(f"{c} long" for c in ["slot", "n", *columns])
    # One row for each entry in use, however many vectors there are.
    totals = complete.select("vector").mapInArrow(add_up, schema).groupBy("slot").agg(*[F.sum(c).alias(c) for c in ["n", *columns]])
    means = books.entries.reshape(-1, width).copy()
    for slot, n, *total in totals.collect():
        means[slot] = np.array(total) // n
    return Codebooks(means.reshape(n_parts, size, width))


def nearest_entries(books: Codebooks, scale: int = 256):
    """A function of a column of complete vectors: their ``code``, one byte for
    each part, and ``error``, the sum of the squared distances."""
    n_parts = len(books.entries)

    @F.pandas_udf("code binary, error long")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for vectors in batches:
            found, apart = books.nearest(integer_parts(pa.array(vectors), n_parts, scale))
            yield pd.DataFrame({"code": [row.tobytes() for row in found.astype(np.uint8)], "error": apart.sum(1)})

    return encode


def encode_vectors(vectors: DataFrame, books: Codebooks, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The rows with a complete vector of the codebooks' length, with ``code``
    and ``error`` in place of columns of these names."""
    kept = [F.col(f"`{c}`") for c in vectors.columns if c not in ("code", "error")]
    coded: Column = nearest_entries(books, scale)(F.col(vector).cast("array<double>"))
    size = books.entries.shape[0] * books.entries.shape[2]
    found = complete_vectors(vectors, vector, size).select(F.struct(*kept).alias("_row"), coded.alias("_code"))
    return found.select("_row.*", "_code.*")
