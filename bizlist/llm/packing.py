"""Packing tokenized documents into sequences of fixed length.

Documents are cut into pieces no longer than a sequence, and the pieces are
dealt into groups, each packed by best-fit decreasing.  Dual feasible
functions give a lower bound on the sequences that a group needs.  Groups
that use more exchange their pieces and are packed again, for as long as
that saves sequences.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..sources.tables import materialize

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How byte-level BPE vocabularies of this kind split text before merging."""

END_OF_TEXT = "<|endoftext|>"
_IDS_PER_BATCH = 4_000_000


def load_tokenizer(ranks_path: str) -> tiktoken.Encoding:
    """The vocabulary of a ``.tiktoken`` rank file; the id after its last one
    is the end-of-text mark's."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks_path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


class Vocabulary:
    """Token ids of texts, by the fast reader of a ``.tiktoken`` rank file.  Its
    pattern fails on a million spaces in a row; such texts are read with the
    ``.json`` file of the same vocabulary beside it, which takes longer."""

    def __init__(self, ranks_path: str) -> None:
        self.path, self.fast, self.thorough = ranks_path, load_tokenizer(ranks_path), None

    def ids(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            self.thorough = self.thorough or Tokenizer.from_file(self.path.removesuffix(".tiktoken") + ".json")
            return self.thorough.encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """``key, piece, start, length, ids``: each document's token ids followed
    by ``end_id``, cut into pieces.

    Only documents over ``capacity`` are cut; all their pieces but the first
    are full.  ``ids`` holds unsigned 32-bit little-endian numbers, ``start``
    the document's ids before the piece.  A null text counts as empty and
    gives one piece that holds ``end_id`` alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(ranks_path)
        for batch in batches:
            rows, held = [], 0
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array(vocabulary.ids(value.as_py() or "") + [end_id], "<u4")
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(name, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                held += len(ids)
                if held >= _IDS_PER_BATCH:
                    yield _pieces(rows, batch.schema.field(0).type)
                    rows, held = [], 0
            yield _pieces(rows, batch.schema.field(0).type)

    kind = docs.schema[key].dataType.simpleString()
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return chosen.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids binary").withColumnRenamed("key", key)


def _pieces(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    types = {"key": key_type, "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length its bin and its place in it: longest first, each goes
    to the fullest bin that has room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms: some open bin has room r
    order = np.argsort(-lengths, kind="stable")
    for i, size in zip(order.tolist(), lengths[order].tolist()):
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = capacity, used, used + 1
        bins[i], offsets[i] = chosen, capacity - room
        if room > size:
            by_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets


def least_bins(lengths: np.ndarray, capacity: int, steps: int = 32) -> int:
    """A number of bins that no packing can go below.

    The best bound over two families of dual feasible functions: one counts
    lengths over ``capacity - e`` as whole bins and drops those under ``e``,
    the other rounds lengths down to multiples of ``capacity / (k + 1)``.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    if not len(sizes):
        return 0
    totals = []
    for e in {0, *sizes[sizes <= capacity // 2].tolist()}:
        worth = np.where(sizes > capacity - e, capacity, np.where(sizes < e, 0, sizes))
        totals.append(-(-int((worth * counts).sum()) // capacity))
    for k in range(1, steps + 1):
        scaled = sizes * (k + 1)
        worth = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        totals.append(-(-int((worth * counts).sum()) // (k * capacity)))
    return max(totals)


def _packed(pieces: DataFrame, groups: int, turn: int, capacity: int, number: str) -> DataFrame:
    """``pieces`` with their sequence and offset; ``spare``: the sequences
    that their group uses beyond its lower bound."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(number)
        lengths = rows["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        used = int(bins.max()) + 1
        ids = ((turn << 24) + int(rows["_group"].iloc[0]) << 32) + bins
        return pd.DataFrame({number: rows[number], "length": lengths, "sequence_id": ids, "offset": offsets, "spare": used - least_bins(lengths, capacity)})

    dealt = pieces.select(number, "length", F.pmod(F.xxhash64(F.col(number), F.lit(turn)), F.lit(groups)).alias("_group"))
    schema = f"{number} long, length long, sequence_id long, offset long, spare long"
    return materialize(dealt.groupBy("_group").applyInPandas(pack, schema), "packed")


def pack(pieces: DataFrame, capacity: int = 2048, group_pieces: int = 100_000) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces``, of which each has a
    ``length`` from 1 to ``capacity``.

    A full piece is a sequence of its own.  The others are packed in groups
    of about ``group_pieces``, the most that a task holds.  Columns of the two
    names are replaced; an empty table stays empty.
    """
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    numbered = materialize(pieces.select(*own).withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    full = F.col("length") == capacity
    open_pieces = numbered.where(~full).select("_piece", "length")
    left = open_pieces.count()
    settled, turn = [], 0
    packed = _packed(open_pieces, max(1, round(left / group_pieces)), turn, capacity, "_piece")
    while True:
        loose = packed.where("spare > 0")
        groups, used, left = loose.agg(F.countDistinct(F.shiftright("sequence_id", 32)), F.countDistinct("sequence_id"), F.count(F.lit(1))).first()
        if groups < 2:
            break
        turn += 1
        again = _packed(loose, max(1, min(groups - 1, round(left / group_pieces))), turn, capacity, "_piece")
        if again.agg(F.countDistinct("sequence_id")).first()[0] >= used:
            break
        settled.append(packed.where("spare = 0"))
        packed = again
    for part in settled:
        packed = packed.union(part)
    alone = numbered.where(full).select(*own, (-1 - F.col("_piece")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    placed = numbered.where(~full).join(packed.select("_piece", "sequence_id", "offset"), "_piece")
    return placed.select(*own, "sequence_id", "offset").union(alone)
