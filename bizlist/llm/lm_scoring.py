"""How much nearer a document is to a target domain than to the whole corpus.

Two bigram models of the same vocabulary and smoothing, one of the target
documents and one of all documents, each give every word a loss.  A document's
score is the mean difference: below zero, the target model expects it more.

All words and all pairs of neighbouring words count, however rare.  No task
holds a model: the documents are put into blocks of a few million bytes, each
block counts its own words and pairs, and is told how often the other blocks
have them.  What only one block has, most pairs by far, needs no stored count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, in lower case, and how many each text has."""
    # Arrow reads past the end of a text that ends in white space, and then may
    # leave the space on the last word: such texts are trimmed first.
    parts = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))
    words = parts.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    text_of = np.repeat(np.arange(len(texts)), pc.list_value_length(parts))
    return words.filter(full), np.bincount(text_of[full.to_numpy(zero_copy_only=False)], minlength=len(texts))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _packed(counts: np.ndarray) -> bytes:
    """Four rows of counts, compressed: most are small."""
    return pa.compress(np.ascontiguousarray(counts), "zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type, n_keys: int) -> np.ndarray:
    size = 4 * n_keys * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(packed, size, "zstd"), kind).reshape(4, n_keys)


@dataclass
class BlockCounts:
    """What one block counts.  ``keys`` are hashes of its distinct pairs and then
    of its distinct words, which alone are odd.  The rows of ``counts`` say how
    often each occurs in the corpus and in the target documents, and how often
    a word is the first of a pair in either.  ``pair_of`` has the pair of every
    word, and ``first`` and ``second`` the words of every pair."""

    keys: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray
    pair_of: np.ndarray
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, counted: pa.Array, target: pa.Array) -> BlockCounts:
        words, sizes = words_of(texts)
        words = words.dictionary_encode()
        # The empty word stands before the first of a text.
        names = np.array(["", *words.dictionary.to_pylist()], object)
        codes = words.indices.to_numpy().astype(np.int64) + 1
        before = np.append(0, codes)[:-1]
        before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
        pair_of, pairs = pd.factorize(before * len(names) + codes)
        first, second = np.divmod(pairs, len(names))
        hashes = pd.util.hash_array(names, categorize=False)
        keys = np.concatenate((_mixed(_mixed(hashes)[first] + hashes[second]) & ~np.uint64(1), hashes | np.uint64(1)))
        counts = np.zeros((4, len(keys)), np.int64)
        for row, documents in enumerate((counted, target)):
            weights = np.repeat(documents.to_numpy(zero_copy_only=False).astype(float), sizes)
            counts[row, : len(pairs)] = np.bincount(pair_of, weights, len(pairs))
            counts[row, len(pairs) :] = np.bincount(codes, weights, len(names))
            counts[row + 2, len(pairs) :] = np.bincount(before, weights, len(names))
        return cls(keys, counts, sizes, pair_of, first, second)

    def buckets(self, n_buckets: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each bucket with the places of its keys."""
        bucket = (_mixed(self.keys) % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        for places in np.split(order, starts[1:]):
            yield int(bucket[places[0]]), places

    def losses(self, model: int, total: int, kinds: int, mix: float) -> np.ndarray:
        """The loss of every pair by the corpus (0) or the target documents (1)."""
        pairs, words = np.split(self.counts[model], [len(self.first)])
        before = self.counts[model + 2, len(self.first) :]
        share = (words[self.second] + 1) / (total + kinds + 1)
        return -np.log(mix * pairs / np.maximum(before[self.first], 1) + (1 - mix) * share)


def _blocks(docs: DataFrame, key_type: str, block_bytes: int) -> DataFrame:
    """``docs`` (``key, text, scored, counted, target``) with many documents a row."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            starts = np.flatnonzero(np.diff(np.cumsum(size) // block_bytes, prepend=-1))
            offsets = pa.array(np.append(starts, batch.num_rows), pa.int32())
            columns = [pa.ListArray.from_arrays(offsets, column) for column in batch.columns]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.add.reduceat(size, starts))], [*batch.schema.names, "size"])

    schema = f"key array<{key_type}>, text array<string>, scored array<boolean>, counted array<boolean>, target array<boolean>, size long"
    return materialize(docs.mapInArrow(gather, schema).withColumn("block", F.monotonically_increasing_id()), "document-blocks", "zstd")


def _counts_elsewhere(blocks: DataFrame, n_buckets: int) -> DataFrame:
    """For each block and bucket, which of its keys other blocks have too
    (``shared`` has a bit for each, in the order of ``BlockCounts.buckets``) and
    their packed ``counts`` there.  One row of each bucket also has its number of different words and
    of words in all.  Within a bucket 48 bits tell keys apart."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.column("block")):
                own = BlockCounts.of(*(batch.column(c)[i].values for c in ("text", "counted", "target")))
                short, counts = own.keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6], own.counts.astype(np.uint32)
                bucket, keys, counts = zip(*((b, short[places].tobytes(), _packed(counts[:, places])) for b, places in own.buckets(n_buckets)))
                yield pa.RecordBatch.from_pydict({"block": [block.as_py()] * len(bucket), "bucket": bucket, "keys": keys, "counts": counts})

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        sizes = [len(keys) // 6 for keys in asked["keys"]]
        long = np.zeros((sum(sizes), 8), np.uint8)
        long[:, :6] = np.frombuffer(b"".join(asked["keys"]), np.uint8).reshape(-1, 6)
        key_of, keys = pd.factorize(long.view("<u8").ravel())
        own = np.hstack([_unpacked(part, np.uint32, n) for part, n in zip(asked["counts"], sizes)])
        total = np.stack([np.bincount(key_of, row, len(keys)).astype(np.int64) for row in own])
        shared = (total[0] + total[2])[key_of] > own[0].astype(np.int64) + own[2]
        ends = np.cumsum(sizes)[:-1]
        elsewhere = total[:, key_of[shared]] - own[:, shared]
        is_word = (keys & np.uint64(1)).astype(bool)
        once = np.arange(len(asked)) == 0
        return asked[["block", "bucket"]].assign(
            shared=[np.packbits(part).tobytes() for part in np.split(shared, ends)],
            counts=[_packed(part) for part in np.split(elsewhere, np.cumsum(shared)[ends - 1], axis=1)],
            kinds=once * np.count_nonzero(total[0, is_word]),
            words=once * total[0, is_word].sum(),
            words_target=once * total[1, is_word].sum(),
        )

    asked = blocks.select("block", "text", "counted", "target").mapInArrow(ask, "block long, bucket long, keys binary, counts binary")
    schema = "block long, bucket long, shared binary, counts binary, kinds long, words long, words_target long"
    return materialize(asked.groupBy("bucket").applyInPandas(answer, schema), "counts-elsewhere", "zstd")


def score_documents(
    docs: DataFrame,
    targets: DataFrame,
    corpus: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
    mix: float = 0.5,
    block_bytes: int = 2_000_000,
    bucket_bytes: int = 4_000_000,
) -> DataFrame:
    """``key, n_words, loss_difference`` for each row of ``docs``: the mean loss
    under the target model less that under the background model.

    The background model counts every row of ``corpus`` (``docs`` unless given),
    the target model those whose ``key`` is in ``targets``.  A word's
    probability mixes the pair's share, by ``mix``, with the word's own, one
    count added.  A null text has no words; the mean is null without words.
    Rows with a null or repeated key are scored each on their own.

    A block holds ``block_bytes`` of text, or one longer document, and the words
    and pairs of ``bucket_bytes`` are added up at a time.  Both change only the
    memory a task takes and the rows shuffled: raise them together with the
    executors' memory for very large corpora.
    """
    yes, no = F.lit(True), F.lit(False)
    # The targets may grow with the documents, so they are never broadcast.
    marked = targets.select(F.col(key).alias("key"), yes.alias("target")).distinct().hint("merge")
    counted = (docs if corpus is None else corpus).select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = counted.join(marked, "key", "left").select("key", "text", F.lit(corpus is None).alias("scored"), yes.alias("counted"), F.coalesce("target", no).alias("target"))
    if corpus is not None:
        rows = rows.union(docs.select(key, text, yes, no, no))
    key_type = rows.schema["key"].dataType.simpleString()
    blocks = _blocks(rows, key_type, block_bytes)
    n_buckets = (blocks.agg(F.sum("size")).first()[0] or 0) // bucket_bytes + 1
    elsewhere = _counts_elsewhere(blocks, n_buckets)
    kinds, *totals = (n or 0 for n in elsewhere.agg(F.sum("kinds"), F.sum("words"), F.sum("words_target")).first())

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        keys, texts, scored, counted, target = (block.column(c)[0].values for c in ("key", "text", "scored", "counted", "target"))
        own = BlockCounts.of(texts, counted, target)
        places_of = dict(own.buckets(n_buckets))
        for bucket, shared, counts in zip(*(answers.column(c).to_pylist() for c in ("bucket", "shared", "counts"))):
            places = places_of[bucket]
            places = places[np.unpackbits(np.frombuffer(shared, np.uint8), count=len(places)).astype(bool)]
            own.counts[:, places] += _unpacked(counts, np.int64, len(places))
        difference = own.losses(1, totals[1], kinds, mix) - own.losses(0, totals[0], kinds, mix)
        text_of = np.repeat(np.arange(len(texts)), own.sizes)
        mean = np.bincount(text_of, difference[own.pair_of], len(texts)) / np.maximum(own.sizes, 1)
        return pa.table([keys, own.sizes, pa.array(mean, mask=own.sizes == 0)], [key, "n_words", "loss_difference"]).filter(scored)

    answers = elsewhere.select("block", "bucket", "shared", "counts").groupBy("block")
    return blocks.drop("size").groupBy("block").cogroup(answers).applyInArrow(score, f"`{key}` {key_type}, n_words long, loss_difference double")
