"""Passages of benchmark items in documents.

An item is searched for in windows of consecutive words.  A document can only
hold a window if it holds every word of it, so each window is looked up by
the one of its words that is rarest in the documents; where that word occurs
with room for the rest of the window around it, the whole window is compared
at the place it would have.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BLOCK_ROWS = 200_000


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in
    lower case; none for null."""
    text = F.coalesce(text, F.lit(""))
    beyond_ascii = text.rlike(r"[^\x00-\x7F]")
    folded = F.when(beyond_ascii, F.translate(text, string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.lower(text))
    return F.array_remove(F.split(folded, _BETWEEN_WORDS), "")


def item_windows(items: DataFrame, key: str, text: str, window_words: int) -> DataFrame:
    """``item, window``: each run of ``window_words`` words of an item, or all
    words of a shorter one."""
    split = items.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias("item"), words(F.col(text)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    spread = split.where(F.size("words") > 0).select("item", "words", F.explode(starts).alias("at"))
    return spread.select("item", F.slice("words", F.col("at"), F.lit(window_words)).alias("window")).distinct()


def _blocks(table: DataFrame, key: str, rows: int) -> Iterator[DataFrame]:
    """The table in parts of about ``rows`` rows, so that each can be broadcast."""
    parts = max(1, ceil(table.count() / rows))
    for part in range(parts):
        yield F.broadcast(table.where(F.pmod(F.xxhash64(key), F.lit(parts)) == part))


def _union(parts: list[DataFrame]) -> DataFrame:
    whole, *rest = parts
    for part in rest:
        whole = whole.union(part)
    return whole


def _with_rarest_word(windows: DataFrame, split: DataFrame) -> DataFrame:
    """Adds each window's ``word`` that is rarest in the documents and its
    place ``at``.  Windows with a word that no document has are left out."""
    vocabulary = materialize(windows.select(F.explode("window").alias("word")).distinct(), "item-words")
    spread = split.select(F.explode("words").alias("word"))
    counts = _union([spread.join(block, "word").groupBy("word").agg(F.count(F.lit(1)).alias("n")) for block in _blocks(vocabulary, "word", _BLOCK_ROWS)])
    return (
        windows.select("item", "window", F.posexplode("window").alias("at", "word"))
        .join(counts, "word", "left")
        .groupBy("item", "window")
        .agg(F.min(F.struct("n", "at", "word")).alias("rarest"), F.count("n").alias("known"))
        .where(F.col("known") == F.size("window"))
        .select("item", "window", "rarest.at", "rarest.word")
    )


def benchmark_hits(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", window_words: int = 10
) -> DataFrame:
    """``key, spans, items`` for each document that holds a window of an item.

    ``spans`` are the places of the windows, as numbers of the first word and
    of the word after the last; ``items`` the ids of the items, as sorted
    strings.  Documents that share a key are taken together.  Items without
    an id or a word are never found.
    """
    split = docs.select(F.col(key).alias("doc"), words(F.col(text)).alias("words"))
    windows = materialize(_with_rarest_word(item_windows(items, item_key, item_text, window_words), split), "item-windows")
    spread = split.select("doc", "words", F.posexplode("words").alias("place", "word"))
    first = F.col("place") - F.col("at")
    fits = (first >= 0) & (first + F.size("window") <= F.size("words"))
    found = _union([
        spread.join(block, "word")
        .where(fits & (F.slice("words", F.greatest(first, F.lit(0)) + 1, F.size("window")) == F.col("window")))
        .select("doc", "item", F.struct(first.alias("start"), (first + F.size("window")).alias("end")).alias("span"))
        for block in _blocks(windows, "word", _BLOCK_ROWS)
    ])
    together = found.groupBy("doc").agg(F.sort_array(F.collect_set("span")).alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))
    return together.withColumnRenamed("doc", key)


def covered_words(spans: Column) -> Column:
    """Words in at least one of the sorted spans."""
    start = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).alias("reach"))

    def add(state: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], state["reach"]), F.lit(0))
        return F.struct((state["covered"] + new).alias("covered"), F.greatest(state["reach"], span["end"]).alias("reach"))

    return F.aggregate(spans, start, add, lambda state: state["covered"])


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", window_words: int = 10) -> DataFrame:
    """``key, n_words, n_hit, items`` for every row of ``docs``: its words, those
    in a window of an item, and the ids of such items as sorted strings.

    Every row is a document of its own, also without a key or with a repeated
    one.  A null text has no words.
    """
    # A written number tells all rows apart.
    chosen = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(key).alias("_key"), F.col(text).alias("_text"))
    numbered = materialize(chosen, "numbered-documents")
    hits = benchmark_hits(numbered, items, "_row", "_text", window_words=window_words)
    counted = numbered.select("_row", "_key", F.size(words(F.col("_text"))).cast("long").alias("n_words"))
    return counted.join(hits, "_row", "left").select(
        F.col("_key").alias(key),
        "n_words",
        F.coalesce(covered_words(F.col("spans")), F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
