"""Near-duplicate business names within a postcode.

Similarity is the Jaccard index of the sets of 3-character substrings of the
normalised names.  Candidate pairs come from prefix filtering: with every
trigram set sorted by a global order (rarest first), two sets whose Jaccard
index is at least ``t`` must share a trigram among the first
``|s| - ceil(t·|s|) + 1`` of each.  Joining on (postcode, prefix trigram)
therefore finds every qualifying pair while the common trigrams, which
would pair everything with everything, stay out of the join; exact
similarity is then computed for the candidates only, where they are joined: a
pair counts at the first trigram it shares, so pairs are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import norm
from ..sources.tables import materialize


def trigram_sets(df: DataFrame, text: str) -> DataFrame:
    """Adds ``grams``: the distinct 3-character substrings of ``norm(text)``."""
    n = norm(text)
    grams = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(n) - 2, F.lit(1))),
        lambda i: F.substring(n, i, 3),
    )
    return df.withColumn(
        "grams", F.when(F.length(n) >= 3, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))
    )


def similar_names(entities: DataFrame, threshold_num: int = 4, threshold_den: int = 5) -> DataFrame:
    """Pairs of businesses with the same repaired postcode whose name
    trigram sets have a Jaccard index of at least ``num/den``.

    ``entities`` has ``key, name, cp_repaired``, one row for each ``key``.  Returns ``key_a, key_b,
    cp, similarity`` with ``key_a < key_b``.
    """
    base = trigram_sets(
        entities.where(F.col("cp_repaired") != "00000").select("key", "name", F.col("cp_repaired").alias("cp")),
        "name",
    ).where(F.size("grams") > 0)
    # The trigram sets feed both the frequency count and the candidate
    # generation: write them once.
    base = materialize(base, "name-trigrams")
    # Global trigram order: rarest first, ties by text.
    freq = base.select(F.explode("grams").alias("g")).groupBy("g").agg(F.count(F.lit(1)).alias("f"))
    size = F.size("grams")
    # |s| - ceil(t|s|) + 1 in integers: ceil(num*|s|/den) = (num*|s| + den - 1) div den.
    prefix_len = size - F.floor((size * threshold_num + threshold_den - 1) / threshold_den).cast("int") + 1
    tokens = base.select("key", "cp", "grams", F.explode("grams").alias("g")).join(freq, "g")
    ranked = tokens.groupBy("key", "cp", "grams").agg(
        F.array_sort(F.collect_list(F.struct("f", "g"))).alias("ordered")
    )
    ranked = ranked.select("key", "cp", F.transform("ordered", lambda s: s["g"]).alias("grams"))
    prefixes = ranked.select("key", "cp", "grams", F.explode(F.slice("grams", 1, prefix_len)).alias("g"))
    a = prefixes.select(F.col("key").alias("key_a"), "cp", "g", F.col("grams").alias("ga"))
    b = prefixes.select(F.col("key").alias("key_b"), "cp", "g", F.col("grams").alias("gb"))
    cand = a.join(b, ["cp", "g"]).where(F.col("key_a") < F.col("key_b"))
    # Size filter: a Jaccard index >= t needs |small| >= t·|large|.
    sa, sb = F.size("ga"), F.size("gb")
    cand = cand.where(
        F.least(sa, sb) * threshold_den >= F.greatest(sa, sb) * threshold_num
    )
    # The intersection keeps the global order.  Its first trigram is in both
    # prefixes if any shared one is, so each pair is found there once.
    shared = F.array_intersect("ga", "gb")
    cand = cand.where(shared[0] == F.col("g"))
    inter = F.size(shared)
    scored = cand.select("key_a", "key_b", "cp", inter.alias("_i"), (sa + sb - inter).alias("_u"))
    return scored.where(F.col("_i") * threshold_den >= F.col("_u") * threshold_num).select(
        "key_a", "key_b", "cp", (F.col("_i") / F.col("_u")).cast("double").alias("similarity")
    )
