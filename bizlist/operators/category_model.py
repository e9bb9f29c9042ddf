"""Predicting a category for businesses that have none.

A multinomial naive Bayes model over the words of the business name and
description, trained and applied with Spark aggregations and joins:

* training counts (label, word) pairs and words per label;
* scoring takes blocks of businesses and joins each block's words to the
  labels that used them, so a business is scored only against labels sharing
  at least one word, and every unseen word contributes the label's smoothing
  term.  Scores stay within their block: only the best of each is passed on.

Labels with no word in common with a business are not scored; when no label
shares a word, the most frequent label is predicted with its prior as
confidence.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import unaccent

HITS_AT_ONCE = 2_000_000


def words(df: DataFrame, text_cols: list[str]) -> DataFrame:
    """``key, word``: lower-cased, accent-free words of two letters or more."""
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in text_cols])
    tokens = F.split(F.lower(unaccent(text)), r"[^\p{L}\p{N}]+")
    return df.select("key", F.explode(tokens).alias("word")).where(F.length("word") >= 2)


def train(labelled: DataFrame, text_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Fits the model on ``key, label`` rows carrying ``text_cols``.

    Returns ``(word_scores, label_scores)``: ``label, word, logp`` with the
    smoothed log-probability of a word under a label, and ``label, prior,
    unseen`` with the log prior and the log-probability of an unseen word.
    """
    w = words(labelled, text_cols).join(labelled.select("key", "label"), "key")
    pair = w.groupBy("label", "word").agg(F.count(F.lit(1)).alias("n"))
    per_label = w.groupBy("label").agg(F.count(F.lit(1)).alias("total"))
    vocab = w.select("word").distinct().agg(F.count(F.lit(1)).alias("v")).withColumn("_j", F.lit(1))
    docs = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("docs"))
    all_docs = labelled.agg(F.count(F.lit(1)).alias("all_docs")).withColumn("_j", F.lit(1))
    labels = (
        docs.join(per_label, "label", "left").withColumn("_j", F.lit(1))
        .join(vocab, "_j").join(all_docs, "_j")
        .select(
            "label",
            F.log(F.col("docs") / F.col("all_docs")).alias("prior"),
            (-F.log(F.coalesce("total", F.lit(0)) + F.col("v"))).alias("unseen"),
            "docs",
        )
    )
    word_scores = pair.join(labels.select("label", "unseen"), "label").select(
        "label", "word", (F.log(F.col("n") + 1) + F.col("unseen")).alias("logp")
    )
    return word_scores, labels


def _best_labels(rows: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    """The likeliest label of each ``key`` of one block, and its share among the
    labels that have a word in common with it.

    ``rows`` has a word a row, ``model`` every label of each of these words."""
    model = model.sort_values("word", kind="stable", ignore_index=True)
    # Codes in the order of the labels: the last of equally likely ones is taken.
    label_of, labels = pd.factorize(model["label"], sort=True)
    by_label = model.groupby(label_of)[["prior", "unseen"]].first()
    prior, unseen = by_label["prior"].to_numpy(), by_label["unseen"].to_numpy()
    logp = model["logp"].to_numpy()
    word_of, words = pd.factorize(model["word"])
    starts, sizes = np.searchsorted(word_of, np.arange(len(words))), np.bincount(word_of, minlength=len(words))
    key_of, keys = pd.factorize(rows["key"], sort=True)
    n_words = np.bincount(key_of, minlength=len(keys))
    place = pd.Index(words).get_indexer(rows["word"])
    key_of, place = key_of[place >= 0], place[place >= 0]
    order = np.argsort(key_of, kind="stable")
    key_of, place = key_of[order], place[order]
    firsts = np.flatnonzero(np.diff(key_of, prepend=-1))
    # So many keys at a time that their words and labels stay within memory.
    part = (np.cumsum(sizes[place]) // HITS_AT_ONCE)[firsts]
    cuts = [*firsts[np.flatnonzero(np.diff(part, prepend=-1))], len(place)]
    found = []
    for start, end in zip(cuts, cuts[1:]):
        n = sizes[place[start:end]]
        hits = np.arange(n.sum()) + np.repeat(starts[place[start:end]] - (np.cumsum(n) - n), n)
        pair_of, pairs = pd.factorize(np.repeat(key_of[start:end], n) * len(labels) + label_of[hits])
        key, label = np.divmod(pairs, len(labels))
        score = prior[label] + np.bincount(pair_of, logp[hits]) + (n_words[key] - np.bincount(pair_of)) * unseen[label]
        order = np.lexsort((label, score, key))
        key, label, score = key[order], label[order], score[order]
        last = np.flatnonzero(np.diff(key, append=-1))
        size = np.diff(last, prepend=-1)
        total = np.add.reduceat(np.exp(score - np.repeat(score[last], size)), last - size + 1)
        found.append(pd.DataFrame({"key": keys[key[last]], "label": labels[label[last]], "p": 1 / total}))
    return pd.concat(found) if found else pd.DataFrame({"key": [], "label": [], "p": []})


def predict(unlabelled: DataFrame, model: tuple[DataFrame, DataFrame], text_cols: list[str], block_size: int = 20_000) -> DataFrame:
    """``key, predicted_category, confidence`` for every row of ``unlabelled``.

    ``block_size`` businesses are scored together.  A larger block shuffles
    less of the model and takes more memory.
    """
    word_scores, labels = model
    n_blocks = unlabelled.count() // block_size + 1
    w = words(unlabelled, text_cols).where("key is not null").withColumn("block", F.pmod(F.xxhash64("key"), F.lit(n_blocks)))
    scores = word_scores.join(labels.select("label", "prior", "unseen"), "label")
    asked = w.select(F.col("block").alias("block"), F.col("word").alias("word")).distinct()
    needed = asked.join(scores, "word").select("block", "word", "label", "logp", "prior", "unseen")
    key_type = unlabelled.schema["key"].dataType.simpleString()
    best = w.groupBy("block").cogroup(needed.groupBy("block")).applyInPandas(_best_labels, f"key {key_type}, label string, p double")
    fallback = labels.orderBy(F.col("docs").desc(), F.col("label")).limit(1).select(
        F.col("label").alias("_fl"), F.exp("prior").alias("_fp"), F.lit(1).alias("_j")
    )
    out = unlabelled.select("key").join(best, "key", "left").withColumn("_j", F.lit(1)).join(fallback, "_j")
    return out.select(
        "key",
        F.coalesce(F.col("label"), F.col("_fl")).alias("predicted_category"),
        F.coalesce(F.col("p"), F.col("_fp")).cast("double").alias("confidence"),
    )


def holdout_accuracy(labelled: DataFrame, text_cols: list[str], test_share: int = 20) -> DataFrame:
    """Accuracy on a held-out ``test_share`` percent of the labelled rows
    (chosen by a hash of the key), next to always predicting the most
    frequent training label.  Returns ``metric, value``."""
    bucket = F.pmod(F.xxhash64("key"), F.lit(100))
    test = labelled.where(bucket < test_share)
    training = labelled.where(bucket >= test_share)
    model = train(training, text_cols)
    pred = predict(test.select("key", *text_cols), model, text_cols)
    scored = test.select("key", "label").join(pred, "key")
    majority = training.groupBy("label").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.col("n").desc(), F.col("label")
    ).limit(1).select(F.col("label").alias("_maj"), F.lit(1).alias("_j"))
    both = scored.withColumn("_j", F.lit(1)).join(majority, "_j")
    stats = both.agg(
        F.avg((F.col("label") == F.col("predicted_category")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == F.col("_maj")).cast("double")).alias("baseline"),
        F.count(F.lit(1)).cast("double").alias("test_rows"),
    )
    return stats.select(
        F.inline(F.array(
            F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
            F.struct(F.lit("baseline").alias("metric"), F.col("baseline").alias("value")),
            F.struct(F.lit("test_rows").alias("metric"), F.col("test_rows").alias("value")),
        ))
    )
