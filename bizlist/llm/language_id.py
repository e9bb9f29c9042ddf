"""Language identification with rank-order n-gram profiles.

A profile lists the most frequent letter n-grams (one to three letters, word
boundaries included) of a language, most frequent first.  A text gets the
language whose profile is nearest to the text's own ranking, measured by how
far each n-gram is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
"""N-grams kept in a profile, and in the ranking of a text."""

UNDETERMINED = "und"

_GAP = 1  # stands for everything between two words
_SLICE = 1 << 20


class LetterCodes:
    """Lower-case letters of texts as numbers, with the gap for all else.
    Remembers each code point it has met."""

    def __init__(self) -> None:
        self.known = np.zeros(0x110000, np.int64)

    def __call__(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = self.known[points]
        if not codes.all():
            for point in np.unique(points[codes == 0]).tolist():
                char = chr(point)
                self.known[point] = ord(char.lower()[0]) if char.isalpha() else _GAP
            codes = self.known[points]
        return codes


def gram_counts(text: str, codes: LetterCodes) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams, packed 21 bits a letter, and their counts."""
    found, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    letters = np.concatenate(([_GAP], codes(text), [_GAP]))
    gap = letters == _GAP
    letters = letters[~(gap & np.concatenate(([False], gap[:-1])))]
    for start in range(0, len(letters), _SLICE):
        one, two, three = (letters[start : start + _SLICE + n] for n in range(3))
        pairs = (two[:-1] << 21) | two[1:]
        triples = ((three[:-2] << 42) | (three[1:-1] << 21) | three[2:])[three[1:-1] != _GAP]
        grams, n = np.unique(np.concatenate((one[one != _GAP], pairs[pairs != (_GAP << 21 | _GAP)], triples)), return_counts=True)
        found.append(grams)
        counts.append(n)
    if len(found) == 2:
        return found[1], counts[1]
    grams, where = np.unique(np.concatenate(found), return_inverse=True)
    return grams, np.bincount(where, np.concatenate(counts), len(grams)).astype(np.int64)


def ranking(text: str | None, codes: LetterCodes, size: int = PROFILE_SIZE) -> np.ndarray:
    """The text's ``size`` most frequent n-grams, equal counts in code order;
    empty if it has no letter."""
    grams, counts = gram_counts(text or "", codes)
    if not np.any(grams > _GAP):
        return grams[:0]
    return grams[np.lexsort((grams, -counts))[:size]]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Ranked n-grams of each language of ``labelled``.

    Rows without text or language teach nothing.  The result holds ``size``
    numbers per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = LetterCodes()
        for batch in batches:
            for name, rows in batch.to_pandas().groupby("lang"):
                each = [gram_counts(t, codes) for t in rows["text"]]
                grams, where = np.unique(np.concatenate([g for g, _ in each]), return_inverse=True)
                n = np.bincount(where, np.concatenate([n for _, n in each]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(grams), pa.string()), "gram": grams, "n": n})

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    ranked = (
        rows.mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
        .where(F.col("place") <= size)
    )
    profiles: dict[str, list[int]] = {}
    for row in sorted(ranked.collect(), key=lambda r: (r["lang"], r["place"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def labelled_sample(docs: DataFrame, key: str = "doc_id", lang: str = "lang", per_language: int = 2000) -> DataFrame:
    """At most ``per_language`` rows of each language, chosen by a hash of
    ``key``: enough to fix the order of the most frequent n-grams."""
    order = F.xxhash64("_key"), F.col("_key")
    chosen = docs.where(F.col(lang).isNotNull()).select(F.col(key).alias("_key"), F.col(lang).alias("_lang")).distinct()
    # A language may hold most rows: first the smallest hashes of its parts, then
    # the smallest of these.
    for part in (F.pmod(F.xxhash64("_key", F.lit("part")), F.lit(256)), F.lit(0)):
        place = F.row_number().over(Window.partitionBy("_lang", part).orderBy(*order))
        chosen = chosen.withColumn("_n", place).where(F.col("_n") <= per_language).drop("_n")
    chosen = chosen.select("_key")
    return docs.join(F.broadcast(chosen), docs[key] == chosen["_key"], "left_semi")


def nearest_profile(grams: np.ndarray, profiles: dict[str, tuple[np.ndarray, np.ndarray]], size: int) -> tuple[str, float]:
    """The language with the least out-of-place distance, and how near it is:
    1 for the profile itself, 0 for no n-gram in common."""
    best, least = UNDETERMINED, 1.0
    if len(grams):
        places = np.arange(len(grams))
        for name, (known, place) in profiles.items():
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            off = np.where(known[at] == grams, np.minimum(np.abs(place[at] - places), size), size)
            distance = float(off.sum()) / (size * len(grams))
            if best == UNDETERMINED or distance < least:
                best, least = name, distance
    return best, 1.0 - least if best != UNDETERMINED else 0.0


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1), read off the whole text.

    A null text, a text without a letter and a text under no profile at all
    are ``und`` with score 0.  Equal distances go to the language first in
    the alphabet.  Columns of these two names are replaced.
    """
    by_code = {}
    for name in sorted(profiles):
        grams = np.array(profiles[name], np.int64)
        order = np.argsort(grams)
        by_code[name] = (grams[order], order)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codes = LetterCodes()
        for texts in batches:
            told = [nearest_profile(ranking(t, codes, size), by_code, size) for t in texts]
            yield pd.DataFrame(told, columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, predict(F.col(text)).alias("_language")).select(*kept, "_language.lang_pred", "_language.score")
