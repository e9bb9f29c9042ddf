"""Licence statements in texts, by likeness to templates.

Texts and templates are normalised to lower-case words.  A run of words bears a
licence if the Dice coefficient of its word pairs and a template's reaches a
threshold.  That bounds how many of the template's pairs may be missing, so a
statement always holds one of the template's telling words.  A text without any
is ruled out at once.  Around each telling word, the run of words of the
template's size is compared that puts the word where the template has it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parts that several of the full licence texts share.
_MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
_BSD_TERMS = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
_BSD_DISCLAIMER = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."

TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT} The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-2-Clause", f"{_BSD_TERMS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_TERMS} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. {_BSD_DISCLAIMER}"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
)
"""Licence names with the statements and notices that announce them."""


_BETWEEN_WORDS = r"[^a-z0-9\u00c0-\u1fff\u2c00-\uffff]+"
"""ASCII signs, Latin-1 signs, general punctuation and symbols."""


def normalised_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), _BETWEEN_WORDS), "")


def word_pairs(words: Column) -> Column:
    """The distinct pairs of neighbouring words; none for under two words."""
    last = F.greatest(F.size(words) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(words, 1, last), F.slice(words, 2, last), lambda a, b: F.concat_ws(" ", a, b)))


def telling_words(words: list[str], missing: float) -> set[str]:
    """Words, longest first, in more of the pairs than the share ``missing``."""
    pairs, chosen = set(zip(words, words[1:])), set()
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if sum(not chosen.isdisjoint(p) for p in pairs) > missing * len(pairs):
            break
        chosen.add(word)
    return chosen


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text", templates=TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """``key, place, licence, dice, passage`` for each licence that a text states.

    ``place`` is the number, from 0, of the first word of ``passage``, its
    normalised words.  A licence stated several times in a text is reported
    where it is likest to a template, first in the text if equally so.  Of
    licences whose passages overlap only the likest counts, then the longest,
    then the first by name.  Every row is a text of its own, repeated rows too;
    a null or empty text states nothing.
    """
    least = threshold / (2 - threshold)
    stated = docs.sparkSession.createDataFrame([tuple(t) for t in templates], "licence string, text string")
    known = stated.select("licence", normalised_words(F.col("text")).alias("words")).collect()
    telling = sorted(set().union(*(telling_words(r["words"], 1 - least) for r in known)))
    reach = max(len(r["words"]) for r in known)
    # One row for each telling word of a template: fewer than TEMPLATES has words.
    anchors = [(w, i, r["licence"], len(r["words"]), r["words"]) for r in known for i, w in enumerate(r["words"]) if w in telling_words(r["words"], 1 - least)]
    anchors = docs.sparkSession.createDataFrame(anchors, "word string, offset int, licence string, size int, own array<string>")
    anchors = F.broadcast(anchors.withColumn("own", word_pairs(F.col("own"))))

    split = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(key).alias("_key"), normalised_words(F.col(text)).alias("words"))
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(telling), i)), lambda i: i.isNotNull())
    # Only the words around a telling one leave the text with it.
    around = F.transform(places, lambda i: F.struct(
        i.alias("at"), F.get("words", i).alias("word"), F.least(i, F.lit(reach)).alias("before"),
        F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach)).alias("near"),
    ))
    found = split.where(F.arrays_overlap("words", F.lit(telling))).select("_row", "_key", F.inline(around))
    start = F.greatest(F.col("before") - F.col("offset"), F.lit(0))
    passages = found.join(anchors, "word").select(
        "_row", "_key", "licence", "own", (F.col("at") - F.col("before") + start).alias("place"), F.slice("near", start + 1, F.col("size")).alias("passage")
    ).withColumn("pairs", word_pairs(F.col("passage")))
    near = F.size("pairs").between(F.size("own") * least, F.size("own") / least)
    dice = 2 * F.size(F.array_intersect("pairs", "own")) / (F.size("pairs") + F.size("own"))
    fits = passages.where(near).withColumn("dice", dice).where(F.col("dice") >= threshold)
    size = F.size("passage")
    rank = F.struct(F.col("dice"), size.alias("size"), (-F.col("place")).alias("first"))
    best = fits.groupBy("_row", "_key", "licence").agg(F.max_by(F.struct("dice", size.alias("size"), "place", "passage"), rank).alias("best"))
    each = best.groupBy("_row", "_key").agg(F.collect_list(F.struct("licence", "best.*")).alias("all"))

    def overshadowed(a: Column, b: Column) -> Column:
        meet = (b["place"] < a["place"] + a["size"]) & (a["place"] < b["place"] + b["size"])
        order = lambda x: F.struct(-x["dice"], -x["size"], x["licence"])
        return meet & (order(b) < order(a))

    # A text has at most one entry for each licence here.
    alone = F.filter("all", lambda a: ~F.exists("all", lambda b: overshadowed(a, b)))
    return each.select("_key", F.inline(alone)).select(F.col("_key").alias(key), "place", "licence", "dice", F.array_join("passage", " ").alias("passage"))
