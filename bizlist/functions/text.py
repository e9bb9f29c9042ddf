"""Text expressions shared by every job.

All functions take and return ``Column`` objects built from Spark's native
string functions, so they run inside whole-stage code generation on the
executors; none of them is a Python UDF.

Two comparison regimes exist in the listing data:

* *collated* comparisons (grouping, joining and taking maxima of business
  fields) ignore case, Latin accents and trailing spaces.  ``fold`` is the
  canonical key for that regime and ``ci_max`` the collated maximum.
* *exact* comparisons (distinct phone numbers, websites, sorting of pipe
  lists) use code-point order, which is Spark's native string order.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's ``\s`` understands it: the ASCII controls
# TAB..CR, the information separators, NEL and every Z* (separator) code
# point, which includes the no-break space.  Java's own ``\s`` misses most
# of them.
WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
WS_RUN = WS + "+"

# Letters, digits and underscore in any script: Python's ``\w``.
WORD = r"\p{L}\p{N}_"


def _latin_unaccent_table() -> tuple[str, str]:
    """Pairs (accented, plain) for precomposed Latin letters.

    Generated from Unicode's canonical decompositions over the Latin-1
    Supplement, Latin Extended-A/B and Latin Extended Additional blocks:
    a letter maps to its base letter when its decomposition is that base
    followed only by combining marks.  Letters without such a decomposition
    (for example ``œ``, ``æ``, ``ø``, ``ł``) are left unchanged.
    """
    src, dst = [], []
    code_points = list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00))
    for cp in code_points:
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        base = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _PLAIN = _latin_unaccent_table()

# Combining marks (category Mn) of the combining diacritical blocks, which
# decomposed Latin accents use.  Listed after the accented letters in one
# ``translate`` call, where characters without a replacement are deleted.
_MARKS = "".join(
    chr(cp)
    for lo, hi in [(0x0300, 0x0370), (0x1AB0, 0x1B00), (0x1DC0, 0x1E00), (0x20D0, 0x2100), (0xFE20, 0xFE30)]
    for cp in range(lo, hi)
    if unicodedata.category(chr(cp)) == "Mn"
)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squeeze(c: Column | str) -> Column:
    """Each whitespace run becomes one space; the result is trimmed."""
    return F.trim(F.regexp_replace(col(c), WS_RUN, " "))


def strip_ws(c: Column | str) -> Column:
    """Removes leading and trailing whitespace, as Python's ``str.strip``."""
    return F.regexp_replace(col(c), "^" + WS_RUN + "|" + WS_RUN + r"\z", "")


def remove_ws(c: Column | str) -> Column:
    """Deletes every whitespace character."""
    return F.regexp_replace(col(c), WS, "")


def is_blank(c: Column | str) -> Column:
    """True for '' and for text made only of whitespace (NULL stays NULL)."""
    return col(c).rlike("^" + WS + "*$")


def unaccent(c: Column | str) -> Column:
    """Strips accents from Latin letters and drops combining accent marks."""
    return F.translate(col(c), _ACCENTED + _MARKS, _PLAIN)


def fold(c: Column | str) -> Column:
    """Collation key: trailing spaces removed, accents stripped, upper-cased.

    ``ß`` becomes ``s`` first so that upper-casing cannot lengthen it.  Text
    with as many bytes as characters has no accents to look up.
    """
    v = col(c)
    accented = unaccent(F.rtrim(F.replace(v, F.lit("ß"), F.lit("s"))))
    return F.upper(F.when(F.octet_length(v) == F.length(v), F.rtrim(v)).otherwise(accented))


def norm(c: Column | str) -> Column:
    """Whitespace squeezed and trimmed, accents stripped, upper-cased."""
    return F.upper(unaccent(squeeze(c)))


def ci_max(c: Column | str) -> Column:
    """Aggregate: the value with the greatest ``fold``, ties by code point."""
    v = col(c)
    return F.max(F.struct(fold(v).alias("f"), v.alias("v")))["v"]


def clean_field(c: Column | str) -> Column:
    """Drops one leading ``.;,:`` and one trailing ``;,:``, then squeezes.

    A trailing separator directly before a final newline also counts as
    trailing.  The function is not idempotent: ``..a`` loses only one dot.
    """
    s = F.regexp_replace(col(c), r"^[.;,:]", "")
    s = F.regexp_replace(s, r"[;,:](\n?)\z", "$1")
    return squeeze(s)


def slugify(c: Column | str) -> Column:
    """URL slug: squeeze, strip accents, non-word runs to ``-``, lower-case.

    One final ``-`` is dropped, ``_`` becomes ``-``; a leading ``-`` stays and
    letters without a decomposition such as ``œ`` are kept.
    """
    s = unaccent(squeeze(c))
    s = F.regexp_replace(s, "[^" + WORD + "]+", "-")
    s = F.regexp_replace(s, "-$", "")
    return F.lower(F.translate(s, "_", "-"))


def clean_category(c: Column | str) -> Column:
    """Category cleaning: keep word characters, spaces and apostrophes.

    Whitespace runs become one space before other characters are deleted,
    so ``a - b`` keeps two spaces.  Accents stay; the result is lower-case.
    """
    s = F.regexp_replace(col(c), WS_RUN, " ")
    s = F.regexp_replace(s, "[^" + WORD + " ']", "")
    return F.lower(F.trim(s))


def squeeze_spaces(c: Column | str) -> Column:
    """Runs of plain spaces become one space (used for dictionary keys)."""
    return F.regexp_replace(col(c), " +", " ")


def basename(c: Column | str) -> Column:
    """Text after the last ``/``."""
    return F.regexp_extract(col(c), r"([^/]*)$", 1)


def dirname_prefix(c: Column | str) -> Column:
    """Text up to and including the last ``/`` ('' when there is none)."""
    return F.regexp_extract(col(c), r"^(.*/)?", 0)
