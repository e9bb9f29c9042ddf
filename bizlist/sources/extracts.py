"""Listing ("A") and attribute ("B") extracts: pairing, keying and quarantine.

An extract line table has one row per CSV line with its ``source_file``.
Directories write one pair of files per search; the merge numbers the pairs
as sources, qualifies every id with its source number and computes the
merge key that decides which lines describe the same business.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.text import WS_RUN, basename, dirname_prefix, fold, is_blank, remove_ws
from .tables import ATTRIBUTE_FIELDS, LISTING_FIELDS

LISTING_SCHEMA = StructType([StructField(c.upper(), StringType()) for c in LISTING_FIELDS])
ATTRIBUTE_SCHEMA = StructType([StructField(c.upper(), StringType()) for c in ATTRIBUTE_FIELDS])

# Reader options for the semicolon extracts: quotes are doubled inside
# values, nothing is trimmed and an empty field stays ''.
CSV_READ_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "header": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "\u0000",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def read_extract_files(spark, paths: list[str], kind: str, root: str = "", **found: str) -> DataFrame:
    """Reads CSV extract files into a line table with ``source_file``.

    ``kind`` is ``'A'`` (22 columns) or ``'B'`` (5 columns).  Columns are
    read by position with an all-string schema; a short line leaves its
    missing fields NULL, which the loaders then quarantine.  ``source_file``
    is the file path relative to ``root``.  ``found`` holds further reader
    options, such as which files of a folder to take.
    """
    schema = LISTING_SCHEMA if kind == "A" else ATTRIBUTE_SCHEMA
    fields = LISTING_FIELDS if kind == "A" else ATTRIBUTE_FIELDS
    df = spark.read.options(**CSV_READ_OPTIONS, **found).schema(schema).csv(paths)
    # input_file_name() rather than the _metadata column: as a
    # non-deterministic expression it stays opaque to constraint inference,
    # which otherwise multiplies the path expression through the self-join
    # of lines and their file list.
    # The name is a URI: percent-escapes are decoded, '+' kept as it is.
    path = F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B")))
    if root:
        folder = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root).strip("/")
        path = F.regexp_replace(path, "^.*?/" + _regex_quote(folder) + "/", "")
    return df.select(
        path.alias("source_file"),
        *[F.col(c.upper()).alias(c) for c in fields],
    )


def read_extract_folder(spark, root: str, kind: str) -> DataFrame:
    """The lines of all ``A`` or ``B`` extract files at any depth below
    ``root``.  Quoted values may hold newlines, so one task reads each file."""
    return read_extract_files(spark, [root], kind, root, recursiveFileLookup="true", pathGlobFilter=f"*{kind}_*")


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "/" else ch for ch in s)


def discover_sources(listings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Pairs each A file with its B twin and numbers the pairs from 0.

    Candidates are the A files whose base name contains ``A_``; the twin
    replaces the first ``A_`` of the base name by ``B_``.  Pairs are
    numbered in code-point order of the A path, and labelled ``TB_`` + the
    path without ``.csv``, ``A_`` written ``_A_``, upper-cased, with every
    character other than ASCII letters and digits turned into ``_``.
    Returns ``source_id, label, path_a, path_b``.  The numbering window
    sees one row per extract file (metadata, not lines), so it runs as a
    single small task.
    """
    # As an aggregate the path is looked at once per file: conditions on a
    # grouping column would be tested on every line.
    a_files = listings.groupBy("source_file").agg(F.first("source_file").alias("path_a")).select("path_a").where(basename("path_a").contains("A_"))
    base = basename("path_a")
    twin = F.concat(dirname_prefix("path_a"), F.regexp_replace(base, r"^(.*?)A_", "$1B_"))
    marked = F.concat(dirname_prefix("path_a"), F.regexp_replace(base, r"^(.*?)A_", "$1_A_"))
    b_files = attributes.select(F.col("source_file").alias("path_b")).distinct()
    pairs = a_files.withColumn("path_b", twin).join(b_files, "path_b", "left_semi")
    label = F.concat(
        F.lit("TB_"),
        F.regexp_replace(F.upper(F.regexp_replace(marked, r"\.csv$", "")), "[^A-Za-z0-9]", "_"),
    )
    return pairs.select(
        (F.row_number().over(Window.orderBy("path_a")) - 1).cast("int").alias("source_id"),
        label.alias("label"),
        "path_a",
        "path_b",
    )


def _has_null(fields: list[str]) -> F.Column:
    """Whether a field is NULL, as one text expression rather than an OR chain
    (long boolean chains slow the optimizer's constraint inference down)."""
    return F.concat(*fields).isNull()


# A stray header line: every field equals its column name upper-cased.
_HEADER_TEXT = "\u0001".join(c.upper() for c in LISTING_FIELDS)


def _malformed_listing(df: DataFrame | None = None):
    header = (F.col("id") == "ID") & (F.concat_ws("\u0001", *[F.col(c) for c in LISTING_FIELDS]) == F.lit(_HEADER_TEXT))
    return (
        F.when(_has_null(LISTING_FIELDS), F.lit("short line: a field is missing"))
        .when(header, F.lit("stray header line"))
    )


def _malformed_attribute():
    return F.when(_has_null(ATTRIBUTE_FIELDS), F.lit("short line: a field is missing"))


def qualify_id(source_id, id_col) -> F.Column:
    """``id`` prefixed with the source number (two digits at least) and ``-``."""
    return F.concat(F.when(source_id < 10, "0").otherwise(""), source_id.cast("string"), F.lit("-"), id_col)


def merge_key(tel1, tel2, name) -> F.Column:
    """The key that decides which lines describe one business.

    The first non-blank of ``tel1``, ``tel2`` with whitespace removed;
    otherwise the name with whitespace runs as ``_``, cut to 30 characters.
    Dots and ``+33`` are kept; ``tel3`` and ``tel4`` are ignored.
    """
    return (
        F.when(~is_blank(tel1), remove_ws(tel1))
        .when(~is_blank(tel2), remove_ws(tel2))
        .otherwise(F.substring(F.regexp_replace(name, WS_RUN, "_"), 1, 30))
    )


def keyed_listings(listings: DataFrame, sources: DataFrame) -> DataFrame:
    """Well-formed lines of paired A files, with qualified id and merge key.

    Returns ``source_id, id, merge_key, key`` and the other 21 fields.
    """
    # One row per extract file.  A shuffle would send all lines of a file to
    # one task.
    lines = listings.join(
        F.broadcast(sources.select(F.col("path_a").alias("source_file"), "source_id")), "source_file"
    )
    good = lines.where(_malformed_listing(lines).isNull())
    mk = merge_key(F.col("tel1"), F.col("tel2"), F.col("name"))
    return good.select(
        "source_id",
        qualify_id(F.col("source_id"), F.col("id")).alias("id"),
        mk.alias("merge_key"),
        fold(mk).alias("key"),
        *LISTING_FIELDS[1:],
    )


def keyed_attributes(attributes: DataFrame, sources: DataFrame, keyed: DataFrame) -> DataFrame:
    """Well-formed lines of paired B files, carrying their listing's merge key.

    The key comes from the keyed listing with the same qualified id (the
    greatest merge key by code point when a file repeats an id); an orphan
    value keeps ``''``.  Returns ``source_id, id, merge_key, key, type, raw,
    clean``.
    """
    lines = attributes.join(
        F.broadcast(sources.select(F.col("path_b").alias("source_file"), "source_id")), "source_file"
    )
    good = lines.where(_malformed_attribute().isNull()).select(
        "source_id",
        qualify_id(F.col("source_id"), F.col("id")).alias("id"),
        "type",
        "raw",
        "clean",
    )
    # One merge key per qualified id, aggregated map-side before the join.
    keys = keyed.groupBy("id").agg(F.max("merge_key").alias("merge_key")).withColumn("key", fold("merge_key"))
    joined = good.join(keys, "id", "left")
    return joined.select(
        "source_id", "id", *[F.coalesce(c, F.lit("")).alias(c) for c in ("merge_key", "key")], "type", "raw", "clean"
    )


def quarantine_lines(listings: DataFrame, attributes: DataFrame, sources: DataFrame) -> DataFrame:
    """Malformed lines of the paired files with a reason, instead of loading them.

    Returns ``source_file, id, reason``; repeats are kept.
    """
    a_lines = listings.join(
        F.broadcast(sources.select(F.col("path_a").alias("source_file"))), "source_file", "left_semi"
    )
    a_bad = a_lines.select("source_file", "id", _malformed_listing(a_lines).alias("reason"))
    b_lines = attributes.join(
        F.broadcast(sources.select(F.col("path_b").alias("source_file"))), "source_file", "left_semi"
    )
    b_bad = b_lines.select("source_file", "id", _malformed_attribute().alias("reason"))
    return a_bad.unionByName(b_bad).where(F.col("reason").isNotNull())


def read_category_file(spark, path: str) -> DataFrame:
    """The comma-separated category dictionary file as ``line_no,
    category_from, category_to`` (header skipped; a missing file is an empty
    dictionary).  Lines are numbered in file order so that the last of
    several lines for one source can win."""
    from pyspark.errors import AnalysisException

    empty = spark.createDataFrame([], "line_no int, category_from string, category_to string")
    try:
        text = spark.read.text(path, wholetext=True)
    except AnalysisException:
        return empty
    lines = text.select(F.posexplode(F.split("value", r"\r?\n")).alias("line_no", "line"))
    lines = lines.where((F.col("line_no") > 0) & (F.col("line") != ""))
    parsed = lines.select("line_no", F.from_csv("line", "a string, b string", {"sep": ","}).alias("r"))
    return parsed.select(
        F.col("line_no").cast("int"),
        F.coalesce("r.a", F.lit("")).alias("category_from"),
        F.coalesce("r.b", F.lit("")).alias("category_to"),
    )


def read_geo_file(spark, path: str) -> DataFrame:
    """The semicolon geographic tree file (``ID;NAME;PARENT`` with a header)."""
    schema = "id string, name string, parent string"
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
