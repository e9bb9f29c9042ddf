"""Data-quality and coverage reports over extracts, businesses and replies.

Each report is a grouped aggregation; wherever a report needs distinct
counts per group, values are made distinct on (group, value) first so that
a hot group is spread over many tasks before it is counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import reply_fields
from ..functions.text import basename, fold, is_blank, norm, remove_ws, squeeze, strip_ws
from ..sources.tables import LISTING_FIELDS
from .geography import bounded_broadcast


def _distinct_count(df: DataFrame, group: list[str], value, name: str) -> DataFrame:
    """Distinct non-NULL ``value`` per ``group``, counted after a two-column distinct."""
    pairs = df.select(*group, value.alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return pairs.groupBy(*group).agg(F.count(F.lit(1)).alias(name))


def field_fill_rates(listings: DataFrame) -> DataFrame:
    """Per extract and layout column: lines, and lines with a non-blank value."""
    stacked = listings.select(
        "source_file",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), (F.col(c).isNotNull() & ~is_blank(c)).alias("f"))
            for c in LISTING_FIELDS
        ])),
    )
    return stacked.groupBy("source_file", "column_name").agg(
        F.count_if("f").alias("filled"), F.count(F.lit(1)).alias("lines")
    )


def city_postcode_mismatch(keyed: DataFrame, geo: DataFrame) -> DataFrame:
    """Lines whose city matches no name the tree gives their (exact) postcode."""
    names = geo.select(F.col("id").alias("cp"), norm("name").alias("_n"))
    known = bounded_broadcast(geo.select(F.col("id").alias("cp")).distinct())
    lines = keyed.join(known, "cp", "left_semi").withColumn("_c", norm("city"))
    matched = lines.join(
        bounded_broadcast(names.select("cp", F.col("_n").alias("_c")).distinct()), ["cp", "_c"], "left_anti"
    )
    return matched.select("id", "cp", "city")


def line_phones(keyed: DataFrame) -> DataFrame:
    """One row per (line, distinct phone) over ``tel1..tel4``, whitespace removed."""
    phones = F.array(*[F.when(~is_blank(c), remove_ws(c)) for c in ["tel1", "tel2", "tel3", "tel4"]])
    with_row = keyed.withColumn("_line", F.monotonically_increasing_id())
    return with_row.select(
        "_line", "name", F.explode(F.array_distinct(F.array_compact(phones))).alias("phone")
    )


def shared_phone_names(keyed: DataFrame, min_names: int = 5) -> DataFrame:
    """Phones carried by lines of at least ``min_names`` distinct folded names."""
    rows = line_phones(keyed)
    names = _distinct_count(rows, ["phone"], fold("name"), "names")
    lines = rows.groupBy("phone").agg(F.count(F.lit(1)).alias("lines"))
    return names.where(F.col("names") >= min_names).join(lines, "phone").select(
        "phone", F.col("names").cast("bigint"), F.col("lines").cast("bigint")
    )


def web_host(c) -> F.Column:
    """Host of a website value: scheme dropped, cut at ``/?#``, one ``www.`` dropped."""
    s = F.lower(F.trim(c))
    s = F.regexp_replace(s, r"^.*?://", "")
    s = F.regexp_extract(s, r"^([^/?#]*)", 1)
    return F.regexp_replace(s, r"^www\.", "")


def website_host_counts(attrs: DataFrame) -> DataFrame:
    rows = attrs.where((F.col("type") == "WebSite") & ~is_blank("clean"))
    rows = rows.select("key", web_host(F.col("clean")).alias("host"))
    counts = rows.groupBy("host").agg(F.count(F.lit(1)).alias("attributes"))
    ents = _distinct_count(rows, ["host"], F.col("key"), "entities")
    return counts.join(ents, "host")


def email_domain_counts(attrs: DataFrame) -> DataFrame:
    rows = attrs.where((F.col("type") == "Email") & F.col("clean").contains("@"))
    rows = rows.select("key", F.lower(F.trim(F.regexp_extract("clean", r"@([^@]*)$", 1))).alias("domain"))
    counts = rows.groupBy("domain").agg(F.count(F.lit(1)).alias("attributes"))
    ents = _distinct_count(rows, ["domain"], F.col("key"), "entities")
    return counts.join(ents, "domain")


def _department_prefix(cp) -> F.Column:
    t = strip_ws(cp)
    return F.when(F.length(t) >= 2, F.substring(t, 1, 2))


def name_keyed_namesakes(keyed: DataFrame) -> DataFrame:
    """Name-keyed businesses whose lines span several départements."""
    lines = keyed.select(
        "key", (is_blank("tel1") & is_blank("tel2")).alias("_named"), _department_prefix(F.col("cp")).alias("_d")
    )
    per_key = lines.groupBy("key").agg(
        F.min(F.col("_named").cast("int")).alias("_all_named"), F.count(F.lit(1)).alias("lines")
    )
    deps = _distinct_count(lines, ["key"], F.col("_d"), "departments")
    out = per_key.where(F.col("_all_named") == 1).join(deps, "key")
    return out.where(F.col("departments") >= 2).select(
        "key", F.col("departments").cast("bigint"), F.col("lines").cast("bigint")
    )


def exact_duplicate_lines(listings: DataFrame) -> DataFrame:
    cols = ["source_file"] + LISTING_FIELDS
    groups = listings.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select("source_file", "id", "name", "copies")


def duplicate_listing_groups(keyed: DataFrame) -> DataFrame:
    base = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("lines"))
    sources = _distinct_count(keyed, ["key"], F.col("source_id"), "sources")
    names = _distinct_count(keyed, ["key"], fold("name"), "names")
    out = base.where(F.col("lines") >= 2).join(sources, "key").join(names, "key")
    return out.select("key", "lines", F.col("sources").cast("bigint"), F.col("names").cast("bigint"))


def top_merge_keys(keyed: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` keys with most lines; a top-k report, so the limit is the feature.

    ``orderBy().limit()`` keeps the best ``n`` per partition before merging.
    """
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("lines"))
    total = keyed.agg(F.count(F.lit(1)).alias("_total")).withColumn("_j", F.lit(1))
    top = counts.orderBy(F.col("lines").desc(), F.col("key")).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("key"))).cast("int")
    ).withColumn("_j", F.lit(1))
    return ranked.join(total, "_j").select(
        "rank", "key", "lines", (F.col("lines") / F.col("_total")).alias("share")
    )


def source_overlap_pairs(provenance: DataFrame) -> DataFrame:
    """Businesses listed by both sources of each pair.

    Businesses are first grouped by their exact set of sources, and pairs
    are emitted once per distinct set, weighted by its number of businesses.
    The work grows with the number of distinct source sets, not of
    businesses, and a set's pairs are bounded by the number of sources.
    """
    sets = provenance.groupBy("key").agg(F.array_sort(F.collect_list("source_id")).alias("s"))
    weighted = sets.groupBy("s").agg(F.count(F.lit(1)).alias("w"))
    pairs = weighted.select(
        "w",
        F.explode(
            F.flatten(F.transform(
                "s",
                lambda a: F.transform(
                    F.filter("s", lambda b: b > a), lambda b: F.struct(a.alias("source_a"), b.alias("source_b"))
                ),
            ))
        ).alias("p"),
    )
    return pairs.groupBy("p.source_a", "p.source_b").agg(F.sum("w").alias("shared")).select(
        F.col("source_a").cast("int"), F.col("source_b").cast("int"), F.col("shared").cast("bigint")
    )


def source_exclusive_entities(provenance: DataFrame, sources: DataFrame) -> DataFrame:
    per_key = provenance.groupBy("key").agg(
        F.count(F.lit(1)).alias("_n"), F.min("source_id").alias("_only")
    )
    excl = per_key.where(F.col("_n") == 1).groupBy(F.col("_only").alias("source_id")).agg(
        F.count(F.lit(1)).alias("exclusive")
    )
    ents = provenance.groupBy("source_id").agg(F.count(F.lit(1)).alias("entities"))
    out = sources.select("source_id", "label").join(ents, "source_id", "left").join(excl, "source_id", "left")
    return out.select(
        "source_id", "label",
        F.coalesce("entities", F.lit(0)).cast("bigint").alias("entities"),
        F.coalesce("exclusive", F.lit(0)).cast("bigint").alias("exclusive"),
    )


def field_conflicts(keyed: DataFrame) -> DataFrame:
    def norm_nonblank(c):
        return F.when(~is_blank(c), fold(squeeze(c)))

    counts = [
        _distinct_count(keyed, ["key"], norm_nonblank(c), name)
        for c, name in [("cp", "cps"), ("address", "addresses"), ("city", "cities")]
    ]
    keys = keyed.select("key").distinct()
    out = reduce(lambda a, b: a.join(b, "key", "left"), counts, keys)
    out = out.select("key", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ["cps", "addresses", "cities"]])
    return out.where((F.col("cps") > 1) | (F.col("addresses") > 1) | (F.col("cities") > 1))


def postcode_repair_summary(repaired_lines: DataFrame, sources: DataFrame) -> DataFrame:
    how = F.col("cp_line_how")
    per = repaired_lines.groupBy("source_id").agg(
        F.count_if(how == "known").alias("known"),
        F.count_if(how == "fallback").alias("fallback"),
        F.count_if(how == "unknown").alias("unknown"),
    )
    out = sources.select("source_id").join(per, "source_id", "left")
    return out.select(
        "source_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["known", "fallback", "unknown"]]
    )


def orphan_attributes(attrs: DataFrame, keyed: DataFrame) -> DataFrame:
    orphans = attrs.join(keyed.select("id").distinct(), "id", "left_anti")
    return orphans.select("source_id", "id", "type", "clean")


def category_counts_by_department(rollup: DataFrame, entities: DataFrame) -> DataFrame:
    rows = rollup.where(F.col("categories") != "").join(entities.select("key", "cp_repaired"), "key")
    dep = F.when(F.col("cp_repaired") == "00000", F.lit("00")).otherwise(F.substring("cp_repaired", 1, 2))
    pairs = rows.select("key", dep.alias("department"), F.explode(F.split("categories", r"\|")).alias("category"))
    return pairs.groupBy("department", "category").agg(F.count_distinct("key").alias("entities"))


def attribute_type_mix(attributes: DataFrame) -> DataFrame:
    profile = F.regexp_extract(basename("source_file"), r"^(.*?)B_", 1)
    rows = attributes.select(profile.alias("profile"), "type", (F.col("clean").isNull() | (F.col("clean") == "")).alias("e"))
    return rows.groupBy("profile", "type").agg(F.count(F.lit(1)).alias("rows"), F.count_if("e").alias("empty"))


def reply_outcome():
    """What came of a geocoder reply, by its ``http_status`` and ``body``."""
    f = reply_fields(F.col("body"))
    return (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(~f["parsed"], F.lit("malformed"))
        .when((f["status"] == "OK") & f["lat"].isNotNull() & f["lng"].isNotNull(), F.lit("ok"))
        .when(f["status"] == "OK", F.lit("ok_unusable"))
        .otherwise(f["status"])
    )


def geocode_outcomes(replies: DataFrame) -> DataFrame:
    rows = replies.select(reply_outcome().alias("outcome"), "query")
    counts = rows.groupBy("outcome").agg(F.count(F.lit(1)).alias("replies"))
    queries = _distinct_count(rows, ["outcome"], F.col("query"), "queries")
    return counts.join(queries, "outcome", "left").select(
        "outcome", "replies", F.coalesce("queries", F.lit(0)).cast("bigint").alias("queries")
    )


def geocode_requests(coordinates: DataFrame, replies: DataFrame) -> DataFrame:
    """Geocoding queries still without coordinates: ``query, businesses,
    outcome``.

    ``coordinates`` has one row with a ``query`` per business, ``replies`` the
    one reply that stands for each query.  ``outcome`` tells lasting failures
    from passing ones; it is null for a query never answered.
    """
    waiting = coordinates.groupBy("query").agg(F.count(F.lit(1)).alias("businesses"))
    known = replies.select("query", reply_outcome().alias("outcome"), (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("_found"))
    return waiting.join(known, "query", "left").where(~F.coalesce("_found", F.lit(False))).select("query", "businesses", "outcome")


def unmapped_categories(cats: DataFrame, cleaned_dict: DataFrame) -> DataFrame:
    rows = cats.where(F.col("c_key") != "").join(
        bounded_broadcast(cleaned_dict.select(F.col("category_from").alias("c_key"))), "c_key", "left_anti"
    )
    counts = rows.groupBy(F.col("c_key").alias("category")).agg(F.count(F.lit(1)).alias("attributes"))
    ents = _distinct_count(rows.withColumnRenamed("c_key", "category"), ["category"], F.col("key"), "entities")
    return counts.join(ents, "category")
