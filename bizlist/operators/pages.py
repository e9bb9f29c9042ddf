"""Jobs over stored directory pages: result pages and detail pages.

The raw selector matches come from one ``mapInArrow`` pass per page kind
(``html_fields``); the columns are pruned to what the parser needs before
that pass, since Catalyst cannot prune through Python.  Everything after it
is Spark expressions, joins and aggregations.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import WS, WS_RUN, clean_field, squeeze, strip_ws
from pyspark import cloudpickle

from . import html_fields
from ..sources.tables import materialize, session_setting
from .ordering import with_rank

# The parser module depends only on the standard library and pyarrow, so it
# travels with the tasks: executors need no copy of this package installed.
cloudpickle.register_pickle_by_value(html_fields)

PAGE_BATCH_BYTES = 4 << 20
BLOCKED_MESSAGE = "Nos systèmes ont détecté un trafic important"
# Labels of the typed phone slots on PJ detail pages, with the type each gives.
PHONE_LABEL_TYPES = {"tél": "FixedPhone", "Mobile": "MobilePhone", "Fax": "Fax"}
COMPANY_FACTS = ["creation", "siret", "type", "count", "owner"]


def joined(arr: Column) -> Column:
    """Matches joined with ``¤`` and stripped; no match gives ''."""
    return strip_ws(F.array_join(arr, "¤"))


def _parsed_once(fields: DataFrame, purpose: str) -> DataFrame:
    """Parser output written before use: parsing is the costly step, and most
    jobs read its result several times.  Streams pass through.

    Batches are cut by their bytes, so that large pages don't fill the memory of
    the Python workers."""
    if fields.isStreaming:
        return fields
    with session_setting(fields.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", str(PAGE_BATCH_BYTES)):
        return materialize(fields, purpose)


def result_page_fields(pages: DataFrame) -> DataFrame:
    """Parser output for every result page (``page_no`` not NULL), with the
    page's ``profile, search, partition_id, page_no, url``.  Works on batch
    and streaming frames alike: no join back to the pages is needed."""
    result = pages.where(F.col("page_no").isNotNull())
    result = result.select("page_id", "profile", "search", "partition_id", "page_no", "url", "html")
    return _parsed_once(result.mapInArrow(html_fields.result_batches, html_fields.RESULT_SCHEMA), "result-pages")


result_page_fields_stream = result_page_fields


def detail_page_fields(pages: DataFrame) -> DataFrame:
    """Parser output for every detail page (``page_no`` NULL), with the
    page's ``profile, search, partition_id, url``."""
    detail = pages.where(F.col("page_no").isNull())
    detail = detail.select("page_id", "profile", "search", "partition_id", "url", "html")
    return _parsed_once(detail.mapInArrow(html_fields.detail_batches, html_fields.DETAIL_SCHEMA), "detail-pages")


# -- result pages --------------------------------------------------------
def classify_result_pages(fields: DataFrame) -> DataFrame:
    """``ok``, ``empty``, ``blocked`` or ``incomplete`` per result page, with
    the advertised count text (NULL for profiles that show none).

    Returns ``page_id, profile, search, partition_id, page_no, status,
    result_count_text``.
    """
    blocked = (F.col("profile") == "n118") & F.coalesce(
        squeeze(F.get(F.col("blocked_texts"), 0)).startswith(BLOCKED_MESSAGE), F.lit(False)
    )
    status = (
        F.when(~F.col("has_marker"), F.lit("incomplete"))
        .when(blocked, F.lit("blocked"))
        .when(F.col("empty_marker"), F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    count = F.when(
        F.col("profile") != "mw",
        F.array_join(F.transform(F.coalesce("count_texts", F.array()), lambda t: squeeze(t)), "¤"),
    )
    return fields.select(
        "page_id", "profile", "search", "partition_id", "page_no",
        status.alias("status"), count.alias("result_count_text"),
    )


def detail_links(fields: DataFrame) -> DataFrame:
    """Business links of result pages in document order: ``page_id, pos, url``."""
    exploded = fields.select("page_id", F.posexplode("link_urls").alias("pos", "url"))
    return exploded.where(F.col("url").isNotNull()).select(
        "page_id", F.col("pos").cast("int"), "url"
    )


def link_urls() -> Column:
    """The business links of a stored result page as an array, null for links
    without an address.  Unlike ``detail_links`` it leaves the page's other
    columns in place, which a stream needs to keep its event time."""

    @F.pandas_udf("array<string>")
    def read(profiles: pd.Series, urls: pd.Series, numbers: pd.Series, pages: pd.Series) -> pd.Series:
        rows = zip(profiles, urls, numbers, pages)
        return pd.Series([html_fields.result_page_fields(p, u, int(n), html_fields.parse(html))["link_urls"] for p, u, n, html in rows], dtype=object)

    return read("profile", "url", "page_no", "html")


def next_pages(fields: DataFrame) -> DataFrame:
    return fields.select("page_id", "next_url")


# -- detail pages --------------------------------------------------------
def validate_detail_pages(fields: DataFrame) -> DataFrame:
    return fields.select(
        "page_id",
        "profile",
        "accepted",
        F.when(~F.col("accepted"), F.coalesce("reject_reason", F.lit("rejected"))).alias("reject_reason"),
    )


def fact_text(fact: str) -> Column:
    return F.array_join(F.transform(fact, lambda t: squeeze(t)), "¤")


def company_facts(fields: DataFrame) -> DataFrame:
    """Five labelled company facts of each MW detail page."""
    mw = fields.where(F.col("profile") == "mw")
    return mw.select("page_id", *[fact_text(f).alias(f) for f in COMPANY_FACTS])


def phone_type(label: Column) -> Column:
    """Label of a typed PJ phone to its attribute type."""
    lab = strip_ws(F.regexp_replace(strip_ws(label), WS_RUN + r":\z", ""))
    out = F.lit("UnspecifiedPhone")
    for text, typ in reversed(list(PHONE_LABEL_TYPES.items())):
        out = F.when(lab == text, F.lit(typ)).otherwise(out)
    return out


def clean_phone(number: Column) -> Column:
    """One leading dot dropped, stripped, then the field cleaning."""
    return clean_field(strip_ws(F.regexp_replace(strip_ws(number), r"^\.", "")))


def pj_phones(fields: DataFrame) -> DataFrame:
    """Typed phones of every PJ detail page: ``page_id, pos, phone_type, number``."""
    pj = fields.where(F.col("profile") == "pj")
    rows = pj.select(
        "page_id",
        F.posexplode(F.arrays_zip("phone_labels", "phone_numbers")).alias("pos", "p"),
    )
    return rows.select(
        "page_id",
        F.col("pos").cast("int"),
        phone_type(F.col("p.phone_labels")).alias("phone_type"),
        clean_phone(F.col("p.phone_numbers")).alias("number"),
    )


def identity_columns() -> list[Column]:
    """Cleaned ``name, street, postcode, city`` of a parsed detail page."""
    prof = F.col("profile")
    name = joined(F.col("name"))
    name = F.when(
        prof == "pj", strip_ws(F.regexp_replace(name, WS_RUN + r"Afficher le numéro\z", ""))
    ).otherwise(name)
    postcode = joined(F.col("postcode"))
    postcode = (
        F.when(prof == "pj", strip_ws(F.regexp_replace(postcode, "^[,;:.]" + WS_RUN, "")))
        .when(prof == "n118", F.regexp_replace(postcode, "[^0-9]", ""))
        .otherwise(postcode)
    )
    return [
        clean_field(name).alias("name"),
        clean_field(joined(F.col("street"))).alias("street"),
        clean_field(postcode).alias("postcode"),
        clean_field(joined(F.col("city"))).alias("city"),
    ]


def identity(fields: DataFrame) -> DataFrame:
    """Name, street, postcode and city of every accepted detail page."""
    return fields.where("accepted").select("page_id", "profile", *identity_columns())


def category_label(raw: Column, profile: Column) -> Column:
    """A category label cleaned as each profile's extract writes it."""
    s = strip_ws(raw)
    pj = clean_field(
        strip_ws(F.regexp_replace(strip_ws(F.regexp_replace(s, WS_RUN + r"[.;,:]\z", "")), "^[.;,:]" + WS_RUN, ""))
    )
    before = F.regexp_extract(raw, "^([^-]*)-", 1)
    mw = F.when(
        raw.contains("-") & before.rlike(WS + r"\z"), strip_ws(before)
    ).otherwise(strip_ws(raw))
    return F.when(profile == "pj", pj).when(profile == "mw", mw).otherwise(clean_field(raw))


def detail_categories(fields: DataFrame) -> DataFrame:
    """Categories of accepted pages in page order: ``page_id, pos, raw, category``."""
    acc = fields.where("accepted")
    rows = acc.select("page_id", "profile", F.posexplode("categories").alias("pos", "raw"))
    return rows.select(
        "page_id", F.col("pos").cast("int"), "raw", category_label(F.col("raw"), F.col("profile")).alias("category")
    )


def repair_email(text: Column) -> Column:
    """Recognised e-mail text to an address string, without validation."""
    s = F.replace(text, F.lit("Qﬁ"), F.lit("@"))
    s = F.regexp_replace(s, WS, "")
    s = F.regexp_replace(s, "[‒-―]", "-")
    s = F.regexp_replace(s, r"([^.])(com|fr|net)\z", "$1.$2")
    return clean_field(s)


def ocr_emails(captures: DataFrame) -> DataFrame:
    return captures.select("page_id", repair_email(F.col("ocr_text")).alias("email"))


# -- numbering and coverage ----------------------------------------------
def number_listings(result_fields: DataFrame, links: DataFrame, validation: DataFrame, pages: DataFrame) -> DataFrame:
    """The listing number each accepted detail page gets in its extract.

    Within each (profile, search, partition_id) of the linking result pages,
    links are ordered by page number, position and page id; each url keeps
    its first link; links to no accepted page are dropped; the rest are
    numbered from 0.
    """
    linking = result_fields.select("page_id", "profile", "search", "partition_id", "page_no")
    ordered = links.join(linking, "page_id")
    first = ordered.groupBy("profile", "search", "partition_id", "url").agg(
        F.min(F.struct("page_no", "pos", "page_id")).alias("o")
    )
    accepted = (
        pages.where(F.col("page_no").isNull())
        .select("page_id", "url")
        .join(validation.where("accepted").select("page_id"), "page_id", "left_semi")
        .groupBy("url")
        .agg(F.min("page_id").alias("detail_id"))
    )
    numbered = first.join(accepted, "url")
    ranked = with_rank(
        numbered,
        [F.col("o.page_no"), F.col("o.pos"), F.col("o.page_id")],
        "n",
        group=["profile", "search", "partition_id"],
    )
    return ranked.select(
        "profile", "search", "partition_id",
        (F.col("n") - 1).cast("bigint").alias("listing_no"),
        "url",
        F.col("detail_id").cast("bigint").alias("page_id"),
    )


def search_completeness(result_fields: DataFrame, status: DataFrame, links: DataFrame, pages: DataFrame) -> DataFrame:
    """Advertised count, result pages, links and fetched pages per search."""
    keys = ["profile", "search", "partition_id"]
    rp = result_fields.select("page_id", *keys, "page_no").join(
        status.select("page_id", "status", "result_count_text"), "page_id"
    )
    first = rp.groupBy(*keys).agg(
        F.min(F.struct("page_no", "page_id", "result_count_text")).alias("f"),
        F.count(F.lit(1)).alias("result_pages"),
        F.count_if(F.col("status") != "ok").alias("not_ok"),
    )
    digits = F.regexp_replace(F.col("f.result_count_text"), "[^0-9]", "")
    # A count too large for a bigint gives NULL rather than failing the job.
    advertised = F.when(digits != "", digits.try_cast("bigint"))
    urls = links.join(rp.select("page_id", *keys), "page_id").select(*keys, "url").distinct()
    stored = pages.where(F.col("page_no").isNull()).select("url").distinct().withColumn("stored", F.lit(1))
    per = urls.join(stored, "url", "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("links"), F.count("stored").alias("fetched")
    )
    out = first.join(per, keys, "left")
    return out.select(
        *keys,
        advertised.alias("advertised"),
        F.col("result_pages").cast("bigint"),
        F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
        F.coalesce("fetched", F.lit(0)).cast("bigint").alias("fetched"),
        F.col("not_ok").cast("bigint"),
    )


def refetch_queue(result_fields: DataFrame, detail_fields: DataFrame) -> DataFrame:
    """Page addresses to fetch, or fetch again, before the stored searches
    are complete: ``profile, kind, url, reason, links``.

    An address is known from a stored page or from a link of a result page of
    its profile, and done once one stored copy is good: an accepted detail
    page, or a result page that is ok or empty.  ``reason`` is ``missing`` if
    no copy is stored, else ``retry``; ``links`` counts the result pages that
    name the address.
    """
    address = ["profile", "kind", "url"]
    status = classify_result_pages(result_fields).select("page_id", F.col("status").isin("ok", "empty").alias("good"))
    results = result_fields.join(status, "page_id").select("profile", F.lit("result").alias("kind"), "url", "good")
    details = detail_fields.select("profile", F.lit("detail").alias("kind"), "url", F.col("accepted").alias("good"))
    stored = results.unionByName(details).select(*address, F.lit(None).cast("long").alias("linking"), "good")
    listed = detail_links(result_fields).join(result_fields.select("page_id", "profile"), "page_id").select("profile", F.lit("detail").alias("kind"), "url", "page_id")
    followed = result_fields.where(F.col("next_url").isNotNull()).select("profile", F.lit("result").alias("kind"), F.col("next_url").alias("url"), "page_id")
    links = listed.unionByName(followed).distinct().select(*address, F.col("page_id").alias("linking"), F.lit(None).cast("boolean").alias("good"))
    known = stored.unionByName(links).groupBy(*address).agg(F.count("linking").alias("links"), F.max("good").alias("good"))
    reason = F.when(F.col("good").isNull(), "missing").otherwise("retry")
    return known.where(~F.coalesce("good", F.lit(False))).select(*address, reason.alias("reason"), "links")


def late_pages(pages: DataFrame, slack_seconds: int = 3600) -> DataFrame:
    """Pages fetched more than ``slack_seconds`` before an earlier-stored page.

    The horizon of a page is the greatest ``fetched_at`` of pages with a
    smaller ``page_id``.  It is a running maximum in storage order, computed
    per range partition of ``page_id`` plus the maxima of all earlier
    partitions, so no task holds more than one range.
    """
    n = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    t = pages.select("page_id", "profile", "fetched_at", F.unix_micros("fetched_at").alias("_t"))
    ranged = t.repartitionByRange(n, "page_id").withColumn("_part", F.spark_partition_id())
    local = Window.partitionBy("_part").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    # Written once: computing the ranges anew would draw other boundaries.
    ranged = materialize(ranged.withColumn("_local_max", F.max("_t").over(local)), "page-ranges")
    part_max = ranged.groupBy("_part").agg(F.max("_t").alias("_pmax"))
    earlier = part_max.select(
        "_part",
        F.max("_pmax").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    # One row per range partition: bounded by spark.sql.shuffle.partitions.
    joined = ranged.join(F.broadcast(earlier), "_part")
    horizon = F.greatest("_local_max", "_before")
    lag = horizon - F.col("_t")
    return joined.where(lag > slack_seconds * 1_000_000).select(
        "page_id", "profile", "fetched_at", F.floor(lag / 1_000_000).cast("bigint").alias("lag_seconds")
    )


def pagination_chains(result_fields: DataFrame) -> DataFrame:
    """How far each search's stored result pages chain through next links.

    Starts at the search's page 1 (smallest page id) and follows next links
    to the stored result page with that url (smallest page id).  Ends with
    ``end`` (no next link), ``missing`` (url not stored) or ``cycle``.

    Chains are resolved by pointer jumping: every page keeps the page it
    reaches after 2^k steps and the steps taken, end pages pointing to
    themselves, so ``k`` rounds resolve every chain of up to 2^k pages.
    Only searches whose walk is still open after enough rounds to cover all
    pages (they run into a cycle) are walked step by step.
    """
    keys = ["profile", "search", "partition_id"]
    pages = materialize(result_fields.select("page_id", *keys, "page_no", "url", "next_url"), "chain-pages")
    by_url = pages.groupBy("url").agg(F.min("page_id").alias("_to"))
    linked = pages.join(by_url.withColumnRenamed("url", "next_url"), "next_url", "left")
    ending = F.when(F.col("next_url").isNull(), F.lit("end")).when(F.col("_to").isNull(), F.lit("missing"))
    # A self-link is already a repeat: it is left to the stepwise walk.
    state = linked.select(
        "page_id",
        F.coalesce("_to", "page_id").alias("at"),
        F.when(ending.isNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("hops"),
        ending.alias("ending"),
    )
    terminal = state.select(F.col("page_id").alias("at"), F.col("ending").alias("_end"))
    n = pages.count()
    rounds = max(1, n.bit_length())
    state = materialize(state, "chain-jump")
    for _ in range(rounds):
        nxt = state.select(F.col("page_id").alias("at"), F.col("at").alias("_at2"), F.col("hops").alias("_h2"))
        state = materialize(
            state.join(nxt, "at").select(
                "page_id", F.col("_at2").alias("at"), (F.col("hops") + F.col("_h2")).alias("hops"), "ending"
            ),
            "chain-jump",
        )
    resolved = state.join(terminal, "at").where(F.col("_end").isNotNull())
    starts = pages.where(F.col("page_no") == 1).groupBy(*keys).agg(F.min("page_id").alias("page_id"))
    page_nos = pages.select(F.col("page_id").alias("at"), F.col("page_no").alias("last_page_no"))
    done = starts.join(resolved, "page_id").join(page_nos, "at").select(
        *keys,
        (F.col("hops") + 1).cast("bigint").alias("pages"),
        F.col("last_page_no").cast("int"),
        F.col("_end").alias("ending"),
    )
    open_starts = starts.join(resolved.select("page_id"), "page_id", "left_anti")
    if open_starts.limit(1).count() == 0:
        return done
    return done.unionByName(_walk_chains(pages, by_url, open_starts, keys))


def _walk_chains(pages, by_url, starts, keys):
    """Step-by-step walk for the searches whose chain runs into a cycle."""
    step_of = pages.select(F.col("page_id").alias("_at"), "next_url", F.col("page_no").alias("_at_no"))
    state = starts.select(
        *keys, F.col("page_id").alias("_at"), F.array("page_id").alias("_seen"),
        F.lit(None).cast("string").alias("ending"),
    )
    done = None
    while True:
        s = state.join(step_of, "_at").join(by_url.withColumnRenamed("url", "next_url"), "next_url", "left")
        ending = (
            F.when(F.col("next_url").isNull(), F.lit("end"))
            .when(F.col("_to").isNull(), F.lit("missing"))
            .when(F.array_contains("_seen", F.col("_to")), F.lit("cycle"))
        )
        s = s.select(
            *keys,
            F.when(ending.isNull(), F.col("_to")).otherwise(F.col("_at")).alias("_at"),
            F.when(ending.isNull(), F.concat("_seen", F.array("_to"))).otherwise(F.col("_seen")).alias("_seen"),
            ending.alias("ending"),
            F.col("_at_no"),
        )
        finished = materialize(
            s.where(F.col("ending").isNotNull()).select(
                *keys, F.size("_seen").cast("bigint").alias("pages"),
                F.col("_at_no").cast("int").alias("last_page_no"), "ending",
            ),
            "chain-done",
        )
        done = finished if done is None else done.unionByName(finished)
        state = materialize(s.where(F.col("ending").isNull()).select(*keys, "_at", "_seen", "ending"), "chain-state")
        if state.limit(1).count() == 0:
            break
    return done.select(*keys, "pages", "last_page_no", "ending")
