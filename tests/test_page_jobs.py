"""Page jobs over the stored pages against plain-Python versions of the
same rules, computed from the collected parser output."""

from __future__ import annotations

import os
import re

import pyarrow as pa
import pytest

from bizlist.operators import html_fields
from bizlist.operators import pages as ops


@pytest.fixture(scope="module")
def parsed(spark, small_dir):
    pages = spark.read.parquet(os.path.join(small_dir, "stored_pages.parquet"))
    result = ops.result_page_fields(pages)
    detail = ops.detail_page_fields(pages)
    return pages, result, detail


def test_number_listings(spark, parsed):
    pages, result, detail = parsed
    got = {(r.profile, r.search, r.partition_id, r.listing_no): (r.url, r.page_id)
           for r in ops.number_listings(result, ops.detail_links(result), ops.validate_detail_pages(detail), pages).collect()}
    accepted = {}
    for r in detail.collect():
        if r.accepted:
            accepted[r.url] = min(accepted.get(r.url, r.page_id), r.page_id)
    links = {}
    for r in result.collect():
        for pos, url in enumerate(r.link_urls):
            if url is not None:
                links.setdefault((r.profile, r.search, r.partition_id), []).append((r.page_no, pos, r.page_id, url))
    want = {}
    for group, items in links.items():
        seen = set()
        n = 0
        for _, _, _, url in sorted(items):
            if url in seen:
                continue
            seen.add(url)
            if url in accepted:
                want[(*group, n)] = (url, accepted[url])
                n += 1
    assert got == want


def test_search_completeness(spark, parsed):
    pages, result, _ = parsed
    status = ops.classify_result_pages(result)
    got = {(r.profile, r.search, r.partition_id): tuple(r)[3:] for r in
           ops.search_completeness(result, status, ops.detail_links(result), pages).collect()}
    st = {r.page_id: (r.status, r.result_count_text) for r in status.collect()}
    stored = {r.url for r in pages.where("page_no IS NULL").select("url").collect()}
    acc = {}
    for r in result.collect():
        acc.setdefault((r.profile, r.search, r.partition_id), []).append(r)
    want = {}
    for key, rows in acc.items():
        first = min(rows, key=lambda r: (r.page_no, r.page_id))
        digits = re.sub(r"[^0-9]", "", st[first.page_id][1] or "")
        urls = {u for r in rows for u in r.link_urls if u is not None}
        want[key] = (
            int(digits) if digits else None, len(rows), len(urls), len(urls & stored),
            sum(1 for r in rows if st[r.page_id][0] != "ok"),
        )
    assert got == want


def test_pagination_chains(spark, parsed):
    _, result, _ = parsed
    got = {(r.profile, r.search, r.partition_id): (r.pages, r.last_page_no, r.ending)
           for r in ops.pagination_chains(result).collect()}
    rows = result.collect()
    by_url = {}
    for r in rows:
        by_url[r.url] = min(by_url.get(r.url, r.page_id), r.page_id)
    by_id = {r.page_id: r for r in rows}
    want = {}
    for key in {(r.profile, r.search, r.partition_id) for r in rows}:
        starts = [r.page_id for r in rows if (r.profile, r.search, r.partition_id) == key and r.page_no == 1]
        if not starts:
            continue
        at, seen = min(starts), []
        while True:
            seen.append(at)
            nxt = by_id[at].next_url
            if nxt is None:
                ending = "end"
                break
            if nxt not in by_url:
                ending = "missing"
                break
            if by_url[nxt] in seen:
                ending = "cycle"
                break
            at = by_url[nxt]
        want[key] = (len(seen), by_id[at].page_no, ending)
    assert got == want


def test_chain_with_cycle_and_missing(spark):
    # Made-up result pages: a chain of five, a two-page cycle, and a link
    # to a page that was never stored.
    rows = []
    for i in range(5):
        rows.append((i, "p", "long", "", i + 1, f"u{i}", f"u{i + 1}" if i < 4 else None))
    rows += [(10, "p", "loop", "", 1, "c0", "c1"), (11, "p", "loop", "", 2, "c1", "c0")]
    rows += [(20, "p", "gap", "", 1, "g0", "g9")]
    fields = spark.createDataFrame(
        rows, "page_id long, profile string, search string, partition_id string, page_no int, url string, next_url string"
    )
    got = {r.search: (r.pages, r.last_page_no, r.ending) for r in ops.pagination_chains(fields).collect()}
    assert got == {"long": (5, 5, "end"), "loop": (2, 2, "cycle"), "gap": (1, 1, "missing")}


def test_pages_are_parsed_a_few_at_a_time():
    n = 2 * html_fields.PAGES_AT_ONCE + 1
    texts = {c: ["mw"] * n for c in ("profile", "search", "partition_id", "url", "html")}
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(n)), **texts, "page_no": [1] * n})
    for parse in (html_fields.detail_batches, html_fields.result_batches):
        parsed = list(parse([batch]))
        assert [b.num_rows for b in parsed] == [html_fields.PAGES_AT_ONCE] * 2 + [1]
        assert [i for b in parsed for i in b["page_id"].to_pylist()] == list(range(n))
