"""Work still to be done: pages to fetch, addresses to geocode."""

from collections import Counter, defaultdict

import pytest

from bizlist.plans import page_jobs, publish_jobs
from bizlist.operators.profiling import reply_outcome
from bizlist.operators.publish import latest_replies


@pytest.fixture(params=["small_dir", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_refetch_queue(spark, base):
    pages = {r.page_id: r for r in spark.read.parquet(f"{base}/stored_pages.parquet").drop("html").collect()}
    accepted = {r.page_id for r in page_jobs.validate_detail_pages(spark, base).collect() if r.accepted}
    fine = {r.page_id for r in page_jobs.classify_result_pages(spark, base).collect() if r.status in ("ok", "empty")}
    linking, stored = defaultdict(set), defaultdict(list)
    for r in page_jobs.extract_detail_links(spark, base).collect():
        linking[pages[r.page_id].profile, "detail", r.url].add(r.page_id)
    for r in page_jobs.extract_next_pages(spark, base).collect():
        if r.next_url is not None:
            linking[pages[r.page_id].profile, "result", r.next_url].add(r.page_id)
    for p in pages.values():
        stored[p.profile, "detail" if p.page_no is None else "result", p.url].append(p.page_id in accepted | fine)
    expected = {(*a, "retry" if a in stored else "missing", len(linking.get(a, ()))) for a in {*linking, *stored} if not any(stored.get(a, ()))}
    got = [tuple(r) for r in page_jobs.refetch_queue(spark, base).collect()]
    assert len(got) == len(expected) > 0 and set(got) == expected


def test_geocode_requests(spark, base):
    waiting = Counter(r.query for r in publish_jobs.item_coordinates(spark, base).collect())
    replies = latest_replies(spark.read.parquet(f"{base}/geocode_replies.parquet"))
    kept = {r.query: r for r in replies.select("query", "latitude", "longitude", reply_outcome().alias("outcome")).collect()}
    expected = {(q, n, kept[q].outcome if q in kept else None) for q, n in waiting.items() if q not in kept or None in (kept[q].latitude, kept[q].longitude)}
    got = [tuple(r) for r in publish_jobs.geocode_requests(spark, base).collect()]
    assert len(got) == len(expected) > 0 and set(got) == expected
