"""Estimates, near-duplicate pairs, contact clusters and the category model
against brute-force Python on small data."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter

from bizlist.operators import approx, category_model, clusters, similarity
from bizlist.plans import analysis_jobs, merge_jobs
from bizlist.plans.inputs import repaired_entities


def _fold(s):
    s = s.replace("ß", "s").rstrip(" ")
    s = "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn")
    return s.upper()


def test_heavy_keys_and_distinct(spark, small_dir):
    listings = spark.read.parquet(os.path.join(small_dir, "extract_listings.parquet"))
    keyed = approx.valid_lines(listings).select(approx.line_identity(listings).alias("k")).collect()
    counts = Counter(r.k for r in keyed)
    total = sum(counts.values())
    got = {r.key: r.share for r in approx.heavy_merge_keys(listings).collect()}
    for k, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert k in got and abs(got[k] - share) <= 0.001
        if share < 0.009:
            assert k not in got
    est = {r.department: r.entities for r in approx.distinct_entities_by_department(listings).collect()}
    assert est and all(v >= 0 for v in est.values())


def test_distinct_estimates(spark, small_dir):
    listings = spark.read.parquet(os.path.join(small_dir, "extract_listings.parquet"))
    lines = approx.valid_lines(listings)
    exact = {}
    for r in lines.select("cp", approx.line_identity(lines).alias("k")).collect():
        cp = r.cp.strip()
        exact.setdefault(cp[:2] if len(cp) >= 2 else "", set()).add(r.k)
    est = {r.department: r.entities for r in approx.distinct_entities_by_department(listings).collect()}
    for dept, keys in exact.items():
        n = len(keys)
        if n < 100:
            assert est[dept] == n
        else:
            assert abs(est[dept] - n) <= 0.05 * n


def test_page_size_quantiles(spark, small_dir):
    pages = spark.read.parquet(os.path.join(small_dir, "stored_pages.parquet"))
    sizes = {}
    for r in pages.select("profile", "page_no", "html").collect():
        sizes.setdefault((r.profile, "result" if r.page_no is not None else "detail"), []).append(len(r.html))
    for r in approx.page_size_quantiles(pages).collect():
        values = sorted(sizes[(r.profile, r.kind)])
        n = len(values)
        for q, est in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = sum(1 for v in values if v < est)
            hi = sum(1 for v in values if v <= est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def _grams(name):
    s = " ".join(name.split())
    s = "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn").upper()
    return {s[i:i + 3] for i in range(len(s) - 2)} if len(s) >= 3 else set()


def test_similar_names_brute_force(spark, small_dir):
    ents = repaired_entities(spark, small_dir).select("key", "name", "cp_repaired").collect()
    want = {}
    by_cp = {}
    for e in ents:
        if e.cp_repaired != "00000":
            by_cp.setdefault(e.cp_repaired, []).append(e)
    for group in by_cp.values():
        for i, a in enumerate(group):
            for b in group[i + 1:]:
                ga, gb = _grams(a.name), _grams(b.name)
                if ga and gb:
                    j = len(ga & gb) / len(ga | gb)
                    if j >= 0.8:
                        want[tuple(sorted((a.key, b.key)))] = j
    got = {(r.key_a, r.key_b): r.similarity for r in analysis_jobs.similar_business_names(spark, small_dir).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in got)


def test_clusters_brute_force(spark, odd_dir):
    keyed = merge_jobs.load_keyed_listings(spark, odd_dir)
    rows = keyed.select("id", "tel1", "tel2", "tel3", "tel4", "web1", "web2", "web3", "web4").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        find(r.id)
        values = ["p:" + "".join(t.split()) for t in (r.tel1, r.tel2, r.tel3, r.tel4) if t.strip()]
        values += ["w:" + w.strip().lower() for w in (r.web1, r.web2, r.web3, r.web4) if w.strip()]
        for v in values:
            a, b = find(r.id), find(v)
            if a != b:
                parent[a] = b
    comps = {}
    for r in rows:
        comps.setdefault(find(r.id), set()).add(r.id)
    want = {i: (min(c), len(c)) for c in comps.values() for i in c}
    got = {r.id: (r.cluster, r.size) for r in clusters.connected_clusters(keyed).collect()}
    assert got == want


def test_category_model_beats_baseline(spark, small_dir):
    stats = {r.metric: r.value for r in analysis_jobs.category_model_accuracy(spark, small_dir).collect()}
    assert stats["accuracy"] >= stats["baseline"] + 0.10
    preds = analysis_jobs.predict_missing_categories(spark, small_dir).collect()
    assert all(0.0 <= p.confidence <= 1.0 and p.predicted_category for p in preds)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairs_are_not_shuffled(spark):
    names = spark.createDataFrame([(f"k{i}", "Boulangerie du Port", "13001") for i in range(4)], "key string, name string, cp_repaired string")
    similar = similarity.similar_names(names)
    assert similar.count() == 6
    assert "Exchange" not in plan_of(similar).split("Join")[0]


def test_category_scores_stay_in_their_block(spark):
    schema = "key string, name string, label string"
    labelled = spark.createDataFrame([("a", "pain chaud", "Bakery"), ("b", "pain frais", "Bakery"), ("c", "pain garage", "Garage"), ("d", "auto garage", "Garage")], schema)
    asked = spark.createDataFrame([("1", "pain"), ("2", "garage auto"), ("3", "pain pain inconnu"), ("4", "inconnu"), ("5", None)], "key string, name string")
    model = category_model.train(labelled, ["name"])
    found = category_model.predict(asked, model, ["name"], block_size=2)
    assert not re.search(r"hashpartitioning\(key#\w+, label#", plan_of(found))
    rows = {r.key: (r.predicted_category, round(r.confidence, 9)) for r in found.collect()}
    # Four words in each label, five different ones: "pain" is 3/9 and 2/9.
    assert rows["1"] == ("Bakery", 0.6) and rows["3"] == ("Bakery", round(9 / 13, 9))
    assert rows["2"] == ("Garage", 1.0) and rows["4"] == rows["5"] == ("Bakery", 0.5)


def test_only_shared_contacts_link(spark):
    edges = spark.createDataFrame([("a", "p:1"), ("b", "p:1"), ("a", "w:x"), ("b", "w:x"), ("b", "p:2"), ("c", "p:2"), ("d", "p:3")], "id string, value string")
    assert sorted(map(tuple, clusters.linking_edges(edges).collect())) == [("a", "a"), ("b", "a"), ("b", "b"), ("c", "b")]
