"""National runs: plans, resumption after a stop, shard consolidation."""

from __future__ import annotations

import csv
import io
import os
from bizlist.plans import coverage_jobs, report_jobs


def test_plan_per_profile(spark, small_dir):
    plans = {
        "pj": coverage_jobs.plan_pj_searches(spark, small_dir, "garage", "Lyon"),
        "mw": coverage_jobs.plan_mw_searches(spark, small_dir, "garage", "Lyon"),
        "n118": coverage_jobs.plan_n118_searches(spark, small_dir, "garage", "Lyon", km=5),
    }
    assert {p: [r.search_url for r in df.where(f"profile = '{p}'").collect()] for p, df in plans.items()} == {
        "pj": [None], "mw": ["search?what=garage&where=Lyon"],
        "n118": ["recherche?category_id=&geo_id=&distance=5&category=&what=garage&where=Lyon"],
    }


def test_sorted_extract_files(spark, small_dir, tmp_path):
    """One header per written extract, its lines in rank order."""
    out = str(tmp_path / "sorted")
    ranked = report_jobs.sorted_extract_order(spark, small_dir, out).collect()
    for file in {r.source_file for r in ranked}:
        text = open(os.path.join(out, file), encoding="utf-8").read()
        rows = list(csv.reader(io.StringIO(text), delimiter=";"))
        assert rows[0][:2] == ["ID", "NAME"]
        wanted = sorted((r["rank"], r.id, r.name) for r in ranked if r.source_file == file)
        assert [(row[0], row[1]) for row in rows[1:]] == [(i, name) for _, i, name in wanted]
