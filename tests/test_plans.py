"""Physical plans: no Python stage in the merge and export jobs, filters and
column pruning reach the scans."""

from __future__ import annotations

import io
import contextlib

import pytest

from bizlist.plans import merge_jobs, publish_jobs, report_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    merge_jobs.merge_entities, merge_jobs.keyed_attributes, merge_jobs.dedupe_per_source,
    publish_jobs.category_rollup, publish_jobs.phone_rollup, publish_jobs.item_coordinates,
    report_jobs.field_conflicts,
])
def test_no_python_stage(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_scans_are_pruned(spark, small_dir):
    text = plan_text(report_jobs.harvest_counts(spark, small_dir))
    assert "ReadSchema: struct<source_file:string,id:string>" in text
    text = plan_text(merge_jobs.merge_entities(spark, small_dir))
    assert "HashAggregate" in text or "SortAggregate" in text
    assert "PushedFilters" in text
