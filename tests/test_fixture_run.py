"""The two-directory example worked out by hand: origin, items, locations,
dictionary refresh and recap."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from bizlist.plans import merge_jobs, publish_jobs, report_jobs

from fixture_tables import write_fixture


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("fixture")))


def test_origin_matrix(spark, fixture_dir):
    rows = merge_jobs.origin_matrix(spark, fixture_dir).orderBy("rank").collect()
    got = [tuple(r) for r in rows]
    assert got == [
        ("00-0", "0199000001", "Café Léa", "1 rue Haute", "75013", "X", "X", 1),
        ("00-2", "0199000003", "Garage Nord", "3 rue Neuve", "75700", "X", "", 2),
        ("00-1", "Élec_Plus", "Élec Plus", "9 quai Sud", "99999", "X", "X", 3),
    ]
    assert rows[0].asDict().keys() >= {"TB_RUNS_ALPHA_A_DEMO", "TB_RUNS_BETA_A_DEMO"}


def test_items(spark, fixture_dir):
    items = publish_jobs.export_items(spark, fixture_dir, as_of=dt.datetime(2026, 1, 2))
    got = [
        (r["post_name"], r["ait-items"], r["ait-locations"], r["address"], r["telephone"],
         r["telephoneAdditional@number"], r["web"])
        for r in items.orderBy("rank").collect()
    ]
    assert got == [
        ("cafe-lea", "cafés bars", "paris-13-75013", "1 rue Haute, 75013 Paris", "0199000001",
         "06 39 98 00 02", "facebook.example/lea|www.lea.example"),
        ("elec-plus", "électricité", "lyon-3-69003", "9 quai Sud, 69003 Lyon", "", "", ""),
        ("garage-nord", "", "paris-75000", "3 rue Neuve, 75000 Paris", "01 99 00 00 03", "", ""),
    ]
    assert {r["post_date"] for r in items.collect()} == {"2026-01-01 00:00:00"}


def test_locations(spark, fixture_dir):
    rows = publish_jobs.export_locations(spark, fixture_dir).orderBy("rank").collect()
    assert [(r.slug, r.name, r.description, r.parent) for r in rows] == [
        ("ile-de-france", "Île-de-France", "", "-"),
        ("rhone-alpes", "Rhône-Alpes", "", "-"),
        ("rhone", "Rhône", "", "rhone-alpes"),
        ("paris", "Paris", "", "ile-de-france"),
        ("lyon-3-69003", "Lyon 3 (69003)", "", "rhone"),
        ("paris-75000", "Paris (75000)", "", "paris"),
        ("paris-13-75013", "Paris 13 (75013)", "", "paris"),
    ]


def test_dictionary_and_recap(spark, fixture_dir):
    refreshed = {(r.category_from, r.category_to) for r in publish_jobs.refresh_category_map(spark, fixture_dir).collect()}
    assert refreshed == {("bistrot", "cafés bars"), ("cafés bars", "cafés bars"), ("électricité", "électricité")}
    recap = {r.metric: r.value for r in merge_jobs.merge_recap(spark, fixture_dir).collect()}
    assert recap["total"] == 5 and recap["merged"] == 3 and recap["duplicates"] == 2
    orphans = report_jobs.orphan_attributes(spark, fixture_dir).collect()
    assert [(r.id, r.clean) for r in orphans] == [("01-7", "01 99 00 00 09")]
