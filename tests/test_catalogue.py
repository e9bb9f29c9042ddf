"""Checks and completions of the catalogue against plain versions.

All businesses are made up for the tests."""

from __future__ import annotations

import math
import random

from bizlist.operators import export_checks, merge, positions
from bizlist.operators.publish import assign_slugs
from bizlist.plans.inputs import merge_inputs
from bizlist.sources.tables import ATTRIBUTE_FIELDS, ENTITY_FIELDS, LISTING_FIELDS

COMPARED = ["key", "cp_repaired", "name", "address", "tel1", "tel2", "tel3", "tel4", "mail", "web1", "web2", "web3", "web4", "siret"]


def business(key, name, address, phone="", cp="75001", mail="", site="", siret=""):
    return (key, cp, name, address, phone, "", "", "", mail, site, "", "", "", siret)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def km(a, b):
    x, y = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((y[0] - x[0]) / 2) ** 2 + math.cos(x[0]) * math.cos(y[0]) * math.sin((y[1] - x[1]) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def test_misplaced_businesses_anywhere_on_the_globe(spark):
    pick = random.Random(4)
    centres = {"A": (48.8, 2.3), "B": (0.0, 179.99), "C": (89.9, 10.0), "D": (-89.99, 0.0)}
    points = {}
    for cp, (lat, lon) in centres.items():
        for i in range(120):
            spread = pick.choice([0.01, 0.2, 1.5])
            points[f"{cp}{i}"] = (cp, max(-90.0, min(90.0, lat + pick.gauss(0, spread))), (lon + pick.gauss(0, spread) + 180) % 360 - 180)
    rows = [(k, *v) for k, v in points.items()] + [("bad", "A", 95.0, 2.0), ("lone", "Z", 1.0, 1.0), ("unknown", "00000", 50.0, 1.0), ("twin1", "A", 10.0, 10.0), ("twin2", "A", 10.0, 10.0), ("none", "A", None, None)]
    found = {r.key: r.nearest_km for r in positions.misplaced(spark.createDataFrame(rows, "key string, cp string, latitude double, longitude double")).collect()}
    points |= {"twin1": ("A", 10.0, 10.0), "twin2": ("A", 10.0, 10.0)}
    nearest = {k: min(km(v[1:], w[1:]) for j, w in points.items() if j != k and w[0] == v[0]) for k, v in points.items()}
    expected = {k: d for k, d in nearest.items() if d > 30}
    assert len(expected) > 10 and set(found) == {*expected, "bad"} and found["bad"] is None
    assert all(math.isclose(found[k], d, rel_tol=1e-6) for k, d in expected.items())


ENTITY = "key string, id string, name string, cp_repaired string"


def test_changes_turn_the_old_export_into_the_new(spark):
    pick = random.Random(6)
    export = lambda seed: {(f"k{pick.randint(0, 60)}", pick.choice("ab")): f"r{pick.randint(0, 1)}" for _ in range(70)}
    old, new = export(1), export(2)
    frame = lambda rows: spark.createDataFrame([(*k, v) for k, v in rows.items()] * 2, "key string, location_slug string, record string")
    changes = export_checks.export_changes(frame(old), frame(new)).collect()
    for r in changes:
        assert (r.change == "added") == ((r.key, r.location_slug) not in old)
        if r.change != "added":
            del old[r.key, r.location_slug]
        if r.change != "removed":
            old[r.key, r.location_slug] = r.record
    assert old == new and export_checks.export_changes(frame(new), frame(new)).collect() == []


def test_conflicts_on_import(spark):
    items = spark.createDataFrame([("a", "paris"), ("a", "paris"), ("b", ""), ("c", "lost"), ("d", "lost")], "post_name string, location_slug string")
    locations = spark.createDataFrame([("paris", "-"), ("lyon", "gone"), ("lyon", "paris"), ("", "-")], "slug string, parent string")
    found = {tuple(r) for r in export_checks.import_conflicts(items, locations).collect()}
    assert found == {("item_repeated", "a", 2), ("item_unplaced", "", 1), ("item_unplaced", "lost", 2), ("location_repeated", "lyon", 2), ("parent_missing", "gone", 1)}


def test_branches_of_shared_keys_stay_apart(spark):
    line = lambda key, name, city, i: (key, f"00-{i}", key, *(name if c == "name" else city if c == "city" else f"{c}{i}" for c in LISTING_FIELDS[1:]))
    rows = [line("phone", f"Shop {i % 5}", "Lyon", i) for i in range(12)] + [line("own", f"Café {i % 4}", "Lyon", i) for i in range(9)] + [line("own", "CAFE  1", "lyon", 7)]
    keyed = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["key", "id", "merge_key", *LISTING_FIELDS[1:]]))
    found = {(r.key, r.branch): r for r in merge.branch_catalogue(keyed).collect()}
    assert set(found) == {("own", ""), *(("phone", f"shop-{i}|lyon") for i in range(5))}
    assert sum(r.lines for r in found.values()) == len(rows)
    merged = {r.key: r for r in merge.merge_entities(keyed).collect()}
    assert all(found["own", ""][c] == merged["own"][c] for c in ENTITY_FIELDS)
    part = merge.merge_entities(keyed.where("key = 'phone' and name = 'Shop 3'")).first()
    assert all(found["phone", "shop-3|lyon"][c] == part[c] for c in ENTITY_FIELDS)


def test_some_sources_of_stored_inputs_are_not_keyed_again(spark, tmp_path):
    files = [f"pj{{}}_term{i}.csv" for i in range(4)]
    listings = [(f.format("A"), str(n), f"Name {n}", *[""] * 8, f"019900000{n}", *[""] * 11) for f in files for n in range(3)]
    attributes = [(f.format("B"), str(n), "Fax", "", f"{f} {n}", "") for f in files for n in range(4)]
    for name, rows, fields in (("extract_listings", listings, LISTING_FIELDS), ("extract_attributes", attributes, ATTRIBUTE_FIELDS)):
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["source_file", *fields])).write.parquet(str(tmp_path / f"{name}.parquet"))
    whole = merge_inputs(spark, str(tmp_path))
    some, stored = whole.of_sources("source_id < 2"), whole.written().of_sources("source_id < 2")
    assert stored.written_attributes is not None
    for a, b, n in ((some.keyed, stored.keyed, 6), (some.keyed_attributes(), stored.keyed_attributes(), 8)):
        rows = sorted(a.collect())
        assert len(rows) == n and rows == sorted(b.select(a.columns).collect())
