"""Properties of the merge: order and partitioning do not matter, merging
merged lines again changes nothing, every value comes from its group."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bizlist.operators.merge import merge_entities
from bizlist.sources.tables import LISTING_FIELDS

# Small invented field values, with case, accent and spacing variants.
VALUES = st.sampled_from(["", "Léa", "LEA", "lea ", "Zed", "abc", "Élec", "ELEC", " x", "Straße", "STRASSE"])
KEYS = st.sampled_from(["K1", "K2", "", "K3"])


def _rows(draw_rows):
    out = []
    for i, (key, values) in enumerate(draw_rows):
        row = {c: values[j % len(values)] for j, c in enumerate(LISTING_FIELDS[1:])}
        out.append({"source_id": 0, "id": f"00-{i}", "merge_key": key, "key": key, **row})
    return out


ROWS = st.lists(st.tuples(KEYS, st.lists(VALUES, min_size=3, max_size=3)), min_size=1, max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_merge_laws(spark, rows):
    data = _rows(rows)
    df = spark.createDataFrame(data)
    merged = {r.key: r.asDict() for r in merge_entities(df).collect()}
    shuffled = {r.key: r.asDict() for r in merge_entities(df.repartition(3).orderBy("name")).collect()}
    assert merged == shuffled
    doubled = {r.key: r.asDict() for r in merge_entities(df.unionByName(df)).collect()}
    assert merged == doubled
    for key, m in merged.items():
        group = [d for d in data if d["key"] == key]
        for c in LISTING_FIELDS[1:]:
            assert m[c] in {d[c] for d in group}
    again = spark.createDataFrame([
        {"source_id": 0, "id": m["id"], "merge_key": m["merge_key"], **{c: m[c] for c in ["key"] + LISTING_FIELDS[1:]}}
        for m in merged.values()
    ])
    assert {r.key: r.asDict() for r in merge_entities(again).collect()} == merged
