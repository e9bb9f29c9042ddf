"""Post-name slugs: namesakes by postcode, then by counter."""

from __future__ import annotations

from bizlist.operators.publish import assign_slugs


def test_namesakes(spark):
    rows = [(f"k{i}", f"0{i}", "Dupont", cp) for i, cp in enumerate(["75001", "75001", "75001", "75002", "75002"])]
    df = spark.createDataFrame(rows, "key string, id string, name string, cp_repaired string")
    got = {r.key: r.post_name for r in assign_slugs(df).collect()}
    assert [got[f"k{i}"] for i in range(5)] == ["dupont", "dupont-75001", "dupont-0", "dupont-75002", "dupont-1"]
    pure = {r.key: r.post_name for r in assign_slugs(df, pure=True).collect()}
    assert set(pure.values()) == {"dupont"}


def test_slugs_are_independent_of_input_order(spark):
    rows = [(f"k{i:02d}", f"{i:02d}", ["Chez Léa", "CHEZ LEA", "Chez  Léa!"][i % 3], f"7500{i % 4}") for i in range(30)]
    df = spark.createDataFrame(rows, "key string, id string, name string, cp_repaired string")
    a = {r.key: r.post_name for r in assign_slugs(df).collect()}
    b = {r.key: r.post_name for r in assign_slugs(df.repartition(7).orderBy("cp_repaired")).collect()}
    assert a == b
    assert len(set(a.values())) == len(a)


def test_numbering_by_rule(spark):
    rows = [(f"k{i:03d}", f"{i:03d}", ["Dupont", "DUPONT", "Lea", "Lea B"][i % 4], f"7500{i % 3}") for i in range(120)]
    df = spark.createDataFrame(rows, "key string, id string, name string, cp_repaired string")
    expected, used, counters = {}, set(), {}
    for key, _, name, cp in sorted(rows, key=lambda r: (r[2].lower(), r[3], r[1])):
        bare = name.lower().replace(" ", "-")
        slug = next((s for s in (bare, f"{bare}-{cp}") if s not in used), None)
        if slug is None:
            counters[bare] = counters.get(bare, -1) + 1
            slug = f"{bare}-{counters[bare]}"
        used.add(slug)
        expected[key] = slug
    assert {r.key: r.post_name for r in assign_slugs(df).collect()} == expected
