"""Column expressions on hand-picked inputs, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bizlist.functions import text
from bizlist.operators import pages, publish
from bizlist.sources.extracts import merge_key


def one(spark, expr, *values):
    cols = [f"c{i}" for i in range(len(values))]
    df = spark.createDataFrame([tuple(values)], ", ".join(f"{c} string" for c in cols))
    return df.select(expr(*[F.col(c) for c in cols]).alias("r")).first()["r"]


@pytest.mark.parametrize("value, expected", [
    (", 12  rue Haute;", "12 rue Haute"),
    (" ,a; ", ",a;"),
    ("..a;;", ".a;"),
    ("a;\n", "a"),
    ("S.A.", "S.A."),
    ("a  b", "a b"),
])
def test_clean_field(spark, value, expected):
    assert one(spark, text.clean_field, value) == expected


@pytest.mark.parametrize("value, expected", [
    ("Café de l'Été !", "cafe-de-l-ete"),
    ("(Le) Bœuf", "-le-bœuf"),
    ("a _ b_", "a---b-"),
])
def test_slugify(spark, value, expected):
    assert one(spark, text.slugify, value) == expected


@pytest.mark.parametrize("value, expected", [
    ("Cafés, bars", "cafés bars"),
    ("Auto-école d'État", "autoécole d'état"),
    ("Plomberie - Chauffage", "plomberie  chauffage"),
])
def test_clean_category(spark, value, expected):
    assert one(spark, text.clean_category, value) == expected


@pytest.mark.parametrize("label, expected", [
    ("tél :", "FixedPhone"), ("Fax:", "UnspecifiedPhone"), ("Fax :", "Fax"), ("Mobile", "MobilePhone"),
])
def test_phone_type(spark, label, expected):
    assert one(spark, pages.phone_type, label) == expected


@pytest.mark.parametrize("value, expected", [
    ("lea—b Qﬁexamplecom\n", "lea-b@example.com"),
    ("lea@example.net", "lea@example.net"),
    ("x@examplefr", "x@example.fr"),
])
def test_repair_email(spark, value, expected):
    assert one(spark, pages.repair_email, value) == expected


def test_opening_hours(spark):
    df = spark.createDataFrame(
        [("Mo 14:00-18:00|Mo 09:00-12:00|Mo-Fr 08:00-09:00|Su 10:00-11:00 x",)], "hours string"
    )
    row = df.select(*publish.opening_hours("hours")).first()
    assert tuple(row) == ("14:00-18:00 09:00-12:00", "", "", "", "", "", "10:00-11:00")


@pytest.mark.parametrize("tel1, tel2, name, expected", [
    ("01 99 00 00 01", "01 99 00 00 02", "X", "0199000001"),
    (" ", "01.99.00.00.02", "X", "01.99.00.00.02"),
    ("", "", "Boulangerie  de la Grande Place du Nord", "Boulangerie_de_la_Grande_Place"),
    (" ", "", "Chez Léa", "Chez_Léa"),
])
def test_merge_key(spark, tel1, tel2, name, expected):
    assert one(spark, merge_key, tel1, tel2, name) == expected


def test_fold_collation(spark):
    df = spark.createDataFrame([("g", "abc"), ("g", "Zed"), ("h", "Élec"), ("h", "ELEC")], "g string, v string")
    got = dict(df.groupBy("g").agg(text.ci_max("v").alias("m")).collect())
    assert got == {"g": "Zed", "h": "Élec"}
    assert one(spark, text.fold, "Straße  ") == "STRASE"


def test_read_dictionary_and_geo_files(spark, tmp_path):
    from bizlist.sources.extracts import read_category_file, read_geo_file

    # Made-up dictionary and tree files.
    cat = tmp_path / "categories.csv"
    cat.write_text("CategoryFrom,CategoryTo\nbistrot,cafés bars\nBistrot , bar\n\n", encoding="utf-8")
    rows = [tuple(r) for r in read_category_file(spark, str(cat)).orderBy("line_no").collect()]
    assert rows == [(1, "bistrot", "cafés bars"), (2, "Bistrot ", " bar")]
    assert read_category_file(spark, str(tmp_path / "absent.csv")).count() == 0
    geo = tmp_path / "geo.csv"
    geo.write_text('"ID";"NAME";"PARENT"\n"R11";"Île-de-France";"-"\n"75013";"Paris 13";"D75"\n', encoding="utf-8")
    assert [tuple(r) for r in read_geo_file(spark, str(geo)).collect()] == [
        ("R11", "Île-de-France", "-"), ("75013", "Paris 13", "D75"),
    ]


def test_fold_decomposed_accents(spark):
    assert one(spark, text.fold, "Café Léa") == "CAFE LEA"
    assert one(spark, text.fold, "Œuvre") == "ŒUVRE"
