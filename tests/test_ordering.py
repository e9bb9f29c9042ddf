"""Distributed positions equal a single-task row_number."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from bizlist.operators.ordering import with_rank


def test_rank_matches_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("abc"), rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v int, u int").repartition(5)
    got = {r.u: r["rank"] for r in with_rank(df, ["v", "u"]).collect()}
    want = {r.u: r.rn for r in df.select("u", F.row_number().over(Window.orderBy("v", "u")).alias("rn")).collect()}
    assert got == want
    got_g = {r.u: r["rank"] for r in with_rank(df, ["v", "u"], group=["g"]).collect()}
    want_g = {
        r.u: r.rn
        for r in df.select("u", F.row_number().over(Window.partitionBy("g").orderBy("v", "u")).alias("rn")).collect()
    }
    assert got_g == want_g


def test_rank_with_one_hot_group(spark):
    rows = [("hot", i) for i in range(400)] + [(f"c{i}", i) for i in range(20)]
    df = spark.createDataFrame(rows, "g string, v int")
    ranks = sorted(r["rank"] for r in with_rank(df, ["v"], group=["g"]).where("g = 'hot'").collect())
    assert ranks == list(range(1, 401))


def test_many_rows_of_several_files(spark, scratch_dir):
    """Too many rows for a range partitioning to sample them all."""
    rows = spark.range(250_000).selectExpr("id", "pmod(hash(id), 7) as g", "pmod(xxhash64(id), 50000) as v", "repeat(cast(id as string), 9) as text")
    rows.repartition(9).write.parquet(f"{scratch_dir}/rows")
    stored = spark.read.parquet(f"{scratch_dir}/rows")
    for group in ([], ["g"]):
        ranked = with_rank(stored, ["v", "id"], "n", group=group)
        window = Window.partitionBy(*group).orderBy("v", "id")
        wrong = ranked.withColumn("expected", F.row_number().over(window)).where("n <> expected")
        assert ranked.count() == 250_000 and wrong.count() == 0
