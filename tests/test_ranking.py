"""The distributed rank equals rank() over one window, ties, nulls and hot values included."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cumulus.operators.ranking import add_ranks


def _expected(df, col):
    w = Window.orderBy(F.col(col).desc_nulls_last())
    return {r["id"]: r["r"] for r in df.select("id", F.rank().over(w).alias("r")).collect()}


def test_rank_matches_single_window(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        pick = rnd.random()
        if pick < 0.3:
            v = 0.25            # a hot value shared by about a third of the rows
        elif pick < 0.35:
            v = None
        elif pick < 0.5:
            v = float(rnd.randint(0, 20))   # many ties
        else:
            v = rnd.random() * 1000
        rows.append((i, v))
    df = spark.createDataFrame(rows, "id long, v double")
    got = {r["id"]: r["rk"] for r in add_ranks(df, rk="v").collect()}
    assert got == _expected(df, "v")


def test_rank_of_all_nulls_and_single_row(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, v double")
    assert {r["id"]: r["rk"] for r in add_ranks(df, rk="v").collect()} == {1: 1, 2: 1}
    one = spark.createDataFrame([(1, 5.0)], "id long, v double")
    assert [r["rk"] for r in add_ranks(one, rk="v").collect()] == [1]


def test_rank_of_empty_input(spark):
    df = spark.createDataFrame([], "id long, v double")
    assert add_ranks(df, rk="v").collect() == []


def test_a_hot_value_spreads_over_ranges_and_the_source_is_read_once(spark, tmp_path):
    hot = F.when(F.col("id") % 3 == 0, F.lit(None)).when(F.col("id") % 3 == 1, 0.5).otherwise(F.col("id") * 1.0)
    spark.range(40000).select("id", hot.alias("v"), (-F.col("id") % 2).alias("w")).write.parquet(f"{tmp_path}/source")
    size = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = add_ranks(spark.read.parquet(f"{tmp_path}/source"), by_v="v", by_w="w")
        files = ranked.inputFiles()
        largest = spark.read.parquet(*{f.rsplit("/", 2)[0] + "/by-by_v" for f in files}).groupBy("_range").count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", size)
    assert files and not any("source" in f for f in files)
    assert largest < 40000 / 4
    assert {r["by_v"] for r in ranked.where("v is null").collect()} == {26667}
    assert {r["by_v"] for r in ranked.where("v = 0.5").collect()} == {13334}
    assert {tuple(r) for r in ranked.select("w", "by_w").distinct().collect()} == {(0, 1), (-1, 20001)}
