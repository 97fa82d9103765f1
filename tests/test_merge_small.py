"""A small merge leaves the large table's files alone; a large one rewrites them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from deedflow.warehouse import job_warehouse, temporary_tables


def frame(spark, keys, value):
    return spark.createDataFrame([(k, value) for k in keys], "k bigint, v string")


def contents(df):
    return {r["k"]: r["v"] for r in df.collect()}


def test_small_merges_are_laid_over_the_table(spark):
    wh = job_warehouse(spark, "merge")
    wh.commit("dds", "t", frame(spark, range(100), "old"))
    place = wh.location("dds", "t")
    assert contents(wh.merge("dds", "t", frame(spark, [3, 200], "new"), "k")) == {**{k: "old" for k in range(100)}, 3: "new", 200: "new"}
    wh.merge("dds", "t", frame(spark, [3, 4], "newer"), "k")
    expected = {**{k: "old" for k in range(100)}, 200: "new", 3: "newer", 4: "newer"}
    assert contents(wh.table("dds", "t")) == expected and wh.table("dds", "t").count() == 101
    assert contents(spark.table(wh.qualified("dds", "t_latest"))) == expected
    assert wh.location("dds", "t") == place

    # Enough changes: one new version holds everything, and the old changes no longer count.
    wh.merge("dds", "t", frame(spark, range(50, 70), "last"), "k")
    expected.update({k: "last" for k in range(50, 70)})
    assert wh.location("dds", "t") != place
    assert contents(wh.table("dds", "t")) == contents(spark.table(wh.qualified("dds", "t"))) == expected
    assert contents(spark.table(wh.qualified("dds", "t_latest"))) == expected

    # A full replacement leaves changes of the version before behind.
    wh.merge("dds", "t", frame(spark, [1], "late"), "k")
    wh.commit("dds", "t", frame(spark, [1, 2], "fresh"))
    assert contents(wh.table("dds", "t")) == {1: "fresh", 2: "fresh"}
    assert wh.merge("dds", "t", frame(spark, [], "x"), "k").where(F.col("v") != "fresh").isEmpty()


def test_the_latest_view_follows_a_rebuild(spark):
    wh = job_warehouse(spark, "latest-view")
    wh.commit("dds", "t", spark.range(100).selectExpr("id", "'old' as v"))
    wh.merge("dds", "t", spark.createDataFrame([(1, "changed"), (500, "added")], "id bigint, v string"), "id")

    def seen():
        rows = spark.table(wh.qualified("dds", "t_latest")).where("id in (1, 2, 500)").collect()
        return sorted(map(tuple, rows))

    assert seen() == [(1, "changed"), (2, "old"), (500, "added")]
    wh.commit("dds", "t", spark.range(100).selectExpr("id", "'rebuilt' as v"))
    assert seen() == [(1, "rebuilt"), (2, "rebuilt")]


def test_a_rewrite_keeps_the_files_of_prepared_rows(spark):
    wh = job_warehouse(spark, "prepared")
    wh.commit("dds", "t", frame(spark, range(100), "old"))
    wh.merge("dds", "t", frame(spark, [1, 60], "changed"), "k")
    with temporary_tables(spark):
        rows = wh.prepare("dds", "t", frame(spark, range(50, 150), "new"))
        files = set(rows.inputFiles())
        wh.merge("dds", "t", rows, "k")
    assert files < set(spark.table(wh.qualified("dds", "t")).inputFiles())
    expected = {**{k: "old" for k in range(50)}, 1: "changed", **{k: "new" for k in range(50, 150)}}
    assert contents(wh.table("dds", "t")) == expected and wh.table("dds", "t").count() == 150


def test_prepared_rows_go_once_they_are_laid_over_the_table(spark):
    wh = job_warehouse(spark, "prepared")
    wh.commit("dds", "t", frame(spark, range(100), "old"))
    place = wh.location("dds", "t").removeprefix("file:")
    rows = wh.prepare("dds", "t", frame(spark, [3], "new"))
    assert contents(wh.merge("dds", "t", rows, "k")) == {**{k: "old" for k in range(100)}, 3: "new"}
    assert os.listdir(os.path.dirname(place)) == [os.path.basename(place)]


def test_prepared_rows_of_other_types_are_written_again(spark):
    wh = job_warehouse(spark, "prepared")
    wh.commit("dds", "t", frame(spark, range(10), "old"))
    rows = wh.prepare("dds", "t", frame(spark, range(5, 15), "new").withColumn("k", F.col("k").cast("int")))
    assert contents(wh.merge("dds", "t", rows, "k")) == {**{k: "old" for k in range(5)}, **{k: "new" for k in range(5, 15)}}
