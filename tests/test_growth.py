"""Silver that grows by new rows only, and reports taken while tables are written."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from malthouse.contract import BRONZE_SCHEMA
from malthouse.plans import growth
from malthouse.sources.distinct_table import DistinctTable
from malthouse.workspace import new_workdir

D1, D2, D3 = (dt.date(2026, 3, d) for d in (1, 2, 3))
ROW = T.StructType([T.StructField("name", T.StringType()), T.StructField("size", T.DoubleType())])
LOAD = "name string, size double, day date"


def table(spark, name, buckets=4):
    return DistinctTable(spark, name, ROW, new_workdir(spark, "t-distinct") + "/it's here", buckets)


def test_only_unseen_rows_are_added_and_repeating_a_load_adds_none(spark):
    kept = table(spark, "t_distinct_rows")
    first = spark.createDataFrame([("a", 0.0, D2), ("a", -0.0, D1), (None, None, D1), ("", None, D1), ("b", float("nan"), D2)], LOAD)
    later = spark.createDataFrame([("a", 0.0, D3), ("b", float("nan"), D3), ("null", None, D3), ("c", 1.5, D3), ("c", 1.5, D3)], LOAD)
    kept.append(first, "day")
    assert sorted((str(r.name), r.first_date) for r in kept.read().collect()) == [("", D1), ("None", D1), ("a", D1), ("b", D2)]
    for _ in range(2):
        kept.append(later, "day")
        assert sorted(r.name for r in kept.read().where("first_date = '2026-03-03'").collect()) == ["c", "null"]
        assert kept.read().count() == 6
    kept.append(spark.createDataFrame([], LOAD), "day")
    assert kept.read().count() == 6


def test_a_load_is_compared_without_shuffling_the_history(spark):
    kept = table(spark, "t_distinct_plan")
    kept.append(spark.createDataFrame([(str(i), float(i), D1) for i in range(100)], LOAD), "day")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a history too large to broadcast
    try:
        found = kept.unseen(spark.createDataFrame([("7", 7.0, D2), ("x", 7.0, D2)], LOAD), "day")
        text = found._jdf.queryExecution().executedPlan().toString()
        assert [r.name for r in found.collect()] == ["x"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    load, history = text.split("Scan ExistingRDD")
    assert "SortMergeJoin" in load and load.count("Exchange hashpartitioning") == 2
    assert "Exchange" not in history and "SelectedBucketsCount: 4 out of 4" in history


def test_a_table_keeps_its_number_of_buckets(spark):
    table(spark, "t_distinct_buckets")
    with pytest.raises(ValueError, match="4 buckets, expected 8"):
        table(spark, "t_distinct_buckets", 8)


def test_an_empty_history_gives_empty_reports(spark):
    folder = new_workdir(spark, "t-growth")
    spark.createDataFrame([], BRONZE_SCHEMA).write.parquet(f"{folder}/brewery_snapshots.parquet")
    assert growth.silver_daily_append(spark, folder).count() == 0
    assert {(r.layer, r.n_rows, r.non_null) for r in growth.load_report(spark, folder).collect()} == {("silver", 0, 0), ("gold", 0, 0)}
