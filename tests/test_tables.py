"""Table writes: round trips, partition replacement, declared tables and reruns."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import sorted_rows

from malthouse.contract import GOLD_SCHEMA, SILVER_SCHEMA
from malthouse.plans import bronze as bronze_plans
from malthouse.plans import layers
from malthouse.sources.tables import ensure_table, overwrite_table, replace_partitions
from malthouse.workspace import new_workdir

STAMP = dt.datetime(2026, 3, 1, 12, 0, 0)


def test_silver_round_trip_keeps_schema_rows_and_is_partitioned(spark, sf0001):
    path = new_workdir(spark, "t-silver") + "/silver"
    silver = layers.bronze_to_silver(spark, sf0001, STAMP, silver_path=path)
    assert silver.schema == SILVER_SCHEMA
    first = sorted_rows(silver)
    assert len(first) == layers._silver_in_memory(spark, sf0001).count()
    assert any(name.startswith("country=") for name in os.listdir(path))
    again = layers.bronze_to_silver(spark, sf0001, STAMP, silver_path=path)
    assert sorted_rows(again) == first


def test_silver_partition_filter_prunes(spark, sf0001):
    path = new_workdir(spark, "t-prune") + "/silver"
    layers.bronze_to_silver(spark, sf0001, STAMP, silver_path=path)
    plan = spark.read.schema(SILVER_SCHEMA).parquet(path).where(F.col("country") == "aldermark")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(country" in plan


def test_gold_table_is_declared_once_and_refuses_a_different_location(spark, sf0001):
    work = new_workdir(spark, "t-gold")
    name = "gold_t_" + uuid.uuid4().hex[:8]
    gold = layers.silver_to_gold(spark, sf0001, STAMP, table_name=name, gold_path=f"{work}/gold")
    assert gold.schema == GOLD_SCHEMA
    total = gold.agg(F.sum("breweries_count")).first()[0]
    assert total == layers._silver_in_memory(spark, sf0001).count()
    again = layers.silver_to_gold(spark, sf0001, STAMP, table_name=name, gold_path=f"{work}/gold")
    assert again.count() == gold.count()
    with pytest.raises(ValueError):
        ensure_table(spark, name, GOLD_SCHEMA, f"{work}/elsewhere")
    with pytest.raises(ValueError):
        overwrite_table(gold.drop("last_updated_gold"), name)


def test_bronze_dates_rerun_replaces_only_that_date(spark, sf0001):
    bronze = spark.read.parquet(os.path.join(sf0001, "brewery_snapshots.parquet"))
    days = sorted(r[0] for r in bronze.select("ingest_date").distinct().collect())
    path = new_workdir(spark, "t-bronze") + "/bronze"
    bronze_plans.write_bronze_dates(bronze, path, days[:2])
    table = bronze_plans.write_bronze_dates(bronze, path, days[1:3])
    want = bronze.where(F.col("ingest_date").isin(days[:3]))
    assert table.count() == want.count()
    assert sorted_rows(table) == sorted_rows(want)
    rerun = bronze_plans.write_bronze_dates(bronze, path, [days[0]])
    assert rerun.count() == want.count()


def test_gold_refreshed_from_the_silver_table(spark, sf0001):
    work = new_workdir(spark, "t-refresh-gold")
    silver = layers.bronze_to_silver(spark, sf0001, STAMP, silver_path=f"{work}/silver")
    name = "gold_t_" + uuid.uuid4().hex[:8]
    gold = layers.refresh_gold(spark, f"{work}/silver", name, f"{work}/gold")
    assert gold.schema == GOLD_SCHEMA
    want = silver.groupBy("brewery_type", "country", "state", "city").count()
    assert sorted_rows(gold.select("brewery_type", "country", "state", "city", F.col("breweries_count").cast("long"))) == \
        sorted_rows(want)
    assert {r[0] for r in gold.select("last_updated_gold").distinct().collect()} == {STAMP}


def test_replacing_silver_removes_a_vanished_country(spark, sf0001):
    from malthouse.operators import silver as silver_ops

    bronze = spark.read.parquet(os.path.join(sf0001, "brewery_snapshots.parquet"))
    path = new_workdir(spark, "t-vanish") + "/silver"
    layers.write_silver(silver_ops.silver_rows(bronze, STAMP), path)
    assert os.path.isdir(os.path.join(path, "country=aldermark"))
    rest = bronze.where(F.lower(F.col("country")) != "aldermark")
    table = layers.write_silver(silver_ops.silver_rows(rest, STAMP), path)
    assert not os.path.exists(os.path.join(path, "country=aldermark"))
    assert table.where(F.col("country") == "aldermark").count() == 0


def test_a_processed_partition_without_rows_is_emptied(spark):
    path = new_workdir(spark, "t-replace") + "/t"
    schema = "v int, day string"
    days = lambda *names: spark.createDataFrame([(n,) for n in names], "day string")
    replace_partitions(spark.createDataFrame([(1, "a b"), (2, "b"), (3, "c")], schema), path, days("a b", "b", "c"))
    replace_partitions(spark.createDataFrame([(4, "b")], schema), path, days("a b", "b", "d"))
    assert sorted(tuple(r) for r in spark.read.schema(schema).parquet(path).collect()) == [(3, "c"), (4, "b")]


def test_silver_keeps_empty_and_missing_countries_apart(spark):
    rows = [tuple(c if f.name == "country" else None for f in SILVER_SCHEMA.fields) for c in ("", None, "aldermark")]
    back = layers.write_silver(spark.createDataFrame(rows, SILVER_SCHEMA), new_workdir(spark, "t-country") + "/silver")
    assert sorted((r.country for r in back.collect()), key=repr) == ["", "aldermark", None]


def test_a_table_name_may_name_its_schema(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS malthouse_names")
    schema, path = spark.range(1).schema, new_workdir(spark, "t-names") + "/t"
    ensure_table(spark, "malthouse_names.gold", schema, path)
    ensure_table(spark, "malthouse_names.gold", schema, path)
    assert spark.table("malthouse_names.gold").count() == 0
    spark.sql("DROP TABLE malthouse_names.gold")
