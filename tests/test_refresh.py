"""The gated refresh on a made-up bronze directory: clean dates are promoted, failed ones change nothing."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from helpers import array_text, field_rules, record, sorted_rows
from malthouse.contract import BRONZE_SCHEMA
from malthouse.plans import refresh
from malthouse.workspace import new_workdir

D1, D2 = dt.date(2026, 2, 16), dt.date(2026, 2, 17)


def make_tables(spark, folder):
    base = [record(i, country="Aldermark", city="Obzu") for i in range(3)]
    bronze = spark.createDataFrame(
        [tuple(r.values()) + (dt.date(2026, 2, 15), "f/old.json", i, dt.datetime(2026, 2, 15, 18)) for i, r in enumerate(base)],
        BRONZE_SCHEMA,
    )
    good = [record(i, country="Aldermark", city="Obzu") for i in range(2, 6)]
    bad = [record(i) for i in range(6, 8)]
    bad[0]["city"] = None
    landed = spark.createDataFrame(
        [
            (1, "f/PART_1_AT_2026_02_16.json", "f", D1, dt.datetime(2026, 2, 16, 18), 10, array_text(good)),
            (2, "f/PART_1_AT_2026_02_17.json", "f", D2, dt.datetime(2026, 2, 17, 18), 10, array_text(bad)),
        ],
        "file_id long, file_name string, feed string, ingest_date date, modified_at timestamp, size_bytes long, content string",
    )
    runs = spark.createDataFrame(
        [(1, "f", D1, dt.datetime(2026, 2, 16, 17), 200, json.dumps({"total": 4})),
         (2, "f", D2, dt.datetime(2026, 2, 17, 17), 200, json.dumps({"total": 2}))],
        "run_id long, feed string, run_date date, requested_at timestamp, status int, meta_body string",
    )
    pages = spark.createDataFrame([], "page_id long, run_id long, page int, per_page int, requested_at timestamp, status int, body string")
    for name, df in [("brewery_snapshots", bronze), ("landed_files", landed), ("fetch_runs", runs),
                     ("page_responses", pages), ("field_rules", field_rules(spark))]:
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_clean_date_promoted_failed_date_untouched_and_rerun_stable(spark):
    tables = new_workdir(spark, "t-refresh-in")
    make_tables(spark, tables)
    out = new_workdir(spark, "t-refresh-out")
    rows = [(r.ingest_date, r.verdict, r.promoted, r.silver_rows, r.gold_rows) for r in refresh.gated_refresh(spark, tables, out).collect()]
    assert rows == [(D1, 0, True, 6, 6), (D2, 1, False, 6, 6)]
    silver = spark.read.parquet(f"{out}/f/silver")
    assert silver.count() == 6
    assert silver.where(F.col("id") == "id-6").count() == 0
    findings = spark.read.parquet(f"{out}/findings")
    assert [(r.rule, r.field) for r in findings.collect()] == [("null_value", "city")]
    first = sorted_rows(silver)
    refresh.gated_refresh(spark, tables, out)
    assert sorted_rows(spark.read.parquet(f"{out}/f/silver")) == first


def test_a_defect_in_a_promoted_date_leaves_silver_and_gold_alone(spark):
    tables, out = new_workdir(spark, "t-defect-in"), new_workdir(spark, "t-defect-out") + "/any name, 1"
    make_tables(spark, tables)
    refresh.gated_refresh(spark, tables, out)
    before = [sorted_rows(spark.read.parquet(f"{out}/f/{t}")) for t in ("silver", "gold")]
    path = os.path.join(tables, "landed_files.parquet")
    # made-up damage: the promoted date's file now has text after its array
    damaged = spark.read.parquet(path).withColumn("content", F.concat("content", F.lit("[]"))).checkpoint()
    damaged.write.mode("overwrite").parquet(path)
    rows = refresh.gated_refresh(spark, tables, out).collect()
    assert [(r.promoted, r.silver_rows) for r in rows] == [(False, 3), (False, 3)]
    assert [sorted_rows(spark.read.parquet(f"{out}/f/{t}")) for t in ("silver", "gold")] == before
