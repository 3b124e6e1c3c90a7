"""Streaming jobs: restarts neither lose nor repeat rows, and final results equal the batch queries."""

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import sorted_rows
from malthouse.contract import BRONZE_SCHEMA, SILVER_FIELDS
from malthouse.operators import gold as gold_ops
from malthouse.operators import silver as silver_ops
from malthouse.streaming import jobs
from malthouse.workspace import new_workdir


def staged(spark, bronze, folder, parts):
    """Write bronze rows into `folder` as separate files, one write per part (arrival order)."""
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(BRONZE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_silver_stream_survives_restart_without_duplicates(spark, sf0001):
    bronze = spark.read.parquet(os.path.join(sf0001, "brewery_snapshots.parquet"))
    days = sorted(r[0] for r in bronze.select("ingest_date").distinct().collect())
    work = new_workdir(spark, "t-stream-silver")
    first = [bronze.where(F.col("ingest_date") == d) for d in days[:7]]
    stream = staged(spark, bronze, f"{work}/in", first)
    jobs.stream_silver(stream, f"{work}/silver", f"{work}/ck")
    rest = [bronze.where(F.col("ingest_date") == d) for d in days[7:]] + [bronze.where(F.col("ingest_date") == days[0])]
    stream = staged(spark, bronze, f"{work}/in", rest)
    out = jobs.stream_silver(stream, f"{work}/silver", f"{work}/ck")
    got = out.drop("last_updated_silver")
    want = silver_ops.clean_records(bronze).distinct()
    assert got.count() == got.distinct().count()
    assert sorted_rows(got.select(*SILVER_FIELDS)) == sorted_rows(want)


def test_gold_counts_stream_equals_batch_gold(spark, sf0001):
    bronze = spark.read.parquet(os.path.join(sf0001, "brewery_snapshots.parquet"))
    days = sorted(r[0] for r in bronze.select("ingest_date").distinct().collect())
    work = new_workdir(spark, "t-stream-gold")
    stream = staged(spark, bronze, f"{work}/in", [bronze.where(F.col("ingest_date") == d) for d in days[:5]])
    jobs.stream_gold_counts(stream, f"{work}/gold", f"{work}/ck")
    stream = staged(spark, bronze, f"{work}/in", [bronze.where(F.col("ingest_date") == d) for d in days[5:]])
    got = jobs.stream_gold_counts(stream, f"{work}/gold", f"{work}/ck")
    want = gold_ops.count_by(silver_ops.clean_records(bronze).distinct())
    assert sorted_rows(got) == sorted_rows(want.select(*got.columns))


def test_late_cutoff_counts_in_arrival_order(spark):
    day = dt.date(2026, 2, 2)
    # made-up landings: on time, just before the cut-off, after it, and a later day
    rows = [
        (day, dt.datetime(2026, 2, 2, 18, 0)), (day, dt.datetime(2026, 2, 3, 23, 59, 59)),
        (day, dt.datetime(2026, 2, 4, 0, 0)), (dt.date(2026, 2, 3), dt.datetime(2026, 2, 3, 18, 0)),
        (day, dt.datetime(2026, 2, 6, 9, 0)),
    ]
    work = new_workdir(spark, "t-stream-cutoff")
    full = spark.createDataFrame([(None,) * 16 + (d, "f", 0, t) for d, t in rows], BRONZE_SCHEMA)
    parts = [full.where(F.col("landed_at") < dt.datetime(2026, 2, 4)), full.where(F.col("landed_at") >= dt.datetime(2026, 2, 4))]
    stream = staged(spark, full, f"{work}/in", parts)
    got = {r.ingest_date: (r.n_rows, r.dropped) for r in jobs.stream_late_cutoff_counts(stream, f"{work}/t", f"{work}/ck").collect()}
    assert got == {day: (2, 2), dt.date(2026, 2, 3): (1, 0)}


def test_late_cutoff_counts_do_not_depend_on_arrival_order(spark):
    day = dt.date(2026, 2, 2)
    # made-up landings, one per micro-batch: equal times, and an early one that arrives last
    times = [dt.datetime(2026, 2, 2, 18)] * 3 + [dt.datetime(2026, 2, 9), dt.datetime(2026, 2, 2, 7)]
    work = new_workdir(spark, "t-stream-order")
    for i, t in enumerate(times):
        spark.createDataFrame([(day, t)], "ingest_date date, landed_at timestamp").coalesce(1).write.mode("append").parquet(f"{work}/in")
    stream = spark.readStream.schema("ingest_date date, landed_at timestamp").option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
    got = jobs.stream_late_cutoff_counts(stream, f"{work}/counts", f"{work}/ck")
    assert [tuple(r) for r in got.collect()] == [(day, 4, 1)]


def test_a_day_becomes_final_once_when_its_cutoff_has_passed(spark):
    days = [dt.date(2026, 2, 2), dt.date(2026, 2, 3), dt.date(2026, 2, 9)]
    # made-up landings; each run of the stream brings one more list
    runs = [
        [(days[0], dt.datetime(2026, 2, 2, 18)), (days[1], dt.datetime(2026, 2, 3, 18))],
        [(days[0], dt.datetime(2026, 2, 3, 9)), (days[1], dt.datetime(2026, 2, 4, 0, 0))],
        [(days[2], dt.datetime(2026, 2, 9, 18)), (days[0], dt.datetime(2026, 2, 9, 18))],
    ]
    work = new_workdir(spark, "t-stream-final")
    seen = []
    for rows in runs:
        spark.createDataFrame(rows, "ingest_date date, landed_at timestamp").coalesce(1).write.mode("append").parquet(f"{work}/in")
        stream = spark.readStream.schema("ingest_date date, landed_at timestamp").parquet(f"{work}/in")
        jobs.stream_late_cutoff_counts(stream, f"{work}/counts", f"{work}/ck")
        final = spark.read.schema(jobs.FINAL_DAYS).parquet(f"{work}/counts_final")
        seen.append(sorted(tuple(r) for r in final.collect()))
    assert seen == [[], [(days[0], 2)], [(days[0], 2), (days[1], 2)]]
