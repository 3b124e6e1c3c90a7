"""The current-state table: merging day by day equals one batch merge, and reruns change nothing."""

import os

from pyspark.sql import functions as F

from helpers import sorted_rows

from malthouse.plans.history import CURRENT_SCHEMA, upsert_days
from malthouse.sources.current_table import VersionedTable
from malthouse.workspace import new_workdir


def test_daily_merges_equal_batch_and_are_idempotent(spark, sf0001):
    bronze = spark.read.parquet(os.path.join(sf0001, "brewery_snapshots.parquet"))
    days = sorted(r[0] for r in bronze.select("ingest_date").distinct().collect())
    daily = VersionedTable(spark, new_workdir(spark, "t-cur") + "/t", CURRENT_SCHEMA)
    for d in days[:4]:
        upsert_days(daily, bronze.where(F.col("ingest_date") == d))
    after_four = sorted_rows(daily.read())
    upsert_days(daily, bronze.where(F.col("ingest_date") == days[3]))
    assert sorted_rows(daily.read()) == after_four
    upsert_days(daily, bronze.where(F.col("ingest_date").isin(days[4:])))
    batch = VersionedTable(spark, new_workdir(spark, "t-cur2") + "/t", CURRENT_SCHEMA)
    upsert_days(batch, bronze)
    assert sorted_rows(daily.read()) == sorted_rows(batch.read())
    assert daily.versions()[-1] == 6
