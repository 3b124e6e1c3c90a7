"""The streaming jobs run over the input tables read as streams.

Each function takes (spark, tables_dir), runs its query until the table has been
processed, and returns a read of the result. Folders live under the session's
checkpoint directory.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from malthouse.contract import BRONZE_SCHEMA, load_contract
from malthouse.plans.quality import TYPE_VIOLATIONS_SQL
from malthouse.plans.sql_fragments import GOLD_ROWS_SQL
from malthouse.sources.tables import load_table
from malthouse.streaming import jobs
from malthouse.workspace import new_workdir


def _bronze_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.stream_table(spark, tables_dir, "brewery_snapshots", BRONZE_SCHEMA)


def streaming_bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bronze rows into silver continuously, surviving restarts without loss or duplicates."""
    work = new_workdir(spark, "stream-silver")
    return jobs.stream_silver(_bronze_stream(spark, tables_dir), f"{work}/silver", f"{work}/checkpoint")


def streaming_gold_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain gold counts as an updating result while bronze rows stream in."""
    work = new_workdir(spark, "stream-gold")
    return jobs.stream_gold_counts(_bronze_stream(spark, tables_dir), f"{work}/gold", f"{work}/checkpoint")


def streaming_late_cutoff_counts(spark: SparkSession, tables_dir: str, lateness: timedelta = timedelta(days=1)) -> DataFrame:
    """Daily row counts over the landing stream, dropping rows that land too late after their day."""
    work = new_workdir(spark, "stream-cutoff")
    return jobs.stream_late_cutoff_counts(
        _bronze_stream(spark, tables_dir), f"{work}/counts", f"{work}/checkpoint", lateness
    )


def streaming_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate landed files as they arrive, emitting each file's findings once."""
    work = new_workdir(spark, "stream-files")
    landed = load_table(spark, tables_dir, "landed_files")
    files = jobs.stream_table(spark, tables_dir, "landed_files", landed.schema)
    contract = load_contract(load_table(spark, tables_dir, "field_rules"))
    return jobs.stream_file_validation(files, contract, f"{work}/findings", f"{work}/checkpoint")


# Reference SQL (DuckDB, input tables as views) restating what each query returns
# once its input has been processed. The streamed silver carries micro-batch
# times, so it has none.
STREAMING_GOLD_COUNTS_SQL = GOLD_ROWS_SQL
STREAMING_LATE_CUTOFF_COUNTS_SQL = """
SELECT ingest_date, count(*) FILTER (WHERE on_time) AS n_rows, count(*) FILTER (WHERE NOT on_time) AS dropped
FROM (
  SELECT ingest_date, timezone('UTC', landed_at) < CAST(ingest_date AS TIMESTAMP) + INTERVAL 2 DAY AS on_time
  FROM brewery_snapshots
) GROUP BY ingest_date HAVING count(*) FILTER (WHERE on_time) > 0
"""
STREAMING_FILE_VALIDATION_SQL = TYPE_VIOLATIONS_SQL
