"""Jobs that keep silver by adding each load's new rows, and that report on tables as they are written."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from malthouse.contract import GOLD_SCHEMA, SILVER_SCHEMA, SILVER_STAMP
from malthouse.operators import gold as gold_ops
from malthouse.operators import silver as silver_ops
from malthouse.operators import summary
from malthouse.plans.layers import COLUMN_PROFILE_SQL, TABLE_SHAPE_SQL, write_gold, write_silver
from malthouse.plans.sql_fragments import CLEAN_SELECT_SQL
from malthouse.sources.distinct_table import FIRST, DistinctTable
from malthouse.sources.tables import load_table
from malthouse.workspace import new_workdir

SILVER_ROW = T.StructType([f for f in SILVER_SCHEMA.fields if f.name != SILVER_STAMP])


def silver_daily_append(
    spark: SparkSession, tables_dir: str, table_name: str | None = None, path: str | None = None, buckets: int = 16
) -> DataFrame:
    """Grow silver by the rows each day brings for the first time; report them per ingest day.

    Days before the newest are loaded in one step if the table lacks them; the newest day is then
    added the way a daily run does it, compared with all earlier rows without shuffling those.
    Returns each day's bronze rows, the silver rows it added and silver's size after it. A day
    that arrives after later ones adds only what none of them had.
    """
    bronze = load_table(spark, tables_dir, "brewery_snapshots")
    work = new_workdir(spark, "silver-growth")
    table = DistinctTable(spark, table_name or "silver_" + work.rsplit("-", 1)[-1], SILVER_ROW, path or f"{work}/silver", buckets)
    newest = bronze.agg(F.max("ingest_date")).first()[0]
    cleaned = bronze.select("ingest_date", *[silver_ops.clean_column(f).alias(f) for f in SILVER_ROW.fieldNames()])
    if newest is not None:
        table.append(cleaned.where(F.col("ingest_date") < F.lit(newest)), "ingest_date")
        table.append(cleaned.where(F.col("ingest_date") == F.lit(newest)), "ingest_date")
    added = table.read().groupBy(F.col(FIRST).alias("ingest_date")).agg(F.count(F.lit(1)).alias("n_added"))
    days = bronze.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("n_rows")).join(added, "ingest_date", "left")
    so_far = Window.orderBy("ingest_date")  # one row a day
    n_added = F.coalesce("n_added", F.lit(0))
    return days.select("ingest_date", "n_rows", n_added.alias("n_added"), F.sum(n_added).over(so_far).alias("silver_rows"))


def load_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write silver and gold and report their rows and filled values, counted while they are written.

    Returns one row per layer and column: the layer's rows, the column's place, name and type, and its
    non-null values. Neither table is scanned again for it. The report is kept at `out_dir`/load_report.
    """
    out = out_dir or new_workdir(spark, "load")
    bronze = load_table(spark, tables_dir, "brewery_snapshots")
    stamp = silver_ops.latest_landing_stamp(bronze)
    seen = {"silver": Observation(), "gold": Observation()}
    silver = write_silver(silver_ops.silver_rows(bronze, stamp), f"{out}/silver", seen["silver"])
    name = "gold_" + new_workdir(spark, "gold").rsplit("-", 1)[-1]
    write_gold(gold_ops.gold_rows(silver, stamp), name, f"{out}/gold", seen["gold"])
    rows = [
        row for layer, schema in (("silver", SILVER_SCHEMA), ("gold", GOLD_SCHEMA))
        for row in summary.observed_profile(layer, schema, seen[layer].get)
    ]
    report = spark.createDataFrame(rows, summary.OBSERVED_PROFILE)
    report.coalesce(1).write.mode("overwrite").parquet(f"{out}/load_report")
    return spark.read.schema(summary.OBSERVED_PROFILE).parquet(f"{out}/load_report")


# Reference SQL (DuckDB, input tables as views) restating what each query returns.
SILVER_DAILY_APPEND_SQL = f"""
WITH added AS (
  SELECT d AS ingest_date, count(*) AS n FROM (
    SELECT min(ingest_date) AS d FROM (SELECT ingest_date, {CLEAN_SELECT_SQL} FROM brewery_snapshots) c
    GROUP BY {", ".join("c." + f for f in SILVER_ROW.fieldNames())}
  ) GROUP BY d
),
days AS (SELECT ingest_date, count(*) AS n_rows FROM brewery_snapshots GROUP BY ingest_date)
SELECT ingest_date, n_rows, coalesce(n, 0) AS n_added, CAST(sum(coalesce(n, 0)) OVER (ORDER BY ingest_date) AS BIGINT) AS silver_rows
FROM days LEFT JOIN added USING (ingest_date)
"""
LOAD_REPORT_SQL = (
    f"SELECT p.layer, s.n_rows, p.position, p.column_name, p.data_type, p.non_null FROM ({COLUMN_PROFILE_SQL}) p "
    f"JOIN ({TABLE_SHAPE_SQL}) s USING (layer) WHERE p.layer <> 'bronze'"
)
