"""The bronze history checked against what the service delivered, and put right where it differs.

Takes (spark, tables_dir) like the other jobs and returns one row per feed and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from malthouse.contract import RAW_FIELDS, load_contract
from malthouse.functions.jsonkind import json_kind
from malthouse.operators import fetch as fetch_ops
from malthouse.operators import quality as q
from malthouse.operators.silver import payload
from malthouse.plans.ingest import PLANNED_SQL, RUNS_SQL, USED_SQL
from malthouse.plans.quality import RECORD_TEXT_FIELDS_SQL
from malthouse.plans.sql_fragments import PAYLOAD_SQL
from malthouse.sources.tables import load_table, read_table, replace_partitions, write_partitioned
from malthouse.workspace import new_workdir

_DAY = ["ingest_date", "feed"]
HISTORY_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in RAW_FIELDS]
    + [
        T.StructField("ingest_date", T.DateType()), T.StructField("source_file", T.StringType()),
        T.StructField("record_index", T.IntegerType()), T.StructField("landed_at", T.TimestampType()),
    ]
)


def _is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a first write of the table has ended; Spark leaves this mark when it does."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def delivered_records(fetch_runs: DataFrame, page_responses: DataFrame, contract) -> DataFrame:
    """The service's records as rows of the history, with their feed; is_record is false for elements that are no objects."""
    elements, _ = fetch_ops.landing_elements(fetch_runs, page_responses)
    name = F.format_string("%s/PART_%d_AT_%s.json", "feed", "batch", F.date_format("ingest_date", "yyyy_MM_dd"))
    return elements.select(
        *q.record_fields(F.col("e"), contract), "ingest_date", name.alias("source_file"),
        (F.col("ordinal") - (F.col("batch") - 1) * fetch_ops.BATCH_SIZE).cast("int").alias("record_index"),
        F.col("requested_at").alias("landed_at"), "feed", (json_kind(F.col("e")) == "object").alias("is_record"),
    )


def record_differences(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """Records that one side holds more often, on days both could have: feed, ingest_date, r, problem and copies.

    Days the service did not deliver are left out before any record is shuffled.
    """
    checked = delivered.select(*_DAY).distinct()
    held = history.join(checked, _DAY, "left_semi").select(*_DAY, payload().alias("r"), F.lit(-1).alias("n"))
    sent = delivered.where("is_record").select(*_DAY, payload().alias("r"), F.lit(1).alias("n"))
    balance = sent.unionByName(held).groupBy(*_DAY, "r").agg(F.sum("n").alias("n")).where("n <> 0")
    return balance.select(*_DAY, "r", F.when(F.col("n") > 0, "missing").otherwise("surplus").alias("problem"), F.abs("n").alias("copies"))


def compare_days(history: DataFrame, delivered: DataFrame, differences: DataFrame) -> DataFrame:
    """Per feed and day: the records of both sides, those missing and surplus in the history, and what to do."""
    copies = lambda problem: F.sum(F.when(F.col("problem") == problem, F.col("copies")).otherwise(0)).alias(problem)
    per_day = differences.groupBy(*_DAY).agg(copies("missing"), copies("surplus"))
    held = history.groupBy(*_DAY).agg(F.count(F.lit(1)).alias("bronze_rows"))
    sent = delivered.groupBy(*_DAY).agg(F.count_if("is_record").alias("service_rows"))
    checked = F.col("service_rows").isNotNull()
    counted = lambda c: F.when(checked, F.coalesce(F.col(c), F.lit(0))).alias(c)
    return held.join(sent, _DAY, "full").join(per_day, _DAY, "left").select(
        "feed", "ingest_date", F.coalesce("bronze_rows", F.lit(0)).alias("bronze_rows"), "service_rows", counted("missing"), counted("surplus"),
        F.when(~checked, "unchecked").when(F.col("missing").isNull(), "same").otherwise("replaced").alias("action"),
    )


def bronze_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare each feed and day of the bronze history with the service's responses, and replace those that differ.

    The repaired history lies in out_dir/history, partitioned by ingest date and feed, and
    out_dir/differences holds the missing and surplus records of replaced days. Later runs into the same
    folder check and repair that history, touching only what differs. Days the service
    can't vouch for (no run, no total or missing pages) stay as they are.
    """
    out = out_dir or new_workdir(spark, "repair")
    path = f"{out}/history"
    repaired_before = _is_complete(spark, path)
    rows = read_table(spark, path, HISTORY_SCHEMA) if repaired_before else load_table(spark, tables_dir, "brewery_snapshots")
    history = rows.select(*HISTORY_SCHEMA.fieldNames(), F.substring_index("source_file", "/", 1).alias("feed"))
    delivered = delivered_records(
        load_table(spark, tables_dir, "fetch_runs"), load_table(spark, tables_dir, "history_responses"),
        load_contract(load_table(spark, tables_dir, "field_rules")),
    ).checkpoint()
    differences = record_differences(history, delivered).checkpoint()
    report = compare_days(history, delivered, differences).checkpoint()

    replaced = report.where("action = 'replaced'").select(*_DAY)
    right = delivered.where("is_record").drop("is_record").join(replaced, _DAY, "left_semi").select(*history.columns)
    if not repaired_before:
        write_partitioned(history.join(replaced, _DAY, "left_anti").select(*history.columns).unionByName(right), path, _DAY)
    elif not replaced.isEmpty():
        replace_partitions(right, path, replaced)
    if not replaced.isEmpty():
        replace_partitions(differences.select("r.*", "problem", "copies", *_DAY), f"{out}/differences", replaced)
    return report


# Reference SQL (DuckDB, input tables as views) restating what the job returns.
BRONZE_REPAIR_SQL = f"""
WITH planned AS (
  SELECT p.run_id, p.feed, p.run_date, u.body FROM ({PLANNED_SQL}) p LEFT JOIN ({USED_SQL}) u USING (run_id, page)
  WHERE p.run_id IN (SELECT arg_max(run_id, (requested_at, run_id)) FROM ({RUNS_SQL}) GROUP BY feed, run_date)
),
els AS (
  SELECT feed, run_date AS ingest_date, unnest(json_extract(body, '$[*]')) AS e FROM planned
  WHERE run_id IN (SELECT run_id FROM planned GROUP BY run_id HAVING count(*) = count(body))
),
sent AS (SELECT feed, ingest_date, count(*) FILTER (WHERE json_type(e) = 'OBJECT') AS service_rows FROM els GROUP BY ALL),
held AS (SELECT split_part(source_file, '/', 1) AS feed, ingest_date, count(*) AS bronze_rows FROM brewery_snapshots GROUP BY ALL),
balance AS (
  SELECT feed, ingest_date, r, sum(n) AS n FROM (
    SELECT feed, ingest_date, {PAYLOAD_SQL} AS r, 1 AS n FROM (SELECT feed, ingest_date, {RECORD_TEXT_FIELDS_SQL} FROM els WHERE json_type(e) = 'OBJECT')
    UNION ALL SELECT split_part(source_file, '/', 1), ingest_date, {PAYLOAD_SQL}, -1 FROM brewery_snapshots
  ) GROUP BY ALL
),
per_day AS (SELECT feed, ingest_date, sum(greatest(n, 0)) AS missing, sum(greatest(-n, 0)) AS surplus FROM balance GROUP BY ALL)
SELECT feed, ingest_date, coalesce(bronze_rows, 0) AS bronze_rows, service_rows,
  CASE WHEN service_rows IS NOT NULL THEN coalesce(missing, 0) END AS missing, CASE WHEN service_rows IS NOT NULL THEN coalesce(surplus, 0) END AS surplus,
  CASE WHEN service_rows IS NULL THEN 'unchecked' WHEN coalesce(missing + surplus, 0) = 0 THEN 'same' ELSE 'replaced' END AS action
FROM held FULL JOIN sent USING (feed, ingest_date) LEFT JOIN per_day USING (feed, ingest_date)
""".replace("page_responses", "history_responses")
