"""The whole daily chain, from the paged service to silver and gold.

Each step keeps what it has done in a small table with one row per feed and day,
and does only what the step before it has and it lacks. A run that stopped
anywhere therefore continues where it was, and a run without news changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from malthouse.contract import GOLD_COUNT, GOLD_KEYS, GOLD_STAMP, RAW_FIELDS, SILVER_SCHEMA, SILVER_STAMP, load_contract
from malthouse.operators import fetch as fetch_ops
from malthouse.operators import silver as silver_ops
from malthouse.plans.ingest import PLANNED_SQL, RUNS_SQL, USED_SQL, land_batches
from malthouse.plans.quality import BRONZE_VALIDATION_SQL, validate_dates
from malthouse.plans.refresh import GATED_REFRESH_SQL, chain_counts, new_silver_rows, promoted_records
from malthouse.sources.landing import read_landed
from malthouse.sources.tables import load_table, read_if_written, refresh_partitions, replace_partitions
from malthouse.workspace import new_workdir

_DAY = ["feed", "ingest_date"]
MANIFEST = "feed string, ingest_date date, run_id bigint, files bigint, landed bigint, expected bigint"
VERDICTS = "feed string, ingest_date date, run_id bigint, violations bigint, verdict int"
PROMOTED = "feed string, ingest_date date, run_id bigint"
RECORDS = ", ".join(f"{f} string" for f in RAW_FIELDS) + ", feed string, ingest_date date"


def service_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fetch each feed's daily run, land it, check it, and refresh silver and gold where it is clean.

    Returns one row per feed and day that landed records: its files and records, the
    announced total, findings, the verdict (1 for a wrong count, plus 1 for findings) and
    the rows of the feed's silver and gold afterwards. A failed day changes neither.

    out_dir holds landed/ (the numbered files), manifest/, verdicts/, findings/ (of
    failed days), promoted/ and records/ (of clean days), silver/ (by feed and country)
    and gold/ (by feed). A load stamp is the promoted day that brought
    the row, or last changed the count, so it stays when other rows change.
    """
    out = out_dir or new_workdir(spark, "service")
    contract = load_contract(load_table(spark, tables_dir, "field_rules"))
    runs, pages = load_table(spark, tables_dir, "fetch_runs"), load_table(spark, tables_dir, "page_responses")
    land_new_runs(runs, pages, out)
    check_new_days(spark, runs, pages, contract, out)
    promote_clean_days(spark, contract, out)
    refresh_feeds(spark, out)
    return chain_report(spark, out)


def _state(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    return read_if_written(spark, f"{out}/{name}", schema)


def _days_to_do(before: DataFrame, after: DataFrame) -> DataFrame:
    """Feeds and days (with their run) that one step has done and the next has not."""
    return before.select(*_DAY, "run_id").join(after.select(*_DAY, "run_id"), [*_DAY, "run_id"], "left_anti")


def land_new_runs(runs: DataFrame, pages: DataFrame, out: str) -> None:
    """Land the records of runs that the manifest does not name, then name them there."""
    spark = runs.sparkSession
    chosen = fetch_ops.latest_runs(fetch_ops.runs(runs, pages.limit(0))).withColumnRenamed("run_date", "ingest_date")
    new = [r.run_id for r in _days_to_do(chosen, _state(spark, out, "manifest", MANIFEST)).collect()]
    if not new:
        return
    of_new = F.col("run_id").isin(new)  # reaches the scan, so only bodies of these runs are read
    records, report = fetch_ops.landing_records(runs.where(of_new), pages.where(of_new))
    records = records.checkpoint()
    land_batches(records, f"{out}/landed")
    counts = records.groupBy(*_DAY).agg(F.count_distinct("batch").alias("files"), F.count(F.lit(1)).alias("landed"))
    used = report.select("feed", F.col("run_date").alias("ingest_date"), "run_id", F.col("total").alias("expected"))
    manifest = counts.join(used, _DAY).select("run_id", "files", "landed", "expected", *_DAY).checkpoint()
    replace_partitions(manifest, f"{out}/manifest", manifest.select(*_DAY))


def check_new_days(spark: SparkSession, runs: DataFrame, pages: DataFrame, contract, out: str) -> None:
    """Validate the files of days without a verdict on their run; write the findings of those that fail."""
    days = _days_to_do(_state(spark, out, "manifest", MANIFEST), _state(spark, out, "verdicts", VERDICTS)).checkpoint()
    listed = [(r.feed, r.ingest_date) for r in days.select(*_DAY).collect()]
    if not listed:
        return
    verdicts, findings = validate_dates(read_landed(spark, f"{out}/landed", listed), runs, pages, contract)
    verdicts = verdicts.join(days, _DAY).select("run_id", "violations", "verdict", *_DAY).checkpoint()
    failed = verdicts.where("verdict > 0").select(*_DAY)
    replace_partitions(findings.join(failed, _DAY, "left_semi"), f"{out}/findings", verdicts.select(*_DAY))
    replace_partitions(verdicts, f"{out}/verdicts", verdicts.select(*_DAY))


def promote_clean_days(spark: SparkSession, contract, out: str) -> None:
    """Take the records of newly clean days from their files into records/."""
    clean = _state(spark, out, "verdicts", VERDICTS).where("verdict = 0")
    days = _days_to_do(clean, _state(spark, out, "promoted", PROMOTED)).checkpoint()
    listed = [(r.feed, r.ingest_date) for r in days.select(*_DAY).collect()]
    if not listed:
        return
    records = promoted_records(read_landed(spark, f"{out}/landed", listed), days, contract).drop("landed_at")
    replace_partitions(records, f"{out}/records", days.select(*_DAY))
    replace_partitions(days.select("run_id", *_DAY), f"{out}/promoted", days.select(*_DAY))


def _new_rows(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """An empty silver, and each feed's cleaned rows with the first promoted day that has them."""
    nothing = spark.createDataFrame([], SILVER_SCHEMA)
    return nothing, new_silver_rows(nothing, _state(spark, out, "records", RECORDS))


def refresh_feeds(spark: SparkSession, out: str) -> None:
    """Bring silver and gold in line with the promoted records, rewriting only partitions whose rows changed."""
    silver = _new_rows(spark, out)[1].select("feed", "r.*", F.col("first_date").cast("timestamp").alias(SILVER_STAMP)).checkpoint()
    refresh_partitions(silver_ops.mark_empty_country(silver), f"{out}/silver", ["feed", "country"])
    counts = silver.groupBy("feed", *GOLD_KEYS).agg(F.count(F.lit(1)).cast("int").alias(GOLD_COUNT), F.max(SILVER_STAMP).alias(GOLD_STAMP))
    refresh_partitions(counts.checkpoint(), f"{out}/gold", ["feed"])


def chain_report(spark: SparkSession, out: str) -> DataFrame:
    """What each feed and day landed, its verdict, and the sizes of silver and gold after it."""
    manifest, verdicts = _state(spark, out, "manifest", MANIFEST), _state(spark, out, "verdicts", VERDICTS)
    sizes = chain_counts(*_new_rows(spark, out), verdicts).select(*_DAY, "silver_rows", "gold_rows")
    return manifest.join(verdicts.drop("run_id"), _DAY).join(sizes, _DAY).select(
        "feed", F.col("ingest_date").alias("run_date"), "files", "landed", "expected", "violations", "verdict", "silver_rows", "gold_rows"
    )


# Reference SQL (DuckDB, input tables as views) restating what the chain returns: each page is a
# landed file, and the refresh starts from an empty history.
SERVICE_REFRESH_SQL = f"""
WITH planned AS (
  SELECT p.run_id, p.feed, p.run_date, p.total, p.per_page, p.page, u.body, u.n FROM ({PLANNED_SQL}) p LEFT JOIN ({USED_SQL}) u USING (run_id, page)
  WHERE p.run_id IN (SELECT arg_max(run_id, (requested_at, run_id)) FROM ({RUNS_SQL}) GROUP BY feed, run_date)
),
pages AS (SELECT * FROM planned WHERE run_id IN (SELECT run_id FROM planned GROUP BY run_id HAVING count(*) = count(body))),
landed_files AS (
  SELECT feed || '/' || run_id || '/' || page AS file_name, feed, run_date AS ingest_date, TIMESTAMPTZ '2000-01-01' AS modified_at, 0 AS size_bytes, body AS content FROM pages
),
brewery_snapshots AS (SELECT {", ".join(f"CAST(NULL AS VARCHAR) AS {f}" for f in RAW_FIELDS)} WHERE false),
places AS (SELECT feed, run_date, unnest(generate_series(CAST((page - 1) * per_page AS BIGINT), CAST((page - 1) * per_page + n - 1 AS BIGINT))) AS ordinal FROM pages),
sizes AS (SELECT feed, run_date, count(DISTINCT ordinal // 1000) AS files FROM places GROUP BY ALL)
SELECT s.feed, s.run_date, s.files, v.landed, v.expected, v.violations, v.verdict, g.silver_rows, g.gold_rows
FROM sizes s JOIN ({BRONZE_VALIDATION_SQL}) v ON v.feed = s.feed AND v.ingest_date = s.run_date
JOIN ({GATED_REFRESH_SQL}) g ON g.feed = s.feed AND g.ingest_date = s.run_date
"""
