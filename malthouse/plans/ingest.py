"""Ingestion from the paged directory service, as recorded in fetch_runs and page_responses.

Each function takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from malthouse.operators import fetch as ops
from malthouse.sources.landing import write_landed
from malthouse.sources.paged import register
from malthouse.plans.sql_fragments import announced_total_sql, is_json_array_sql, json_array_len_sql, last_value_sql
from malthouse.sources.tables import load_table
from malthouse.workspace import new_workdir


def _tables(spark: SparkSession, tables_dir: str):
    return load_table(spark, tables_dir, "fetch_runs"), load_table(spark, tables_dir, "page_responses")


def page_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages each run must fetch, from the service's announced total."""
    return ops.page_plan(*_tables(spark, tables_dir))


def bad_page_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page responses a run cannot use: failed statuses, non-array bodies and short pages."""
    return ops.bad_page_responses(*_tables(spark, tables_dir))


def fetch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the announced total against the records the usable pages delivered."""
    return ops.fetch_reconciliation(*_tables(spark, tables_dir))


def page_overlap_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered twice within one run."""
    return ops.page_overlap_records(load_table(spark, tables_dir, "page_responses"))


def fetch_run_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and day, when its fetch started and ended and how many requests failed."""
    return ops.fetch_run_times(*_tables(spark, tables_dir))


def land_batches(records: DataFrame, root: str) -> None:
    """Write one JSON-array file per feed, date and batch (one record per line) under root.

    Files are named <feed>/PART_<batch>_AT_<yyyy_mm_dd>.json and appear once all are
    written, so a stopped run leaves none behind and rerunning it lands each batch once.
    """
    batches = records.groupBy("feed", "ingest_date", "batch").agg(
        F.sort_array(F.collect_list(F.struct("ordinal", "record"))).alias("rows")
    )
    text = F.concat(F.lit("["), F.array_join(F.transform("rows", lambda r: r["record"]), ",\n"), F.lit("]\n"))
    write_landed(batches.withColumn("content", text), root)


def source_to_bronze(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land each feed's daily run as dated batch files of 1,000 records.

    The run of a feed and day is its latest usable count response; each planned
    page uses its latest status-200 array response. A run without a total, with
    a missing planned page or with a total of 0 lands nothing; out_dir/report
    says which and why. The landed records are returned.
    """
    out = out_dir or new_workdir(spark, "landing")
    records, report = ops.landing_records(*_tables(spark, tables_dir))
    records = records.checkpoint()
    land_batches(records, f"{out}/bronze")
    report.write.mode("overwrite").parquet(f"{out}/report")
    return records


# Reference SQL (DuckDB, input tables as views) restating what each query returns.
RUNS_SQL = f"""
SELECT f.run_id, f.feed, f.run_date, f.requested_at, f.total, CAST(coalesce(p.pp, 100) AS INTEGER) AS per_page
FROM (SELECT *, {announced_total_sql('meta_body')} AS total FROM fetch_runs WHERE status = 200) f
LEFT JOIN (SELECT run_id, min(per_page) AS pp FROM page_responses GROUP BY run_id) p USING (run_id)
WHERE f.total IS NOT NULL
"""
_ARRAY_RESPONSES_SQL = (
    "SELECT *, json_array_length(body) AS n FROM page_responses "
    f"WHERE status = 200 AND {is_json_array_sql('body')}"
)
PLANNED_SQL = (
    "SELECT *, CAST(unnest(generate_series(1, CAST(greatest(ceil(total / per_page), 0) AS BIGINT))) AS INTEGER) AS page "
    f"FROM ({RUNS_SQL})"
)
PAGE_PLAN_SQL = f"""
SELECT p.run_id, p.page, p.per_page, p.total,
  EXISTS (SELECT 1 FROM ({_ARRAY_RESPONSES_SQL}) a WHERE a.run_id = p.run_id AND a.page = p.page) AS received
FROM ({PLANNED_SQL}) p
"""
BAD_PAGE_RESPONSES_SQL = f"""
SELECT page_id, run_id, page, problem, n_elements FROM (
  SELECT r.page_id, r.run_id, r.page, CAST(r.n AS INTEGER) AS n_elements,
    CASE WHEN r.status <> 200 THEN 'bad_status'
      WHEN NOT r.is_array THEN 'not_an_array'
      WHEN r.n < r.per_page AND r.page < ceil(k.total / k.per_page) THEN 'short_page'
      WHEN r.n = 0 THEN 'empty_page' END AS problem
  FROM (
    SELECT *, status = 200 AND {is_json_array_sql('body')} AS is_array, {json_array_len_sql('body')} AS n
    FROM page_responses
  ) r LEFT JOIN ({RUNS_SQL}) k USING (run_id)
) WHERE problem IS NOT NULL
"""
USED_SQL = (
    "SELECT run_id, page, arg_max(body, (requested_at, page_id)) AS body, arg_max(n, (requested_at, page_id)) AS n "
    f"FROM ({_ARRAY_RESPONSES_SQL}) GROUP BY run_id, page"
)
FETCH_RECONCILIATION_SQL = f"""
SELECT r.run_id, r.feed, r.run_date, r.total, CAST(coalesce(s.delivered, 0) AS BIGINT) AS delivered,
  CAST(coalesce(s.missing_pages, 0) AS INTEGER) AS missing_pages,
  coalesce(s.missing_pages, 0) = 0 AND coalesce(s.delivered, 0) = r.total AS complete
FROM ({RUNS_SQL}) r LEFT JOIN (
  SELECT p.run_id, sum(u.n) AS delivered, count(*) FILTER (WHERE u.n IS NULL) AS missing_pages
  FROM ({PLANNED_SQL}) p LEFT JOIN ({USED_SQL}) u USING (run_id, page) GROUP BY p.run_id
) s USING (run_id)
"""
PAGE_OVERLAP_RECORDS_SQL = f"""
SELECT run_id, id, CAST(count(*) AS INTEGER) AS n_copies, list_sort(list(DISTINCT page)) AS pages FROM (
  SELECT run_id, page, json_extract_string({last_value_sql('e', "'id'")}, '$') AS id,
    json_type({last_value_sql('e', "'id'")}) AS t
  FROM (SELECT run_id, page, unnest(json_extract(body, '$[*]')) AS e FROM ({USED_SQL}))
  WHERE json_type(e) = 'OBJECT'
) WHERE t = 'VARCHAR' GROUP BY run_id, id HAVING count(*) > 1
"""

FETCH_RUN_TIMES_SQL = """
SELECT feed, run_date, CAST(sum(attempt) AS BIGINT) AS attempts, count(*) AS requests, count(*) FILTER (WHERE status <> 200) AS failed,
  min(requested_at) AS started_at, max(requested_at) AS finished_at,
  (epoch_us(max(requested_at)) - epoch_us(min(requested_at))) / 1e6 AS elapsed_seconds
FROM (
  SELECT feed, run_date, status, requested_at, 1 AS attempt FROM fetch_runs
  UNION ALL
  SELECT r.feed, r.run_date, p.status, p.requested_at, 0
  FROM page_responses p JOIN (SELECT DISTINCT run_id, feed, run_date FROM fetch_runs) r USING (run_id)
) GROUP BY feed, run_date
"""


def paged_records(
    spark: SparkSession, url: str | list[tuple[str, int]], per_page: int = 100, total: int | None = None, batch_size: int = 1000
) -> DataFrame:
    """Read a paged directory service through the paged_directory source and number its records.

    Returns (page, position, per_page, record, ordinal, batch) with
    ordinal = (page - 1) * per_page + position and batch = ordinal div batch_size + 1,
    ready for land_batches. A list of (url, per_page) reads many services at once; `service`
    is then each record's place in the list.
    """
    register(spark)
    reader = spark.read.format("paged_directory")
    if isinstance(url, str):
        reader = reader.option("url", url).option("per_page", per_page)
        if total is not None:
            reader = reader.option("total", total)
    else:
        reader = reader.option("services", json.dumps(url))
    rows = reader.load()
    ordinal = (F.col("page") - 1).cast("bigint") * F.col("per_page") + F.col("position")
    return rows.withColumn("ordinal", ordinal).withColumn("batch", (F.floor(ordinal / batch_size) + 1).cast("int"))
