"""Reports and tables over the dated bronze history (brewery_snapshots).

Each function takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from malthouse.contract import GOLD_KEYS, RAW_FIELDS, SILVER_FIELDS, SILVER_SCHEMA
from malthouse.operators import expectations
from malthouse.operators import history as ops
from malthouse.operators import silver as silver_ops
from malthouse.plans.sql_fragments import (
    CLEAN_SELECT_SQL, CURRENT_ROWS_SQL, DAYS_SQL, PAYLOAD_DAYS_SQL, PAYLOAD_SQL, clean_text_sql, parse_coordinate_sql,
)
from malthouse.sources.current_table import VersionedTable
from malthouse.sources.tables import load_table, read_table, refresh_partitions, replace_partitions
from malthouse.workspace import new_workdir

CURRENT_SCHEMA = T.StructType(
    [f for f in SILVER_SCHEMA.fields if f.name != "last_updated_silver"]
    + [T.StructField("as_of", T.DateType(), True)]
)


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "brewery_snapshots")


def daily_snapshot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest day: rows landed, distinct breweries, exact repeats, rows without an id, files."""
    return ops.daily_snapshot_stats(_bronze(spark, tables_dir))


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries added, removed or changed between consecutive daily snapshots."""
    return ops.snapshot_changes(_bronze(spark, tables_dir))


def first_and_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each brewery, the first and last days it was listed and on how many days."""
    return ops.first_and_last_seen(_bronze(spark, tables_dir))


def field_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many breweries changed each source field between consecutive days."""
    return ops.field_change_counts(_bronze(spark, tables_dir))


def brewery_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of each brewery: one row per stretch of days with the same attributes."""
    return ops.history_versions(_bronze(spark, tables_dir))


def conflicting_id_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that carry more than one distinct payload on the same day."""
    return ops.conflicting_id_payloads(_bronze(spark, tables_dir))


def late_landed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch files that landed after their ingest day."""
    return ops.late_landed_batches(_bronze(spark, tables_dir))


def current_updates(bronze: DataFrame) -> DataFrame:
    """The cleaned current row of each id over some days of bronze, ready to merge."""
    return ops.clean_current(ops.current_rows(bronze))


def upsert_days(table: VersionedTable, bronze_days: DataFrame) -> DataFrame:
    """Merge the snapshots of some days into the current-state table and commit a new version."""
    return table.commit(ops.merge_current(table.read(), current_updates(bronze_days)))


def silver_current_upsert(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Keep a current-state brewery table keyed by id, merging the snapshots as an upsert.

    The days are merged in one batch: for each id the row of its latest day wins,
    which is the state after merging the days one by one in date order.
    """
    root = table_root or f"{new_workdir(spark, 'silver-current')}/table"
    table = VersionedTable(spark, root, CURRENT_SCHEMA)
    return upsert_days(table, _bronze(spark, tables_dir))


def current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows silver_current_upsert produces, computed without writing a table."""
    return current_updates(_bronze(spark, tables_dir))


def duplicate_rows_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned country: bronze rows, distinct cleaned rows, and how many the dedup removes."""
    cleaned = silver_ops.clean_records(_bronze(spark, tables_dir))
    per_row = cleaned.groupBy(*cleaned.columns).agg(F.count(F.lit(1)).alias("c"))
    return (
        per_row.groupBy("country")
        .agg(F.sum("c").cast("bigint").alias("bronze_rows"), F.count(F.lit(1)).cast("bigint").alias("silver_rows"))
        .withColumn("removed", F.col("bronze_rows") - F.col("silver_rows"))
    )


def gold_change_between_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold groups whose count differs between the first and the last ingest day.

    Each day's silver rows are deduplicated within that day; both days are
    counted in one grouping with a tag, so no join on nullable keys is needed.
    """
    bronze = _bronze(spark, tables_dir)
    bounds = bronze.agg(F.min("ingest_date").alias("a"), F.max("ingest_date").alias("b")).first()
    schema = "brewery_type string, country string, state string, city string, count_first int, count_last int, delta int"
    if bounds["a"] is None:
        return spark.createDataFrame([], schema)
    first, last = bounds["a"], bounds["b"]
    days = bronze.where(F.col("ingest_date").isin(first, last))
    per_day = days.select(
        F.col("ingest_date").alias("d"), *[silver_ops.clean_column(c).alias(c) for c in SILVER_FIELDS]
    ).distinct()
    counts = per_day.groupBy(*GOLD_KEYS).agg(
        F.count_if(F.col("d") == F.lit(first)).cast("int").alias("count_first"),
        F.count_if(F.col("d") == F.lit(last)).cast("int").alias("count_last"),
    )
    return counts.withColumn("delta", F.col("count_last") - F.col("count_first")).where(F.col("delta") != 0)


def silver_change_feed(spark: SparkSession, tables_dir: str, feed_path: str | None = None) -> DataFrame:
    """Per ingest day, the silver rows that its batch adds and removes, written by day for incremental consumers.

    Applying the days in order to an empty table gives each day's silver. A rerun replaces the days it covers.
    """
    bronze = _bronze(spark, tables_dir)
    changes = ops.silver_changes(bronze).checkpoint()
    path = feed_path or f"{new_workdir(spark, 'silver-changes')}/feed"
    replace_partitions(changes, path, bronze.select("ingest_date").distinct())
    return read_table(spark, path, changes.schema)


def silver_expectations(spark: SparkSession, tables_dir: str, failing_path: str | None = None) -> DataFrame:
    """Per ingest day and business rule, how many rows it looks at and how many break it.

    The failing rows are written by day, each with the rules it breaks.
    """
    bronze = _bronze(spark, tables_dir)
    judged = expectations.judge_rows(bronze).checkpoint()
    path = failing_path or f"{new_workdir(spark, 'expectations')}/failing"
    replace_partitions(expectations.failing_rows(judged), path, bronze.select("ingest_date").distinct())
    return expectations.rule_counts(judged)


def silver_partition_refresh(spark: SparkSession, tables_dir: str, silver_path: str | None = None) -> DataFrame:
    """Bring silver to the newest day, rewriting only countries whose rows changed; report every day's changes.

    Returns per ingest day and country its rows, those added and removed since the day
    before, and whether its partition was created, rewritten, dropped or kept. The table at
    `silver_path` is partitioned by country and has no load stamp, so unchanged rows stay the same.
    """
    bronze = _bronze(spark, tables_dir)
    newest = bronze.agg(F.max("ingest_date")).first()[0]
    rows = silver_ops.clean_records(bronze.where(F.col("ingest_date") == F.lit(newest))).distinct()
    refresh_partitions(silver_ops.mark_empty_country(rows).checkpoint(), silver_path or f"{new_workdir(spark, 'silver-days')}/silver", ["country"])
    return ops.partition_changes(bronze)


def type_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per old and new brewery type: how many changes there were, of how many breweries, and the mean days in the old type."""
    return ops.type_transitions(_bronze(spark, tables_dir))


# Reference SQL (DuckDB, input tables as views) restating what each query returns.
_ALL_BRONZE = ", ".join([*RAW_FIELDS, "ingest_date", "source_file", "record_index", "landed_at"])
DAILY_SNAPSHOT_STATS_SQL = (
    "SELECT ingest_date, count(*) AS n_rows, count(DISTINCT id) AS n_ids, "
    f"count(*) - count(DISTINCT ({_ALL_BRONZE})) AS exact_repeats, count(*) FILTER (WHERE id IS NULL) AS null_ids, "
    "count(DISTINCT source_file) AS n_files FROM brewery_snapshots GROUP BY ingest_date"
)
SNAPSHOT_CHANGES_SQL = f"""
WITH p AS ({PAYLOAD_DAYS_SQL}), days AS ({DAYS_SQL}),
cur AS (SELECT p.id, days.d, p.p FROM p JOIN days ON p.d = days.d WHERE days.prev IS NOT NULL),
prv AS (SELECT p.id, days.d, p.p FROM p JOIN days ON p.d = days.prev),
u AS (
  SELECT coalesce(c.id, v.id) AS id, coalesce(c.d, v.d) AS d, c.id IS NOT NULL AS in_c, v.id IS NOT NULL AS in_v
  FROM cur c FULL JOIN prv v ON c.id = v.id AND c.d = v.d AND c.p IS NOT DISTINCT FROM v.p
)
SELECT d AS ingest_date, id,
  CASE WHEN NOT bool_or(in_v) THEN 'added' WHEN NOT bool_or(in_c) THEN 'removed' ELSE 'changed' END AS change
FROM u GROUP BY d, id HAVING NOT bool_and(in_c AND in_v)
"""
FIRST_AND_LAST_SEEN_SQL = (
    "SELECT id, min(ingest_date) AS first_seen, max(ingest_date) AS last_seen, "
    "CAST(count(DISTINCT ingest_date) AS INTEGER) AS days_listed, "
    "max(ingest_date) = (SELECT max(ingest_date) FROM brewery_snapshots) AS listed_last_day "
    "FROM brewery_snapshots WHERE id IS NOT NULL GROUP BY id"
)
_FIELD_DIFFS = ", ".join(f"CASE WHEN cur.{f} IS DISTINCT FROM old.{f} THEN '{f}' END" for f in RAW_FIELDS)
FIELD_CHANGE_COUNTS_SQL = f"""
WITH p AS ({PAYLOAD_DAYS_SQL}), days AS ({DAYS_SQL}),
single AS (SELECT id, d, any_value(p) AS p FROM p GROUP BY id, d HAVING count(*) = 1),
pairs AS (
  SELECT c.d, c.p AS cur, v.p AS old FROM single c JOIN days ON c.d = days.d JOIN single v ON v.id = c.id AND v.d = days.prev
)
SELECT d AS ingest_date, field, count(*) AS n_ids
FROM (SELECT d, unnest([{_FIELD_DIFFS}]) AS field FROM pairs) WHERE field IS NOT NULL GROUP BY ALL
"""
BREWERY_HISTORY_SCD2_SQL = f"""
WITH dp AS (
  SELECT id, ingest_date, arg_max({PAYLOAD_SQL}, (source_file, record_index)) AS p
  FROM brewery_snapshots WHERE id IS NOT NULL GROUP BY id, ingest_date
),
f AS (SELECT *, lag(p) OVER (PARTITION BY id ORDER BY ingest_date) AS prev FROM dp),
s AS (SELECT * FROM f WHERE prev IS NULL OR prev IS DISTINCT FROM p)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, ingest_date AS valid_from,
  lead(ingest_date) OVER w AS valid_to, lead(ingest_date) OVER w IS NULL AS is_current,
  p.name, p.brewery_type, p.address_1, p.city, p.state, p.country, p.phone, p.website_url
FROM s WINDOW w AS (PARTITION BY id ORDER BY ingest_date)
"""
CONFLICTING_ID_PAYLOADS_SQL = (
    f"SELECT ingest_date, id, CAST(count(DISTINCT {PAYLOAD_SQL}) AS INTEGER) AS n_payloads, "
    "CAST(count(*) AS INTEGER) AS n_rows FROM brewery_snapshots WHERE id IS NOT NULL GROUP BY ingest_date, id "
    f"HAVING count(DISTINCT {PAYLOAD_SQL}) >= 2"
)
LATE_LANDED_BATCHES_SQL = """
SELECT source_file, ingest_date, first_landed, CAST(date_diff('day', ingest_date, landed_day) AS INTEGER) AS days_late, n_rows
FROM (
  SELECT source_file, ingest_date, min(landed_at) AS first_landed, CAST(timezone('UTC', min(landed_at)) AS DATE) AS landed_day,
    count(*) AS n_rows
  FROM brewery_snapshots GROUP BY source_file, ingest_date
) WHERE landed_day > ingest_date
"""
SILVER_CURRENT_UPSERT_SQL = CURRENT_ROWS_SQL
DUPLICATE_ROWS_REMOVED_SQL = f"""
SELECT country, sum(c)::BIGINT AS bronze_rows, count(*)::BIGINT AS silver_rows, (sum(c) - count(*))::BIGINT AS removed
FROM (SELECT {", ".join(SILVER_FIELDS)}, count(*) AS c FROM (SELECT {CLEAN_SELECT_SQL} FROM brewery_snapshots) GROUP BY ALL)
GROUP BY country
"""
GOLD_CHANGE_BETWEEN_DAYS_SQL = f"""
WITH b AS (SELECT min(ingest_date) AS a, max(ingest_date) AS z FROM brewery_snapshots),
r AS (
  SELECT DISTINCT ingest_date AS d, {CLEAN_SELECT_SQL}
  FROM brewery_snapshots WHERE ingest_date IN ((SELECT a FROM b), (SELECT z FROM b))
),
c AS (
  SELECT brewery_type, country, state, city,
    CAST(count(*) FILTER (WHERE d = (SELECT a FROM b)) AS INTEGER) AS count_first,
    CAST(count(*) FILTER (WHERE d = (SELECT z FROM b)) AS INTEGER) AS count_last
  FROM r GROUP BY ALL
)
SELECT *, count_last - count_first AS delta FROM c WHERE count_last <> count_first
"""
_FIELDS = ", ".join(SILVER_FIELDS)
SILVER_CHANGE_FEED_SQL = f"""
WITH days AS ({DAYS_SQL}),
cur AS (SELECT DISTINCT ingest_date, {CLEAN_SELECT_SQL} FROM brewery_snapshots),
prv AS (SELECT days.d AS ingest_date, {_FIELDS} FROM cur JOIN days ON cur.ingest_date = days.prev)
SELECT ingest_date, 'added' AS change, {_FIELDS} FROM (SELECT * FROM cur EXCEPT SELECT * FROM prv)
UNION ALL
SELECT ingest_date, 'removed', {_FIELDS} FROM (SELECT * FROM prv EXCEPT SELECT * FROM cur)
"""
SILVER_PARTITION_REFRESH_SQL = f"""
SELECT ingest_date, country, n_rows, added, removed, CASE WHEN n_rows - added + removed = 0 THEN 'created' WHEN n_rows = 0 THEN 'dropped'
  WHEN added + removed = 0 THEN 'kept' ELSE 'rewritten' END AS action
FROM (
  SELECT ingest_date, country, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(a) AS BIGINT) AS added, CAST(sum(r) AS BIGINT) AS removed FROM (
    SELECT ingest_date, country, 1 AS n, 0 AS a, 0 AS r FROM (SELECT DISTINCT ingest_date, {CLEAN_SELECT_SQL} FROM brewery_snapshots)
    UNION ALL
    SELECT ingest_date, country, 0, CAST(change = 'added' AS INTEGER), CAST(change = 'removed' AS INTEGER) FROM ({SILVER_CHANGE_FEED_SQL})
  ) GROUP BY ALL
)
"""
TYPE_TRANSITIONS_SQL = f"""
WITH dp AS (
  SELECT id, ingest_date, arg_max({PAYLOAD_SQL}, (source_file, record_index)).brewery_type AS t
  FROM brewery_snapshots WHERE id IS NOT NULL GROUP BY id, ingest_date
),
s AS (SELECT * FROM dp WHERE t IS NOT NULL QUALIFY lag(t) OVER (PARTITION BY id ORDER BY ingest_date) IS DISTINCT FROM t),
c AS (SELECT id, t AS from_type, lead(t) OVER w AS to_type, date_diff('day', ingest_date, lead(ingest_date) OVER w) AS days
  FROM s WINDOW w AS (PARTITION BY id ORDER BY ingest_date))
SELECT from_type, to_type, count(*) AS n_changes, count(DISTINCT id) AS n_ids, avg(days) AS mean_days FROM c WHERE to_type IS NOT NULL GROUP BY ALL
"""
_BAD_COORDINATE = " OR ".join(
    f"{a} IS NULL OR {parse_coordinate_sql(a)} IS NULL OR isnan({parse_coordinate_sql(a)}) OR abs({parse_coordinate_sql(a)}) > {bound}"
    for a, bound in (("latitude", 90), ("longitude", 180))
)
_RULES_SQL = [
    ("required", "true", " OR ".join(f"{c} IS NULL" for c in expectations.REQUIRED)),
    ("one_version", "id IS NOT NULL", "coalesce(several, false)"),
    ("same_state", "state IS NOT NULL AND state_province IS NOT NULL", "state <> state_province"),
    (
        "location_text", "city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL",
        " OR ".join(f"{clean_text_sql(c)} = ''" for c in ("city", "state", "country")),
    ),
    ("coordinates", "latitude IS NOT NULL OR longitude IS NOT NULL", _BAD_COORDINATE),
]
SILVER_EXPECTATIONS_SQL = f"""
WITH versions AS (
  SELECT ingest_date, id, count(*) > 1 AS several
  FROM (SELECT DISTINCT ingest_date, {CLEAN_SELECT_SQL} FROM brewery_snapshots) WHERE id IS NOT NULL GROUP BY ingest_date, id
),
b AS (SELECT * FROM brewery_snapshots LEFT JOIN versions USING (ingest_date, id))
""" + " UNION ALL ".join(
    f"SELECT ingest_date, '{rule}' AS rule, count(*) FILTER (WHERE {checked}) AS checked, "
    f"count(*) FILTER (WHERE ({checked}) AND ({failed})) AS failed FROM b GROUP BY ingest_date"
    for rule, checked, failed in _RULES_SQL
)
