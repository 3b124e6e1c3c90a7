"""The gated daily refresh: validate landed dates, promote only clean ones to silver and gold.

Takes (spark, tables_dir) like the other jobs and returns one row per feed and
ingest date of the landed files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from malthouse.contract import GOLD_KEYS, SILVER_FIELDS, SILVER_SCHEMA, SILVER_STAMP, load_contract
from malthouse.operators import gold as gold_ops
from malthouse.operators import quality as q
from malthouse.operators import silver as silver_ops
from malthouse.plans.layers import write_gold, write_silver
from malthouse.plans.quality import BRONZE_VALIDATION_SQL, RECORD_TEXT_FIELDS_SQL, validate_dates
from malthouse.plans.sql_fragments import CLEAN_SELECT_SQL, ELEMENTS_SQL, SILVER_ROWS_SQL
from malthouse.sources.landed import explode_elements, parse_files
from malthouse.sources.tables import load_table, replace_partitions
from malthouse.workspace import new_workdir

def _struct_ddl() -> str:
    """The cleaned silver fields as struct field definitions."""
    return ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in SILVER_SCHEMA.fields if f.name in SILVER_FIELDS)


def promoted_records(landed: DataFrame, promoted: DataFrame, contract) -> DataFrame:
    """Bronze rows of the promoted dates: each array element of their files as the 16 text
    fields, with lineage (ingest_date, source_file, record_index, landed_at) and feed."""
    files = landed.join(promoted.select("feed", "ingest_date"), ["feed", "ingest_date"], "left_semi")
    elements = explode_elements(parse_files(files), ["file_name", "feed", "ingest_date", "modified_at"])
    return elements.select(
        *q.record_fields(F.col("e"), contract),
        "ingest_date", F.col("file_name").alias("source_file"), "record_index",
        F.col("modified_at").alias("landed_at"), "feed",
    )


def new_silver_rows(base_silver: DataFrame, promoted_rows: DataFrame) -> DataFrame:
    """Per feed, the cleaned rows its promoted dates bring that the base silver lacks,
    with the first promoted date that brings each (columns feed, first_date, r)."""
    cleaned = promoted_rows.select(
        "feed", "ingest_date", F.struct(*[silver_ops.clean_column(f).alias(f) for f in SILVER_FIELDS]).alias("r")
    )
    return (
        cleaned.groupBy("feed", "r").agg(F.min("ingest_date").alias("first_date"))
        .join(base_silver.select(F.struct(*SILVER_FIELDS).alias("r")), "r", "left_anti")
    )


def chain_counts(base_silver: DataFrame, new_rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """silver_rows and gold_rows after each feed's dates are applied in date order.

    A cleaned row (or a gold group) counts from the first promoted date of a feed
    that brings it, unless the base history already has it; a failed date brings
    nothing, so it repeats the counts of the feed's previous date.
    """
    group = F.struct(*GOLD_KEYS)
    base = base_silver.agg(F.count(F.lit(1)).alias("s0"), F.count_distinct(group).alias("g0")).first()
    s0, g0 = base["s0"], base["g0"]
    base_groups = base_silver.select(group.alias("g")).distinct()
    new_groups = (
        new_rows.select("feed", "first_date", F.struct(*[F.col(f"r.{k}").alias(k) for k in GOLD_KEYS]).alias("g"))
        .groupBy("feed", "g").agg(F.min("first_date").alias("first_date"))
        .join(base_groups, "g", "left_anti")
    )
    per_date_rows = new_rows.groupBy("feed", F.col("first_date").alias("ingest_date")).agg(F.count(F.lit(1)).alias("ds"))
    per_date_groups = new_groups.groupBy("feed", F.col("first_date").alias("ingest_date")).agg(F.count(F.lit(1)).alias("dg"))
    w = Window.partitionBy("feed").orderBy("ingest_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        verdicts.select("feed", "ingest_date", "verdict")
        .join(per_date_rows, ["feed", "ingest_date"], "left")
        .join(per_date_groups, ["feed", "ingest_date"], "left")
        .select(
            "feed", "ingest_date", "verdict", (F.col("verdict") == 0).alias("promoted"),
            (F.lit(s0) + F.sum(F.coalesce("ds", F.lit(0))).over(w)).cast("bigint").alias("silver_rows"),
            (F.lit(g0) + F.sum(F.coalesce("dg", F.lit(0))).over(w)).cast("bigint").alias("gold_rows"),
        )
    )


def gated_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate each feed's landed dates and promote only clean ones, refreshing silver and gold.

    Writes under out_dir: findings/ (the findings of failed dates), promoted/
    (bronze rows of every date promoted so far), and per feed <feed>/silver and
    the gold table at <feed>/gold, both built from the base history and
    promoted/. They are written only for feeds with a date promoted in this run,
    so a failed date changes neither, also when an earlier run had promoted it.
    Load stamps come from the data, so rerunning gives the same tables.
    """
    out = out_dir or new_workdir(spark, "refresh")
    landed = load_table(spark, tables_dir, "landed_files")
    bronze = load_table(spark, tables_dir, "brewery_snapshots")
    contract = load_contract(load_table(spark, tables_dir, "field_rules"))
    verdicts, findings = validate_dates(
        landed, load_table(spark, tables_dir, "fetch_runs"), load_table(spark, tables_dir, "page_responses"), contract
    )
    verdicts = verdicts.checkpoint()
    failed = verdicts.where(F.col("verdict") != 0).select("feed", "ingest_date")
    promoted = verdicts.where(F.col("verdict") == 0).select("feed", "ingest_date")
    replace_partitions(
        findings.join(failed, ["feed", "ingest_date"], "left_semi"), f"{out}/findings", verdicts.select("feed", "ingest_date")
    )
    base_silver = silver_ops.clean_records(bronze).distinct().checkpoint()
    feeds = sorted(r["feed"] for r in promoted.select("feed").distinct().collect())
    if not feeds:
        none = spark.createDataFrame([], f"feed string, r struct<{_struct_ddl()}>, first_date date")
        return chain_counts(base_silver, none, verdicts).orderBy("ingest_date", "feed")
    rows = promoted_records(landed, promoted, contract).checkpoint()
    replace_partitions(rows, f"{out}/promoted", promoted)
    counts = chain_counts(base_silver, new_silver_rows(base_silver, rows).checkpoint(), verdicts).checkpoint()

    so_far = spark.read.schema(rows.schema).parquet(f"{out}/promoted").where(F.col("feed").isin(feeds))
    new_rows = new_silver_rows(base_silver, so_far).checkpoint()
    latest = {r["feed"]: r["m"] for r in so_far.groupBy("feed").agg(F.max("landed_at").alias("m")).collect()}
    base_landed = bronze.agg(F.max("landed_at").alias("m")).first()["m"]
    for feed in feeds:
        stamps = [t for t in (base_landed, latest.get(feed)) if t is not None]
        stamp = max(stamps).replace(microsecond=0) if stamps else None
        added = new_rows.where(F.col("feed") == feed).select("r.*")
        silver = silver_ops.with_load_stamp(base_silver.unionByName(added), SILVER_STAMP, stamp)
        safe = "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in feed)
        write_silver(silver, f"{out}/{safe}/silver")
        write_gold(gold_ops.gold_rows(silver, stamp), gold_table_name(out, feed), f"{out}/{safe}/gold")
    return counts.orderBy("ingest_date", "feed")


def gold_table_name(out_dir: str, feed: str) -> str:
    """The catalog name of a feed's gold table: the same for every run into `out_dir`."""
    return "gold_" + hashlib.sha256(f"{out_dir.rstrip('/')}/{feed}".encode()).hexdigest()[:16]


# Reference SQL (DuckDB, input tables as views) restating what the refresh returns.
_PROMOTED_SQL = (
    f"SELECT el.feed, el.ingest_date, {RECORD_TEXT_FIELDS_SQL} FROM ({ELEMENTS_SQL}) el "
    f"JOIN ({BRONZE_VALIDATION_SQL}) v USING (feed, ingest_date) WHERE v.verdict = 0"
)
_PROMOTED_CLEAN_SQL = f"SELECT feed, ingest_date, {CLEAN_SELECT_SQL} FROM ({_PROMOTED_SQL})"
_ROW_SQL = "{" + ", ".join(f"'{f}': {f}" for f in SILVER_FIELDS) + "}"
_GROUP_SQL = "{'brewery_type': brewery_type, 'country': country, 'state': state, 'city': city}"
GATED_REFRESH_SQL = f"""
WITH v AS ({BRONZE_VALIDATION_SQL}),
base AS (SELECT {_ROW_SQL} AS r, {_GROUP_SQL} AS g FROM ({SILVER_ROWS_SQL})),
new_rows AS (
  SELECT n.feed, n.first_date, n.r, n.g FROM (
    SELECT feed, min(ingest_date) AS first_date, {_ROW_SQL} AS r, {_GROUP_SQL} AS g
    FROM ({_PROMOTED_CLEAN_SQL}) GROUP BY ALL
  ) n LEFT JOIN base b ON n.r IS NOT DISTINCT FROM b.r WHERE b.r IS NULL
),
new_groups AS (
  SELECT n.feed, n.first_date FROM (SELECT feed, g, min(first_date) AS first_date FROM new_rows GROUP BY feed, g) n
  LEFT JOIN (SELECT DISTINCT g FROM base) b ON n.g IS NOT DISTINCT FROM b.g WHERE b.g IS NULL
),
ds AS (SELECT feed, first_date AS ingest_date, count(*) AS n FROM new_rows GROUP BY ALL),
dg AS (SELECT feed, first_date AS ingest_date, count(*) AS n FROM new_groups GROUP BY ALL)
SELECT v.feed, v.ingest_date, v.verdict, v.verdict = 0 AS promoted,
  CAST((SELECT count(*) FROM base) + sum(coalesce(ds.n, 0)) OVER w AS BIGINT) AS silver_rows,
  CAST((SELECT count(DISTINCT g) FROM base) + sum(coalesce(dg.n, 0)) OVER w AS BIGINT) AS gold_rows
FROM v LEFT JOIN ds USING (feed, ingest_date) LEFT JOIN dg USING (feed, ingest_date)
WINDOW w AS (PARTITION BY v.feed ORDER BY v.ingest_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
