"""The daily refresh with mirrors to fall back on: a feed's failed day is loaded from a mirror that passes.

Takes (spark, tables_dir) like the other jobs and returns one row per feed and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from malthouse.contract import SILVER_FIELDS, SILVER_STAMP, load_contract
from malthouse.operators import quality as q
from malthouse.operators.silver import clean_column, latest_landing_stamp, with_load_stamp
from malthouse.plans.layers import refresh_gold, write_silver
from malthouse.plans.quality import BRONZE_VALIDATION_SQL, RECORD_TEXT_FIELDS_SQL, validate_dates
from malthouse.plans.refresh import gold_table_name
from malthouse.plans.sql_fragments import CLEAN_SELECT_SQL, ELEMENTS_SQL
from malthouse.sources.landed import explode_elements, parse_files
from malthouse.sources.tables import load_table, read_if_written, replace_partitions
from malthouse.workspace import new_workdir

_DAY = ["feed", "ingest_date"]
_SUPPLIER = ["supplier", "own"]  # who landed the files, and whether that is the feed itself


def supplied_files(landed: DataFrame, mirrored: DataFrame) -> DataFrame:
    """The files of all feeds and their mirrors, under the feed whose data they hold."""
    columns = ["file_name", "ingest_date", "modified_at", "content"]
    own = landed.select("feed", F.col("feed").alias("supplier"), F.lit(True).alias("own"), *columns)
    copies = mirrored.select(F.col("mirror_of").alias("feed"), F.col("feed").alias("supplier"), F.lit(False).alias("own"), *columns)
    return own.unionByName(copies)


def choose_suppliers(verdicts: DataFrame) -> DataFrame:
    """Per feed and day: the feed itself if its files pass, else the first mirror by name that does, else null."""
    own, passed = F.col("own"), F.col("verdict") == 0
    days = verdicts.groupBy(*_DAY).agg(
        F.max(F.when(own, F.col("verdict"))).alias("feed_verdict"), F.count_if(~own).alias("mirrors"),
        F.max(F.when(own & passed, F.struct("supplier", "landed"))).alias("itself"),
        F.min(F.when(~own & passed, F.struct("supplier", "landed"))).alias("mirror"),
    )
    used = F.coalesce("itself", "mirror")
    return days.where("feed_verdict IS NOT NULL").select(
        *_DAY, "feed_verdict", "mirrors", used["supplier"].alias("used"), F.coalesce(used["landed"], F.lit(0)).alias("records"),
        F.col("itself").isNotNull().alias("own"),
    )


def mirror_failover(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the files of each feed and of its mirrors, and load every day from the first that passes.

    A day that nobody can supply loads nothing and leaves what an earlier run loaded. out_dir holds
    findings/ (of all files that failed), loaded/ (the cleaned rows by feed and day), silver/ and gold/,
    both built from loaded/. Their load stamp is the newest landing time, so a rerun gives the same tables.
    """
    out = out_dir or new_workdir(spark, "failover")
    contract = load_contract(load_table(spark, tables_dir, "field_rules"))
    files = supplied_files(load_table(spark, tables_dir, "landed_files"), load_table(spark, tables_dir, "mirror_files"))
    verdicts, findings = validate_dates(
        files, load_table(spark, tables_dir, "fetch_runs"), load_table(spark, tables_dir, "page_responses"), contract, tuple(_SUPPLIER)
    )
    verdicts = verdicts.checkpoint()
    chosen = choose_suppliers(verdicts).checkpoint()
    failed = verdicts.where("verdict > 0").join(chosen, _DAY, "left_semi").select(*_DAY, *_SUPPLIER)
    replace_partitions(findings.join(failed, [*_DAY, *_SUPPLIER], "left_semi"), f"{out}/findings", chosen.select(*_DAY))

    sources = chosen.where("used IS NOT NULL").select(*_DAY, F.col("used").alias("supplier"), "own")
    elements = explode_elements(parse_files(files.join(sources, [*_DAY, *_SUPPLIER], "left_semi")), [*_DAY, "modified_at"])
    cleaned = elements.select(*q.record_fields(F.col("e"), contract), "modified_at", *_DAY).select(
        *[clean_column(f).alias(f) for f in SILVER_FIELDS], F.col("modified_at").alias("landed_at"), *_DAY
    )
    rows = cleaned.groupBy(*SILVER_FIELDS, *_DAY).agg(F.max("landed_at").alias("landed_at")).checkpoint()
    replace_partitions(rows, f"{out}/loaded", sources.select(*_DAY))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    loaded = read_if_written(spark, f"{out}/loaded", kinds)
    stamp = latest_landing_stamp(loaded)
    write_silver(with_load_stamp(loaded.select(*SILVER_FIELDS).distinct(), SILVER_STAMP, stamp), f"{out}/silver")
    refresh_gold(spark, f"{out}/silver", gold_table_name(out, "gold"), f"{out}/gold")

    sizes = rows.groupBy(*_DAY).agg(F.count(F.lit(1)).alias("silver_rows"))
    return chosen.drop("own").join(sizes, _DAY, "left").fillna(0, ["silver_rows"])


# Reference SQL (DuckDB, input tables as views) restating what the job returns. Each supplier of a
# feed is judged as a feed of its own, named <feed>, line feed, <mirror>.
MIRROR_FAILOVER_SQL = f"""
WITH supplied AS (
  SELECT feed || chr(10) AS feed, file_name, ingest_date, modified_at, content FROM landed_files
  UNION ALL SELECT mirror_of || chr(10) || feed, file_name, ingest_date, modified_at, content FROM mirror_files
),
announced AS (SELECT s.feed, r.run_id, r.run_date, r.requested_at, r.status, r.meta_body
  FROM fetch_runs r JOIN (SELECT DISTINCT feed FROM supplied) s ON split_part(s.feed, chr(10), 1) = r.feed),
v AS (SELECT split_part(feed, chr(10), 1) AS feed, split_part(feed, chr(10), 2) AS mirror, ingest_date, landed, verdict, feed AS supplier
  FROM ({BRONZE_VALIDATION_SQL.replace("landed_files", "supplied").replace("fetch_runs", "announced")})),
days AS (
  SELECT feed, ingest_date, max(verdict) FILTER (WHERE mirror = '') AS feed_verdict, count(*) FILTER (WHERE mirror <> '') AS mirrors,
    min((mirror, landed, supplier)) FILTER (WHERE verdict = 0) AS u FROM v GROUP BY ALL
),
sizes AS (
  SELECT feed AS supplier, ingest_date, count(*) AS silver_rows FROM (
    SELECT DISTINCT feed, ingest_date, {CLEAN_SELECT_SQL} FROM (
      SELECT feed, ingest_date, {RECORD_TEXT_FIELDS_SQL} FROM ({ELEMENTS_SQL.replace("landed_files", "supplied")}) WHERE json_type(e) = 'OBJECT')
  ) GROUP BY ALL
)
SELECT d.feed, d.ingest_date, d.feed_verdict, d.mirrors, CASE WHEN u[1] = '' THEN d.feed ELSE u[1] END AS used,
  coalesce(u[2], 0) AS records, coalesce(s.silver_rows, 0) AS silver_rows
FROM days d LEFT JOIN sizes s ON s.supplier = u[3] AND s.ingest_date = d.ingest_date WHERE d.feed_verdict IS NOT NULL
"""
