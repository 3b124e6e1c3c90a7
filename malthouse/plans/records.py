"""Records of the landed files, one row each: as sent, with declared types, and compared between mirrors.

Each function takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from malthouse.contract import COORDINATE_BOUNDS, RAW_FIELDS, SILVER_FIELDS, load_contract
from malthouse.functions.jsonkind import json_kind
from malthouse.operators import quality as q
from malthouse.operators import silver as silver_ops
from malthouse.plans.quality import RECORD_TEXT_FIELDS_SQL
from malthouse.plans.sql_fragments import ELEMENTS_SQL, clean_column_sql, is_json_array_sql, parse_coordinate_sql
from malthouse.sources.landed import parse_files
from malthouse.sources.tables import load_table


def scan_files(files: DataFrame, contract, keep: list[str]) -> DataFrame:
    """The object records of all files with their place (record_index), and one row with
    `unreadable` true for each file that is not a single JSON array."""
    parsed = parse_files(files).select(*keep, "elements", F.col("elements").isNull().alias("unreadable"))
    rows = parsed.select(*keep, "unreadable", F.posexplode_outer("elements").alias("record_index", "e"))
    return rows.where(F.col("unreadable") | (json_kind(F.col("e")) == "object")).select(
        *keep, "unreadable", F.col("record_index").cast("int").alias("record_index"), *q.record_fields(F.col("e"), contract)
    )


def json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record with the fixed schema of the source, its file and its place.

    A file that cannot be read as one JSON array is a single row with `unreadable`
    true and no values. Other rows have the columns of the bronze history.
    """
    contract = load_contract(load_table(spark, tables_dir, "field_rules"))
    found = scan_files(load_table(spark, tables_dir, "landed_files"), contract, ["file_id", "file_name", "ingest_date", "modified_at"])
    return found.select(
        "file_id", *RAW_FIELDS, "ingest_date", F.col("file_name").alias("source_file"), "record_index",
        F.col("modified_at").alias("landed_at"), "unreadable",
    )


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records with their declared types; `lost` names the columns whose value did not survive.

    Text stays as it was sent. A coordinate that is no number becomes null, and one
    out of range 0.0; both count as lost.
    """
    records = json_scan(spark, tables_dir).where(~F.col("unreadable"))
    typed = [silver_ops.clean_column(f).alias(f) if f in COORDINATE_BOUNDS else F.col(f) for f in SILVER_FIELDS]
    lost = F.array_compact(F.array(*[F.when(silver_ops.is_lost(f), F.lit(f)) for f in SILVER_FIELDS if f in COORDINATE_BOUNDS]))
    return records.select("file_id", "record_index", *typed, lost.alias("lost"))


def mirror_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries that a feed and one of its mirrors do not list alike on a day both have files of.

    problem is not_in_mirror, not_in_feed or differs; for the last, `fields` names the
    fields whose values differ. Repeated records and their order do not matter.
    """
    contract = load_contract(load_table(spark, tables_dir, "field_rules"))
    feeds, mirrors = load_table(spark, tables_dir, "landed_files"), load_table(spark, tables_dir, "mirror_files")
    day = ["feed", "mirror", "ingest_date"]
    both = mirrors.select(F.col("mirror_of").alias("feed"), F.col("feed").alias("mirror"), "ingest_date").distinct().join(
        feeds.select("feed", "ingest_date").distinct(), ["feed", "ingest_date"]
    )
    record = F.struct(*RAW_FIELDS).alias("record")
    own = scan_files(feeds, contract, ["feed", "ingest_date"]).where("id IS NOT NULL").select("feed", "ingest_date", record)
    copied = scan_files(mirrors, contract, ["mirror_of", "feed", "ingest_date"]).where("id IS NOT NULL").select(
        F.col("mirror_of").alias("feed"), F.col("feed").alias("mirror"), "ingest_date", record
    )
    sides = own.join(both, ["feed", "ingest_date"]).select(*day, "record", F.lit(True).alias("own")).unionByName(
        copied.join(both, day, "left_semi").withColumn("own", F.lit(False))
    )
    versions = sides.groupBy(*day, "record").agg(F.max("own").alias("in_feed"), F.max(~F.col("own")).alias("in_mirror"))
    held = lambda side: F.collect_list(F.when(F.col(side), F.col("record")))
    met = versions.groupBy(*day, F.col("record.id").alias("id")).agg(
        F.max(F.col("in_feed") != F.col("in_mirror")).alias("unlike"), held("in_feed").alias("a"), held("in_mirror").alias("b")
    ).where("unlike")
    values = lambda side, f: F.array_sort(F.array_distinct(F.transform(side, lambda r: r[f])))
    fields = F.array_compact(F.array(*[F.when(~values("a", r.field).eqNullSafe(values("b", r.field)), F.lit(r.field)) for r in contract]))
    problem = F.when(F.size("b") == 0, "not_in_mirror").when(F.size("a") == 0, "not_in_feed").otherwise("differs")
    return met.withColumn("problem", problem).select(
        *day, "id", "problem", F.when(F.col("problem") == "differs", fields).otherwise(F.array().cast("array<string>")).alias("fields")
    )


# Reference SQL (DuckDB, input tables as views) restating what each query returns.
_OBJECTS_SQL = f"SELECT file_name, record_index, {RECORD_TEXT_FIELDS_SQL} FROM ({ELEMENTS_SQL}) WHERE json_type(e) = 'OBJECT'"
JSON_SCAN_SQL = f"""
SELECT f.file_id, {", ".join("o." + c for c in RAW_FIELDS)}, f.ingest_date, f.file_name AS source_file, o.record_index,
  f.modified_at AS landed_at, NOT {is_json_array_sql("f.content")} AS unreadable
FROM landed_files f LEFT JOIN ({_OBJECTS_SQL}) o USING (file_name)
WHERE o.record_index IS NOT NULL OR NOT {is_json_array_sql("f.content")}
"""
_LOST_SQL = ", ".join(
    f"CASE WHEN {c} IS NOT NULL AND ({p} IS NULL OR isnan({p}) OR abs({p}) > {COORDINATE_BOUNDS[c]}) THEN '{c}' END"
    for c, p in ((c, parse_coordinate_sql(c)) for c in ("longitude", "latitude"))
)
CONFORM_TYPES_SQL = f"""
SELECT file_id, record_index, {", ".join(clean_column_sql(f) + " AS " + f if f in COORDINATE_BOUNDS else f for f in SILVER_FIELDS)},
  list_filter([{_LOST_SQL}], lambda x: x IS NOT NULL) AS lost
FROM ({JSON_SCAN_SQL}) WHERE NOT unreadable
"""
_RECORD_SQL = "{" + ", ".join(f"'{f}': {f}" for f in RAW_FIELDS) + "}"
_FEED_RECORDS_SQL = f"SELECT DISTINCT feed, ingest_date, id, {_RECORD_SQL} AS r FROM (SELECT feed, ingest_date, {RECORD_TEXT_FIELDS_SQL} FROM ({ELEMENTS_SQL}) WHERE json_type(e) = 'OBJECT') WHERE id IS NOT NULL"
_SETS_SQL = ", ".join(f"list_sort(list(DISTINCT coalesce('=' || r.{f}, ''))) AS {f}" for f in RAW_FIELDS)
MIRROR_AGREEMENT_SQL = f"""
WITH days AS (SELECT DISTINCT m.mirror_of AS feed, m.feed AS mirror, ingest_date FROM mirror_files m
  WHERE (m.mirror_of, ingest_date) IN (SELECT (feed, ingest_date) FROM landed_files)),
a AS (SELECT feed, mirror, ingest_date, id, list_sort(list(r)) AS all_r, {_SETS_SQL} FROM ({_FEED_RECORDS_SQL}) JOIN days USING (feed, ingest_date) GROUP BY ALL),
b AS (SELECT days.feed, mirror, days.ingest_date, id, list_sort(list(r)) AS all_r, {_SETS_SQL}
  FROM ({_FEED_RECORDS_SQL.replace("landed_files", "mirror_files")}) x JOIN days ON x.feed = days.mirror AND x.ingest_date = days.ingest_date GROUP BY ALL)
SELECT feed, mirror, ingest_date, id,
  CASE WHEN b.all_r IS NULL THEN 'not_in_mirror' WHEN a.all_r IS NULL THEN 'not_in_feed' ELSE 'differs' END AS problem,
  CASE WHEN a.all_r IS NULL OR b.all_r IS NULL THEN [] ELSE list_filter([{", ".join(f"CASE WHEN a.{f} <> b.{f} THEN '{f}' END" for f in RAW_FIELDS)}],
    lambda x: x IS NOT NULL) END AS fields
FROM a FULL JOIN b USING (feed, mirror, ingest_date, id) WHERE a.all_r IS DISTINCT FROM b.all_r
"""
