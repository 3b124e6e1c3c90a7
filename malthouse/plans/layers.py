"""The refinery's layer jobs and the reports over its silver and gold layers.

Every function here takes (spark, tables_dir): the folder holding the input
tables as Parquet (brewery_snapshots.parquet and the others), and returns a
DataFrame. Jobs that write tables put them in a fresh folder under the
session's checkpoint directory unless a location is passed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from malthouse.contract import GOLD_COUNT, GOLD_KEYS, GOLD_SCHEMA, GOLD_STAMP, SILVER_FIELDS, SILVER_SCHEMA, SILVER_STAMP
from malthouse.operators import gold as gold_ops
from malthouse.operators import silver as silver_ops
from malthouse.operators import summary
from malthouse.plans.sql_fragments import BRONZE_COLUMN_TYPES, GOLD_ROWS_SQL, SILVER_ROWS_SQL, STAMP_SQL, profile_sql
from malthouse.sources.tables import ensure_table, load_table, overwrite_table, read_table, write_partitioned
from malthouse.workspace import new_workdir

SILVER_PARTITION = ("country",)


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "brewery_snapshots")


def _silver_in_memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows as bronze_to_silver computes them, before the table write, without the stamp."""
    return silver_ops.clean_records(_bronze(spark, tables_dir)).distinct()


def write_silver(silver: DataFrame, path: str, seen: Observation | None = None) -> DataFrame:
    """Replace the silver table at `path` (partitioned by country) and read it back.

    The reread uses the declared schema, so the column order and types are the
    declared ones and every column is nullable. `seen` takes the counts of what is written.
    """
    rows = silver_ops.mark_empty_country(silver.select(*SILVER_SCHEMA.fieldNames()))
    write_partitioned(rows, path, SILVER_PARTITION, replace="all", seen=seen)
    return read_silver(silver.sparkSession, path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """A written silver table, batch or streamed, with the rows as they were before the write."""
    return silver_ops.unmark_empty_country(read_table(spark, path, SILVER_SCHEMA))


def write_gold(gold: DataFrame, name: str, path: str, seen: Observation | None = None) -> DataFrame:
    """Create the gold table if absent (failing if it differs) and replace its rows; `seen` takes their counts."""
    spark = gold.sparkSession
    ensure_table(spark, name, GOLD_SCHEMA, path)
    overwrite_table(gold.observe(seen, *summary.value_counts(gold.columns)) if seen else gold, name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def bronze_to_silver(
    spark: SparkSession, tables_dir: str, stamp: datetime | None = None, silver_path: str | None = None
) -> DataFrame:
    """Clean the bronze history into the silver table and return the table as written.

    Coordinates become float-precision doubles with out-of-range values set to
    0.0; location text keeps ASCII letters, digits and spaces, trimmed and
    lower-cased; whole-row duplicates are removed; every row gets one load stamp.
    The stamp defaults to the newest bronze landing time in whole seconds, so a
    rebuild from the same bronze is identical. `silver_path`_lost says how many
    values of each column did not survive the conversion of types.
    """
    bronze = _bronze(spark, tables_dir)
    newest, lost = silver_ops.landing_summary(bronze)
    stamp = stamp or newest
    path = silver_path or f"{new_workdir(spark, 'silver')}/silver"
    spark.createDataFrame(list(lost.items()), "column_name string, n_lost bigint").coalesce(1).write.mode("overwrite").parquet(f"{path}_lost")
    return write_silver(silver_ops.silver_rows(bronze, stamp), path)


def silver_to_gold(
    spark: SparkSession,
    tables_dir: str,
    stamp: datetime | None = None,
    table_name: str | None = None,
    gold_path: str | None = None,
) -> DataFrame:
    """Count silver rows per brewery type, country, state and city into the gold table."""
    bronze = _bronze(spark, tables_dir)
    if stamp is None:
        stamp = silver_ops.latest_landing_stamp(bronze)
    work = new_workdir(spark, "gold")
    name = table_name or "gold_" + work.rsplit("-", 1)[-1]
    silver = silver_ops.silver_rows(bronze, stamp)
    return write_gold(gold_ops.gold_rows(silver, stamp), name, gold_path or f"{work}/gold")


def refresh_gold(
    spark: SparkSession, silver_path: str, table_name: str, gold_path: str, stamp: datetime | None = None
) -> DataFrame:
    """Refresh the gold table from a written silver table (read with its declared schema).

    This is the daily gold step once silver exists: it does not touch bronze.
    The stamp defaults to the silver table's own load stamp.
    """
    silver = read_silver(spark, silver_path)
    if stamp is None:
        stamp = silver.agg(F.max(SILVER_STAMP).alias("m")).first()["m"]
    return write_gold(gold_ops.gold_rows(silver, stamp), table_name, gold_path)


def update_gold(changes: DataFrame, table_name: str, gold_path: str, stamp: datetime | None = None) -> DataFrame:
    """Bring the gold table in line with silver rows that were added or removed, as silver_change_feed lists them.

    This is the daily gold step where the changes are known: silver itself is not read.
    Apply each day once, in order. The table is created if absent.
    """
    spark = changes.sparkSession
    ensure_table(spark, table_name, GOLD_SCHEMA, gold_path)
    updated = gold_ops.apply_changes(spark.table(table_name), changes).checkpoint()  # the table is about to be replaced
    return write_gold(silver_ops.with_load_stamp(updated, GOLD_STAMP, stamp), table_name, gold_path)


def _gold_in_memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_ops.count_by(_silver_in_memory(spark, tables_dir))


def measure_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total of the gold counts: the number of silver rows behind gold."""
    return gold_ops.measure_total(_gold_in_memory(spark, tables_dir))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the bronze, silver and gold layers."""
    bronze = _bronze(spark, tables_dir)
    silver = silver_ops.silver_rows(bronze, None)
    gold = gold_ops.gold_rows(silver, None)
    return summary.table_shape({"bronze": bronze, "silver": silver, "gold": gold})


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, type and non-null count of each column of the bronze, silver and gold layers."""
    bronze = _bronze(spark, tables_dir)
    silver = silver_ops.silver_rows(bronze, None)
    gold = gold_ops.gold_rows(silver, None)
    return summary.column_profile({"bronze": bronze, "silver": silver, "gold": gold})


def gold_order():
    """Gold rows by count, largest first, then the keys ascending with nulls last."""
    return [F.col(GOLD_COUNT).desc()] + summary.ascending(GOLD_KEYS)


GOLD_LISTING = ["rank", *GOLD_KEYS, GOLD_COUNT]


def sort_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gold row, ranked by count (largest first), ties by the keys ascending, nulls last."""
    return summary.global_rank(_gold_in_memory(spark, tables_dir), gold_order()).select(*GOLD_LISTING)


def top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k largest gold groups, ranked as in sort_desc."""
    return summary.top_rows(_gold_in_memory(spark, tables_dir), gold_order(), k).select(*GOLD_LISTING)


def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first n silver rows ordered by id and then every other column, numbered from 1."""
    bronze = _bronze(spark, tables_dir)
    silver = silver_ops.silver_rows(bronze, silver_ops.latest_landing_stamp(bronze))
    order = summary.ascending([*SILVER_FIELDS, SILVER_STAMP])
    top = summary.top_rows(silver, order, n, name="row_number")
    return top.select(F.col("row_number").cast("int"), *SILVER_FIELDS, SILVER_STAMP)


# Reference SQL (DuckDB, input tables as views) restating what each query returns.
BRONZE_TO_SILVER_SQL = f"SELECT {', '.join(SILVER_FIELDS)}, {STAMP_SQL} AS last_updated_silver FROM ({SILVER_ROWS_SQL})"
SILVER_TO_GOLD_SQL = f"SELECT *, {STAMP_SQL} AS last_updated_gold FROM ({GOLD_ROWS_SQL})"
MEASURE_TOTAL_SQL = f"SELECT CAST(coalesce(sum(breweries_count), 0) AS BIGINT) AS total_breweries FROM ({GOLD_ROWS_SQL})"
TABLE_SHAPE_SQL = (
    "SELECT 'bronze' AS layer, count(*) AS n_rows, 20 AS n_columns FROM brewery_snapshots "
    f"UNION ALL SELECT 'silver', count(*), 16 FROM ({SILVER_ROWS_SQL}) "
    f"UNION ALL SELECT 'gold', count(*), 6 FROM ({GOLD_ROWS_SQL})"
)
_SILVER_TYPES = [(f, "double" if f in ("longitude", "latitude") else "string") for f in SILVER_FIELDS] + [
    ("last_updated_silver", "timestamp")
]
_GOLD_TYPES = [("brewery_type", "string"), ("country", "string"), ("state", "string"), ("city", "string"),
               ("breweries_count", "int"), ("last_updated_gold", "timestamp")]
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    [
        profile_sql("bronze", "brewery_snapshots", BRONZE_COLUMN_TYPES),
        profile_sql("silver", f"(SELECT *, {STAMP_SQL} AS last_updated_silver FROM ({SILVER_ROWS_SQL}))", _SILVER_TYPES),
        profile_sql("gold", f"(SELECT *, {STAMP_SQL} AS last_updated_gold FROM ({GOLD_ROWS_SQL}))", _GOLD_TYPES),
    ]
)
_GOLD_ORDER_SQL = "breweries_count DESC, brewery_type ASC NULLS LAST, country ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST"
SORT_DESC_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY {_GOLD_ORDER_SQL}) AS BIGINT) AS rank, brewery_type, country, state, city, "
    f"breweries_count FROM ({GOLD_ROWS_SQL})"
)
TOP_K_SQL = f"SELECT * FROM ({SORT_DESC_SQL}) WHERE rank <= 10"
PREVIEW_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY "
    + ", ".join(f"{c} ASC NULLS LAST" for c in [*SILVER_FIELDS, "last_updated_silver"])
    + f") AS INTEGER) AS row_number, * FROM (SELECT *, {STAMP_SQL} AS last_updated_silver FROM ({SILVER_ROWS_SQL})) "
    "QUALIFY row_number <= 5"
)
