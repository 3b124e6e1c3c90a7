"""Table reads and writes: input tables, partitioned overwrites and declared catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from malthouse.operators.summary import value_counts
from malthouse.workspace import table_path

# Bound the size of written files; a skewed partition value is split across files.
MAX_RECORDS_PER_FILE = 1_000_000


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] | list[str],
    fmt: str = "parquet",
    replace: str = "all",
    seen: Observation | None = None,
) -> None:
    """Write `df` partitioned by columns.

    replace='all' replaces the whole table; replace='partitions' replaces only the
    partitions present in `df` (a rerun of one date leaves the other dates alone).
    Rows are rebalanced on the partition columns so each value gets few files,
    while adaptive execution splits a value that holds most rows. `seen` takes the counts of
    the rows written; they are taken after the shuffle, where a lost executor's tasks
    do not count twice.
    """
    mode = {"all": "static", "partitions": "dynamic"}[replace]
    rows = df.hint("rebalance", *partition_by)
    if seen:
        rows = rows.observe(seen, *value_counts(df.columns))
    (
        rows.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*partition_by)
        .save(path)
    )


def replace_partitions(df: DataFrame, path: str, processed: DataFrame) -> None:
    """Replace the partitions named by the rows of `processed` with the rows of `df`.

    The columns of `processed` partition the table. A processed partition for which `df` has
    no rows is overwritten with an empty one, so nothing of an earlier run stays
    behind; all other partitions are left alone.
    """
    spark, keys = df.sparkSession, processed.columns
    write_partitioned(df, path, keys, replace="partitions")
    fields = T.StructType([f for f in df.schema.fields if f.name not in keys])
    escape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    present = df.select(*keys).distinct()
    same = [df[k].eqNullSafe(processed[k]) for k in keys]
    for row in processed.distinct().join(present, same, "left_anti").select(*[F.col(k).cast("string") for k in keys]).collect():
        folder = "/".join([path, *(escape(k, row[k]) for k in keys)])
        location = spark._jvm.org.apache.hadoop.fs.Path(folder)
        if location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location):
            spark.createDataFrame([], fields).write.mode("overwrite").parquet(folder)


def refresh_partitions(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Make the table at `path` hold exactly the rows of `df`, rewriting only partitions whose rows changed.

    Returns the partitions with what was done: created, rewritten, dropped or kept. The
    number of a partition's rows and the sum of their hashes, which do not depend on
    order, tell whether it changed; they lie beside the table in `path`_marks.
    """
    spark = df.sparkSession
    row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])  # alone, a null would not change the hash
    marks = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(row.cast("decimal(38, 0)")).alias("mark"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in marks.schema.fields)
    new, old = marks.alias("new"), read_if_written(spark, f"{path}_marks", kinds).alias("old")
    same_key = [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in keys]
    same_rows = (F.col("new.n_rows") == F.col("old.n_rows")) & (F.col("new.mark") == F.col("old.mark"))
    action = (
        F.when(F.col("old.n_rows").isNull(), "created").when(F.col("new.n_rows").isNull(), "dropped")
        .when(same_rows, "kept").otherwise("rewritten")
    )
    found = new.join(old, same_key, "full").select(
        *[F.when(F.col("new.n_rows").isNull(), F.col(f"old.{k}")).otherwise(F.col(f"new.{k}")).alias(k) for k in keys],
        F.col("new.n_rows").alias("n_rows"), F.col("new.mark").alias("mark"), action.alias("action"),
    ).checkpoint()
    changed = found.where("action <> 'kept'").select(*keys)
    if not changed.isEmpty():
        kept = found.where("action = 'kept'").select(*marks.columns)
        kept.write.mode("overwrite").parquet(f"{path}_marks")  # a run that stops from here on rewrites the others again
        rows = df.alias("rows").join(changed.alias("changed"), [F.col(f"rows.{k}").eqNullSafe(F.col(f"changed.{k}")) for k in keys], "left_semi")
        replace_partitions(rows, path, changed)
        found.where("n_rows IS NOT NULL").select(*marks.columns).write.mode("overwrite").parquet(f"{path}_marks")
    return found.select(*keys, "action")


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table in the order of `schema`; one that was never written has no rows."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location):
        return spark.createDataFrame([], schema)
    found = spark.read.schema(schema).parquet(path)
    return found.select(*spark.createDataFrame([], schema).columns)


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a written table with its declared schema, in the declared column order.

    Passing the schema keeps partition values such as '007' as strings and lets an
    empty table be read.
    """
    df = spark.read.format(fmt).schema(schema).load(path)
    return df.select(*[f.name for f in schema.fields])


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_table(name: str) -> str:
    """A table name with each of its parts (catalog, schema, table) quoted."""
    return ".".join(_quote(part) for part in name.split("."))


def _normalise_location(spark: SparkSession, path: str) -> str:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return str(fs.makeQualified(jvm_path).toString()).rstrip("/")


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, path: str, fmt: str = "parquet") -> None:
    """Create an unpartitioned external table unless it exists; fail if it differs.

    An existing table must have the same columns, types and location.
    """
    if spark.catalog.tableExists(name):
        existing = spark.table(name).schema
        want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
        have = [(f.name, f.dataType.simpleString()) for f in existing.fields]
        if want != have:
            raise ValueError(f"table {name} exists with schema {have}, expected {want}")
        location = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table(name)}").where("col_name = 'Location'").collect()
        if location and location[0]["data_type"].rstrip("/") != _normalise_location(spark, path):
            raise ValueError(f"table {name} exists at {location[0]['data_type']}, expected {path}")
        return
    escaped = path.replace("\\", "\\\\").replace("'", "\\'")
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {quote_table(name)} ({columns}) USING {fmt} LOCATION '{escaped}'")


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replace every row of a declared table, matching columns by name and keeping its schema."""
    target = df.sparkSession.table(name).schema
    missing = [f.name for f in target.fields if f.name not in df.columns]
    extra = [c for c in df.columns if c not in target.fieldNames()]
    if missing or extra:
        raise ValueError(f"columns do not match table {name}: missing {missing}, extra {extra}")
    ordered = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in target.fields])
    ordered.write.insertInto(name, overwrite=True)
