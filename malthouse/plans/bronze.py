"""Bronze storage jobs: the dated bronze table and the landed files as a JSON directory.

Each function takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from malthouse.contract import BRONZE_SCHEMA
from malthouse.functions.jsonkind import keep_last_duplicate_key
from malthouse.sources.landed import json_elements
from malthouse.sources.tables import load_table, read_table, replace_partitions
from malthouse.workspace import new_workdir


def write_bronze_dates(bronze: DataFrame, path: str, dates: Iterable[date] | None = None) -> DataFrame:
    """Write the bronze rows of some ingest dates into a table partitioned by ingest_date.

    Only the partitions of the dates written are replaced; the other dates stay.
    Partitions are committed together when the job ends, so a run that stops
    leaves no partial date, and rerunning it gives each date exactly once.
    Returns a read of the whole table with the bronze schema.
    """
    spark = bronze.sparkSession
    wanted = None if dates is None else list(dates)
    rows = bronze if wanted is None else bronze.where(F.col("ingest_date").isin(wanted))
    processed = rows.select("ingest_date").distinct() if wanted is None else spark.createDataFrame([(d,) for d in wanted], "ingest_date date")
    replace_partitions(rows.select(*BRONZE_SCHEMA.fieldNames()), path, processed)
    return read_table(spark, path, BRONZE_SCHEMA)


def date_partitioned_bronze_write(
    spark: SparkSession, tables_dir: str, dates: Iterable[date] | None = None, path: str | None = None
) -> DataFrame:
    """Land the flat bronze history as a table partitioned by ingest date (default: all dates)."""
    target = path or f"{new_workdir(spark, 'bronze')}/bronze"
    return write_bronze_dates(load_table(spark, tables_dir, "brewery_snapshots"), target, dates)


def land_files(landed: DataFrame, root: str) -> None:
    """Write each landed file's text to a directory: root/file_name=<name>/part-*.

    The file name becomes a partition value, so readers can keep or skip files by
    name through partition pruning.
    """
    (
        landed.select("file_name", "content")
        .repartition("file_name")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 1)
        .partitionBy("file_name")
        .text(root)
    )


def json_scan_inferred(spark: SparkSession, tables_dir: str, glob: str = "*.json", root: str | None = None) -> DataFrame:
    """Read every landed file whose name matches `glob` as JSON with an inferred schema.

    The landed files are first written out as a bronze directory (one folder per
    file name) and only the matching folders are read, so the schema comes from
    those files alone. Each record is read as a variant (a repeated key keeps its
    last value), object records become rows, and the schema is the merge of
    their schemas, computed by a distributed aggregate. A field of mixed or only
    null values is read as a string, as Spark's JSON inference does. The file
    name is a column.
    """
    target = root or f"{new_workdir(spark, 'landed-json')}/files"
    landed = load_table(spark, tables_dir, "landed_files")
    if landed.where(F.col("file_name").rlike(fnmatch.translate(glob))).limit(1).count() == 0:
        return spark.createDataFrame([], "file_name string")
    land_files(landed, target)
    keep_last_duplicate_key(spark)
    # Partition folders are named file_name=<escaped name>; escaping keeps letters,
    # digits and dots, so a name glob such as *.json matches the folder names.
    files = spark.read.option("basePath", target).text(f"{target}/file_name={glob}", wholetext=True)
    elements = (
        files.select("file_name", F.explode(json_elements("value")).alias("e"))
        .where(F.schema_of_variant("e").startswith("OBJECT"))
        .checkpoint()
    )
    merged = elements.agg(F.schema_of_variant_agg("e").alias("s")).first()["s"]
    if merged is None or not merged.startswith("OBJECT"):
        return elements.select("file_name")
    schema = _with_strings(T._parse_datatype_string(merged.replace("OBJECT<", "STRUCT<")))
    return elements.select(F.try_variant_get("e", "$", schema.simpleString()).alias("r"), "file_name").select("r.*", "file_name")


def _with_strings(kind: T.DataType) -> T.DataType:
    """The type with string in place of fields that are always null, empty or of mixed types."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _with_strings(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_with_strings(kind.elementType))
    return T.StringType() if isinstance(kind, (T.NullType, T.VariantType)) else kind


# Reference SQL (DuckDB, input tables as views): the table written for all dates.
DATE_PARTITIONED_BRONZE_WRITE_SQL = "SELECT * FROM brewery_snapshots"
