"""Bronze directories of JSON-array files, read with a fixed or an inferred schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from malthouse.contract import RAW_SCHEMA


def json_scan(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA, glob: str | None = None) -> DataFrame:
    """Read every JSON-array file under `path` (one file is one array) with a fixed schema.

    Each array element becomes a row. Only the schema's columns are returned, so
    partition folders such as ingest_date=... do not add columns, and a file's
    lineage is kept in `source_file`. Files are read whole, so they cannot be
    split; keep them to bounded batches.
    """
    reader = spark.read.schema(schema).option("multiLine", True).option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.json(path)
    return df.select(*schema.fieldNames(), F.col("_metadata.file_path").alias("source_file"))


def union_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates; a column missing from a batch is NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
