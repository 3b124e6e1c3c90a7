"""Layer summaries: shapes, column profiles, ranked listings and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from malthouse.workspace import checkpoint_root

# Bit position of the partition index inside monotonically_increasing_id().
_PARTITION_SHIFT = 33


def ascending(columns: Sequence[str]) -> list[Column]:
    """Ascending sort keys with nulls last (strings compare by code point)."""
    return [F.col(c).asc_nulls_last() for c in columns]


def table_shape(layers: dict[str, DataFrame]) -> DataFrame:
    """One row per layer: its row count and column count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("layer"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
        )
        for name, df in layers.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(layers: dict[str, DataFrame]) -> DataFrame:
    """One row per layer and column: position, name, Spark type and non-null count.

    Each layer is scanned once: one aggregation counts every column, and the
    single result row is turned into one row per column.
    """
    parts = []
    for name, df in layers.items():
        fields = df.schema.fields
        counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
        rows = F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"c{i}").cast("bigint").alias("non_null"),
                )
                for i, f in enumerate(fields)
            ]
        )
        parts.append(counts.select(F.lit(name).alias("layer"), F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


OBSERVED_PROFILE = "layer string, n_rows long, position int, column_name string, data_type string, non_null long"


def value_counts(columns: Sequence[str]) -> list[Column]:
    """Metrics for observing a write: the number of rows, and each column's non-null values."""
    return [F.count(F.lit(1)).alias("n_rows"), *[F.count(F.col(f"`{c}`")).alias(f"non_null_{c}") for c in columns]]


def observed_profile(layer: str, schema: T.StructType, found: dict[str, int]) -> list[tuple]:
    """Rows of OBSERVED_PROFILE from the value_counts that a write of this layer left; a write without rows may leave none."""
    return [
        (layer, found.get("n_rows", 0), i, f.name, f.dataType.simpleString(), found.get(f"non_null_{f.name}", 0))
        for i, f in enumerate(schema.fields, 1)
    ]


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1..n in a total order without moving them into one partition.

    Rows are range-partitioned and sorted within partitions; the rows are then
    checkpointed so partition numbers are fixed, each partition's row count is
    read (one small row per partition), and a row's rank is its partition's
    offset plus its position inside the partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = sorted((r["_part"], r["count"]) for r in placed.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, size in sizes:
        offsets += [F.lit(part), F.lit(running)]
        running += size
    if not offsets:
        return placed.drop("_part", "_pos").withColumn(name, F.lit(None).cast("bigint"))
    offset = F.create_map(*offsets)[F.col("_part")]
    within = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), _PARTITION_SHIFT)
    return placed.withColumn(name, (offset + within + 1).cast("bigint")).drop("_part", "_pos")


def top_rows(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows in a total order, numbered 1..k (a bounded top-k, no full sort)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
