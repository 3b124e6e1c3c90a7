"""Silver to gold: row counts per brewery type and location."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from malthouse.contract import GOLD_COUNT, GOLD_KEYS, GOLD_STAMP
from malthouse.operators.silver import stamp_literal


def count_by(df: DataFrame, keys=GOLD_KEYS, name: str = GOLD_COUNT, dtype: str = "int") -> DataFrame:
    """Rows per key combination; NULL is a key value of its own.

    The count is narrowed to `dtype`; under ANSI mode an overflow raises instead of wrapping.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast(dtype).alias(name))


def gold_rows(silver: DataFrame, stamp: datetime | None = None) -> DataFrame:
    """The gold table's rows: count_by over silver with the gold load stamp."""
    return count_by(silver).withColumn(GOLD_STAMP, stamp_literal(stamp))


def apply_changes(counts: DataFrame, changes: DataFrame, keys=GOLD_KEYS, name: str = GOLD_COUNT) -> DataFrame:
    """Counts per key after silver rows were added or removed.

    `changes` holds those rows, with `change` saying `added` or `removed`. Only they are
    counted, not all of silver; groups that lose their last row disappear.
    """
    signed = changes.select(*keys, F.when(F.col("change") == "added", 1).otherwise(-1).cast("bigint").alias(name))
    both = counts.select(*keys, F.col(name).cast("bigint").alias(name)).unionByName(signed)
    kind = counts.schema[name].dataType
    return both.groupBy(*keys).agg(F.sum(name).cast(kind).alias(name)).where(F.col(name) != 0)


def measure_total(df: DataFrame, column: str = GOLD_COUNT, name: str = "total_breweries") -> DataFrame:
    """One row: the sum of a count column, 0 when there are no rows."""
    return df.agg(F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(name))
