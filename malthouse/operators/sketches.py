"""Approximate aggregates in bounded memory: distinct counts, heavy hitters and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# HyperLogLog++ relative standard deviation for distinct counts.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: list[str], column: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate number of distinct non-null values of `column` per key (HyperLogLog++)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(name))


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs=(0.25, 0.5, 0.75), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count of non-null `value`s and their approximate quantiles per key
    (mergeable quantile summaries); a key without values gets n = 0 and NULL quantiles."""
    q = F.percentile_approx(value, list(probs), accuracy)
    out = df.groupBy(*keys).agg(F.count(value).cast("bigint").alias("n"), q.alias("q"))
    names = [f"q{int(round(p * 100))}" for p in probs]
    return out.select(*keys, "n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)])


# Items a frequent-items sketch tracks; its estimates are within 3.5 / TRACKED_ITEMS
# of all counted rows of the exact counts.
TRACKED_ITEMS = 10_000


def top_heavy_hitters(df: DataFrame, column: str, k: int, min_share: float, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Up to k values of `column` with the largest estimated counts, in one bounded-memory pass.

    One aggregation builds a mergeable frequent-items sketch (approx_top_k) and
    counts the non-null values. A value is listed only when its estimate exceeds
    min_share of the count by more than the sketch's error, so every listed value
    truly holds at least min_share of the rows. Returns (value, estimate).
    """
    sketch = F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(tracked))
    summary = df.where(F.col(column).isNotNull()).agg(sketch.alias("top"), F.count(column).alias("n"))
    error = 3.5 / tracked
    return (
        summary.select(F.inline("top"), "n")
        .where(F.col("count") > F.col("n") * F.lit(min_share + error))
        .select(F.col("item").alias("value"), F.col("count").alias("estimate"))
    )
