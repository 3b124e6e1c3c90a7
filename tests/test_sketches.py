"""Approximate queries stay within their promised error against exact counts."""

import os

from pyspark.sql import functions as F

from malthouse.functions.cleaning import normalize_text
from malthouse.operators import silver as silver_ops
from malthouse.plans import reports


def test_distinct_ids_per_country_within_bounds(spark, sf001):
    bronze = spark.read.parquet(os.path.join(sf001, "brewery_snapshots.parquet"))
    exact = {r[0]: r[1] for r in bronze.groupBy("country").agg(F.count_distinct("id")).collect()}
    approx = {r[0]: r[1] for r in reports.approx_distinct_breweries_by_country(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - v) / v for k, v in exact.items() if v > 0]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_top_cities_cover_heavy_cities(spark, sf001):
    bronze = spark.read.parquet(os.path.join(sf001, "brewery_snapshots.parquet"))
    cities = bronze.select(normalize_text("city").alias("city")).where(F.col("city").isNotNull())
    total = cities.count()
    exact = {r[0]: r[1] for r in cities.groupBy("city").count().collect()}
    got = {r.city: r.n_rows_approx for r in reports.approx_top_cities(spark, sf001).collect()}
    assert len(got) <= 20
    for city, n in exact.items():
        if n > 0.01 * total and len([c for c, m in exact.items() if m > n]) < 20:
            assert city in got
    for city, est in got.items():
        assert abs(est - exact[city]) <= 0.001 * total
        assert exact[city] >= 0.005 * total


def test_quartiles_rank_error_within_one_percent(spark, sf001):
    silver = silver_ops.clean_records(spark.read.parquet(os.path.join(sf001, "brewery_snapshots.parquet"))).distinct()
    rows = reports.approx_coordinate_quantiles(spark, sf001).collect()
    assert rows
    for r in rows:
        values = sorted(
            x[0] for x in silver.where(F.col("country").eqNullSafe(F.lit(r.country)))
            .select(r.axis).where(F.col(r.axis).isNotNull() & (F.col(r.axis) != 0.0)).collect()
        )
        assert r.n == len(values)
        if not values:
            assert r.q25 is None and r.q50 is None and r.q75 is None
            continue
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = sum(v < q for v in values)
            hi = sum(v <= q for v in values)
            target = p * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_heavy_hitters_with_one_value_holding_a_third_of_rows(spark):
    from malthouse.operators import sketches

    n = 30_000
    # made-up skew: value "hot" on every third row, a long tail of rare values elsewhere
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 997).cast("string")).alias("v")
    ).repartition(6)
    got = {r.value: r.estimate for r in sketches.top_heavy_hitters(df, "v", 5, 0.005, tracked=64).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - n / 3) <= 3.5 / 64 * n
