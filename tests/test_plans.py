"""Physical plans: scans read only needed columns, filters reach Parquet, no Python on the hot path."""

import os

from malthouse.operators import neighbours
from malthouse.operators import silver as silver_ops
from malthouse.plans import history, layers, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> int:
    return text.count("Exchange hashpartitioning")


def test_silver_plan_is_jvm_only_prunes_lineage_and_shuffles_once(spark, sf001):
    bronze = spark.read.parquet(os.path.join(sf001, "brewery_snapshots.parquet"))
    text = plan_text(silver_ops.silver_rows(bronze))
    assert "Python" not in text
    read_schema = text[text.index("ReadSchema"):].split("\n")[0]
    for lineage in ("ingest_date", "source_file", "record_index", "landed_at", "state_province"):
        assert lineage not in read_schema
    assert exchanges(text) == 1


def test_gold_plan_has_partial_aggregates(spark, sf001):
    text = plan_text(layers._gold_in_memory(spark, sf001))
    assert text.count("HashAggregate") >= 4
    assert exchanges(text) == 2


def test_day_filter_reaches_the_scan(spark, sf001):
    text = plan_text(history.gold_change_between_days(spark, sf001))
    assert "PushedFilters: [In(ingest_date" in text or "PushedFilters: [Or(" in text


def test_first_and_last_seen_reads_two_columns(spark, sf001):
    text = plan_text(history.first_and_last_seen(spark, sf001))
    read_schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert read_schema.split("struct<", 1)[1].count(":") == 2


def test_nearest_breweries_reads_the_history_once_and_only_places(spark, sf001, monkeypatch):
    seen = []
    monkeypatch.setattr(reports, "nearest_places", lambda places, k: seen.append(places) or neighbours.nearest_places(places, k))
    result = plan_text(reports.nearest_breweries(spark, sf001))
    assert "FileScan parquet" not in result
    text = plan_text(seen[0])
    assert text.count("FileScan parquet") == 1
    read_schema = text[text.index("ReadSchema"):].split("\n")[0]
    for unused in ("name", "website_url", "phone", "street", "city"):
        assert unused + ":" not in read_schema
