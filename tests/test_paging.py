"""Page plans and landing batches from made-up service responses."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from malthouse.operators import fetch

DAY = dt.date(2026, 2, 20)
AT = dt.datetime(2026, 2, 20, 18, 0, 0)


def runs_df(spark, bodies):
    rows = [(i + 1, "feed", DAY, AT + dt.timedelta(seconds=i), 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "run_id long, feed string, run_date date, requested_at timestamp, status int, meta_body string")


def pages_df(spark, rows):
    return spark.createDataFrame(
        [(i + 1, *r) for i, r in enumerate(rows)],
        "page_id long, run_id long, page int, per_page int, requested_at timestamp, status int, body string",
    )


@pytest.mark.parametrize("total,pages", [(0, 0), (100, 1), (101, 2), (1000, 10), (8323, 84)])
def test_pages_planned(spark, total, pages):
    plan = fetch.plan_pages(fetch.runs(runs_df(spark, [json.dumps({"total": total})]), pages_df(spark, [])))
    assert plan.count() == pages


@pytest.mark.parametrize(
    "body,total",
    [('{"total": 7}', 7), ('{"total": " 12 "}', 12), ('{"total": "x"}', None), ('{"count": 3}', None),
     ("Too Many Requests", None), ("[1]", None), ('{"total": 5.0}', 5), ('{"total": 5.5}', None)],
)
def test_announced_total(spark, body, total):
    got = spark.createDataFrame([(body,)], "b string").select(fetch.announced_total(spark, "b").alias("t")).first()["t"]
    assert got == total


def test_landing_batches_and_report(spark):
    recs = [{"id": str(i)} for i in range(250)]
    pages = [
        (1, 1, 100, AT, 200, json.dumps(recs[:100])),
        (1, 2, 100, AT, 503, "<html>busy</html>"),
        (1, 2, 100, AT + dt.timedelta(seconds=5), 200, json.dumps(recs[100:200])),
        (1, 3, 100, AT, 200, json.dumps(recs[200:])),
        (2, 1, 100, AT, 200, json.dumps(recs[:100])),
    ]
    runs = runs_df(spark, [json.dumps({"total": 250}), json.dumps({"total": 250})])
    runs = runs.withColumn("feed", F.when(runs.run_id == 2, "other").otherwise("feed"))
    records, report = fetch.landing_records(runs, pages_df(spark, pages), batch_size=100)
    got = sorted((r.feed, r.batch, r.ordinal) for r in records.collect())
    assert len(got) == 250 and got[0] == ("feed", 1, 0) and got[-1] == ("feed", 3, 249)
    outcomes = {r.feed: r.outcome for r in report.collect()}
    assert outcomes == {"feed": "landed", "other": "missing_pages"}
