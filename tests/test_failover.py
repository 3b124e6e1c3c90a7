"""Loading a feed's failed day from a mirror, over made-up files."""

import datetime as dt
import json

from pyspark.sql import functions as F

from helpers import array_text, field_rules, landed, record, sorted_rows
from malthouse.plans import failover
from malthouse.plans.layers import read_silver
from malthouse.workspace import new_workdir

D1, D2, D3 = (dt.date(2026, 2, d) for d in (16, 17, 18))


def test_failed_days_come_from_the_first_mirror_that_passes(spark):
    tables, out = new_workdir(spark, "t-failover-in"), new_workdir(spark, "t-failover")
    good, bad = array_text([record(1), record(2), record(2)]), array_text([record(1), record(2), record(3, name=None)])
    save = lambda df, name: df.write.mode("overwrite").parquet(f"{tables}/{name}.parquet")
    save(landed(spark, [("a/1.json", "a", D1, good), ("a/2.json", "a", D2, bad), ("a/3.json", "a", D3, bad)]), "landed_files")
    other = array_text([record(i) for i in (7, 8, 9)])
    mirrors = [("z/2.json", "z", D2, other), ("m/2.json", "m", D2, good), ("b/2.json", "b", D2, bad), ("b/3.json", "b", D3, "[")]
    stray = [("m/9.json", "m", dt.date(2026, 2, 20), good)]  # the feed landed nothing on that day
    save(landed(spark, mirrors + stray).withColumn("mirror_of", F.lit("a")), "mirror_files")
    runs = [(i, "a", day, dt.datetime(2026, 2, 20), 200, json.dumps({"total": 3})) for i, day in enumerate((D1, D2, D3))]
    save(spark.createDataFrame(runs, "run_id long, feed string, run_date date, requested_at timestamp, status int, meta_body string"), "fetch_runs")
    pages = "page_id long, run_id long, page int, per_page int, requested_at timestamp, status int, body string"
    save(spark.createDataFrame([], pages), "page_responses")
    save(field_rules(spark), "field_rules")

    want = [("a", D1, 0, 0, "a", 3, 2), ("a", D2, 1, 3, "m", 3, 2), ("a", D3, 1, 1, None, 0, 0)]
    assert [tuple(r) for r in sorted_rows(failover.mirror_failover(spark, tables, out))] == want
    silver = sorted_rows(read_silver(spark, f"{out}/silver"))
    assert [r.id for r in silver] == ["id-1", "id-2"]
    assert spark.read.parquet(f"{out}/gold").agg(F.sum("breweries_count")).first()[0] == 2
    found = spark.read.parquet(f"{out}/findings").select("file_name", "rule").collect()
    assert {tuple(r) for r in found} == {(f, "null_value") for f in ("a/2.json", "a/3.json", "b/2.json")} | {("b/3.json", "malformed_file")}

    assert [tuple(r) for r in sorted_rows(failover.mirror_failover(spark, tables, out))] == want
    assert sorted_rows(read_silver(spark, f"{out}/silver")) == silver
