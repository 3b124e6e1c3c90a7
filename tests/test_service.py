"""The daily chain from the paged service: results, reruns, and runs that stopped on the way."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from helpers import field_rules, record, sorted_rows
from malthouse.plans import service
from malthouse.sources.landing import read_landed, write_landed
from malthouse.sources.paged import element_texts
from malthouse.sources.tables import load_table, refresh_partitions
from malthouse.workspace import new_workdir

D1, D2, D3 = (dt.date(2026, 2, d) for d in (20, 21, 22))


def make_service(spark, folder, days):
    """days: {(feed, day): (run_id, total, records)}; made-up responses of 100 records a page."""
    runs, pages = [], []
    for (feed, day), (run_id, total, records) in days.items():
        runs.append((run_id, feed, day, dt.datetime.combine(day, dt.time(17)), 200, json.dumps({"total": total})))
        for page in range(-(-total // 100)):
            body = json.dumps(records[100 * page :] if page == total // 100 else records[100 * page : 100 * page + 100])
            pages.append((len(pages), run_id, page + 1, 100, dt.datetime.combine(day, dt.time(18)), 200, body))
    spark.createDataFrame(runs, "run_id long, feed string, run_date date, requested_at timestamp, status int, meta_body string").write.mode(
        "overwrite").parquet(os.path.join(folder, "fetch_runs.parquet"))
    spark.createDataFrame(
        pages, "page_id long, run_id long, page int, per_page int, requested_at timestamp, status int, body string"
    ).write.mode("overwrite").parquet(os.path.join(folder, "page_responses.parquet"))
    field_rules(spark).write.mode("overwrite").parquet(os.path.join(folder, "field_rules.parquet"))


def some_days():
    place = lambda i, **more: record(i, country=f"C {i % 3}", city="X", **more)
    return {
        ("a", D1): (1, 1050, [place(i) for i in range(1050)]),
        ("a", D2): (2, 3, [place(i) for i in range(2)]),  # one record short
        ("a", D3): (3, 4, [place(0), place(0), place(2000), place(2001)]),
        ("b", D1): (4, 2, [place(1), place(2, name=None)]),  # a forbidden null
    }


WANT = {
    ("a", D1): (2, 1050, 1050, 0, 0, 1050, 1050), ("a", D2): (1, 2, 3, 0, 1, 1050, 1050),
    ("a", D3): (1, 4, 4, 0, 0, 1052, 1052), ("b", D1): (1, 2, 2, 1, 1, 0, 0),
}


def results(df):
    return {(r.feed, r.run_date): tuple(r)[2:] for r in df.collect()}


def written(out):
    """Paths and times of all data files below a folder."""
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(out.replace("file:", "")) for f in names if f[0] not in "._"}


@pytest.mark.parametrize("stop_after", [0, 1, 2, 3])
def test_chain_and_stops(spark, stop_after):
    tables, out = new_workdir(spark, "t-service-in"), new_workdir(spark, "t-service")
    make_service(spark, tables, some_days())
    runs, pages, rules = (load_table(spark, tables, t) for t in ("fetch_runs", "page_responses", "field_rules"))
    contract = service.load_contract(rules)
    steps = [
        lambda: service.land_new_runs(runs, pages, out), lambda: service.check_new_days(spark, runs, pages, contract, out),
        lambda: service.promote_clean_days(spark, contract, out),
    ]
    for step in steps[:stop_after]:
        step()
    assert results(service.service_refresh(spark, tables, out)) == WANT
    if stop_after:
        return
    names = sorted(p.split("/landed/")[1] for p in written(f"{out}/landed"))
    assert names == ["a/PART_1_AT_2026_02_20.json", "a/PART_1_AT_2026_02_21.json", "a/PART_1_AT_2026_02_22.json", "a/PART_2_AT_2026_02_20.json", "b/PART_1_AT_2026_02_20.json"]
    silver = spark.read.parquet(f"{out}/silver")
    assert silver.count() == 1052 and silver.select("feed").distinct().count() == 1
    assert spark.read.parquet(f"{out}/gold").agg(F.sum("breweries_count")).first()[0] == 1052
    assert [(r.feed, r.rule, r.field) for r in spark.read.parquet(f"{out}/findings").collect()] == [("b", "null_value", "name")]
    before = written(out)
    assert results(service.service_refresh(spark, tables, out)) == WANT and written(out) == before  # nothing new, nothing written
    later = some_days() | {("b", D2): (5, 1, [record(7, country="C 1")])}
    make_service(spark, tables, later)
    assert results(service.service_refresh(spark, tables, out)) == WANT | {("b", D2): (1, 1, 1, 0, 0, 1, 1)}
    after = written(out)
    assert all(after[p] == t for p, t in before.items() if "/silver/" in p or "/landed/" in p or "/gold/" in p)


def test_landed_files_are_replaced_emptied_and_left_alone_on_failure(spark):
    root = new_workdir(spark, "t-landed")
    frame = lambda rows: spark.createDataFrame(rows, "feed string, ingest_date date, batch int, content string")
    write_landed(frame([("m x[1]", D1, 1, "[1]"), ("m x[1]", D1, 2, "[2]"), ("m x[1]", D2, 1, "[é]")]), root)
    write_landed(frame([("m x[1]", D1, 1, "[3]")]), root)
    found = {r.file_name: (r.feed, r.ingest_date, r.content, r.size_bytes) for r in read_landed(spark, root, [("m x[1]", D1), ("m x[1]", D2)]).collect()}
    assert found == {
        "m x[1]/PART_1_AT_2026_02_20.json": ("m x[1]", D1, "[3]", 3), "m x[1]/PART_2_AT_2026_02_20.json": ("m x[1]", D1, "[]\n", 3),
        "m x[1]/PART_1_AT_2026_02_21.json": ("m x[1]", D2, "[é]", 4),
    }
    before = written(root)
    with pytest.raises(Exception, match="cannot name a folder"):
        write_landed(frame([("ok", D3, 1, "[]"), ("../up", D3, 1, "[]")]), root)
    assert written(root) == before


def test_only_changed_partitions_are_rewritten(spark):
    path = new_workdir(spark, "t-parts") + "/table"
    frame = lambda rows: spark.createDataFrame(rows, "a string, b string, k string")
    run = lambda rows: {r.k: r.action for r in refresh_partitions(frame(rows), path, ["k"]).collect()}
    first = [("1", None, "x"), ("2", "2", "y"), ("3", "3", None), ("4", "4", "z")]
    assert set(run(first).values()) == {"created"}
    before = written(path)
    assert set(run(first[::-1]).values()) == {"kept"} and written(path) == before
    second = [(None, "1", "x"), ("2", "2", "y"), ("3", "3", None), ("5", "5", "w")]
    assert run(second) == {"x": "rewritten", "y": "kept", None: "kept", "z": "dropped", "w": "created"}
    after = written(path)
    assert all(after[p] == t for p, t in before.items() if "k=y" in p or "DEFAULT" in p)
    assert sorted_rows(spark.read.schema("a string, b string, k string").parquet(path)) == sorted_rows(frame(second))


def test_record_texts_are_kept_as_sent():
    body = ' [ {"a": 1.10, "a":"é\\u00e9"} ,7, "x,]" ,[ ]]\n'
    assert element_texts(body) == ['{"a": 1.10, "a":"é\\u00e9"}', "7", '"x,]"', "[ ]"] and element_texts("[ ]") == []
    for text in ("", "{}", "[1,]", "[1] 2", "[1", "[,1]", "null"):
        with pytest.raises(ValueError):
            element_texts(text)
