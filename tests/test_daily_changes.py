"""Day-by-day jobs on small made-up histories, with the expected rows written out."""

import datetime as dt

from malthouse.contract import BRONZE_SCHEMA
from malthouse.operators import expectations, fetch, history, locations

from helpers import record

D1, D2, D3 = (dt.date(2026, 2, d) for d in (1, 2, 5))


def bronze(spark, rows):
    """rows: list of (day, record)."""
    at = dt.datetime(2026, 2, 6)
    full = [{**r, "ingest_date": d, "source_file": "f", "record_index": i, "landed_at": at} for i, (d, r) in enumerate(rows)]
    return spark.createDataFrame([tuple(r[c] for c in BRONZE_SCHEMA.fieldNames()) for r in full], BRONZE_SCHEMA)


def test_changes_hold_exactly_what_a_day_adds_and_removes(spark):
    rows = [
        (D1, record(1)), (D1, record(2)), (D1, record(2)),
        (D2, record(1, city="CITY-1")), (D2, record(2, name="new")),  # cleaning makes both cities 'city1'
        (D3, record(2, name="new")), (D3, record(3, id=None)),
    ]
    found = {(r.ingest_date, r.change, r.id, r.name) for r in history.silver_changes(bronze(spark, rows)).collect()}
    assert found == {
        (D1, "added", "id-1", "name-1"), (D1, "added", "id-2", "name-2"),
        (D2, "removed", "id-2", "name-2"), (D2, "added", "id-2", "new"),
        (D3, "removed", "id-1", "name-1"), (D3, "added", None, "name-3"),
    }


def test_snapshot_changes_skip_the_first_day(spark):
    rows = [(D1, record(1)), (D1, record(2)), (D3, record(2, name="new")), (D3, record(3))]
    found = {tuple(r) for r in history.snapshot_changes(bronze(spark, rows)).collect()}
    assert found == {(D3, "id-1", "removed"), (D3, "id-2", "changed"), (D3, "id-3", "added")}
    assert history.snapshot_changes(bronze(spark, rows[:2])).count() == 0


def test_expectations_count_looked_at_and_failing_rows(spark):
    same = {"state": "Ohio", "state_province": "Ohio"}
    rows = [
        (D1, record(1, **same)), (D1, record(1, **same, name="other")),
        (D1, record(2, **same, id=None, latitude=None, longitude=None)),
        (D1, record(3, state="Ohio", state_province="ohio", city="\u6771\u4eac", latitude="91")),
        (D1, record(4, **same, latitude="0", country=None)),
    ]
    judged = expectations.judge_rows(bronze(spark, rows))
    assert {r.rule: (r.checked, r.failed) for r in expectations.rule_counts(judged).collect()} == {
        "required": (5, 2), "one_version": (4, 2), "same_state": (5, 1), "location_text": (4, 1), "coordinates": (4, 1),
    }
    broken = {(r.name, *r.rules) for r in expectations.failing_rows(judged).collect()}
    assert ("name-3", "same_state", "location_text", "coordinates") in broken and len(broken) == 5


def test_exchanged_coordinates_are_put_right(spark):
    rows = [record(i, country="US", latitude="45.5", longitude="-93") for i in range(10)]
    rows += [record(10, country="US", latitude="-93", longitude="45,5"), record(11, country="FR", latitude="2", longitude="48")]
    found = locations.swapped_coordinates(history.current_rows(bronze(spark, [(D1, r) for r in rows]))).collect()
    assert [tuple(r) for r in found] == [("id-10", "us", 45.5, -93.0)]


def test_fetch_times_cover_all_requests_of_known_runs(spark):
    at = lambda s: dt.datetime(2026, 2, 1, 3, 0, 0, int(s * 1_000_000) % 1_000_000) + dt.timedelta(seconds=int(s))
    runs = spark.createDataFrame(
        [("r1", "a", D1, 500, at(0)), ("r2", "a", D1, 200, at(5)), ("r3", "b", D1, 200, at(1))],
        "run_id string, feed string, run_date date, status int, requested_at timestamp",
    )
    pages = spark.createDataFrame(
        [("r2", 200, at(6)), ("r2", 404, at(8.5)), ("gone", 500, at(99))], "run_id string, status int, requested_at timestamp"
    )
    found = {r.feed: tuple(r)[2:] for r in fetch.fetch_run_times(runs, pages).collect()}
    assert found == {"a": (2, 4, 2, at(0), at(8.5), 8.5), "b": (1, 1, 0, at(1), at(1), 0.0)}
