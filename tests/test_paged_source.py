"""The paged_directory data source over a made-up file mirror of the service."""

import json
import os
import tempfile

import pytest

from malthouse.plans.ingest import paged_records
from malthouse.sources import paged


def mirror(pages: dict, meta) -> str:
    """A made-up recorded service: page=0 holds the count response, page=N the pages."""
    root = tempfile.mkdtemp(prefix="malthouse-mirror-")
    for page, body in {0: meta, **pages}.items():
        os.makedirs(os.path.join(root, f"page={page}"))
        with open(os.path.join(root, f"page={page}", "part-00000.txt"), "w", encoding="utf-8") as handle:
            handle.write(body if isinstance(body, str) else json.dumps(body))
    return "file://" + root


def test_plan_ranges_cover_every_page_once():
    for pages, parts in [(0, 4), (1, 4), (84, 8), (7, 100)]:
        ranges = paged.plan_ranges(pages, parts)
        covered = [p for r in ranges for p in range(r.first, r.last + 1)]
        assert covered == list(range(1, pages + 1))
        assert len(ranges) <= parts


def test_reads_all_pages_with_ordinals(spark):
    pages = {1: [{"id": "a"}, {"id": "b"}], 2: [{"id": "c"}, {"id": "d"}], 3: [{"id": "e"}]}
    url = mirror(pages, {"total": "5"})
    rows = paged_records(spark, url, per_page=2, batch_size=2).orderBy("ordinal").collect()
    assert [json.loads(r.record)["id"] for r in rows] == ["a", "b", "c", "d", "e"]
    assert [r.ordinal for r in rows] == [0, 1, 2, 3, 4]
    assert [r.batch for r in rows] == [1, 1, 2, 2, 3]


def test_zero_total_reads_nothing(spark):
    assert paged_records(spark, mirror({}, {"total": 0})).count() == 0


def test_many_services_are_one_read(spark):
    # made-up services: one without records, and pages of different sizes
    services = [(mirror({1: [{"id": f"{n}a"}, {"id": f"{n}b"}], 2: [{"id": f"{n}c"}]}, {"total": 3}), 2) for n in range(80)]
    services[3] = (mirror({}, {"total": 0}), 2)
    services[5] = (mirror({1: [{"id": "5a"}, {"id": "5b"}, {"id": "5c"}]}, {"total": 3}), 3)
    rows = paged_records(spark, services)
    assert rows.rdd.getNumPartitions() <= paged.MIN_TASKS
    got = sorted((r.service, r.ordinal, json.loads(r.record)["id"]) for r in rows.collect())
    assert got == [(n, i, f"{n}{c}") for n in range(80) if n != 3 for i, c in enumerate("abc")]
    assert paged_records(spark, []).count() == 0


def test_missing_total_and_bad_pages_fail(spark):
    with pytest.raises(Exception):
        paged_records(spark, mirror({}, {"count": 3})).count()
    # made-up page answering with an object instead of a list
    with pytest.raises(Exception):
        paged_records(spark, mirror({1: {"message": "rate limited"}}, {"total": 1}), per_page=10).count()
    with pytest.raises(Exception):
        paged_records(spark, mirror({}, {"total": 1}), per_page=10).count()


@pytest.mark.parametrize("body,total", [('{"total": 12}', 12), ('{"total": " 7 "}', 7), ('{"total": 3.0}', 3)])
def test_announced_total(body, total):
    assert paged.announced_total(body) == total
