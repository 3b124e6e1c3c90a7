"""Record contract findings on hand-made landed files with one planted defect each."""

import datetime as dt
import json

from pyspark.sql import functions as F

from helpers import array_text, field_rules, landed, record
from malthouse.contract import load_contract
from malthouse.operators import quality as q
from malthouse.sources.landed import explode_elements, parse_files

DAY = dt.date(2026, 2, 16)


def findings(spark, files):
    contract = load_contract(field_rules(spark))
    parsed = parse_files(landed(spark, files))
    rows = q.findings_rows(q.file_results(parsed, contract, ["file_name"])).collect()
    return sorted((r.file_name, r.record_index, r.field, r.rule, r.expected, r.actual) for r in rows)


def test_valid_file_with_extra_key_empty_string_and_allowed_null_passes(spark):
    text = array_text([record(0, extra="x"), record(1, phone=""), record(2, phone=None)])
    assert findings(spark, [("f/PART_1_AT_2026_02_16.json", "f", DAY, text)]) == []


def test_each_planted_defect_is_reported_once(spark):
    recs = [record(0), record(1), record(2), record(3)]
    del recs[1]["phone"]
    recs[2]["city"] = None
    recs[3]["latitude"] = 1.5
    text = array_text(recs)[:-2] + ",\n7]\n"
    got = findings(spark, [("f/a.json", "f", DAY, text)])
    assert got == [
        ("f/a.json", 1, "phone", "missing_key", "string", None),
        ("f/a.json", 2, "city", "null_value", "string", "null"),
        ("f/a.json", 3, "latitude", "wrong_type", "string", "number"),
        ("f/a.json", 4, None, "not_an_object", "object", "number"),
    ]


def test_a_large_array_keeps_its_records(spark):
    record_text = F.format_string('{"a": "%1000d"}', F.col("id"))
    text = F.concat(F.lit("["), F.array_join(F.array_repeat(record_text, 20_000), ","), F.lit("]"))
    big = spark.range(1).select(F.lit("f/big.json").alias("file_name"), text.alias("content"))
    assert explode_elements(parse_files(big), ["file_name"]).count() == 20_000


def test_repeated_key_keeps_last_value(spark):
    text = '[{"id": "a", "name": "n", "brewery_type": "micro", "address_1": null, "address_2": null, ' \
        '"address_3": null, "city": null, "state_province": "s", "postal_code": "1", "country": "c", ' \
        '"longitude": null, "latitude": null, "phone": null, "website_url": null, "state": "s", ' \
        '"street": null, "city": "Late"}]'
    assert findings(spark, [("f/dup.json", "f", DAY, text)]) == []


def test_missing_keys_and_raw_type_profile(spark):
    recs = [record(0), record(1, latitude=2, phone="")]
    del recs[0]["website_url"]
    contract = load_contract(field_rules(spark))
    elements = explode_elements(parse_files(landed(spark, [("f/a.json", "f", DAY, array_text(recs))])),
                                ["file_name", "feed", "ingest_date"])
    missing = [(r.file_name, r.record_index, r.field) for r in q.missing_keys(elements, contract).collect()]
    assert missing == [("f/a.json", 0, "website_url")]
    profile = {(r.field, r.kind): r.n for r in q.raw_type_profile(elements, contract).collect()}
    assert {kind for _field, kind in profile} <= set(q.VALUE_KINDS)
    assert profile[("website_url", "absent")] == 1
    assert profile[("latitude", "number")] == 1
    assert profile[("phone", "empty_string")] == 1
    assert profile[("address_2", "null")] == 2
    per_field = {}
    for (field, _kind), n in profile.items():
        per_field[field] = per_field.get(field, 0) + n
    assert set(per_field.values()) == {2}


def test_record_checks_reasons_are_sorted_and_distinct(spark):
    bad = record(0, city=None, latitude=3)
    del bad["phone"]
    contract = load_contract(field_rules(spark))
    elements = explode_elements(
        parse_files(landed(spark, [("f/a.json", "f", DAY, array_text([bad, record(1)]))])), ["file_name"]
    )
    got = sorted((r.record_index, r.passed, r.reasons) for r in q.record_checks(elements, contract).collect())
    assert got == [(0, False, ["missing_key", "null_value", "wrong_type"]), (1, True, [])]
    assert elements.where(F.col("record_index") == 0).count() == 1
