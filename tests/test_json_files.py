"""Landing records as JSON-array files and reading them back with the fixed schema keeps every record."""

import json

from pyspark.sql import functions as F

from malthouse.contract import RAW_FIELDS, RAW_SCHEMA
from malthouse.operators.silver import conform_types
from malthouse.plans.ingest import land_batches
from malthouse.sources.json_files import json_scan, union_batches
from malthouse.workspace import new_workdir


def test_land_then_scan_keeps_every_record(spark):
    # made-up records, including an absent key, a null, unicode and a numeric coordinate
    recs = [{f: f"{f}-{i}" for f in RAW_FIELDS} for i in range(2500)]
    del recs[3]["phone"]
    recs[4]["city"] = None
    recs[5]["name"] = "Brauerei Zür Sonne ☀"
    recs[6]["latitude"] = 45.5
    rows = [("feed", "2026-02-16", i // 1000 + 1, i, json.dumps(r, ensure_ascii=False)) for i, r in enumerate(recs)]
    records = spark.createDataFrame(rows, "feed string, ingest_date string, batch int, ordinal long, record string")
    root = new_workdir(spark, "t-json") + "/bronze"
    land_batches(records, root)
    back = json_scan(spark, root)
    assert back.count() == len(recs)
    got = {r.id: r for r in back.collect()}
    assert got["id-3"].phone is None and got["id-4"].city is None
    assert got["id-5"].name == "Brauerei Zür Sonne ☀"
    assert got["id-6"].latitude == "45.5"
    assert back.select("source_file").distinct().count() == 3


def test_union_and_conform(spark):
    a = spark.createDataFrame([("1", "x")], "id string, name string")
    b = spark.createDataFrame([("2",)], "id string")
    both = union_batches(a, b, a)
    assert both.count() == 3 and both.where(F.col("name").isNull()).count() == 1
    typed = conform_types(both, RAW_SCHEMA)
    assert typed.columns == list(RAW_FIELDS)
