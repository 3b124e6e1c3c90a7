"""Small made-up inputs shared by the tests."""

import datetime as dt
import json

from malthouse.contract import RAW_FIELDS

NULLABLE = {"address_1", "address_2", "address_3", "longitude", "latitude", "phone", "website_url", "street"}


def field_rules(spark):
    rows = [(f, i + 1, "string", f in NULLABLE) for i, f in enumerate(RAW_FIELDS)]
    return spark.createDataFrame(rows, "field string, position int, json_type string, nullable boolean")


def record(i: int, **overrides) -> dict:
    """A made-up directory record that satisfies the contract."""
    r = {f: f"{f}-{i}" for f in RAW_FIELDS}
    r.update({"address_2": None, "latitude": "45,5", "longitude": "-93.1"})
    r.update(overrides)
    return r


def landed(spark, files):
    """files: list of (file_name, feed, ingest_date, content text)."""
    rows = [
        (i, name, feed, day, dt.datetime(2026, 2, 16, 18, 0, 0), len(text.encode()), text)
        for i, (name, feed, day, text) in enumerate(files)
    ]
    return spark.createDataFrame(
        rows,
        "file_id long, file_name string, feed string, ingest_date date, modified_at timestamp, size_bytes long, content string",
    )


def array_text(records) -> str:
    return "[" + ",\n".join(json.dumps(r) for r in records) + "]\n"


def sorted_rows(df):
    """Collected rows in a stable order (None-safe)."""
    return sorted(df.collect(), key=repr)
