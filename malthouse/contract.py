"""Column layouts of the bronze, silver and gold layers and the record contract."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The 16 fields of a raw directory record, in the order the source sends them.
RAW_FIELDS = (
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state", "street",
)

# Location text columns that silver normalises (letters, digits and spaces only).
TEXT_FIELDS = ("address_1", "address_2", "address_3", "city", "country", "state", "street")

# Silver drops state_province, a copy of state.
DROPPED_FIELDS = ("state_province",)

SILVER_FIELDS = tuple(f for f in RAW_FIELDS if f not in DROPPED_FIELDS)
SILVER_STAMP = "last_updated_silver"

# Coordinate bounds, inclusive: the column name and its absolute limit.
COORDINATE_BOUNDS = {"latitude": 90.0, "longitude": 180.0}

GOLD_KEYS = ("brewery_type", "country", "state", "city")
GOLD_COUNT = "breweries_count"
GOLD_STAMP = "last_updated_gold"

RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RAW_FIELDS])

BRONZE_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("ingest_date", T.DateType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("record_index", T.IntegerType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField(f, T.DoubleType() if f in COORDINATE_BOUNDS else T.StringType(), True)
        for f in SILVER_FIELDS
    ]
    + [T.StructField(SILVER_STAMP, T.TimestampType(), True)]
)

GOLD_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType(), True) for k in GOLD_KEYS]
    + [
        T.StructField(GOLD_COUNT, T.IntegerType(), True),
        T.StructField(GOLD_STAMP, T.TimestampType(), True),
    ]
)


@dataclass(frozen=True)
class FieldRule:
    """One field of the record contract."""

    field: str
    position: int
    json_type: str
    nullable: bool


# The contract is metadata: a handful of rows. Refuse anything that looks like data.
MAX_CONTRACT_FIELDS = 10_000


def load_contract(field_rules: DataFrame) -> tuple[FieldRule, ...]:
    """Read the contract rows (field, position, json_type, nullable) in position order.

    The rules shape the projection that checks every record, so they are read on
    the driver. Their number is bounded and checked.
    """
    rows = (
        field_rules.select("field", "position", "json_type", "nullable")
        .orderBy("position", "field")
        .limit(MAX_CONTRACT_FIELDS + 1)
        .collect()
    )
    if len(rows) > MAX_CONTRACT_FIELDS:
        raise ValueError(f"record contract has more than {MAX_CONTRACT_FIELDS} fields")
    return tuple(
        FieldRule(r["field"], int(r["position"]), r["json_type"], bool(r["nullable"])) for r in rows
    )
