"""JSON documents as Spark variants: strict parsing and the JSON type of a value."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A JSON object may repeat a key; the record contract says the last value counts.
# Spark's variant parser does exactly that when this setting is on.
_LAST_KEY_WINS = "spark.sql.variant.allowDuplicateKeys"


def keep_last_duplicate_key(spark: SparkSession) -> None:
    """Make variant parsing keep the last value of a repeated object key."""
    if spark.conf.get(_LAST_KEY_WINS, "false").lower() != "true":
        spark.conf.set(_LAST_KEY_WINS, "true")


def parse_json_document(spark: SparkSession, c: Column | str) -> Column:
    """Parse a whole text as one JSON value (a variant); NULL when it is not valid JSON."""
    keep_last_duplicate_key(spark)
    return F.try_parse_json(F.col(c) if isinstance(c, str) else c)


def json_kind(v: Column) -> Column:
    """The JSON type of a variant: string, number, boolean, null, object or array.

    NULL (no value at all, such as an absent key) gives NULL.
    """
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(schema == "VOID", "null")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def json_text(v: Column) -> Column:
    """A variant as text: a JSON string as is, JSON null or absence as NULL, else compact JSON."""
    kind = json_kind(v)
    return (
        F.when(kind == "string", F.try_variant_get(v, "$", "string"))
        .when(kind.isNull() | (kind == "null"), F.lit(None).cast("string"))
        .otherwise(F.to_json(v))
    )


def field_path(name: str) -> str:
    """A variant path selecting one object key, quoted so any key name works."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"
