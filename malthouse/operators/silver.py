"""Bronze to silver: typed coordinates, normalised location text, whole-row duplicates removed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from malthouse.contract import COORDINATE_BOUNDS, RAW_FIELDS, SILVER_FIELDS, SILVER_STAMP, TEXT_FIELDS
from malthouse.functions.cleaning import coordinate, normalize_text, parse_decimal_comma


def clean_column(name: str, raw: Column | None = None) -> Column:
    """The silver value of one raw field (unchanged when the field has no rule)."""
    c = F.col(name) if raw is None else raw
    if name in COORDINATE_BOUNDS:
        return coordinate(c, COORDINATE_BOUNDS[name])
    if name in TEXT_FIELDS:
        return normalize_text(c)
    return c


def is_lost(name: str) -> Column:
    """Whether cleaning a coordinate loses its value: text that is no number, or a number out of range."""
    value = parse_decimal_comma(name)
    return F.col(name).isNotNull() & (value.isNull() | F.isnan(value) | (F.abs(value) > COORDINATE_BOUNDS[name]))


def conform_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns, each cast to its declared type.

    A value that does not convert becomes NULL, and so does a column the frame lacks.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def clean_records(bronze: DataFrame) -> DataFrame:
    """Project bronze rows onto the cleaned silver fields, in silver order, in one projection.

    state_province and the lineage columns are dropped. No rows are removed.
    """
    return bronze.select(*[clean_column(f).alias(f) for f in SILVER_FIELDS])


def payload(prefix: str = "", fields: tuple[str, ...] | list[str] = RAW_FIELDS) -> Column:
    """The 16 raw source fields of a row (or some) as one struct; equal payloads compare equal with nulls equal."""
    return F.struct(*[F.col(prefix + f).alias(f) for f in fields])


def stamp_literal(stamp: datetime | None) -> Column:
    """A load stamp cut to whole seconds; the query start time when none is given."""
    if stamp is None:
        return F.date_trunc("second", F.current_timestamp())
    return F.lit(stamp.replace(microsecond=0)).cast("timestamp")


def with_load_stamp(df: DataFrame, name: str, stamp: datetime | None) -> DataFrame:
    """Add one load timestamp, the same on every row."""
    return df.withColumn(name, stamp_literal(stamp))


def silver_rows(bronze: DataFrame, stamp: datetime | None = None) -> DataFrame:
    """Cleaned, distinct silver rows with the load stamp.

    The stamp is added after the distinct; it is one value for all rows, so the
    result is the same and the aggregation key stays narrower.
    """
    return with_load_stamp(clean_records(bronze).distinct(), SILVER_STAMP, stamp)


def landing_summary(bronze: DataFrame) -> tuple[datetime | None, dict[str, int]]:
    """In one pass: the newest landing time in whole seconds, and the values per coordinate column that cleaning loses."""
    found = bronze.agg(F.max("landed_at").alias("newest"), *[F.count_if(is_lost(c)).alias(c) for c in COORDINATE_BOUNDS]).first()
    return found["newest"] and found["newest"].replace(microsecond=0), {c: found[c] for c in COORDINATE_BOUNDS}


def latest_landing_stamp(bronze: DataFrame) -> datetime | None:
    """The landing time of the newest bronze row, cut to whole seconds.

    Used as the default load stamp of a job, so that rebuilding from the same
    bronze gives identical tables.
    """
    value = bronze.agg(F.max("landed_at").alias("m")).first()["m"]
    return None if value is None else value.replace(microsecond=0)


# A table partitioned by country stores '' like NULL. Cleaning removes every hyphen,
# so no other country is written as one.
_EMPTY_COUNTRY = "-"


def mark_empty_country(silver: DataFrame) -> DataFrame:
    """Write an empty country as a hyphen, so that it stays apart from a missing one."""
    return silver.withColumn("country", F.when(F.col("country") == "", _EMPTY_COUNTRY).otherwise(F.col("country")))


def unmark_empty_country(silver: DataFrame) -> DataFrame:
    """Undo mark_empty_country."""
    return silver.withColumn("country", F.when(F.col("country") == _EMPTY_COUNTRY, "").otherwise(F.col("country")))
