"""Business rules that silver and gold rely on, tested on every row of the dated bronze history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from malthouse.contract import COORDINATE_BOUNDS, SILVER_FIELDS
from malthouse.functions.cleaning import normalize_text, parse_decimal_comma
from malthouse.operators.silver import clean_column

#: Fields that every row must have.
REQUIRED = ("id", "name", "brewery_type", "city", "state_province", "postal_code", "country", "state")
_LOCATION = ("city", "state", "country")


def _any(conditions: list[Column]) -> Column:
    return reduce(Column.__or__, conditions)


def _unusable(axis: str) -> Column:
    """A raw coordinate that is missing, no number, or out of range."""
    value = parse_decimal_comma(F.col(axis))
    return value.isNull() | F.isnan(value) | (F.abs(value) > COORDINATE_BOUNDS[axis])


def judge_rows(bronze: DataFrame) -> DataFrame:
    """Add `rules` to every row: per rule its name, whether it looks at the row, and whether the row fails.

    required: a required field is missing. one_version: the id has several
    different cleaned rows on that day. same_state: state and state_province
    differ. location_text: cleaning empties city, state or country. coordinates: one of the pair is unusable.
    """
    versions = bronze.where(F.col("id").isNotNull()).select("ingest_date", *[clean_column(f).alias(f) for f in SILVER_FIELDS]).distinct()
    several = versions.groupBy("ingest_date", "id").count().where("count > 1").select("ingest_date", "id", F.lit(True).alias("several"))
    rules = {
        "required": (F.lit(True), _any([F.col(c).isNull() for c in REQUIRED])),
        "one_version": (F.col("id").isNotNull(), F.coalesce("several", F.lit(False))),
        "same_state": (F.col("state").isNotNull() & F.col("state_province").isNotNull(), F.col("state") != F.col("state_province")),
        "location_text": (~_any([F.col(c).isNull() for c in _LOCATION]), _any([normalize_text(c) == "" for c in _LOCATION])),
        "coordinates": (F.col("latitude").isNotNull() | F.col("longitude").isNotNull(), _any([_unusable(a) for a in COORDINATE_BOUNDS])),
    }
    judged = F.array(*[
        F.struct(F.lit(name).alias("rule"), looks.alias("looks"), (looks & F.coalesce(fails, F.lit(False))).alias("fails"))
        for name, (looks, fails) in rules.items()
    ])
    return bronze.join(several, ["ingest_date", "id"], "left").select(*bronze.columns, judged.alias("rules"))


def failing_rows(judged: DataFrame) -> DataFrame:
    """The rows that break a rule, with the names of the rules they break in `rules`."""
    broken = F.transform(F.filter("rules", lambda r: r["fails"]), lambda r: r["rule"])
    return judged.withColumn("rules", broken).where(F.size("rules") > 0)


def rule_counts(judged: DataFrame) -> DataFrame:
    """Per day and rule: rows that it looks at (checked) and rows that break it (failed)."""
    return judged.select("ingest_date", F.inline("rules")).groupBy("ingest_date", "rule").agg(
        F.count_if("looks").alias("checked"), F.count_if("fails").alias("failed")
    )
