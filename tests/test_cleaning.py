"""Silver cleaning rules on hand-made values, including odd ones."""

import math

import pytest

from malthouse.functions.cleaning import coordinate, normalize_text


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("46,616623", 46.61662292480469),
        ("90", 90.0),
        ("90.000001", 90.0),
        ("90.00001", 0.0),
        ("-91", 0.0),
        ("103.8", 0.0),
        ("NaN", 0.0),
        ("Infinity", 0.0),
        ("1e50", 0.0),
        (" 1.5 ", 1.5),
        ("abc", None),
        ("", None),
        ("1,234.5", None),
        ("n/a", None),
        (None, None),
    ],
)
def test_latitude(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "v string").select(coordinate("v", 90.0).alias("c")).first()["c"]
    if expected is None:
        assert got is None
    else:
        assert math.isclose(got, expected, rel_tol=0, abs_tol=0)


def test_longitude_bound_is_180(spark):
    rows = spark.createDataFrame([("179.5",), ("180",), ("-180.5",)], "v string")
    got = [r["c"] for r in rows.select(coordinate("v", 180.0).alias("c")).collect()]
    assert got == [179.5, 180.0, 0.0]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("Kärnten", "krnten"),
        ("Wrocław", "wrocaw"),
        ("Ackerstraße 29", "ackerstrae 29"),
        ("15-17 Columshill Street", "1517 columshill street"),
        (" A - B ", "a  b"),
        ("a\tb", "ab"),
        ("서울", ""),
        (None, None),
    ],
)
def test_normalize_text(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "v string").select(normalize_text("v").alias("c")).first()["c"]
    assert got == expected


def test_normalize_text_is_idempotent(spark):
    rows = spark.createDataFrame([("Ünïcode -- St. 12",), ("  x  ",), ("ÅÄÖ",)], "v string")
    once = rows.select(normalize_text("v").alias("v"))
    twice = once.select(normalize_text("v").alias("v"))
    assert once.collect() == twice.collect()
