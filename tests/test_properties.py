"""Properties of the cleaning rules and the layers over generated values."""

import math
import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from malthouse.contract import BRONZE_SCHEMA, RAW_FIELDS
from malthouse.functions.cleaning import coordinate, normalize_text
from malthouse.operators import gold as gold_ops
from malthouse.operators import silver as silver_ops

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
numberish = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.decimals(min_value=-500, max_value=500, places=6).map(lambda d: str(d).replace(".", ",")),
    st.text(alphabet=" 0123456789,.-+eEnaNIfity", max_size=12),
)


def float32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


@SETTINGS
@given(st.lists(st.text(max_size=20), min_size=1, max_size=30))
def test_normalize_text_is_idempotent_and_ascii(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = [r[0] for r in df.select(normalize_text("v")).collect()]
    twice = [r[0] for r in df.select(normalize_text(normalize_text("v"))).collect()]
    assert once == twice
    assert all(c.isascii() and (c.isalnum() or c == " ") for v in once for c in v)
    assert all(v == v.strip() and v == v.lower() for v in once)


@SETTINGS
@given(st.lists(numberish, min_size=1, max_size=30))
def test_coordinate_is_null_zero_or_in_range(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for raw, (got,) in zip(values, df.select(coordinate("v", 90.0)).collect()):
        assert got is None or got == 0.0 or -90.0 <= got <= 90.0
        if got not in (None, 0.0):
            try:
                parsed = float32(float(raw.replace(",", ".").strip()))
            except ValueError:
                continue  # Spark also reads forms Python does not, such as a trailing 'f'
            assert not math.isnan(got)
            assert abs(got - parsed) <= abs(parsed) * 2.0**-23


record = st.fixed_dictionaries(
    {f: st.one_of(st.none(), st.sampled_from(["a", "B ", "ç", "x-1", "12,5", "95"])) for f in RAW_FIELDS}
)


@SETTINGS
@given(st.lists(record, min_size=1, max_size=40))
def test_gold_counts_sum_to_silver_rows_and_dedup_is_idempotent(spark, records):
    rows = [tuple(r[f] for f in RAW_FIELDS) + (None, None, None, None) for r in records]
    bronze = spark.createDataFrame(rows, BRONZE_SCHEMA)
    silver = silver_ops.clean_records(bronze).distinct()
    n = silver.count()
    assert silver.distinct().count() == n
    total = gold_ops.measure_total(gold_ops.count_by(silver)).first()[0]
    assert total == n
    assert silver_ops.clean_records(bronze).where(F.col("country").isNotNull()).count() <= len(records)
