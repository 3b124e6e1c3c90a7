"""The dominant country of silver is written by several tasks, not one."""

import datetime as dt
import os

from malthouse.plans import layers
from malthouse.workspace import new_workdir


def test_dominant_partition_value_is_split_across_files(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    # Small advisory sizes stand in for a large table: the dedup keeps several
    # partitions, so several map tasks feed the dominant country.
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        path = new_workdir(spark, "t-skew") + "/silver"
        silver = layers.bronze_to_silver(spark, tables, dt.datetime(2026, 3, 1), silver_path=path)
        counts = {r["country"]: r["count"] for r in silver.groupBy("country").count().collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    top = max(counts, key=counts.get)
    assert counts[top] > 0.5 * sum(counts.values())
    files = [f for f in os.listdir(os.path.join(path, f"country={top}")) if f.startswith("part-")]
    assert len(files) > 1
