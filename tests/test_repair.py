"""The repair of the bronze history: what it writes, and that a second run finds nothing left."""

import os

from pyspark.sql import functions as F

from malthouse.plans import repair
from malthouse.sources.tables import load_table, read_table
from malthouse.workspace import new_workdir


def times(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path.replace("file:", "")) for f in names if f.startswith("part-")}


def test_repair_replaces_only_days_that_differ(spark, data_root):
    tables, out = os.path.join(data_root, "sf0.01"), new_workdir(spark, "t-repair")
    first = {(r.feed, r.ingest_date): r for r in repair.bronze_repair(spark, tables, out).collect()}
    assert {r.action for r in first.values()} == {"unchecked", "same", "replaced"}
    checked = [r for r in first.values() if r.service_rows is not None]
    assert all(r.bronze_rows + r.missing - r.surplus == r.service_rows for r in checked)

    history = read_table(spark, f"{out}/history", repair.HISTORY_SCHEMA)
    counts = history.groupBy(F.substring_index("source_file", "/", 1).alias("feed"), "ingest_date").count().collect()
    assert {(r.feed, r.ingest_date): r["count"] for r in counts} == {
        k: r.bronze_rows if r.service_rows is None else r.service_rows for k, r in first.items()
    }
    bronze = load_table(spark, tables, "brewery_snapshots").select(*history.columns)
    kept = [k for k, r in first.items() if r.action != "replaced"]
    of_kept = F.struct(F.substring_index("source_file", "/", 1), "ingest_date").isin([F.struct(F.lit(f), F.lit(d)) for f, d in kept])
    assert history.where(of_kept).exceptAll(bronze.where(of_kept)).isEmpty()
    found = spark.read.parquet(f"{out}/differences").groupBy("problem").agg(F.sum("copies").alias("n")).collect()
    assert {r.problem: r.n for r in found} == {"missing": sum(r.missing for r in checked), "surplus": sum(r.surplus for r in checked)}

    before = times(out)
    second = repair.bronze_repair(spark, tables, out).collect()
    assert {r.action for r in second} == {"unchecked", "same"} and times(out) == before

    # A day lost from the repaired history comes back, and only that day is written.
    lost = next(k for k, r in first.items() if r.action == "same")
    repair.replace_partitions(
        history.limit(0).withColumn("feed", F.lit("")), f"{out}/history", spark.createDataFrame([(lost[1], lost[0])], "ingest_date date, feed string")
    )
    third = {(r.feed, r.ingest_date): r.action for r in repair.bronze_repair(spark, tables, out).collect()}
    assert [k for k, action in third.items() if action == "replaced"] == [lost]
