"""Landing recorded pages as batch files, and reading landed files back as JSON."""

import os

from pyspark.sql import functions as F

from malthouse.plans import bronze as bronze_plans
from malthouse.plans import ingest
from malthouse.workspace import new_workdir


def test_source_to_bronze_lands_readable_batches_and_reruns_replace(spark, sf001):
    out = new_workdir(spark, "t-land")
    records = ingest.source_to_bronze(spark, sf001, out)
    n = records.count()
    assert n > 0
    assert records.groupBy("feed", "ingest_date", "ordinal").count().where("count > 1").count() == 0
    files = spark.read.option("recursiveFileLookup", True).text(f"{out}/bronze", wholetext=True)
    lengths = files.select(F.json_array_length("value").alias("n"))
    assert lengths.where(F.col("n").isNull()).count() == 0
    assert lengths.agg(F.sum("n")).first()[0] == n
    per_batch = records.groupBy("feed", "ingest_date", "batch").count().collect()
    assert files.count() == len(per_batch) and all(r["count"] <= 1000 for r in per_batch)
    ingest.source_to_bronze(spark, sf001, out)
    assert spark.read.option("recursiveFileLookup", True).text(f"{out}/bronze", wholetext=True).count() == len(per_batch)
    report = spark.read.parquet(f"{out}/report")
    assert report.where("outcome = 'landed'").count() >= 1


def test_json_scan_reads_only_json_named_files(spark, sf0001):
    df = bronze_plans.json_scan_inferred(spark, sf0001)
    names = {r[0] for r in df.select("file_name").distinct().collect()}
    landed = spark.read.parquet(os.path.join(sf0001, "landed_files.parquet"))
    want = {r[0] for r in landed.where(F.col("file_name").endswith(".json")).select("file_name").collect()}
    assert names == want
    assert "id" in df.columns
