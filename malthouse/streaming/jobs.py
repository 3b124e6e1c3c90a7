"""Streaming jobs over bronze rows and landed files.

Each job takes a streaming DataFrame, a checkpoint folder and an output
location, runs until the available input is processed (availableNow), and
returns a batch read of its output. Running it again with the same checkpoint
processes only input that arrived since.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from malthouse.contract import GOLD_COUNT, GOLD_KEYS, SILVER_FIELDS, SILVER_SCHEMA, SILVER_STAMP
from malthouse.operators import quality as q
from malthouse.operators import silver as silver_ops
from malthouse.sources.current_table import VersionedTable
from malthouse.sources.landed import parse_files
from malthouse.sources.tables import read_if_written, read_table
from malthouse.functions.timeutil import MICROS_PER_DAY, utc_day_start_micros


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet input table read as a stream (the glob names exactly that table)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet")


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def stream_silver(bronze: DataFrame, silver_path: str, checkpoint: str) -> DataFrame:
    """Clean bronze rows into silver as they arrive, without loss or duplicates across restarts.

    Whole cleaned rows are deduplicated in the streaming state store, so a row
    seen in an earlier micro-batch is not written again; the file sink commits
    each micro-batch exactly once. last_updated_silver is the time of the
    micro-batch that first wrote the row, in whole seconds. For large histories
    use the RocksDB state store provider, which keeps this state on disk.
    """
    cleaned = silver_ops.clean_records(bronze).dropDuplicates(list(SILVER_FIELDS))
    stamped = silver_ops.mark_empty_country(cleaned).withColumn(SILVER_STAMP, F.date_trunc("second", F.current_timestamp()))
    _run(
        stamped.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", silver_path)
        .partitionBy("country")
        .outputMode("append")
    )
    spark = bronze.sparkSession
    return silver_ops.unmark_empty_country(read_table(spark, silver_path, SILVER_SCHEMA))


GOLD_COUNTS_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType(), True) for k in GOLD_KEYS] + [T.StructField(GOLD_COUNT, T.IntegerType(), True)]
)


def merge_by_key(table: VersionedTable, updates: DataFrame, keys: list[str]) -> None:
    """Replace the rows of `updates`' keys in a versioned table (NULL keys match NULL keys)."""
    key = F.struct(*keys)
    old = table.read().withColumn("_k", key)
    new = updates.select(*table.schema.fieldNames()).withColumn("_k", key)
    merged = old.join(new.select("_k"), "_k", "left_anti").unionByName(new).drop("_k")
    table.commit(merged)


def stream_gold_counts(bronze: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Keep gold counts up to date while bronze rows stream in.

    Cleaned rows are deduplicated, then counted per (brewery_type, country,
    state, city) in update mode; every micro-batch's changed groups are merged
    into a versioned table by key. Replaying a micro-batch writes the same
    counts again, so the table does not drift.
    """
    spark = bronze.sparkSession
    table = VersionedTable(spark, table_root, GOLD_COUNTS_SCHEMA)
    counts = (
        silver_ops.clean_records(bronze).dropDuplicates(list(SILVER_FIELDS))
        .groupBy(*GOLD_KEYS)
        .agg(F.count(F.lit(1)).cast("int").alias(GOLD_COUNT))
    )
    _run(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _epoch: merge_by_key(table, batch, list(GOLD_KEYS)))
    )
    return table.read()


CUTOFF_COUNTS = "ingest_date date, n_rows long, dropped long, newest timestamp"
FINAL_DAYS = "ingest_date date, n_rows long"


def stream_late_cutoff_counts(
    bronze: DataFrame, table_root: str, checkpoint: str, lateness: timedelta = timedelta(days=1)
) -> DataFrame:
    """Daily row counts over the landing stream, dropping rows that land too late.

    A row counts when landed_at < ingest_date (00:00 UTC) + 1 day + lateness;
    the others of the date are counted as dropped. Whether a row is late depends
    on its own times only, so the counts do not depend on the order of arrival.
    Counts are merged into a versioned table keyed by ingest_date.

    Once a landing at or after a day's deadline has been seen, the day is final: its count is
    written to `table_root`_final, one row per day, for readers that must not see a count
    change. Only files that arrive out of order could still add to it; the returned counts have them.
    """
    spark = bronze.sparkSession
    lateness_micros = int(lateness.total_seconds() * 1_000_000)
    deadline = utc_day_start_micros(F.col("ingest_date")) + F.lit(MICROS_PER_DAY + lateness_micros)
    final_path = f"{table_root}_final"
    on_time = F.coalesce(F.unix_micros("landed_at") < deadline, F.lit(False))
    counts = bronze.groupBy("ingest_date").agg(
        F.count_if(on_time).alias("n_rows"), F.count_if(~on_time).alias("dropped"), F.max("landed_at").alias("newest")
    )
    table = VersionedTable(spark, table_root, T._parse_datatype_string(CUTOFF_COUNTS))

    def merge(batch: DataFrame, _epoch: int) -> None:
        merge_by_key(table, batch, ["ingest_date"])
        days = table.read()
        reached = days.agg(F.max(F.unix_micros("newest"))).first()[0]
        final = days.where((deadline <= F.lit(reached)) & (F.col("n_rows") > 0)).select("ingest_date", "n_rows")
        # A repeated micro-batch finds its days there already.
        new = final.join(read_if_written(spark, final_path, FINAL_DAYS), "ingest_date", "left_anti")
        new.coalesce(1).write.mode("append").parquet(final_path)

    _run(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
    )
    return table.read().where(F.col("n_rows") > 0).drop("newest")


FINDINGS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("record_index", T.IntegerType(), True),
        T.StructField("field", T.StringType(), True),
        T.StructField("rule", T.StringType(), True),
        T.StructField("expected", T.StringType(), True),
        T.StructField("actual", T.StringType(), True),
    ]
)


def stream_file_validation(files: DataFrame, contract, out_path: str, checkpoint: str) -> DataFrame:
    """Check landed files against the record contract as they arrive, once per file.

    Each file row is checked on its own (no state), and the findings go to a
    Parquet sink whose commit log records every micro-batch, so a restart neither
    skips nor repeats a file.
    """
    findings = q.findings_of(parse_files(files), contract)
    _run(
        findings.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out_path)
        .outputMode("append")
    )
    return files.sparkSession.read.schema(FINDINGS_SCHEMA).parquet(out_path)
