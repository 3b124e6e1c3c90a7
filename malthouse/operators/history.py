"""Operators over the dated bronze history: daily statistics, change data and versions.

A brewery's payload on a day is its 16 raw source fields; payloads compare
with nulls equal. Rows with a null id never take part in per-id history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from malthouse.contract import BRONZE_SCHEMA, RAW_FIELDS, SILVER_FIELDS
from malthouse.functions.timeutil import utc_date
from malthouse.operators.silver import clean_column, payload


def following_days(bronze: DataFrame) -> DataFrame:
    """Each day of a history with the next one in it: (ingest_date, next_date), NULL after the last.

    One row per calendar day, so it is small however long the history is.
    """
    days = bronze.select("ingest_date").where(F.col("ingest_date").isNotNull()).distinct()
    return days.withColumn("next_date", F.lead("ingest_date").over(Window.orderBy("ingest_date")))


def compared_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Every row twice: on its own day, and on the next one as a row of the day before.

    Adds `d`, the day, and `current`, whether the row is of that day. `days` comes from following_days.
    """
    both = F.array(
        F.struct(F.col("ingest_date").alias("d"), F.lit(True).alias("current")),
        F.struct(F.col("next_date").alias("d"), F.lit(False).alias("current")),
    )
    return rows.join(F.broadcast(days), "ingest_date").select(*rows.columns, F.inline(both)).where(F.col("d").isNotNull())


def daily_snapshot_stats(bronze: DataFrame) -> DataFrame:
    """Per ingest day: rows, distinct ids, exact repeats, rows without id and files.

    The whole-row count is one aggregation over all 20 columns with partial
    aggregation; ids and files are counted over narrow distinct projections.
    """
    cols = BRONZE_SCHEMA.fieldNames()
    whole = (
        bronze.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
        .groupBy("ingest_date")
        .agg(
            F.sum("c").alias("n_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum(F.when(F.col("id").isNull(), F.col("c")).otherwise(0)).alias("null_ids"),
        )
    )
    ids = bronze.groupBy("ingest_date").agg(
        F.count_distinct("id").alias("n_ids"), F.count_distinct("source_file").alias("n_files")
    )
    return whole.join(ids, "ingest_date", "full").select(
        "ingest_date",
        F.col("n_rows").cast("bigint"),
        F.col("n_ids").cast("bigint"),
        (F.col("n_rows") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
        F.col("null_ids").cast("bigint"),
        F.col("n_files").cast("bigint"),
    )


def _payload_days(bronze: DataFrame) -> DataFrame:
    """Distinct (id, ingest_date, payload) of rows with an id."""
    return (
        bronze.where(F.col("id").isNotNull())
        .select("id", "ingest_date", payload().alias("p"))
        .distinct()
    )


def snapshot_changes(bronze: DataFrame) -> DataFrame:
    """Per day after the first: ids added, removed or changed since the previous day.

    An id's state on a day is its set of distinct payloads. Each day's payloads
    are compared with the previous day's by shifting the previous day forward
    and grouping both on (id, day, payload), without collecting sets.
    """
    days = following_days(bronze)
    per_payload = compared_days(_payload_days(bronze), days).groupBy("id", "d", "p").agg(
        F.max(F.col("current").cast("int")).alias("c"), F.max((~F.col("current")).cast("int")).alias("v")
    )
    per_id = per_payload.groupBy("id", "d").agg(
        F.sum("c").alias("n_cur"), F.sum("v").alias("n_prev"), F.sum(F.col("c") * F.col("v")).alias("n_both")
    )
    change = (
        F.when(F.col("n_prev") == 0, "added")
        .when(F.col("n_cur") == 0, "removed")
        .when((F.col("n_cur") != F.col("n_both")) | (F.col("n_prev") != F.col("n_both")), "changed")
    )
    later = days.select(F.col("next_date").alias("d"))
    return (
        per_id.join(F.broadcast(later), "d", "left_semi")
        .select(F.col("d").alias("ingest_date"), "id", change.alias("change"))
        .where(F.col("change").isNotNull())
    )


def silver_changes(bronze: DataFrame) -> DataFrame:
    """Per day, the silver rows that it adds to the previous day's and those that it removes.

    Both days' rows meet in one aggregation with partial aggregation, so repeated rows are reduced in each task.
    """
    cleaned = bronze.select("ingest_date", *[clean_column(f).alias(f) for f in SILVER_FIELDS])
    met = compared_days(cleaned, following_days(bronze)).groupBy("d", *SILVER_FIELDS).agg(
        F.max("current").alias("has"), F.max(~F.col("current")).alias("had")
    )
    change = F.when(F.col("has"), "added").otherwise("removed")
    return met.where(F.col("has") != F.col("had")).select(F.col("d").alias("ingest_date"), change.alias("change"), *SILVER_FIELDS)


def partition_changes(bronze: DataFrame) -> DataFrame:
    """Per day and cleaned country: silver rows, rows added and removed, and what that does to the partition."""
    keys = ["ingest_date", "country"]
    rows = bronze.select("ingest_date", *[clean_column(f).alias(f) for f in SILVER_FIELDS]).distinct()
    counted = lambda df, **flags: df.select(*keys, *[F.lit(0).alias(n) if c is None else c.cast("int").alias(n) for n, c in flags.items()])
    present = counted(rows, n_rows=F.lit(1), added=None, removed=None)
    changes = counted(silver_changes(bronze), n_rows=None, added=F.col("change") == "added", removed=F.col("change") == "removed")
    sums = present.unionByName(changes).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("n_rows", "added", "removed")])
    action = (
        F.when(F.col("n_rows") - F.col("added") + F.col("removed") == 0, "created").when(F.col("n_rows") == 0, "dropped")
        .when(F.col("added") + F.col("removed") == 0, "kept").otherwise("rewritten")
    )
    return sums.withColumn("action", action)


def type_transitions(bronze: DataFrame) -> DataFrame:
    """Changes of brewery_type between stretches of listed days with a type, counted per old and new type."""
    order = Window.partitionBy("id").orderBy("ingest_date")
    typed = day_payloads(bronze).select("id", "ingest_date", F.col("p.brewery_type").alias("from_type")).where("from_type IS NOT NULL")
    starts = typed.withColumn("before", F.lag("from_type").over(order)).where("before IS NULL OR before <> from_type")
    changes = starts.select(
        "id", "from_type", F.lead("from_type").over(order).alias("to_type"), F.date_diff(F.lead("ingest_date").over(order), "ingest_date").alias("days")
    ).where("to_type IS NOT NULL")
    return changes.groupBy("from_type", "to_type").agg(
        F.count(F.lit(1)).alias("n_changes"), F.count_distinct("id").alias("n_ids"), F.avg("days").alias("mean_days")
    )


def first_and_last_seen(bronze: DataFrame) -> DataFrame:
    """Per id: first and last listed day, number of days listed, and whether listed on the last day."""
    last_day = bronze.agg(F.max("ingest_date").alias("m")).first()["m"]
    return (
        bronze.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min("ingest_date").alias("first_seen"),
            F.max("ingest_date").alias("last_seen"),
            F.count_distinct("ingest_date").cast("int").alias("days_listed"),
        )
        .withColumn("listed_last_day", F.col("last_seen") == F.lit(last_day))
    )


def field_change_counts(bronze: DataFrame) -> DataFrame:
    """Per day and source field: how many ids changed that field since the previous day.

    Only ids with exactly one distinct payload on both days count.
    """
    single = (
        _payload_days(bronze)
        .groupBy("id", "ingest_date")
        .agg(F.count(F.lit(1)).alias("n"), F.max("p").alias("p"))
        .where(F.col("n") == 1)
        .drop("n")
    )
    today = single.select("id", F.col("ingest_date").alias("d"), F.col("p").alias("cur"))
    before = single.join(F.broadcast(following_days(bronze)), "ingest_date").where(F.col("next_date").isNotNull()).select(
        "id", F.col("next_date").alias("d"), F.col("p").alias("old")
    )
    changed = F.array(
        *[F.when(~F.col(f"cur.{f}").eqNullSafe(F.col(f"old.{f}")), F.lit(f)) for f in RAW_FIELDS]
    )
    return (
        today.join(before, ["id", "d"])
        .select(F.col("d").alias("ingest_date"), F.explode(F.filter(changed, lambda x: x.isNotNull())).alias("field"))
        .groupBy("ingest_date", "field")
        .agg(F.count(F.lit(1)).alias("n_ids"))
    )


def day_payloads(bronze: DataFrame) -> DataFrame:
    """Per (id, ingest_date): the payload of the row with the greatest (source_file, record_index)."""
    return (
        bronze.where(F.col("id").isNotNull())
        .groupBy("id", "ingest_date")
        .agg(F.max_by(payload(), F.struct("source_file", "record_index")).alias("p"))
    )


def current_rows(bronze: DataFrame, fields: tuple[str, ...] | list[str] = RAW_FIELDS) -> DataFrame:
    """Per id: its latest day's payload (ties on the day by greatest source_file, record_index).

    One aggregation with partial aggregation, so an id holding many rows does
    not gather them in one task. Only the named fields are carried; they are not cleaned here.
    """
    order = F.struct("ingest_date", "source_file", "record_index")
    return (
        bronze.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct(payload(fields=fields).alias("p"), F.col("ingest_date")), order).alias("w"))
        .select(*[F.col(f"w.p.{f}").alias(f) for f in fields], F.col("w.ingest_date").alias("as_of"))
    )


CURRENT_COLUMNS = [*SILVER_FIELDS, "as_of"]


def clean_current(rows: DataFrame) -> DataFrame:
    """Clean current rows as silver does, keeping as_of."""
    return rows.select(*[clean_column(f).alias(f) for f in SILVER_FIELDS], "as_of")


def merge_current(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `existing` by id: new ids are inserted, an id's row is replaced
    by an update of the same or a later as_of. Ids absent from the updates stay.

    Merging the same day twice changes nothing.
    """
    old = existing.select("id", F.struct(*CURRENT_COLUMNS).alias("o"))
    new = updates.select("id", F.struct(*CURRENT_COLUMNS).alias("n"))
    take_new = F.col("o").isNull() | (F.col("n").isNotNull() & (F.col("n.as_of") >= F.col("o.as_of")))
    merged = old.join(new, "id", "full").select(F.when(take_new, F.col("n")).otherwise(F.col("o")).alias("r"))
    return merged.select(*[F.col(f"r.{c}").alias(c) for c in CURRENT_COLUMNS])


def history_versions(bronze: DataFrame) -> DataFrame:
    """Type-2 history: per id, one row per run of consecutive listed days with the same payload.

    valid_to is the first day of the next version (null for the current one).
    """
    w = Window.partitionBy("id").orderBy("ingest_date")
    days = day_payloads(bronze)
    starts = (
        days.withColumn("prev", F.lag("p").over(w))
        .where(F.col("prev").isNull() | ~F.col("prev").eqNullSafe(F.col("p")))
        .drop("prev")
    )
    return starts.select(
        "id",
        F.row_number().over(w).cast("int").alias("version"),
        F.col("ingest_date").alias("valid_from"),
        F.lead("ingest_date").over(w).alias("valid_to"),
        *[F.col(f"p.{f}").alias(f) for f in ("name", "brewery_type", "address_1", "city", "state", "country", "phone", "website_url")],
    ).withColumn("is_current", F.col("valid_to").isNull()).select(
        "id", "version", "valid_from", "valid_to", "is_current",
        "name", "brewery_type", "address_1", "city", "state", "country", "phone", "website_url",
    )


def conflicting_id_payloads(bronze: DataFrame) -> DataFrame:
    """Ids carrying two or more distinct payloads on the same day."""
    return (
        bronze.where(F.col("id").isNotNull())
        .groupBy("ingest_date", "id")
        .agg(F.count_distinct(payload()).cast("int").alias("n_payloads"), F.count(F.lit(1)).cast("int").alias("n_rows"))
        .where(F.col("n_payloads") >= 2)
    )


def late_landed_batches(bronze: DataFrame) -> DataFrame:
    """Batch files whose earliest landing (as a UTC date) is after their ingest day."""
    files = bronze.groupBy("source_file", "ingest_date").agg(
        F.min("landed_at").alias("first_landed"), F.count(F.lit(1)).alias("n_rows")
    )
    landed_day = utc_date(F.col("first_landed"))
    return files.where(landed_day > F.col("ingest_date")).select(
        "source_file",
        "ingest_date",
        "first_landed",
        F.datediff(landed_day, F.col("ingest_date")).cast("int").alias("days_late"),
        F.col("n_rows").cast("bigint"),
    )
