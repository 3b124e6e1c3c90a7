"""The paged directory service as recorded: count requests (fetch_runs) and page responses.

A run is a status-200 count response whose body is a JSON object with `total`,
a JSON number or a numeric string. It plans pages 1..ceil(total / per_page).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from malthouse.functions.jsonkind import json_kind, keep_last_duplicate_key, parse_json_document
from malthouse.sources.landed import json_elements

DEFAULT_PER_PAGE = 100
BATCH_SIZE = 1000


def announced_total(spark: SparkSession, body: Column | str) -> Column:
    """The `total` of a count response body as bigint; NULL unless it is an integral JSON
    number or a base-10 numeric string (surrounding spaces allowed)."""
    doc = parse_json_document(spark, body)
    value = F.try_variant_get(doc, "$['total']", "variant")
    kind = json_kind(value)
    as_double = F.try_variant_get(value, "$", "double")
    as_text = F.trim(F.try_variant_get(value, "$", "string"))
    number = F.when(as_double == F.floor(as_double), F.try_variant_get(value, "$", "decimal(38,0)").cast("bigint"))
    text = F.when(as_text.rlike(r"^[+-]?[0-9]+$"), as_text.try_cast("bigint"))
    return (
        F.when(json_kind(doc) != "object", F.lit(None).cast("bigint"))
        .when(kind == "number", number)
        .when(kind == "string", text)
    )


def runs(fetch_runs: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Every usable run: run_id, feed, run_date, requested_at, total and per_page.

    per_page is the smallest page size the run's page requests asked for, else 100.
    """
    spark = fetch_runs.sparkSession
    valid = (
        fetch_runs.where(F.col("status") == 200)
        .select("run_id", "feed", "run_date", "requested_at", announced_total(spark, "meta_body").alias("total"))
        .where(F.col("total").isNotNull())
    )
    sizes = page_responses.groupBy("run_id").agg(F.min("per_page").alias("pp"))
    return valid.join(sizes, "run_id", "left").select(
        "run_id", "feed", "run_date", "requested_at", "total",
        F.coalesce(F.col("pp"), F.lit(DEFAULT_PER_PAGE)).cast("int").alias("per_page"),
    )


def latest_runs(run_rows: DataFrame) -> DataFrame:
    """Per feed and run_date, the run requested last (ties by the greater run_id)."""
    order = F.struct("requested_at", "run_id")
    latest = run_rows.groupBy("feed", "run_date").agg(F.max_by(F.struct(*run_rows.columns), order).alias("r"))
    return latest.select("r.*")


def page_count(total: Column, per_page: Column) -> Column:
    """ceil(total / per_page), 0 for a total of 0 or less."""
    return F.greatest(F.ceil(total / per_page), F.lit(0)).cast("int")


def plan_pages(run_rows: DataFrame) -> DataFrame:
    """One row per run and planned page (1-based)."""
    n = page_count(F.col("total"), F.col("per_page"))
    return run_rows.withColumn("page", F.explode(F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array())))


def classify_responses(page_responses: DataFrame) -> DataFrame:
    """Page responses with `n_elements` (the array length of a status-200 JSON array body,
    else NULL) and `is_array`."""
    keep_last_duplicate_key(page_responses.sparkSession)
    n = F.when(F.col("status") == 200, F.array_size(json_elements("body")))
    return page_responses.select(
        "page_id", "run_id", "page", "per_page", "requested_at", "status", n.alias("n_elements")
    ).withColumn("is_array", F.col("n_elements").isNotNull())


def used_responses(classified: DataFrame) -> DataFrame:
    """Per run and page, the latest status-200 response whose body is a JSON array:
    (run_id, page, page_id, resp_per_page, n). Chosen on light columns only."""
    order = F.struct("requested_at", "page_id")
    return (
        classified.where(F.col("is_array"))
        .groupBy("run_id", "page")
        .agg(F.max_by(F.struct("page_id", "per_page", "n_elements"), order).alias("u"))
        .select("run_id", "page", "u.page_id", F.col("u.per_page").alias("resp_per_page"), F.col("u.n_elements").alias("n"))
    )


def with_elements(used: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Add `elements`: the parsed records of each chosen response (only those bodies are parsed)."""
    joined = used.join(page_responses.select("page_id", "body"), "page_id")
    return joined.withColumn("elements", json_elements("body")).drop("body")


def page_plan(fetch_runs: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Per run and planned page: page size, total, and whether a usable response arrived."""
    received = (
        classify_responses(page_responses).where(F.col("is_array")).select("run_id", "page").distinct()
        .withColumn("received", F.lit(True))
    )
    planned = plan_pages(runs(fetch_runs, page_responses))
    return planned.join(received, ["run_id", "page"], "left").select(
        "run_id", F.col("page").cast("int"), "per_page", F.col("total").cast("bigint"),
        F.coalesce(F.col("received"), F.lit(False)).alias("received"),
    )


def bad_page_responses(fetch_runs: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Page responses a run cannot use: bad_status, not_an_array, short_page or empty_page."""
    classified = classify_responses(page_responses)
    plan = runs(fetch_runs, page_responses).select("run_id", "total", F.col("per_page").alias("plan_per_page"))
    n = F.col("n_elements")
    last_page = page_count(F.col("total"), F.col("plan_per_page"))
    problem = (
        F.when(F.col("status") != 200, "bad_status")
        .when(~F.col("is_array"), "not_an_array")
        .when((n < F.col("per_page")) & (F.col("page") < last_page), "short_page")
        .when(n == 0, "empty_page")
    )
    return (
        classified.join(plan, "run_id", "left")
        .select("page_id", "run_id", "page", problem.alias("problem"), n.cast("int").alias("n_elements"))
        .where(F.col("problem").isNotNull())
    )


def fetch_reconciliation(fetch_runs: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Per run: records delivered by the used response of each planned page, missing pages,
    and whether the run is complete."""
    run_rows = runs(fetch_runs, page_responses)
    used = used_responses(classify_responses(page_responses)).select("run_id", "page", "n")
    per_run = (
        plan_pages(run_rows).join(used, ["run_id", "page"], "left")
        .groupBy("run_id")
        .agg(F.sum("n").alias("delivered"), F.count_if(F.col("n").isNull()).alias("missing_pages"))
    )
    return run_rows.join(per_run, "run_id", "left").select(
        "run_id", "feed", "run_date", F.col("total").cast("bigint"),
        F.coalesce(F.col("delivered"), F.lit(0)).cast("bigint").alias("delivered"),
        F.coalesce(F.col("missing_pages"), F.lit(0)).cast("int").alias("missing_pages"),
    ).withColumn("complete", (F.col("missing_pages") == 0) & (F.col("delivered") == F.col("total")))


def fetch_run_times(fetch_runs: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Per feed and day: its count requests (attempts), all requests, failed ones, and when they ran.

    Page requests are summed up per run before they meet the runs. Those of unknown runs are left out.
    """
    def times(rows: DataFrame, keys: list[str], attempts: Column) -> DataFrame:
        return rows.groupBy(*keys).agg(
            attempts.alias("attempts"), F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") != 200).alias("failed"),
            F.min("requested_at").alias("started_at"), F.max("requested_at").alias("finished_at"),
        )

    day = ["feed", "run_date"]
    per_run = times(page_responses, ["run_id"], F.lit(0).cast("bigint"))
    pages = fetch_runs.select("run_id", *day).distinct().join(per_run, "run_id").drop("run_id")
    total = times(fetch_runs, day, F.count(F.lit(1))).unionByName(pages).groupBy(*day).agg(
        *[F.sum(c).alias(c) for c in ("attempts", "requests", "failed")],
        F.min("started_at").alias("started_at"), F.max("finished_at").alias("finished_at"),
    )
    return total.withColumn("elapsed_seconds", (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6)


def page_overlap_records(page_responses: DataFrame) -> DataFrame:
    """Per run: ids delivered more than once across the run's used pages, with the pages."""
    used = with_elements(used_responses(classify_responses(page_responses)), page_responses)
    ids = used.select("run_id", "page", F.explode("elements").alias("e")).select(
        "run_id", "page", F.when(json_kind(F.col("e")) == "object", F.try_variant_get("e", "$['id']", "variant")).alias("v")
    ).where(json_kind(F.col("v")) == "string").select("run_id", "page", F.try_variant_get("v", "$", "string").alias("id"))
    return (
        ids.groupBy("run_id", "id")
        .agg(F.count(F.lit(1)).cast("int").alias("n_copies"), F.array_sort(F.collect_set("page")).alias("pages"))
        .where(F.col("n_copies") > 1)
    )


def landing_elements(fetch_runs: DataFrame, page_responses: DataFrame, batch_size: int = BATCH_SIZE):
    """What each feed's daily run delivers, and a report per run.

    Returns (elements, report). elements has one row per array element of the used
    pages: feed, ingest_date, batch, ordinal, requested_at (of the run) and the element `e`.
    report has one row per feed and run_date with the run used and its outcome:
    landed, no_total, zero_total or missing_pages.
    """
    run_rows = runs(fetch_runs, page_responses)
    chosen = latest_runs(run_rows)
    used = used_responses(classify_responses(page_responses))
    planned = plan_pages(chosen).join(used, ["run_id", "page"], "left")
    per_run = planned.groupBy("run_id").agg(F.count_if(F.col("page_id").isNull()).alias("missing"))
    complete = chosen.join(per_run, "run_id", "left").withColumn("missing", F.coalesce("missing", F.lit(0)))
    good = complete.where((F.col("missing") == 0) & (F.col("total") > 0)).select("run_id")
    pages = with_elements(planned.join(good, "run_id", "left_semi"), page_responses)
    elements = (
        pages.select("feed", "run_date", "requested_at", "page", "per_page", F.posexplode("elements").alias("pos", "e"))
        .select(
            "feed",
            F.col("run_date").alias("ingest_date"),
            ((F.col("page") - 1).cast("bigint") * F.col("per_page") + F.col("pos")).alias("ordinal"),
            "requested_at",
            "e",
        )
        .withColumn("batch", (F.floor(F.col("ordinal") / batch_size) + 1).cast("int"))
    )
    days = fetch_runs.select("feed", "run_date").distinct()
    outcome = (
        F.when(F.col("run_id").isNull(), "no_total")
        .when(F.col("total") <= 0, "zero_total")
        .when(F.col("missing") > 0, "missing_pages")
        .otherwise("landed")
    )
    report = days.join(complete, ["feed", "run_date"], "left").select(
        "feed", "run_date", "run_id", F.col("total").cast("bigint"), F.col("missing").cast("int").alias("missing_pages"),
        outcome.alias("outcome"),
    )
    return elements, report


def landing_records(fetch_runs: DataFrame, page_responses: DataFrame, batch_size: int = BATCH_SIZE):
    """landing_elements with each element as its JSON text: feed, ingest_date, batch, ordinal and record."""
    elements, report = landing_elements(fetch_runs, page_responses, batch_size)
    return elements.select("feed", "ingest_date", "batch", "ordinal", F.to_json("e").alias("record")), report
