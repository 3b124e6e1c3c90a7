"""Reports on coordinates, location text and the country partition key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from malthouse.contract import COORDINATE_BOUNDS
from malthouse.functions.cleaning import DISALLOWED_TEXT, normalize_text, parse_decimal_comma

AXES = ("latitude", "longitude")


def coordinate_cleaning_report(bronze: DataFrame) -> DataFrame:
    """Per cleaned country and axis: rows, null raw values, commas, unparseable values and resets."""
    aggs = []
    for axis in AXES:
        raw = F.col(axis)
        parsed = parse_decimal_comma(raw)
        bound = COORDINATE_BOUNDS[axis]
        reset = parsed.isNotNull() & (F.isnan(parsed) | (parsed < -bound) | (parsed > bound))
        aggs += [
            F.count_if(raw.isNull()).alias(f"{axis}_null"),
            F.count_if(raw.contains(",")).alias(f"{axis}_comma"),
            F.count_if(raw.isNotNull() & parsed.isNull()).alias(f"{axis}_unparseable"),
            F.count_if(reset).alias(f"{axis}_reset"),
        ]
    per_country = bronze.groupBy(normalize_text("country").alias("country")).agg(
        F.count(F.lit(1)).alias("n_rows"), *aggs
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(axis).alias("axis"),
                F.col(f"{axis}_null").alias("null_raw"),
                F.col(f"{axis}_comma").alias("comma"),
                F.col(f"{axis}_unparseable").alias("unparseable"),
                F.col(f"{axis}_reset").alias("reset"),
            )
            for axis in AXES
        ]
    )
    return per_country.select("country", "n_rows", F.inline(rows)).select(
        "country", "axis", *[F.col(c).cast("bigint") for c in ("n_rows", "null_raw", "comma", "unparseable", "reset")]
    )


def unparseable_coordinates(bronze: DataFrame) -> DataFrame:
    """Distinct raw coordinate strings that cleaning turns into NULL, per axis, with row counts."""
    values = F.array(*[F.struct(F.lit(a).alias("axis"), F.col(a).alias("raw_value")) for a in AXES])
    pairs = bronze.select(F.inline(values))
    bad = pairs.where(F.col("raw_value").isNotNull() & parse_decimal_comma(F.col("raw_value")).isNull())
    return bad.groupBy("axis", "raw_value").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


LOSS_COLUMNS = ("city", "state", "country", "address_1", "street")


def text_normalization_loss(bronze: DataFrame, columns=LOSS_COLUMNS) -> DataFrame:
    """Raw location values holding characters that cleaning deletes, with their cleaned form."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
    lossy = bronze.select(F.inline(values)).where(F.col("raw_value").rlike(DISALLOWED_TEXT))
    counted = lossy.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    cleaned = normalize_text("raw_value")
    return counted.select("column_name", "raw_value", cleaned.alias("cleaned"), (cleaned == "").alias("emptied"), "n_rows")


def normalized_city_collisions(bronze: DataFrame) -> DataFrame:
    """Cleaned (country, state, city) groups reached from two or more raw city spellings."""
    keyed = bronze.where(F.col("city").isNotNull()).select(
        normalize_text("country").alias("country"),
        normalize_text("state").alias("state"),
        normalize_text("city").alias("city"),
        F.col("city").alias("raw"),
    )
    spellings = keyed.groupBy("country", "state", "city", "raw").agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.groupBy("country", "state", "city")
        .agg(F.sort_array(F.collect_list("raw")).alias("spellings"), F.sum("n").cast("bigint").alias("n_rows"))
        .where(F.size("spellings") >= 2)
    )


def partition_sizes(silver: DataFrame, key: str = "country") -> DataFrame:
    """Rows per value of the partition key (NULL and '' included) and their share of all rows."""
    counts = silver.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.withColumn("share", (F.col("n_rows") / total).cast("double"))


def count_rollup_country_state(silver: DataFrame) -> DataFrame:
    """Row and distinct-id counts per (country, state), per country and overall.

    Rows are first reduced to distinct (country, state, id) with their counts, so
    the rollup's distinct count runs over far fewer rows than silver.
    """
    reduced = silver.groupBy("country", "state", "id").agg(F.count(F.lit(1)).alias("c"))
    rolled = reduced.rollup("country", "state").agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.count_distinct("id").cast("bigint").alias("n_ids"),
        F.grouping_id().alias("g"),
    )
    level = F.when(F.col("g") == 0, "state").when(F.col("g") == 1, "country").otherwise("all")
    return rolled.select(level.alias("level"), "country", "state", "n_rows", "n_ids")


def top_cities_per_country(silver: DataFrame, k: int = 3) -> DataFrame:
    """Per country, the k cities with the most distinct ids (ties by city ascending)."""
    ids = (
        silver.where(F.col("id").isNotNull() & F.col("country").isNotNull() & F.col("city").isNotNull())
        .select("country", "city", "id").distinct()
        .groupBy("country", "city").agg(F.count(F.lit(1)).cast("bigint").alias("n_ids"))
    )
    w = Window.partitionBy("country").orderBy(F.col("n_ids").desc(), F.col("city").asc())
    return ids.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "country", F.col("rank").cast("int"), "city", "n_ids"
    )


def type_share_by_country(current: DataFrame) -> DataFrame:
    """Per country and brewery type: ids and their share of the country's ids."""
    counts = current.groupBy("country", "brewery_type").agg(F.count(F.lit(1)).cast("bigint").alias("n_ids"))
    total = F.sum("n_ids").over(Window.partitionBy("country"))
    return counts.withColumn("share", (F.col("n_ids") / total).cast("double"))


def country_bounding_boxes(current: DataFrame) -> DataFrame:
    """Per country: ids, ids missing a coordinate, zeroed ones, and the extent of the others."""
    lat, lon = F.col("latitude"), F.col("longitude")

    def usable(c):
        return F.when(c.isNotNull() & (c != 0.0), c)

    return current.groupBy("country").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ids"),
        F.count_if(lat.isNull() | lon.isNull()).cast("bigint").alias("missing"),
        F.count_if((lat == 0.0) | (lon == 0.0)).cast("bigint").alias("zeroed"),
        F.min(usable(lat)).alias("min_lat"),
        F.max(usable(lat)).alias("max_lat"),
        F.min(usable(lon)).alias("min_lon"),
        F.max(usable(lon)).alias("max_lon"),
    )


def missing_coordinate_estimates(current: DataFrame) -> DataFrame:
    """Estimated coordinates for ids without usable ones, from other ids of the same postal
    code (country, state, city, postal_code), else of the same city (country, state, city).

    Usable coordinates are a non-null pair with neither value 0.0. The means are
    aggregated per key first, so each id meets one pre-aggregated row per level.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    ok = lat.isNotNull() & lon.isNotNull() & (lat != 0.0) & (lon != 0.0)
    postal_key = ["country", "state", "city", "postal_code"]
    city_key = ["country", "state", "city"]
    good = current.where(ok)

    def means(keys, tag):
        return good.groupBy(*keys).agg(
            F.avg("latitude").alias(f"{tag}_lat"), F.avg("longitude").alias(f"{tag}_lon"),
            F.count(F.lit(1)).alias(f"{tag}_n"),
        )

    def null_safe(left, right, keys):
        cond = None
        for k in keys:
            c = left[k].eqNullSafe(right[k])
            cond = c if cond is None else cond & c
        return cond

    need = current.where(~ok | lat.isNull() | lon.isNull()).select("id", *postal_key)
    by_postal = means(postal_key, "p")
    by_city = means(city_key, "c")
    step = need.join(by_postal, null_safe(need, by_postal, postal_key), "left").select(need["*"], "p_lat", "p_lon", "p_n")
    step = step.join(by_city, null_safe(step, by_city, city_key), "left").select(step["*"], "c_lat", "c_lon", "c_n")
    use_postal = F.col("p_n").isNotNull()
    return step.where(use_postal | F.col("c_n").isNotNull()).select(
        "id",
        F.when(use_postal, "postal").otherwise("city").alias("level"),
        F.when(use_postal, F.col("p_lat")).otherwise(F.col("c_lat")).alias("est_latitude"),
        F.when(use_postal, F.col("p_lon")).otherwise(F.col("c_lon")).alias("est_longitude"),
        F.when(use_postal, F.col("p_n")).otherwise(F.col("c_n")).cast("bigint").alias("n_used"),
    )


def colocated_breweries(silver: DataFrame) -> DataFrame:
    """Pairs of different ids listed at the same cleaned street, postal code and city.

    Rows are first reduced to distinct (address, id); the pairs are the output
    itself, reported once with the smallest shared address.
    """
    keyed = (
        silver.where(
            F.col("id").isNotNull() & F.col("street").isNotNull() & (F.col("street") != "")
            & F.col("postal_code").isNotNull() & (F.col("postal_code") != "")
            & F.col("city").isNotNull() & (F.col("city") != "")
        )
        .select("street", "postal_code", "city", "id")
        .distinct()
    )
    a = keyed.select("street", "postal_code", "city", F.col("id").alias("id_a"))
    b = keyed.select("street", "postal_code", "city", F.col("id").alias("id_b"))
    pairs = a.join(b, ["street", "postal_code", "city"]).where(F.col("id_a") < F.col("id_b"))
    return (
        pairs.groupBy("id_a", "id_b")
        .agg(F.min(F.struct("street", "postal_code", "city")).alias("s"))
        .select("id_a", "id_b", "s.street", "s.postal_code", "s.city")
    )


def swapped_coordinates(current: DataFrame, least_pairs: int = 10) -> DataFrame:
    """Ids whose latitude and longitude were exchanged, with the right pair.

    `current` has the raw fields of each id. A pair counts as exchanged when that
    brings it strictly nearer to its country's centre, the medians of both axes, and
    the exchanged pair is in range. Countries with fewer than `least_pairs` pairs are left out.
    """
    parsed = current.select(
        "id", normalize_text("country").alias("country"), *[parse_decimal_comma(F.col(a)).cast("double").alias(a) for a in AXES]
    )
    finite = (F.abs("latitude") < float("inf")) & (F.abs("longitude") < float("inf"))
    pairs = parsed.where(finite & F.col("country").isNotNull())
    centres = pairs.groupBy("country").agg(
        F.median("latitude").alias("mid_lat"), F.median("longitude").alias("mid_lon"), F.count(F.lit(1)).alias("n")
    ).where(F.col("n") >= least_pairs)

    def distance(lat: str, lon: str):
        return F.abs(F.col(lat) - F.col("mid_lat")) + F.abs(F.col(lon) - F.col("mid_lon"))

    in_range = (F.abs("longitude") <= COORDINATE_BOUNDS["latitude"]) & (F.abs("latitude") <= COORDINATE_BOUNDS["longitude"])
    nearer = distance("longitude", "latitude") < distance("latitude", "longitude")
    return pairs.join(centres, "country").where(in_range & nearer).select(
        "id", "country", F.col("longitude").alias("latitude"), F.col("latitude").alias("longitude")
    )
