"""Reports over the silver rows and the current-state table, computed from brewery_snapshots.

Each function takes (spark, tables_dir) and returns a DataFrame. Silver rows
here are the cleaned, distinct rows of bronze_to_silver before the table write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from malthouse.functions.cleaning import normalize_text
from malthouse.operators import classify, linkage, locations, sketches
from malthouse.operators import silver as silver_ops
from malthouse.operators.history import current_rows
from malthouse.operators.neighbours import EARTH_RADIUS_KM, nearest_places
from malthouse.plans.history import current_state
from malthouse.plans.sql_fragments import CURRENT_ROWS_SQL, PAYLOAD_SQL, SILVER_ROWS_SQL, clean_text_sql, parse_coordinate_sql
from malthouse.sources.tables import load_table


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "brewery_snapshots")


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_ops.clean_records(_bronze(spark, tables_dir)).distinct()


def coordinate_cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, how coordinate strings fare in cleaning: null, unparseable, comma, reset."""
    return locations.coordinate_cleaning_report(_bronze(spark, tables_dir))


def unparseable_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw coordinate strings that cleaning turns into NULL."""
    return locations.unparseable_coordinates(_bronze(spark, tables_dir))


def text_normalization_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location values the silver text rule empties or strips of characters."""
    return locations.text_normalization_loss(_bronze(spark, tables_dir))


def normalized_city_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities whose different raw spellings become one value after cleaning."""
    return locations.normalized_city_collisions(_bronze(spark, tables_dir))


def colocated_breweries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different ids at the same cleaned street, postal code and city."""
    return locations.colocated_breweries(_silver(spark, tables_dir))


def silver_partition_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per country value of silver and their share: the skew of the partition key."""
    return locations.partition_sizes(_silver(spark, tables_dir))


def count_rollup_country_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver row and id counts per country and state, per country, and overall."""
    return locations.count_rollup_country_state(_silver(spark, tables_dir))


def top_cities_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three cities with the most distinct breweries in each country."""
    return locations.top_cities_per_country(_silver(spark, tables_dir))


def type_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each brewery type among a country's current breweries."""
    return locations.type_share_by_country(current_state(spark, tables_dir))


def country_bounding_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate extent and missing share per country over the current breweries."""
    return locations.country_bounding_boxes(current_state(spark, tables_dir))


def missing_coordinate_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated coordinates for current breweries without usable ones."""
    return locations.missing_coordinate_estimates(current_state(spark, tables_dir))


def swapped_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current breweries whose latitude and longitude were sent in each other's place, with the right pair."""
    return locations.swapped_coordinates(current_rows(_bronze(spark, tables_dir)))


def nearest_breweries(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each current brewery with usable coordinates, the k nearest others and their distance."""
    usable = (F.col("latitude") != 0.0) & (F.col("longitude") != 0.0)
    fields = ["id", "latitude", "longitude"]
    current = current_rows(_bronze(spark, tables_dir), fields).select(*[silver_ops.clean_column(f).alias(f) for f in fields])
    return nearest_places(current.where(usable), k)


def duplicate_listing_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that are probably one business listed twice, linked through phone or website."""
    return linkage.duplicate_listing_clusters(current_state(spark, tables_dir))


def approx_distinct_breweries_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct ids per raw country value over the whole history."""
    return sketches.approx_distinct(_bronze(spark, tables_dir), ["country"], "id", "n_ids_approx")


def approx_top_cities(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k heaviest cleaned cities by row count, from one bounded-memory pass.

    A frequent-items sketch tracking 10,000 items keeps estimates within 0.035%
    of all counted rows; a city is listed only when its estimate clears 0.5% of
    the counted rows by more than that error.
    """
    cities = _bronze(spark, tables_dir).select(normalize_text("city").alias("city"))
    top = sketches.top_heavy_hitters(cities, "city", k, min_share=0.005)
    return top.select(F.col("value").alias("city"), F.col("estimate").cast("bigint").alias("n_rows_approx"))


def approx_coordinate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and median of cleaned latitude and longitude per country."""
    silver = _silver(spark, tables_dir)
    values = F.array(
        *[F.struct(F.lit(a).alias("axis"), F.col(a).alias("v")) for a in ("latitude", "longitude")]
    )
    long = silver.select("country", F.inline(values)).withColumn(
        "v", F.when(F.col("v") != 0.0, F.col("v"))
    )
    return sketches.approx_quantiles(long, ["country", "axis"], "v")


def brewery_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the type of current breweries whose type is missing or unknown.

    The model learns from the current breweries with a known type. Returns id,
    name, country, state, city, the recorded type, predicted_type and confidence.
    """
    current = current_state(spark, tables_dir)
    missing = classify.type_is_missing(F.col("brewery_type"))
    todo = current.where(missing).select("id", "name", "country", "state", "city", F.col("brewery_type").alias("recorded_type"))
    labelled = current.where(~missing)
    if labelled.limit(1).count() == 0:
        return todo.select(
            "*", F.lit(None).cast("string").alias("predicted_type"), F.lit(None).cast("double").alias("confidence")
        )
    model = classify.train_type_model(labelled)
    return classify.predict_types(model, todo).select(
        "id", "name", "country", "state", "city", "recorded_type", "predicted_type", F.col("confidence").cast("double")
    )


# Reference SQL (DuckDB, input tables as views) restating what each query returns.
_AXES_SQL = [("latitude", 90.0), ("longitude", 180.0)]
COORDINATE_CLEANING_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT {clean_text_sql('country')} AS country, '{a}' AS axis, count(*) AS n_rows,
  count(*) FILTER (WHERE {a} IS NULL) AS null_raw, count(*) FILTER (WHERE contains({a}, ',')) AS comma,
  count(*) FILTER (WHERE {a} IS NOT NULL AND {parse_coordinate_sql(a)} IS NULL) AS unparseable,
  count(*) FILTER (WHERE isnan({parse_coordinate_sql(a)}) OR {parse_coordinate_sql(a)} < -{b} OR {parse_coordinate_sql(a)} > {b}) AS reset
FROM brewery_snapshots GROUP BY 1"""
    for a, b in _AXES_SQL
)
UNPARSEABLE_COORDINATES_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS axis, {a} AS raw_value, count(*) AS n_rows FROM brewery_snapshots "
    f"WHERE {a} IS NOT NULL AND {parse_coordinate_sql(a)} IS NULL GROUP BY {a}"
    for a, _ in _AXES_SQL
)
TEXT_NORMALIZATION_LOSS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, {clean_text_sql(c)} AS cleaned, {clean_text_sql(c)} = '' AS emptied, "
    f"count(*) AS n_rows FROM brewery_snapshots WHERE regexp_matches({c}, '[^a-zA-Z0-9 ]') GROUP BY {c}"
    for c in ("city", "state", "country", "address_1", "street")
)
NORMALIZED_CITY_COLLISIONS_SQL = f"""
SELECT {clean_text_sql('country')} AS country, {clean_text_sql('state')} AS state, {clean_text_sql('city')} AS city,
  list_sort(list(DISTINCT city)) AS spellings, count(*) AS n_rows
FROM brewery_snapshots WHERE city IS NOT NULL GROUP BY 1, 2, 3 HAVING count(DISTINCT city) >= 2
"""
COLOCATED_BREWERIES_SQL = f"""
WITH k AS (
  SELECT DISTINCT street, postal_code, city, id FROM ({SILVER_ROWS_SQL})
  WHERE id IS NOT NULL AND coalesce(street, '') <> '' AND coalesce(postal_code, '') <> '' AND coalesce(city, '') <> ''
)
SELECT a.id AS id_a, b.id AS id_b, min((a.street, a.postal_code, a.city)) AS s
FROM k a JOIN k b USING (street, postal_code, city) WHERE a.id < b.id GROUP BY a.id, b.id
"""
COLOCATED_BREWERIES_SQL = f"SELECT id_a, id_b, s[1] AS street, s[2] AS postal_code, s[3] AS city FROM ({COLOCATED_BREWERIES_SQL})"
SILVER_PARTITION_SIZES_SQL = (
    f"SELECT country, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share FROM ({SILVER_ROWS_SQL}) GROUP BY country"
)
COUNT_ROLLUP_COUNTRY_STATE_SQL = f"""
SELECT CASE grouping(country, state) WHEN 0 THEN 'state' WHEN 1 THEN 'country' ELSE 'all' END AS level,
  country, state, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM ({SILVER_ROWS_SQL}) GROUP BY ROLLUP (country, state)
"""
TOP_CITIES_PER_COUNTRY_SQL = f"""
SELECT country, CAST(rank AS INTEGER) AS rank, city, n_ids FROM (
  SELECT country, city, count(DISTINCT id) AS n_ids,
    row_number() OVER (PARTITION BY country ORDER BY count(DISTINCT id) DESC, city ASC) AS rank
  FROM ({SILVER_ROWS_SQL}) WHERE id IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL GROUP BY country, city
) WHERE rank <= 3
"""
TYPE_SHARE_BY_COUNTRY_SQL = (
    "SELECT country, brewery_type, count(*) AS n_ids, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share "
    f"FROM ({CURRENT_ROWS_SQL}) GROUP BY country, brewery_type"
)
COUNTRY_BOUNDING_BOXES_SQL = f"""
SELECT country, count(*) AS n_ids, count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing,
  count(*) FILTER (WHERE latitude = 0.0 OR longitude = 0.0) AS zeroed,
  min(latitude) FILTER (WHERE latitude <> 0.0) AS min_lat, max(latitude) FILTER (WHERE latitude <> 0.0) AS max_lat,
  min(longitude) FILTER (WHERE longitude <> 0.0) AS min_lon, max(longitude) FILTER (WHERE longitude <> 0.0) AS max_lon
FROM ({CURRENT_ROWS_SQL}) GROUP BY country
"""
MISSING_COORDINATE_ESTIMATES_SQL = f"""
WITH c AS ({CURRENT_ROWS_SQL}),
good AS (SELECT * FROM c WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0.0 AND longitude <> 0.0),
need AS (SELECT * FROM c WHERE NOT (latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0.0 AND longitude <> 0.0)),
p AS (SELECT country, state, city, postal_code, avg(latitude) AS la, avg(longitude) AS lo, count(*) AS n FROM good GROUP BY ALL),
t AS (SELECT country, state, city, avg(latitude) AS la, avg(longitude) AS lo, count(*) AS n FROM good GROUP BY ALL)
SELECT need.id, CASE WHEN p.n IS NOT NULL THEN 'postal' ELSE 'city' END AS level,
  coalesce(p.la, t.la) AS est_latitude, coalesce(p.lo, t.lo) AS est_longitude, coalesce(p.n, t.n) AS n_used
FROM need
LEFT JOIN p ON need.country IS NOT DISTINCT FROM p.country AND need.state IS NOT DISTINCT FROM p.state
  AND need.city IS NOT DISTINCT FROM p.city AND need.postal_code IS NOT DISTINCT FROM p.postal_code
LEFT JOIN t ON need.country IS NOT DISTINCT FROM t.country AND need.state IS NOT DISTINCT FROM t.state
  AND need.city IS NOT DISTINCT FROM t.city
WHERE p.n IS NOT NULL OR t.n IS NOT NULL
"""
SWAPPED_COORDINATES_SQL = f"""
WITH p AS (
  SELECT * FROM (
    SELECT w.id AS id, {clean_text_sql('w.country')} AS country, CAST({parse_coordinate_sql('w.latitude')} AS DOUBLE) AS lat,
      CAST({parse_coordinate_sql('w.longitude')} AS DOUBLE) AS lon
    FROM (
      SELECT arg_max({PAYLOAD_SQL}, (ingest_date, source_file, record_index)) AS w FROM brewery_snapshots WHERE id IS NOT NULL GROUP BY id
    )
  ) WHERE isfinite(lat) AND isfinite(lon) AND country IS NOT NULL
),
c AS (SELECT country, median(lat) AS mlat, median(lon) AS mlon FROM p GROUP BY country HAVING count(*) >= 10)
SELECT id, country, lon AS latitude, lat AS longitude FROM p JOIN c USING (country)
WHERE abs(lon) <= 90 AND abs(lat) <= 180 AND abs(lon - mlat) + abs(lat - mlon) < abs(lat - mlat) + abs(lon - mlon)
"""
NEAREST_BREWERIES_SQL = f"""
WITH p AS (
  SELECT id, latitude, longitude, radians(latitude) AS la, radians(longitude) AS lo FROM ({CURRENT_ROWS_SQL}) WHERE latitude <> 0.0 AND longitude <> 0.0
),
pairs AS (
  SELECT a.id, b.id AS neighbour_id, 2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(a.la) * cos(b.la) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
  FROM p a JOIN p b ON a.id <> b.id
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY distance_km, neighbour_id) AS INTEGER) AS rank, neighbour_id, distance_km
FROM pairs QUALIFY rank <= 5
"""
_LINK_KEYS_SQL = f"""
SELECT id AS node, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') AS key FROM ({CURRENT_ROWS_SQL})
WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7
UNION
SELECT id, 'w:' || regexp_replace(regexp_replace(regexp_replace(lower(website_url), '^https?://', ''), '^www\\.', ''), '/$', '')
FROM ({CURRENT_ROWS_SQL})
WHERE regexp_replace(regexp_replace(regexp_replace(lower(website_url), '^https?://', ''), '^www\\.', ''), '/$', '') <> ''
"""
DUPLICATE_LISTING_CLUSTERS_SQL = f"""
WITH RECURSIVE k AS ({_LINK_KEYS_SQL}),
linked AS (SELECT * FROM k WHERE key IN (SELECT key FROM k GROUP BY key HAVING count(DISTINCT node) >= 2)),
pairs AS (SELECT a.node AS x, b.node AS y FROM linked a JOIN linked b USING (key)),
reach(x, y) AS (SELECT x, y FROM pairs UNION SELECT r.x, p.y FROM reach r JOIN pairs p ON r.y = p.x),
c AS (SELECT x AS id, min(y) AS cluster_id FROM reach GROUP BY x)
SELECT id, cluster_id, CAST(count(*) OVER (PARTITION BY cluster_id) AS INTEGER) AS size FROM c
"""
