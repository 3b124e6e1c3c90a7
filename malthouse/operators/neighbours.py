"""The nearest other places of each place on the globe, exact at any distance.

Space is divided into cubes whose side doubles from level to level. A place starts at
the finest level whose cube around it holds enough others: its nearest ones can't be
farther away than that cube's farthest corner, so only places within that reach are compared.
Places in cities thus look at streets, and lone ones at continents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Sides of the cubes as powers of two of the earth's radius: from about 1.5 m, where a cube
# holds a few places at most, up to one cube around everything.
FINEST, WHOLE = -22, 2
_CUBE = ["level", "cx", "cy", "cz"]
_SPOT = ["latitude", "longitude"]


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on a sphere in kilometres, from coordinates in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), chord)))


def _on_sphere(spots: DataFrame) -> DataFrame:
    """Add x, y and z on a unit sphere, moved by one so that none is negative."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return spots.withColumns({"x": F.cos(lat) * F.cos(lon) + 1, "y": F.cos(lat) * F.sin(lon) + 1, "z": F.sin(lat) + 1})


def _cubes(spots: DataFrame, first: int, last: int) -> DataFrame:
    """Each spot once per level, with the cube that holds it."""
    leveled = spots.withColumn("level", F.explode(F.sequence(F.lit(first), F.lit(last))))
    return leveled.withColumns({f"c{a}": F.floor(F.col(a) / F.pow(F.lit(2.0), F.col("level"))) for a in "xyz"})


def _start_levels(spots: DataFrame, k: int) -> DataFrame:
    """Add `start`: the finest level at which the spot's cube holds more than k places.

    Only cubes with at most k places tell something, so k + 1 spots of each are
    enough; Spark drops the others before the shuffle. Ids stay behind, only their number is needed.
    """
    cube = Window.partitionBy(*_CUBE)
    leveled = _cubes(spots.withColumn("n", F.size("ids")), FINEST, WHOLE).select(*_CUBE, *_SPOT, "n")
    few = leveled.withColumn("nth", F.row_number().over(cube.orderBy(*_SPOT))).where(F.col("nth") <= k + 1)
    sparse = few.withColumn("held", F.sum("n").over(cube)).where(F.col("held") <= k)
    found = sparse.groupBy(*_SPOT).agg(F.max("level").alias("sparse"))
    start = F.least(F.coalesce(F.col("sparse") + 1, F.lit(FINEST)), F.lit(WHOLE))
    return spots.join(found, _SPOT, "left").withColumn("start", start).drop("sparse")


def nearest_places(places: DataFrame, k: int = 5) -> DataFrame:
    """For each id the k nearest other ids (all, if there are fewer) with rank and distance_km.

    `places` has distinct ids with latitude and longitude in degrees, never null. Equally distant ids
    are ranked by id. Ids at one spot are searched for together, so a spot may hold any number.
    """
    places = places.select("id", *_SPOT).checkpoint()
    at_spot = Window.partitionBy(*_SPOT).orderBy("id")
    first_ids = places.withColumn("nth", F.row_number().over(at_spot)).where(F.col("nth") <= k + 1)
    spots = _on_sphere(first_ids.groupBy(*_SPOT).agg(F.collect_list("id").alias("ids"))).checkpoint()
    spots = _start_levels(spots, k).checkpoint()

    # Enough places lie within the cube of the start level, so none farther than its farthest corner
    # counts. Cubes of twice the side are searched.
    own_side, side = F.pow(F.lit(2.0), F.col("start")), F.pow(F.lit(2.0), F.col("start") + 1)
    into = {a: F.col(a) - F.floor(F.col(a) / own_side) * own_side for a in "xyz"}
    corner = F.sqrt(sum(F.pow(F.greatest(d, own_side - d), F.lit(2.0)) for d in into.values()))
    asked = spots.select(*[F.col(c).alias(f"own_{c}") for c in _SPOT], "x", "y", "z", "start", (corner * (1 + 1e-6) + 1e-9).alias("reach"))
    reach = F.col("reach")
    for a in "xyz":
        low, high = F.greatest(F.col(a) - reach, F.lit(0.0)), F.least(F.col(a) + reach, F.lit(2.0))
        asked = asked.withColumn(f"c{a}", F.explode(F.sequence(F.floor(low / side), F.floor(high / side))))
    asked = asked.withColumn("level", F.col("start") + 1).select("own_latitude", "own_longitude", "reach", *_CUBE)

    # Most of the levels are finer or coarser than any that is searched.
    searched = spots.agg(F.coalesce(F.min("start"), F.lit(WHOLE)).alias("first"), F.coalesce(F.max("start"), F.lit(WHOLE)).alias("last")).first()
    held = _cubes(spots.select(*_SPOT, "ids", "x", "y", "z"), searched["first"] + 1, searched["last"] + 1).select(*_CUBE, *_SPOT, "ids")
    km = great_circle_km(F.col("own_latitude"), F.col("own_longitude"), F.col("latitude"), F.col("longitude"))
    # The reach is a straight line through the globe; a metre more covers the rounding of great distances.
    within = 2 * EARTH_RADIUS_KM * F.asin(F.least(reach / 2, F.lit(1.0))) + 0.001
    met = asked.join(held, _CUBE).select("own_latitude", "own_longitude", "ids", km.alias("km"), within.alias("within"))
    near = met.where("km <= within").select("own_latitude", "own_longitude", "km", F.explode("ids").alias("other"))
    nearest_first = Window.partitionBy("own_latitude", "own_longitude").orderBy("km", "other")
    best = near.withColumn("nth", F.row_number().over(nearest_first)).where(F.col("nth") <= k + 1)
    lists = best.groupBy(F.col("own_latitude").alias("latitude"), F.col("own_longitude").alias("longitude")).agg(
        F.array_sort(F.collect_list(F.struct("km", "other"))).alias("found")
    )
    others = F.slice(F.filter("found", lambda n: n["other"] != F.col("id")), 1, k)
    return places.join(lists, _SPOT).select("id", F.posexplode(others).alias("place", "n")).select(
        "id", (F.col("place") + 1).alias("rank"), F.col("n.other").alias("neighbour_id"), F.col("n.km").alias("distance_km")
    )
