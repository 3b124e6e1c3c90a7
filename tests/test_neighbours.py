"""Nearest places against a comparison of all pairs, on made-up spots."""

import math
import random

from malthouse.operators.neighbours import nearest_places

SCHEMA = "id string, latitude double, longitude double"


def km(a, b):
    la, lo, lb, mo = (math.radians(v) for v in (*a, *b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((mo - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def check(spark, places, k):
    found = {}
    for r in nearest_places(spark.createDataFrame([(i, *p) for i, p in places.items()], SCHEMA), k).collect():
        found.setdefault(r.id, {})[r.rank] = (r.neighbour_id, r.distance_km)
    for i, p in places.items():
        want = sorted((round(km(p, q), 6), j) for j, q in places.items() if j != i)[:k]
        got = [found.get(i, {})[n + 1] for n in range(len(found.get(i, {})))]
        assert [(round(d, 6), j) for j, d in got] == want


def test_cities_islands_poles_and_the_date_line(spark):
    rng = random.Random(7)
    places = {f"city{i:03}": (45 + rng.gauss(0, 0.01), 9 + rng.gauss(0, 0.01)) for i in range(150)}
    places |= {f"same{i:02}": (45.0, 9.0) for i in range(12)}  # more at one spot than are asked for
    places |= {f"lone{i}": (rng.uniform(-80, 80), rng.uniform(-180, 180)) for i in range(25)}
    places |= {"east": (-17.0, 179.99), "west": (-17.0, -179.99), "pole1": (89.99, 10.0), "pole2": (89.99, -170.0)}
    check(spark, places, 5)
    check(spark, places, 1)


def test_few_places_and_none(spark):
    check(spark, {"a": (10.0, 10.0), "b": (-10.0, -170.0), "c": (10.0, 10.0)}, 5)
    check(spark, {"a": (10.0, 10.0)}, 5)
    assert nearest_places(spark.createDataFrame([], SCHEMA)).count() == 0
