"""Connected components of shared phones and websites against a brute-force union-find."""

import os

from pyspark.sql import functions as F

from malthouse.operators import linkage
from malthouse.plans.history import current_state


def brute_force(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_key = {}
    for node, key in rows:
        by_key.setdefault(key, []).append(node)
    for nodes in by_key.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    linked = {n for nodes in by_key.values() if len(set(nodes)) > 1 for n in nodes}
    return {n: find(n) for n in linked}


def test_made_up_chain_collapses_into_one_component(spark):
    # made-up listings: a-b share a phone, b-c a website, d alone, e-f a phone
    rows = [
        ("a", "(555) 123-4567", None), ("b", "5551234567", "http://www.x.test/"),
        ("c", None, "https://x.test"), ("d", "555-0000", "http://d.test"), ("e", "999 888 7777", None),
        ("f", "9998887777", None), ("g", "12", None), ("h", "12", None),
    ]
    df = spark.createDataFrame(rows, "id string, phone string, website_url string")
    got = {r.id: (r.cluster_id, r.size) for r in linkage.duplicate_listing_clusters(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "e": ("e", 2), "f": ("e", 2)}


def test_components_match_brute_force_on_real_rows(spark, sf001):
    current = current_state(spark, sf001)
    edges = current.select(
        "id", linkage.phone_key(F.col("phone")).alias("p"), linkage.website_key(F.col("website_url")).alias("w")
    ).collect()
    pairs = [(r.id, "p:" + r.p) for r in edges if r.p] + [(r.id, "w:" + r.w) for r in edges if r.w]
    want = brute_force(pairs)
    got = {r.id: r.cluster_id for r in linkage.duplicate_listing_clusters(current).collect()}
    assert got == want
    assert os.path.isdir(spark.sparkContext.getCheckpointDir().replace("file:", ""))
