"""Connected components settle on long chains, hubs and self links."""

import random
from pathlib import Path

from malthouse.operators import linkage


def test_chain_hub_and_self_link(spark):
    chain = [(i, i + 1) for i in range(300)]
    random.Random(1).shuffle(chain)
    edges = chain + [(1000, i) for i in range(1001, 1200)] + [(5000, 5000), (None, 7), (7, None)]
    found = {r.node: r.component for r in linkage.components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1200)} | {5000: 5000}


def test_no_edges(spark):
    assert linkage.components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_listings_sharing_phones_and_sites_in_a_chain_are_one_cluster(spark):
    # Made-up listings: each shares its phone with the one before or its website with the one after.
    rows = [(f"id{i:03}", f"555000{i // 2:04}", f"http://site{(i + 1) // 2}.test") for i in range(300)]
    found = linkage.duplicate_listing_clusters(spark.createDataFrame(rows, "id string, phone string, website_url string"))
    assert {(r.cluster_id, r.size) for r in found.collect()} == {("id000", 300)}


def test_rounds_over_few_edges_do_not_write_a_file_for_each_shuffle_partition(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    files = lambda: set(folder.glob("rdd-*/part-*"))
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)], "a bigint, b bigint")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        old = files()
        assert {r.component for r in linkage.components(edges).collect()} == {0}
        assert len(files() - old) < 2 * 40  # the edges' own files, and one or two a round
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
