"""Record linkage: connected components of ids that share a normalised attribute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from malthouse.workspace import checkpoint_root

_EDGES_PER_FILE = 1 << 16  # a round's edges that one task writes


def phone_key(phone: Column) -> Column:
    """Digits of a phone number; NULL when fewer than 7 digits remain."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= 7, digits)


def website_key(url: Column) -> Column:
    """A website lower-cased, without a leading http:// or https://, www. and a trailing /."""
    s = F.lower(url)
    s = F.regexp_replace(s, "^https?://", "")
    s = F.regexp_replace(s, "^www\\.", "")
    s = F.regexp_replace(s, "/$", "")
    return F.when(s != "", s)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected edge list (a, b): one row (node, component) per node.

    component is the smallest node of the component. Each round hangs every
    node's neighbours under the smallest node it knows, first its larger
    neighbours and then its smaller ones, so a chain of n nodes settles in
    about log(n) rounds. Minima aggregate map-side and the joins are plain
    equality joins, so a node with very many neighbours is split by adaptive
    execution. Every round is checkpointed, in as many files as its edges need and not one
    for each shuffle partition. Edges with a null end are ignored; a node that
    only has an edge to itself is its own component.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL").distinct().checkpoint()  # read twice
    nodes = ends.select(F.col("a").alias("node")).union(ends.select("b")).distinct()
    star = ends.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        state = star.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        files = state[0] // _EDGES_PER_FILE + 1
        both = star.union(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        hung = hung.coalesce(files).checkpoint()
        low = hung.groupBy("a").agg(F.min("b").alias("low"))
        moved = hung.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        star = moved.union(low.select("a", F.col("low").alias("b"))).distinct().coalesce(files).checkpoint()
    labels = star.groupBy("a").agg(F.min("b").alias("component"))
    return nodes.join(labels, nodes["node"] == labels["a"], "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def duplicate_listing_clusters(current: DataFrame) -> DataFrame:
    """Ids linked by a shared phone (7+ digits) or website, grouped into components.

    Returns (id, cluster_id, size): cluster_id is the smallest id of the
    component; ids without links are left out.
    """
    phones = current.select(F.col("id").alias("node"), F.concat(F.lit("p:"), phone_key(F.col("phone"))).alias("key"))
    sites = current.select(F.col("id").alias("node"), F.concat(F.lit("w:"), website_key(F.col("website_url"))).alias("key"))
    keyed = phones.unionByName(sites).where(F.col("key").isNotNull() & F.col("node").isNotNull()).distinct()
    first = keyed.groupBy("key").agg(F.min("node").alias("first"))
    links = keyed.join(first, "key").where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    labels = components(links).checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("int").alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("cluster_id"), "size")
