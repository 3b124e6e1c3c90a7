"""Exact top-k search by inner product over a pivot-distance index.

One more component gives all vectors the same length, after which the largest
inner products are the smallest distances. Every vector is keyed by its nearest
pivot and its distance to it; neighbours in that order form rings. By the
triangle inequality a query's distance to a ring is at least the difference
between its own distance to the pivot and the ring's, so rings are searched
from the nearest outwards until no further one can hold a better vector.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from malthouse.shipping import ship_by_value
from malthouse.workspace import checkpoint_root

ship_by_value(__name__)

_PIVOTS = 32
_RING = 512  # vectors compared at a time
_SHARD = 1 << 15  # vectors searched by one task
_QUERIES = 1 << 14  # queries answered by one task


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` vectors with the largest integer inner products for every query.

    Both tables hold id (bigint) and vector (array of bigint). Returns query_id,
    rank from 1, id and score; equal scores go to the smaller id, and a query's
    own id is left out. Vectors that are null, hold a null or have another
    length than most take no part. Repeated rows count once per occurrence; rows
    without an id take no part. With fewer than `k` vectors all are returned.

    Products are computed exactly in floating point, which needs
    dimension * component^2 below 2^53.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    whole = "id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    data = vectors.select("id", "vector").where(whole).checkpoint()
    asked = queries.select("id", "vector").where(whole)
    width = data.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id bigint, id bigint, score bigint"
    if width is None:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score bigint")
    data, asked = (t.where(F.size("vector") == width["n"]) for t in (data, asked))
    pivots = np.array([r.vector for r in data.orderBy(F.xxhash64("id"), "id").limit(_PIVOTS).collect()], np.float64)
    shards, blocks = max(1, ceil(data.count() / _SHARD)), max(1, ceil(asked.count() / _QUERIES))

    def search(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "id", "score")})
        found = ring_search(*unpacked(left), *unpacked(right), pivots, k)
        return pa.table(dict(zip(("query_id", "id", "score"), map(pa.array, found))))

    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = data.withColumn("shard", F.pmod(F.xxhash64("id", F.lit("shard")), F.lit(shards)).cast("int")).withColumn("block", numbers(blocks))
    sent = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("shard", numbers(shards))
    found = sent.groupBy("shard", "block").cogroup(spread.groupBy("shard", "block")).applyInArrow(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and the matrix of vectors."""
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), flat.reshape(table.num_rows, -1).astype(np.float64)


def ring_search(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query ids, ids, scores) of each query's best `k` vectors, unordered."""
    norms = (vectors**2).sum(1)
    longest = norms.max()
    lift = np.sqrt(longest - norms)  # the added component; 0 for pivots and queries
    pivot_norms = (pivots**2).sum(1)
    squared = longest + pivot_norms - 2 * vectors @ pivots.T
    near = squared.argmin(1)
    radius = np.sqrt(np.maximum(squared[np.arange(len(ids)), near], 0))
    order = np.lexsort((radius, near))
    ids, vectors, near, radius = ids[order], vectors[order], near[order], radius[order]
    starts = np.flatnonzero(np.diff(near, prepend=-1))
    rings = [(a, min(a + _RING, b)) for s, b in zip(starts, [*starts[1:], len(ids)]) for a in range(s, b, _RING)]

    query_norms = (queries**2).sum(1)
    reach = np.sqrt(np.maximum(query_norms[:, None] + pivot_norms - 2 * queries @ pivots.T, 0))
    low = np.stack([np.maximum(reach[:, near[a]] - radius[b - 1], radius[a] - reach[:, near[a]]) for a, b in rings], 1)
    # No vector of a ring has a larger inner product than this; the margin covers rounding.
    most = (query_norms[:, None] + longest - np.maximum(low, 0) ** 2) / 2 * (1 + 1e-9) + 1
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    turns = np.argsort(-most, axis=1, kind="stable")
    open_ = np.arange(len(queries))
    for turn in range(len(rings)):
        open_ = open_[most[open_, turns[open_, turn]] >= best[open_, k - 1]]
        if not len(open_):
            break
        for ring in np.unique(turns[open_, turn]):
            rows = open_[turns[open_, turn] == ring]
            a, b = rings[ring]
            scores = queries[rows] @ vectors[a:b].T
            scores[query_ids[rows][:, None] == ids[a:b]] = -np.inf
            scores = np.concatenate((best[rows], scores), 1)
            held = np.concatenate((best_ids[rows], np.broadcast_to(ids[a:b], (len(rows), b - a))), 1)
            top = np.lexsort((held, -scores))[:, :k]
            best[rows], best_ids[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(held, top, 1)
    row, rank = np.nonzero(np.isfinite(best))
    return query_ids[row], best_ids[row, rank], best[row, rank].astype(np.int64)
