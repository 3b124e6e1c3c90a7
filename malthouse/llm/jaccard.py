"""Exact Jaccard join of documents on word shingles, up to connected components.

The join never forms the pairs of a group of copies:

1. Equal shingle sets become one set, held by its smallest document id.
2. A set links only if another one has nearly all of its shingles. Sets with too
   many shingles of their own, as most documents have, are skipped from here on.
3. Index lists by position: the shingles of a set are put in order of rarity.
   Two linked sets share one of their first few, so only these positions are
   indexed and the long lists of common passages are skipped. The lists' members
   are tied to the first one, which gives groups that no link leaves.
4. Within a group one set's overlaps with all others are counted through an
   inverted index. The overlaps of a similar set are derived from them by
   adding and subtracting the lists of the few shingles in which they differ.
   Sets whose remaining partners are all in their own component are skipped.
5. A group too large for one task is cut into blocks, and every pair of blocks
   is compared by a task of its own, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from malthouse.llm.text import hash_words, mix, slices_of, texts_of, windows
from malthouse.operators.linkage import components
from malthouse.shipping import ship_by_value
from malthouse.workspace import checkpoint_root

ship_by_value(__name__)

_SALT = np.uint64(0xA0761D6478BD642F)
_HALF_OF_ALL = np.uint64(1 << 40)  # a bit that half of all shingle hashes have


def shingle_components(
    docs: DataFrame, shingle_words: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text",
    block_sets: int = 1024,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of `percent` / 100 or more.

    A set holds the distinct runs of `shingle_words` words of a text whose
    letters A-Z are lower-cased; a shorter text is one shingle. Returns one row
    per input row: the id, n_shingles and component_id, the smallest id that
    links lead to, its own included.

    Null texts and texts without words have no shingles and link with nothing.
    Rows with the same id are one node. Rows without an id take no part and
    have a null component. `block_sets` bounds the distinct sets that one task compares.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_shingles(t, shingle_words) for t in texts_of(batch.column(1))]
            yield pa.record_batch({
                "id": batch.column(0),
                "n": pa.array([len(s) for s in sets], pa.int64()),
                "s1": pa.array([_digest(s, np.uint64(0)) for s in sets], pa.int64()),
                "s2": pa.array([_digest(s, _SALT) for s in sets], pa.int64()),
                "hash": batch.column(2),
            })

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
    described = texts.mapInArrow(describe, "id bigint, n bigint, s1 bigint, s2 bigint, hash bigint").checkpoint()
    held = described.where("n > 0 AND id IS NOT NULL")
    sets = held.groupBy("n", "s1", "s2").agg(F.min(F.struct("id", "hash")).alias("first")).select("n", "s1", "s2", "first.*").checkpoint()
    own = _own_shingles(texts, shingle_words, buckets)
    # A linked set misses at most this share of its shingles in the other one.
    linkable = F.coalesce("own", F.lit(0)) * 100 <= F.col("n") * (100 - percent)
    likely = sets.join(own, sets["s1"] == own["digest"], "left").where(linkable).select("id", "hash", F.col("s1").alias("node"))
    likely = texts.join(likely, ["id", "hash"]).select("node", "id", "text").dropDuplicates(["node"]).checkpoint()
    groups = components(_shared_lists(_rare_shingles(likely, shingle_words, percent, buckets), buckets)).checkpoint()
    links = _verified(groups, likely, shingle_words, percent, block_sets, 8 * buckets)
    # An id with several texts ties their sets.
    several = held.groupBy("id").agg(F.min("s1").alias("low"), F.max("s1").alias("high")).where("low < high").select(F.col("id").alias("a"))
    tied = held.join(several, held["id"] == several["a"]).select("a", "n", "s1", "s2").join(sets, ["n", "s1", "s2"])
    links = links.union(tied.select("a", F.col("id").alias("b")))
    linked = components(links)
    labels = sets.join(linked, sets["id"] == linked["node"], "left").select(
        "n", "s1", "s2", F.coalesce("component", "id").alias("component_id")
    )
    own = described.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "n", "s1", "s2")
    found = own.join(labels, ["n", "s1", "s2"], "left")
    label = F.when(F.col(id_col).isNotNull(), F.coalesce("component_id", id_col))
    return found.select(id_col, "n_shingles", label.alias("component_id"))


def _shingles(text: bytes | None, size: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    words = (text or b"").lower().split()  # bytes.lower() changes A-Z only
    return np.unique(windows(hash_words(words), min(size, len(words)))) if words else np.empty(0, np.uint64)


def _digest(shingles: np.ndarray, salt: np.uint64) -> int:
    return int(mix(shingles ^ salt).sum(dtype=np.uint64).view(np.int64))


def _own_shingles(texts: DataFrame, shingle_words: int, buckets: int) -> DataFrame:
    """How many shingles no other set has: (digest of the set, own), for sets with at least one.

    Only half of all shingles are looked at, by their hash, so own is a lower
    bound. Rows are packed: one per task, or bucket, and range of hashes.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (_shingles(t, shingle_words) for t in texts_of(batch.column(1)))
            sets = {_digest(s, np.uint64(0)): s[(s & _HALF_OF_ALL) != 0] for s in found}
            shingles = np.concatenate([*sets.values(), np.empty(0, np.uint64)])
            holders = np.repeat(np.array(list(sets), np.int64), [len(s) for s in sets.values()])
            # Two holders show that a shingle is shared, so a common one leaves the batch only twice.
            order = np.argsort(shingles, kind="stable")
            third = np.zeros(len(order), bool)
            third[2:] = shingles[order[2:]] == shingles[order[:-2]]
            few = np.sort(order[~third])
            shingles, holders = shingles[few], holders[few]
            yield _packed(shingles, shingles.astype(np.uint32), holders, buckets)

    def meet(table: pa.Table) -> pa.Table:
        shingles, holders = _unpacked(table, np.uint32)
        order = np.lexsort((holders, shingles))
        shingles, holders = shingles[order], holders[order]
        new = np.concatenate(([True], shingles[1:] != shingles[:-1]))
        last = np.append(np.flatnonzero(new)[1:], len(new)) - 1
        single = holders[new] == holders[last]  # equal sets in several tasks are one holder
        sets, counts = np.unique(holders[new][single], return_counts=True)
        return pa.Table.from_batches([_packed(sets.view(np.uint64), counts.astype(np.uint32), sets, buckets)])

    def add(table: pa.Table) -> pa.Table:
        counts, holders = _unpacked(table, np.uint32)
        sets, place = np.unique(holders, return_inverse=True)
        own = np.bincount(place, counts, len(sets)).astype(np.int64)
        return pa.table({"digest": pa.array(sets, pa.int64()), "own": pa.array(own, pa.int64())})

    schema = "bucket int, items binary, holders binary"
    met = texts.where("id IS NOT NULL").mapInArrow(send, schema).groupBy("bucket").applyInArrow(meet, schema)
    return met.groupBy("bucket").applyInArrow(add, "digest bigint, own bigint")


def _rare_shingles(sets: DataFrame, shingle_words: int, percent: int, buckets: int) -> DataFrame:
    """The shingles under which each set is indexed: (id, keys), where id is the set's node.

    All sets order their shingles alike, from the rarest to the most common.
    A linked set has all but `percent` / 100 of a set's shingles, so one more
    than it can miss are enough to meet it.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_shingles(t, shingle_words) for t in texts_of(batch.column(1))]
            shingles = np.concatenate([*found, np.empty(0, np.uint64)])
            yield _packed(shingles, shingles, np.repeat(batch.column(0).to_numpy(), [len(s) for s in found]), buckets)

    def count(table: pa.Table) -> pa.Table:
        shingles, holders = _unpacked(table, np.uint64)
        _, place, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        rarity = np.minimum(counts, 0xFFFF).astype(np.uint64)[place] << np.uint64(48)
        return pa.Table.from_batches([_packed(holders.view(np.uint64), rarity | shingles >> np.uint64(16), holders, buckets)])

    def choose(table: pa.Table) -> pa.Table:
        keys, holders = _unpacked(table, np.uint64)
        order = np.lexsort((keys, holders))
        keys, holders = keys[order], holders[order]
        nodes, starts, sizes = np.unique(holders, return_index=True, return_counts=True)
        chosen = [mix(keys[a : a + n * (100 - percent) // 100 + 1]).tobytes() for a, n in zip(starts, sizes)]
        return pa.table({"id": pa.array(nodes, pa.int64()), "keys": pa.array(chosen, pa.binary())})

    schema = "bucket int, items binary, holders binary"
    counted = sets.select("node", "text").mapInArrow(send, schema).groupBy("bucket").applyInArrow(count, schema)
    return counted.groupBy("bucket").applyInArrow(choose, "id bigint, keys binary").checkpoint()


def _packed(hashes: np.ndarray, items: np.ndarray, holders: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Items and their holders, one row for each range of hashes that has some."""
    order = np.argsort(hashes, kind="stable")
    cuts = slices_of(hashes[order], buckets)
    full = np.flatnonzero(np.diff(cuts))
    parts = [np.sort(order[cuts[b] : cuts[b + 1]]) for b in full]  # runs of equal holders compress well
    return pa.record_batch({
        "bucket": pa.array(full, pa.int32()),
        "items": pa.array([items[at].tobytes() for at in parts], pa.binary()),
        "holders": pa.array([holders[at].tobytes() for at in parts], pa.binary()),
    })


def _unpacked(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All items and holders of packed rows."""
    join = lambda name, dtype: np.concatenate([np.frombuffer(x, dtype) for x in table[name].to_pylist()])
    return join("items", kind), join("holders", np.int64)


def _first_of_key(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys with their ids, and for every entry the smallest id of its key."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys, ids, np.repeat(ids[starts], np.diff(np.append(starts, len(keys))))


def _ties(ids: np.ndarray, firsts: np.ndarray) -> pa.RecordBatch:
    """Distinct (id, smallest id of its list) pairs."""
    pairs = np.unique(np.stack([ids, firsts], 1)[ids != firsts], axis=0)
    return pa.record_batch({"a": pa.array(pairs[:, 0], pa.int64()), "b": pa.array(pairs[:, 1], pa.int64())})


def _shared_lists(sets: DataFrame, buckets: int) -> DataFrame:
    """Ties (a, b) between sets on a common list and the first set on it.

    A task first ties the sets it holds itself and sends on only the first set
    of each list, so a list reaches a bucket once per task, however long it is.
    """

    def entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = [np.frombuffer(k, np.uint64) for k in batch.column(1).to_pylist()]
        ids = np.repeat(batch.column(0).to_numpy(), [len(k) for k in found])
        return _first_of_key(np.concatenate([*found, np.empty(0, np.uint64)]), ids)

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _ties(*entries(batch)[1:])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, ids, firsts = entries(batch)
            own = np.concatenate(([True], keys[1:] != keys[:-1]))
            keys, firsts = keys[own], firsts[own]
            cuts = slices_of(keys, buckets)
            full = np.flatnonzero(np.diff(cuts))
            # Within a bucket the entries go by id, because runs of equal ids compress well.
            by_id = [cuts[b] + np.argsort(firsts[cuts[b] : cuts[b + 1]], kind="stable") for b in full]
            yield pa.record_batch({
                "bucket": pa.array(full, pa.int32()),
                "keys": pa.array([keys[at].tobytes() for at in by_id], pa.binary()),
                "ids": pa.array([firsts[at].tobytes() for at in by_id], pa.binary()),
            })

    def meet(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()])
        ids = np.concatenate([np.frombuffer(x, np.int64) for x in table["ids"].to_pylist()])
        return pa.Table.from_batches([_ties(*_first_of_key(keys, ids)[1:])])

    listed = sets.select("id", "keys")
    sent = listed.mapInArrow(send, "bucket int, keys binary, ids binary").groupBy("bucket")
    return listed.mapInArrow(tie, "a bigint, b bigint").union(sent.applyInArrow(meet, "a bigint, b bigint"))


def _verified(
    groups: DataFrame, sets: DataFrame, shingle_words: int, percent: int, block_sets: int, tasks: int
) -> DataFrame:
    """Links (a, b) that connect exactly the sets of each group that true links connect."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block_sets).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = groups.join(sizes, "component").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.struct("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    rows = placed.join(sets, "node").select(
        F.pmod(F.xxhash64(cell), F.lit(tasks)).alias("task"), F.to_json(cell).alias("cell"), F.col("own"), "id", "text"
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("id", "ascending")])
        cells = table["cell"].to_pylist()
        ids, own = table["id"].to_numpy(), table["own"].to_numpy()
        starts = [i for i in range(len(cells)) if not i or cells[i] != cells[i - 1]] + [len(cells)]
        found: list[tuple[int, int]] = []
        for a, b in zip(starts[:-1], starts[1:]):
            sets = [_shingles(t, shingle_words) for t in texts_of(table["text"].slice(a, b - a))]
            found += [(int(ids[a + i]), int(ids[a + j])) for i, j in _links(sets, own[a:b], percent)]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    return rows.groupBy("task").applyInArrow(compare, "a bigint, b bigint")


def _links(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Linked pairs that connect the components of the sets; with two sides, only pairs across count."""
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    shingles, held = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    held = [held[e - n : e] for e, n in zip(ends, sizes)]
    owners = np.repeat(np.arange(m), sizes)[np.argsort(np.concatenate(held), kind="stable")]
    stops = np.cumsum(np.bincount(np.concatenate(held), minlength=len(shingles)))
    starts = np.concatenate(([0], stops[:-1]))

    def listed(items: np.ndarray) -> np.ndarray:
        """How many of `items` each set holds."""
        if not len(items):
            return np.zeros(m, np.int64)
        return np.bincount(np.concatenate([owners[starts[t] : stops[t]] for t in items]), minlength=m)

    two_sided = side.min() != side.max()
    label, done, links = np.arange(m), np.zeros(m, bool), []
    spread = np.array([(stops[h] - starts[h]).sum() for h in held])
    present = np.zeros(len(shingles), bool)

    def settle(i: int, overlap: np.ndarray) -> None:
        """Join set i with all it links to."""
        done[i] = True
        linked = overlap * 100 >= percent * (sizes[i] + sizes - overlap)
        if two_sided:
            linked &= side != side[i]
        for j in np.flatnonzero(linked & (label != label[i])):
            if label[j] != label[i]:
                links.append((i, int(j)))
                label[label == label[j]] = label[i]

    def needed(i: int) -> bool:
        """Whether a set that could still link with i is outside its component."""
        return bool((~done & (label != label[i])).any())

    for pivot in np.argsort(-spread, kind="stable"):  # sets that share most with others come first
        if done[pivot] or not needed(pivot):
            continue
        overlap = listed(held[pivot])
        settle(pivot, overlap)
        near = np.flatnonzero(~done & (overlap * 100 >= 60 * (sizes[pivot] + sizes - overlap)))
        near = near[np.argsort(label[near] == label[pivot], kind="stable")]  # the pivot's component last: it may be skipped
        for i in near:
            if not needed(i):
                continue
            present[held[i]] = True
            lost = held[pivot][~present[held[pivot]]]
            present[held[i]] = False
            present[held[pivot]] = True
            gained = held[i][~present[held[i]]]
            present[held[pivot]] = False
            settle(i, overlap - listed(lost) + listed(gained))
    return links
