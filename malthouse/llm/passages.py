"""Substring dedup: remove passages that an earlier document already has.

The reference of a document is every document with a smaller id, so it is as
large as the corpus and no index of it can be broadcast. The corpus is instead
cut into shards of neighbouring ids. Each shard sends the hashes of its
distinct word windows to buckets by hash range, a bucket finds out which of
them an earlier shard has, and answers with one bit per window. Within a shard
the first document with a window owns it.

A window that a third of all documents share costs one entry per shard, not
one per document, so neither a bucket nor a shard grows with the number of copies.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from malthouse.llm.text import free_name, hash_words, slices_of, texts_of, windows, without
from malthouse.shipping import ship_by_value

ship_by_value(__name__)

_LAST = 2**63 - 1
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, id_col: str = "doc_id", text_col: str = "text", shard_bytes: int = 8 << 20
) -> DataFrame:
    """Drop from every text the passages of `min_words` or more words that a smaller id also has.

    A window of `min_words` consecutive words is repeated when the same words
    stand in a row in a document with a smaller id; every word of a repeated
    window goes. Windows are judged on the input texts. Returns the input
    columns, the text without those passages (the white space between kept
    words stays), and n_words and n_removed, which replace columns of that name.

    Null texts stay null and have no words. Rows with the same id are one
    document: they take nothing from each other. Rows without an id come after
    all others and count as one document. `shard_bytes` is the text held by
    one task; a longer text is a shard of its own.
    """
    docs = without(docs, ["n_words", "n_removed"])
    rank, shard = free_name("rank", docs), free_name("shard", docs)
    ranked = docs.withColumn(rank, F.coalesce(F.col(id_col).cast("bigint"), F.lit(_LAST)))
    bounds = _shard_bounds(ranked, rank, text_col, shard_bytes)
    # Both passes over the texts read this one exchange.
    ranked = ranked.withColumn(shard, _position(F.col(rank), bounds)).repartition(F.col(shard))
    buckets = len(bounds) + 1

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        distinct = np.unique(_windows_of(texts_of(table[text_col]), min_words)[0])
        cuts = slices_of(distinct, buckets)
        full = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "bucket": pa.array(full, pa.int32()),
            "shard": pa.array([key[0].as_py()] * len(full), pa.int32()),
            "hashes": pa.array([distinct[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("shard")
        parts = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")  # equal hashes stay in the order of their shards
        seen = np.zeros(len(hashes), bool)
        seen[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
        bits = np.split(seen, np.cumsum([len(p) for p in parts])[:-1])
        hit = [i for i, b in enumerate(bits) if b.any()]
        return pa.table({
            "shard": table["shard"].take(pa.array(hit, pa.int64())).combine_chunks(),
            "bucket": table["bucket"].take(pa.array(hit, pa.int64())).combine_chunks(),
            "seen": pa.array([np.packbits(bits[i]).tobytes() for i in hit], pa.binary()),
        })

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        left = left.sort_by(rank)
        texts = texts_of(left[text_col])
        found, counts = _windows_of(texts, min_words)
        distinct = np.unique(found)
        known = np.zeros(len(distinct), bool)
        cuts = slices_of(distinct, buckets)
        for b, bits in zip(right["bucket"].to_pylist(), right["seen"].to_pylist()):
            known[cuts[b] : cuts[b + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=cuts[b + 1] - cuts[b])
        ids = np.repeat(left[rank].to_numpy(), np.maximum(counts - min_words + 1, 0))
        place = np.searchsorted(distinct, found)
        owner = np.empty(len(distinct), np.int64)
        owner[place[::-1]] = ids[::-1]  # the first document with the window is written last
        repeated = known[place] | (owner[place] < ids)
        removed, kept, at = [], [], 0
        for text, n in zip(texts, counts):
            flags = repeated[at : at + max(n - min_words + 1, 0)]
            at += len(flags)
            text, gone = _without_windows(text, n, np.flatnonzero(flags), min_words)
            kept.append(text)
            removed.append(gone)
        out = left.drop_columns([rank, shard])
        out = out.set_column(out.column_names.index(text_col), text_col, pa.array(kept, pa.binary()).cast(pa.string()))
        return out.append_column("n_words", pa.array(counts, pa.int64())).append_column("n_removed", pa.array(removed, pa.int64()))

    asked = ranked.groupBy(shard).applyInArrow(ask, "bucket int, shard int, hashes binary")
    answers = asked.groupBy("bucket").applyInArrow(answer, "shard int, bucket int, seen binary")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return ranked.groupBy(shard).cogroup(answers.groupBy("shard")).applyInArrow(cut, schema)


def _windows_of(texts: list[bytes | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The window hashes of all texts in a row, and each text's number of words."""
    found, counts = [np.empty(0, np.uint64)], []
    for text in texts:
        words = (text or b"").split()
        counts.append(len(words))
        found.append(windows(hash_words(words), size))
    return np.concatenate(found), np.array(counts, np.int64)


def _without_windows(text: bytes | None, n: int, starts: np.ndarray, size: int) -> tuple[bytes | None, int]:
    """The text without the words of the windows at `starts`, and how many words went."""
    if not len(starts):
        return text, 0
    edge = np.zeros(n + 1, np.int64)
    edge[starts] += 1
    edge[starts + size] -= 1
    gone = np.cumsum(edge[:n]) > 0
    turns = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False]))))
    begins = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    parts, at = [], 0
    for a, b in zip(turns[::2], turns[1::2]):
        parts.append(text[at : begins[a]])
        at = begins[b]
    return b"".join(parts) + text[at:], int(gone.sum())


def _shard_bounds(docs: DataFrame, rank: str, text_col: str, shard_bytes: int) -> list[int]:
    """Ids that part the documents into runs of about `shard_bytes` of text."""
    unit = max(shard_bytes // 64, 1)
    weighed = docs.select(F.col(rank).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).alias("bytes"))
    total = weighed.agg(F.sum("bytes")).first()[0] or 0
    shards = -(-total // shard_bytes)
    if shards < 2:
        return []
    # A long text counts once for every unit of its length.
    units = weighed.select("id", F.explode(F.sequence(F.lit(0), F.expr(f"int(bytes div {unit})"))))
    cuts = units.approxQuantile("id", [i / shards for i in range(1, shards)], 1 / (8 * shards))
    return sorted({int(c) for c in cuts})


def _position(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds are at most `value`, by binary search."""
    if not bounds:
        return F.lit(0)
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(bounds).bit_length()))])
    held = F.lit(bounds).cast("array<bigint>")
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.try_element_at(held, at + step) <= value, at + step).otherwise(at))
