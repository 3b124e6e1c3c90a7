"""Quality rules: per-document checks and lines that too many documents of a host share.

Menus, notices and other page furniture repeat across a host's documents. Lines
are hashed after normalisation and counted by the distinct documents of the
host that have them. Copies of one document would make all of its lines look
like furniture, so a group of near copies counts as one document. Documents that
agree on a few minimum shingle hashes are tied if about half of all their minimum
hashes agree: two copies that have 80 % in common with one original have at least
60 % in common, while pages that share a menu have less than half, unless the
menu is two thirds of each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from malthouse.llm.text import free_name, hash_words, mix, texts_of, windows
from malthouse.operators.linkage import components
from malthouse.shipping import ship_by_value
from malthouse.workspace import checkpoint_root

ship_by_value(__name__)

_NUMBER = re.compile(rb"[0-9]+")
_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\r\x0b\x0c"
_WINDOW = 5  # words of a repeated window and of a shingle
_BANDS, _BAND = 24, 4  # with 80 % in common, 3 of a million pairs agree on no band
_FACTORS = mix(np.arange(1, _BANDS * _BAND + 1, dtype=np.uint64)) | np.uint64(1)


def line_verdicts(
    docs: DataFrame, most_documents: int = 20, most_share: float = 0.04, least_left: float = 0.3,
    id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
) -> DataFrame:
    """Judge every document by its own text and by the lines it shares with others of its host.

    Returns one row per input row: the id, text_hash (xxhash64 of the text),
    n_words, word_chars, n_symbols, n_dup_lines (equal to an earlier line),
    n_repeat_words (words in 5-word windows that occur twice or more in the text),
    base_failed (under 10 words, or over 20 % of them repeated), kept (not base_failed,
    and at least `least_left` of the words are outside shared lines), n_shared_words
    (in lines that more than `most_documents` distinct documents of the host have,
    and more than `most_share` of all it has) and shared_lines (their hashes).

    Null and empty texts have no words and fail. Documents without a host form one
    host. Repeated rows are each judged and count as one document.
    """
    checkpoint_root(docs.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_description(t) for t in texts_of(batch.column(2))]
            columns = {name: pa.array([f[i] for f in found], kind) for i, (name, kind) in enumerate(_DESCRIBED)}
            yield pa.record_batch({"id": batch.column(0), "host": batch.column(1), **columns, "text_hash": batch.column(3)})

    source = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.concat(F.lit("h"), F.col(host_col)), F.lit("none")).alias("host"),
        F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"),
    )
    schema = (
        f"id {source.schema['id'].dataType.simpleString()}, host string, n_words bigint, word_chars bigint, n_symbols bigint, "
        "n_dup_lines bigint, n_repeat_words bigint, bands array<bigint>, sketch binary, lines array<bigint>, line_words array<int>, text_hash bigint"
    )
    described = source.mapInArrow(describe, schema).checkpoint().withColumn("row", F.monotonically_increasing_id())

    # Near copies are tied to the smallest row that shares a band with them, and all that ties connect is one document.
    banded = described.select("row", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first < last").checkpoint()
    pairs = banded.join(shared, "band").where("first < row").select("row", "first").distinct()
    sketches = described.select("row", "sketch")
    firsts = sketches.select(F.col("row").alias("first"), F.col("sketch").alias("other"))
    ties = pairs.join(sketches, "row").join(firsts, "first").select("row", "first", "sketch", "other").mapInArrow(_alike, "a bigint, b bigint")
    copies = components(ties).select(F.col("node").alias("row"), "component")
    lined = described.join(copies, "row", "left").select(
        "row", "host", F.coalesce("component", "row").alias("document"), F.explode(F.arrays_zip("lines", "line_words")).alias("line")
    ).select("row", "host", "document", F.col("line.lines").alias("line"), F.col("line.line_words").alias("words")).checkpoint()
    # Ordinary lines recur too, the more often the larger a host is.
    large = lined.groupBy("host").agg((most_share * F.count_distinct("document")).alias("limit")).where(F.col("limit") > most_documents)
    frequent = (
        lined.groupBy("host", "line").agg(F.count_distinct("document").alias("documents")).where(F.col("documents") > most_documents)
        .join(large, "host", "left").where("limit IS NULL OR documents > limit").select("host", "line").checkpoint()
    )
    hit = lined.join(frequent, ["host", "line"]).groupBy("row").agg(
        F.sum("words").alias("n_shared_words"), F.collect_set("line").alias("shared_lines")
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    n_shared = F.coalesce("n_shared_words", F.lit(0)).cast("bigint")
    kept = ~failed & (F.col("n_words") - n_shared >= least_left * F.col("n_words"))
    return described.join(hit, "row", "left").select(
        F.col("id").alias(id_col), "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), kept.alias("kept"), n_shared.alias("n_shared_words"), "shared_lines",
    )


def drop_shared_lines(docs: DataFrame, verdicts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The kept documents without their shared lines, in the columns of `docs`.

    `verdicts` comes from line_verdicts over the same documents. Texts without shared lines stay as they are.
    """
    gone = free_name("gone", docs)
    judged = verdicts.where("kept").select(
        F.col(id_col).alias("judged_id"), F.col("text_hash").alias("judged_hash"), F.col("shared_lines").alias(gone)
    ).dropDuplicates(["judged_id", "judged_hash"])
    same = docs[id_col].eqNullSafe(judged["judged_id"]) & (F.xxhash64(docs[text_col]) == judged["judged_hash"])
    joined = docs.join(judged, same).select(*[docs[f"`{c}`"] for c in docs.columns], gone)

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            lists = batch.column(batch.schema.get_field_index(gone)).to_pylist()
            texts = [_without_lines(t, set(g)) if g else t for t, g in zip(texts_of(batch.column(at)), lists)]
            columns = [*batch.columns[:at], pa.array(texts, pa.binary()).cast(pa.string()), *batch.columns[at + 1 :]]
            yield pa.RecordBatch.from_arrays(columns[:-1], names=batch.schema.names[:-1])

    return joined.mapInArrow(drop, docs.schema)


_DESCRIBED = [
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()), ("bands", pa.list_(pa.int64())), ("sketch", pa.binary()), ("lines", pa.list_(pa.int64())), ("line_words", pa.list_(pa.int32())),
]


def _line_hash(words: list[bytes]) -> int:
    """Of a line with A-Z lower-cased, all numbers alike and single spaces."""
    return xxh3_64_intdigest(_NUMBER.sub(b"0", b" ".join(words).lower())) - (1 << 63)


def _description(text: bytes | None) -> tuple:
    text = text or b""
    words = text.split()
    n = len(words)
    solid = text.translate(None, _SPACES)
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    seen, repeated, lines = set(), 0, {}
    for line in text.split(b"\n"):
        own = line.split()
        if not own:
            continue
        repeated += line in seen
        seen.add(line)
        key = _line_hash(own)
        lines[key] = lines.get(key, 0) + len(own)
    hashes = hash_words(words)
    found = windows(hashes, _WINDOW)
    shingles, place, counts = np.unique(found, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[place] > 1)
    edge = np.zeros(n + 1, np.int64)
    edge[starts] += 1
    np.subtract.at(edge, starts + _WINDOW, 1)
    if n and not len(shingles):
        shingles = windows(hashes, n)
    lows = np.array([(shingles * f).min() for f in _FACTORS] if n else [], np.uint64)
    # Each band starts at another factor, so equal values mean the same band.
    bands = mix((mix(lows) * _FACTORS[: len(lows)]).reshape(-1, _BAND).sum(1, dtype=np.uint64)).view(np.int64)
    return (
        n, len(solid.decode()), symbols, repeated, int((np.cumsum(edge[:n]) > 0).sum()), bands, mix(lows).astype(np.uint8).tobytes(),
        list(lines), list(lines.values()),
    )


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (row, first) of which at least half of the minimum hashes agree."""
    for batch in batches:
        one, other = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, len(_FACTORS)) for i in (2, 3))
        near = pa.array(2 * (one == other).sum(1) >= len(_FACTORS))
        yield pa.record_batch({"a": batch.column(0).filter(near), "b": batch.column(1).filter(near)})


def _without_lines(text: bytes, gone: set[int]) -> bytes:
    return b"\n".join(line for line in text.split(b"\n") if not (own := line.split()) or _line_hash(own) not in gone)
