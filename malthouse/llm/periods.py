"""Periodic runs: stretches of a text that repeat the same words again and again.

Suffixes of a text are united in the order of their longest common prefixes (LCP),
longest first. Each class keeps its positions in order. Where a union makes two
positions neighbours whose distance the common prefix covers, the words between
them repeat: they seed a run. Every run of the text is found this way, exactly once.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from malthouse.llm.text import mix, small_batches, texts_of, windows
from malthouse.shipping import ship_by_value

ship_by_value(__name__)

_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def collapse_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find every text's periodic runs and keep only the first period of each.

    A run is a stretch of words whose smallest period is q (words q apart are the
    same), of at least `min_words` words and `min_repeats` (2 or more) periods, that
    no neighbouring word continues. Returns per row the id, runs (array of start,
    length and period in words, sorted by start and period) and collapsed: the
    words outside runs and those in the first period of all their runs, joined by one space.

    Null and empty texts have no runs and collapse to an empty text. Repeated rows
    are each answered, rows without an id keep a null id.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            runs, texts = zip(*(_collapse((t or b"").split(), min_words, min_repeats) for t in texts_of(batch.column(1))))
            yield pa.record_batch({
                "id": batch.column(0), "runs": pa.array(runs, _RUNS), "collapsed": pa.array(texts, pa.binary()).cast(pa.string()),
            })

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return source.mapInArrow(find, schema).withColumnRenamed("id", id_col)


def _collapse(words: list[bytes], min_words: int, min_repeats: int) -> tuple[list[dict[str, int]], bytes]:
    number: dict[bytes, int] = {}
    codes = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    runs = find_runs(codes, min_words, min_repeats)
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return [dict(zip(("start", "length", "period"), run)) for run in runs], b" ".join(words)


def find_runs(codes: np.ndarray, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a text given as word numbers."""
    # A run of period q has a common prefix of length - q words with itself, q words on.
    least = min(max(min_words - q, (min_repeats - 1) * q) for q in range(1, min_words + 1))
    seen = windows(mix(codes.astype(np.uint64) + np.uint64(1)), least)
    if len(np.unique(seen)) == len(seen):
        return []
    order, common = _suffixes(codes)
    edges = np.flatnonzero(common >= least)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    runs, class_of = [], {}
    for a, b, prefix in zip(order[edges].tolist(), order[edges + 1].tolist(), common[edges].tolist()):
        large, small = class_of.setdefault(a, [a]), class_of.setdefault(b, [b])
        if len(large) < len(small):
            large, small = small, large
        for position in small:
            insort(large, position)
            class_of[position] = large
        moved = set(small)
        for position in small:
            at = bisect_left(large, position)
            for left, right in ((at - 1, at), (at, at + 1)):
                if left < 0 or right == len(large) or large[left] in moved and large[right] in moved:
                    continue  # no neighbour, or the same one as before
                start, period = large[left], large[right] - large[left]
                starts_here = start == 0 or codes[start - 1] != codes[start + period - 1]
                if starts_here and prefix >= (min_repeats - 1) * period and prefix + period >= min_words:
                    runs.append((start, prefix + period, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in sorted order, and the common prefix of each with the next, by doubling."""
    n, ranks = len(codes), [codes]
    while ranks[-1].max() < n - 1:
        rank, size = ranks[-1], 1 << (len(ranks) - 1)
        behind = np.zeros(n, np.int64)
        behind[: n - size] = rank[size:] + 1
        ranks.append(np.unique(rank * (n + 1) + behind, return_inverse=True)[1])
    order = np.argsort(ranks[-1])
    first, second = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    for level in reversed(range(len(ranks))):
        padded = np.append(ranks[level], [-1])
        a, b = padded[np.minimum(first + common, n)], padded[np.minimum(second + common, n)]
        common += np.where((a == b) & (a >= 0), 1 << level, 0)
    return order, common
