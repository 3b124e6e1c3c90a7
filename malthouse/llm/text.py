"""Words, hashed words and word windows: the shared text primitives of the operators.

A word is a maximal run of characters other than ASCII white space, which is
what bytes.split() returns. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from malthouse.shipping import ship_by_value

ship_by_value(__name__)

#: The separators between words, as a regular expression for Spark's functions.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def texts_of(column: pa.ChunkedArray | pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of a string column, None for nulls."""
    return column.cast(pa.large_binary()).to_pylist()


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough to turn into Python objects."""
    for batch in batches:
        yield from (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums and high bits of them are well spread."""
    values = (values ^ (values >> _HALF)) * _MIX
    return (values ^ (values >> _HALF)) * _MIX


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for every run of `size` consecutive words; empty when there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total *= _STEP
        total += hashes[i : i + n]
    return mix(total)


def slices_of(sorted_hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each of `buckets` equal hash ranges starts in a sorted array, with the end appended."""
    starts = np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)
    return np.append(np.searchsorted(sorted_hashes, starts), len(sorted_hashes))


def free_name(base: str, df: DataFrame) -> str:
    """A column name that `df` does not use yet, whatever its letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def without(df: DataFrame, added: list[str]) -> DataFrame:
    """`df` without columns that an operator is about to add, so the added ones win."""
    names = {c.lower() for c in added}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in names])


def kept_by_worker(name: str, version: str, make: Callable[[], Any]) -> Any:
    """What make() returned when this Python process first needed `version`.

    A process serves many tasks one after the other, and code that was shipped by value
    starts each of them with fresh globals. Only the latest version of a name is kept.
    """
    memory = sys.modules.setdefault("kept_by_worker", ModuleType("kept_by_worker")).__dict__
    if memory.get(name, ("",))[0] != version:
        memory.pop(name, None)
        memory[name] = (version, make())
    return memory[name][1]
