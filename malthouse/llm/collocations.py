"""Phrases whose words stand together more often than chance, counted over a dictionary of chunks.

Prefix-free parsing cuts every text where two words in a row have a certain hash,
so a passage is cut alike wherever it occurs. Chunks overlap by the words of the
longest phrase but one, and equal chunks become one dictionary entry with its number
of occurrences. Phrases are counted inside the entries, weighted by that number; a
phrase belongs to the chunk that its first word stands in, so overlaps count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from malthouse.llm.text import hash_words, mix, small_batches, texts_of
from malthouse.shipping import ship_by_value
from malthouse.workspace import checkpoint_root, new_workdir

ship_by_value(__name__)

_BREAK = b"."  # stands for everything that phrases do not cross
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz .........")
_CHUNK_WORDS = 32  # of a chunk, on average
_FILTER_BITS = 1 << 25  # of the filter for frequent pairs: 4 MB, whatever the corpus
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mine_collocations(
    docs: DataFrame, min_count: int = 100, max_words: int = 5, limit: int = 2000, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The phrases of 2 to `max_words` words that stick together most, for each language.

    Texts are lower-cased (A-Z) and split at . , ; : ! ? and line breaks; phrases lie
    between these and occur at least `min_count` times (a). Cut in two, a phrase's parts
    occur l and r times by themselves, and n counts all words of the language: the cut with
    the lowest floor(1000 * a * n / (l * r)), the earliest if equal, gives the phrase its
    score. A phrase that never occurs outside a longer one of the list is left out. Returns
    lang, rank, phrase, a, l, r, n and score for each language's first `limit`
    phrases by score, then a (both descending), then phrase.

    Null and empty texts have no words, a null language is `und`, repeated rows count
    as often as they occur, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    source = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    chunks = source.mapInArrow(lambda batches: _parse(batches, max_words - 1), "lang string, own int, chunk binary")
    folder = new_workdir(spark, "collocations") + "/chunks"
    chunks.groupBy("lang", "own", "chunk").agg(F.count(F.lit(1)).alias("times")).write.option("compression", "zstd").parquet(folder)
    chunks = spark.read.parquet(folder)

    # No phrase is more frequent than the pairs in it. A filter of fixed size lets all phrases of frequent pairs through.
    keys = chunks.mapInArrow(_words_and_pairs, "key bigint, times bigint").groupBy("key").agg(F.sum("times").alias("times"))
    slot = F.col("key").bitwiseAND(F.lit(_FILTER_BITS - 1))
    frequent = keys.where(F.col("times") >= min_count).select(F.shiftright(slot, 6).alias("at"), F.expr(f"shiftleft(1L, int(key & 63))").alias("bit"))
    found = frequent.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(_FILTER_BITS // 64, np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    counted = chunks.mapInArrow(lambda batches: _phrases(batches, bits, max_words), "lang string, phrase string, words int, times bigint")
    counts = counted.groupBy("lang", "phrase", "words").agg(F.sum("times").alias("a")).where((F.col("a") >= min_count) | (F.col("words") == 0)).checkpoint()
    return _ranked(_scored(counts), limit)


def _scored(counts: DataFrame) -> DataFrame:
    """Phrases with the counts and score of their weakest cut, without those that only occur in longer ones."""
    phrases = counts.where("words > 1").select("lang", "phrase", "words", "a")
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    part = lambda phrase, times: counts.select("lang", F.col("phrase").alias(phrase), F.col("a").alias(times))
    totals = counts.where("words = 0").select("lang", F.col("a").alias("n"))
    exact = lambda *factors: " * ".join(f"cast({f} as decimal(19, 0))" for f in factors)
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    cuts = cuts.withColumn("score", F.expr(f"cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0)) div ({exact('l', 'r')})"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r", "n")).alias("cut"))

    split = F.split("phrase", " ")
    inner = F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> array_join(slice(w, i, m), ' '))))")
    covered = phrases.where("words > 2").withColumn("w", split).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    covered = covered.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = weakest.join(covered, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
    return alone.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def _ranked(scored: DataFrame, limit: int) -> DataFrame:
    """Each language's best phrases: first those of 64 parts of its phrases, then the best of these."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= limit)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") <= limit).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _parse(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[pa.RecordBatch]:
    """Cut texts into chunks: their language, the number of words of their own, and these with up to `overlap` more."""
    for batch in small_batches(batches):
        words, ends = [], [0]
        for text in texts_of(batch.column(1)):
            words += (text or b"").translate(_PLAIN).replace(_BREAK, b" . ").split()
            ends.append(len(words))
        hashes = _hashes(words)
        cut = mix(hashes[:-1] * _STEP + hashes[1:]) % np.uint64(_CHUNK_WORDS) == 0
        starts = np.unique(np.concatenate([np.flatnonzero(cut) + 1, np.array(ends)]))
        doc = np.searchsorted(ends, starts[:-1], side="right") - 1
        chunks = []
        for start, end, last in zip(starts[:-1].tolist(), starts[1:].tolist(), np.array(ends)[doc + 1].tolist()):
            more = words[end : min(end + overlap, last)]
            more = more[: more.index(_BREAK)] if _BREAK in more else more
            chunks.append(b" ".join(words[start:end] + more))
        yield pa.record_batch({
            "lang": batch.column(0).take(pa.array(doc)), "own": pa.array(np.diff(starts), pa.int32()), "chunk": pa.array(chunks, pa.binary()),
        })


def _hashes(words: list[bytes]) -> np.ndarray:
    """A hash for every word, computed once for equal ones."""
    number: dict[bytes, int] = {}
    codes = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    return hash_words(list(number))[codes]


class _Chunks:
    """A batch of chunks word by word, with a break after each chunk."""

    def __init__(self, batch: pa.RecordBatch):
        self.words, sizes = [], []
        for chunk in batch.column("chunk").to_pylist():
            found = chunk.split()
            self.words += found
            self.words.append(_BREAK)
            sizes.append(len(found) + 1)
        sizes = np.array(sizes)
        self.hashes = _hashes(self.words)
        self.usable = self.hashes != hash_words([_BREAK])[0]
        self.times = np.repeat(batch.column("times").to_numpy(), sizes)
        place = np.arange(len(self.words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.own = self.usable & (place < np.repeat(batch.column("own").to_numpy(), sizes))
        self.langs, lang = np.unique(batch.column("lang").to_numpy(zero_copy_only=False), return_inverse=True)
        self.lang = np.repeat(lang, sizes)
        seeds = hash_words([x.encode() for x in self.langs])
        self.single = mix(self.hashes + seeds[self.lang])

    def longer(self, keys: np.ndarray, size: int) -> np.ndarray:
        """Keys of the phrases of `size` words from the keys of those with one word less; 0 at the end of the batch."""
        following = np.zeros_like(keys)
        following[: len(keys) - size + 1] = mix(keys[: len(keys) - size + 1] * _STEP + self.hashes[size - 1 :])
        return following


def _words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of all single words and pairs, with their occurrences."""
    for batch in batches:
        c = _Chunks(batch)
        paired = c.own & np.append(c.usable[1:], False)
        keys = np.concatenate([c.single[c.own], c.longer(c.single, 2)[paired]])
        times = np.concatenate([c.times[c.own], c.times[paired]])
        order = np.argsort(keys)
        keys, first = np.unique(keys[order], return_index=True)
        totals = np.add.reduceat(times[order], first) if len(first) else times
        yield pa.record_batch({"key": pa.array(keys.view(np.int64)), "times": pa.array(totals, pa.int64())})


def _phrases(batches: Iterator[pa.RecordBatch], bits: np.ndarray, max_words: int) -> Iterator[pa.RecordBatch]:
    """Occurrences of all phrases whose words and pairs pass the filter; the empty phrase stands for all words."""
    def passes(keys: np.ndarray) -> np.ndarray:
        slots = keys & np.uint64(64 * len(bits) - 1)
        return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)

    for batch in batches:
        c = _Chunks(batch)
        totals = np.bincount(c.lang[c.own], c.times[c.own], len(c.langs)).astype(np.int64)
        found = [(c.langs, [""] * len(c.langs), np.zeros(len(c.langs), np.int32), totals)]
        keys, good = c.single, c.usable & passes(c.single)
        pairs = np.append(c.usable[:-1] & c.usable[1:], False) & passes(c.longer(c.single, 2))
        for size in range(1, max_words + 1):
            if size > 1:
                keys = c.longer(keys, size)
                good &= np.append(pairs[size - 2 :], np.zeros(size - 2, bool))
            at = np.flatnonzero(good & c.own)
            _, first, same = np.unique(keys[at], return_index=True, return_inverse=True)
            phrases = [b" ".join(c.words[i : i + size]).decode() for i in at[first].tolist()]
            times = np.bincount(same, c.times[at], len(first)).astype(np.int64)
            found.append((c.langs[c.lang[at[first]]], phrases, np.full(len(first), size, np.int32), times))
        lang, phrase, words, times = zip(*found)
        yield pa.record_batch({
            "lang": pa.array(np.concatenate(lang), pa.string()), "phrase": pa.array([p for part in phrase for p in part], pa.string()),
            "words": np.concatenate(words), "times": np.concatenate(times),
        })
