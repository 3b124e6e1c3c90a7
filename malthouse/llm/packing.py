"""Sequence packing: concatenate all tokenised documents and cut the stream into fixed windows.

Every document is tokenised once and kept as a checkpoint, with its partition and
the tokens before it there. Token totals per partition give each partition its
offset in the stream. The cuts then follow from arithmetic on each row alone,
so no task sees more than its own documents and only the last sequence is short.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from malthouse.llm.text import kept_by_worker, texts_of
from malthouse.shipping import ship_by_value
from malthouse.workspace import checkpoint_root

ship_by_value(__name__)

_MEMO_BYTES = 96 << 20  # words and ids that a process remembers; beyond it starts afresh
_ENTRY_BYTES = 150  # what an entry of that memory takes besides them
_LATIN = 0x250  # code points below are Latin letters, digits and signs
_DOCS_PER_BATCH = 256  # documents whose pieces leave a task together


def pack_documents(
    docs: DataFrame, tokenizer_json: str, sequence_tokens: int = 2048, end_id: int = 1,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Cut the concatenated token stream of all documents into sequences of `sequence_tokens`.

    `tokenizer_json` is the content of a tokenizer file. It must treat white
    space only as a separator, because words are encoded one by one and
    remembered. Every document ends with `end_id`. Returns one row per piece of
    a document in a sequence: the id, start (its document's tokens before it),
    length, ids (binary, little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset (tokens before it in its sequence).

    Null and empty texts are a lone `end_id`. Repeated rows are packed as often
    as they occur, rows without an id keep a null id, and an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)

    dtype, version = id_dtype(tokenizer_json), xxh3_64_hexdigest(tokenizer_json)
    end = dtype.type(end_id).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = kept_by_worker("packing", version, lambda: WordEncoder(tokenizer_json, dtype)), 0
        for batch in batches:
            for part in (batch.slice(i, _DOCS_PER_BATCH) for i in range(0, batch.num_rows, _DOCS_PER_BATCH)):
                ids = [encoder.encode(t) + end for t in texts_of(part.column(1))]
                tokens = np.array([len(x) // dtype.itemsize for x in ids], np.int64)
                yield pa.record_batch({
                    "id": part.column(0), "before": total + np.cumsum(tokens) - tokens, "tokens": tokens,
                    "ids": pa.array(ids, pa.binary()),
                })
                total += int(tokens.sum())

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    encoded = source.mapInArrow(encode, f"id {id_type}, before bigint, tokens bigint, ids binary")
    encoded = encoded.withColumn("part", F.spark_partition_id()).checkpoint()
    totals = dict(encoded.groupBy("part").agg(F.sum("tokens")).collect())
    offsets, total = {}, 0
    for part in sorted(totals):
        offsets[part] = total
        total += totals[part]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, _DOCS_PER_BATCH) for i in range(0, batch.num_rows, _DOCS_PER_BATCH)):
                lengths = part.column(2).to_numpy()
                begins = part.column(1).to_numpy() + np.array([offsets[p] for p in part.column(4).to_pylist()], np.int64)
                first, last = begins // sequence_tokens, (begins + lengths - 1) // sequence_tokens
                pieces = last - first + 1
                doc = np.repeat(np.arange(len(lengths)), pieces)
                sequence = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                low = np.maximum(sequence * sequence_tokens, begins[doc])
                high = np.minimum((sequence + 1) * sequence_tokens, begins[doc] + lengths[doc])
                start = low - begins[doc]
                wide = [np.frombuffer(x, dtype).astype("<u4") for x in part.column(3).to_pylist()]
                yield pa.record_batch({
                    "id": part.column(0).take(pa.array(doc)),
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array(high - low, pa.int64()),
                    "ids": pa.array([wide[d][s : s + n].tobytes() for d, s, n in zip(doc, start, high - low)], pa.binary()),
                    "doc_tokens": pa.array(lengths[doc], pa.int64()),
                    "sequence_id": pa.array(sequence, pa.int64()),
                    "offset": pa.array(low - sequence * sequence_tokens, pa.int64()),
                })

    columns = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return encoded.mapInArrow(cut, f"id {id_type}, {columns}").withColumnRenamed("id", id_col)


class WordEncoder:
    """Encodes texts word by word with a memory of the words seen so far.

    A word that is new takes the tokenizer's own steps. Words of Latin letters,
    with or without a final full stop or comma, skip the search for pieces: letters stay together.
    """

    def __init__(self, tokenizer_json: str, dtype: np.dtype):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.code = "H" if dtype.itemsize == 2 else "I"
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {ord(c): "".join(p for p, _ in split(c)) for c in map(chr, range(_LATIN)) if c.isalpha()}
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def encode(self, text: bytes | None) -> bytes:
        """The text's ids as packed integers of `dtype`."""
        words = (text or b"").split()
        if self.size > _MEMO_BYTES:
            self.known, self.size = {}, 0
        new = {w for w in words if w not in self.known}
        if new:
            self._learn(list(new))
            self.size += sum(_ENTRY_BYTES + len(w) + len(self.known[w]) for w in new)
        return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: list[bytes]) -> None:
        model, split = self.tokenizer.model, self.tokenizer.pre_tokenizer.pre_tokenize_str
        texts = [w.decode() for w in words]
        normal = self.tokenizer.normalizer.normalize_str("\n".join(texts)).split(" ")
        if len(normal) != len(texts):  # white space other than ASCII inside a word
            normal = [self.tokenizer.normalizer.normalize_str(t) for t in texts]
        pack = lambda pieces: array(self.code, [t.id for p in pieces for t in model.tokenize(p)]).tobytes()
        for word, text, plain in zip(words, texts, normal):
            if self.special.search(text):
                self.known[word] = array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
                continue
            stem, end = (plain[:-1], plain[-1]) if plain[-1:] in (".", ",") else (plain, "")
            if not stem.isalpha() or ord(max(stem)) >= _LATIN:
                self.known[word] = pack(p for p, _ in split(plain))
                continue
            key = stem.encode()
            ids = self.known.get(key)
            if ids is None:
                ids = self.known[key] = pack([stem.translate(self.letters)])
            self.known[word] = ids + pack([end]) if end else ids


def id_dtype(tokenizer_json: str) -> np.dtype:
    """The smallest integer type that holds the tokenizer's ids, by the largest `"word": id` in the file."""
    most = max(map(int, re.findall(r'":\s*(\d+)', tokenizer_json)), default=0)
    return np.dtype("<u2") if most < 1 << 16 else np.dtype("<u4")
