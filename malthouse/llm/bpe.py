"""Byte-level BPE for whole corpora: every distinct piece of text is encoded once, wherever it occurs.

Blocks of documents are split into pieces and written as numbers into each
block's own list of distinct pieces. The lists are dealt out by the pieces' hashes,
so equal pieces of all blocks meet and are encoded once; their ids return to the
blocks, which put them together by position. A block sends its pieces in as many
messages as there are shuffle partitions, and never more than it has pieces. Decoding looks every id up in the
vocabulary, whose size is fixed.
"""

from __future__ import annotations

import base64
import uuid
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_hexdigest

from malthouse.llm.text import hash_words, kept_by_worker, small_batches
from malthouse.shipping import ship_by_value
from malthouse.workspace import new_workdir

ship_by_value(__name__)

#: How byte-level BPE vocabularies of this kind split a text into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BETWEEN = b"\xff"  # never occurs in UTF-8
_EMPTY = np.empty(0, np.uint32)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The vocabulary of a rank file: each token's bytes (base64 in the file) and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


def encode_texts(
    docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text",
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Encode every text with the vocabulary of `rank_file` (the file's content), without special tokens.

    Returns one row per document: the id, ids (binary, little-endian unsigned
    32-bit) and n_tokens. In `pattern`, a space before another visible character
    must begin a piece. Texts are gathered into blocks of about `block_bytes`.

    Null and empty texts have no tokens. Repeated rows are each encoded, rows
    without an id keep a null id, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block(pattern)
        for batch in small_batches(batches):
            for key, text in zip(batch.column(0), batch.column(1).to_pylist()):
                block.add(key, text or "")
                if block.size >= block_bytes:
                    yield block.row(batch.schema.types[0], parts)
                    block = _Block(pattern)
        if block.keys:
            yield block.row(batch.schema.types[0], parts)

    source = docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["key"].dataType.simpleString()
    schema = f"keys array<{id_type}>, lengths binary, places binary, parts binary, pieces array<binary>"
    blocks = _bucketed(source.mapInArrow(split, schema).withColumn("block", F.monotonically_increasing_id()), parts)
    version = xxh3_64_hexdigest(rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = kept_by_worker("bpe", version, lambda: _piece_encoding(rank_file))
        known: dict[bytes, list[int]] = {}  # the pieces that were dealt to this task
        for batch in batches:
            for block, part, packed in zip(*batch.columns):
                pieces = _unpack_bytes(packed.as_py()).split(_BETWEEN)
                for piece in pieces:
                    if piece not in known:
                        known[piece] = encoding.encode_ordinary(piece.decode())
                ids = [known[piece] for piece in pieces]
                yield pa.record_batch({
                    "block": pa.array([block.as_py()], pa.int64()), "part": pa.array([part.as_py()], pa.int32()),
                    "counts": [_pack(map(len, ids))], "ids": [_pack(chain.from_iterable(ids))],
                })

    pieces = blocks.select("block", F.posexplode("pieces").alias("part", "packed")).where("packed IS NOT NULL")
    coded = pieces.repartition("part").mapInArrow(encode, "block bigint, part int, counts binary, ids binary")

    def put_together(block: pa.Table, coded: pa.Table) -> pa.Table:
        row = {name: block[name][0] for name in ("keys", "lengths", "places", "parts")}
        coded = coded.sort_by("part")
        counts = np.concatenate([_EMPTY, *map(_unpack, coded["counts"].to_pylist())]).astype(np.int64)
        ids = b"".join(_unpack(x).tobytes() for x in coded["ids"].to_pylist())
        ends = 4 * np.cumsum(counts)
        numbers = np.argsort(_unpack(row["parts"].as_py()), kind="stable")  # the pieces in the order in which they were sent
        piece = [b""] * len(numbers)
        for number, start, end in zip(numbers.tolist(), (ends - 4 * counts).tolist(), ends.tolist()):
            piece[number] = ids[start:end]
        places, lengths = _unpack(row["places"].as_py()), _unpack(row["lengths"].as_py()).astype(np.int64)
        texts = [b"".join(map(piece.__getitem__, places[end - n : end].tolist())) for n, end in zip(lengths, np.cumsum(lengths))]
        tokens = pa.array([len(t) // 4 for t in texts], pa.int64())
        return pa.table({"key": row["keys"].values, "ids": pa.array(texts, pa.binary()), "n_tokens": tokens})

    found = blocks.select("block", "keys", "lengths", "places", "parts").groupBy("block").cogroup(coded.groupBy("block")).applyInArrow(
        put_together, f"key {id_type}, ids binary, n_tokens bigint"
    )
    return found.withColumnRenamed("key", id_col)


def _bucketed(blocks: DataFrame, buckets: int) -> DataFrame:
    """Write the blocks to the shared folder in buckets, so that joining by block does not shuffle them."""
    spark, name = blocks.sparkSession, f"bpe_blocks_{uuid.uuid4().hex}"
    folder = new_workdir(spark, "bpe") + "/blocks"
    blocks.write.bucketBy(buckets, "block").option("path", folder).option("compression", "zstd").saveAsTable(name)
    written = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the catalog's entry; the files stay
    return written


def decode_tokens(encoded: DataFrame, rank_file: bytes, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids stand for, as binary column `name`; null ids give null."""
    version = xxh3_64_hexdigest(rank_file)
    schema = T.StructType([*encoded.drop(name).schema.fields, T.StructField(name, T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = kept_by_worker("bpe bytes", version, lambda: {rank: token for token, rank in read_ranks(rank_file).items()})
        for batch in small_batches(batches):
            texts = [
                None if ids is None else b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                for ids in batch.column(ids_col).to_pylist()
            ]
            kept = {c: batch.column(c) for c in schema.names if c != name}
            yield pa.record_batch({**kept, name: pa.array(texts, pa.binary())})

    return encoded.drop(name).mapInArrow(decode, schema)


class _Block:
    """Documents as numbers into a list of their distinct pieces."""

    _space = regex.compile(r" (?=\S)")  # begins a piece, whatever stands before it
    _gap = regex.compile(r" (?!\S)")

    def __init__(self, pattern: str):
        self.find = regex.compile(pattern).findall
        self.numbers: dict[str, int] = {}
        self.known: dict[str, bytes] = {}  # what stands behind a space, up to the next
        self.keys, self.places, self.size = [], [], 0

    def add(self, key: pa.Scalar, text: str) -> None:
        first, *rest = self._space.split(text) if self._gap.search(text) else text.split(" ")
        for part in {p for p in rest if p not in self.known}:
            self.known[part] = self._numbered(" " + part)
        self.keys.append(key)
        self.places.append(b"".join([self._numbered(first), *map(self.known.__getitem__, rest)]))
        self.size += len(text)

    def _numbered(self, text: str) -> bytes:
        numbers = self.numbers
        return array("I", [numbers.setdefault(piece, len(numbers)) for piece in self.find(text)]).tobytes()

    def row(self, key_type: pa.DataType, parts: int) -> pa.RecordBatch:
        """The block as one row, its pieces in `parts` lists by hash (null if empty), each in the order of the numbers."""
        pieces = [piece.encode() for piece in self.numbers]
        part_of = (hash_words(pieces) % np.uint64(parts)).astype(np.uint32)
        lists: list[list[bytes]] = [[] for _ in range(parts)]
        for part, piece in zip(part_of.tolist(), pieces):
            lists[part].append(piece)
        packed = [_pack_bytes(_BETWEEN.join(found)) if found else None for found in lists]
        return pa.record_batch({
            "keys": pa.array([[k.as_py() for k in self.keys]], pa.list_(key_type)),
            "lengths": [_pack(len(p) // 4 for p in self.places)],
            "places": [_pack(np.frombuffer(b"".join(self.places), np.uint32))],
            "parts": [_pack(part_of)],
            "pieces": pa.array([packed], pa.list_(pa.binary())),
        })


def _pack(values: Iterable[int] | np.ndarray) -> bytes:
    """Unsigned 32-bit integers in a compressed form: all lowest bytes first, as the high ones are mostly 0."""
    values = values if isinstance(values, np.ndarray) else np.fromiter(values, np.uint32)
    return _pack_bytes(values.view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(_unpack_bytes(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32).ravel()


def _pack_bytes(plain: bytes) -> bytes:
    return len(plain).to_bytes(8, "little") + pa.compress(plain, "zstd", asbytes=True)


def _unpack_bytes(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)


def _piece_encoding(rank_file: bytes):
    import tiktoken

    return tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=read_ranks(rank_file), special_tokens={})
