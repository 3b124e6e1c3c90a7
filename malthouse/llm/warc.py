"""WARC records in ZIP-packaged web archives, written by tasks and read back by byte ranges.

An archive is a ZIP file whose members are stored, not compressed: a WARC file
of separately compressed records and an index with a line per record. A reader
finds the members through the ZIP directory, takes the records' places from the
index and reads exactly their bytes, so nothing is ever extracted.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from malthouse.shipping import ship_by_value
from malthouse.workspace import new_workdir

ship_by_value(__name__)

_RECORDS = "archive/data.warc.gz"
_INDEX = "indexes/index.cdx"
_RECORDS_PER_READ = 256
_ARCHIVE_BYTES = 1 << 28  # an archive is closed once it holds this much
_UNKNOWN = 0xFFFFFFFF


def write_archives(
    pages: DataFrame, folder: str | None = None, min_bytes: int = 0,
    id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
) -> DataFrame:
    """Write one record per page into archives under `folder` and return their paths (path, records).

    Of pages with equal payloads of at least `min_bytes` bytes, the one with the
    largest id becomes a response and the others revisit it, without a payload
    of their own. Payloads are UTF-8; a null payload is empty. Pages without an
    id are responses, and so are rows that repeat the largest id. `folder` must be
    shared by all executors (default: a new one under spark.checkpoint.dir).
    Each task writes under a name of its own and only finished archives are
    returned, so a repeated task leaves no half-written archive in the result.
    """
    spark = pages.sparkSession
    folder = folder or new_workdir(spark, "archives")
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"), payload.alias("payload")
    ).withColumn("sha", F.unhex(F.sha1("payload")))
    first = rows.where(F.octet_length("payload") >= min_bytes).groupBy("sha").agg(F.max("id").alias("holder"))
    refers = F.when(F.col("id") < F.col("holder"), F.col("holder"))
    marked = rows.join(first, "sha", "left").select("id", "url", "payload", "sha", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            for row in range(batch.num_rows):
                archive = archive or Archive(folder)
                archive.add(*(c[row].as_py() for c in batch.columns))
                if archive.at > _ARCHIVE_BYTES:
                    yield archive.close()
                    archive = None
        if archive:
            yield archive.close()

    return marked.mapInArrow(write, "path string, records bigint").checkpoint()


class Archive:
    """One archive being written, record by record."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.wacz"
        files, path = open_path(self.path)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        self.stream = files.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(zipfile.ZipInfo(_RECORDS), "w", force_zip64=True)
        self.index: list[str] = []
        self.at = 0

    def add(self, page_id: int | None, url: str, payload: bytes, sha: bytes, refers_to: int | None) -> None:
        record = zlib_member(warc_record(page_id, url, payload, sha, refers_to))
        self.member.write(record)
        self.index.append(f"{self.at} {len(record)}\n")
        self.at += len(record)

    def close(self) -> pa.RecordBatch:
        self.member.close()
        self.zip.writestr(_INDEX, "".join(self.index))
        self.zip.close()
        self.stream.close()
        return pa.record_batch({"path": pa.array([self.path]), "records": pa.array([len(self.index)], pa.int64())})


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record of the archives at `path`.

    Returns (page_id, url, record_type, refers_to, payload_digest,
    payload_bytes, payload). A response's digest and length are those of the
    bytes read; a revisit has a null payload and states those of the response it refers to.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, name = open_path(path)
                with files.open_input_file(name) as f:
                    members = stored_members(f)
                    start, _ = members[_RECORDS]
                    lines = [tuple(map(int, x.split())) for x in read_range(f, *members[_INDEX]).splitlines()]
                parts = [lines[i : i + _RECORDS_PER_READ] for i in range(0, len(lines), _RECORDS_PER_READ)]
                yield pa.record_batch({
                    "path": pa.array([path] * len(parts), pa.string()),
                    "start": pa.array([start + p[0][0] for p in parts], pa.int64()),
                    "lengths": pa.array([[n for _, n in p] for p in parts], pa.list_(pa.int64())),
                })

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                files, name = open_path(path)
                with files.open_input_file(name) as f:
                    block = read_range(f, start, sum(lengths))
                found, at = [], 0
                for n in lengths:
                    found.append(parse_record(zlib.decompress(block[at : at + n], 31)))
                    at += n
                yield pa.RecordBatch.from_pylist(found, schema=_PARSED)

    places = archives.select("path").mapInArrow(locate, "path string, start bigint, lengths array<bigint>")
    # A place of many records is a few bytes. Without a number of its own, adaptive
    # execution would merge the places by their size and leave all reading to a few tasks.
    tasks = max(1, archives.count())
    return places.repartition(tasks, F.col("path"), F.col("start")).mapInArrow(
        read,
        "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary",
    )


_PARSED = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])


def open_path(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return pafs.FileSystem.from_uri(path)


def read_range(f: pa.NativeFile, start: int, length: int) -> bytes:
    f.seek(start)
    return f.read(length)


def stored_members(f: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the content of each stored member of a ZIP file starts, and its length."""
    tail = min(f.size(), (1 << 16) + 22 + 20)
    end = read_range(f, f.size() - tail, tail)
    at = end.rindex(b"PK\5\6")
    count, size, start = struct.unpack_from("<HII", end, at + 10)
    locator = end.rfind(b"PK\6\7", 0, at)
    if locator == at - 20 and locator >= 0:
        (record,) = struct.unpack_from("<Q", end, locator + 8)
        count, size, start = struct.unpack_from("<QQQ", read_range(f, record, 56), 32)
    directory, at, members = read_range(f, start, size), 0, {}
    for _ in range(count):
        method, packed, full, name_len, extra_len, note_len, place = struct.unpack_from("<H8xIIHHH8xI", directory, at + 10)
        name = directory[at + 46 : at + 46 + name_len].decode()
        extra, wide = directory[at + 46 + name_len : at + 46 + name_len + extra_len], b""
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            wide, extra = (extra[4 : 4 + n] if kind == 1 else wide), extra[4 + n :]
        # The ZIP64 field holds, in this order, only those values that do not fit their own fields.
        values = list(struct.unpack(f"<{len(wide) // 8}Q", wide[: len(wide) // 8 * 8]))
        full, packed, place = (values.pop(0) if v == _UNKNOWN and values else v for v in (full, packed, place))
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", read_range(f, place + 26, 4))
            members[name] = (place + 30 + own_name + own_extra, packed)
        at += 46 + name_len + extra_len + note_len
    return members


def zlib_member(data: bytes) -> bytes:
    """The data as a gzip member of its own."""
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def warc_record(page_id: int | None, url: str, payload: bytes, sha: bytes, refers_to: int | None) -> bytes:
    """A response, or a revisit of another page's response, which repeats its HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    address = "".join(c if c.isprintable() else "%{:02X}".format(ord(c)) for c in url)
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha1:{base64.b32encode(sha).decode()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of one record, its payload checked against the digest it states."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: None if (x := fields.get(name, "None>")[:-1].rpartition(":")[2]) == "None" else int(x)
    found = {
        "page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"), "payload_digest": stated,
    }
    if fields["WARC-Type"] == "revisit":
        length = int(http.rpartition(b"Content-Length: ")[2])
        return found | {"payload_bytes": length, "payload": None}
    if base64.b32encode(hashlib.sha1(payload).digest()).decode() != stated:
        raise ValueError(f"the payload of page {found['page_id']} does not match its digest")
    return found | {"payload_bytes": len(payload), "payload": payload}
