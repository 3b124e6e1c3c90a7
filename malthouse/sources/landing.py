"""The landing directory: numbered, dated batch files, <feed>/PART_<batch>_AT_<yyyy_mm_dd>.json.

Files are written through a Spark data source that names them. Tasks write into a
staging folder of their job, and the driver moves the files to their places once
all tasks are done, so a failed task or job leaves nothing behind. Readers get
whole texts with the feed, day and times that the directory knows.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from malthouse.shipping import ship_by_value

ship_by_value(__name__)

SCHEMA = "feed string, ingest_date date, batch int, content string"
LANDED_SCHEMA = "file_name string, feed string, ingest_date date, size_bytes bigint, modified_at timestamp, content string"
_NO_RECORDS = b"[]\n"


def file_name(feed: str, day: date, batch: int | str) -> str:
    """The place of a batch file in the directory."""
    if not feed or "/" in feed or feed.startswith("."):
        raise ValueError(f"feed {feed!r} cannot name a folder")
    return f"{feed}/PART_{batch}_AT_{day:%Y_%m_%d}.json"


def write_landed(batches: DataFrame, root: str) -> None:
    """Land one file per row of `batches` (feed, ingest_date, batch, content) under `root`.

    A file that exists is replaced. Where an earlier run landed more batches of a feed and
    day than this one, the files left over are emptied to an array without records.
    """
    batches.sparkSession.dataSource.register(LandedFilesSource)
    rows = batches.select("feed", F.col("ingest_date").cast("date"), "batch", "content")
    rows.write.format("landed_files").mode("append").option("path", root).save()


def read_landed(spark: SparkSession, root: str, days: list[tuple[str, date]]) -> DataFrame:
    """The files of some feeds and days (at least one) as whole texts, in the columns of LANDED_SCHEMA.

    A file is read by one task and its text is not shuffled. Files that do not follow the naming are left out.
    """
    escaped = lambda text: re.sub(r"([*?\[\]{}\\,])", r"\\\1", text)
    paths = [f"{root}/{escaped(feed)}/{file_name('x', day, '*')[2:]}" for feed, day in days]
    folder, name = F.element_at(F.split("path", "/"), -2), F.element_at(F.split("path", "/"), -1)
    files = spark.read.text(paths, wholetext=True).select(
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("path"),
        F.col("_metadata.file_size").alias("size_bytes"), F.col("_metadata.file_modification_time").alias("modified_at"), F.col("value").alias("content"),
    )
    return files.select(
        F.concat_ws("/", folder, name).alias("file_name"), folder.alias("feed"),
        F.to_date(F.regexp_extract(name, r"_AT_(\d{4}_\d{2}_\d{2})\.json$", 1), "yyyy_MM_dd").alias("ingest_date"),
        "size_bytes", "modified_at", "content",
    )


@dataclass
class _Staged(WriterCommitMessage):
    folder: str
    files: list[tuple[str, date, int]]


class _LandedFilesWriter(DataSourceWriter):
    def __init__(self, root: str):
        self.root = root
        self.staging = f"_staging_{uuid.uuid4().hex}"

    def _open(self):
        from pyarrow import fs

        local = re.sub("^file:/*", "/", self.root)
        store, base = fs.FileSystem.from_uri(self.root) if "://" in local else (fs.LocalFileSystem(), local)
        return store, base.rstrip("/")

    def write(self, iterator: Iterator[Row]) -> WriterCommitMessage:
        store, base = self._open()
        task = TaskContext.get()
        folder, files = f"{self.staging}/{task.partitionId()}_{task.taskAttemptId()}", []
        for row in iterator:
            path = f"{base}/{folder}/{file_name(row.feed, row.ingest_date, row.batch)}"
            store.create_dir(path.rsplit("/", 1)[0])
            with store.open_output_stream(path) as out:
                out.write(row.content.encode())
            files.append((row.feed, row.ingest_date, row.batch))
        return _Staged(folder, files)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        from pyarrow import fs

        store, base = self._open()
        landed: dict[tuple[str, date], set[str]] = {}
        for message in filter(None, messages):
            for feed, day, batch in message.files:
                name = file_name(feed, day, batch)
                store.create_dir(f"{base}/{feed}")
                store.move(f"{base}/{message.folder}/{name}", f"{base}/{name}")
                landed.setdefault((feed, day), set()).add(name)
        for (feed, day), names in landed.items():
            of_day = re.compile(re.escape(file_name(feed, day, "N")).replace("PART_N_", r"PART_\d+_") + "$")
            for found in store.get_file_info(fs.FileSelector(f"{base}/{feed}")):
                name = f"{feed}/{found.base_name}"
                if of_day.match(name) and name not in names:
                    with store.open_output_stream(found.path) as out:
                        out.write(_NO_RECORDS)
        self._drop_staging()

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self._drop_staging()

    def _drop_staging(self) -> None:
        """Remove the staging folder, which this job made under a name of its own."""
        from pyarrow import fs

        store, base = self._open()
        if store.get_file_info(f"{base}/{self.staging}").type != fs.FileType.NotFound:
            store.delete_dir(f"{base}/{self.staging}")


class LandedFilesSource(DataSource):
    """Spark data source `landed_files`, for writing; `path` is the directory."""

    @classmethod
    def name(cls) -> str:
        return "landed_files"

    def schema(self) -> str:
        return SCHEMA

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return _LandedFilesWriter(self.options["path"])
