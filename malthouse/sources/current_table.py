"""A keyed current-state table kept as numbered Parquet versions.

Every merge writes a complete new version next to the old ones and then the
readers move to it, so a merge that stops half way leaves the previous version
intact, and readers never see a partial table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{8})$")


class VersionedTable:
    """A table at `root` whose versions live in root/v00000001, root/v00000002, ..."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _fs(self):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def versions(self) -> list[int]:
        """Committed versions, ascending (a version counts once its _SUCCESS marker exists)."""
        fs, path = self._fs()
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            m = _VERSION.match(status.getPath().getName())
            if m and fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def read(self) -> DataFrame:
        """The latest committed version; an empty frame when there is none."""
        vs = self.versions()
        if not vs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v{vs[-1]:08d}")

    def commit(self, df: DataFrame) -> DataFrame:
        """Write `df` as the next version and return a read of it."""
        vs = self.versions()
        nxt = (vs[-1] + 1) if vs else 1
        path = f"{self.root}/v{nxt:08d}"
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)
