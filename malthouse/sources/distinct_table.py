"""A table of distinct rows that grows with each load, without moving the rows it already holds.

Rows are kept in buckets of a hash over all their values. A load is hashed into the
same buckets and compared bucket by bucket, so only the load is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from malthouse.sources.tables import quote_table

KEY, FIRST = "row_key", "first_date"


def row_key(schema: T.StructType) -> Column:
    """A SHA-256 over the values of a row; rows share it exactly if distinct() would merge them."""
    values = [
        # 0.0 and -0.0 are equal but are written differently; adding 0.0 makes both 0.0
        (F.col(f.name) + F.lit(0.0) if f.dataType == T.DoubleType() else F.col(f.name)).alias(f.name)
        for f in schema.fields
    ]
    return F.sha2(F.to_json(F.struct(*values)), 256)


class DistinctTable:
    """A catalog table of distinct rows with the date that first brought each.

    `schema` names the columns that make a row. The number of buckets is fixed when the table is
    created; opening it with another one fails. Choose it so that one bucket of the
    expected history is sorted comfortably by one task.
    """

    def __init__(self, spark: SparkSession, name: str, schema: T.StructType, path: str, buckets: int = 64):
        self.spark, self.name, self.schema, self.buckets = spark, name, schema, buckets
        columns = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields] + [f"{FIRST} date", f"{KEY} string"])
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quote_table(name)} ({columns}) USING parquet "
            f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        found = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table(name)}").where("col_name = 'Num Buckets'").first()
        if found is None or int(found["data_type"]) != buckets:
            raise ValueError(f"table {name} has {found and found['data_type']} buckets, expected {buckets}")

    def read(self) -> DataFrame:
        """The distinct rows, with the date that first brought each as first_date."""
        return self.spark.table(self.name).drop(KEY)

    def unseen(self, rows: DataFrame, date: str) -> DataFrame:
        """The distinct rows of `rows` that the table lacks, each with its smallest value of the column `date`."""
        names = self.schema.fieldNames()
        found = (
            rows.select(*names, F.col(date).alias(FIRST), row_key(self.schema).alias(KEY))
            .groupBy(*names, KEY).agg(F.min(FIRST).alias(FIRST))
            .repartition(self.buckets, KEY)
        )
        return found.join(self.spark.table(self.name).select(KEY), KEY, "left_anti").select(*names, FIRST, KEY)

    def append(self, rows: DataFrame, date: str) -> None:
        """Add the rows that the table lacks. Repeating a load adds nothing, so a stopped one is simply run again."""
        self.unseen(rows, date).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)
