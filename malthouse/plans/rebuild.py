"""Silver built from the landed JSON batch files themselves.

Takes (spark, tables_dir) like the other jobs and returns the written table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from malthouse.contract import SILVER_FIELDS, load_contract
from malthouse.functions.jsonkind import json_kind
from malthouse.operators import quality as q
from malthouse.operators import silver as silver_ops
from malthouse.plans.layers import write_silver
from malthouse.plans.quality import UNION_BATCHES_SQL
from malthouse.plans.sql_fragments import CLEAN_SELECT_SQL
from malthouse.sources.landed import explode_elements, parse_files
from malthouse.sources.tables import load_table
from malthouse.workspace import new_workdir


def landed_json_to_silver(
    spark: SparkSession, tables_dir: str, stamp: datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Clean the records of all landed files into silver and return the table as written.

    Every file counts, whatever its name. One that is not a single JSON array
    gives no rows and is listed in out_dir/malformed; silver goes to
    out_dir/silver, replacing the whole table. Records that break the contract
    are kept; elements that are not objects are not records. The stamp defaults to the newest file's time.
    """
    out = out_dir or new_workdir(spark, "rebuild")
    landed = load_table(spark, tables_dir, "landed_files")
    contract = load_contract(load_table(spark, tables_dir, "field_rules"))
    parsed = parse_files(landed).select("file_name", "feed", "ingest_date", "size_bytes", "modified_at", "elements").checkpoint()
    parsed.where(F.col("elements").isNull()).drop("elements").write.mode("overwrite").parquet(f"{out}/malformed")
    if stamp is None:
        stamp = parsed.agg(F.max("modified_at").alias("m")).first()["m"]
    records = explode_elements(parsed, ["file_name"]).where(json_kind(F.col("e")) == "object").select(*q.record_fields(F.col("e"), contract))
    return write_silver(silver_ops.silver_rows(records, stamp), f"{out}/silver")


# Reference SQL (DuckDB, input tables as views) restating what the job returns.
LANDED_JSON_TO_SILVER_SQL = f"""
SELECT {", ".join(SILVER_FIELDS)}, (SELECT date_trunc('second', max(modified_at)) FROM landed_files) AS last_updated_silver
FROM (SELECT DISTINCT {CLEAN_SELECT_SQL} FROM ({UNION_BATCHES_SQL.replace(" AND ends_with(file_name, '.json')", "")}))
"""
