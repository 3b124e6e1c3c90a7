"""Gold kept by signed changes equals a full recount, day after day."""

import os

from pyspark.sql import functions as F

from malthouse.contract import GOLD_COUNT, GOLD_KEYS
from malthouse.operators import gold as gold_ops
from malthouse.operators import history
from malthouse.operators import silver as silver_ops
from malthouse.plans import layers
from malthouse.workspace import new_workdir


def test_gold_from_changes_equals_a_recount(spark, sf0001):
    bronze = spark.read.parquet(os.path.join(sf0001, "brewery_snapshots.parquet"))
    changes = history.silver_changes(bronze).checkpoint()
    days = [r[0] for r in bronze.select("ingest_date").distinct().orderBy("ingest_date").collect()]
    path = new_workdir(spark, "t-gold-changes") + "/gold"
    for some in (days[:1], days[1:2], days[2:]):  # the last update brings many days at once
        gold = layers.update_gold(changes.where(F.col("ingest_date").isin(some)), "gold_by_changes", path)
        silver = silver_ops.clean_records(bronze.where(F.col("ingest_date") == some[-1])).distinct()
        columns = [*GOLD_KEYS, GOLD_COUNT]
        got = sorted(map(tuple, gold.select(*columns).collect()), key=repr)
        assert got == sorted(map(tuple, gold_ops.count_by(silver).select(*columns).collect()), key=repr)
    assert changes.where("change = 'removed'").count() > 0
