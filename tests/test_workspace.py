"""Work folders come from the session's checkpoint directory."""

from malthouse.workspace import checkpoint_root, new_workdir, table_path


def test_workdirs_live_under_the_checkpoint_directory(spark):
    root = checkpoint_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert root.rstrip("/").endswith(configured.rstrip("/").split("/")[-1]) or configured in root
    a, b = new_workdir(spark, "job"), new_workdir(spark, "job")
    assert a != b and a.startswith(root)


def test_table_path():
    assert table_path("/data/tables/", "landed_files") == "/data/tables/landed_files.parquet"
