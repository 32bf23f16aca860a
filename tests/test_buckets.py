"""Merges into a bucketed table write only the buckets that they change."""

import pytest
from pyspark.sql import functions as F

from plantlytics.jobs import streaming, warehouse
from plantlytics.sources.buckets import BucketedTable
from table_folders import data_dir


def _table(spark, path):
    return BucketedTable(spark, path, "k", "v", buckets=8)


def test_merge_replaces_only_touched_buckets(spark, scratch_dir):
    table = _table(spark, scratch_dir + "/t")
    assert table.read() is None and table.newest_version() is None
    rows = spark.range(200).select(F.concat(F.lit("k"), "id").alias("k"), F.lit(1).alias("v"), F.col("id").alias("x"))
    assert table.merge(rows) == 200
    files = set(table.read().inputFiles())

    change = spark.createDataFrame([("k5", 2, -5), ("k6", 0, -6), ("new", None, 7)], "k string, v int, x long")
    assert table.merge(change) == 2
    found = {r.k: (r.v, r.x) for r in table.read().collect()}
    assert len(found) == 201 and found["k5"] == (2, -5) and found["k6"] == (1, 6) and found["new"] == (None, 7)
    after = set(table.read().inputFiles())
    assert len(files & after) >= 6 and after - files

    assert table.merge(change) == table.merge(rows) == table.merge(rows.limit(0)) == 0
    assert set(table.read().inputFiles()) == after and table.newest_version() == "2"


def test_second_writer_fails_and_changes_nothing(spark, scratch_dir, monkeypatch):
    table = _table(spark, scratch_dir + "/t")
    table.merge(spark.createDataFrame([("a", 1)], "k string, v int"))
    old = table.state()
    table.merge(spark.createDataFrame([("a", 2)], "k string, v int"))
    monkeypatch.setattr(table, "state", lambda: old)
    with pytest.raises(RuntimeError):
        table.merge(spark.createDataFrame([("a", 3)], "k string, v int"))
    monkeypatch.undo()
    assert table.read().first().v == 2


def test_production_fact_in_increments_equals_one_build(spark, scratch_dir):
    root, source = data_dir("odd"), scratch_dir + "/source"
    whole = warehouse.fact_production_upsert(spark, root)
    orders = spark.read.parquet(root + "/production_orders.parquet")
    for name in ("machines", "products"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    for part in ("updated_at < '2024-06-01'", "updated_at >= '2024-06-01'"):
        orders.where(part).write.mode("append").parquet(source + "/production_orders.parquet")
        merged = warehouse.fact_production_upsert(spark, source, out=scratch_dir + "/fact")
        streamed = streaming.stream_order_upsert(spark, source, out=scratch_dir + "/stream")
    for fact in (merged, streamed):
        assert fact.columns == whole.columns and sorted(fact.collect(), key=str) == sorted(whole.collect(), key=str)
