"""Increments change what they should and nothing else."""

from pyspark.sql import functions as F

from plantlytics.jobs import conform, warehouse
from plantlytics.jobs.common import Marts
from table_folders import data_dir


def test_sensor_fact_takes_corrections_late_readings_and_replays(spark, scratch_dir):
    root = data_dir("odd")
    m = Marts(spark, root)
    path = scratch_dir + "/fact"
    late = F.pmod("reading_id", F.lit(10)) == 0
    merge = lambda rows: warehouse.merge_sensor_fact(spark, rows, m.t.machines, m.dim_machine, path)
    merge(m.t.sensor_readings.where(~late))
    merge(m.t.sensor_readings.where(late))
    whole = warehouse.fact_sensor_readings_incremental(spark, root)
    cols = whole.columns
    read = lambda: spark.read.parquet(path).select(*cols)
    assert read().count() == whole.count() and read().exceptAll(whole).isEmpty()

    files = set(spark.read.parquet(path).inputFiles())
    merge(m.t.sensor_readings)
    assert set(spark.read.parquet(path).inputFiles()) == files

    fixed = m.t.sensor_readings.where("date_trunc('month', reading_timestamp) = '2024-03-01'").orderBy("reading_id").limit(5)
    merge(fixed.withColumn("value", F.lit(1.5).cast("decimal(14,6)")))
    ids = [r.reading_id for r in fixed.select("reading_id").collect()]
    assert {r.reading_value for r in read().where(F.col("reading_id").isin(ids)).collect()} == {1.5}
    assert read().count() == whole.count()
    kept = files & set(spark.read.parquet(path).inputFiles())
    assert kept and all("2024-03" not in f and "202403" not in f for f in kept)


def test_retention_without_expired_months(spark):
    found = conform.retention_archive(spark, data_dir("odd"), keep_days=100_000)
    assert found.count() > 0 and found.where("destination = 'archive'").count() == 0


def test_corrected_clock_leaves_no_second_copy_of_a_reading(spark, scratch_dir):
    m = Marts(spark, data_dir("odd"))
    rows = m.t.sensor_readings.orderBy("reading_id").limit(20)
    wrong = rows.limit(1).withColumn("reading_timestamp", F.to_timestamp(F.lit("2031-05-01 00:00:00")))
    ids = [r.reading_id for r in wrong.collect()]
    path = scratch_dir + "/fact"
    for step in (rows.where(~F.col("reading_id").isin(ids)).union(wrong), rows, rows, wrong):
        warehouse.merge_sensor_fact(spark, step, m.t.machines, m.dim_machine, path)
        found = warehouse.read_sensor_fact(spark, path)
        assert found.count() == 20 == found.select("reading_id").distinct().count()
    assert found.where("year(reading_timestamp) = 2031").count() == 1
