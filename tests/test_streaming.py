"""Streaming jobs run with availableNow equal their batch twins, and a restart
from the checkpoint neither loses nor repeats rows."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from table_folders import data_dir
from plantlytics.jobs import conform, streaming, warehouse
from plantlytics.jobs import streaming_sql as S
from plantlytics.schemas import TABLE_DDL
from plantlytics.streaming import pipelines

CASES = {
    "stream_sensor_windows": (streaming.stream_sensor_windows, S.STREAM_SENSOR_WINDOWS_SQL),
    "stream_breach_alerts": (streaming.stream_breach_alerts, S.STREAM_BREACH_ALERTS_SQL),
    "stream_uptime_sessions": (streaming.stream_uptime_sessions, S.STREAM_UPTIME_SESSIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_reference_sql(spark, name):
    job, sql = CASES[name]
    root = data_dir("odd")
    assert_same_rows(job(spark, root), sql, root)


def test_ingest_restart_keeps_every_reading_once(spark, scratch_dir):
    root = data_dir("odd")
    first = streaming.stream_ingest(spark, root, out=scratch_dir).count()
    again = streaming.stream_ingest(spark, root, out=scratch_dir)
    stored = spark.read.parquet(f"{root}/sensor_readings.parquet").count()
    assert first == stored == again.count()
    assert again.select("reading_id").exceptAll(spark.read.parquet(f"{root}/sensor_readings.parquet").select("reading_id")).isEmpty()


def test_stream_dedupe_keeps_one_row_per_key(spark):
    root = data_dir("odd")
    streamed = streaming.stream_dedupe(spark, root)
    batch = conform.dedupe_latest(spark, root)
    key = ["machine_id", "sensor_type", "reading_timestamp"]
    assert streamed.count() == streamed.select(*key).distinct().count() == batch.count()
    cols = ["machine_id", "sensor_type", "reading_timestamp", "value", "is_anomaly_flagged"]
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0


def test_order_upsert_equals_batch_fact_and_replay_changes_nothing(spark, scratch_dir):
    root = data_dir("odd")
    streamed = streaming.stream_order_upsert(spark, root, out=scratch_dir)
    batch = warehouse.fact_production_upsert(spark, root)
    cols = [c for c in batch.columns if c != "machine_key"]
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(streamed.select(*cols)).count() == 0
    replay = streaming.stream_order_upsert(spark, root, out=scratch_dir)
    assert replay.select(*cols).exceptAll(streamed.select(*cols)).count() == 0


def test_streams_over_many_unordered_files_keep_every_reading(spark, scratch_dir):
    """Telemetry in 150 files by reading_id, with a reading from a clock far ahead in the first."""
    root = data_dir("odd")
    readings = spark.read.parquet(f"{root}/sensor_readings.parquet")
    ahead = readings.orderBy("reading_id").limit(1).withColumn(
        "reading_timestamp", F.expr("timestamp'2026-06-01 00:00:00'")).withColumn("reading_id", F.lit(-1).cast("long"))
    source = scratch_dir + "/source"
    readings.union(ahead).repartitionByRange(150, "reading_id").write.parquet(source + "/sensor_readings.parquet")
    spark.read.parquet(f"{root}/machines.parquet").write.parquet(source + "/machines.parquet")
    whole = scratch_dir + "/whole"
    readings.union(ahead).coalesce(1).write.parquet(whole + "/sensor_readings.parquet")
    spark.read.parquet(f"{root}/machines.parquet").write.parquet(whole + "/machines.parquet")
    for job in (streaming.stream_dedupe, streaming.stream_uptime_sessions, streaming.stream_breach_alerts,
                streaming.stream_sensor_windows):
        many, one = job(spark, source), job(spark, whole)
        columns = [c for c in one.columns if c not in ("reading_id", "avg_value")]
        assert many.count() == one.count() > 0, job.__name__
        assert many.select(columns).exceptAll(one.select(columns)).isEmpty(), job.__name__


def test_stored_readings_lie_in_order_and_a_repeated_batch_adds_none(spark, scratch_dir):
    """Made-up readings of one day; equal machines and sensors together keep the files small."""
    machines = spark.read.parquet(data_dir("odd") + "/machines.parquet")
    batch = spark.range(4000).selectExpr(
        "id AS reading_id", "concat('M', id % 7) AS machine_id", "concat('s', id % 3) AS sensor_type",
        "timestamp'2024-03-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id % 2000) AS reading_timestamp", "id % 2 AS value")
    sink = pipelines.NewReadings(scratch_dir + "/readings", machines)
    sink(batch, 0)
    sink(batch, 0)
    stored = spark.read.parquet(sink.path).coalesce(1).select(*pipelines.READING_KEY).collect()
    assert len(stored) == batch.select(*pipelines.READING_KEY).distinct().count()
    assert stored == sorted(stored)


def _reading(i, sensor, time, value, machine="M1"):
    return (i, machine, sensor, "x", value, time, False, None)


def _write_readings(spark, source, rows, files=1):
    names = [c.split(" ")[0] for c in TABLE_DDL["sensor_readings"].split(", ")]
    plain = spark.createDataFrame(rows, "reading_id long, machine_id string, sensor_type string, sensor_unit string, value double, "
                                        "reading_timestamp string, is_anomaly_flagged boolean, data_quality_score double")
    types = {c: t for c, t in (part.split(" ", 1) for part in TABLE_DDL["sensor_readings"].split(", "))}
    plain.select(*[F.col(c).cast(types[c]) for c in names]).repartition(files).write.mode("append").parquet(
        source + "/sensor_readings.parquet")


def _sessions(readings):
    """(first reading, readings) of each stretch without a gap over five minutes, for one sensor."""
    found = []
    for time in sorted({r.reading_timestamp for r in readings.collect()}):
        if found and (time - found[-1][-1]).total_seconds() <= 300:
            found[-1].append(time)
        else:
            found.append([time])
    return [(times[0], len(times)) for times in found]


@pytest.mark.parametrize("job, summaries, found", [(streaming.stream_uptime_sessions, "sessions_by_day", 3),
                                                   (streaming.stream_breach_alerts, "breaches_by_day", 1)])
def test_many_small_files_are_summarised_at_once(spark, scratch_dir, job, summaries, found):
    source = scratch_dir + "/source"
    spark.read.parquet(data_dir("odd") + "/machines.parquet").write.parquet(source + "/machines.parquet")
    rows = [_reading(i, "power", f"2024-03-0{1 + i % 3} 10:00:{i % 60:02}", 120.0) for i in range(140)]
    _write_readings(spark, source, rows, files=70)
    assert job(spark, source, out=scratch_dir + "/out").count() == found
    assert len(os.listdir(f"{scratch_dir}/out/{summaries}")) == 1


def test_alerts_store_only_sensors_with_a_breach_rule(spark, scratch_dir):
    """Made-up readings; the first file has no sensor with a rule."""
    source, out = scratch_dir + "/source", scratch_dir + "/out"
    spark.read.parquet(data_dir("odd") + "/machines.parquet").write.parquet(source + "/machines.parquet")
    _write_readings(spark, source, [_reading(i, "rpm", f"2024-03-01 10:0{i}:00", 9000.0) for i in range(5)])
    assert streaming.stream_breach_alerts(spark, source, out=out).isEmpty()
    _write_readings(spark, source, [_reading(10 + i, sensor, f"2024-03-01 11:0{i}:00", 5000.0)
                                    for i, sensor in enumerate(["pressure", "rpm", "pressure", "power", "force", "power"])])
    found = streaming.stream_breach_alerts(spark, source, out=out)
    assert sorted((r.sensor_type, r.readings) for r in found.collect()) == [("power", 2), ("pressure", 2)]
    stored = spark.read.parquet(out + "/telemetry_deduped")
    assert sorted(r.sensor_type for r in stored.collect()) == ["power"] * 2 + ["pressure"] * 2


def test_sliding_counts_from_hours_equal_windows_over_readings(spark):
    rows = [(f"M{i % 3}", f"2024-02-{27 + i % 3} {i % 24:02}:{i % 60:02}:00", i % 4 == 0) for i in range(300)]
    readings = spark.createDataFrame(rows, "machine_id string, t string, flagged boolean").withColumn("t", F.to_timestamp("t"))
    hourly = readings.groupBy("machine_id", F.date_trunc("hour", "t").alias("hour_start")).agg(
        F.count_if("flagged").alias("anomaly_count"))
    want = readings.groupBy("machine_id", F.window("t", "24 hours", "1 hour").alias("w")).agg(
        F.count_if("flagged").alias("anomaly_count")).select("machine_id", "w.start", "w.end", "anomaly_count")
    assert sorted(pipelines.sliding_anomaly_counts(hourly).collect()) == sorted(want.collect())
