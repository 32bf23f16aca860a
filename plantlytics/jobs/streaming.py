"""Streaming jobs.  Each reads its source table as a file stream, runs until the
available input is processed (``availableNow``) with a checkpoint, and returns
the sink table it wrote.  Run again with the same ``out`` folder, a job resumes
from its checkpoint and processes only new files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from plantlytics.jobs.common import Marts, open_tables
from plantlytics.jobs.warehouse import production_fact_table
from plantlytics.operators import telemetry as T
from plantlytics.operators import warehouse as W
from plantlytics.session import new_run_dir
from plantlytics.sources.sinks import VersionedTable
from plantlytics.streaming import pipelines as P
from plantlytics.streaming.sources import run_available_now, table_stream


def _append(df: DataFrame, base: str, name: str) -> str:
    path = f"{base}/{name}"
    run_available_now(df.writeStream.format("parquet").outputMode("append")
                      .option("checkpointLocation", f"{base}/_checkpoints/{name}")
                      .trigger(availableNow=True).start(path))
    return path


def _merge(spark: SparkSession, df: DataFrame, base: str, name: str, merge, mode: str = "update") -> VersionedTable:
    sink = P.BatchMerge(spark, f"{base}/{name}", merge)
    run_available_now(df.writeStream.outputMode(mode).foreachBatch(sink)
                      .option("checkpointLocation", f"{base}/_checkpoints/{name}")
                      .trigger(availableNow=True).start())
    return sink.table


def stream_ingest(spark: SparkSession, root: str, source: str = P.DEFAULT_SOURCE, out: str | None = None) -> DataFrame:
    t = open_tables(spark, root)
    base = out or new_run_dir(spark, "stream_ingest")
    path = _append(P.ingest(table_stream(spark, root, "sensor_readings"), t.machines, source), base, "bronze_telemetry")
    return spark.read.parquet(path)


def _each_batch(spark: SparkSession, root: str, base: str, sink) -> None:
    run_available_now(table_stream(spark, root, "sensor_readings").writeStream.foreachBatch(sink)
                      .option("checkpointLocation", f"{base}/_checkpoints/telemetry")
                      .trigger(availableNow=True).start())


def _new_readings(spark: SparkSession, root: str, base: str, sensors: Iterable[str] | None = None) -> P.NewReadings:
    return P.NewReadings(f"{base}/telemetry_deduped", open_tables(spark, root).machines, sensors)


def stream_dedupe(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    sink = _new_readings(spark, root, out or new_run_dir(spark, "stream_dedupe"))
    _each_batch(spark, root, sink.path.rsplit("/", 1)[0], sink)
    return spark.read.parquet(sink.path).select("machine_id", "sensor_type", "reading_timestamp", "reading_id", "value",
                                                "is_anomaly_flagged")


def stream_sensor_windows(spark: SparkSession, root: str, delay: str = P.WINDOW_DELAY,
                          out: str | None = None) -> DataFrame:
    """Hourly windows (returned), and sliding 24-hour anomaly counts made from them (written beside them)."""
    t = open_tables(spark, root)
    base = out or new_run_dir(spark, "stream_sensor_windows")
    stream = table_stream(spark, root, "sensor_readings")
    hourly = _merge(spark, P.hourly_windows(stream, t.machines, delay), base, "sensor_hourly",
                    P.merge_by_key(["machine_id", "sensor_type", "hour_start"])).read()
    VersionedTable(spark, f"{base}/anomaly_counts_24h").commit(P.sliding_anomaly_counts(hourly))
    return hourly


def stream_uptime_sessions(spark: SparkSession, root: str, gap_minutes: float = T.DEFAULT_GAP_MINUTES,
                           out: str | None = None) -> DataFrame:
    """Reporting sessions per machine and sensor.  They are stored cut at midnight, so a
    batch writes only the days it has readings of; the result joins them."""
    base = out or new_run_dir(spark, "stream_uptime_sessions")
    sink = P.DaySummaries(_new_readings(spark, root, base), f"{base}/sessions_by_day",
                          lambda readings: T.session_pieces(readings, gap_minutes))
    _each_batch(spark, root, base, sink)
    return T.uptime_sessions(sink.table(spark), gap_minutes)


def stream_breach_alerts(spark: SparkSession, root: str, timeout_minutes: float = 60.0, out: str | None = None) -> DataFrame:
    """Sustained breaches of all readings so far.  Each is also appended to the table
    ``breach_alerts`` once, when it has ended.  Only sensors that have a breach rule are stored."""
    base = out or new_run_dir(spark, "stream_breach_alerts")
    sink = P.DaySummaries(_new_readings(spark, root, base, T.BREACH_MIN_SECONDS), f"{base}/breaches_by_day", T.breach_pieces,
                          P.BreachLog(f"{base}/breach_alerts", timeout_minutes))
    _each_batch(spark, root, base, sink)
    return T.sustained_runs(sink.table(spark)).drop("is_open")


def stream_order_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Production fact kept current from the order stream: each micro-batch is turned
    into fact rows, which replace stored ones only if they are newer.  A batch that is
    delivered again therefore changes nothing."""
    m = Marts(spark, root)
    base = out or new_run_dir(spark, "stream_order_upsert")
    table = production_fact_table(spark, f"{base}/fact_production")
    dim_machine, products = m.dim_machine.cache(), m.product_history.cache()

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(W.production_fact_rows(batch, dim_machine, products))

    run_available_now(table_stream(spark, root, "production_orders").writeStream.foreachBatch(merge)
                      .option("checkpointLocation", f"{base}/_checkpoints/fact_production")
                      .trigger(availableNow=True).start())
    dim_machine.unpersist(), products.unpersist()
    return table.read()
