"""Structured Streaming pipelines over telemetry and production orders.

Every pipeline writes to a sink folder and keeps its progress in a checkpoint
folder, so a stopped query restarts where it left off without losing or
repeating rows.  Aggregations run in update mode under a watermark (their state
is evicted once the watermark passes) and are merged into versioned tables by
key in ``foreachBatch``; a batch id that was already merged is skipped, so a
replayed batch changes nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.functions.machines import machine_id_lookup
from plantlytics.functions.versions import broadcast_checked
from plantlytics.operators import telemetry as T
from plantlytics.operators import warehouse as W
from plantlytics.schemas import TABLE_DDL
from plantlytics.sources.sinks import VersionedTable, committed, list_dirs, path_exists

DEFAULT_SOURCE = "telemetry"
# Longer than the readings' whole span with clocks that run a year ahead, so nothing is dropped.
WINDOW_DELAY = "1500 days"


def resolve_stream(stream: DataFrame, machines: DataFrame) -> DataFrame:
    """Stream-static join replacing tags by machine ids (unknown ids stay)."""
    lookup = broadcast_checked(machine_id_lookup(machines).select(
        F.col("raw_id").alias("_raw_id"), F.col("machine_id").alias("_resolved")))
    return (stream.join(lookup, F.col("machine_id") == F.col("_raw_id"), "left")
            .withColumn("machine_id", F.coalesce("_resolved", "machine_id")).drop("_raw_id", "_resolved"))


def ingest(stream: DataFrame, machines: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Raw telemetry stamped with source and micro-batch time and enriched with the
    machine's type, line and plant by exact id; unmatched readings stay."""
    m = broadcast_checked(machines.select("machine_id", "machine_type_code", "line_code", "plant_code"))
    return (stream.join(m, "machine_id", "left")
            .withColumn("_source", F.lit(source)).withColumn("_etl_loaded_at", F.current_timestamp()))


READING_KEY = ["machine_id", "sensor_type", "reading_timestamp"]


# Days with more readings than this in a batch are dealt to several tasks and files.
ROWS_PER_FILE = 1_000_000


class NewReadings:
    """Appends readings whose key is not stored yet.

    The table, partitioned by day, is itself the memory of what has been seen, so
    nothing is held in state and no reading is ever too late: files may come in any
    order, and a clock that runs ahead harms nothing.  Of repeats within a batch the
    highest reading_id stays.  A batch that is delivered again adds nothing.

    Readings are shuffled once, by day.  In the same order they are made unique, compared
    with the stored ones and written, so equal machines and sensors lie together in the files.
    ``sensors`` names the sensor types to keep; by default all are.
    """

    def __init__(self, path: str, machines: DataFrame, sensors: Iterable[str] | None = None):
        self.path, self.machines = path, machines
        self.wanted = F.lit(True) if sensors is None else F.col("sensor_type").isin(*sensors)

    def __call__(self, batch: DataFrame, batch_id: int) -> list[date]:
        """Store the new readings of a batch; returns the days that the batch has readings of."""
        spark, day = batch.sparkSession, F.to_date("reading_timestamp")
        sizes = {r["day"]: r["n"] for r in batch.groupBy(day.alias("day")).agg(F.count_if(self.wanted).alias("n")).collect()}
        others = [c for c in batch.columns if c not in (*READING_KEY, "reading_id")]
        rows = resolve_stream(batch.where(self.wanted), self.machines).withColumn("day", day).withColumn("_stored", F.lit(False))
        if path_exists(spark, self.path):
            stored = spark.read.schema(rows.drop("_stored").schema).parquet(self.path).where(F.col("day").isin(list(sizes)))
            rows = rows.unionByName(stored.select(*READING_KEY, "day", F.lit(True).alias("_stored")), allowMissingColumns=True)
        files = math.ceil(max(sizes.values(), default=1) / ROWS_PER_FILE) or 1
        dealt = rows.withColumn("_file", F.pmod(F.hash("reading_timestamp"), F.lit(files))).repartition("day", "_file")
        unique = dealt.groupBy("day", "_file", *READING_KEY).agg(
            F.max(F.struct("reading_id", *others)).alias("row"), F.max("_stored").alias("_stored"))
        unique.where(~F.col("_stored")).select(*READING_KEY, "row.*", "day").write.mode("append").partitionBy("day").parquet(self.path)
        return list(sizes)

    def stored(self, spark: SparkSession, days: list[date]) -> DataFrame:
        """All stored readings of some days."""
        return spark.read.schema(f"{TABLE_DDL['sensor_readings']}, day date").parquet(self.path).where(F.col("day").isin(days))


class DaySummaries:
    """``foreachBatch`` sink that stores new readings and keeps a summary of each day current.

    Only the days that a batch touches are read and summarised again, so late readings
    count as if they had come in time.  ``summarise`` turns readings into rows with the
    column ``day``.  Each batch writes one folder with its days, which replace the
    same days of earlier folders; a batch that is delivered again writes its folder anew.
    Every ``FULL_EVERY`` batches a folder holds all days, and older ones are no longer read.
    ``then(table, days)`` is called when a batch is written.
    """

    FULL_EVERY = 50

    def __init__(self, readings: NewReadings, path: str, summarise: Callable[[DataFrame], DataFrame],
                 then: Callable[[DataFrame, list[date]], None] | None = None):
        self.readings, self.path, self.summarise, self.then = readings, path, summarise, then

    def _folders(self, spark: SparkSession, before: float = math.inf) -> list[str]:
        """Folders that make up the table: the newest full one and all after it."""
        found = [n for n in list_dirs(spark, self.path) if int(n[6:14]) < before and committed(spark, f"{self.path}/{n}")]
        full = [i for i, name in enumerate(found) if name.endswith("-full")]
        return found[full[-1] if full else 0:]

    def table(self, spark: SparkSession, before: float = math.inf) -> DataFrame:
        """The summaries of all days, after all batches or those before a given one."""
        none = spark.createDataFrame([], TABLE_DDL["sensor_readings"]).withColumn("day", F.to_date("reading_timestamp"))
        schema = self.summarise(none).withColumn("_batch", F.lit(0).cast("long")).schema
        paths = [f"{self.path}/{name}" for name in self._folders(spark, before)]
        rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
        newest = rows.groupBy("day").agg(F.max("_batch").alias("_batch"))
        return rows.join(newest, ["day", "_batch"]).drop("_batch")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, days = batch.sparkSession, self.readings(batch, batch_id)
        if not days:
            return
        rows = self.summarise(self.readings.stored(spark, days))
        full = batch_id % self.FULL_EVERY == self.FULL_EVERY - 1
        if full:
            rows = rows.unionByName(self.table(spark, batch_id).where(~F.col("day").isin(days)))
        rows.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{self.path}/batch-{batch_id:08d}" + "-full" * full)
        if self.then:
            self.then(self.table(spark), days)


def hourly_windows(stream: DataFrame, machines: DataFrame, delay: str = WINDOW_DELAY) -> DataFrame:
    r = resolve_stream(stream, machines).withWatermark("reading_timestamp", delay)
    v = F.col("value").cast("double")
    return (r.groupBy("machine_id", "sensor_type", F.window("reading_timestamp", "1 hour"))
            .agg(F.count(F.lit(1)).alias("reading_count"), F.avg(v).alias("avg_value"),
                 F.min(v).alias("min_value"), F.max(v).alias("max_value"),
                 F.count_if(F.col("is_anomaly_flagged")).alias("anomaly_count"))
            .select("machine_id", "sensor_type", F.col("window.start").alias("hour_start"), "reading_count",
                    "avg_value", "min_value", "max_value", "anomaly_count"))


def sliding_anomaly_counts(hourly: DataFrame, hours: int = 24) -> DataFrame:
    """Flagged readings per machine in windows of ``hours`` that start every hour, from hourly counts.

    A machine's hour is one row, which counts in ``hours`` windows; readings are not copied.
    """
    counts = hourly.groupBy("machine_id", "hour_start").agg(F.sum("anomaly_count").alias("n"))
    length = F.make_interval(hours=F.lit(hours))
    starts = F.sequence(F.col("hour_start") - F.make_interval(hours=F.lit(hours - 1)), "hour_start", F.expr("INTERVAL 1 HOUR"))
    return (counts.select("machine_id", F.explode(starts).alias("window_start"), "n")
            .groupBy("machine_id", "window_start").agg(F.sum("n").alias("anomaly_count"))
            .select("machine_id", "window_start", (F.col("window_start") + length).alias("window_end"), "anomaly_count"))


class BatchMerge:
    """``foreachBatch`` sink merging each micro-batch into a versioned table.

    ``merge(stored, batch)`` returns the new table.  The last merged batch id is
    kept beside the table, so a batch delivered again is skipped."""

    def __init__(self, spark: SparkSession, path: str, merge):
        self.table = VersionedTable(spark, path)
        self.path = path.rstrip("/")
        self.merge = merge

    def _done(self, spark: SparkSession, batch_id: int) -> bool:
        return path_exists(spark, f"{self.path}/_batches/{batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self._done(spark, batch_id):
            return
        if not batch.isEmpty():
            stored = self.table.read()
            self.table.commit(self.merge(stored, batch))
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(
            f"{self.path}/_batches/{batch_id}")


def merge_by_key(keys):
    def merge(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
        return W.upsert(stored, batch, keys)
    return merge


class BreachLog:
    """Appends every breach run to a log once it has ended.

    A run has ended when its sensor sent a normal reading after it, or nothing for ``timeout_minutes``
    while others went on.  Runs are looked for from ``lookback_days`` before the touched
    days on.  A late reading that changes a logged run adds the run anew.
    """

    COLUMNS = ["machine_id", "sensor_type", "run_start", "run_end", "duration_sec", "readings", "peak_value"]

    def __init__(self, path: str, timeout_minutes: float = 60.0, lookback_days: int = 7):
        self.path, self.lookback = path, timedelta(days=lookback_days)
        self.timeout = F.expr(f"INTERVAL {int(timeout_minutes * 60)} SECONDS")

    def __call__(self, pieces: DataFrame, days: list[date]) -> None:
        pieces = pieces.where(F.col("day") >= F.lit(min(days) - self.lookback))
        newest = pieces.where(F.col("day").isin(days)).agg(F.max("run_end")).first()[0]
        ended = ~F.col("is_open") | (F.col("run_end") < F.lit(newest).cast("timestamp") - self.timeout)
        runs = T.sustained_runs(pieces).where(ended & (F.to_date("run_end") >= F.lit(min(days)))).select(*self.COLUMNS)
        if path_exists(pieces.sparkSession, self.path):
            logged = pieces.sparkSession.read.schema(runs.schema).parquet(self.path)
            runs = runs.join(logged, self.COLUMNS, "left_anti")
        runs.coalesce(1).write.mode("append").parquet(self.path)
