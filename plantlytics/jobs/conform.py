"""Conforming jobs: quarantine, de-duplication, id resolution, defaults, units,
shifts, the overwrite-style employee dimension, telemetry retention and the
source profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.jobs.common import AS_OF, open_tables
from plantlytics.operators import conform as C
from plantlytics.session import new_run_dir
from plantlytics.sources import sinks


def quarantine_split(spark: SparkSession, root: str, load_time=C.DEFAULT_LOAD_TIME,
                     out: str | None = None) -> DataFrame:
    """Write every reading once, partitioned by outcome: ``is_quarantined=false``
    holds the accepted readings and ``is_quarantined=true`` the quarantined ones
    with their reasons.  Returns every reading's outcome read back from the table."""
    t = open_tables(spark, root)
    path = f"{out or new_run_dir(spark, 'quarantine')}/readings"
    checked = C.quarantine_reasons(t.sensor_readings, t.machines, load_time)
    sinks.write_table(checked, path, partition_by="is_quarantined")
    return spark.read.parquet(path).select("reading_id", "machine_id", "reasons",
                                           F.col("is_quarantined").cast("boolean").alias("is_quarantined"))


def dedupe_latest(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return C.dedupe_latest(t.sensor_readings, t.machines)


def resolve_machine_ids(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return C.machine_id_report({"sensor_readings": t.sensor_readings, "maintenance_logs": t.maintenance_logs},
                               t.machines)


def conform_defaults(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write conformed copies of the four tables and report what each default filled."""
    t = open_tables(spark, root)
    base = out or new_run_dir(spark, "conformed")
    reports = []
    for name, rules in C.default_rules().items():
        sinks.write_table(C.apply_defaults(t[name], rules), f"{base}/{name}")
        reports.append(C.default_counts(name, t[name], rules))
    return reduce(DataFrame.unionByName, reports)


def standardize_measurements(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return C.measurements_mm(t.quality_inspections, t.production_orders)


def assign_shift(spark: SparkSession, root: str) -> DataFrame:
    return C.assign_shift(open_tables(spark, root).downtime_events)


def type1_dimensions(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Merge the employees into an overwrite-style dimension kept at ``out`` (a new
    version per load, newest state per employee wins) and return it with tenure."""
    t = open_tables(spark, root)
    table = sinks.VersionedTable(spark, out or new_run_dir(spark, "dim_employee_type1"))
    table.commit(C.type1_merge(table.read(), t.employees))
    return C.with_tenure(table.read(), as_of).select(
        "employee_id", "role_code", "department_code", "shift_assignment", "hire_date", "is_active",
        "tenure_days")


def retention_archive(spark: SparkSession, root: str, as_of=AS_OF, keep_days: int = 90,
                      out: str | None = None) -> DataFrame:
    """Write expired months to the archive first, then the remaining months as the
    new active table; report rows per month from what was written."""
    t = open_tables(spark, root)
    base = out or new_run_dir(spark, "retention")
    tagged = C.month_destination(t.sensor_readings, as_of, keep_days)
    for destination in ("archive", "active"):
        sinks.write_table(tagged.where(F.col("destination") == destination).drop("destination"),
                          f"{base}/{destination}", partition_by="month")
    schema = tagged.drop("destination").schema
    written = [spark.read.schema(schema).parquet(f"{base}/{d}").groupBy("month").agg(F.count(F.lit(1)).alias("row_count"))
               .withColumn("destination", F.lit(d)) for d in ("archive", "active")]
    return reduce(DataFrame.unionByName, written).select("month", "destination", "row_count")


def source_profile(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = open_tables(spark, root)
    parts = [C.profile_table(name, t[name], col, as_of) for name, col in C.EVENT_TIME_COLUMNS.items()]
    return reduce(DataFrame.unionByName, parts)
