"""Warehouse jobs: history snapshots, dimensions and facts written as tables.

Tables that are updated in place (snapshots, the machine dimension, the
production fact) are versioned folders: the job reads the current version,
merges the increment and commits the next version only when something changed,
so a rerun adds nothing and a failed run leaves the previous version current.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.functions.columns import month_label
from plantlytics.jobs.common import Marts, materialize, open_tables
from plantlytics.operators import audits as A
from plantlytics.operators import warehouse as W
from plantlytics.plans.medallion import for_each_table
from plantlytics.session import new_run_dir
from plantlytics.sources.buckets import BucketedTable
from plantlytics.sources.sinks import VersionedTable, path_exists, write_partitioned


def _commit_if_changed(table: VersionedTable, before: DataFrame | None, after: DataFrame) -> DataFrame:
    if before is not None and after.exceptAll(before).isEmpty() and before.exceptAll(after).isEmpty():
        return before
    table.commit(after)
    return table.read()


def _snapshot(spark: SparkSession, source: DataFrame, key: str, attrs: list[str], out: str | None,
              name: str) -> DataFrame:
    table = VersionedTable(spark, out or new_run_dir(spark, name))
    history = table.read()
    updated = W.scd2_history(source, key, attrs, history)
    return _commit_if_changed(table, history, updated).select(*updated.columns)


def product_history_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Full version history of products: one row per version with validity interval."""
    t = open_tables(spark, root)
    return _snapshot(spark, t.products, "product_code", W.PRODUCT_ATTRS, out, "product_history")


def employee_history_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = open_tables(spark, root)
    return _snapshot(spark, t.employees, "employee_id", W.EMPLOYEE_ATTRS, out, "employee_history")


def dim_machine_keys(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Machine dimension whose keys stay stable as machines are added."""
    t = open_tables(spark, root)
    table = VersionedTable(spark, out or new_run_dir(spark, "dim_machine"))
    existing = table.read()
    updated = W.dim_machine(t.machines, existing)
    return _commit_if_changed(table, existing, updated).select(*updated.columns)


SHIFTS = [
    ("SHIFT-A", "Day Shift", "06:00:00", "14:00:00"),
    ("SHIFT-B", "Afternoon Shift", "14:00:00", "22:00:00"),
    ("SHIFT-C", "Night Shift", "22:00:00", "06:00:00"),
]


def conformed_dimensions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Shift, supplier and customer dimensions, each a table of its own, returned as one.

    Run again with the same ``out``, members keep their keys; without changes nothing is written."""
    t, base = open_tables(spark, root), out or new_run_dir(spark, "conformed_dimensions")
    shifts = spark.createDataFrame(SHIFTS, "shift_code string, shift_name string, shift_start_time string, shift_end_time string")
    shift_dim = W.dim_shift(shifts).select(
        F.col("shift_key").alias("member_key"), F.col("shift_code").alias("member_code"), F.col("shift_name").alias("member_name"),
        F.lit(None).cast("string").alias("member_group"), "start_time", "end_time")
    builders = {
        "shift": lambda old: shift_dim,
        "supplier": lambda old: W.partner_dimension(t.suppliers, "supplier_code", "supplier_name", "supplier_category",
                                                    "Unknown Supplier", old),
        "customer": lambda old: W.partner_dimension(t.customers, "customer_code", "customer_name", "region",
                                                    "Unknown Customer", old),
    }
    parts = []
    for name, build in builders.items():
        table = VersionedTable(spark, f"{base}/dim_{name}")
        old = table.read()
        parts.append(_commit_if_changed(table, old, build(old)).withColumn("dimension", F.lit(name)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(
        "dimension", "member_key", "member_code", "member_name", "member_group", "start_time", "end_time")


def production_fact_table(spark: SparkSession, path: str) -> BucketedTable:
    return BucketedTable(spark, path, "order_id", "updated_at")


def fact_production_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Production fact merged by order_id from order rows updated after the newest
    row already in the fact (all of them when the fact is empty).  Only the buckets
    of changed orders are written."""
    m = Marts(spark, root)
    table = production_fact_table(spark, out or new_run_dir(spark, "fact_production"))
    mark, orders = table.newest_version(), m.t.production_orders
    if mark is not None:
        orders = orders.where(F.col("updated_at") > F.lit(mark).cast("timestamp"))
    table.merge(W.production_fact_rows(orders, m.dim_machine, m.product_history))
    return table.read()


def merge_sensor_fact(spark: SparkSession, readings: DataFrame, machines: DataFrame, machine_dim: DataFrame,
                      path: str) -> None:
    """Merge readings into the month-partitioned sensor fact by reading_id.

    A reading that arrives again with other values replaces the stored one, also when
    its month changed.  Only months that hold new or changed readings are written anew,
    so replaying an increment writes nothing.  A month's rows are spread over several tasks.
    A month that loses its last reading gets a row without a reading_id, as a partition is
    only replaced by rows; ``read_sensor_fact`` leaves it out.
    """
    rows = W.sensor_fact_rows(readings, machines, machine_dim).withColumn("month", month_label("reading_timestamp"))
    if path_exists(spark, path):
        fact = spark.read.schema(rows.schema).parquet(path)
        content = F.struct(*[c for c in rows.columns if c != "reading_id"])
        fact = fact.where("reading_id is not null")
        known = fact.select("reading_id", content.alias("known"))
        changed = rows.withColumn("new", content).join(known, "reading_id", "left").where(~F.col("known").eqNullSafe(F.col("new")))
        changed = changed.select(*rows.columns, F.col("known.month").alias("old_month")).persist()
        months = changed.select(F.explode(F.array_compact(F.array("month", "old_month"))).alias("month")).distinct()
        touched = [r["month"] for r in months.collect()]
        kept = fact.where(F.col("month").isin(touched)).join(changed.select("reading_id"), "reading_id", "left_anti")
        if touched:
            merged = kept.unionByName(changed.drop("old_month"))
            left = {r["month"] for r in merged.select("month").distinct().collect()}
            emptied = spark.createDataFrame([(m,) for m in touched if m not in left], "month string")
            write_partitioned(_spread(merged.unionByName(emptied, allowMissingColumns=True)), path, "month")
        changed.unpersist()
    else:
        write_partitioned(_spread(rows), path, "month")


def read_sensor_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where("reading_id is not null").select(
        "reading_id", "date_key", "time_key", "machine_id", "machine_key", "sensor_type", "reading_value", "reading_timestamp")


def _spread(rows: DataFrame, tasks_per_month: int = 8) -> DataFrame:
    return rows.repartition("month", F.pmod(F.hash("reading_id"), F.lit(tasks_per_month)))


def fact_sensor_readings_incremental(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    m = Marts(spark, root)
    path = out or new_run_dir(spark, "fact_sensor_readings")
    merge_sensor_fact(spark, m.t.sensor_readings, m.t.machines, m.dim_machine, path)
    return read_sensor_fact(spark, path)


def fact_quality(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return materialize(spark, Marts(spark, root).fact_quality, "fact_quality", out)


def fact_maintenance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return materialize(spark, Marts(spark, root).fact_maintenance, "fact_maintenance", out)


def fact_inventory(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return materialize(spark, Marts(spark, root).fact_inventory, "fact_inventory", out)


def _marts(m: Marts) -> dict[str, DataFrame]:
    return {"dim_date": m.dim_date, "dim_machine": m.dim_machine, "dim_product": m.dim_product,
            "dim_employee": m.dim_employee, "fact_production": m.fact_production,
            "fact_quality": m.fact_quality, "fact_maintenance": m.fact_maintenance,
            "fact_inventory": m.fact_inventory, "fact_sensor_readings": m.fact_sensor_readings}


def mart_tests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The declared warehouse tests over freshly built marts; the report is written
    and no failing test stops the build."""
    report = A.mart_tests(_marts(Marts(spark, root)))
    return materialize(spark, report, "mart_tests", out)


def warehouse_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Staging, both history snapshots, dimensions, the five facts and the mart
    tests, each written in dependency order under one folder.  Marts are read back
    from their written tables, so later steps start from committed data.  Returns
    one row per written table with its row count."""
    base = out or new_run_dir(spark, "warehouse")
    m = Marts(spark, root)
    t = m.t
    order: list[str] = []

    def put(name: str, build, partition_by=None) -> DataFrame:
        writer = build().write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    def wave(steps: dict) -> dict:
        """Steps that do not depend on each other, written concurrently."""
        order.extend(steps)
        built = for_each_table(lambda name: put(name, *steps[name]), list(steps))
        return dict(zip(steps, built))

    first = wave({
        "stg_products": (lambda: W.stage_products(t.products),),
        "stg_employees": (lambda: W.stage_employees(t.employees),),
        "stg_machines": (lambda: W.stage_machines(t.machines),),
        "stg_production_orders": (lambda: W.stage_production_orders(t.production_orders),),
        "snp_products": (lambda: W.product_history(t.products),),
        "snp_employees": (lambda: W.employee_history(t.employees),),
        "dim_machine": (lambda: W.dim_machine(t.machines),),
        "dim_date": (lambda: W.dim_date(spark),),
        "dim_time": (lambda: W.dim_time(spark),),
        "fact_inventory": (lambda: W.fact_inventory(t.material_movements),),
    })
    products_hist, employees_hist, dim_machine = first["snp_products"], first["snp_employees"], first["dim_machine"]
    second = wave({
        "dim_product": (lambda: W.dim_product(products_hist),),
        "dim_employee": (lambda: W.dim_employee(employees_hist),),
        "fact_production": (lambda: W.production_fact_rows(t.production_orders, dim_machine, products_hist),),
        "fact_quality": (lambda: W.fact_quality(t.quality_inspections, t.production_orders, dim_machine,
                                                products_hist, employees_hist),),
        "fact_maintenance": (lambda: W.fact_maintenance(t.maintenance_logs, t.material_movements, t.machines,
                                                        dim_machine, employees_hist),),
        "fact_sensor_readings": (lambda: W.sensor_fact_rows(t.sensor_readings, t.machines, dim_machine)
                                 .withColumn("month", month_label("reading_timestamp")), "month"),
    })
    marts = {name: df for name, df in {**first, **second}.items() if name.startswith(("dim_", "fact_"))}
    wave({"mart_tests": (lambda: A.mart_tests(marts),)})
    written = [(name, f"{base}/{name}") for name in order]
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), F.lit(path).alias("path"), "row_count")
              for name, path in written]
    return reduce(lambda a, b: a.unionByName(b), counts)


def working_calendar(spark: SparkSession, root: str, holidays: DataFrame | None = None) -> DataFrame:
    """The working calendar for every day from the first to the last planned order
    start (one small aggregate over the orders), with holiday flags when a holiday
    table is given."""
    span = open_tables(spark, root).production_orders.agg(
        F.to_date(F.min("planned_start")).alias("lo"), F.to_date(F.max("planned_start")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    return W.working_calendar(days, holidays)
