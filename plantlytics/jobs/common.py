"""Shared wiring for jobs: source tables, the star schema built from them, and
materialized outputs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from plantlytics import DEFAULT_AS_OF
from plantlytics.operators import warehouse as W
from plantlytics.session import new_run_dir, use_utc
from plantlytics.sources.tables import Tables

AS_OF = DEFAULT_AS_OF


def open_tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables(spark, root)


class Marts:
    """The star schema derived from one folder of source tables, built lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.t = open_tables(spark, root)

    @cached_property
    def dim_machine(self) -> DataFrame:
        return W.dim_machine(self.t.machines)

    @cached_property
    def product_history(self) -> DataFrame:
        return W.product_history(self.t.products)

    @cached_property
    def employee_history(self) -> DataFrame:
        return W.employee_history(self.t.employees)

    @cached_property
    def dim_product(self) -> DataFrame:
        return W.dim_product(self.product_history)

    @cached_property
    def dim_employee(self) -> DataFrame:
        return W.dim_employee(self.employee_history)

    @cached_property
    def dim_date(self) -> DataFrame:
        return W.dim_date(self.spark)

    @cached_property
    def fact_production(self) -> DataFrame:
        return W.production_fact_rows(self.t.production_orders, self.dim_machine, self.product_history)

    @cached_property
    def fact_maintenance(self) -> DataFrame:
        return W.fact_maintenance(self.t.maintenance_logs, self.t.material_movements, self.t.machines,
                                  self.dim_machine, self.employee_history)

    @cached_property
    def fact_quality(self) -> DataFrame:
        return W.fact_quality(self.t.quality_inspections, self.t.production_orders, self.dim_machine,
                              self.product_history, self.employee_history)

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return W.fact_inventory(self.t.material_movements)

    @cached_property
    def fact_sensor_readings(self) -> DataFrame:
        return W.sensor_fact_rows(self.t.sensor_readings, self.t.machines, self.dim_machine)


def materialize(spark: SparkSession, df: DataFrame, name: str, out: str | None = None,
                partition_by=None) -> DataFrame:
    """Write ``df`` as a Parquet table (a fresh run folder unless ``out`` is given)
    and return the table read back."""
    path = out or new_run_dir(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    back = spark.read.parquet(path)
    return back.select(*df.columns)
