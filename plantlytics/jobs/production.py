"""Production jobs: order and rolled-up OEE, unit summaries, throughput, efficiency,
energy and the headline dashboard row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantlytics.jobs.common import AS_OF, materialize, open_tables
from plantlytics.operators import energy as E
from plantlytics.operators import production as P


def _components(spark: SparkSession, root: str, planned_min: float) -> DataFrame:
    t = open_tables(spark, root)
    return P.order_components(t.production_orders, t.downtime_events, t.products, planned_min)


def order_oee(spark: SparkSession, root: str, planned_min: float = P.PLANNED_MINUTES) -> DataFrame:
    return P.order_oee(_components(spark, root, planned_min))


def oee_rollup(spark: SparkSession, root: str, planned_min: float = P.PLANNED_MINUTES,
               target: float = P.OEE_TARGET) -> DataFrame:
    return P.oee_rollup(_components(spark, root, planned_min), target)


def oee_by_shift(spark: SparkSession, root: str, planned_min: float = P.PLANNED_MINUTES,
                 target: float = P.OEE_TARGET) -> DataFrame:
    """OEE per machine, shift code and month of the order's end, from summed
    components of completed orders, with the gap to target and the band."""
    return P.oee_rollup(_components(spark, root, planned_min), target, by=("machine_id", "shift_code"))


def production_summary(spark: SparkSession, root: str, date_from=None, date_to=None) -> DataFrame:
    return P.production_summary(open_tables(spark, root).production_orders, date_from, date_to)


def throughput_cycle_time(spark: SparkSession, root: str, planned_min: float = P.PLANNED_MINUTES) -> DataFrame:
    return P.throughput_cycle_time(_components(spark, root, planned_min))


def production_efficiency(spark: SparkSession, root: str, planned_min: float = P.PLANNED_MINUTES) -> DataFrame:
    t = open_tables(spark, root)
    return P.production_efficiency(t.production_orders, t.products, t.machines, planned_min)


def energy_per_order(spark: SparkSession, root: str, tariff: float = P.TARIFF_PER_KWH) -> DataFrame:
    t = open_tables(spark, root)
    return P.energy_per_order(t.production_orders, t.sensor_readings, t.machines, tariff)


def idle_energy(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return P.idle_energy(t.production_orders, t.sensor_readings, t.machines)


def dashboard_summary(spark: SparkSession, root: str, date_from=None, date_to=None) -> DataFrame:
    t = open_tables(spark, root)
    return P.dashboard_summary(t.production_orders, t.downtime_events, t.maintenance_logs, t.quality_inspections,
                               date_from, date_to)


def on_time_delivery(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = open_tables(spark, root)
    return P.on_time_delivery(t.shipments, t.customers, as_of)


def shift_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The supervisors' report per line and shift, written as a table."""
    t = open_tables(spark, root)
    return materialize(spark, P.shift_report(t.machines, t.production_orders, t.downtime_events, t.quality_inspections),
                       "shift_report", out)


def energy_bill(spark: SparkSession, root: str) -> DataFrame:
    """Energy and its cost at time-of-day prices, per line, month and state."""
    t = open_tables(spark, root)
    return E.energy_bill(t.production_orders, t.sensor_readings, t.machines, t.tariffs)
