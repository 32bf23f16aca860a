"""Maintenance and quality-control jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantlytics.jobs.common import AS_OF, open_tables
from plantlytics.operators import maintenance as M
from plantlytics.operators import spc as S


def rolling_mtbf(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = open_tables(spark, root)
    return M.rolling_mtbf(t.downtime_events, t.machines, as_of)


def maintenance_event_facts(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return M.maintenance_event_facts(t.maintenance_logs, t.material_movements, t.pm_schedules, t.machines)


def maintenance_summary(spark: SparkSession, root: str, date_from=None, date_to=None) -> DataFrame:
    t = open_tables(spark, root)
    return M.maintenance_summary(t.maintenance_logs, t.machines, date_from, date_to)


def next_pm_due(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return M.next_pm_due(t.pm_schedules, t.maintenance_logs, t.production_orders)


def reorder_alerts(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return M.reorder_alerts(open_tables(spark, root).spare_parts, as_of)


def defect_rates(spark: SparkSession, root: str) -> DataFrame:
    return S.defect_rates(open_tables(spark, root).quality_inspections)


def pareto_defects(spark: SparkSession, root: str) -> DataFrame:
    return S.pareto_defects(open_tables(spark, root).quality_inspections)


def pareto_downtime(spark: SparkSession, root: str) -> DataFrame:
    return S.pareto_downtime(open_tables(spark, root).downtime_events)


def control_chart(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return S.control_chart(t.quality_inspections, t.production_orders)


def process_capability(spark: SparkSession, root: str, tolerance: float = S.SPEC_TOLERANCE_MM) -> DataFrame:
    t = open_tables(spark, root)
    return S.process_capability(t.quality_inspections, t.production_orders, tolerance)


def quality_holds(spark: SparkSession, root: str) -> DataFrame:
    """Production lots that belong on quality hold."""
    t = open_tables(spark, root)
    return S.quality_holds(t.quality_inspections, t.defect_types, t.production_orders)


def pm_effectiveness(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Failures before and after each completed preventive work order."""
    t = open_tables(spark, root)
    return M.pm_effectiveness(t.maintenance_logs, t.machines, as_of)


def parts_demand_forecast(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Expected issues of every spare part in the next two weeks, with past forecasts beside what came."""
    t = open_tables(spark, root)
    return M.parts_demand_forecast(t.material_movements, t.spare_parts, as_of)
