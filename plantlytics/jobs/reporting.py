"""Reporting and operational-view jobs: each reads a folder of source tables,
builds the star schema it needs and returns the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantlytics.jobs.common import AS_OF, Marts, materialize, open_tables
from plantlytics.operators import operations as E
from plantlytics.operators import reporting as R
from plantlytics.operators import restatements


def _daily_perf(m: Marts) -> DataFrame:
    return R.daily_machine_performance(m.fact_production, m.fact_maintenance, m.dim_machine, m.t.machines)


def _monthly(m: Marts) -> DataFrame:
    return R.monthly_financials(m.fact_production, m.dim_product, m.fact_maintenance)


def _stock(m: Marts) -> DataFrame:
    return R.inventory_status(m.fact_inventory, m.t.spare_parts)


def daily_machine_performance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Materialized daily machine performance mart."""
    return materialize(spark, _daily_perf(Marts(spark, root)), "daily_machine_performance", out)


def monthly_financials(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Materialized monthly revenue, cost and margin mart."""
    return materialize(spark, _monthly(Marts(spark, root)), "monthly_financials", out)


def inventory_status(spark: SparkSession, root: str) -> DataFrame:
    return _stock(Marts(spark, root))


def active_workforce(spark: SparkSession, root: str) -> DataFrame:
    m = Marts(spark, root)
    return R.active_workforce(m.employee_history, m.fact_quality)


def oee_ytd(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return R.oee_ytd(_daily_perf(Marts(spark, root)), as_of)


def fpy_ytd(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return R.fpy_ytd(Marts(spark, root).fact_production, as_of)


def reliability_ytd(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return R.reliability_ytd(Marts(spark, root).fact_maintenance, as_of)


def plant_performance(spark: SparkSession, root: str) -> DataFrame:
    return R.plant_performance(Marts(spark, root).fact_production)


def daily_machine_stats(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_machine_stats(_daily_perf(Marts(spark, root)))


def inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    m = Marts(spark, root)
    return R.inventory_turnover(m.fact_inventory, _stock(m))


def reliability_trends(spark: SparkSession, root: str) -> DataFrame:
    m = Marts(spark, root)
    return R.reliability_trends(m.fact_maintenance, m.dim_machine)


def defect_analysis(spark: SparkSession, root: str) -> DataFrame:
    m = Marts(spark, root)
    return R.defect_analysis(m.fact_quality, m.product_history)


def workforce_performance(spark: SparkSession, root: str) -> DataFrame:
    m = Marts(spark, root)
    return R.workforce_performance(m.fact_quality, m.employee_history)


def profitability_trend(spark: SparkSession, root: str) -> DataFrame:
    return R.profitability_trend(_monthly(Marts(spark, root)))


def yearly_kpis(spark: SparkSession, root: str) -> DataFrame:
    m = Marts(spark, root)
    return R.yearly_kpis(m.fact_production, R.profitability_trend(_monthly(m)))


def cost_per_unit(spark: SparkSession, root: str) -> DataFrame:
    m = Marts(spark, root)
    return R.cost_per_unit(_monthly(m), _daily_perf(m))


def stockout_risk(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = Marts(spark, root)
    return R.stockout_risk(m.fact_inventory, _stock(m), m.t.spare_parts, as_of)


def pm_compliance(spark: SparkSession, root: str) -> DataFrame:
    m = Marts(spark, root)
    return R.pm_compliance(m.fact_maintenance, m.dim_machine)


def bottleneck_machines(spark: SparkSession, root: str, as_of=AS_OF, k: int = 5) -> DataFrame:
    """The k machines with the lowest mean daily OEE over the last 30 days."""
    return R.bottleneck_machines(R.daily_machine_stats(_daily_perf(Marts(spark, root))), as_of, k)


def rework_impact(spark: SparkSession, root: str, code: str = R.REWORK_CODE) -> DataFrame:
    m = Marts(spark, root)
    return R.rework_impact(m.fact_quality, m.product_history, code)


def overtime_analysis(spark: SparkSession, root: str, threshold: int = R.HIGH_UTILIZATION_INSPECTIONS) -> DataFrame:
    m = Marts(spark, root)
    return R.overtime_analysis(R.active_workforce(m.employee_history, m.fact_quality), threshold)


# ---------------------------------------------------------------- operational views

def active_orders(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = open_tables(spark, root)
    return E.active_orders(t.production_orders, t.machines, t.products, as_of)


def downtime_summary(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = open_tables(spark, root)
    return E.downtime_summary(t.downtime_events, t.machines, as_of)


def anomaly_alerts(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = open_tables(spark, root)
    return E.anomaly_alerts(t.sensor_readings, t.machines, as_of)


def defect_summary(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = open_tables(spark, root)
    return E.defect_summary(t.quality_inspections, t.machines, t.defect_types, as_of)


def pm_status(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = open_tables(spark, root)
    return E.pm_status(t.pm_schedules, t.machines, as_of)


def late_data_restatements(spark: SparkSession, root: str, delay_hours: int = restatements.REPORT_DELAY_HOURS) -> DataFrame:
    """Machine-days whose figures changed after the daily report."""
    t = open_tables(spark, root)
    return restatements.late_data_restatements(t.production_orders, t.downtime_events, delay_hours)
