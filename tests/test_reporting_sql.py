"""Reporting and operational-view jobs agree with their reference SQL."""

import pytest

from compare import assert_same_rows
from table_folders import data_dir
from plantlytics.jobs import reporting as J
from plantlytics.jobs import reporting_sql as S

CASES = {
    "daily_machine_performance": (J.daily_machine_performance, S.DAILY_MACHINE_PERFORMANCE_SQL, False),
    "daily_machine_stats": (J.daily_machine_stats, S.DAILY_MACHINE_STATS_SQL, False),
    "bottleneck_machines": (J.bottleneck_machines, S.BOTTLENECK_MACHINES_SQL, True),
    "oee_ytd": (J.oee_ytd, S.OEE_YTD_SQL, False),
    "monthly_financials": (J.monthly_financials, S.MONTHLY_FINANCIALS_SQL, False),
    "profitability_trend": (J.profitability_trend, S.PROFITABILITY_TREND_SQL, False),
    "yearly_kpis": (J.yearly_kpis, S.YEARLY_KPIS_SQL, True),
    "cost_per_unit": (J.cost_per_unit, S.COST_PER_UNIT_SQL, True),
    "inventory_status": (J.inventory_status, S.INVENTORY_STATUS_SQL, False),
    "inventory_turnover": (J.inventory_turnover, S.INVENTORY_TURNOVER_SQL, False),
    "stockout_risk": (J.stockout_risk, S.STOCKOUT_RISK_SQL, True),
    "active_workforce": (J.active_workforce, S.ACTIVE_WORKFORCE_SQL, False),
    "overtime_analysis": (J.overtime_analysis, S.OVERTIME_ANALYSIS_SQL, True),
    "fpy_ytd": (J.fpy_ytd, S.FPY_YTD_SQL, False),
    "reliability_ytd": (J.reliability_ytd, S.RELIABILITY_YTD_SQL, False),
    "plant_performance": (J.plant_performance, S.PLANT_PERFORMANCE_SQL, True),
    "reliability_trends": (J.reliability_trends, S.RELIABILITY_TRENDS_SQL, False),
    "defect_analysis": (J.defect_analysis, S.DEFECT_ANALYSIS_SQL, False),
    "rework_impact": (J.rework_impact, S.REWORK_IMPACT_SQL, True),
    "workforce_performance": (J.workforce_performance, S.WORKFORCE_PERFORMANCE_SQL, False),
    "pm_compliance": (J.pm_compliance, S.PM_COMPLIANCE_SQL, True),
    "active_orders": (J.active_orders, S.ACTIVE_ORDERS_SQL, False),
    "downtime_summary": (J.downtime_summary, S.DOWNTIME_SUMMARY_SQL, False),
    "anomaly_alerts": (J.anomaly_alerts, S.ANOMALY_ALERTS_SQL, False),
    "defect_summary": (J.defect_summary, S.DEFECT_SUMMARY_SQL, False),
    "pm_status": (J.pm_status, S.PM_STATUS_SQL, False),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql, ordered = CASES[name]
    root = data_dir(scale)
    assert_same_rows(job(spark, root), sql, root, ordered=ordered)
