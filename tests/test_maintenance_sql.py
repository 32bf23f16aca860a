"""Maintenance and quality-control jobs agree with their reference SQL."""

import pytest

from compare import assert_same_rows
from table_folders import data_dir
from plantlytics.jobs import maintenance as J
from plantlytics.jobs import maintenance_sql as S

CASES = {
    "rolling_mtbf": (J.rolling_mtbf, S.ROLLING_MTBF_SQL),
    "maintenance_event_facts": (J.maintenance_event_facts, S.MAINTENANCE_EVENT_FACTS_SQL),
    "maintenance_summary": (J.maintenance_summary, S.MAINTENANCE_SUMMARY_SQL),
    "next_pm_due": (J.next_pm_due, S.NEXT_PM_DUE_SQL),
    "reorder_alerts": (J.reorder_alerts, S.REORDER_ALERTS_SQL),
    "defect_rates": (J.defect_rates, S.DEFECT_RATES_SQL),
    "pareto_defects": (J.pareto_defects, S.PARETO_DEFECTS_SQL),
    "pareto_downtime": (J.pareto_downtime, S.PARETO_DOWNTIME_SQL),
    "control_chart": (J.control_chart, S.CONTROL_CHART_SQL),
    "process_capability": (J.process_capability, S.PROCESS_CAPABILITY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    root = data_dir(scale)
    assert_same_rows(job(spark, root), sql, root)


WEEKLY_BY_TYPE_SQL = """
WITH q AS (SELECT DISTINCT ON (inspection_id) * FROM quality_inspections),
g AS (SELECT inspection_type_code, strftime(date_trunc('week', inspection_timestamp), '%Y-%m-%d') AS period,
             count(*) AS inspections, CAST(sum(sample_size) AS BIGINT) AS units_sampled,
             CAST(sum(defects_found) AS BIGINT) AS defects,
             count(*) FILTER (WHERE defects_found = 0) AS clean, count(*) FILTER (WHERE pass_fail = 'P') AS passed
      FROM q WHERE sample_size <> 0 AND inspection_type_code <> 'FIRST-ARTICLE' GROUP BY 1, 2)
SELECT inspection_type_code, period, inspections, units_sampled, defects,
       defects / nullif(units_sampled, 0) AS defect_rate, defects / nullif(units_sampled, 0) * 1000000 AS ppm,
       clean / inspections AS fpy, passed / inspections AS pass_rate
FROM g
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_defect_rates_by_type_and_week(spark, scale):
    from plantlytics.jobs.common import open_tables
    from plantlytics.operators.spc import defect_rates

    root = data_dir(scale)
    df = defect_rates(open_tables(spark, root).quality_inspections, by=["inspection_type_code"], grain="week")
    assert_same_rows(df, WEEKLY_BY_TYPE_SQL, root)


BY_TECHNICIAN_SQL = f"""
WITH {S.WORK_ORDERS},
k AS (SELECT * FROM wo WHERE machine_id IN (SELECT machine_id FROM machines)),
g AS (SELECT technician_id, count(*) AS work_orders, sum(CAST(downtime_minutes AS DOUBLE)) AS all_min,
             sum(CAST(downtime_minutes AS DOUBLE)) FILTER (WHERE event_type = 'Planned') AS planned_min
      FROM k GROUP BY 1),
c AS (SELECT technician_id, failure_code, count(*) AS n FROM k WHERE failure_code IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY technician_id ORDER BY n DESC, failure_code) = 1)
SELECT g.technician_id, work_orders, coalesce(all_min, 0) / 60.0 AS downtime_hours,
       coalesce(planned_min, 0) / nullif(all_min, 0) AS planned_share, c.failure_code AS top_failure_code,
       coalesce(c.n, 0) AS top_failure_count
FROM g LEFT JOIN c ON g.technician_id IS NOT DISTINCT FROM c.technician_id
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_maintenance_summary_by_technician(spark, scale):
    from plantlytics.jobs.common import open_tables
    from plantlytics.operators.maintenance import maintenance_summary

    root = data_dir(scale)
    t = open_tables(spark, root)
    df = maintenance_summary(t.maintenance_logs, t.machines, by=["technician_id"])
    assert_same_rows(df, BY_TECHNICIAN_SQL, root)
