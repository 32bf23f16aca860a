"""Reference SQL (DuckDB dialect) for the reporting and operational-view jobs.

Each constant states, over the raw source tables registered as views under
their own names, what the job of the same name returns for as_of
2024-12-31 00:00 UTC.  Tests run both and compare.  Rounding half away from
zero is written with floor, as in ``round_half_away``.
"""

from __future__ import annotations


def _r(expr: str, places: int) -> str:
    s = 10 ** places
    return f"(sign({expr}) * floor(abs({expr}) * {s} + 0.5) / {s})"


def _utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def _date_key(ts: str) -> str:
    return f"CAST(strftime(timezone('UTC', {ts}), '%Y%m%d') AS INTEGER)"


AS_OF = "TIMESTAMPTZ '2024-12-31 00:00:00+00'"

CURRENT_ORDERS = """cur AS (
  SELECT * FROM production_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)"""

LATEST_PRODUCTS = """lp AS (
  SELECT * FROM products
  QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY updated_at DESC) = 1)"""

LATEST_EMPLOYEES = """le AS (
  SELECT * FROM employees
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC) = 1)"""

MACHINE_LOOKUP = """lk AS (
  SELECT raw_id, arg_min(machine_id, prio) AS machine_id FROM (
    SELECT machine_id AS raw_id, machine_id, 1 AS prio FROM machines
    UNION ALL SELECT scada_tag_name, machine_id, 2 FROM machines WHERE scada_tag_name IS NOT NULL
    UNION ALL SELECT asset_tag_number, machine_id, 3 FROM machines WHERE asset_tag_number IS NOT NULL)
  GROUP BY raw_id)"""

WORK_ORDERS = f"""wo AS (
  SELECT w.* REPLACE (coalesce(lk.machine_id, w.machine_id) AS machine_id)
  FROM (SELECT DISTINCT ON (work_order_id) * FROM maintenance_logs) w LEFT JOIN lk ON w.machine_id = lk.raw_id)"""

PARTS_COST = """mv AS (SELECT DISTINCT ON (movement_id) * FROM material_movements),
pc AS (
  SELECT work_order_id, SUM(total_cost) AS parts_cost FROM mv
  WHERE movement_type = 'GOODS_ISSUE' AND work_order_id IS NOT NULL GROUP BY work_order_id)"""

INSPECTIONS = """qi AS (SELECT DISTINCT ON (inspection_id) * FROM quality_inspections)"""

DAILY_PERF_CTE = f"""{MACHINE_LOOKUP},
{CURRENT_ORDERS},
{WORK_ORDERS},
prod AS (
  SELECT {_date_key('c.actual_start')} AS date_key, coalesce(lk.machine_id, c.machine_id) AS machine_id,
         SUM(planned_units) AS tp, SUM(actual_units) AS ta, SUM(good_units) AS tg, SUM(scrap_units) AS ts
  FROM cur c LEFT JOIN lk ON c.machine_id = lk.raw_id GROUP BY 1, 2),
maint AS (
  SELECT {_date_key('downtime_start')} AS date_key, machine_id, SUM(downtime_minutes)::DOUBLE AS dt
  FROM wo GROUP BY 1, 2),
perf AS (
  SELECT p.date_key, p.machine_id, m.machine_name, m.line_code,
         p.tp AS total_planned_units, p.ta AS total_actual_units, p.tg AS total_good_units,
         p.ts AS total_scrap_units, coalesce(x.dt, 0.0) AS total_downtime_minutes,
         greatest(0.0, (1440.0 - coalesce(x.dt, 0.0)) / 1440.0) AS availability_pct,
         CASE WHEN p.tp > 0 THEN p.ta::DOUBLE / p.tp ELSE 0.0 END AS performance_pct,
         CASE WHEN p.ta > 0 THEN p.tg::DOUBLE / p.ta ELSE 0.0 END AS quality_pct
  FROM prod p LEFT JOIN maint x ON p.date_key = x.date_key AND p.machine_id = x.machine_id
  LEFT JOIN machines m ON p.machine_id = m.machine_id)"""

DAILY_MACHINE_PERFORMANCE_SQL = f"""WITH {DAILY_PERF_CTE}
SELECT * FROM perf"""

STATS_CTE = f"""{DAILY_PERF_CTE},
stats AS (
  SELECT date_key, machine_id, machine_name, line_code, total_good_units AS throughput,
         total_scrap_units AS scrap,
         {_r('quality_pct * 100.0', 2)} AS quality_rate,
         {_r('performance_pct * 100.0', 2)} AS performance_rate,
         {_r('availability_pct * 100.0', 2)} AS availability_rate,
         {_r('quality_pct * performance_pct * availability_pct * 100.0', 2)} AS oee_pct,
         SUM(total_good_units) OVER (PARTITION BY machine_id ORDER BY date_key NULLS FIRST
                                     ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_throughput
  FROM perf)"""

DAILY_MACHINE_STATS_SQL = f"""WITH {STATS_CTE}
SELECT * FROM stats"""

BOTTLENECK_MACHINES_SQL = f"""WITH {STATS_CTE}
SELECT machine_name, line_code, AVG(oee_pct) AS avg_oee, AVG(availability_rate) AS avg_availability,
       AVG(performance_rate) AS avg_performance, AVG(quality_rate) AS avg_quality
FROM stats WHERE date_key >= 20241201
GROUP BY machine_name, line_code
ORDER BY avg_oee NULLS LAST, machine_name, line_code LIMIT 5"""

OEE_YTD_SQL = f"""WITH {DAILY_PERF_CTE},
w AS (
  SELECT SUM(availability_pct * total_planned_units) / NULLIF(SUM(total_planned_units), 0) AS a,
         SUM(performance_pct * total_planned_units) / NULLIF(SUM(total_planned_units), 0) AS p,
         SUM(quality_pct * total_planned_units) / NULLIF(SUM(total_planned_units), 0) AS q
  FROM perf WHERE date_key BETWEEN 20240101 AND 20241231)
SELECT {_r('a * p * q * 100.0', 2)} AS oee_ytd_pct, {_r('a * 100.0', 2)} AS availability_ytd_pct,
       {_r('p * 100.0', 2)} AS performance_ytd_pct, {_r('q * 100.0', 2)} AS quality_ytd_pct FROM w"""

FINANCIALS_CTE = f"""{MACHINE_LOOKUP},
{CURRENT_ORDERS},
{LATEST_PRODUCTS},
{WORK_ORDERS},
{PARTS_COST},
daily AS (
  SELECT {_utc_date('c.actual_start')} AS d, SUM(c.good_units * p.unit_price)::DOUBLE AS rev,
         SUM(c.actual_units * p.unit_price)::DOUBLE * 0.6 AS cost
  FROM cur c JOIN lp p ON c.product_code = p.product_code
  WHERE c.actual_start IS NOT NULL GROUP BY 1),
dparts AS (
  SELECT {_utc_date('wo.downtime_start')} AS d, SUM(coalesce(pc.parts_cost, 0))::DOUBLE AS parts
  FROM wo LEFT JOIN pc ON wo.work_order_id = pc.work_order_id GROUP BY 1),
fin AS (
  SELECT year(d)::INTEGER AS year, month(d)::INTEGER AS month, SUM(rev) AS total_revenue,
         SUM(cost) AS total_production_cost, SUM(coalesce(parts, 0.0)) AS total_maintenance_cost,
         SUM(rev - cost - coalesce(parts, 0.0)) AS gross_margin
  FROM daily LEFT JOIN dparts USING (d) GROUP BY 1, 2),
trend AS (
  SELECT *, {_r('100.0 * gross_margin / NULLIF(total_revenue, 0)', 2)} AS gross_margin_pct,
         SUM(gross_margin) OVER (PARTITION BY year ORDER BY month
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_gross_margin
  FROM fin)"""

MONTHLY_FINANCIALS_SQL = f"""WITH {FINANCIALS_CTE}
SELECT * FROM fin"""

PROFITABILITY_TREND_SQL = f"""WITH {FINANCIALS_CTE}
SELECT * FROM trend"""

YEARLY_KPIS_SQL = f"""WITH {FINANCIALS_CTE},
om AS (
  SELECT year(actual_start AT TIME ZONE 'UTC')::INTEGER AS year, month(actual_start AT TIME ZONE 'UTC')::INTEGER AS month,
         SUM(good_units) AS g, SUM(actual_units) AS a
  FROM cur WHERE actual_start IS NOT NULL GROUP BY 1, 2),
y AS (
  SELECT om.year, SUM(g) AS total_production, {_r('100.0 * SUM(g) / NULLIF(SUM(a), 0)', 2)} AS yearly_yield_pct,
         MAX(t.ytd_gross_margin) AS total_gross_margin
  FROM om LEFT JOIN trend t ON om.year = t.year AND om.month = t.month GROUP BY om.year)
SELECT y.*, (SELECT SUM(gross_margin) FROM fin WHERE fin.year = y.year) AS annual_gross_margin
FROM y ORDER BY year DESC"""

COST_PER_UNIT_SQL = f"""WITH {FINANCIALS_CTE},
{DAILY_PERF_CTE.replace(MACHINE_LOOKUP + ',', '', 1).replace(CURRENT_ORDERS + ',', '', 1).replace(WORK_ORDERS + ',', '', 1)},
u AS (
  SELECT (date_key // 10000)::INTEGER AS year, ((date_key // 100) % 100)::INTEGER AS month,
         SUM(total_actual_units) AS total_units_produced
  FROM perf WHERE date_key IS NOT NULL GROUP BY 1, 2)
SELECT f.year, f.month, f.total_production_cost, u.total_units_produced,
       {_r('f.total_production_cost / NULLIF(u.total_units_produced, 0)', 2)} AS cost_per_unit
FROM fin f LEFT JOIN u ON f.year = u.year AND f.month = u.month ORDER BY year DESC, month DESC"""

STOCK_CTE = """mv AS (SELECT DISTINCT ON (movement_id) * FROM material_movements),
stock AS (
  SELECT mv.part_code, sp.part_description, sp.part_category,
         SUM(CASE WHEN movement_type IN ('GOODS_RECEIPT', 'RETURN') THEN qty
                  WHEN movement_type = 'GOODS_ISSUE' THEN -qty ELSE 0 END) AS current_stock_level,
         MAX(movement_date) AS last_movement_date
  FROM mv JOIN spare_parts sp ON mv.part_code = sp.part_code
  GROUP BY mv.part_code, sp.part_description, sp.part_category)"""

INVENTORY_STATUS_SQL = f"""WITH {STOCK_CTE}
SELECT * FROM stock"""

INVENTORY_TURNOVER_SQL = f"""WITH {STOCK_CTE},
iss AS (
  SELECT part_code, year(movement_date)::INTEGER AS year, month(movement_date)::INTEGER AS month,
         SUM(qty) AS total_issued
  FROM mv WHERE movement_type = 'GOODS_ISSUE' GROUP BY 1, 2, 3)
SELECT i.part_code, i.year, i.month, i.total_issued, s.current_stock_level,
       CASE WHEN i.total_issued > 0
            THEN {_r('s.current_stock_level::DOUBLE / i.total_issued::DOUBLE * 30.0', 1)} ELSE 999.0 END
         AS estimated_days_of_inventory
FROM iss i JOIN stock s ON i.part_code = s.part_code"""

STOCKOUT_RISK_SQL = f"""WITH {STOCK_CTE},
du AS (
  SELECT part_code, movement_date, SUM(qty) AS usage FROM mv
  WHERE movement_type = 'GOODS_ISSUE' AND movement_date >= DATE '2024-12-01' GROUP BY 1, 2),
au AS (SELECT part_code, AVG(usage::DOUBLE) AS avg_daily_usage FROM du GROUP BY 1)
SELECT s.part_code, s.part_description, s.current_stock_level, au.avg_daily_usage,
       CASE WHEN au.avg_daily_usage > 0
            THEN {_r('s.current_stock_level::DOUBLE / au.avg_daily_usage', 1)} ELSE 999.0 END
         AS estimated_days_until_stockout
FROM au JOIN stock s ON au.part_code = s.part_code
ORDER BY estimated_days_until_stockout, part_code"""

WORKFORCE_CTE = f"""{LATEST_EMPLOYEES},
{INSPECTIONS},
wf AS (
  SELECT le.employee_id, le.role_code, le.shift_assignment,
         COUNT(qi.inspection_id) AS total_inspections,
         COUNT(qi.inspection_id) FILTER (WHERE qi.pass_fail = 'P') AS passed_inspections
  FROM le LEFT JOIN qi ON qi.inspector_id = le.employee_id
  GROUP BY le.employee_id, le.role_code, le.shift_assignment)"""

ACTIVE_WORKFORCE_SQL = f"""WITH {WORKFORCE_CTE}
SELECT * FROM wf"""

OVERTIME_ANALYSIS_SQL = f"""WITH {WORKFORCE_CTE}
SELECT employee_id, shift_assignment, total_inspections,
       CASE WHEN total_inspections > 500 THEN 'HIGH/OVERTIME' ELSE 'NORMAL' END AS utilization_status
FROM wf ORDER BY total_inspections DESC, employee_id"""

FPY_YTD_SQL = f"""WITH {CURRENT_ORDERS}
SELECT {_r('100.0 * SUM(good_units) / NULLIF(SUM(actual_units), 0)', 2)} AS first_pass_yield_pct
FROM cur WHERE year(actual_start AT TIME ZONE 'UTC') = 2024"""

RELIABILITY_YTD_SQL = f"""WITH {MACHINE_LOOKUP},
{WORK_ORDERS},
y AS (
  SELECT COUNT(*)::DOUBLE AS n, SUM(downtime_minutes)::DOUBLE AS d, COUNT(DISTINCT machine_id) AS m
  FROM wo WHERE year(downtime_start AT TIME ZONE 'UTC') = 2024)
SELECT {_r('(m * 525600.0 - d) / NULLIF(n, 0) / 60.0', 2)} AS mtbf_hours,
       {_r('d / NULLIF(n, 0) / 60.0', 2)} AS mttr_hours FROM y"""

PLANT_PERFORMANCE_SQL = f"""WITH {CURRENT_ORDERS}
SELECT year(actual_start AT TIME ZONE 'UTC')::INTEGER AS year, month(actual_start AT TIME ZONE 'UTC')::INTEGER AS month,
       SUM(good_units) AS total_good_units, SUM(scrap_units) AS total_scrap_units,
       {_r('100.0 * SUM(good_units) / NULLIF(SUM(actual_units), 0)', 2)} AS plant_yield_pct,
       COUNT(DISTINCT machine_id) AS active_machines
FROM cur WHERE actual_start IS NOT NULL GROUP BY 1, 2 ORDER BY year DESC, month DESC"""

RELIABILITY_TRENDS_SQL = f"""WITH {MACHINE_LOOKUP},
{WORK_ORDERS},
{PARTS_COST}
SELECT wo.machine_id, m.machine_name, year(downtime_start AT TIME ZONE 'UTC')::INTEGER AS year,
       month(downtime_start AT TIME ZONE 'UTC')::INTEGER AS month, COUNT(*) AS breakdown_frequency,
       SUM(downtime_minutes)::DOUBLE AS total_downtime,
       SUM(coalesce(pc.parts_cost, 0))::DOUBLE AS total_maintenance_cost,
       {_r('SUM(downtime_minutes)::DOUBLE / COUNT(*) / 60.0', 2)} AS avg_mttr_hours
FROM wo JOIN machines m ON wo.machine_id = m.machine_id
LEFT JOIN pc ON wo.work_order_id = pc.work_order_id
GROUP BY 1, 2, 3, 4"""

QUALITY_PRODUCT_CTE = f"""{CURRENT_ORDERS},
{LATEST_PRODUCTS},
{INSPECTIONS},
qp AS (
  SELECT qi.*, lp.product_name, lp.product_category,
         year(qi.inspection_timestamp AT TIME ZONE 'UTC')::INTEGER AS year,
         month(qi.inspection_timestamp AT TIME ZONE 'UTC')::INTEGER AS month
  FROM qi JOIN cur ON qi.order_id = cur.order_id JOIN lp ON cur.product_code = lp.product_code)"""

DEFECT_ANALYSIS_SQL = f"""WITH {QUALITY_PRODUCT_CTE},
g AS (
  SELECT product_name, product_category, year, month, COUNT(*) AS total_inspections,
         COUNT(*) FILTER (WHERE pass_fail IS DISTINCT FROM 'P') AS total_defects
  FROM qp GROUP BY 1, 2, 3, 4),
codes AS (
  SELECT product_name, product_category, year, month, defect_type_code,
         row_number() OVER (PARTITION BY product_name, product_category, year, month
                            ORDER BY COUNT(*) DESC, defect_type_code) AS rk
  FROM qp WHERE defect_type_code IS NOT NULL GROUP BY 1, 2, 3, 4, 5)
SELECT g.*, {_r('100.0 * total_defects / total_inspections', 2)} AS defect_rate_pct,
       c.defect_type_code AS most_common_defect
FROM g LEFT JOIN codes c ON g.product_name = c.product_name AND g.product_category = c.product_category
  AND g.year = c.year AND g.month = c.month AND c.rk = 1"""

REWORK_IMPACT_SQL = f"""WITH {QUALITY_PRODUCT_CTE}
SELECT product_name, COUNT(*) AS total_inspections,
       COUNT(*) FILTER (WHERE defect_type_code = 'REWORK') AS rework_instances,
       {_r("100.0 * COUNT(*) FILTER (WHERE defect_type_code = 'REWORK') / COUNT(*)", 2)} AS rework_pct
FROM qp GROUP BY product_name ORDER BY rework_pct DESC, product_name"""

WORKFORCE_PERFORMANCE_SQL = f"""WITH {LATEST_EMPLOYEES},
{INSPECTIONS}
SELECT le.employee_id, le.shift_assignment, year(qi.inspection_timestamp AT TIME ZONE 'UTC')::INTEGER AS year,
       month(qi.inspection_timestamp AT TIME ZONE 'UTC')::INTEGER AS month, COUNT(*) AS inspections_performed,
       COUNT(*) FILTER (WHERE pass_fail = 'P') AS passed_inspections,
       {_r("100.0 * COUNT(*) FILTER (WHERE pass_fail = 'P') / COUNT(*)", 2)} AS quality_yield_by_operator
FROM qi JOIN le ON qi.inspector_id = le.employee_id GROUP BY 1, 2, 3, 4"""

PM_COMPLIANCE_SQL = f"""WITH {MACHINE_LOOKUP},
{WORK_ORDERS}
SELECT wo.machine_id, m.machine_name, COUNT(*) FILTER (WHERE event_type = 'Planned') AS pm_count,
       COUNT(*) FILTER (WHERE event_type IN ('Unplanned', 'Emergency')) AS breakdown_count,
       {_r("100.0 * COUNT(*) FILTER (WHERE event_type = 'Planned') / COUNT(*)", 2)} AS pm_compliance_pct
FROM wo JOIN machines m ON wo.machine_id = m.machine_id
GROUP BY 1, 2 ORDER BY pm_compliance_pct, machine_id"""

ACTIVE_ORDERS_SQL = f"""WITH {CURRENT_ORDERS},
{LATEST_PRODUCTS},
e AS (
  SELECT c.*, m.machine_name, m.line_code, m.plant_code, lp.product_name, lp.standard_cycle_time_sec,
         (epoch_us({AS_OF}) - epoch_us(c.actual_start))::DOUBLE / 60000000.0 AS em
  FROM cur c JOIN machines m ON c.machine_id = m.machine_id JOIN lp ON c.product_code = lp.product_code
  WHERE lower(trim(c.status)) = 'in progress')
SELECT order_id, machine_id, machine_name, line_code, plant_code, product_code, product_name,
       standard_cycle_time_sec, shift_code, actual_start, planned_units, actual_units, good_units,
       {_r('em', 2)} AS elapsed_minutes,
       CASE WHEN actual_units > 0 THEN {_r('good_units::DOUBLE / actual_units', 5)} END AS oee_quality_realtime,
       CASE WHEN actual_start IS NOT NULL AND good_units > 0 AND em > 0
            THEN {_r('good_units::DOUBLE / (em / 60.0)', 4)} END AS throughput_rate_per_hr_realtime
FROM e"""

DOWNTIME_SUMMARY_SQL = f"""WITH ev AS (SELECT DISTINCT ON (event_id) * FROM downtime_events)
SELECT ev.machine_id, m.machine_name, m.line_code, m.plant_code, COUNT(*) AS total_events,
       COUNT(*) FILTER (WHERE NOT is_planned) AS unplanned_events,
       COUNT(*) FILTER (WHERE is_planned) AS planned_events,
       coalesce(SUM(downtime_minutes), 0)::DOUBLE AS total_downtime_min,
       coalesce(SUM(downtime_minutes) FILTER (WHERE NOT is_planned), 0)::DOUBLE AS unplanned_downtime_min,
       coalesce(SUM(downtime_minutes) FILTER (WHERE is_planned), 0)::DOUBLE AS planned_downtime_min,
       {_r('coalesce(SUM(downtime_minutes) FILTER (WHERE NOT is_planned), 0)::DOUBLE / NULLIF(COUNT(*) FILTER (WHERE NOT is_planned), 0)', 2)} AS avg_mttr_minutes,
       {AS_OF} - INTERVAL 30 DAY AS window_start, {AS_OF} AS window_end
FROM ev JOIN machines m ON ev.machine_id = m.machine_id
WHERE downtime_start >= {AS_OF} - INTERVAL 30 DAY
GROUP BY 1, 2, 3, 4"""

ANOMALY_ALERTS_SQL = f"""WITH {MACHINE_LOOKUP},
r AS (
  SELECT s.* REPLACE (coalesce(lk.machine_id, s.machine_id) AS machine_id)
  FROM sensor_readings s LEFT JOIN lk ON s.machine_id = lk.raw_id
  WHERE is_anomaly_flagged AND reading_timestamp >= {AS_OF} - INTERVAL 24 HOUR)
SELECT reading_id, r.machine_id, m.machine_name, m.line_code, m.plant_code, sensor_type, sensor_unit, value,
       reading_timestamp, data_quality_score,
       row_number() OVER (PARTITION BY r.machine_id, sensor_type ORDER BY reading_timestamp DESC, reading_id DESC)
         AS recency_rank
FROM r JOIN machines m ON r.machine_id = m.machine_id"""

DEFECT_SUMMARY_SQL = f"""WITH {INSPECTIONS},
g AS (
  SELECT qi.machine_id, m.machine_name, qi.defect_type_code, COUNT(*) AS inspection_count,
         SUM(sample_size) AS total_sampled, SUM(defects_found) AS total_defects,
         COUNT(*) FILTER (WHERE pass_fail = 'P') AS lots_passed,
         COUNT(*) FILTER (WHERE pass_fail = 'F') AS lots_failed
  FROM qi JOIN machines m ON qi.machine_id = m.machine_id
  WHERE inspection_timestamp >= {AS_OF} - INTERVAL 7 DAY GROUP BY 1, 2, 3)
SELECT g.machine_id, g.machine_name, g.defect_type_code, d.defect_type_name, d.defect_category,
       d.severity_level, d.is_customer_escape_risk, inspection_count, total_sampled, total_defects,
       {_r('total_defects::DOUBLE / NULLIF(total_sampled, 0) * 100.0', 4)} AS defect_rate_pct,
       {_r('total_defects::DOUBLE / NULLIF(total_sampled, 0) * 1000000.0', 2)} AS defect_rate_ppm,
       lots_passed, lots_failed, {AS_OF} - INTERVAL 7 DAY AS window_start, {AS_OF} AS window_end
FROM g LEFT JOIN defect_types d ON g.defect_type_code = d.defect_type_code"""

PM_STATUS_SQL = """SELECT s.pm_schedule_id, s.machine_id, m.machine_name, s.pm_type, s.last_performed_date,
       s.next_due_date, (DATE '2024-12-31' - s.next_due_date)::INTEGER AS days_overdue,
       CASE WHEN s.next_due_date IS NULL THEN 'Unknown'
            WHEN DATE '2024-12-31' - s.next_due_date > 3 THEN 'Overdue'
            WHEN DATE '2024-12-31' - s.next_due_date >= -3 THEN 'Due Soon'
            ELSE 'Compliant' END AS compliance_status
FROM pm_schedules s JOIN machines m ON s.machine_id = m.machine_id WHERE s.is_active"""

LATE_DATA_RESTATEMENTS_SQL = f"""
WITH {CURRENT_ORDERS},
days AS (SELECT DISTINCT CAST(actual_start AS DATE) AS d FROM production_orders WHERE actual_start IS NOT NULL),
known AS (
  SELECT days.d, o.* FROM days JOIN production_orders o ON o.updated_at <= CAST(days.d + 2 AS TIMESTAMPTZ)
  QUALIFY row_number() OVER (PARTITION BY days.d, o.order_id ORDER BY o.updated_at DESC) = 1),
ev AS (SELECT DISTINCT ON (event_id) *, CAST(downtime_start AS DATE) AS d FROM downtime_events),
parts AS (
  SELECT machine_id, d, good_units AS a, NULL AS b, NULL AS x, NULL AS y FROM known WHERE CAST(actual_start AS DATE) = d
  UNION ALL SELECT machine_id, CAST(actual_start AS DATE), NULL, good_units, NULL, NULL FROM cur WHERE actual_start IS NOT NULL
  UNION ALL SELECT machine_id, d, NULL, NULL, CASE WHEN created_at <= CAST(d + 2 AS TIMESTAMPTZ) THEN downtime_minutes END,
                   downtime_minutes FROM ev),
g AS (
  SELECT machine_id, d AS report_date, CAST(coalesce(sum(a), 0) AS BIGINT) AS good_units_reported,
         CAST(coalesce(sum(b), 0) AS BIGINT) AS good_units_now, coalesce(sum(x), 0) AS downtime_minutes_reported,
         coalesce(sum(y), 0) AS downtime_minutes_now
  FROM parts GROUP BY 1, 2)
SELECT * FROM g WHERE good_units_reported <> good_units_now OR downtime_minutes_reported <> downtime_minutes_now
"""
