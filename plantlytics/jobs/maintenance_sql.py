"""Reference SQL (DuckDB dialect) for the maintenance and quality-control jobs,
over the raw source tables registered as views under their own names, with
default parameters.  Running values are stated with plain windows and
correlated subqueries."""

from __future__ import annotations

from plantlytics.jobs.reporting_sql import AS_OF, CURRENT_ORDERS, MACHINE_LOOKUP

ROLLING_MTBF_SQL = f"""
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM downtime_events WHERE machine_id IN (SELECT machine_id FROM machines)),
grid AS (SELECT machine_id, w AS window_days FROM machines, (VALUES (30), (90)) t(w)),
agg AS (
  SELECT g.machine_id, g.window_days,
         sum(CAST(e.downtime_minutes AS DOUBLE)) FILTER (WHERE e.event_type = 'Planned') AS planned_min,
         count(e.event_id) FILTER (WHERE e.event_type IN ('Unplanned', 'Emergency')) AS failures,
         avg(CAST(e.downtime_minutes AS DOUBLE))
           FILTER (WHERE e.event_type IN ('Unplanned', 'Emergency') AND e.downtime_end IS NOT NULL) AS mttr_minutes
  FROM grid g LEFT JOIN ev e ON e.machine_id = g.machine_id
       AND e.downtime_start >= {AS_OF} - g.window_days * INTERVAL 1 DAY AND e.downtime_start < {AS_OF}
  GROUP BY 1, 2)
SELECT machine_id, CAST(window_days AS INTEGER) AS window_days,
       window_days * 22.5 - coalesce(planned_min, 0) / 60.0 AS operating_hours, failures,
       CASE WHEN failures > 0 THEN (window_days * 22.5 - coalesce(planned_min, 0) / 60.0) / failures END AS mtbf_hours,
       mttr_minutes
FROM agg
"""

# Work orders once each with machine ids resolved through the lookup ``lk``.
RESOLVED_WORK_ORDERS = """wo AS (
  SELECT w.* REPLACE (coalesce(lk.machine_id, w.machine_id) AS machine_id)
  FROM (SELECT DISTINCT ON (work_order_id) * FROM maintenance_logs) w LEFT JOIN lk ON w.machine_id = lk.raw_id)"""

WORK_ORDERS = f"""{MACHINE_LOOKUP},
{RESOLVED_WORK_ORDERS}"""

MAINTENANCE_EVENT_FACTS_SQL = f"""
WITH {WORK_ORDERS},
pc AS (SELECT work_order_id, sum(total_cost) AS cost
       FROM (SELECT DISTINCT ON (movement_id) * FROM material_movements)
       WHERE movement_type = 'GOODS_ISSUE' AND work_order_id IS NOT NULL GROUP BY 1),
f AS (SELECT work_order_id,
             lag(downtime_start) OVER (PARTITION BY machine_id ORDER BY downtime_start, work_order_id) AS prev_start
      FROM wo WHERE event_type IN ('Unplanned', 'Emergency')),
ps AS (SELECT DISTINCT ON (pm_schedule_id) pm_schedule_id, next_due_date FROM pm_schedules)
SELECT wo.work_order_id, wo.machine_id, wo.event_type, wo.downtime_minutes AS repair_minutes,
       CAST(coalesce(pc.cost, 0) AS DECIMAL(25,4)) AS parts_cost,
       (epoch_us(wo.downtime_start) - epoch_us(f.prev_start)) / 86400e6 AS days_since_last_failure,
       (epoch_us(wo.downtime_start) - epoch_us((
          SELECT max(p.downtime_end) FROM wo p WHERE p.machine_id = wo.machine_id AND p.event_type = 'Planned'
            AND p.downtime_end IS NOT NULL AND p.downtime_end <= wo.downtime_start))) / 86400e6 AS days_since_last_pm,
       CASE WHEN wo.event_type = 'Planned' AND ps.pm_schedule_id IS NOT NULL
            THEN CAST(wo.downtime_start AS DATE) BETWEEN ps.next_due_date - 3 AND ps.next_due_date + 3 END
         AS pm_compliance
FROM wo LEFT JOIN pc ON wo.work_order_id = pc.work_order_id LEFT JOIN f ON wo.work_order_id = f.work_order_id
     LEFT JOIN ps ON wo.pm_schedule_id = ps.pm_schedule_id
"""

MAINTENANCE_SUMMARY_SQL = f"""
WITH {WORK_ORDERS},
k AS (SELECT * FROM wo WHERE machine_id IN (SELECT machine_id FROM machines)),
g AS (SELECT machine_id, count(*) AS work_orders, sum(CAST(downtime_minutes AS DOUBLE)) AS all_min,
             sum(CAST(downtime_minutes AS DOUBLE)) FILTER (WHERE event_type = 'Planned') AS planned_min
      FROM k GROUP BY 1),
c AS (SELECT machine_id, failure_code, count(*) AS n FROM k WHERE failure_code IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY n DESC, failure_code) = 1)
SELECT g.machine_id, work_orders, coalesce(all_min, 0) / 60.0 AS downtime_hours,
       coalesce(planned_min, 0) / nullif(all_min, 0) AS planned_share, c.failure_code AS top_failure_code,
       coalesce(c.n, 0) AS top_failure_count
FROM g LEFT JOIN c ON g.machine_id = c.machine_id
"""

NEXT_PM_DUE_SQL = f"""
WITH {CURRENT_ORDERS},
s AS (SELECT * FROM pm_schedules WHERE is_active),
d AS (SELECT pm_schedule_id, max(CAST(downtime_end AS DATE)) AS done
      FROM (SELECT DISTINCT ON (work_order_id) * FROM maintenance_logs)
      WHERE event_type = 'Planned' AND downtime_end IS NOT NULL AND pm_schedule_id IS NOT NULL GROUP BY 1),
b AS (SELECT s.*, coalesce(d.done, s.last_performed_date) AS last_pm_date
      FROM s LEFT JOIN d ON s.pm_schedule_id = d.pm_schedule_id),
h AS (SELECT b.pm_schedule_id,
             (SELECT coalesce(sum((epoch_us(actual_end) - epoch_us(actual_start)) / 3.6e9), 0.0) FROM cur
              WHERE cur.machine_id = b.machine_id AND lower(trim(cur.status)) = 'complete'
                AND cur.actual_start IS NOT NULL AND cur.actual_end IS NOT NULL
                AND cur.actual_start >= CAST(b.last_pm_date AS TIMESTAMP)) AS since
      FROM b WHERE interval_days IS NULL AND last_pm_date IS NOT NULL)
SELECT b.pm_schedule_id, b.machine_id, b.last_pm_date,
       CASE WHEN interval_days IS NOT NULL THEN b.last_pm_date + interval_days END AS next_due,
       h.since AS hours_since_pm, CAST(b.interval_hours AS DOUBLE) - h.since AS hours_remaining
FROM b LEFT JOIN h ON b.pm_schedule_id = h.pm_schedule_id
"""

REORDER_ALERTS_SQL = f"""
SELECT part_code, stock_qty, reorder_point, CAST(reorder_point - stock_qty AS DECIMAL(11,2)) AS shortfall,
       CAST({AS_OF} AS DATE) + lead_time_days AS expected_arrival, supplier_code
FROM spare_parts WHERE stock_qty <= reorder_point
"""

DEFECT_RATES_SQL = """
WITH q AS (SELECT DISTINCT ON (inspection_id) * FROM quality_inspections),
g AS (SELECT machine_id, strftime(inspection_timestamp, '%Y-%m') AS month, count(*) AS inspections,
             CAST(sum(sample_size) AS BIGINT) AS units_sampled, CAST(sum(defects_found) AS BIGINT) AS defects,
             count(*) FILTER (WHERE defects_found = 0) AS clean, count(*) FILTER (WHERE pass_fail = 'P') AS passed
      FROM q WHERE sample_size <> 0 AND inspection_type_code <> 'FIRST-ARTICLE' GROUP BY 1, 2)
SELECT machine_id, month, inspections, units_sampled, defects, defects / nullif(units_sampled, 0) AS defect_rate,
       defects / nullif(units_sampled, 0) * 1000000 AS ppm, clean / inspections AS fpy, passed / inspections AS pass_rate
FROM g
"""

PARETO_DEFECTS_SQL = """
WITH t AS (SELECT defect_type_code, CAST(sum(defects_found) AS BIGINT) AS total_defects
           FROM (SELECT DISTINCT ON (inspection_id) * FROM quality_inspections)
           WHERE defect_type_code IS NOT NULL GROUP BY 1)
SELECT defect_type_code, total_defects,
       CAST(row_number() OVER (ORDER BY total_defects DESC, defect_type_code) AS INTEGER) AS rank,
       sum(total_defects) OVER (ORDER BY total_defects DESC, defect_type_code ROWS UNBOUNDED PRECEDING)
         / nullif(sum(total_defects) OVER (), 0) AS cumulative_share
FROM t
"""

PARETO_DOWNTIME_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) *, upper(trim(reason_code)) AS r FROM downtime_events),
t AS (SELECT CASE WHEN r IS NULL OR r = '' THEN 'UNKNOWN' ELSE r END AS reason, count(*) AS events,
             coalesce(sum(CAST(downtime_minutes AS DOUBLE)), 0.0) AS total_minutes FROM e GROUP BY 1)
SELECT reason, events, total_minutes,
       CAST(row_number() OVER (ORDER BY total_minutes DESC, reason) AS INTEGER) AS rank,
       sum(total_minutes) OVER (ORDER BY total_minutes DESC, reason ROWS UNBOUNDED PRECEDING)
         / nullif(sum(total_minutes) OVER (), 0) AS cumulative_share
FROM t
"""

MEASUREMENTS = f"""{CURRENT_ORDERS},
qi AS (SELECT DISTINCT ON (inspection_id) * FROM quality_inspections),
m AS (
  SELECT qi.inspection_id, qi.order_id, cur.product_code,
         CASE WHEN qi.measurement_unit = 'mm' THEN CAST(qi.measurement_value AS DOUBLE)
              WHEN qi.measurement_unit = 'in' THEN CAST(qi.measurement_value AS DOUBLE) * 25.4 END AS value_mm
  FROM qi LEFT JOIN cur ON qi.order_id = cur.order_id)"""

CONTROL_CHART_SQL = f"""
WITH {MEASUREMENTS},
sg AS (SELECT product_code, order_id, count(*) AS n, avg(value_mm) AS xbar, max(value_mm) - min(value_mm) AS range
       FROM m WHERE value_mm IS NOT NULL AND product_code IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2),
lim AS (SELECT product_code, count(*) AS groups, avg(xbar) AS cx, stddev_samp(xbar) AS sx, avg(range) AS cr,
               stddev_samp(range) AS sr FROM sg GROUP BY 1),
j AS (
  SELECT sg.*, cx AS center_xbar,
         CASE WHEN groups >= 2 THEN cx - 3 * sx END AS xbar_lcl, CASE WHEN groups >= 2 THEN cx + 3 * sx END AS xbar_ucl,
         cr AS center_range, CASE WHEN groups >= 2 THEN greatest(cr - 3 * sr, 0.0) END AS range_lcl,
         CASE WHEN groups >= 2 THEN cr + 3 * sr END AS range_ucl
  FROM sg JOIN lim USING (product_code))
SELECT *, coalesce(xbar < xbar_lcl OR xbar > xbar_ucl OR range < range_lcl OR range > range_ucl, false)
            AS out_of_control
FROM j
"""

PROCESS_CAPABILITY_SQL = f"""
WITH {MEASUREMENTS},
v AS (SELECT * FROM m WHERE value_mm IS NOT NULL AND product_code IS NOT NULL),
g AS (SELECT product_code, count(*) AS n, avg(value_mm) AS mean, stddev_samp(value_mm) AS sigma,
             quantile_disc(value_mm, 0.5) AS med FROM v GROUP BY 1),
h AS (SELECT product_code, n, mean, sigma, med - 0.1 AS lsl, med + 0.1 AS usl FROM g),
c AS (SELECT *, CASE WHEN sigma <> 0 THEN (usl - lsl) / (6 * sigma) END AS cp,
             CASE WHEN sigma <> 0 THEN least(usl - mean, mean - lsl) / (3 * sigma) END AS cpk FROM h)
SELECT *, cpk >= 1.33 AS capable FROM c
"""

QUALITY_HOLDS_SQL = f"""
WITH {CURRENT_ORDERS},
q AS (SELECT DISTINCT ON (inspection_id) *, coalesce(defects_found > 0 OR pass_fail = 'F', false) AS bad FROM quality_inspections),
f AS (
  SELECT q.*, coalesce(t.severity_level, (SELECT severity_level FROM defect_types WHERE defect_type_code = 'DFT-OTHER'), 'Minor') AS level
  FROM q LEFT JOIN defect_types t USING (defect_type_code) WHERE bad),
l AS (
  SELECT order_id, min(CASE level WHEN 'Critical' THEN 1 WHEN 'Major' THEN 2 ELSE 3 END) AS worst, count(*) AS detections,
         CAST(sum(defects_found) AS BIGINT) AS defects_found, min(inspection_timestamp) AS first_detected_at
  FROM f GROUP BY 1)
SELECT l.order_id, cur.product_code, cur.actual_units AS units_on_hold, ['Critical', 'Major', 'Minor'][worst] AS worst_severity,
       ['ESCALATE', 'ENGINEERING_REVIEW', 'QC_DECISION'][worst] AS decision, detections, l.defects_found, first_detected_at,
       (SELECT max(inspection_timestamp) FROM q WHERE q.order_id = l.order_id AND NOT bad
          AND inspection_timestamp < first_detected_at) AS last_good_at
FROM l LEFT JOIN cur ON cur.order_id = l.order_id
"""

PM_EFFECTIVENESS_SQL = f"""
WITH {WORK_ORDERS},
f AS (SELECT machine_id, downtime_start AS failed_at FROM wo WHERE event_type IN ('Unplanned', 'Emergency')),
c AS (
  SELECT work_order_id, machine_id, downtime_start, downtime_end,
         CASE WHEN downtime_start - INTERVAL 720 HOUR >= (SELECT min(downtime_start) FROM wo) AND downtime_start <= {AS_OF} THEN
           (SELECT count(*) FROM f WHERE f.machine_id = wo.machine_id AND failed_at >= wo.downtime_start - INTERVAL 720 HOUR
              AND failed_at < wo.downtime_start) END AS failures_before,
         CASE WHEN downtime_end >= (SELECT min(downtime_start) FROM wo) AND downtime_end + INTERVAL 720 HOUR <= {AS_OF} THEN
           (SELECT count(*) FROM f WHERE f.machine_id = wo.machine_id AND failed_at >= wo.downtime_end
              AND failed_at < wo.downtime_end + INTERVAL 720 HOUR) END AS failures_after
  FROM wo WHERE event_type = 'Planned' AND downtime_end IS NOT NULL)
SELECT *, failures_after - failures_before AS change FROM c
"""
