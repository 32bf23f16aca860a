"""Reference SQL (DuckDB dialect) for the production jobs, over the raw source
tables registered as views under their own names, with default parameters.
The energy queries state the run membership as a plain range join."""

from __future__ import annotations

from plantlytics.jobs.reporting_sql import CURRENT_ORDERS, MACHINE_LOOKUP

COMPONENTS = f"""{CURRENT_ORDERS},
lp AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY updated_at DESC) = 1),
ev AS (SELECT DISTINCT ON (event_id) * FROM downtime_events),
dt AS (SELECT order_id, sum(CAST(downtime_minutes AS DOUBLE)) AS down,
              sum(CAST(downtime_minutes AS DOUBLE)) FILTER (WHERE NOT is_planned) AS unplanned_down
       FROM ev WHERE order_id IS NOT NULL GROUP BY order_id),
c AS (
  SELECT cur.*, 450.0 AS planned_min,
         (epoch_us(actual_end) - epoch_us(actual_start)) / 6e7 AS elapsed_min,
         coalesce(dt.down, 0.0) AS downtime_min, coalesce(dt.unplanned_down, 0.0) AS unplanned_min,
         (epoch_us(actual_end) - epoch_us(actual_start)) / 6e7 - coalesce(dt.down, 0.0) AS run_min,
         CAST(lp.standard_cycle_time_sec AS DOUBLE) AS cycle_sec,
         actual_units * CAST(lp.standard_cycle_time_sec AS DOUBLE) / 60.0 AS std_min
  FROM cur LEFT JOIN dt ON cur.order_id = dt.order_id LEFT JOIN lp ON cur.product_code = lp.product_code
  WHERE lower(trim(cur.status)) = 'complete' AND actual_start IS NOT NULL AND actual_end IS NOT NULL)"""

ORDER_OEE_SQL = f"""
WITH {COMPONENTS},
o AS (
  SELECT order_id, machine_id, CAST(actual_end AS DATE) AS end_date, planned_min, elapsed_min, downtime_min, run_min,
         (planned_min - downtime_min) / planned_min AS availability,
         (planned_min - unplanned_min) / planned_min AS unplanned_availability,
         CASE WHEN run_min > 0 THEN std_min / run_min END AS performance,
         CASE WHEN actual_units <> 0 THEN good_units / actual_units END AS quality
  FROM c)
SELECT *, availability * performance * quality AS oee FROM o
"""

OEE_ROLLUP_SQL = f"""
WITH {COMPONENTS},
g AS (
  SELECT machine_id, strftime(CAST(actual_end AS DATE), '%Y-%m') AS month, count(*) AS order_count,
         sum(planned_min - downtime_min) / nullif(sum(planned_min), 0) AS availability,
         sum(std_min) / nullif(sum(run_min), 0) AS performance,
         sum(good_units) / nullif(sum(actual_units), 0) AS quality
  FROM c GROUP BY 1, 2)
SELECT *, availability * performance * quality AS oee, availability * performance * quality - 0.85 AS gap_to_target,
       CASE WHEN availability * performance * quality < 0.60 THEN 'below_60'
            WHEN availability * performance * quality < 0.75 THEN '60_to_75'
            WHEN availability * performance * quality < 0.85 THEN '75_to_85'
            WHEN availability * performance * quality IS NOT NULL THEN '85_plus' END AS band
FROM g
"""


OEE_BY_SHIFT_SQL = f"""
WITH {COMPONENTS},
g AS (
  SELECT machine_id, shift_code, strftime(CAST(actual_end AS DATE), '%Y-%m') AS month, count(*) AS order_count,
         sum(planned_min - downtime_min) / nullif(sum(planned_min), 0) AS availability,
         sum(std_min) / nullif(sum(run_min), 0) AS performance,
         sum(good_units) / nullif(sum(actual_units), 0) AS quality
  FROM c GROUP BY 1, 2, 3)
SELECT *, availability * performance * quality AS oee, availability * performance * quality - 0.85 AS gap_to_target,
       CASE WHEN availability * performance * quality < 0.60 THEN 'below_60'
            WHEN availability * performance * quality < 0.75 THEN '60_to_75'
            WHEN availability * performance * quality < 0.85 THEN '75_to_85'
            WHEN availability * performance * quality IS NOT NULL THEN '85_plus' END AS band
FROM g
"""


def _r4(expr: str) -> str:
    return f"(sign({expr}) * floor(abs({expr}) * 10000 + 0.5) / 10000)"


PRODUCTION_SUMMARY_SQL = f"""
WITH {CURRENT_ORDERS},
g AS (
  SELECT machine_id, CAST(actual_start AS DATE) AS production_date, CAST(sum(actual_units) AS BIGINT) AS total_units,
         CAST(sum(good_units) AS BIGINT) AS good_units, CAST(sum(scrap_units) AS BIGINT) AS scrap_units,
         count(*) AS order_count
  FROM cur GROUP BY 1, 2)
SELECT machine_id, production_date, total_units, good_units, scrap_units,
       {_r4('good_units / nullif(total_units, 0)')} AS yield_rate,
       {_r4('scrap_units / nullif(total_units, 0)')} AS scrap_rate, order_count
FROM g
"""

THROUGHPUT_CYCLE_TIME_SQL = f"""
WITH {COMPONENTS},
g AS (
  SELECT machine_id, sum(run_min) AS run, sum(actual_units) AS made, sum(good_units) AS good,
         sum(planned_units) AS planned, sum(actual_units * cycle_sec) AS std_sec
  FROM c GROUP BY 1),
h AS (
  SELECT machine_id, run / 60.0 AS run_hours, made / nullif(run / 60.0, 0) AS gross_throughput_per_hr,
         good / nullif(run / 60.0, 0) AS good_throughput_per_hr, made / nullif(planned, 0) AS plan_attainment,
         run * 60.0 / nullif(made, 0) AS actual_cycle_sec, std_sec / nullif(made, 0) AS standard_cycle_sec
  FROM g)
SELECT *, standard_cycle_sec / nullif(actual_cycle_sec, 0) AS cycle_efficiency,
       actual_cycle_sec - standard_cycle_sec AS cycle_variance_sec
FROM h
"""

PRODUCTION_EFFICIENCY_SQL = f"""
WITH {CURRENT_ORDERS},
lp AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY updated_at DESC) = 1),
d AS (
  SELECT cur.*, CAST(lp.standard_cycle_time_sec AS DOUBLE) AS cycle_sec,
         CAST(lp.standard_material_cost AS DOUBLE) AS material_cost, CAST(m.rated_capacity_per_hour AS DOUBLE) AS rate,
         (epoch_us(actual_end) - epoch_us(actual_start)) / 1e6 AS elapsed_sec
  FROM cur LEFT JOIN lp ON cur.product_code = lp.product_code LEFT JOIN machines m ON cur.machine_id = m.machine_id
  WHERE lower(trim(cur.status)) = 'complete' AND actual_start IS NOT NULL AND actual_end IS NOT NULL),
g AS (
  SELECT machine_id, count(*) AS order_count, sum(good_units) AS good, sum(planned_units) AS planned,
         count(*) FILTER (WHERE actual_end <= planned_start + INTERVAL 450 MINUTE) AS on_time,
         sum(actual_units * cycle_sec) AS std_sec, sum(elapsed_sec) AS elapsed, sum(actual_units) AS made,
         sum(rate * elapsed_sec / 3600.0) AS capacity, sum(scrap_units * material_cost) AS scrap_cost
  FROM d GROUP BY 1)
SELECT machine_id, order_count, good / nullif(planned, 0) AS good_to_plan, on_time / order_count AS on_time_share,
       std_sec / nullif(elapsed, 0) AS labor_efficiency, made / nullif(capacity, 0) AS capacity_utilization, scrap_cost
FROM g
"""

POWER = f"""{MACHINE_LOOKUP},
pw AS (
  SELECT coalesce(lk.machine_id, s.machine_id) AS machine_id, s.reading_timestamp, s.reading_id,
         CAST(s.value AS DOUBLE) AS kwh
  FROM sensor_readings s LEFT JOIN lk ON s.machine_id = lk.raw_id WHERE s.sensor_type = 'power'
  QUALIFY row_number() OVER (PARTITION BY coalesce(lk.machine_id, s.machine_id), s.reading_timestamp
                             ORDER BY s.reading_id DESC) = 1)"""

ENERGY_PER_ORDER_SQL = f"""
WITH {CURRENT_ORDERS}, {POWER},
runs AS (SELECT * FROM cur WHERE lower(trim(status)) = 'complete' AND actual_start IS NOT NULL
         AND actual_end IS NOT NULL),
owner AS (
  SELECT pw.machine_id, pw.reading_timestamp, pw.kwh, runs.order_id
  FROM pw JOIN runs ON pw.machine_id = runs.machine_id AND runs.actual_start <= pw.reading_timestamp
       AND pw.reading_timestamp < runs.actual_end
  QUALIFY row_number() OVER (PARTITION BY pw.machine_id, pw.reading_timestamp
                             ORDER BY runs.actual_start DESC, runs.order_id DESC) = 1),
e AS (SELECT order_id, count(*) AS n, sum(kwh) AS kwh FROM owner GROUP BY 1)
SELECT runs.order_id, runs.machine_id, coalesce(e.n, 0) AS reading_count, coalesce(e.kwh, 0.0) AS kwh,
       CASE WHEN good_units > 0 THEN coalesce(e.kwh, 0.0) / good_units END AS kwh_per_good_unit,
       CASE WHEN good_units > 0 THEN coalesce(e.kwh, 0.0) * 0.12 / good_units END AS cost_per_good_unit
FROM runs LEFT JOIN e ON runs.order_id = e.order_id
"""

IDLE_ENERGY_SQL = f"""
WITH {CURRENT_ORDERS}, {POWER},
p AS (SELECT * FROM pw WHERE machine_id IN (SELECT machine_id FROM machines)),
flag AS (
  SELECT p.machine_id, p.kwh, EXISTS (
    SELECT 1 FROM cur WHERE cur.machine_id = p.machine_id AND cur.actual_start IS NOT NULL
      AND cur.actual_end IS NOT NULL AND cur.actual_start <= p.reading_timestamp
      AND p.reading_timestamp < cur.actual_end) AS busy
  FROM p)
SELECT machine_id, sum(kwh) AS total_kwh, coalesce(sum(kwh) FILTER (WHERE NOT busy), 0.0) AS idle_kwh,
       coalesce(sum(kwh) FILTER (WHERE NOT busy), 0.0) / nullif(sum(kwh), 0) AS idle_share
FROM flag GROUP BY 1
"""

DASHBOARD_SUMMARY_SQL = f"""
WITH {CURRENT_ORDERS},
o AS (SELECT CAST(sum(actual_units) AS BIGINT) AS total_units, CAST(sum(good_units) AS BIGINT) AS good_units
      FROM cur),
e AS (SELECT sum(CAST(downtime_minutes AS DOUBLE)) / 60.0 AS downtime_hours
      FROM (SELECT DISTINCT ON (event_id) * FROM downtime_events)),
w AS (SELECT count(*) AS maintenance_work_orders
      FROM (SELECT DISTINCT ON (work_order_id) * FROM maintenance_logs)),
q AS (SELECT count(*) AS inspections, sum(defects_found) AS defects, sum(sample_size) AS sampled
      FROM (SELECT DISTINCT ON (inspection_id) * FROM quality_inspections))
SELECT total_units, good_units, good_units / nullif(total_units, 0) AS yield, downtime_hours, maintenance_work_orders,
       inspections, defects / nullif(sampled, 0) AS defect_rate
FROM o, e, w, q
"""

ON_TIME_DELIVERY_SQL = """
WITH s AS (SELECT DISTINCT shipment_id, customer_code, requested_date, delivered_date FROM shipments
           WHERE delivered_date IS NOT NULL OR requested_date < DATE '2024-12-31')
SELECT s.customer_code, customer_name, strftime(requested_date, '%Y-%m') AS month, count(*) AS shipments,
       count(*) FILTER (WHERE delivered_date <= requested_date) AS on_time,
       floor(10000.0 * count(*) FILTER (WHERE delivered_date <= requested_date) / count(*) + 0.5) / 100 AS otd_pct,
       count(*) FILTER (WHERE delivered_date <= requested_date) / count(*) >= 0.98 AS meets_target,
       avg(CAST(delivered_date - requested_date AS DOUBLE)) FILTER (WHERE delivered_date > requested_date) AS avg_days_late
FROM s LEFT JOIN customers USING (customer_code) GROUP BY 1, 2, 3
"""

SHIFT_REPORT_SQL = """
WITH days AS (SELECT unnest(generate_series(DATE '2022-12-31', DATE '2027-01-01', INTERVAL 1 DAY)) AS d),
shifts AS (SELECT CAST(d AS DATE) AS shift_date, code AS shift_code, d + INTERVAL 1 HOUR * h AS a, d + INTERVAL 1 HOUR * (h + 8) AS b
           FROM days, (VALUES ('SHIFT-A', 6), ('SHIFT-B', 14), ('SHIFT-C', 22)) AS v(code, h)),
o AS (SELECT DISTINCT ON (order_id) * FROM production_orders ORDER BY order_id, updated_at DESC),
e AS (SELECT DISTINCT ON (event_id) * FROM downtime_events),
q AS (SELECT DISTINCT ON (inspection_id) * FROM quality_inspections),
r AS (SELECT machine_id, CAST(planned_start AS TIMESTAMP) AS t, 1 AS oc, planned_units AS pu, good_units AS gu, scrap_units AS su,
             0 AS sc, 0 AS us, 0 AS ic, 0 AS df FROM o
      UNION ALL SELECT machine_id, CAST(downtime_start AS TIMESTAMP), 0, 0, 0, 0, 1, 0, 0, 0 FROM e
      UNION ALL SELECT machine_id, a, 0, 0, 0, 0, 0, epoch_us(least(CAST(downtime_end AS TIMESTAMP), b))
                       - epoch_us(greatest(CAST(downtime_start AS TIMESTAMP), a)), 0, 0
                FROM e JOIN shifts ON CAST(downtime_start AS TIMESTAMP) < b AND CAST(downtime_end AS TIMESTAMP) > a
                WHERE downtime_end > downtime_start
      UNION ALL SELECT machine_id, CAST(inspection_timestamp AS TIMESTAMP), 0, 0, 0, 0, 0, 0, 1, defects_found FROM q)
SELECT line_code, shift_date, shift_code, CAST(sum(oc) AS BIGINT) AS order_count,
       CAST(coalesce(sum(pu), 0) AS BIGINT) AS planned_units, CAST(coalesce(sum(gu), 0) AS BIGINT) AS good_units,
       CAST(coalesce(sum(su), 0) AS BIGINT) AS scrap_units, CAST(sum(sc) AS BIGINT) AS stop_count, sum(us) / 60e6 AS downtime_minutes,
       CAST(sum(ic) AS BIGINT) AS inspection_count, CAST(coalesce(sum(df), 0) AS BIGINT) AS defects_found
FROM r JOIN machines USING (machine_id) JOIN shifts ON t >= a AND t < b GROUP BY 1, 2, 3
"""

ENERGY_BILL_SQL = f"""
WITH {CURRENT_ORDERS}, {POWER},
tf AS (SELECT DISTINCT ON (plant_code, hour_of_day, valid_from) * FROM tariffs),
r AS (
  SELECT m.plant_code, m.line_code, p.reading_timestamp AS ts, p.kwh,
         CASE WHEN EXISTS (SELECT 1 FROM cur WHERE cur.machine_id = p.machine_id AND cur.actual_start <= p.reading_timestamp
                           AND p.reading_timestamp < cur.actual_end) THEN 'production' ELSE 'idle' END AS state
  FROM pw p JOIN machines m ON m.machine_id = p.machine_id),
h AS (SELECT plant_code, line_code, state, CAST(ts AS DATE) AS day, hour(ts) AS hour, sum(kwh) AS kwh FROM r GROUP BY ALL),
priced AS (
  SELECT h.*, (SELECT CAST(arg_max(price_per_kwh, valid_from) AS DOUBLE) FROM tf
               WHERE tf.plant_code = h.plant_code AND tf.hour_of_day = h.hour AND tf.valid_from <= h.day) AS price
  FROM h)
SELECT plant_code, line_code, strftime(day, '%Y-%m') AS month, state, sum(kwh) AS kwh, coalesce(sum(kwh * price), 0.0) AS cost,
       coalesce(sum(kwh) FILTER (WHERE price IS NULL), 0.0) AS unpriced_kwh
FROM priced GROUP BY 1, 2, 3, 4
"""
