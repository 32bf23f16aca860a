"""Reference SQL (DuckDB dialect) for ingestion, audit, warehouse and file jobs,
over the raw source tables registered as views under their own names, with
default parameters.  Audit statements are generated from the same rule lists
the jobs use, one plain statement per rule."""

from __future__ import annotations

from plantlytics.jobs.reporting_sql import CURRENT_ORDERS
from plantlytics.operators.audits import FOREIGN_KEYS, PRIMARY_KEY_RULES, UNIQUE_RULES

BUSINESS_RULE_VIOLATIONS_SQL = """
WITH r AS (
  SELECT 'orders_end_after_start' AS rule_name, 'production_orders' AS table_name,
         count(*) FILTER (WHERE actual_end < actual_start) AS violations, count(*) AS total_rows
  FROM production_orders
  UNION ALL
  SELECT 'maintenance_end_after_start', 'maintenance_logs',
         count(*) FILTER (WHERE downtime_end < downtime_start), count(*) FROM maintenance_logs
  UNION ALL
  SELECT 'order_status_valid', 'production_orders',
         count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Pending', 'In Progress', 'Complete', 'Cancelled')),
         count(*) FROM production_orders
  UNION ALL
  SELECT 'defects_within_sample', 'quality_inspections',
         count(*) FILTER (WHERE defects_found > sample_size), count(*) FROM quality_inspections)
SELECT *, violations = 0 AS passed FROM r
"""


def _key_rule(table: str, keys: list[str], rule_type: str) -> str:
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    cols = ", ".join(keys)
    null_ok = "true" if rule_type == "unique" else "null_rows = 0"
    return f"""
SELECT '{table}' AS table_name, '{','.join(keys)}' AS key_columns, '{rule_type}' AS rule_type, null_rows,
       duplicate_values, duplicate_rows, duplicate_values = 0 AND {null_ok} AS passed
FROM (SELECT count(*) FILTER (WHERE {any_null}) AS null_rows FROM {table}),
     (SELECT count(*) AS duplicate_values, coalesce(sum(n), 0) AS duplicate_rows
      FROM (SELECT {cols}, count(*) AS n FROM {table} WHERE NOT ({any_null}) GROUP BY {cols} HAVING count(*) > 1))"""


KEY_AUDIT_SQL = "\nUNION ALL".join(
    [_key_rule(t, k, "primary") for t, k in PRIMARY_KEY_RULES] + [_key_rule(t, k, "unique") for t, k in UNIQUE_RULES])


def _fk_rule(child: str, column: str, parent: str, parent_column: str) -> str:
    return f"""
SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
       count(*) AS checked_rows,
       count(*) FILTER (WHERE {column} NOT IN (SELECT {parent_column} FROM {parent}
                                               WHERE {parent_column} IS NOT NULL)) AS orphan_rows
FROM {child} WHERE {column} IS NOT NULL"""


FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL".join(_fk_rule(*fk) for fk in FOREIGN_KEYS)

GOLD_DAILY_OEE_SQL = f"""
WITH {CURRENT_ORDERS},
p AS (SELECT CAST(actual_start AS DATE) AS production_date, machine_id,
             CAST(coalesce(sum(actual_units), 0) AS BIGINT) AS total_produced,
             CAST(coalesce(sum(good_units), 0) AS BIGINT) AS good_produced,
             CAST(coalesce(sum(scrap_units), 0) AS BIGINT) AS total_scrap
      FROM cur WHERE actual_start IS NOT NULL GROUP BY 1, 2),
s AS (SELECT CAST(downtime_start AS DATE) AS production_date, machine_id,
             sum(CAST(downtime_minutes AS DOUBLE)) AS dt
      FROM (SELECT DISTINCT ON (event_id) * FROM downtime_events) GROUP BY 1, 2),
j AS (SELECT p.*, coalesce(s.dt, 0.0) AS total_downtime_minutes,
             CASE WHEN total_produced = 0 THEN 0.0 ELSE good_produced / total_produced END AS quality_score,
             greatest(0.0, (1440 - coalesce(s.dt, 0.0)) / 1440) AS availability_score, 0.85 AS performance_score
      FROM p LEFT JOIN s USING (production_date, machine_id))
SELECT *, sign(100 * availability_score * performance_score * quality_score)
          * floor(abs(100 * availability_score * performance_score * quality_score) * 100 + 0.5) / 100
          AS oee_percentage
FROM j
"""

FACT_INVENTORY_SQL = """
SELECT movement_id, CAST(strftime(movement_date, '%Y%m%d') AS INTEGER) AS date_key, part_code,
       -1 AS supplier_key,
       CASE movement_type WHEN 'GOODS_RECEIPT' THEN 'RECEIPT' WHEN 'GOODS_ISSUE' THEN 'ISSUE'
            WHEN 'STOCK_TRANSFER' THEN 'TRANSFER' WHEN 'RETURN' THEN 'ADJUSTMENT' ELSE movement_type END
         AS movement_type,
       qty AS quantity
FROM (SELECT DISTINCT ON (movement_id) * FROM material_movements)
"""

TELEMETRY_MONTHLY_PARTITIONS_SQL = """
SELECT strftime(reading_timestamp, '%Y-%m') AS month, count(*) AS row_count, min(reading_timestamp) AS min_ts,
       max(reading_timestamp) AS max_ts
FROM sensor_readings GROUP BY 1
"""

FILE_EXPORT_ROUND_TRIP_SQL = "SELECT * FROM production_orders"

WORKING_CALENDAR_SQL = """
WITH d AS (SELECT CAST(day AS DATE) AS full_date
           FROM (SELECT min(planned_start) AS lo, max(planned_start) AS hi FROM production_orders),
                generate_series(CAST(lo AS DATE), CAST(hi AS DATE), INTERVAL 1 DAY) t(day))
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(isodow(full_date) AS INTEGER) AS day_of_week, dayname(full_date) AS day_name,
       CAST(dayofmonth(full_date) AS INTEGER) AS day_of_month, CAST(dayofyear(full_date) AS INTEGER) AS day_of_year,
       CAST(weekofyear(full_date) AS INTEGER) AS week_of_year, CAST(month(full_date) AS INTEGER) AS month_number,
       monthname(full_date) AS month_name, strftime(full_date, '%b') AS month_name_short,
       CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(year(full_date) AS INTEGER) AS year,
       CAST(floor((full_date - make_date(year(full_date), 1, 1)) / 7) + 1 AS INTEGER) AS fiscal_week,
       CAST(quarter(full_date) AS INTEGER) AS fiscal_quarter, CAST(year(full_date) AS INTEGER) AS fiscal_year,
       isodow(full_date) >= 6 AS is_weekend, false AS is_holiday, isodow(full_date) < 6 AS is_working_day,
       CASE WHEN isodow(full_date) < 6 THEN 3 ELSE 0 END AS shift_count_per_day
FROM d
"""

CONFORMED_DIMENSIONS_SQL = """
WITH m AS (SELECT 'supplier' AS dimension, supplier_code AS code, supplier_name AS name, supplier_category AS grp FROM suppliers
           UNION ALL SELECT 'customer', customer_code, customer_name, region FROM customers)
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY code) AS member_key, code AS member_code,
       name AS member_name, grp AS member_group, NULL AS start_time, NULL AS end_time FROM m
UNION ALL VALUES ('supplier', -1, 'UNKNOWN', 'Unknown Supplier', 'Unknown', NULL, NULL),
                 ('customer', -1, 'UNKNOWN', 'Unknown Customer', 'Unknown', NULL, NULL),
                 ('shift', 1, 'SHIFT-A', 'Day Shift', NULL, '06:00:00', '14:00:00'),
                 ('shift', 2, 'SHIFT-B', 'Afternoon Shift', NULL, '14:00:00', '22:00:00'),
                 ('shift', 3, 'SHIFT-C', 'Night Shift', NULL, '22:00:00', '06:00:00')
"""
