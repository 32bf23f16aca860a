"""Reference SQL (DuckDB dialect) for the conforming jobs, over the raw source
tables registered as views under their own names, with default parameters."""

from __future__ import annotations

from plantlytics.jobs.reporting_sql import AS_OF, CURRENT_ORDERS, MACHINE_LOOKUP

LOOKUP_WITH_KIND = """lk AS (
  SELECT raw_id, arg_min(machine_id, prio) AS machine_id, arg_min(kind, prio) AS id_kind FROM (
    SELECT machine_id AS raw_id, machine_id, 1 AS prio, 'machine_id' AS kind FROM machines
    UNION ALL SELECT scada_tag_name, machine_id, 2, 'scada_tag' FROM machines WHERE scada_tag_name IS NOT NULL
    UNION ALL SELECT asset_tag_number, machine_id, 3, 'asset_tag' FROM machines WHERE asset_tag_number IS NOT NULL)
  GROUP BY raw_id)"""

QUARANTINE_SPLIT_SQL = f"""
WITH {MACHINE_LOOKUP},
r AS (
  SELECT s.reading_id, coalesce(lk.machine_id, s.machine_id) AS machine_id, lk.machine_id IS NULL AS unknown_machine,
         s.sensor_type, CAST(s.value AS DOUBLE) AS v, s.reading_timestamp
  FROM sensor_readings s LEFT JOIN lk ON s.machine_id = lk.raw_id),
f AS (
  SELECT reading_id, machine_id, list_filter([
    CASE WHEN unknown_machine THEN 'unknown_machine' END,
    CASE WHEN sensor_type NOT IN ('temperature','vibration','rpm','pressure','power','cutting_force','coolant_flow')
         THEN 'unknown_sensor' END,
    CASE WHEN v < 0 THEN 'negative_value' END,
    CASE WHEN v > 10 * CASE sensor_type WHEN 'temperature' THEN 65 WHEN 'vibration' THEN 4.5 WHEN 'rpm' THEN 8000
         WHEN 'pressure' THEN 3000 WHEN 'power' THEN 85 WHEN 'cutting_force' THEN 2500 WHEN 'coolant_flow' THEN 40 END
         THEN 'value_too_high' END,
    CASE WHEN reading_timestamp > TIMESTAMPTZ '2025-01-01 00:05:00+00' THEN 'future_timestamp' END], lambda x: x IS NOT NULL)
    AS reasons
  FROM r)
SELECT reading_id, machine_id, reasons, len(reasons) > 0 AS is_quarantined FROM f
"""

DEDUPE_LATEST_SQL = f"""
WITH {MACHINE_LOOKUP},
r AS (SELECT s.* REPLACE (coalesce(lk.machine_id, s.machine_id) AS machine_id)
      FROM sensor_readings s LEFT JOIN lk ON s.machine_id = lk.raw_id)
SELECT reading_id, machine_id, sensor_type, sensor_unit, value, reading_timestamp, is_anomaly_flagged,
       data_quality_score
FROM r QUALIFY row_number() OVER (PARTITION BY machine_id, sensor_type, reading_timestamp
                                  ORDER BY reading_id DESC) = 1
"""

RESOLVE_MACHINE_IDS_SQL = f"""
WITH {LOOKUP_WITH_KIND},
c AS (
  SELECT 'sensor_readings' AS source_table, machine_id AS raw_id, count(*) AS row_count
  FROM sensor_readings GROUP BY machine_id
  UNION ALL
  SELECT 'maintenance_logs', machine_id, count(*) FROM maintenance_logs GROUP BY machine_id)
SELECT c.source_table, c.raw_id, coalesce(lk.id_kind, 'unknown') AS id_kind, lk.machine_id, c.row_count
FROM c LEFT JOIN lk ON c.raw_id = lk.raw_id
"""

CONFORM_DEFAULTS_SQL = """
SELECT 'production_orders' AS table_name, 'operator_id' AS column_name,
       count(*) FILTER (WHERE operator_id IS NULL) AS filled_rows, count(*) AS total_rows FROM production_orders
UNION ALL
SELECT 'maintenance_logs', 'failure_code',
       count(*) FILTER (WHERE failure_code IS NULL AND event_type IN ('Unplanned', 'Emergency')), count(*)
FROM maintenance_logs
UNION ALL
SELECT 'quality_inspections', 'defect_type_code',
       count(*) FILTER (WHERE defect_type_code IS NULL AND defects_found > 0), count(*) FROM quality_inspections
UNION ALL
SELECT 'sensor_readings', 'data_quality_score', count(*) FILTER (WHERE data_quality_score IS NULL), count(*)
FROM sensor_readings
"""

STANDARDIZE_MEASUREMENTS_SQL = f"""
WITH {CURRENT_ORDERS},
qi AS (SELECT DISTINCT ON (inspection_id) * FROM quality_inspections),
m AS (
  SELECT qi.inspection_id, cur.product_code,
         CASE WHEN qi.measurement_unit = 'mm' THEN CAST(qi.measurement_value AS DOUBLE)
              WHEN qi.measurement_unit = 'in' THEN CAST(qi.measurement_value AS DOUBLE) * 25.4 END AS value_mm
  FROM qi LEFT JOIN cur ON qi.order_id = cur.order_id),
pm AS (SELECT product_code, avg(value_mm) AS product_mean_mm FROM m WHERE product_code IS NOT NULL
       GROUP BY product_code)
SELECT m.inspection_id, m.product_code, m.value_mm, pm.product_mean_mm, m.value_mm - pm.product_mean_mm AS deviation_mm
FROM m LEFT JOIN pm ON m.product_code = pm.product_code
"""

ASSIGN_SHIFT_SQL = """
WITH d AS (SELECT DISTINCT ON (event_id) * FROM downtime_events)
SELECT event_id, downtime_start,
       CASE WHEN hour(downtime_start) >= 6 AND hour(downtime_start) < 14 THEN 'SHIFT-A'
            WHEN hour(downtime_start) >= 14 AND hour(downtime_start) < 22 THEN 'SHIFT-B'
            ELSE 'SHIFT-C' END AS shift_code,
       CAST(downtime_start - INTERVAL 6 HOUR AS DATE) AS shift_date
FROM d
"""

TYPE1_DIMENSIONS_SQL = f"""
SELECT employee_id, role_code, department_code, shift_assignment, hire_date, is_active,
       CAST(CAST({AS_OF} AS DATE) - hire_date AS INTEGER) AS tenure_days
FROM employees
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC) = 1
"""

RETENTION_ARCHIVE_SQL = f"""
SELECT strftime(reading_timestamp, '%Y-%m') AS month,
       CASE WHEN date_trunc('month', reading_timestamp) + INTERVAL 1 MONTH <= {AS_OF} - INTERVAL 90 DAY
            THEN 'archive' ELSE 'active' END AS destination,
       count(*) AS row_count
FROM sensor_readings GROUP BY 1, 2
"""


def _profile(table: str, event_col: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
            f"count({c}) AS non_null_count, count({c}) / count(*) AS completeness, "
            f"max({event_col}) AS newest_event, "
            f"(epoch_us({AS_OF}) - epoch_us(max({event_col}))) / 3.6e9 AS lag_hours FROM {table}")
    return "\nUNION ALL\n".join(parts)


def source_profile_sql() -> str:
    from plantlytics.operators.conform import EVENT_TIME_COLUMNS
    from plantlytics.schemas import columns_of
    return "\nUNION ALL\n".join(_profile(t, c, columns_of(t)) for t, c in EVENT_TIME_COLUMNS.items())


SOURCE_PROFILE_SQL = source_profile_sql()
