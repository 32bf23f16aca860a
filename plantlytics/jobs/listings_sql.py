"""Reference SQL (DuckDB dialect) for the paged listings with default parameters."""

from __future__ import annotations

from plantlytics.jobs.reporting_sql import MACHINE_LOOKUP

PAGED_LISTINGS_SQL = f"""
WITH {MACHINE_LOOKUP},
o AS (SELECT DISTINCT ON (order_id) order_id, machine_id, planned_start FROM production_orders
      ORDER BY order_id, updated_at DESC),
e AS (SELECT DISTINCT event_id, machine_id, downtime_start FROM downtime_events),
items AS (
    SELECT 'orders' AS listing, order_id AS item_id, machine_id, planned_start AS item_time, 0 AS number FROM o
    UNION ALL SELECT 'stops', event_id, machine_id, downtime_start, 0 FROM e
    UNION ALL SELECT 'readings', CAST(reading_id AS VARCHAR), machine_id, reading_timestamp, reading_id FROM sensor_readings
    UNION ALL SELECT 'anomalies', CAST(reading_id AS VARCHAR), machine_id, reading_timestamp, reading_id
              FROM sensor_readings WHERE is_anomaly_flagged),
numbered AS (SELECT listing, row_number() OVER (PARTITION BY listing ORDER BY item_time DESC, number, item_id) AS position,
                    item_id, coalesce(lk.machine_id, items.machine_id) AS machine_id, item_time
             FROM items LEFT JOIN lk ON items.machine_id = lk.raw_id)
SELECT listing, CAST((position - 1) // 50 + 1 AS BIGINT) AS page, position, item_id, machine_id, item_time FROM numbered
"""
