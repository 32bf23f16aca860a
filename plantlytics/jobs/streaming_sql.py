"""Reference SQL (DuckDB dialect) for streaming jobs whose final result over the
whole table is fixed, over the raw source tables registered as views under
their own names, with default parameters."""

from __future__ import annotations

from plantlytics.jobs.telemetry_sql import DEDUPED, SENSOR_HOURLY_SQL, SUSTAINED_BREACHES_SQL

STREAM_SENSOR_WINDOWS_SQL = SENSOR_HOURLY_SQL

STREAM_BREACH_ALERTS_SQL = SUSTAINED_BREACHES_SQL

STREAM_UPTIME_SESSIONS_SQL = f"""
WITH {DEDUPED},
p AS (SELECT machine_id, sensor_type, reading_timestamp,
             lag(reading_timestamp) OVER (PARTITION BY machine_id, sensor_type ORDER BY reading_timestamp) AS prev
      FROM dd),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR reading_timestamp - prev > INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY machine_id, sensor_type ORDER BY reading_timestamp ROWS UNBOUNDED PRECEDING) AS sid
      FROM p)
SELECT machine_id, sensor_type, min(reading_timestamp) AS session_start,
       max(reading_timestamp) + INTERVAL 5 MINUTE AS session_end, count(*) AS reading_count
FROM s GROUP BY machine_id, sensor_type, sid
"""
