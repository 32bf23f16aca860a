"""Reference SQL (DuckDB dialect) for the daily failure features, over the raw
source tables registered as views under their own names.  Windows are stated as
correlated aggregates over day ranges."""

from __future__ import annotations

from plantlytics.jobs.maintenance_sql import RESOLVED_WORK_ORDERS
from plantlytics.jobs.telemetry_sql import DEDUPED

MAINTENANCE_FEATURES_SQL = f"""
WITH {DEDUPED},
{RESOLVED_WORK_ORDERS},
d AS (SELECT machine_id, CAST(reading_timestamp AS DATE) AS day,
             sum(CAST(value AS DOUBLE)) FILTER (WHERE sensor_type = 'vibration') AS vs,
             count(*) FILTER (WHERE sensor_type = 'vibration') AS vn,
             sum(CAST(value AS DOUBLE)) FILTER (WHERE sensor_type = 'temperature') AS ts,
             count(*) FILTER (WHERE sensor_type = 'temperature') AS tn,
             avg(CAST(value AS DOUBLE)) FILTER (WHERE sensor_type = 'vibration') AS vmean
      FROM dd WHERE sensor_type IN ('vibration', 'temperature') GROUP BY 1, 2),
k AS (SELECT * FROM wo WHERE machine_id IN (SELECT machine_id FROM machines)),
fl AS (SELECT machine_id, CAST(downtime_start AS DATE) AS day FROM k WHERE event_type IN ('Unplanned', 'Emergency')),
pm AS (SELECT machine_id, CAST(downtime_end AS DATE) AS day FROM k WHERE event_type = 'Planned'
       AND downtime_end IS NOT NULL),
g AS (SELECT machine_id, CAST(day AS DATE) AS day
      FROM machines, generate_series(DATE '2024-01-31', DATE '2024-12-24', INTERVAL 1 DAY) t(day))
SELECT g.machine_id, g.day AS feature_date,
  (SELECT sum(vs) / nullif(sum(vn), 0) FROM d WHERE d.machine_id = g.machine_id AND d.day >= g.day - 7 AND d.day < g.day) AS vib_mean_7d,
  (SELECT sum(vs) / nullif(sum(vn), 0) FROM d WHERE d.machine_id = g.machine_id AND d.day >= g.day - 14 AND d.day < g.day) AS vib_mean_14d,
  (SELECT sum(vs) / nullif(sum(vn), 0) FROM d WHERE d.machine_id = g.machine_id AND d.day >= g.day - 30 AND d.day < g.day) AS vib_mean_30d,
  (SELECT sum(ts) / nullif(sum(tn), 0) FROM d WHERE d.machine_id = g.machine_id AND d.day >= g.day - 7 AND d.day < g.day) AS temp_mean_7d,
  (SELECT sum(ts) / nullif(sum(tn), 0) FROM d WHERE d.machine_id = g.machine_id AND d.day >= g.day - 14 AND d.day < g.day) AS temp_mean_14d,
  (SELECT sum(ts) / nullif(sum(tn), 0) FROM d WHERE d.machine_id = g.machine_id AND d.day >= g.day - 30 AND d.day < g.day) AS temp_mean_30d,
  (SELECT CASE WHEN count(vmean) >= 2 THEN regr_slope(vmean, CAST(epoch(day) / 86400 AS DOUBLE)) END
     FROM d WHERE d.machine_id = g.machine_id AND d.day >= g.day - 7 AND d.day < g.day) AS vib_slope_7d,
  CAST(g.day - (SELECT max(day) FROM pm WHERE pm.machine_id = g.machine_id AND pm.day < g.day) AS INTEGER) AS days_since_pm,
  (SELECT count(*) FROM fl WHERE fl.machine_id = g.machine_id AND fl.day >= g.day - 30 AND fl.day < g.day) AS failures_30d,
  (SELECT count(*) FROM fl WHERE fl.machine_id = g.machine_id AND fl.day >= g.day AND fl.day < g.day + 7) > 0 AS label
FROM g
"""
