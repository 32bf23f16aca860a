"""Reference SQL (DuckDB dialect) for the telemetry jobs with fixed outputs, over
the raw source tables registered as views under their own names, with default
parameters.  Ordered logic is stated with plain per-key windows."""

from __future__ import annotations

from plantlytics.jobs.reporting_sql import MACHINE_LOOKUP

RESOLVED = f"""{MACHINE_LOOKUP},
rs AS (SELECT s.* REPLACE (coalesce(lk.machine_id, s.machine_id) AS machine_id)
       FROM sensor_readings s LEFT JOIN lk ON s.machine_id = lk.raw_id)"""

DEDUPED = f"""{RESOLVED},
dd AS (SELECT * FROM rs QUALIFY row_number() OVER (PARTITION BY machine_id, sensor_type, reading_timestamp
                                                   ORDER BY reading_id DESC) = 1)"""

SENSOR_HOURLY_SQL = f"""
WITH {RESOLVED}
SELECT machine_id, sensor_type, date_trunc('hour', reading_timestamp) AS hour_start, count(*) AS reading_count,
       avg(CAST(value AS DOUBLE)) AS avg_value, min(CAST(value AS DOUBLE)) AS min_value,
       max(CAST(value AS DOUBLE)) AS max_value, count(*) FILTER (WHERE is_anomaly_flagged) AS anomaly_count
FROM rs GROUP BY 1, 2, 3
"""

SENSOR_SPEC_FLAGS_SQL = """
WITH b(t, lo, hi) AS (VALUES ('temperature', 20, 65), ('vibration', 0.5, 4.5), ('rpm', 200, 8000),
                             ('pressure', 1500, 3000), ('power', 2, 85), ('cutting_force', 200, 2500),
                             ('coolant_flow', 8, 40)),
f AS (SELECT s.reading_id, s.sensor_type, s.value, s.is_anomaly_flagged,
             CASE WHEN b.t IS NULL THEN NULL WHEN s.value < b.lo THEN 'below' WHEN s.value > b.hi THEN 'above'
                  ELSE 'within' END AS spec_side
      FROM sensor_readings s LEFT JOIN b ON s.sensor_type = b.t)
SELECT reading_id, sensor_type, value, spec_side, spec_side = 'within' AS is_within_spec,
       is_anomaly_flagged = NOT (spec_side = 'within') AS flag_agrees
FROM f
"""

SENSOR_GAPS_SQL = f"""
WITH {DEDUPED},
p AS (SELECT machine_id, sensor_type, reading_timestamp,
             lag(reading_timestamp) OVER (PARTITION BY machine_id, sensor_type ORDER BY reading_timestamp) AS prev
      FROM dd)
SELECT machine_id, sensor_type, prev AS gap_start, reading_timestamp AS gap_end,
       (epoch_us(reading_timestamp) - epoch_us(prev)) / 6e7 AS gap_minutes
FROM p WHERE (epoch_us(reading_timestamp) - epoch_us(prev)) / 6e7 > 5
"""

SUSTAINED_BREACHES_SQL = f"""
WITH {DEDUPED},
r AS (SELECT machine_id, sensor_type, reading_timestamp, CAST(value AS DOUBLE) AS v,
             CASE WHEN sensor_type = 'pressure' THEN CAST(value AS DOUBLE) < 1275 OR CAST(value AS DOUBLE) > 3450
                  ELSE CAST(value AS DOUBLE) > 102 END AS breach
      FROM dd WHERE sensor_type IN ('pressure', 'power')),
g AS (SELECT *, sum(CASE WHEN breach AND NOT coalesce(prev_breach, false) THEN 1 ELSE 0 END)
                  OVER (PARTITION BY machine_id, sensor_type ORDER BY reading_timestamp ROWS UNBOUNDED PRECEDING) AS run_id
      FROM (SELECT *, lag(breach) OVER (PARTITION BY machine_id, sensor_type ORDER BY reading_timestamp) AS prev_breach
            FROM r)),
runs AS (
  SELECT machine_id, sensor_type, min(reading_timestamp) AS run_start, max(reading_timestamp) AS run_end,
         count(*) AS readings,
         CASE WHEN sensor_type = 'pressure' THEN arg_max(v, (greatest(1500 - v, v - 3000), v))
              ELSE max(v) END AS peak_value
  FROM g WHERE breach GROUP BY machine_id, sensor_type, run_id)
SELECT machine_id, sensor_type, run_start, run_end, (epoch_us(run_end) - epoch_us(run_start)) / 1e6 AS duration_sec,
       readings, peak_value
FROM runs
WHERE (epoch_us(run_end) - epoch_us(run_start)) / 1e6 >= CASE WHEN sensor_type = 'pressure' THEN 60 ELSE 30 END
"""

LATEST_READINGS_SQL = f"""
WITH {RESOLVED}
SELECT machine_id, sensor_type, reading_id, value, reading_timestamp, is_anomaly_flagged
FROM rs QUALIFY row_number() OVER (PARTITION BY machine_id, sensor_type
                                   ORDER BY reading_timestamp DESC, reading_id DESC) = 1
"""

SENSOR_ANOMALY_SCORES_SQL = f"""
WITH {DEDUPED},
h AS (SELECT machine_id, sensor_type, date_trunc('hour', reading_timestamp) AS hour_start,
             avg(CAST(value AS DOUBLE)) AS m FROM dd GROUP BY 1, 2, 3),
b AS (SELECT machine_id, sensor_type, avg(m) AS mu, stddev_samp(m) AS sd FROM h GROUP BY 1, 2),
z AS (SELECT h.machine_id, h.hour_start, (m - mu) / sd AS z FROM h JOIN b USING (machine_id, sensor_type)
      WHERE sd IS NOT NULL AND sd <> 0)
SELECT machine_id, hour_start, count(*) AS sensors, sqrt(avg(z * z)) AS score, sqrt(avg(z * z)) > 3 AS is_anomaly
FROM z GROUP BY 1, 2
"""
