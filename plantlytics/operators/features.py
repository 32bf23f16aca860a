"""Daily per-machine feature rows for failure prediction.

Telemetry is reduced to one row per (machine, day) of sums and counts first (a
partial aggregate), so the rolling windows run over a table of machines x days,
never over raw readings.  Windows are range frames on the day number, so days
without data simply contribute nothing.  Every feature of day d uses data
before d only; the label looks at [d, d + horizon).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlytics.functions.machines import known_machines
from plantlytics.operators.maintenance import FAILURE_TYPES, PLANNED, work_orders
from plantlytics.operators.telemetry import daily_sensor_stats

FEATURE_START = "2024-01-31"
FEATURE_END = "2024-12-24"
WINDOWS = (7, 14, 30)
LABEL_HORIZON_DAYS = 7
FEATURE_COLUMNS = ["vib_mean_7d", "vib_mean_14d", "vib_mean_30d", "temp_mean_7d", "temp_mean_14d",
                   "temp_mean_30d", "vib_slope_7d", "days_since_pm", "failures_30d"]


def _day_number(c) -> F.Column:
    return F.datediff(F.col(c) if isinstance(c, str) else c, F.lit("1970-01-01").cast("date"))


def maintenance_features(readings: DataFrame, logs: DataFrame, machines: DataFrame, start: str = FEATURE_START,
                         end: str = FEATURE_END, horizon: int = LABEL_HORIZON_DAYS) -> DataFrame:
    daily = daily_sensor_stats(readings, machines, ["vibration", "temperature"])
    per_day = daily.groupBy("machine_id", "day").agg(
        F.sum(F.when(F.col("sensor_type") == "vibration", F.col("s"))).alias("vs"),
        F.sum(F.when(F.col("sensor_type") == "vibration", F.col("n"))).alias("vn"),
        F.sum(F.when(F.col("sensor_type") == "temperature", F.col("s"))).alias("ts"),
        F.sum(F.when(F.col("sensor_type") == "temperature", F.col("n"))).alias("tn"),
        F.max(F.when(F.col("sensor_type") == "vibration", F.col("mean"))).alias("vmean"))
    wo = known_machines(work_orders(logs, machines), machines)
    failures = (wo.where(F.col("event_type").isin(*FAILURE_TYPES))
                .groupBy("machine_id", F.to_date("downtime_start").alias("day")).agg(F.count(F.lit(1)).alias("nf")))
    pm = (wo.where((F.col("event_type") == PLANNED) & F.col("downtime_end").isNotNull())
          .select("machine_id", F.to_date("downtime_end").alias("day")).distinct()
          .withColumn("pm_day", F.col("day")))
    grid = machines.select("machine_id").withColumn(
        "day", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))))
    rows = (grid.withColumn("_on_grid", F.lit(True))
            .join(per_day, ["machine_id", "day"], "full")
            .join(failures, ["machine_id", "day"], "full")
            .join(pm, ["machine_id", "day"], "full")
            .withColumn("x", _day_number("day").cast("long")))

    def frame(lo, hi):
        return Window.partitionBy("machine_id").orderBy("x").rangeBetween(lo, hi)

    out = rows
    for w in WINDOWS:
        out = (out.withColumn(f"vib_mean_{w}d", F.sum("vs").over(frame(-w, -1)) / F.sum("vn").over(frame(-w, -1)))
               .withColumn(f"temp_mean_{w}d", F.sum("ts").over(frame(-w, -1)) / F.sum("tn").over(frame(-w, -1))))
    f7 = frame(-7, -1)
    y = F.col("vmean")
    xv = F.when(y.isNotNull(), F.col("x").cast("double"))
    n = F.count(y).over(f7)
    sx, sy = F.sum(xv).over(f7), F.sum(y).over(f7)
    sxy, sxx = F.sum(xv * y).over(f7), F.sum(xv * xv).over(f7)
    den = n * sxx - sx * sx
    out = out.withColumn("vib_slope_7d", F.when((n >= 2) & (den != 0), (n * sxy - sx * sy) / den))
    last_pm = F.max("pm_day").over(Window.partitionBy("machine_id").orderBy("x").rangeBetween(
        Window.unboundedPreceding, -1))
    out = (out.withColumn("days_since_pm", F.datediff(F.col("day"), last_pm).cast("int"))
           .withColumn("failures_30d", F.coalesce(F.sum("nf").over(frame(-30, -1)), F.lit(0)).cast("bigint"))
           .withColumn("label", F.coalesce(F.sum("nf").over(frame(0, horizon - 1)), F.lit(0)) > 0))
    return (out.where(F.col("_on_grid"))
            .select("machine_id", F.col("day").alias("feature_date"), *FEATURE_COLUMNS, "label"))
