"""Reported figures that changed after the report, because data came late or was corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REPORT_DELAY_HOURS = 24


def late_data_restatements(orders: DataFrame, stops: DataFrame, delay_hours: int = REPORT_DELAY_HOURS) -> DataFrame:
    """Machine-days whose good units or stop minutes differ between the daily report and now.

    The report of a day is made ``delay_hours`` after the day ends.  A version of an order is
    in it if it was the newest one then, and counts on the day that it starts on.
    """
    made = F.timestamp_add("HOUR", F.lit(24 + delay_hours), F.col("day").cast("timestamp"))
    version = Window.partitionBy("order_id").orderBy("updated_at")
    units = orders.select("order_id", "updated_at", "machine_id", "good_units", F.to_date("actual_start").alias("day")).dropDuplicates(
        ["order_id", "updated_at"]).withColumn("replaced_at", F.lead("updated_at").over(version)).where("day is not null")
    newest = F.col("replaced_at").isNull()
    reported = (F.col("updated_at") <= made) & (newest | (F.col("replaced_at") > made))
    minutes = stops.select("event_id", "created_at", "machine_id", "downtime_minutes",
                           F.to_date("downtime_start").alias("day")).dropDuplicates(["event_id"])
    rows = units.select("machine_id", "day", F.when(reported, F.col("good_units")).alias("units_then"),
                        F.when(newest, F.col("good_units")).alias("units_now")).unionByName(
        minutes.select("machine_id", "day", F.when(F.col("created_at") <= made, F.col("downtime_minutes")).alias("minutes_then"),
                       F.col("downtime_minutes").alias("minutes_now")), allowMissingColumns=True)
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind)
    return rows.groupBy("machine_id", F.col("day").alias("report_date")).agg(
        total("units_then", "long").alias("good_units_reported"), total("units_now", "long").alias("good_units_now"),
        total("minutes_then", "decimal(20,2)").alias("downtime_minutes_reported"),
        total("minutes_now", "decimal(20,2)").alias("downtime_minutes_now")).where(
        "good_units_reported <> good_units_now or downtime_minutes_reported <> downtime_minutes_now")
