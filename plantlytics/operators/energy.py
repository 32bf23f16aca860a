"""What energy costs: metered power at time-of-day prices, split into production and idle time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlytics.functions.columns import month_label
from plantlytics.functions.intervals import join_points_to_intervals, latest_started
from plantlytics.functions.versions import broadcast_checked, current_orders
from plantlytics.operators.production import power_readings


def price_periods(tariffs: DataFrame) -> DataFrame:
    """Each price with the dates it holds for: ``valid_from``, and ``valid_to``, which is excluded (null: still holds)."""
    keys = ["plant_code", "hour_of_day"]
    prices = tariffs.dropDuplicates([*keys, "valid_from"]).select(*keys, "valid_from", "price_per_kwh")
    return prices.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from")))


def energy_bill(orders: DataFrame, readings: DataFrame, machines: DataFrame, tariffs: DataFrame) -> DataFrame:
    """kWh and cost per plant, line, month and state, ``production`` or ``idle``.

    Readings are summed by machine and hour before they meet machines and prices, so only
    these few rows take part in the price lookup.  Energy of hours without a price is in
    ``unpriced_kwh`` and adds nothing to the cost.
    """
    runs = current_orders(orders.select("order_id", "updated_at", "machine_id", "actual_start", "actual_end")).where(
        "actual_start < actual_end").select("machine_id", "order_id", F.col("actual_start").alias("run_start"),
                                            F.col("actual_end").alias("run_end"))
    power = power_readings(readings, machines).select("machine_id", "reading_timestamp", "value")
    # runs are cut so that they no longer overlap; a reading inside several is matched once
    metered = join_points_to_intervals(power, latest_started(runs, "machine_id", "run_start", "run_end", "order_id"),
                                       "machine_id", "reading_timestamp", "run_start", "run_end", how="left")
    hourly = metered.groupBy("machine_id", F.date_trunc("hour", "reading_timestamp").alias("hour"),
                             F.when(F.col("run_start").isNotNull(), "production").otherwise("idle").alias("state")).agg(F.sum("value").alias("kwh"))
    placed = hourly.join(broadcast_checked(machines.select("machine_id", "plant_code", "line_code")), "machine_id")
    prices = broadcast_checked(price_periods(tariffs)).withColumnRenamed("plant_code", "price_plant")
    day = F.to_date("hour")
    priced = placed.join(prices, (F.col("plant_code") == F.col("price_plant")) & (F.hour("hour") == F.col("hour_of_day")) & (
        day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day < F.col("valid_to"))), "left")
    total = lambda c: F.coalesce(F.sum(c).cast("double"), F.lit(0.0))
    return priced.groupBy("plant_code", "line_code", month_label("hour").alias("month"), "state").agg(
        total(F.col("kwh")).alias("kwh"), total(F.col("kwh") * F.col("price_per_kwh")).alias("cost"),
        total(F.when(F.col("price_per_kwh").isNull(), F.col("kwh"))).alias("unpriced_kwh"))
