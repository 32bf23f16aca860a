"""Sensor values that are unusual together are found, though each alone is normal."""

import random

from pyspark.sql import functions as F
from plantlytics.operators import telemetry as T


def test_finds_hours_in_which_usual_companions_disagree(spark):
    """Made-up machines whose vibration and temperature move together but for one hour in a hundred."""
    draw, rows, planted = random.Random(8), [], set()
    for machine in ("A", "B"):
        for hour in range(1500):
            level = draw.random()
            apart = hour % 100 == 50
            if apart:
                level = draw.choice([0.02, 0.98])
                planted.add((machine, hour))
            other = 1 - level if apart else level
            values = {"vibration": 1 + 3 * level + draw.gauss(0, 0.05), "temperature": 30 + 30 * other + draw.gauss(0, 0.5),
                      "power": 99999.0 if hour % 97 == 0 else draw.gauss(40, 9), "rpm": draw.gauss(3000, 500)}
            if hour % 7 == 0:
                del values["rpm"]
            rows += [(len(rows) + i, machine, name, hour, v) for i, (name, v) in enumerate(values.items())]
    readings = spark.createDataFrame(rows, "reading_id long, machine_id string, sensor_type string, hour int, value double").withColumn(
        "reading_timestamp", F.timestamp_seconds(F.lit(1704067200) + F.col("hour") * 3600))
    machines = spark.createDataFrame([("A", None, None), ("B", None, None)],
                                     "machine_id string, scada_tag_name string, asset_tag_number string")
    found = T.sensor_combination_anomalies(readings, machines).withColumn(
        "hour", (F.unix_seconds("hour_start") - 1704067200) / 3600).collect()
    flagged = {(r.machine_id, int(r.hour)) for r in found if r.is_anomaly}
    assert len(found) == 3000 and len(flagged) == 30 and len(flagged & planted) >= 27
    assert all(-1 <= r.score <= 1 for r in found) and {r.sensors for r in found} == {3, 4}
