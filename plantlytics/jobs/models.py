"""Feature and model jobs: daily failure features, failure risk scoring and order
defect-rate prediction.  Models and metrics are written under the job's run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.jobs.common import open_tables
from plantlytics.operators import features as FE
from plantlytics.operators import models as MO
from plantlytics.operators import telemetry as T
from plantlytics.operators.production import completed
from plantlytics.session import new_run_dir


def maintenance_features(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return FE.maintenance_features(t.sensor_readings, t.maintenance_logs, t.machines)


def failure_risk(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Features are written once and read back, so training and scoring do not
    recompute them from telemetry."""
    base = out or new_run_dir(spark, "failure_risk")
    maintenance_features(spark, root).write.mode("overwrite").parquet(f"{base}/features")
    features = spark.read.parquet(f"{base}/features")
    return MO.failure_risk(features, f"{base}/model", f"{base}/metrics")


def quality_prediction(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = open_tables(spark, root)
    base = out or new_run_dir(spark, "quality_prediction")
    runs = completed(t.production_orders, ["machine_id", "product_code"]).select(
        "order_id", "machine_id", "product_code", "actual_end",
        F.col("actual_start").alias("run_start"), F.col("actual_end").alias("run_end"))
    means = T.in_run_sensor_means(runs, t.sensor_readings, t.machines)
    rows = (runs.join(T.order_defect_rates(t.quality_inspections).withColumnRenamed("defect_rate", "actual_rate"),
                      "order_id")
            .join(means, "order_id", "left")
            .drop("run_start", "run_end"))
    rows.write.mode("overwrite").parquet(f"{base}/orders")
    return MO.quality_prediction(spark.read.parquet(f"{base}/orders"), f"{base}/metrics")
