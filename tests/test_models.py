"""Daily failure features agree with their reference SQL; the models split by
time, keep their bands consistent and are reproducible."""

import json
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from table_folders import data_dir
from plantlytics.jobs import models as J
from plantlytics.operators.features import FEATURE_COLUMNS
from plantlytics.operators.models import failure_risk, pooled_effects
from plantlytics.jobs.models_sql import MAINTENANCE_FEATURES_SQL


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_features_match_reference_sql(spark, scale):
    root = data_dir(scale)
    assert_same_rows(J.maintenance_features(spark, root), MAINTENANCE_FEATURES_SQL, root)


def _metrics(spark, path):
    return json.loads(spark.read.json(path).first().metrics)


def test_failure_risk_scores_only_later_rows(spark, scratch_dir):
    root = data_dir("sf0.01")
    scored = J.failure_risk(spark, root, out=scratch_dir + "/a")
    assert scored.where(F.col("feature_date") < "2024-10-01").count() == 0
    bad = scored.where(~(((F.col("probability") < 0.3) & (F.col("risk_band") == "LOW"))
                         | ((F.col("probability") >= 0.3) & (F.col("probability") < 0.7) & (F.col("risk_band") == "MEDIUM"))
                         | ((F.col("probability") >= 0.7) & (F.col("risk_band") == "HIGH"))))
    assert bad.count() == 0
    metrics = _metrics(spark, scratch_dir + "/a/metrics")
    assert 0 <= metrics["roc_auc"] <= 1
    assert {r.top_feature for r in scored.select("top_feature").distinct().collect()} <= set(FEATURE_COLUMNS)
    again = J.failure_risk(spark, root, out=scratch_dir + "/b")
    assert again.exceptAll(scored).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_quality_prediction_interval_and_error(spark, scratch_dir, scale):
    out = J.quality_prediction(spark, data_dir(scale), out=scratch_dir)
    assert out.where((F.col("interval_low") > F.col("predicted_rate"))
                     | (F.col("predicted_rate") > F.col("interval_high"))).count() == 0
    assert out.select("predicted_rate").distinct().count() > 10
    metrics = _metrics(spark, scratch_dir + "/metrics")
    assert metrics["test_rmse"] <= metrics["baseline_rmse"]
    assert 0.8 <= metrics["interval_coverage"] <= 1.0


def test_effects_are_drawn_towards_zero(spark):
    draw = random.Random(1)
    true = {"good": -1.0, "bad": 1.0, **{f"m{i}": draw.gauss(0, 1) for i in range(20)}}
    rows = [(name, effect + draw.gauss(0, 2)) for name, effect in true.items() for _ in range(3 if name == "bad" else 60)]
    found = {r.key: r for r in pooled_effects(spark.createDataFrame(rows, "key string, value double"), "key", "value").collect()}
    means = {name: sum(v for n, v in rows if n == name) / sum(n == name for n, _ in rows) for name in true}
    overall = sum(v for _, v in rows) / len(rows)
    kept = {name: found[name].effect / (means[name] - overall) for name in true}
    assert all(0 < k < 1 for k in kept.values()) and kept["bad"] < 0.6 < 0.85 < kept["good"]
    same = spark.createDataFrame([(str(i % 5), float(i // 5 % 2)) for i in range(100)], "key string, value double")
    assert {r.effect for r in pooled_effects(same, "key", "value").collect()} == {0.0}


def test_failure_risk_when_every_machine_fails_each_week(spark, scratch_dir):
    draw = random.Random(5)
    days = spark.range(150).select(F.expr("date_add(DATE'2024-06-01', int(id))").alias("feature_date"))
    levels = spark.createDataFrame([(f"M{i}", *[draw.uniform(1, 9) for _ in FEATURE_COLUMNS]) for i in range(3)], ["machine_id", *FEATURE_COLUMNS])
    for label, band in (True, "HIGH"), (False, "LOW"):
        rows = days.crossJoin(levels).withColumn("label", F.lit(label))
        scored = failure_risk(rows, f"{scratch_dir}/{band}/model", f"{scratch_dir}/{band}/metrics")
        assert {(r.probability, r.risk_band) for r in scored.collect()} == {(float(label), band)}
        assert _metrics(spark, f"{scratch_dir}/{band}/metrics").get("roc_auc") is None
