"""Predictive models on Spark ML: machine failure risk (logistic regression on
the daily feature rows) and order defect-rate prediction with a conformal
interval from partly pooled machine and product effects.

Both split by time: everything fitted (imputation, indexing, the model and the
interval width) sees only rows before the split date, and the later rows are
scored once.  Seeds are fixed, so the same input gives the same output.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlytics.functions.columns import ts_lit
from plantlytics.operators.features import FEATURE_COLUMNS
from plantlytics.operators.telemetry import SENSOR_TYPES

log = logging.getLogger(__name__)

SPLIT_DATE = "2024-10-01"
SEED = 42
LOW_BELOW, MEDIUM_BELOW = 0.3, 0.7


def risk_band(p) -> F.Column:
    return F.when(p < LOW_BELOW, F.lit("LOW")).when(p < MEDIUM_BELOW, F.lit("MEDIUM")).otherwise(F.lit("HIGH"))


def training_medians(train: DataFrame, cols: list[str]) -> dict:
    """Median of each column over the training rows (0.0 for a column with no values)."""
    found = train.agg(*[F.percentile_approx(c, 0.5, 10000).alias(c) for c in cols]).first()
    return {c: float(found[c]) if found[c] is not None else 0.0 for c in cols}


# Candidate feature sets: every feature, or recent failures with the month's
# vibration level.  The choice is made on training data only.
RISK_FEATURE_SETS = {"all": FEATURE_COLUMNS, "few": ["failures_30d", "vib_mean_30d"]}
VALIDATION_DAYS = 61
# A label looks this many days ahead, so training ends that long before scored rows begin.
LABEL_DAYS = 7


def _positive_weight(train: DataFrame) -> float:
    """Weight of a positive row, so that both classes weigh the same; 1 if there is only one class."""
    counts = train.agg(F.count_if(F.col("label")).alias("pos"), F.count(F.lit(1)).alias("n")).first()
    return (counts.n - counts.pos) / counts.pos if 0 < counts.pos < counts.n else 1.0


def _roc_area(scored: DataFrame) -> float | None:
    """Area under the ROC curve; None where it is undefined, as rows of one class are missing."""
    counts = scored.agg(F.count_if(F.col("label")).alias("pos"), F.count(F.lit(1)).alias("n")).first()
    if not 0 < counts.pos < counts.n:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="_y",
                                         metricName="areaUnderROC").evaluate(scored)


def _weighted(train: DataFrame) -> DataFrame:
    w = _positive_weight(train)
    return train.withColumn("_w", F.when(F.col("label"), F.lit(float(w))).otherwise(F.lit(1.0)))


def _risk_pipeline(columns: list[str]) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=columns, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="_y", weightCol="_w", regParam=1.0,
                           elasticNetParam=0.0, maxIter=100),
    ])


def failure_risk(features: DataFrame, model_path: str, metrics_path: str, split: str = SPLIT_DATE) -> DataFrame:
    """Fit on feature rows before ``split``, score the rows from ``split`` on, with
    a regularized logistic regression on standardized features (deep trees
    overfit machine-specific levels on this weak signal).  The feature set is
    chosen by validation on the end of the training period.  Missing values take
    the training median; positives are up-weighted by the training class ratio.
    ``top_feature`` is the feature with the largest contribution |coefficient x
    standardized value| on that row.  Where all machines fail within every week, or none
    does, there is one class only, and each row has its probability, 1 or 0.  Test recall
    (at probability 0.5) and ROC area (null if undefined) are written to ``metrics_path``;
    the fitted pipeline to ``model_path``."""
    rows = features.select(
        "machine_id", "feature_date", "label", *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS])
    rows = rows.withColumn("_y", F.col("label").cast("double"))
    before = F.col("feature_date") <= F.date_sub(F.lit(split).cast("date"), LABEL_DAYS)
    medians = training_medians(rows.where(before), FEATURE_COLUMNS)
    rows = rows.fillna(medians)
    train, test = rows.where(before), rows.where(F.col("feature_date") >= F.lit(split).cast("date"))
    # Choose the feature set by ROC area on the last VALIDATION_DAYS of training.
    valid_from = F.date_sub(F.lit(split).cast("date"), VALIDATION_DAYS)
    fit_part = train.where(F.col("feature_date") <= F.date_sub(valid_from, LABEL_DAYS))
    valid = train.where(F.col("feature_date") >= valid_from)
    validation = {name: _roc_area(_risk_pipeline(cols).fit(_weighted(fit_part)).transform(valid))
                  for name, cols in RISK_FEATURE_SETS.items()}
    chosen = max(validation, key=lambda name: (validation[name] or 0.0, name))
    columns = RISK_FEATURE_SETS[chosen]
    train, pos_weight = _weighted(train), _positive_weight(train)
    model = _risk_pipeline(columns).fit(train)
    model.write().overwrite().save(model_path)
    coefficients = model.stages[-1].coefficients.toArray().tolist()
    scored = (model.transform(test).withColumn("probability", vector_to_array("probability")[1])
              .withColumn("_z", vector_to_array("_features")))
    contributions = [F.struct(F.abs(F.lit(coefficients[i]) * F.col("_z")[i]).alias("w"), F.lit(c).alias("name"))
                     for i, c in enumerate(columns)]
    scored = scored.withColumn("top_feature", F.array_max(F.array(*contributions))["name"])
    auc = _roc_area(scored)
    hits = scored.agg(F.count_if(F.col("label") & (F.col("probability") >= 0.5)).alias("tp"),
                      F.count_if(F.col("label")).alias("p"), F.count(F.lit(1)).alias("n")).first()
    metrics = {"test_rows": hits.n, "test_positives": hits.p, "roc_auc": auc,
               "recall": (hits.tp / hits.p) if hits.p else None, "positive_weight": pos_weight,
               "feature_set": chosen, "validation_roc_auc": validation,
               "coefficients": dict(zip(columns, coefficients))}
    features.sparkSession.createDataFrame([(json.dumps(metrics),)], "metrics string").write.mode(
        "overwrite").json(metrics_path)
    log.info("failure risk test metrics: %s", metrics)
    return scored.select("machine_id", "feature_date", "probability", risk_band(F.col("probability"))
                         .alias("risk_band"), "top_feature", "label")


SENSOR_MEAN_COLUMNS = [f"mean_{t}" for t in SENSOR_TYPES]
# Coverage of the prediction interval (two-sided, from calibration residuals).
INTERVAL_COVERAGE = 0.9
# Training orders ending in this many final days of the training period calibrate the interval width.
CALIBRATION_DAYS = 61


# A sensor counts only as far as its slope is clearly more than chance: its F value must exceed this.
LEAST_F = 4.0


def pooled_effects(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` and ``effect``: how far its mean of ``value`` lies from the overall mean, drawn towards zero.

    Keys with few rows are drawn most.  How much follows from the variance between keys
    and the one within them: without more spread between keys than chance gives, all effects are zero.
    """
    groups = rows.groupBy(key).agg(F.count(value).alias("n"), F.avg(value).alias("mean"), F.var_pop(value).alias("var"))
    total = groups.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"), F.sum(F.col("n") * F.col("n")).alias("squares"),
                       (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"), F.sum(F.col("n") * F.col("var")).alias("within"),
                       F.sum(F.col("n") * F.col("mean") ** 2).alias("between")).first()
    within = between = 0.0
    if total.groups > 1 and total.n > total.groups:
        within = total.within / (total.n - total.groups)
        spread = (total.between - total.n * total.mean ** 2) / (total.groups - 1)
        between = max(0.0, (spread - within) * (total.groups - 1) / (total.n - total.squares / total.n))
    trust = F.col("n") * between / (F.col("n") * between + within) if between > 0 else F.lit(0.0)
    return groups.select(key, (trust * (F.col("mean") - F.lit(total.mean))).alias("effect"))


def fit_defect_rates(train: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Learn overall mean, machine and product effects and sensor slopes, each from what the ones
    before leave unexplained.  Returns a function that adds ``prediction`` to rows."""
    mean = train.agg(F.avg("actual_rate")).first()[0]
    effects: list[tuple[str, DataFrame]] = []
    slopes: list[tuple[str, float, float]] = []

    def predict(rows: DataFrame) -> DataFrame:
        found = rows.withColumn("prediction", F.lit(mean))
        for key, effect in effects:
            found = found.join(effect, key, "left").withColumn(
                "prediction", F.col("prediction") + F.coalesce("effect", F.lit(0.0))).drop("effect")
        for sensor, usual, slope in slopes:
            found = found.withColumn("prediction", F.col("prediction") + F.coalesce(slope * (F.col(sensor) - usual), F.lit(0.0)))
        return found

    def unexplained() -> DataFrame:
        return predict(train).withColumn("_left", F.col("actual_rate") - F.col("prediction"))

    for key in ("machine_id", "product_code"):
        effects.append((key, pooled_effects(unexplained(), key, "_left")))
    for sensor in SENSOR_MEAN_COLUMNS:
        known = unexplained().where(F.col(sensor).isNotNull())
        s = known.agg(F.count(F.lit(1)).alias("n"), F.avg(sensor).alias("usual"), F.var_pop(sensor).alias("var"),
                      F.covar_pop(sensor, "_left").alias("covar"), F.corr(sensor, "_left").alias("r")).first()
        if s.n > 2 and s.var and s.r is not None and abs(s.r) < 1:
            f = s.r ** 2 * (s.n - 2) / (1 - s.r ** 2)
            if f > LEAST_F:
                slopes.append((sensor, s.usual, (1 - LEAST_F / f) * s.covar / s.var))
    return predict


def quality_prediction(orders_with_features: DataFrame, metrics_path: str, split: str = SPLIT_DATE) -> DataFrame:
    """Predict each order's defect rate.  Input: one row per completed order with
    order_id, machine_id, product_code, actual_end, actual_rate and the in-run
    sensor means.  The interval half-width is the ``INTERVAL_COVERAGE`` quantile of the
    errors on the final ``CALIBRATION_DAYS`` of the training period, by a fit on the
    days before them."""
    cutoff, d = ts_lit(f"{split} 00:00:00"), orders_with_features
    train, test = d.where(F.col("actual_end") < cutoff), d.where(F.col("actual_end") >= cutoff)
    calib_from = cutoff - F.make_interval(days=F.lit(CALIBRATION_DAYS))
    fit_part, calib = train.where(F.col("actual_end") < calib_from), train.where(F.col("actual_end") >= calib_from)
    resid = F.abs(F.col("prediction") - F.col("actual_rate"))
    half_width = fit_defect_rates(fit_part)(calib).select(resid.alias("r")).approxQuantile("r", [INTERVAL_COVERAGE], 0.001)[0]
    train_mean = train.agg(F.avg("actual_rate")).first()[0]
    scored = fit_defect_rates(train)(test)
    pred = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0))
    out = (scored.withColumn("predicted_rate", pred)
           .withColumn("interval_low", F.greatest(F.col("predicted_rate") - F.lit(half_width), F.lit(0.0)))
           .withColumn("interval_high", F.least(F.col("predicted_rate") + F.lit(half_width), F.lit(1.0)))
           .select("order_id", "predicted_rate", "interval_low", "interval_high", "actual_rate"))
    stats = out.agg(F.sqrt(F.avg((F.col("predicted_rate") - F.col("actual_rate")) ** 2)).alias("rmse"),
                    F.sqrt(F.avg((F.lit(train_mean) - F.col("actual_rate")) ** 2)).alias("baseline_rmse"),
                    F.avg(F.col("actual_rate").between(F.col("interval_low"), F.col("interval_high")).cast("double"))
                    .alias("coverage"), F.count(F.lit(1)).alias("n")).first()
    metrics = {"test_orders": stats.n, "test_rmse": stats.rmse,
               "baseline_rmse": stats.baseline_rmse, "interval_coverage": stats.coverage,
               "interval_half_width": half_width}
    d.sparkSession.createDataFrame([(json.dumps(metrics),)], "metrics string").write.mode(
        "overwrite").json(metrics_path)
    log.info("quality prediction test metrics: %s", metrics)
    return out
