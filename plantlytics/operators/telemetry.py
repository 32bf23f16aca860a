"""Telemetry analytics: hourly aggregates, spec bands, dropouts, sustained breaches,
latest values, failure precursors, links between telemetry and outcomes, and a
multivariate per-hour anomaly score.

Ordered work (gaps, runs) uses the time-bucketed sequence helpers, so a machine
that sends a large share of all telemetry is spread over many tasks.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlytics.functions.columns import minutes_between, ratio, seconds_between, ts_lit
from plantlytics.functions.intervals import join_points_to_intervals
from plantlytics.functions.machines import resolve_machine_ids
from plantlytics.functions.numbering import with_position
from plantlytics.functions.sequences import with_previous, with_run_id
from plantlytics.functions.versions import broadcast_checked, latest_per_key
from plantlytics.operators.conform import dedupe_latest

# Normal operating band (inclusive) of each sensor type.
SENSOR_BANDS = {
    "temperature": (20.0, 65.0),
    "vibration": (0.5, 4.5),
    "rpm": (200.0, 8000.0),
    "pressure": (1500.0, 3000.0),
    "power": (2.0, 85.0),
    "cutting_force": (200.0, 2500.0),
    "coolant_flow": (8.0, 40.0),
}
SENSOR_TYPES = list(SENSOR_BANDS)

DEFAULT_GAP_MINUTES = 5.0


def _value() -> F.Column:
    return F.col("value").cast("double")


def sensor_hourly(readings: DataFrame, machines: DataFrame) -> DataFrame:
    r = resolve_machine_ids(readings, machines)
    return r.groupBy("machine_id", "sensor_type", F.date_trunc("hour", "reading_timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("reading_count"), F.avg(_value()).alias("avg_value"),
        F.min(_value()).alias("min_value"), F.max(_value()).alias("max_value"),
        F.count_if(F.col("is_anomaly_flagged")).alias("anomaly_count"))


def _band(sensor_type, index: int) -> F.Column:
    expr = F.lit(None).cast("double")
    for name, band in SENSOR_BANDS.items():
        expr = F.when(sensor_type == F.lit(name), F.lit(band[index])).otherwise(expr)
    return expr


def sensor_spec_flags(readings: DataFrame) -> DataFrame:
    low, high = _band(F.col("sensor_type"), 0), _band(F.col("sensor_type"), 1)
    v = _value()
    side = (F.when(low.isNull(), F.lit(None).cast("string")).when(v < low, F.lit("below"))
            .when(v > high, F.lit("above")).otherwise(F.lit("within")))
    within = side == "within"
    return readings.select("reading_id", "sensor_type", "value", side.alias("spec_side"),
                           within.alias("is_within_spec"),
                           (F.col("is_anomaly_flagged") == ~within).alias("flag_agrees"))


def sensor_gaps(readings: DataFrame, machines: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES) -> DataFrame:
    r = dedupe_latest(readings, machines, keep=[]).select("machine_id", "sensor_type", "reading_timestamp")
    p = with_previous(r, ["machine_id", "sensor_type"], ["reading_timestamp"], ["reading_timestamp"])
    minutes = minutes_between("reading_timestamp", "prev_reading_timestamp")
    return (p.where(minutes > F.lit(float(gap_minutes)))
            .select("machine_id", "sensor_type", F.col("prev_reading_timestamp").alias("gap_start"),
                    F.col("reading_timestamp").alias("gap_end"), minutes.alias("gap_minutes")))


# Sustained-breach rules: sensor type, breach condition, minimum run length in
# seconds and how far a value lies outside the band (for the peak).
PRESSURE_LOW, PRESSURE_HIGH = 1275.0, 3450.0
POWER_HIGH = 102.0
BREACH_MIN_SECONDS = {"pressure": 60.0, "power": 30.0}


def breach_rules() -> dict:
    """Per sensor type: (breach condition on ``_v``, minimum run seconds, severity)."""
    v = F.col("_v")
    low, high = SENSOR_BANDS["pressure"]
    return {
        "pressure": ((v < PRESSURE_LOW) | (v > PRESSURE_HIGH), BREACH_MIN_SECONDS["pressure"],
                     F.greatest(F.lit(low) - v, v - F.lit(high))),
        "power": (v > POWER_HIGH, BREACH_MIN_SECONDS["power"], v),
    }


def _breach_columns() -> tuple[F.Column, F.Column, F.Column]:
    breach, minimum, severity = F.lit(False), F.lit(None).cast("double"), F.lit(None).cast("double")
    for name, (cond, min_sec, sev) in breach_rules().items():
        is_type = F.col("sensor_type") == F.lit(name)
        breach = F.when(is_type, cond).otherwise(breach)
        minimum = F.when(is_type, F.lit(min_sec)).otherwise(minimum)
        severity = F.when(is_type, sev).otherwise(severity)
    return breach, minimum, severity


def breach_runs(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Maximal runs of consecutive breaching readings per machine and sensor (gaps
    and islands: a run starts where a breach follows a non-breach)."""
    breach, minimum, severity = _breach_columns()
    r = (dedupe_latest(readings.where(F.col("sensor_type").isin(*BREACH_MIN_SECONDS)), machines, keep=["value"])
         .select("machine_id", "sensor_type", "reading_timestamp", _value().alias("_v"))
         .withColumn("_breach", F.coalesce(breach, F.lit(False))))
    keys = ["machine_id", "sensor_type"]
    p = with_previous(r, keys, ["reading_timestamp"], ["_breach"])
    starts = p.withColumn("_starts", F.col("_breach") & ~F.coalesce(F.col("prev__breach"), F.lit(False)))
    runs = with_run_id(starts, keys, ["reading_timestamp"], "_starts").where(F.col("_breach"))
    return (runs.groupBy(*keys, "run_id").agg(
        F.min("reading_timestamp").alias("run_start"), F.max("reading_timestamp").alias("run_end"),
        F.count(F.lit(1)).alias("readings"),
        F.max(F.struct(severity.alias("s"), F.col("_v").alias("v"))).alias("_peak"))
        .withColumn("duration_sec", seconds_between("run_end", "run_start"))
        .withColumn("_min_sec", minimum))


def sustained_breaches(readings: DataFrame, machines: DataFrame) -> DataFrame:
    runs = breach_runs(readings, machines)
    return (runs.where(F.col("duration_sec") >= F.col("_min_sec"))
            .select("machine_id", "sensor_type", "run_start", "run_end", "duration_sec", "readings",
                    F.col("_peak.v").alias("peak_value")))


# A run of readings can be cut at midnight: each day is summarised into pieces by itself, and
# the pieces, a few rows per machine, sensor and day, are joined when they are read.
KEY_AND_DAY = ["machine_id", "sensor_type", "day"]


def _numbered_runs(starts: F.Column) -> F.Column:
    """Number of the run that a reading belongs to within its day."""
    return F.sum(starts.cast("int")).over(Window.partitionBy(*KEY_AND_DAY).orderBy("reading_timestamp"))


def _joined(pieces: DataFrame, start: str, goes_on: F.Column) -> DataFrame:
    """Give pieces of one run the same ``run``; ``goes_on`` says that a piece continues the one before."""
    order = Window.partitionBy("machine_id", "sensor_type").orderBy(start)
    return pieces.withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("run", F.sum("_new").over(order))


def breach_pieces(readings: DataFrame) -> DataFrame:
    """Breach runs of each machine, sensor and ``day`` by itself, from readings made unique.

    Run 0 stands for all normal readings of the day, so a day without breaches is known too.
    ``first`` and ``last`` say whether a run begins or ends with the day's readings.
    """
    breach, _, severity = _breach_columns()
    order = Window.partitionBy(*KEY_AND_DAY).orderBy("reading_timestamp")
    r = (readings.where(F.col("sensor_type").isin(*BREACH_MIN_SECONDS)).select(*KEY_AND_DAY, "reading_timestamp", _value().alias("_v"))
         .withColumn("_breach", F.coalesce(breach, F.lit(False)))
         .withColumn("_before", F.lag("_breach").over(order)).withColumn("_after", F.lead("_breach").over(order)))
    numbered = r.withColumn("piece", F.when(F.col("_breach"), _numbered_runs(F.col("_breach") & ~F.coalesce("_before", F.lit(False)))
                                            ).otherwise(F.lit(0)))
    return numbered.groupBy(*KEY_AND_DAY, "piece").agg(
        F.min("reading_timestamp").alias("run_start"), F.max("reading_timestamp").alias("run_end"),
        F.count(F.lit(1)).alias("readings"), F.max(F.struct(severity.alias("s"), F.col("_v").alias("v"))).alias("peak"),
        F.max(F.col("_before").isNull()).alias("first"), F.max(F.col("_after").isNull()).alias("last"))


def sustained_runs(pieces: DataFrame) -> DataFrame:
    """``sustained_breaches`` from the pieces of all days, and ``is_open``: no normal reading came after the run."""
    days = pieces.groupBy(*KEY_AND_DAY).agg(F.max(F.col("last") & (F.col("piece") > 0)).alias("_open"))
    order = Window.partitionBy("machine_id", "sensor_type").orderBy("day")
    days = days.withColumn("_open_before", F.lag("_open").over(order)).withColumn("_newest", F.lead("day").over(order).isNull())
    runs = _joined(pieces.where("piece > 0").join(days, KEY_AND_DAY), "run_start", F.col("first") & F.col("_open_before"))
    _, minimum, _ = _breach_columns()
    found = runs.groupBy("machine_id", "sensor_type", "run").agg(
        F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"), F.sum("readings").alias("readings"),
        F.max("peak").alias("peak"), F.max(F.col("last") & F.col("_newest")).alias("is_open"))
    return found.withColumn("duration_sec", seconds_between("run_end", "run_start")).where(F.col("duration_sec") >= minimum).select(
        "machine_id", "sensor_type", "run_start", "run_end", "duration_sec", "readings", F.col("peak.v").alias("peak_value"), "is_open")


def session_pieces(readings: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Stretches without a longer gap, of each machine, sensor and ``day`` by itself, from readings made unique."""
    before = F.lag("reading_timestamp").over(Window.partitionBy(*KEY_AND_DAY).orderBy("reading_timestamp"))
    r = readings.select(*KEY_AND_DAY, "reading_timestamp").withColumn("_minutes", minutes_between("reading_timestamp", before))
    return r.withColumn("piece", _numbered_runs(F.coalesce(F.col("_minutes") > gap_minutes, F.lit(True)))).groupBy(*KEY_AND_DAY, "piece").agg(
        F.min("reading_timestamp").alias("session_start"), F.max("reading_timestamp").alias("last_reading"),
        F.count(F.lit(1)).alias("reading_count"))


def uptime_sessions(pieces: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Reporting sessions from the pieces of all days; a session ends one gap after its last reading."""
    before = F.lag("last_reading").over(Window.partitionBy("machine_id", "sensor_type").orderBy("session_start"))
    runs = _joined(pieces.withColumn("_minutes", minutes_between("session_start", before)), "session_start",
                   F.col("_minutes") <= gap_minutes)
    end = F.max("last_reading") + F.expr(f"INTERVAL {int(gap_minutes * 60)} SECONDS")
    return runs.groupBy("machine_id", "sensor_type", "run").agg(
        F.min("session_start").alias("session_start"), end.alias("session_end"), F.sum("reading_count").alias("reading_count")).drop("run")


def latest_readings(readings: DataFrame, machines: DataFrame) -> DataFrame:
    r = resolve_machine_ids(readings, machines).select(
        "machine_id", "sensor_type", "reading_timestamp", "reading_id", "value", "is_anomaly_flagged")
    return latest_per_key(r, ["machine_id", "sensor_type"], ["reading_timestamp", "reading_id"]).select(
        "machine_id", "sensor_type", "reading_id", "value", "reading_timestamp", "is_anomaly_flagged")


def daily_sensor_stats(readings: DataFrame, machines: DataFrame, types=None) -> DataFrame:
    """Per (machine, sensor, UTC day): count, sum, sum of squares and mean of value."""
    r = readings if types is None else readings.where(F.col("sensor_type").isin(*types))
    r = dedupe_latest(r, machines, keep=["value"])
    return r.groupBy("machine_id", "sensor_type", F.to_date("reading_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(_value()).alias("s"), F.sum(_value() * _value()).alias("ss"),
        F.avg(_value()).alias("mean"))


# Precursor thresholds: vibration up more than 15% week over week with rising
# temperature (bearing wear), rising pressure variance (hydraulic seals),
# falling coolant flow (coolant pump).
VIBRATION_RISE = 0.15
PRECURSOR_DAYS = 7


def _slope(x: F.Column, y: F.Column) -> F.Column:
    """Least-squares slope of y on x as an aggregate; NULL with fewer than two points."""
    n = F.count(y)
    sx, sy = F.sum(F.when(y.isNotNull(), x)), F.sum(y)
    sxy, sxx = F.sum(x * y), F.sum(F.when(y.isNotNull(), x * x))
    den = n * sxx - sx * sx
    return F.when((n >= 2) & (den != 0), (n * sxy - sx * sy) / den)


def failure_precursors(readings: DataFrame, machines: DataFrame, as_of, days: int = PRECURSOR_DAYS) -> DataFrame:
    """Per machine, over the ``days`` days before as_of against the ``days`` before
    those: vibration change and temperature trend (bearing), pressure variance
    ratio (hydraulics), coolant-flow trend (pump), with a flag per precursor."""
    end = F.to_date(ts_lit(as_of))
    daily = daily_sensor_stats(readings, machines, ["vibration", "temperature", "pressure", "coolant_flow"]).where(
        (F.col("day") < end) & (F.col("day") >= F.date_sub(end, 2 * days)))
    recent = F.col("day") >= F.date_sub(end, days)
    x = F.datediff(F.col("day"), end).cast("double")

    def for_type(name, c):
        return F.when(F.col("sensor_type") == name, c)

    g = daily.groupBy("machine_id").agg(
        ratio(F.sum(for_type("vibration", F.when(recent, F.col("s")))),
              F.sum(for_type("vibration", F.when(recent, F.col("n"))))).alias("_vib_recent"),
        ratio(F.sum(for_type("vibration", F.when(~recent, F.col("s")))),
              F.sum(for_type("vibration", F.when(~recent, F.col("n"))))).alias("_vib_before"),
        _slope(x, for_type("temperature", F.when(recent, F.col("mean")))).alias("temp_slope_per_day"),
        _slope(x, for_type("coolant_flow", F.when(recent, F.col("mean")))).alias("coolant_slope_per_day"),
        *[agg.alias(name) for name, agg in _variance_parts(recent)])
    var_recent = _sample_var("_pn_r", "_ps_r", "_pss_r")
    var_before = _sample_var("_pn_b", "_ps_b", "_pss_b")
    out = (broadcast_checked(machines.select("machine_id")).join(g, "machine_id", "left")
           .select("machine_id",
                   (F.col("_vib_recent") / F.col("_vib_before") - F.lit(1.0)).alias("vibration_change"),
                   "temp_slope_per_day", ratio(var_recent, var_before).alias("pressure_variance_ratio"),
                   "coolant_slope_per_day"))
    bearing = F.coalesce((F.col("vibration_change") > VIBRATION_RISE) & (F.col("temp_slope_per_day") > 0), F.lit(False))
    hydraulic = F.coalesce(F.col("pressure_variance_ratio") > 1.0, F.lit(False))
    coolant = F.coalesce(F.col("coolant_slope_per_day") < 0, F.lit(False))
    return (out.withColumn("bearing_precursor", bearing).withColumn("hydraulic_precursor", hydraulic)
            .withColumn("coolant_precursor", coolant)
            .withColumn("precursor_count", bearing.cast("int") + hydraulic.cast("int") + coolant.cast("int")))


def _variance_parts(recent: F.Column):
    is_p = F.col("sensor_type") == "pressure"
    for suffix, cond in (("r", recent), ("b", ~recent)):
        yield f"_pn_{suffix}", F.sum(F.when(is_p & cond, F.col("n")))
        yield f"_ps_{suffix}", F.sum(F.when(is_p & cond, F.col("s")))
        yield f"_pss_{suffix}", F.sum(F.when(is_p & cond, F.col("ss")))


def _sample_var(n: str, s: str, ss: str) -> F.Column:
    return F.when(F.col(n) >= 2, (F.col(ss) - F.col(s) * F.col(s) / F.col(n)) / (F.col(n) - F.lit(1.0)))


DEFAULT_HORIZON_HOURS = 24


def anomalies_followed_by_downtime(readings: DataFrame, events: DataFrame, machines: DataFrame,
                                   horizon_hours: int = DEFAULT_HORIZON_HOURS) -> DataFrame:
    """Per sensor type: flagged readings and how many were followed, within the
    horizon, by a stop of the same machine (a bucketed range join)."""
    anomalies = dedupe_latest(readings.where(F.col("is_anomaly_flagged")), machines, keep=[]).select(
        "machine_id", "sensor_type", "reading_id", F.col("reading_timestamp").alias("_from"),
        (F.col("reading_timestamp") + F.make_interval(hours=F.lit(horizon_hours))).alias("_to"))
    stops = resolve_machine_ids(events.dropDuplicates(["event_id"]), machines).select(
        "machine_id", "downtime_start")
    hit = (join_points_to_intervals(stops, anomalies, "machine_id", "downtime_start", "_from", "_to")
           .select("sensor_type", "reading_id").distinct())
    total = anomalies.groupBy("sensor_type").agg(F.count(F.lit(1)).alias("pairs"))
    followed = hit.groupBy("sensor_type").agg(F.count(F.lit(1)).alias("_followed"))
    return (total.join(followed, "sensor_type", "left")
            .select(F.lit("anomaly_followed_by_downtime").alias("relation"), "sensor_type", "pairs",
                    ratio(F.coalesce("_followed", F.lit(0)), "pairs").alias("value")))


def in_run_sensor_means(runs: DataFrame, readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Per order run (order_id, machine_id, run_start, run_end): the mean of each
    sensor type's readings of that machine inside [run_start, run_end), one column
    per type (``mean_<type>``)."""
    r = dedupe_latest(readings, machines, keep=["value"]).select("machine_id", "sensor_type", "reading_timestamp",
                                                                 _value().alias("_v"))
    inside = join_points_to_intervals(r, runs.select("machine_id", "order_id", "run_start", "run_end"),
                                      "machine_id", "reading_timestamp", "run_start", "run_end")
    return (inside.groupBy("order_id").pivot("sensor_type", SENSOR_TYPES).agg(F.avg("_v"))
            .select("order_id", *[F.col(t).alias(f"mean_{t}") for t in SENSOR_TYPES]))


def order_defect_rates(inspections: DataFrame) -> DataFrame:
    """Per order with sampled units: defects / units sampled over distinct inspections."""
    q = inspections.dropDuplicates(["inspection_id"])
    return (q.groupBy("order_id").agg(F.sum("defects_found").alias("_d"), F.sum("sample_size").alias("_s"))
            .where(F.col("_s") > 0).select("order_id", ratio("_d", "_s").alias("defect_rate")))


def run_means_vs_defects(runs: DataFrame, readings: DataFrame, inspections: DataFrame,
                         machines: DataFrame) -> DataFrame:
    """Per sensor type: Pearson correlation between an order's in-run sensor mean
    and its defect rate, over orders that have both."""
    means = in_run_sensor_means(runs, readings, machines).join(order_defect_rates(inspections), "order_id")
    parts = [means.where(F.col(f"mean_{t}").isNotNull()).agg(
        F.count(F.lit(1)).alias("pairs"), F.corr(f"mean_{t}", "defect_rate").alias("value"))
        .select(F.lit("run_mean_vs_defect_rate").alias("relation"), F.lit(t).alias("sensor_type"), "pairs", "value")
        for t in SENSOR_TYPES]
    return reduce(DataFrame.unionByName, parts)


DEFAULT_SCORE_THRESHOLD = 3.0


def hourly_means(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Mean ``m`` of each machine, sensor and UTC hour, every reading counted once."""
    return dedupe_latest(readings, machines, keep=["value"]).groupBy(
        "machine_id", "sensor_type", F.date_trunc("hour", "reading_timestamp").alias("hour_start")).agg(
        F.avg(_value()).alias("m"))


def sensor_anomaly_scores(readings: DataFrame, machines: DataFrame,
                          threshold: float = DEFAULT_SCORE_THRESHOLD) -> DataFrame:
    """Root-mean-square z-score of each machine-hour's sensor means against that
    machine's usual hourly levels.  The per (machine, sensor) baseline is a small
    table, joined back after a size check."""
    hourly = hourly_means(readings, machines)
    base = hourly.groupBy("machine_id", "sensor_type").agg(F.avg("m").alias("mu"), F.stddev_samp("m").alias("sd"))
    z = (hourly.join(broadcast_checked(base), ["machine_id", "sensor_type"])
         .where(F.col("sd").isNotNull() & (F.col("sd") != 0))
         .withColumn("z", (F.col("m") - F.col("mu")) / F.col("sd")))
    return (z.groupBy("machine_id", "hour_start").agg(
        F.count(F.lit(1)).alias("sensors"), F.sqrt(F.avg(F.col("z") * F.col("z"))).alias("score"))
        .withColumn("is_anomaly", F.col("score") > F.lit(float(threshold))))


# A pair of sensors that disagrees with its usual correlation by this much scores 0.
USUAL_SURPRISE = 4.0
# Correlations over few hours are drawn towards zero as if this many hours without one were added.
DOUBTFUL_HOURS = 20.0
FLAG_SHARE = 0.01


def _level() -> F.Column:
    """Where an hour's mean lies among the machine's hours, from -1.7 (lowest) to 1.7, with variance 1."""
    order = Window.partitionBy("machine_id", "sensor_type").orderBy("m")
    return F.lit(12.0 ** 0.5) * ((F.percent_rank().over(order) + F.cume_dist().over(order)) / 2 - 0.5)


def sensor_combination_anomalies(readings: DataFrame, machines: DataFrame, flag_share: float = FLAG_SHARE) -> DataFrame:
    """Machine-hours whose sensor means are unusual together, although each alone looks normal.

    Means become ranks among the machine's own hours, so one extreme value has no
    weight.  For every pair of sensors the machine's usual correlation says how far the two
    ranks together are from normal; what the more extreme of the two explains by itself is
    taken off.  The most surprising pair gives the score, scaled to -1 to 1.  The
    ``flag_share`` of rows with the highest scores are flagged, their number rounded down.
    """
    levels = hourly_means(readings, machines).withColumn("z", _level())
    hours = levels.groupBy("machine_id", "hour_start").agg(
        F.count(F.lit(1)).alias("sensors"),
        *[F.max(F.when(F.col("sensor_type") == name, F.col("z"))).alias(name) for name in SENSOR_TYPES]).where("sensors >= 2")
    pairs = list(combinations(SENSOR_TYPES, 2))
    both = [F.col(a).isNotNull() & F.col(b).isNotNull() for a, b in pairs]
    usual = hours.groupBy("machine_id").agg(*[
        (F.corr(a, b) * F.count_if(c) / (F.count_if(c) + DOUBTFUL_HOURS)).alias(f"{a}_{b}") for (a, b), c in zip(pairs, both)])

    def surprise(a: str, b: str) -> F.Column:
        x, y, r = F.col(a), F.col(b), F.nanvl(F.col(f"{a}_{b}"), F.lit(None).cast("double"))
        return (x * x - 2 * r * x * y + y * y) / (1 - r * r) - F.greatest(x * x, y * y)

    most = F.greatest(F.lit(0.0), *[surprise(a, b) for a, b in pairs])
    scored = hours.join(usual, "machine_id").select(
        "machine_id", "hour_start", "sensors", ((most - USUAL_SURPRISE) / (most + USUAL_SURPRISE)).alias("score"))
    ranked = with_position(scored, [F.desc("score"), F.asc("machine_id"), F.asc("hour_start")])
    flagged = math.floor(ranked.count() * flag_share)
    return ranked.withColumn("is_anomaly", F.col("position") <= flagged).drop("position")
