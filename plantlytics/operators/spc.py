"""Quality measures: defect rates, Pareto rankings and statistical process control
(X-bar/R charts and capability indices)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlytics.functions.columns import month_label, ratio
from plantlytics.functions.numbering import with_position
from plantlytics.functions.versions import broadcast_checked, current_orders, once_per_id
from plantlytics.operators.conform import OTHER_DEFECT, measurements_mm

FIRST_ARTICLE = "FIRST-ARTICLE"
PPM = 1_000_000.0
# Half-width of the stand-in specification band around the product's median, in mm.
SPEC_TOLERANCE_MM = 0.1
CAPABLE_CPK = 1.33
SIGMA_LIMIT = 3.0


def defect_rates(inspections: DataFrame, by=("machine_id",), grain: str = "month") -> DataFrame:
    """Defect rate, PPM, first-pass yield and pass rate per ``by`` columns and period
    of the inspection time.  Monthly periods are labelled 'yyyy-MM' in ``month``;
    other grains (day, week, quarter, year) put the period's first day in ``period``."""
    by = list(by)
    q = inspections.dropDuplicates(["inspection_id"]).where(
        (F.col("sample_size") != 0) & (F.col("inspection_type_code") != FIRST_ARTICLE))
    if grain == "month":
        period, name = month_label("inspection_timestamp"), "month"
    else:
        period, name = F.date_format(F.date_trunc(grain, "inspection_timestamp"), "yyyy-MM-dd"), "period"
    g = q.groupBy(*by, period.alias(name)).agg(
        F.count(F.lit(1)).alias("inspections"),
        F.sum("sample_size").cast("bigint").alias("units_sampled"),
        F.sum("defects_found").cast("bigint").alias("defects"),
        F.count_if(F.col("defects_found") == 0).alias("_clean"),
        F.count_if(F.col("pass_fail") == "P").alias("_passed"))
    rate = ratio("defects", "units_sampled")
    return g.select(*by, name, "inspections", "units_sampled", "defects", rate.alias("defect_rate"),
                    (rate * F.lit(PPM)).alias("ppm"), ratio("_clean", "inspections").alias("fpy"),
                    ratio("_passed", "inspections").alias("pass_rate"))


def pareto(totals: DataFrame, key: str, measure: str) -> DataFrame:
    """Rank the (already aggregated, one row per key) totals by ``measure`` descending,
    ties by key, with the cumulative share.  The input has one row per category, so
    the global ordering runs over a small table."""
    w = Window.orderBy(F.col(measure).desc(), F.col(key).asc())
    running = Window.orderBy(F.col(measure).desc(), F.col(key).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(1))
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
            .withColumn("cumulative_share", ratio(F.sum(measure).over(running),
                                                   F.when(F.sum(measure).over(everything) != 0,
                                                          F.sum(measure).over(everything)))))


def pareto_defects(inspections: DataFrame) -> DataFrame:
    totals = (inspections.dropDuplicates(["inspection_id"]).where(F.col("defect_type_code").isNotNull())
              .groupBy("defect_type_code").agg(F.sum("defects_found").cast("bigint").alias("total_defects")))
    return pareto(totals, "defect_type_code", "total_defects")


def pareto_downtime(events: DataFrame) -> DataFrame:
    code = F.upper(F.trim(F.col("reason_code")))
    reason = F.when(code.isNull() | (code == ""), F.lit("UNKNOWN")).otherwise(code)
    totals = (events.dropDuplicates(["event_id"]).groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(F.col("downtime_minutes").cast("double")), F.lit(0.0)).alias("total_minutes")))
    return pareto(totals, "reason", "total_minutes")


def control_chart(inspections: DataFrame, orders: DataFrame) -> DataFrame:
    """X-bar/R points, one subgroup per order.  Subgroup statistics are partial
    aggregates per order; chart limits are aggregates per product over subgroups."""
    m = measurements_mm(inspections, orders).where(
        F.col("value_mm").isNotNull() & F.col("product_code").isNotNull())
    order_of = inspections.dropDuplicates(["inspection_id"]).select("inspection_id", "order_id")
    sub = (m.join(order_of, "inspection_id").groupBy("product_code", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value_mm").alias("xbar"),
        (F.max("value_mm") - F.min("value_mm")).alias("range"))
        .where(F.col("n") >= 2))
    enough = F.col("_groups") >= 2
    limits = sub.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("_groups"),
        F.avg("xbar").alias("center_xbar"), F.stddev_samp("xbar").alias("_sd_xbar"),
        F.avg("range").alias("center_range"), F.stddev_samp("range").alias("_sd_range"))
    limits = limits.select(
        "product_code", "center_xbar",
        F.when(enough, F.col("center_xbar") - F.lit(SIGMA_LIMIT) * F.col("_sd_xbar")).alias("xbar_lcl"),
        F.when(enough, F.col("center_xbar") + F.lit(SIGMA_LIMIT) * F.col("_sd_xbar")).alias("xbar_ucl"),
        "center_range",
        F.when(enough, F.greatest(F.col("center_range") - F.lit(SIGMA_LIMIT) * F.col("_sd_range"), F.lit(0.0)))
        .alias("range_lcl"),
        F.when(enough, F.col("center_range") + F.lit(SIGMA_LIMIT) * F.col("_sd_range")).alias("range_ucl"))
    outside = ((F.col("xbar") < F.col("xbar_lcl")) | (F.col("xbar") > F.col("xbar_ucl"))
               | (F.col("range") < F.col("range_lcl")) | (F.col("range") > F.col("range_ucl")))
    return (sub.join(limits, "product_code")
            .select("product_code", "order_id", "n", "xbar", "range", "center_xbar", "xbar_lcl", "xbar_ucl",
                    "center_range", "range_lcl", "range_ucl", F.coalesce(outside, F.lit(False)).alias("out_of_control")))


def lower_medians(rows: DataFrame, group: str, value: str, row_id: str) -> DataFrame:
    """``group`` and its exact lower ``median`` of ``value`` (both never null).

    The values are numbered over sorted ranges, so no task holds all values of a group,
    not even if most of them are equal; ``row_id`` tells equal ones apart.
    """
    numbered = with_position(rows.select(group, value, row_id), [F.asc(value), F.asc(row_id)], (group,))
    middle = numbered.groupBy(group).agg(F.floor((F.count(F.lit(1)) + 1) / 2).alias("position"))
    return numbered.join(middle, [group, "position"]).select(group, F.col(value).alias("median"))


def process_capability(inspections: DataFrame, orders: DataFrame, tolerance: float = SPEC_TOLERANCE_MM) -> DataFrame:
    """Cp and Cpk per product against lsl/usl = lower median -/+ tolerance."""
    m = measurements_mm(inspections, orders).where(
        F.col("value_mm").isNotNull() & F.col("product_code").isNotNull())
    g = m.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value_mm").alias("mean"), F.stddev_samp("value_mm").alias("sigma")).join(
        lower_medians(m, "product_code", "value_mm", "inspection_id"), "product_code")
    sigma_ok = F.col("sigma").isNotNull() & (F.col("sigma") != 0)
    lsl, usl = F.col("median") - F.lit(tolerance), F.col("median") + F.lit(tolerance)
    cpk = F.when(sigma_ok, F.least(F.col("usl") - F.col("mean"), F.col("mean") - F.col("lsl"))
                 / (F.lit(3.0) * F.col("sigma")))
    return (g.select("product_code", "n", "mean", "sigma", lsl.alias("lsl"), usl.alias("usl"))
            .withColumn("cp", F.when(sigma_ok, (F.col("usl") - F.col("lsl")) / (F.lit(6.0) * F.col("sigma"))))
            .withColumn("cpk", cpk)
            .withColumn("capable", F.col("cpk") >= F.lit(CAPABLE_CPK)))


#: What happens to a lot on hold, by its worst defect, worst first.
HOLD_DECISIONS = {"Critical": "ESCALATE", "Major": "ENGINEERING_REVIEW", "Minor": "QC_DECISION"}


def quality_holds(inspections: DataFrame, defect_types: DataFrame, orders: DataFrame) -> DataFrame:
    """Lots (orders) with an inspection that found a defect: the worst one, who decides, and since when parts are suspect.

    Unknown defect codes count as the catch-all code.
    """
    levels = list(HOLD_DECISIONS)
    seen = once_per_id(inspections.select("inspection_id", "order_id", "inspection_timestamp", "defects_found", "defect_type_code",
                                          "pass_fail"), "inspection_id").withColumn(
        "bad", F.coalesce((F.col("defects_found") > 0) | (F.col("pass_fail") == "F"), F.lit(False)))
    other = defect_types.where(F.col("defect_type_code") == OTHER_DEFECT).first()
    rank = F.array_position(F.array(*map(F.lit, levels)), F.coalesce("severity_level", F.lit(other.severity_level if other else levels[-1])))
    found = seen.where("bad").join(broadcast_checked(defect_types.select("defect_type_code", "severity_level")), "defect_type_code", "left")
    lots = found.groupBy("order_id").agg(
        F.min(rank).cast("int").alias("worst"), F.count("*").alias("detections"), F.sum("defects_found").alias("defects_found"),
        F.min("inspection_timestamp").alias("first_detected_at"))
    good = seen.where("not bad").select("order_id", F.col("inspection_timestamp").alias("good_at"))
    last_good = good.join(lots.select("order_id", "first_detected_at"), "order_id").where("good_at < first_detected_at").groupBy(
        "order_id").agg(F.max("good_at").alias("last_good_at"))
    made = current_orders(orders.select("order_id", "updated_at", "product_code", "actual_units"))
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("worst"))
    return lots.join(last_good, "order_id", "left").join(made, "order_id", "left").select(
        "order_id", "product_code", F.col("actual_units").alias("units_on_hold"), pick(levels).alias("worst_severity"),
        pick(HOLD_DECISIONS.values()).alias("decision"), "detections", "defects_found", "first_detected_at", "last_good_at")
