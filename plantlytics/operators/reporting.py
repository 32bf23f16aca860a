"""Reporting marts, KPIs, dashboards and ad-hoc analyses over the star schema.

Each fact is aggregated to the report's grain before it is joined, so joins
never fan out and every shuffle carries pre-combined rows.  Inputs are the
facts and dimensions of ``plantlytics.operators.warehouse``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlytics.functions.columns import pct, ratio, round_half_away, ts_lit
from plantlytics.functions.machines import resolve_machine_ids
from plantlytics.functions.versions import broadcast_checked

PRODUCTION_COST_RATIO = 0.6
HIGH_UTILIZATION_INSPECTIONS = 500
REWORK_CODE = "REWORK"


def _year(date_key_col="date_key"):
    return (F.col(date_key_col) / 10000).cast("int")


def _month(date_key_col="date_key"):
    return ((F.col(date_key_col) / 100).cast("int") % 100).cast("int")


def _year_bounds(as_of):
    y = F.year(ts_lit(as_of))
    return y * 10000 + 101, y * 10000 + 1231


# ---------------------------------------------------------------- materialized marts

def daily_machine_performance(fact_production: DataFrame, fact_maintenance: DataFrame,
                              machine_dim: DataFrame, machines: DataFrame | None = None) -> DataFrame:
    """Per production day and machine: unit sums, maintenance downtime of that
    machine and day, and simple availability, performance and quality fractions.
    With ``machines``, tag-form machine ids of orders are resolved first."""
    if machines is not None:
        fact_production = resolve_machine_ids(fact_production, machines)
    prod = fact_production.groupBy("date_key", "machine_id").agg(
        F.sum("planned_units").alias("total_planned_units"), F.sum("actual_units").alias("total_actual_units"),
        F.sum("good_units").alias("total_good_units"), F.sum("scrap_units").alias("total_scrap_units"))
    maint = (fact_maintenance.where(F.col("date_key").isNotNull())
             .groupBy("date_key", "machine_id").agg(F.sum("downtime_minutes").cast("double").alias("_dt")))
    names = broadcast_checked(machine_dim.select("machine_id", "machine_name", "line_code"))
    rows = prod.join(maint, ["date_key", "machine_id"], "left").join(names, "machine_id", "left")
    dt = F.coalesce(F.col("_dt"), F.lit(0.0))
    return rows.select(
        "date_key", "machine_id", "machine_name", "line_code", "total_planned_units", "total_actual_units",
        "total_good_units", "total_scrap_units", dt.alias("total_downtime_minutes"),
        F.greatest(F.lit(0.0), (F.lit(1440.0) - dt) / F.lit(1440.0)).alias("availability_pct"),
        F.when(F.col("total_planned_units") > 0,
               F.col("total_actual_units").cast("double") / F.col("total_planned_units")).otherwise(F.lit(0.0))
        .alias("performance_pct"),
        F.when(F.col("total_actual_units") > 0,
               F.col("total_good_units").cast("double") / F.col("total_actual_units")).otherwise(F.lit(0.0))
        .alias("quality_pct"))


def monthly_financials(fact_production: DataFrame, products_dim: DataFrame, fact_maintenance: DataFrame,
                       cost_ratio: float = PRODUCTION_COST_RATIO) -> DataFrame:
    """Monthly revenue (good units at the current price), production cost (actual
    units at cost_ratio of price), parts cost of maintenance on production days,
    and gross margin summed from daily margins."""
    price = broadcast_checked(products_dim.select("product_key", "unit_price"))
    daily = (fact_production.join(price, "product_key", "inner").where(F.col("date_key").isNotNull())
             .groupBy("date_key").agg(
                 F.sum(F.col("good_units") * F.col("unit_price")).cast("double").alias("revenue"),
                 (F.sum(F.col("actual_units") * F.col("unit_price")).cast("double") * F.lit(cost_ratio))
                 .alias("production_cost")))
    parts = (fact_maintenance.where(F.col("date_key").isNotNull()).groupBy("date_key")
             .agg(F.sum("parts_cost").cast("double").alias("parts")))
    rows = daily.join(parts, "date_key", "left").withColumn("parts", F.coalesce("parts", F.lit(0.0)))
    return (rows.groupBy(_year().alias("year"), _month().alias("month"))
            .agg(F.sum("revenue").alias("total_revenue"), F.sum("production_cost").alias("total_production_cost"),
                 F.sum("parts").alias("total_maintenance_cost"),
                 F.sum(F.col("revenue") - F.col("production_cost") - F.col("parts")).alias("gross_margin")))


def inventory_status(fact_inventory: DataFrame, parts: DataFrame) -> DataFrame:
    """Stock per part from the ledger: receipts and adjustments minus issues."""
    signed = (F.when(F.col("movement_type").isin("RECEIPT", "ADJUSTMENT"), F.col("quantity"))
              .when(F.col("movement_type") == "ISSUE", -F.col("quantity")).otherwise(F.lit(0)))
    stock = fact_inventory.groupBy("part_code").agg(
        F.sum(signed).cast("decimal(25,4)").alias("current_stock_level"),
        F.max(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")).alias("last_movement_date"))
    info = broadcast_checked(parts.select("part_code", "part_description", "part_category"))
    return stock.join(info, "part_code", "inner").select(
        "part_code", "part_description", "part_category", "current_stock_level", "last_movement_date")


def active_workforce(employees_hist: DataFrame, fact_quality: DataFrame) -> DataFrame:
    """Current employees with their all-time inspection and pass counts."""
    staff = employees_hist.where("is_current").select("employee_id", "role_code", "shift_assignment")
    counts = (fact_quality.where(F.col("inspector_id").isNotNull()).groupBy("inspector_id")
              .agg(F.count_distinct("inspection_id").alias("total_inspections"),
                   F.count_distinct(F.when(F.col("inspection_passed"), F.col("inspection_id"))).alias("passed_inspections"))
              .withColumnRenamed("inspector_id", "employee_id"))
    return staff.join(counts, "employee_id", "left").select(
        "employee_id", "role_code", "shift_assignment",
        F.coalesce("total_inspections", F.lit(0)).cast("long").alias("total_inspections"),
        F.coalesce("passed_inspections", F.lit(0)).cast("long").alias("passed_inspections"))


# ---------------------------------------------------------------- year-to-date KPIs

def oee_ytd(daily_perf: DataFrame, as_of) -> DataFrame:
    """Planned-unit weighted availability, performance and quality of the calendar
    year of as_of, and OEE as the product of the three weighted means."""
    lo, hi = _year_bounds(as_of)
    rows = daily_perf.where(F.col("date_key").between(lo, hi))
    w = F.col("total_planned_units").cast("double")
    agg = rows.agg(*[F.try_divide(F.sum(F.col(c) * w), F.sum(w)).alias(c)
                     for c in ("availability_pct", "performance_pct", "quality_pct")])
    a, p, q = F.col("availability_pct"), F.col("performance_pct"), F.col("quality_pct")
    return agg.select(round_half_away(a * p * q * 100.0, 2).alias("oee_ytd_pct"),
                      round_half_away(a * 100.0, 2).alias("availability_ytd_pct"),
                      round_half_away(p * 100.0, 2).alias("performance_ytd_pct"),
                      round_half_away(q * 100.0, 2).alias("quality_ytd_pct"))


def fpy_ytd(fact_production: DataFrame, as_of) -> DataFrame:
    lo, hi = _year_bounds(as_of)
    return (fact_production.where(F.col("date_key").between(lo, hi))
            .agg(pct(F.sum("good_units"), F.sum("actual_units")).alias("first_pass_yield_pct")))


def reliability_ytd(fact_maintenance: DataFrame, as_of) -> DataFrame:
    """MTBF and MTTR in hours over the year's work orders of any type."""
    lo, hi = _year_bounds(as_of)
    agg = (fact_maintenance.where(F.col("date_key").between(lo, hi))
           .agg(F.count(F.lit(1)).alias("n"), F.sum("downtime_minutes").cast("double").alias("d"),
                F.count_distinct("machine_id").alias("m")))
    n = F.col("n").cast("double")
    return agg.select(
        round_half_away(F.try_divide(F.col("m") * F.lit(525_600.0) - F.col("d"), n) / F.lit(60.0), 2).alias("mtbf_hours"),
        round_half_away(F.try_divide(F.col("d"), n) / F.lit(60.0), 2).alias("mttr_hours"))


# ---------------------------------------------------------------- dashboards

def plant_performance(fact_production: DataFrame) -> DataFrame:
    return (fact_production.where(F.col("date_key").isNotNull())
            .groupBy(_year().alias("year"), _month().alias("month"))
            .agg(F.sum("good_units").alias("total_good_units"), F.sum("scrap_units").alias("total_scrap_units"),
                 pct(F.sum("good_units"), F.sum("actual_units")).alias("plant_yield_pct"),
                 F.count_distinct("machine_id").alias("active_machines"))
            .orderBy(F.desc("year"), F.desc("month")))


def daily_machine_stats(daily_perf: DataFrame) -> DataFrame:
    """Dashboard rates as percentages and good units over this and the six
    preceding rows of the machine (ordered by date key)."""
    w = (Window.partitionBy("machine_id").orderBy(F.col("date_key").asc_nulls_first())
         .rowsBetween(-6, Window.currentRow))
    q, p, a = F.col("quality_pct"), F.col("performance_pct"), F.col("availability_pct")
    return daily_perf.select(
        "date_key", "machine_id", "machine_name", "line_code",
        F.col("total_good_units").alias("throughput"), F.col("total_scrap_units").alias("scrap"),
        round_half_away(q * 100.0, 2).alias("quality_rate"), round_half_away(p * 100.0, 2).alias("performance_rate"),
        round_half_away(a * 100.0, 2).alias("availability_rate"),
        round_half_away(q * p * a * 100.0, 2).alias("oee_pct"),
        F.sum("total_good_units").over(w).alias("rolling_7d_throughput"))


def inventory_turnover(fact_inventory: DataFrame, stock: DataFrame) -> DataFrame:
    issues = (fact_inventory.where(F.col("movement_type") == "ISSUE")
              .groupBy("part_code", _year().alias("year"), _month().alias("month"))
              .agg(F.sum("quantity").cast("decimal(25,4)").alias("total_issued")))
    rows = issues.join(stock.select("part_code", "current_stock_level"), "part_code", "inner")
    days = F.when(F.col("total_issued") > 0, round_half_away(
        F.col("current_stock_level").cast("double") / F.col("total_issued").cast("double") * 30.0, 1)
    ).otherwise(F.lit(999.0))
    return rows.select("part_code", "year", "month", "total_issued", "current_stock_level",
                       days.alias("estimated_days_of_inventory"))


def reliability_trends(fact_maintenance: DataFrame, machine_dim: DataFrame) -> DataFrame:
    names = broadcast_checked(machine_dim.select("machine_id", "machine_name"))
    rows = fact_maintenance.join(names, "machine_id", "inner")
    agg = rows.groupBy("machine_id", "machine_name", _year().alias("year"), _month().alias("month")).agg(
        F.count(F.lit(1)).alias("breakdown_frequency"),
        F.sum("downtime_minutes").cast("double").alias("total_downtime"),
        F.sum("parts_cost").cast("double").alias("total_maintenance_cost"))
    return agg.withColumn("avg_mttr_hours", round_half_away(
        F.col("total_downtime") / F.col("breakdown_frequency") / F.lit(60.0), 2))


def defect_analysis(fact_quality: DataFrame, products_hist: DataFrame) -> DataFrame:
    prod = broadcast_checked(products_hist.where("is_current")
                             .select("product_code", "product_name", "product_category"))
    rows = fact_quality.join(prod, "product_code", "inner")
    return rows.groupBy("product_name", "product_category", _year().alias("year"), _month().alias("month")).agg(
        F.count(F.lit(1)).alias("total_inspections"),
        F.count_if(~F.col("inspection_passed")).alias("total_defects"),
        pct(F.count_if(~F.col("inspection_passed")), F.count(F.lit(1))).alias("defect_rate_pct"),
        F.mode("defect_type_code", deterministic=True).alias("most_common_defect"))


def workforce_performance(fact_quality: DataFrame, employees_hist: DataFrame) -> DataFrame:
    staff = broadcast_checked(employees_hist.where("is_current").select(
        F.col("employee_id").alias("inspector_id"), "shift_assignment"))
    rows = fact_quality.join(staff, "inspector_id", "inner")
    return (rows.groupBy(F.col("inspector_id").alias("employee_id"), "shift_assignment",
                         _year().alias("year"), _month().alias("month"))
            .agg(F.count(F.lit(1)).alias("inspections_performed"),
                 F.count_if("inspection_passed").alias("passed_inspections"),
                 pct(F.count_if("inspection_passed"), F.count(F.lit(1))).alias("quality_yield_by_operator")))


def profitability_trend(monthly: DataFrame) -> DataFrame:
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("*", pct("gross_margin", "total_revenue").alias("gross_margin_pct"),
                          F.sum("gross_margin").over(w).alias("ytd_gross_margin"))


def yearly_kpis(fact_production: DataFrame, trend: DataFrame) -> DataFrame:
    """Per year: good units, yield, the peak running margin among months with
    orders, and the true annual margin (sum of monthly margins)."""
    months = (fact_production.where(F.col("date_key").isNotNull())
              .groupBy(_year().alias("year"), _month().alias("month"))
              .agg(F.sum("good_units").alias("good"), F.sum("actual_units").alias("actual")))
    rows = months.join(trend.select("year", "month", "ytd_gross_margin"), ["year", "month"], "left")
    per_year = rows.groupBy("year").agg(
        F.sum("good").alias("total_production"), pct(F.sum("good"), F.sum("actual")).alias("yearly_yield_pct"),
        F.max("ytd_gross_margin").alias("total_gross_margin"))
    annual = trend.groupBy("year").agg(F.sum("gross_margin").alias("annual_gross_margin"))
    return per_year.join(annual, "year", "left").select(
        "year", "total_production", "yearly_yield_pct", "total_gross_margin", "annual_gross_margin"
    ).orderBy(F.desc("year"))


def cost_per_unit(monthly: DataFrame, daily_perf: DataFrame) -> DataFrame:
    units = (daily_perf.where(F.col("date_key").isNotNull())
             .groupBy(_year().alias("year"), _month().alias("month"))
             .agg(F.sum("total_actual_units").alias("total_units_produced")))
    return (monthly.select("year", "month", "total_production_cost").join(units, ["year", "month"], "left")
            .withColumn("cost_per_unit", round_half_away(ratio("total_production_cost", "total_units_produced"), 2))
            .orderBy(F.desc("year"), F.desc("month")))


def stockout_risk(fact_inventory: DataFrame, stock: DataFrame, parts: DataFrame, as_of) -> DataFrame:
    """Mean daily issue over issuing days since as_of - 30 days and days until
    the current stock runs out at that rate."""
    cutoff = F.date_sub(F.to_date(ts_lit(as_of)), 30)
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    daily = (fact_inventory.where((F.col("movement_type") == "ISSUE") & (day >= cutoff))
             .groupBy("part_code", "date_key").agg(F.sum("quantity").alias("usage")))
    usage = daily.groupBy("part_code").agg(F.avg(F.col("usage").cast("double")).alias("avg_daily_usage"))
    info = broadcast_checked(parts.select("part_code", "part_description"))
    rows = usage.join(info, "part_code", "inner").join(stock.select("part_code", "current_stock_level"),
                                                        "part_code", "inner")
    days = F.when(F.col("avg_daily_usage") > 0, round_half_away(
        F.col("current_stock_level").cast("double") / F.col("avg_daily_usage"), 1)).otherwise(F.lit(999.0))
    return (rows.select("part_code", "part_description", "current_stock_level", "avg_daily_usage",
                        days.alias("estimated_days_until_stockout"))
            .orderBy("estimated_days_until_stockout", "part_code"))


def pm_compliance(fact_maintenance: DataFrame, machine_dim: DataFrame) -> DataFrame:
    names = broadcast_checked(machine_dim.select("machine_id", "machine_name"))
    rows = fact_maintenance.join(names, "machine_id", "inner")
    pm = F.count_if(F.col("maintenance_type") == "Planned")
    return (rows.groupBy("machine_id", "machine_name")
            .agg(pm.alias("pm_count"),
                 F.count_if(F.col("maintenance_type").isin("Unplanned", "Emergency")).alias("breakdown_count"),
                 pct(pm, F.count(F.lit(1))).alias("pm_compliance_pct"))
            .orderBy(F.asc_nulls_last("pm_compliance_pct"), "machine_id"))


def bottleneck_machines(stats: DataFrame, as_of, k: int = 5) -> DataFrame:
    """The k machine (name, line) groups with the lowest mean daily OEE since
    as_of - 30 days, from the already rounded daily rates."""
    d = F.date_sub(F.to_date(ts_lit(as_of)), 30)
    cutoff = (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d))
    rows = stats.where(F.col("date_key") >= cutoff)
    return (rows.groupBy("machine_name", "line_code")
            .agg(F.avg("oee_pct").alias("avg_oee"), F.avg("availability_rate").alias("avg_availability"),
                 F.avg("performance_rate").alias("avg_performance"), F.avg("quality_rate").alias("avg_quality"))
            .orderBy(F.asc_nulls_last("avg_oee"), "machine_name", "line_code").limit(k))


def rework_impact(fact_quality: DataFrame, products_hist: DataFrame, code: str = REWORK_CODE) -> DataFrame:
    names = broadcast_checked(products_hist.where("is_current").select("product_code", "product_name"))
    rows = fact_quality.join(names, "product_code", "inner")
    rw = F.count_if(F.col("defect_type_code") == code)
    return (rows.groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("total_inspections"), rw.alias("rework_instances"),
                 pct(rw, F.count(F.lit(1))).alias("rework_pct"))
            .orderBy(F.desc("rework_pct"), "product_name"))


def overtime_analysis(workforce: DataFrame, threshold: int = HIGH_UTILIZATION_INSPECTIONS) -> DataFrame:
    status = F.when(F.col("total_inspections") > threshold, F.lit("HIGH/OVERTIME")).otherwise(F.lit("NORMAL"))
    return (workforce.select("employee_id", "shift_assignment", "total_inspections",
                             status.alias("utilization_status"))
            .orderBy(F.desc("total_inspections"), "employee_id"))
