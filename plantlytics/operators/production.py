"""Production measures: OEE per order and rolled up, unit summaries, throughput
and cycle time, efficiency, energy per order and idle energy, and the headline
dashboard row.

OEE here follows the standard definition on completed orders: availability
from a planned production time and the order's recorded stops, performance
from the product's standard cycle time against run time, and quality from good
against produced units.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlytics.functions.columns import minutes_between, month_label, norm_status, pct, ratio, round_half_away, \
    seconds_between, ts_lit
from plantlytics.functions.intervals import join_points_to_intervals, latest_started
from plantlytics.functions.machines import known_machines
from plantlytics.functions.versions import broadcast_checked, current_orders, latest_per_key, latest_versions, once_per_id
from plantlytics.operators.conform import dedupe_latest

# Planned production time of one order, in minutes.
PLANNED_MINUTES = 450.0
OEE_TARGET = 0.85
# Energy tariff per kWh.
TARIFF_PER_KWH = 0.12


ORDER_BASE_COLUMNS = ["order_id", "updated_at", "status", "actual_start", "actual_end"]


def completed(orders: DataFrame, keep=None) -> DataFrame:
    """Current orders with status Complete and both run times set.  ``keep`` names
    the other columns a caller needs; only those are read (the newest version is
    chosen by a packed struct, which otherwise keeps every column alive)."""
    if keep is not None:
        orders = orders.select(*dict.fromkeys(ORDER_BASE_COLUMNS + list(keep)))
    return current_orders(orders).where(
        (norm_status() == "complete") & F.col("actual_start").isNotNull() & F.col("actual_end").isNotNull())


def order_downtime(events: DataFrame) -> DataFrame:
    """Per order: all stop minutes and unplanned stop minutes (each event once)."""
    e = events.dropDuplicates(["event_id"]).where(F.col("order_id").isNotNull())
    minutes = F.col("downtime_minutes").cast("double")
    return e.groupBy("order_id").agg(
        F.sum(minutes).alias("_down"),
        F.sum(F.when(~F.col("is_planned"), minutes)).alias("_unplanned_down"))


def order_components(orders: DataFrame, events: DataFrame, products: DataFrame,
                     planned_min: float = PLANNED_MINUTES) -> DataFrame:
    """Completed orders with planned, elapsed, stop and run minutes and the
    product's standard cycle time."""
    cycle = broadcast_checked(latest_versions(products, "product_code").select(
        "product_code", F.col("standard_cycle_time_sec").cast("double").alias("cycle_sec")))
    keep = ["machine_id", "product_code", "shift_code", "planned_units", "actual_units", "good_units"]
    d = (completed(orders, keep).join(order_downtime(events), "order_id", "left")
         .join(cycle, "product_code", "left"))
    return (d.withColumn("planned_min", F.lit(float(planned_min)))
            .withColumn("elapsed_min", minutes_between("actual_end", "actual_start"))
            .withColumn("downtime_min", F.coalesce("_down", F.lit(0.0)))
            .withColumn("unplanned_min", F.coalesce("_unplanned_down", F.lit(0.0)))
            .withColumn("run_min", F.col("elapsed_min") - F.col("downtime_min"))
            .withColumn("std_min", F.col("actual_units") * F.col("cycle_sec") / F.lit(60.0))
            .drop("_down", "_unplanned_down"))


def order_oee(components: DataFrame) -> DataFrame:
    c = components
    availability = (F.col("planned_min") - F.col("downtime_min")) / F.col("planned_min")
    unplanned = (F.col("planned_min") - F.col("unplanned_min")) / F.col("planned_min")
    performance = F.when(F.col("run_min") > 0, F.col("std_min") / F.col("run_min"))
    quality = ratio("good_units", F.when(F.col("actual_units") != 0, F.col("actual_units")))
    return (c.select("order_id", "machine_id", F.to_date("actual_end").alias("end_date"), "planned_min",
                     "elapsed_min", "downtime_min", "run_min", availability.alias("availability"),
                     unplanned.alias("unplanned_availability"), performance.alias("performance"),
                     quality.alias("quality"))
            .withColumn("oee", F.col("availability") * F.col("performance") * F.col("quality")))


def oee_band(oee) -> F.Column:
    return (F.when(oee < 0.60, F.lit("below_60")).when(oee < 0.75, F.lit("60_to_75"))
            .when(oee < 0.85, F.lit("75_to_85")).when(oee.isNotNull(), F.lit("85_plus")))


def oee_rollup(components: DataFrame, target: float = OEE_TARGET, by=("machine_id",),
               grain: str = "month") -> DataFrame:
    """OEE per ``by`` columns and period of the order's end, from summed components
    (sums before ratios, so long orders weigh more than short ones).  Monthly
    periods are labelled 'yyyy-MM' in ``month``; other grains put the period's
    first day in ``period``."""
    if grain == "month":
        period, name = F.date_format(F.to_date("actual_end"), "yyyy-MM"), "month"
    else:
        period, name = F.date_format(F.date_trunc(grain, "actual_end"), "yyyy-MM-dd"), "period"
    g = components.groupBy(*by, period.alias(name)).agg(
        F.count(F.lit(1)).alias("order_count"),
        ratio(F.sum(F.col("planned_min") - F.col("downtime_min")), F.sum("planned_min")).alias("availability"),
        ratio(F.sum("std_min"), F.sum("run_min")).alias("performance"),
        ratio(F.sum("good_units"), F.sum("actual_units")).alias("quality"))
    oee = F.col("availability") * F.col("performance") * F.col("quality")
    return (g.withColumn("oee", oee).withColumn("gap_to_target", F.col("oee") - F.lit(target))
            .withColumn("band", oee_band(F.col("oee"))))


def in_range(ts, date_from=None, date_to=None) -> F.Column:
    """ts in [date_from, date_to); either bound may be open.  Without bounds every row
    counts, with one or both a NULL time is out."""
    if date_from is None and date_to is None:
        return F.lit(True)
    cond = F.col(ts).isNotNull()
    if date_from is not None:
        cond = cond & (F.col(ts) >= ts_lit(date_from))
    if date_to is not None:
        cond = cond & (F.col(ts) < ts_lit(date_to))
    return cond


GRAINS = ("day", "week", "month", "quarter", "year")


def production_summary(orders: DataFrame, date_from=None, date_to=None, by=("machine_id",),
                       grain: str = "day") -> DataFrame:
    """Unit totals, yield, scrap rate and order count per ``by`` columns (machine_id,
    shift_code, product_code, ...) and period of actual_start; ``production_date``
    is the first day of the period (weeks start on Monday), null for orders that have
    not started."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain}")
    by = list(by)
    o = current_orders(orders.select(*dict.fromkeys(["order_id", "updated_at", "actual_start", "actual_units",
                                                      "good_units", "scrap_units", *by])))
    o = o.where(in_range("actual_start", date_from, date_to))
    period = F.to_date(F.date_trunc(grain, "actual_start"))
    g = o.groupBy(*by, period.alias("production_date")).agg(
        F.sum("actual_units").cast("bigint").alias("total_units"),
        F.sum("good_units").cast("bigint").alias("good_units"),
        F.sum("scrap_units").cast("bigint").alias("scrap_units"),
        F.count(F.lit(1)).alias("order_count"))
    return g.select(*by, "production_date", "total_units", "good_units", "scrap_units",
                    round_half_away(ratio("good_units", "total_units"), 4).alias("yield_rate"),
                    round_half_away(ratio("scrap_units", "total_units"), 4).alias("scrap_rate"),
                    "order_count")


def throughput_cycle_time(components: DataFrame, by=("machine_id",)) -> DataFrame:
    """Throughput per run hour, plan attainment and actual against standard cycle
    time per ``by`` columns (machine_id by default; product_code, shift_code, ...)."""
    by = list(by)
    g = components.groupBy(*by).agg(
        F.sum("run_min").alias("_run"), F.sum("actual_units").alias("_made"),
        F.sum("good_units").alias("_good"), F.sum("planned_units").alias("_planned"),
        F.sum(F.col("actual_units") * F.col("cycle_sec")).alias("_std_sec"))
    run_hours = F.col("_run") / F.lit(60.0)
    actual_cycle = ratio(F.col("_run") * F.lit(60.0), "_made")
    standard_cycle = ratio("_std_sec", "_made")
    return (g.select(*by, run_hours.alias("run_hours"),
                     ratio("_made", run_hours).alias("gross_throughput_per_hr"),
                     ratio("_good", run_hours).alias("good_throughput_per_hr"),
                     ratio("_made", "_planned").alias("plan_attainment"),
                     actual_cycle.alias("actual_cycle_sec"), standard_cycle.alias("standard_cycle_sec"))
            .withColumn("cycle_efficiency", ratio("standard_cycle_sec", "actual_cycle_sec"))
            .withColumn("cycle_variance_sec", F.col("actual_cycle_sec") - F.col("standard_cycle_sec")))


def production_efficiency(orders: DataFrame, products: DataFrame, machines: DataFrame,
                          planned_min: float = PLANNED_MINUTES, by=("machine_id",)) -> DataFrame:
    """Output against plan, on-time share, labor efficiency, capacity utilization and
    scrap cost of completed orders per ``by`` columns (machine_id by default)."""
    by = list(by)
    p = broadcast_checked(latest_versions(products, "product_code").select(
        "product_code", F.col("standard_cycle_time_sec").cast("double").alias("cycle_sec"),
        F.col("standard_material_cost").cast("double").alias("material_cost")))
    m = broadcast_checked(machines.select("machine_id", F.col("rated_capacity_per_hour").cast("double").alias("rate")))
    keep = dict.fromkeys(["machine_id", "product_code", "planned_start", "planned_units", "actual_units",
                          "good_units", "scrap_units", *by])
    d = completed(orders, keep).join(p, "product_code", "left").join(m, "machine_id", "left")
    elapsed_sec = seconds_between("actual_end", "actual_start")
    on_time = F.col("actual_end") <= F.col("planned_start") + F.expr(f"INTERVAL {int(planned_min)} MINUTES")
    g = d.groupBy(*by).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("good_units").alias("_good"), F.sum("planned_units").alias("_planned"),
        F.count_if(on_time).alias("_on_time"),
        F.sum(F.col("actual_units") * F.col("cycle_sec")).alias("_std_sec"),
        F.sum(elapsed_sec).alias("_elapsed_sec"),
        F.sum("actual_units").alias("_made"),
        F.sum(F.col("rate") * elapsed_sec / F.lit(3600.0)).alias("_capacity"),
        F.sum(F.col("scrap_units") * F.col("material_cost")).alias("scrap_cost"))
    return g.select(*by, "order_count", ratio("_good", "_planned").alias("good_to_plan"),
                    ratio("_on_time", "order_count").alias("on_time_share"),
                    ratio("_std_sec", "_elapsed_sec").alias("labor_efficiency"),
                    ratio("_made", "_capacity").alias("capacity_utilization"), "scrap_cost")


def power_readings(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Power readings, machine ids resolved, one per (machine, sensor, time)."""
    return dedupe_latest(readings.where(F.col("sensor_type") == "power"), machines, keep=["value"])


def energy_per_order(orders: DataFrame, readings: DataFrame, machines: DataFrame,
                     tariff: float = TARIFF_PER_KWH) -> DataFrame:
    """kWh drawn during each completed order's run.  A reading inside several runs
    goes to the order started latest (ties: highest order_id): runs are cut so that they
    no longer overlap before readings meet them."""
    runs = completed(orders, ["machine_id", "good_units"]).select("machine_id", "order_id", "good_units",
                                    F.col("actual_start").alias("run_start"), F.col("actual_end").alias("run_end"))
    power = power_readings(readings, machines).select("machine_id", "reading_timestamp",
                                                      F.col("value").cast("double").alias("kwh"))
    matched = join_points_to_intervals(power, latest_started(runs, "machine_id", "run_start", "run_end", "order_id"),
                                       "machine_id", "reading_timestamp", "run_start", "run_end")
    per_order = matched.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reading_count"), F.sum("kwh").alias("kwh"))
    good = F.when(F.col("good_units") > 0, F.col("good_units").cast("double"))
    kwh = F.coalesce("kwh", F.lit(0.0))
    return (runs.join(per_order, "order_id", "left")
            .select("order_id", "machine_id",
                    F.coalesce("reading_count", F.lit(0)).cast("bigint").alias("reading_count"),
                    kwh.alias("kwh"), (kwh / good).alias("kwh_per_good_unit"),
                    (kwh * F.lit(tariff) / good).alias("cost_per_good_unit")))


def idle_energy(orders: DataFrame, readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Per machine: power energy drawn outside every order run of that machine."""
    runs = current_orders(orders.select("order_id", "updated_at", "machine_id", "actual_start", "actual_end")) \
        .where(F.col("actual_start").isNotNull() & F.col("actual_end").isNotNull()) \
        .select("machine_id", F.col("actual_start").alias("run_start"), F.col("actual_end").alias("run_end"))
    power = known_machines(power_readings(readings, machines), machines).select(
        "machine_id", "reading_timestamp", F.col("value").cast("double").alias("kwh"))
    idle = join_points_to_intervals(power, runs, "machine_id", "reading_timestamp", "run_start", "run_end",
                                    how="left_anti")
    total = power.groupBy("machine_id").agg(F.sum("kwh").alias("total_kwh"))
    idle_sum = idle.groupBy("machine_id").agg(F.sum("kwh").alias("idle_kwh"))
    return (total.join(idle_sum, "machine_id", "left")
            .select("machine_id", "total_kwh", F.coalesce("idle_kwh", F.lit(0.0)).alias("idle_kwh"))
            .withColumn("idle_share", ratio("idle_kwh", "total_kwh")))


DASHBOARD_COLUMNS = ["total_units", "good_units", "downtime_hours", "maintenance_work_orders", "inspections",
                     "_defects", "_sampled"]


def dashboard_summary(orders: DataFrame, events: DataFrame, logs: DataFrame, inspections: DataFrame,
                      date_from=None, date_to=None) -> DataFrame:
    """One row of headline numbers.  Each source is reduced to one partial row by its
    own aggregate; the four rows are then merged by a final aggregate."""
    def part(df: DataFrame, **aggs) -> DataFrame:
        row = df.agg(*[a.alias(n) for n, a in aggs.items()])
        return row.select(*[(F.col(c) if c in aggs else F.lit(None)).cast(
            "double" if c in ("downtime_hours", "_defects", "_sampled") else "bigint").alias(c)
            for c in DASHBOARD_COLUMNS])

    o = current_orders(orders.select("order_id", "updated_at", "actual_start", "actual_units", "good_units"))
    o = o.where(in_range("actual_start", date_from, date_to))
    e = events.dropDuplicates(["event_id"]).where(in_range("downtime_start", date_from, date_to))
    w = logs.dropDuplicates(["work_order_id"]).where(in_range("downtime_start", date_from, date_to))
    q = inspections.dropDuplicates(["inspection_id"]).where(in_range("inspection_timestamp", date_from, date_to))
    parts = [
        part(o, total_units=F.sum("actual_units"), good_units=F.sum("good_units")),
        part(e, downtime_hours=F.sum(F.col("downtime_minutes").cast("double")) / F.lit(60.0)),
        part(w, maintenance_work_orders=F.count(F.lit(1))),
        part(q, inspections=F.count(F.lit(1)), _defects=F.sum("defects_found"), _sampled=F.sum("sample_size")),
    ]
    merged = reduce(DataFrame.unionByName, parts).agg(*[F.max(c).alias(c) for c in DASHBOARD_COLUMNS])
    return merged.select("total_units", "good_units", ratio("good_units", "total_units").alias("yield"),
                         "downtime_hours", "maintenance_work_orders", "inspections",
                         ratio("_defects", "_sampled").alias("defect_rate"))


ON_TIME_TARGET = 0.98


def on_time_delivery(shipments: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Share of shipments delivered by the requested date, per customer and month requested.

    Undelivered shipments are late once their date has passed before ``as_of`` and left out until then.
    """
    s = once_per_id(shipments, "shipment_id").select(
        "customer_code", "requested_date", F.datediff("delivered_date", "requested_date").alias("days")).where(
        F.col("days").isNotNull() | (F.col("requested_date") < F.to_date(ts_lit(as_of))))
    g = s.groupBy("customer_code", month_label("requested_date").alias("month")).agg(
        F.count(F.lit(1)).alias("shipments"), F.count_if(F.col("days") <= 0).alias("on_time"),
        F.avg(F.when(F.col("days") > 0, F.col("days").cast("double"))).alias("avg_days_late"))
    return g.join(customers.select("customer_code", "customer_name"), "customer_code", "left").select(
        "customer_code", "customer_name", "month", "shipments", "on_time", pct("on_time", "shipments").alias("otd_pct"),
        (ratio("on_time", "shipments") >= ON_TIME_TARGET).alias("meets_target"), "avg_days_late")


SHIFT_SECONDS, FIRST_SHIFT_SECOND = 8 * 3600, 6 * 3600


def _shift_start(at) -> F.Column:
    """Start of the eight-hour shift that a time lies in; shifts begin at 06:00, 14:00 and 22:00."""
    seconds = F.unix_seconds(at) - FIRST_SHIFT_SECOND
    return F.timestamp_seconds(F.floor(seconds / SHIFT_SECONDS) * SHIFT_SECONDS + FIRST_SHIFT_SECOND)


def shift_report(machines: DataFrame, orders: DataFrame, stops: DataFrame, inspections: DataFrame) -> DataFrame:
    """Production, stops and inspections of every line and shift in which something happened.

    Stop minutes are split over all shifts that a stop touches; everything else counts in
    the shift in which it began.
    """
    def part(df: DataFrame, at, **measures) -> DataFrame:
        return df.select("machine_id", at.alias("_start"), *[c.alias(name) for name, c in measures.items()])

    one = F.lit(1)
    current = latest_per_key(orders.select("order_id", "updated_at", "machine_id", "planned_start", "planned_units", "good_units",
                                           "scrap_units"), "order_id", "updated_at")
    events = once_per_id(stops.select("event_id", "machine_id", "downtime_start", "downtime_end"), "event_id")
    length = F.expr(f"INTERVAL {SHIFT_SECONDS} SECONDS")
    last = _shift_start(F.col("downtime_end") - F.expr("INTERVAL 1 MICROSECOND"))
    pieces = events.where("downtime_end > downtime_start").withColumn(
        "_shift", F.explode(F.sequence(_shift_start(F.col("downtime_start")), last, length)))
    inside = F.unix_micros(F.least("downtime_end", F.col("_shift") + length)) - F.unix_micros(F.greatest("downtime_start", "_shift"))
    checks = once_per_id(inspections.select("inspection_id", "machine_id", "inspection_timestamp", "defects_found"), "inspection_id")
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        part(current, _shift_start(F.col("planned_start")), order_count=one, planned_units=F.col("planned_units"),
             good_units=F.col("good_units"), scrap_units=F.col("scrap_units")),
        part(events, _shift_start(F.col("downtime_start")), stop_count=one),
        part(pieces, F.col("_shift"), downtime_us=inside),
        part(checks, _shift_start(F.col("inspection_timestamp")), inspection_count=one, defects_found=F.col("defects_found"))])
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long")
    counts = ["order_count", "planned_units", "good_units", "scrap_units", "stop_count", "inspection_count", "defects_found"]
    g = rows.join(machines.select("machine_id", "line_code"), "machine_id").groupBy("line_code", "_start").agg(
        *[total(c).alias(c) for c in counts], total("downtime_us").alias("_us"))
    hour = F.hour("_start")
    code = F.when(hour == 6, "SHIFT-A").when(hour == 14, "SHIFT-B").otherwise("SHIFT-C")
    return g.select("line_code", F.to_date("_start").alias("shift_date"), code.alias("shift_code"), *counts[:5],
                    (F.col("_us") / 60e6).alias("downtime_minutes"), *counts[5:])
