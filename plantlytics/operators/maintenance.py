"""Maintenance measures: rolling MTBF/MTTR, per-work-order facts, per-machine
summaries, next preventive maintenance due and reorder alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlytics.functions.columns import ratio, seconds_between, ts_lit
from plantlytics.functions.machines import known_machines, resolve_machine_ids
from plantlytics.functions.sequences import with_previous, with_running_max
from plantlytics.functions.versions import broadcast_checked, once_per_id
from plantlytics.operators.production import completed, in_range

FAILURE_TYPES = ("Unplanned", "Emergency")
PLANNED = "Planned"
# Scheduled production hours per calendar day (three 7.5-hour shifts).
SCHEDULED_HOURS_PER_DAY = 22.5
MTBF_WINDOWS = (30, 90)
# A planned work order counts as on time within this many days of its due date.
PM_WINDOW_DAYS = 3
SECONDS_PER_DAY = 86400.0


def rolling_mtbf(events: DataFrame, machines: DataFrame, as_of, windows=MTBF_WINDOWS) -> DataFrame:
    """Per machine and window: operating hours, failures, MTBF hours and MTTR minutes.
    Each stop is tagged with the windows it falls in (an explode, no join), so the
    aggregate is one partial-combined pass."""
    end = ts_lit(as_of)
    stops = known_machines(events.dropDuplicates(["event_id"]), machines).where(F.col("downtime_start") < end)
    in_windows = F.filter(F.array(*[F.lit(w) for w in windows]),
                          lambda w: F.col("downtime_start") >= end - F.make_interval(days=w))
    minutes = F.col("downtime_minutes").cast("double")
    failure = F.col("event_type").isin(*FAILURE_TYPES)
    g = (stops.withColumn("window_days", F.explode(in_windows))
         .groupBy("machine_id", "window_days").agg(
             F.sum(F.when(F.col("event_type") == PLANNED, minutes)).alias("_planned_min"),
             F.count_if(failure).alias("_failures"),
             F.avg(F.when(failure & F.col("downtime_end").isNotNull(), minutes)).alias("mttr_minutes")))
    grid = machines.select("machine_id").withColumn("window_days", F.explode(F.array(*[F.lit(w) for w in windows])))
    operating = (F.col("window_days") * F.lit(SCHEDULED_HOURS_PER_DAY)
                 - F.coalesce(F.col("_planned_min"), F.lit(0.0)) / F.lit(60.0))
    failures = F.coalesce("_failures", F.lit(0)).cast("bigint")
    return (grid.join(g, ["machine_id", "window_days"], "left")
            .select("machine_id", F.col("window_days").cast("int").alias("window_days"),
                    operating.alias("operating_hours"), failures.alias("failures"), "mttr_minutes")
            .withColumn("mtbf_hours", ratio("operating_hours", F.when(F.col("failures") > 0, F.col("failures"))))
            .select("machine_id", "window_days", "operating_hours", "failures", "mtbf_hours", "mttr_minutes"))


def work_orders(logs: DataFrame, machines: DataFrame) -> DataFrame:
    """Each work order once, machine ids resolved."""
    return resolve_machine_ids(logs.dropDuplicates(["work_order_id"]), machines)


def parts_cost(movements: DataFrame) -> DataFrame:
    issues = movements.dropDuplicates(["movement_id"]).where(
        (F.col("movement_type") == "GOODS_ISSUE") & F.col("work_order_id").isNotNull())
    return issues.groupBy("work_order_id").agg(F.sum("total_cost").alias("_parts_cost"))


def maintenance_event_facts(logs: DataFrame, movements: DataFrame, schedules: DataFrame,
                            machines: DataFrame) -> DataFrame:
    wo = work_orders(logs, machines)
    failure = F.col("event_type").isin(*FAILURE_TYPES)
    # Previous failure on the same machine, in time order.
    failures = with_previous(wo.where(failure).select("machine_id", "downtime_start", "work_order_id"),
                             ["machine_id"], ["downtime_start", "work_order_id"], ["downtime_start"]) \
        .select("work_order_id", seconds_between("downtime_start", "prev_downtime_start")
                .alias("_since_failure_sec"))
    # Latest completed PM end at or before each work order's start: PM ends sort
    # before starts at the same instant, so the running max includes them.
    pm_done = wo.where((F.col("event_type") == PLANNED) & F.col("downtime_end").isNotNull()).select(
        "machine_id", F.col("downtime_end").alias("_t"), F.lit(0).alias("_kind"),
        F.lit(None).cast("string").alias("work_order_id"), F.col("downtime_end").alias("_pm_end"))
    starts = wo.select("machine_id", F.col("downtime_start").alias("_t"), F.lit(1).alias("_kind"),
                       "work_order_id", F.lit(None).cast("timestamp").alias("_pm_end"))
    last_pm = (with_running_max(pm_done.unionByName(starts), ["machine_id"], ["_t", "_kind", "work_order_id"],
                                "_pm_end", "_last_pm")
               .where(F.col("_kind") == 1)
               .select("work_order_id", seconds_between("_t", "_last_pm").alias("_since_pm_sec")))
    due = broadcast_checked(schedules.dropDuplicates(["pm_schedule_id"]).select("pm_schedule_id", "next_due_date"))
    start_date = F.to_date("downtime_start")
    compliance = F.when((F.col("event_type") == PLANNED) & F.col("_known_schedule"),
                        start_date.between(F.date_sub("next_due_date", PM_WINDOW_DAYS),
                                           F.date_add("next_due_date", PM_WINDOW_DAYS)))
    cost = F.coalesce(F.col("_parts_cost"), F.lit(0)).cast("decimal(25,4)")
    return (wo.join(parts_cost(movements), "work_order_id", "left")
            .join(failures, "work_order_id", "left")
            .join(last_pm, "work_order_id", "left")
            .join(due.withColumn("_known_schedule", F.lit(True)), "pm_schedule_id", "left")
            .withColumn("_known_schedule", F.coalesce("_known_schedule", F.lit(False)))
            .select("work_order_id", "machine_id", "event_type", F.col("downtime_minutes").alias("repair_minutes"),
                    cost.alias("parts_cost"),
                    (F.col("_since_failure_sec") / F.lit(SECONDS_PER_DAY)).alias("days_since_last_failure"),
                    (F.col("_since_pm_sec") / F.lit(SECONDS_PER_DAY)).alias("days_since_last_pm"),
                    compliance.alias("pm_compliance")))


def maintenance_summary(logs: DataFrame, machines: DataFrame, date_from=None, date_to=None,
                        by=("machine_id",)) -> DataFrame:
    """Per ``by`` columns (machine_id by default; technician_id, event_type, ...):
    work orders, downtime hours, planned share and the most frequent failure code."""
    by = list(by)
    wo = known_machines(work_orders(logs, machines), machines).where(
        F.col("downtime_start").isNotNull() & in_range("downtime_start", date_from, date_to))
    minutes = F.col("downtime_minutes").cast("double")
    g = wo.groupBy(*by).agg(
        F.count(F.lit(1)).alias("work_orders"),
        F.sum(minutes).alias("_all_min"),
        F.sum(F.when(F.col("event_type") == PLANNED, minutes)).alias("_planned_min"))
    # Most frequent failure code per group (ties to the lowest code): count per
    # (group, code), then a partial min over (-count, code).
    codes = (wo.where(F.col("failure_code").isNotNull()).groupBy(*by, "failure_code")
             .agg(F.count(F.lit(1)).alias("_n"))
             .groupBy(*by).agg(F.min(F.struct((-F.col("_n")).alias("neg"), "failure_code")).alias("_top")))
    return (g.join(codes, [g[c].eqNullSafe(codes[c]) for c in by], "left")
            .select(*[g[c] for c in by], "work_orders",
                    (F.coalesce("_all_min", F.lit(0.0)) / F.lit(60.0)).alias("downtime_hours"),
                    ratio(F.coalesce("_planned_min", F.lit(0.0)), F.when(F.col("_all_min") != 0, F.col("_all_min")))
                    .alias("planned_share"),
                    F.col("_top.failure_code").alias("top_failure_code"),
                    F.coalesce(-F.col("_top.neg"), F.lit(0)).cast("bigint").alias("top_failure_count")))


def next_pm_due(schedules: DataFrame, logs: DataFrame, orders: DataFrame) -> DataFrame:
    """Calendar schedules: last PM date + interval.  Hour schedules: run hours of
    completed orders since the last PM against the interval.  Schedules are few,
    so they are broadcast against the orders (after counting them)."""
    s = schedules.dropDuplicates(["pm_schedule_id"]).where(F.col("is_active"))
    done = (logs.dropDuplicates(["work_order_id"])
            .where((F.col("event_type") == PLANNED) & F.col("downtime_end").isNotNull()
                   & F.col("pm_schedule_id").isNotNull())
            .groupBy("pm_schedule_id").agg(F.max(F.to_date("downtime_end")).alias("_done")))
    s = (s.join(done, "pm_schedule_id", "left")
         .withColumn("last_pm_date", F.coalesce("_done", "last_performed_date")))
    hour_based = s.where(F.col("interval_days").isNull() & F.col("last_pm_date").isNotNull()).select(
        "pm_schedule_id", F.col("machine_id").alias("_sched_machine"), "last_pm_date")
    runs = completed(orders, ["machine_id"]).select("machine_id", "actual_start",
                                    (seconds_between("actual_end", "actual_start") / F.lit(3600.0)).alias("_hours"))
    hb = broadcast_checked(hour_based)
    since = (runs.join(hb, (runs["machine_id"] == hb["_sched_machine"])
                       & (runs["actual_start"] >= F.col("last_pm_date").cast("timestamp")))
             .groupBy("pm_schedule_id").agg(F.sum("_hours").alias("_since")))
    calendar = F.col("interval_days").isNotNull()
    known = F.col("last_pm_date").isNotNull()
    hours_since = F.when(~calendar & known, F.coalesce(F.col("_since"), F.lit(0.0)))
    return (s.join(since, "pm_schedule_id", "left")
            .select("pm_schedule_id", "machine_id", "last_pm_date",
                    F.when(calendar & known, F.date_add("last_pm_date", F.col("interval_days"))).alias("next_due"),
                    hours_since.alias("hours_since_pm"),
                    (F.col("interval_hours").cast("double") - hours_since).alias("hours_remaining")))


def reorder_alerts(parts: DataFrame, as_of) -> DataFrame:
    return (parts.where(F.col("stock_qty") <= F.col("reorder_point"))
            .select("part_code", "stock_qty", "reorder_point",
                    (F.col("reorder_point") - F.col("stock_qty")).cast("decimal(11,2)").alias("shortfall"),
                    F.date_add(F.to_date(ts_lit(as_of)), F.col("lead_time_days")).alias("expected_arrival"),
                    "supplier_code"))


def _failures_before(points: DataFrame, failures: DataFrame) -> DataFrame:
    """``points`` (machine_id, at, ...) with ``failures``: how many of the machine's failures lie before ``at``.

    Counted within each machine and day, plus the days before, so no machine lies whole in one task.
    """
    rows = failures.select("machine_id", F.col("downtime_start").alias("at"), F.lit(1).alias("n")).unionByName(
        points.withColumn("n", F.lit(0)), allowMissingColumns=True).withColumn("day", F.to_date("at"))
    earlier = Window.partitionBy("machine_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("machine_id", "day").agg(F.sum("n").alias("n")).select(
        "machine_id", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("until"))
    today = Window.partitionBy("machine_id", "day").orderBy("at", "n").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("today", F.sum("n").over(today)).where("n = 0").join(days, ["machine_id", "day"]).withColumn(
        "failures", F.col("until") + F.col("today")).drop("n", "day", "until", "today")


def pm_effectiveness(logs: DataFrame, machines: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Failures of the machine in the ``days`` before and after each completed preventive work order.

    A count is null where its window begins before the first record or ends after ``as_of``.
    """
    orders = work_orders(logs.select("work_order_id", "machine_id", "event_type", "downtime_start", "downtime_end"), machines)
    first = F.lit(logs.agg(F.min("downtime_start")).first()[0]).cast("timestamp")
    span = F.make_dt_interval(hours=F.lit(24 * days))
    done = orders.where((F.col("event_type") == PLANNED) & F.col("downtime_end").isNotNull()).drop("event_type")
    edges = F.array(*[F.struct(at.alias("at"), F.lit(before).alias("before"), F.lit(after).alias("after")) for at, before, after in [
        (F.col("downtime_start") - span, -1, 0), (F.col("downtime_start"), 1, 0), (F.col("downtime_end"), 0, -1),
        (F.col("downtime_end") + span, 0, 1)]])
    counted = _failures_before(done.select("work_order_id", "machine_id", F.inline(edges)),
                               orders.where(F.col("event_type").isin(*FAILURE_TYPES)))
    counts = counted.groupBy("work_order_id").agg(F.sum(F.col("failures") * F.col("before")).alias("n_before"),
                                                  F.sum(F.col("failures") * F.col("after")).alias("n_after"))
    seen = lambda start, end, n: F.when((start >= first) & (end <= ts_lit(as_of)), F.col(n))
    return done.join(counts, "work_order_id").withColumns({
        "failures_before": seen(F.col("downtime_start") - span, F.col("downtime_start"), "n_before"),
        "failures_after": seen(F.col("downtime_end"), F.col("downtime_end") + span, "n_after")}).select(
        "work_order_id", "machine_id", "downtime_start", "downtime_end", "failures_before", "failures_after",
        (F.col("failures_after") - F.col("failures_before")).alias("change"))


FORECAST_DAYS = 14
#: A forecast is the mean demand of up to so many earlier windows.
HISTORY_WINDOWS = 13
PAST_WINDOWS = 6


def parts_demand_forecast(movements: DataFrame, parts: DataFrame, as_of) -> DataFrame:
    """Expected issues of every spare part in the FORECAST_DAYS from ``as_of``, and the same forecast for past windows.

    Past windows show the demand that came as well, so the forecast's error can be read off.
    A forecast uses only movements before its window.
    """
    start = F.to_date(F.lit(str(as_of)[:10]))
    issues = once_per_id(movements.select("movement_id", "part_code", "movement_type", "movement_date", "qty"), "movement_id").where(
        "movement_type = 'GOODS_ISSUE'").select("part_code", "qty", F.floor(
            F.datediff("movement_date", start) / FORECAST_DAYS).cast("int").alias("at"))
    demand = issues.where(F.col("at").between(-PAST_WINDOWS - HISTORY_WINDOWS, -1)).groupBy("part_code", "at").agg(
        F.sum("qty").cast("double").alias("qty"))
    # the first window with any movement may be incomplete
    first = movements.agg(F.floor(F.datediff(F.min("movement_date"), start) / FORECAST_DAYS)).first()[0]
    history = {w: max(1, min(HISTORY_WINDOWS, w - 1 - (first if first is not None else w))) for w in range(-PAST_WINDOWS, 1)}
    windows = F.explode(F.array(*[F.struct(F.lit(w).alias("window"), F.lit(n).alias("history")) for w, n in history.items()])).alias("w")
    used = demand.select("*", windows).where("at <= w.window and at >= w.window - w.history")
    past = F.col("at") < F.col("w.window")
    sums = used.groupBy("part_code", F.col("w.window").alias("window")).agg(
        F.sum(F.when(past, F.col("qty") / F.col("w.history"))).alias("expected"), F.sum(F.when(~past, F.col("qty"))).alias("actual"))
    grid = parts.select("part_code", "stock_qty", windows).select("part_code", "stock_qty", F.col("w.window").alias("window"))
    expected = F.greatest(F.coalesce("expected", F.lit(0.0)), F.lit(0.0))
    return grid.join(sums, ["part_code", "window"], "left").select(
        "part_code", F.date_add(start, F.col("window") * FORECAST_DAYS).alias("window_start"), expected.alias("expected_qty"),
        F.when(F.col("window") < 0, F.coalesce("actual", F.lit(0.0))).alias("actual_qty"),
        F.when(F.col("window") == 0, expected > F.col("stock_qty")).alias("runs_short"))
