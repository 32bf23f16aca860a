"""Conforming raw records: quarantine, de-duplication, documented defaults, units,
shifts, overwrite-style dimensions, telemetry retention and source profiling.

Every operator is a DataFrame-to-DataFrame function; the jobs that write the
results live in ``plantlytics.jobs.conform``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlytics.functions.columns import month_label, ts_lit
from plantlytics.functions.machines import machine_id_lookup, resolve_machine_ids
from plantlytics.functions.versions import broadcast_checked, current_orders, latest_per_key

# Normal upper value of each of the seven sensor types.
SENSOR_NORMAL_HIGH = {
    "temperature": 65.0,
    "vibration": 4.5,
    "rpm": 8000.0,
    "pressure": 3000.0,
    "power": 85.0,
    "cutting_force": 2500.0,
    "coolant_flow": 40.0,
}

# A value above this multiple of the type's normal high is implausible.
IMPLAUSIBLE_FACTOR = 10.0

# Readings stamped this far after the load time come from a wrong clock.
FUTURE_TOLERANCE_MINUTES = 5

DEFAULT_LOAD_TIME = "2025-01-01 00:00:00"

# Quarantine reasons, in the order they are listed on a row.
QUARANTINE_REASONS = ("unknown_machine", "unknown_sensor", "negative_value", "value_too_high",
                      "future_timestamp")


def _normal_high(sensor_type) -> F.Column:
    """The normal high of ``sensor_type``, NULL for other types."""
    expr = F.lit(None).cast("double")
    for name, high in SENSOR_NORMAL_HIGH.items():
        expr = F.when(sensor_type == F.lit(name), F.lit(high)).otherwise(expr)
    return expr


def quarantine_reasons(readings: DataFrame, machines: DataFrame, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Every reading with machine_id resolved, ``reasons`` (failed rules in order,
    empty when none) and ``is_quarantined``."""
    lookup = broadcast_checked(machine_id_lookup(machines).select(
        F.col("raw_id").alias("_raw_id"), F.col("machine_id").alias("_resolved")))
    d = readings.join(lookup, F.col("machine_id") == F.col("_raw_id"), "left")
    value = F.col("value").cast("double")
    checks = [
        (F.col("_resolved").isNull(), "unknown_machine"),
        (~F.col("sensor_type").isin(*SENSOR_NORMAL_HIGH), "unknown_sensor"),
        (value < 0, "negative_value"),
        (value > _normal_high(F.col("sensor_type")) * F.lit(IMPLAUSIBLE_FACTOR), "value_too_high"),
        (F.col("reading_timestamp") > ts_lit(load_time) + F.expr(f"INTERVAL {FUTURE_TOLERANCE_MINUTES} MINUTES"),
         "future_timestamp"),
    ]
    flagged = F.array(*[F.when(cond, F.lit(name)) for cond, name in checks])
    reasons = F.filter(flagged, lambda r: r.isNotNull())
    return (d.withColumn("machine_id", F.coalesce(F.col("_resolved"), F.col("machine_id")))
            .withColumn("reasons", reasons)
            .withColumn("is_quarantined", F.size("reasons") > 0)
            .drop("_raw_id", "_resolved"))


DEDUPE_KEY = ["machine_id", "sensor_type", "reading_timestamp"]


def dedupe_latest(readings: DataFrame, machines: DataFrame, keep=None) -> DataFrame:
    """One reading per (resolved machine, sensor, timestamp): the highest reading_id.
    A partial ``max(struct)`` aggregate, so repeated keys combine before the shuffle.
    ``keep`` names the other columns a caller needs; only those are read, since the
    packed struct would otherwise keep every column alive down to the scan."""
    if keep is not None:
        readings = readings.select(*dict.fromkeys(DEDUPE_KEY + ["reading_id", *keep]))
    resolved = resolve_machine_ids(readings, machines)
    return latest_per_key(resolved, ["machine_id", "sensor_type", "reading_timestamp"], "reading_id")


def machine_id_report(sources: dict[str, DataFrame], machines: DataFrame) -> DataFrame:
    """Per source table and distinct stored machine_id: what it resolves to and how
    many stored rows carry it."""
    lookup = broadcast_checked(machine_id_lookup(machines))
    parts = []
    for name, df in sources.items():
        counts = df.groupBy(F.col("machine_id").alias("raw_id")).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counts.withColumn("source_table", F.lit(name)))
    counts = reduce(DataFrame.unionByName, parts)
    return (counts.join(lookup, "raw_id", "left")
            .select("source_table", "raw_id", F.coalesce("id_kind", F.lit("unknown")).alias("id_kind"),
                    "machine_id", "row_count"))


# The documented defaults: table, column, fill value and the rows it applies to.
ROBOT_OPERATOR = "EMP-ROBOT"
OTHER_FAILURE = "FC-OTHER"
OTHER_DEFECT = "DFT-OTHER"
FULL_QUALITY_SCORE = "1.000"


def default_rules() -> dict[str, list[tuple[str, F.Column, F.Column]]]:
    """Per table: (column, condition on a row, fill value)."""
    return {
        "production_orders": [("operator_id", F.col("operator_id").isNull(), F.lit(ROBOT_OPERATOR))],
        "maintenance_logs": [("failure_code",
                              F.col("failure_code").isNull() & F.col("event_type").isin("Unplanned", "Emergency"),
                              F.lit(OTHER_FAILURE))],
        "quality_inspections": [("defect_type_code",
                                 F.col("defect_type_code").isNull() & (F.col("defects_found") > 0),
                                 F.lit(OTHER_DEFECT))],
        "sensor_readings": [("data_quality_score", F.col("data_quality_score").isNull(),
                             F.lit(FULL_QUALITY_SCORE).cast("decimal(4,3)"))],
    }


def apply_defaults(df: DataFrame, rules) -> DataFrame:
    """``df`` with every rule's fill applied where its condition holds; same rows."""
    out = df
    for column, cond, fill in rules:
        out = out.withColumn(column, F.when(cond, fill.cast(df.schema[column].dataType)).otherwise(F.col(column)))
    return out


def default_counts(name: str, df: DataFrame, rules) -> DataFrame:
    """(table_name, column_name, filled_rows, total_rows) per rule, in one scan."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count_if(cond).alias(f"_f{i}") for i, (_, cond, _) in enumerate(rules)]
    row = df.agg(*aggs)
    stacked = [F.struct(F.lit(col).alias("column_name"), F.col(f"_f{i}").alias("filled_rows"))
               for i, (col, _, _) in enumerate(rules)]
    return (row.select("total_rows", F.explode(F.array(*stacked)).alias("r"))
            .select(F.lit(name).alias("table_name"), "r.column_name", "r.filled_rows", "total_rows"))


INCHES_TO_MM = 25.4


def measurements_mm(inspections: DataFrame, orders: DataFrame) -> DataFrame:
    """Each inspection once with value_mm, its order's product and the deviation from
    the product's mean.  Means are one row per product (a small, size-checked
    broadcast), so a product holding most inspections is never gathered in one task."""
    unit = F.col("measurement_unit")
    value = F.col("measurement_value").cast("double")
    insp = inspections.dropDuplicates(["inspection_id"]).select(
        "inspection_id", "order_id",
        F.when(unit == "mm", value).when(unit == "in", value * F.lit(INCHES_TO_MM)).alias("value_mm"))
    # Orders grow with the plant: a plain join, which adaptive execution turns into
    # a broadcast only when the runtime size allows it.
    products = current_orders(orders.select("order_id", "updated_at", "product_code")).select(
        "order_id", "product_code")
    d = insp.join(products, "order_id", "left")
    means = d.where(F.col("product_code").isNotNull()).groupBy("product_code").agg(
        F.avg("value_mm").alias("product_mean_mm"))
    return (d.join(broadcast_checked(means), "product_code", "left")
            .select("inspection_id", "product_code", "value_mm", "product_mean_mm",
                    (F.col("value_mm") - F.col("product_mean_mm")).alias("deviation_mm")))


# Shift boundaries on the UTC clock: A from 06:00, B from 14:00, C from 22:00 to 06:00.
SHIFT_A_START, SHIFT_B_START, SHIFT_C_START = 6, 14, 22


def shift_of(ts) -> tuple[F.Column, F.Column]:
    """(shift_code, shift_date) of a timestamp; the night shift belongs to the date it began."""
    t = F.col(ts) if isinstance(ts, str) else ts
    hour = F.hour(t)
    code = (F.when((hour >= SHIFT_A_START) & (hour < SHIFT_B_START), F.lit("SHIFT-A"))
            .when((hour >= SHIFT_B_START) & (hour < SHIFT_C_START), F.lit("SHIFT-B"))
            .otherwise(F.lit("SHIFT-C")))
    day = F.to_date(t - F.expr(f"INTERVAL {SHIFT_A_START} HOURS"))
    return code, day


def assign_shift(events: DataFrame) -> DataFrame:
    code, day = shift_of("downtime_start")
    return events.dropDuplicates(["event_id"]).select(
        "event_id", "downtime_start", code.alias("shift_code"), day.alias("shift_date"))


TYPE1_EMPLOYEE_COLUMNS = ["employee_id", "role_code", "department_code", "shift_assignment", "hire_date",
                          "is_active", "updated_at"]


def type1_merge(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Overwrite-style merge: the newest state (greatest updated_at) of each employee,
    whether it comes from the stored dimension or the new load."""
    rows = incoming.select(*TYPE1_EMPLOYEE_COLUMNS)
    if current is not None:
        rows = current.select(*TYPE1_EMPLOYEE_COLUMNS).unionByName(rows)
    return latest_per_key(rows, "employee_id", "updated_at")


def with_tenure(dim: DataFrame, as_of) -> DataFrame:
    return dim.withColumn("tenure_days", F.datediff(F.to_date(ts_lit(as_of)), F.col("hire_date")).cast("int"))


def month_destination(readings: DataFrame, as_of, keep_days: int) -> DataFrame:
    """``readings`` with ``month`` ('yyyy-MM') and ``destination``: 'archive' when
    the whole calendar month ends at or before as_of - keep_days."""
    start = F.date_trunc("month", F.col("reading_timestamp"))
    cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {int(keep_days)} DAYS")
    expired = F.add_months(start, 1).cast("timestamp") <= cutoff
    return (readings.withColumn("month", month_label("reading_timestamp"))
            .withColumn("destination", F.when(expired, F.lit("archive")).otherwise(F.lit("active"))))


# Event time of each profiled source table.
EVENT_TIME_COLUMNS = {
    "production_orders": "updated_at",
    "downtime_events": "created_at",
    "sensor_readings": "reading_timestamp",
    "quality_inspections": "created_at",
    "maintenance_logs": "created_at",
    "material_movements": "created_at",
}


def profile_table(name: str, df: DataFrame, event_col: str, as_of) -> DataFrame:
    """One row per column: stored rows, non-null values, completeness, the table's
    newest event and its lag behind as_of in hours.  One aggregate pass per table."""
    aggs = [F.count(F.lit(1)).alias("row_count"), F.max(event_col).alias("newest_event")]
    aggs += [F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    stacked = [F.struct(F.lit(c).alias("column_name"), F.col(f"_nn{i}").alias("non_null_count"))
               for i, c in enumerate(df.columns)]
    lag = (F.unix_micros(ts_lit(as_of)) - F.unix_micros(F.col("newest_event"))).cast("double") / F.lit(3.6e9)
    return (row.select("row_count", "newest_event", F.explode(F.array(*stacked)).alias("c"))
            .select(F.lit(name).alias("table_name"), "c.column_name", "row_count", "c.non_null_count",
                    F.try_divide(F.col("c.non_null_count").cast("double"), F.col("row_count").cast("double"))
                    .alias("completeness"),
                    "newest_event", lag.alias("lag_hours")))
