"""Star schema: staging, versioned dimensions, calendar dimensions and facts.

Facts use LEFT joins to their dimensions, so an unmatched key is NULL rather
than a lost row.  Product and employee lookups use the current version of the
history snapshot.  Dimensions are small and fixed in size; they are broadcast
only after their row count is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlytics.functions.columns import date_key, round_half_away, time_key
from plantlytics.functions.machines import resolve_machine_ids
from plantlytics.functions.versions import broadcast_checked, current_orders, latest_per_key

PRODUCT_ATTRS = ["product_name", "product_family", "product_category", "standard_cycle_time_sec",
                 "standard_material_cost", "standard_labor_cost", "unit_price", "is_active"]
EMPLOYEE_ATTRS = ["role_code", "role_name", "department_code", "shift_assignment", "skill_level",
                  "hire_date", "is_active", "is_automated"]
MACHINE_DIM_COLS = ["machine_id", "machine_name", "machine_type_code", "line_code", "plant_code", "is_active"]

# Warehouse movement types for the operational ones.
MOVEMENT_TYPE_MAP = {"GOODS_RECEIPT": "RECEIPT", "GOODS_ISSUE": "ISSUE",
                     "STOCK_TRANSFER": "TRANSFER", "RETURN": "ADJUSTMENT"}


# ---------------------------------------------------------------- staging

def stage_products(products: DataFrame) -> DataFrame:
    """Warehouse names for products: product_id and category."""
    return products.select(F.col("product_code").alias("product_id"), "product_name",
                           F.col("product_category").alias("category"), "unit_price",
                           "standard_cycle_time_sec", "updated_at")


def stage_employees(employees: DataFrame) -> DataFrame:
    return employees.select("employee_id", F.col("role_code").alias("role"),
                            F.col("shift_assignment").alias("shift_code"), "department_code",
                            "hire_date", "is_active", "updated_at")


def stage_machines(machines: DataFrame) -> DataFrame:
    return machines.select(*MACHINE_DIM_COLS, "rated_capacity_per_hour", "updated_at")


def stage_production_orders(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "machine_id", F.col("product_code").alias("product_id"),
                         "shift_code", "planned_start", "actual_start", "actual_end", "planned_units",
                         "actual_units", "good_units", "scrap_units", "status", "updated_at")


# ---------------------------------------------------------------- history (SCD2)

def scd2_history(source: DataFrame, key: str, attrs: list[str], history: DataFrame | None = None) -> DataFrame:
    """Versioned dimension by the timestamp strategy.

    Each distinct (key, updated_at) of ``source`` is a version valid from its
    updated_at until the next newer version of the key.  With an existing
    ``history`` only versions it lacks are added, so a rerun adds nothing and
    increments in updated_at order build the same history as one pass.  Keys
    missing from the source are never closed.
    """
    versions = (source.dropDuplicates([key, "updated_at"])
                .select(key, *attrs, F.col("updated_at").alias("valid_from")))
    if history is not None:
        old = history.select(key, *attrs, "valid_from")
        fresh = versions.join(old.select(key, "valid_from"), [key, "valid_from"], "left_anti")
        versions = old.unionByName(fresh)
    w = Window.partitionBy(key).orderBy("valid_from")
    version_id = F.md5(F.concat_ws("|", F.col(key), F.date_format("valid_from", "yyyy-MM-dd HH:mm:ss.SSSSSS")))
    return (versions.withColumn("valid_to", F.lead("valid_from").over(w))
            .withColumn("is_current", F.col("valid_to").isNull())
            .select(version_id.alias("version_id"), key, *attrs, "valid_from", "valid_to", "is_current"))


def product_history(products: DataFrame, history: DataFrame | None = None) -> DataFrame:
    return scd2_history(products, "product_code", PRODUCT_ATTRS, history)


def employee_history(employees: DataFrame, history: DataFrame | None = None) -> DataFrame:
    return scd2_history(employees, "employee_id", EMPLOYEE_ATTRS, history)


def dim_product(history: DataFrame) -> DataFrame:
    return history.withColumnRenamed("version_id", "product_key")


def dim_employee(history: DataFrame) -> DataFrame:
    return history.withColumnRenamed("version_id", "employee_key")


def current_keys(history: DataFrame, key: str, alias: str) -> DataFrame:
    """(key, version_id as alias) of each key's current version."""
    return history.where("is_current").select(key, F.col("version_id").alias(alias))


# ---------------------------------------------------------------- machine, shift, calendar

def dim_machine(machines: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Dense machine keys in machine_id order.  With an existing dimension, known
    machines keep their keys, new ones get the next keys in machine_id order and
    no machine is dropped.  The machine table is small, so numbering it in one
    ordered window is cheap."""
    m = machines.select(*MACHINE_DIM_COLS).dropDuplicates(["machine_id"])
    if existing is None:
        return (m.withColumn("machine_key", F.row_number().over(Window.orderBy("machine_id")).cast("long"))
                .select("machine_key", *MACHINE_DIM_COLS))
    old = existing.select("machine_key", *MACHINE_DIM_COLS)
    top = old.agg(F.max("machine_key")).first()[0] or 0
    fresh = (m.join(old.select("machine_id"), "machine_id", "left_anti")
             .withColumn("machine_key", (F.lit(top) + F.row_number().over(Window.orderBy("machine_id"))).cast("long"))
             .select("machine_key", *MACHINE_DIM_COLS))
    kept = (old.alias("o").join(m.alias("n"), "machine_id", "left")
            .select("o.machine_key", "machine_id",
                    *[F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c) for c in MACHINE_DIM_COLS[1:]]))
    return kept.unionByName(fresh)


def dim_shift(shifts: DataFrame) -> DataFrame:
    return (shifts.withColumn("shift_key", F.row_number().over(Window.orderBy("shift_code")).cast("long"))
            .select("shift_key", "shift_code", "shift_name", F.col("shift_start_time").alias("start_time"),
                    F.col("shift_end_time").alias("end_time")))


def partner_dimension(source: DataFrame, code: str, name: str, group: str, unknown: str,
                      existing: DataFrame | None = None) -> DataFrame:
    """Suppliers or customers with stable keys, and the member -1 that unmatched facts point at.

    Known codes keep their keys, also when they are gone from the source; new ones get the next keys
    in code order.  The partner tables are small, so one ordered window numbers them.
    """
    members = source.select(F.col(code).alias("member_code"), F.col(name).alias("member_name"),
                            F.col(group).alias("member_group")).dropDuplicates(["member_code"])
    old = None if existing is None else existing.where("member_key <> -1")
    top = 0 if old is None else old.agg(F.max("member_key")).first()[0] or 0
    fresh = members if old is None else members.join(old.select("member_code"), "member_code", "left_anti")
    key = (F.lit(top) + F.row_number().over(Window.orderBy("member_code"))).cast("long").alias("member_key")
    found = fresh.select(key, "member_code", "member_name", "member_group")
    if old is not None:
        newest = members.select("member_code", F.struct("member_name", "member_group").alias("_new"))
        old = old.withColumn("_old", F.struct("member_name", "member_group")).join(newest, "member_code", "left")
        found = old.select("member_key", "member_code", F.coalesce("_new", "_old").alias("m")).select(
            "member_key", "member_code", "m.*").unionByName(found)
    return with_unknown_member(found, "member_key", {"member_code": "UNKNOWN", "member_name": unknown, "member_group": "Unknown"})


def dim_date(spark, start: str = "2020-01-01", end: str = "2030-01-01") -> DataFrame:
    """One row per day from start to end inclusive."""
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date"))
    iso_dow = F.weekday("date") + 1
    return days.select(date_key("date").alias("date_key"), "date", F.year("date").alias("year"),
                       F.quarter("date").alias("quarter"), F.month("date").alias("month"),
                       F.dayofmonth("date").alias("day"), iso_dow.alias("day_of_week"),
                       (iso_dow >= 6).alias("is_weekend"))


def dim_time(spark) -> DataFrame:
    """One row per minute of the day: HHMM key, time text, hour, minute."""
    m = spark.range(1440).select((F.col("id") / 60).cast("int").alias("hour"), (F.col("id") % 60).cast("int").alias("minute"))
    return m.select((F.col("hour") * 100 + F.col("minute")).alias("time_key"),
                    F.format_string("%02d:%02d:00", "hour", "minute").alias("time"), "hour", "minute")


def with_unknown_member(dim: DataFrame, key: str, defaults: dict | None = None) -> DataFrame:
    """Add the key -1 row that unmatched facts point at."""
    defaults = defaults or {}
    row = [F.lit(-1).cast(dim.schema[key].dataType).alias(key)]
    for f in dim.schema.fields:
        if f.name != key:
            row.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    unknown = dim.sparkSession.range(1).select(*row)
    return dim.where(F.col(key) != -1).unionByName(unknown)


# ---------------------------------------------------------------- facts

def order_yield(df: DataFrame) -> DataFrame:
    """yield_pct = 100 * good / actual to 2 places when actual > 0, else 0.0."""
    y = F.when(F.col("actual_units") > 0, round_half_away(
        F.col("good_units").cast("double") * 100.0 / F.col("actual_units").cast("double"), 2)).otherwise(F.lit(0.0))
    return df.withColumn("yield_pct", y)


def production_fact_rows(orders: DataFrame, machine_dim: DataFrame, products_hist: DataFrame) -> DataFrame:
    """Fact rows for the newest version of each order in ``orders`` (only the
    columns the fact uses are read)."""
    cur = current_orders(orders.select("order_id", "updated_at", "actual_start", "machine_id", "product_code",
                                       "planned_units", "actual_units", "good_units", "scrap_units"))
    mk = broadcast_checked(machine_dim.select("machine_id", "machine_key"))
    pk = broadcast_checked(current_keys(products_hist, "product_code", "product_key"))
    rows = order_yield(cur).join(mk, "machine_id", "left").join(pk, "product_code", "left")
    return rows.select("order_id", date_key("actual_start").alias("date_key"), "machine_id", "machine_key",
                       "product_code", "product_key", "planned_units", "actual_units", "good_units",
                       "scrap_units", "yield_pct", "updated_at")


def upsert(target: DataFrame | None, delta: DataFrame, key) -> DataFrame:
    """Rows of ``delta`` replace rows of ``target`` with the same key."""
    keys = [key] if isinstance(key, str) else list(key)
    if target is None:
        return delta
    return target.join(delta.select(*keys), keys, "left_anti").unionByName(delta)


def sensor_fact_rows(readings: DataFrame, machines: DataFrame, machine_dim: DataFrame) -> DataFrame:
    r = resolve_machine_ids(readings, machines)
    mk = broadcast_checked(machine_dim.select("machine_id", "machine_key"))
    return (r.join(mk, "machine_id", "left")
            .select("reading_id", date_key("reading_timestamp").alias("date_key"),
                    time_key("reading_timestamp").alias("time_key"), "machine_id", "machine_key",
                    "sensor_type", F.col("value").cast("double").alias("reading_value"), "reading_timestamp"))


def fact_quality(inspections: DataFrame, orders: DataFrame, machine_dim: DataFrame,
                 products_hist: DataFrame, employees_hist: DataFrame) -> DataFrame:
    insp = inspections.dropDuplicates(["inspection_id"])
    order_product = current_orders(orders).select("order_id", "product_code")
    mk = broadcast_checked(machine_dim.select("machine_id", "machine_key"))
    pk = broadcast_checked(current_keys(products_hist, "product_code", "product_key"))
    ek = broadcast_checked(current_keys(employees_hist, "employee_id", "inspector_key")
                           .withColumnRenamed("employee_id", "inspector_id"))
    rows = insp.join(order_product, "order_id", "left").join(mk, "machine_id", "left") \
        .join(pk, "product_code", "left").join(ek, "inspector_id", "left")
    return rows.select("inspection_id", date_key("inspection_timestamp").alias("date_key"), "machine_id",
                       "machine_key", "product_code", "product_key", "inspector_id", "inspector_key",
                       "defect_type_code", F.coalesce(F.col("pass_fail") == "P", F.lit(False)).alias("inspection_passed"))


def parts_cost_per_work_order(movements: DataFrame) -> DataFrame:
    """(work_order_id, parts_cost): total cost of the parts issued to each work order."""
    return (movements.dropDuplicates(["movement_id"])
            .where((F.col("movement_type") == "GOODS_ISSUE") & F.col("work_order_id").isNotNull())
            .groupBy("work_order_id").agg(F.sum("total_cost").alias("parts_cost")))


def fact_maintenance(logs: DataFrame, movements: DataFrame, machines: DataFrame, machine_dim: DataFrame,
                     employees_hist: DataFrame) -> DataFrame:
    wo = resolve_machine_ids(logs.dropDuplicates(["work_order_id"]), machines)
    mk = broadcast_checked(machine_dim.select("machine_id", "machine_key"))
    tk = broadcast_checked(current_keys(employees_hist, "employee_id", "technician_key")
                           .withColumnRenamed("employee_id", "technician_id"))
    cost = parts_cost_per_work_order(movements)
    rows = wo.join(mk, "machine_id", "left").join(tk, "technician_id", "left").join(cost, "work_order_id", "left")
    return rows.select(F.col("work_order_id").alias("log_id"), date_key("downtime_start").alias("date_key"),
                       "machine_id", "machine_key", "technician_id", "technician_key", "downtime_minutes",
                       F.col("event_type").alias("maintenance_type"),
                       F.coalesce(F.col("parts_cost"), F.lit(0).cast("decimal(25,4)")).cast("decimal(25,4)").alias("parts_cost"))


def map_movement_type(c="movement_type"):
    expr = F.col(c)
    out = None
    for src, dst in MOVEMENT_TYPE_MAP.items():
        out = (F.when(expr == src, F.lit(dst)) if out is None else out.when(expr == src, F.lit(dst)))
    return out.otherwise(expr)


def fact_inventory(movements: DataFrame) -> DataFrame:
    mv = movements.dropDuplicates(["movement_id"])
    return mv.select("movement_id", date_key("movement_date").alias("date_key"), "part_code",
                     F.lit(-1).cast("int").alias("supplier_key"), map_movement_type().alias("movement_type"),
                     F.col("qty").alias("quantity"))


# Shifts scheduled on a working day; non-working days have none.
SHIFTS_PER_WORKING_DAY = 3


def working_calendar(dates: DataFrame, holidays: DataFrame | None = None, fiscal_start_month: int = 1,
                     shifts_per_day: int = SHIFTS_PER_WORKING_DAY) -> DataFrame:
    """Calendar rows for the dates in ``dates`` (column ``full_date``): names, ISO
    week, fiscal fields, weekend, holiday and working-day flags and scheduled
    shifts.  ``holidays`` (column ``holiday_date``) is a small table, broadcast
    after a size check.  A fiscal year starting in ``fiscal_start_month`` is named
    by the calendar year in which it ends."""
    d = F.col("full_date")
    iso_dow = F.weekday(d) + 1
    shifted = F.add_months(d, 12 - fiscal_start_month + 1) if fiscal_start_month > 1 else d
    fiscal_year = F.year(shifted)
    fiscal_start = F.make_date(fiscal_year - (1 if fiscal_start_month > 1 else 0), F.lit(fiscal_start_month), F.lit(1))
    out = dates.select(d).distinct()
    if holidays is not None:
        days_off = broadcast_checked(holidays.select(F.col("holiday_date").alias("full_date")).distinct()
                                     .withColumn("_holiday", F.lit(True)))
        out = out.join(days_off, "full_date", "left")
    else:
        out = out.withColumn("_holiday", F.lit(False))
    weekend = iso_dow >= 6
    holiday = F.coalesce(F.col("_holiday"), F.lit(False))
    working = ~weekend & ~holiday
    return out.select(
        date_key(d).alias("date_key"), d, iso_dow.alias("day_of_week"), F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"), F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"), F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"), F.date_format(d, "MMM").alias("month_name_short"),
        F.quarter(d).alias("quarter"), F.year(d).alias("year"),
        (F.floor(F.datediff(d, fiscal_start) / 7) + 1).cast("int").alias("fiscal_week"),
        (F.floor(F.pmod(F.month(d) - F.lit(fiscal_start_month), F.lit(12)) / 3) + 1).cast("int").alias("fiscal_quarter"),
        fiscal_year.alias("fiscal_year"), weekend.alias("is_weekend"), holiday.alias("is_holiday"),
        working.alias("is_working_day"),
        F.when(working, F.lit(shifts_per_day)).otherwise(F.lit(0)).alias("shift_count_per_day"))
