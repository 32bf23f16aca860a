"""Audits of the operational schema's declared rules and of the warehouse marts.

Each table is scanned once for all of its CHECK and NOT NULL rules; key rules
need one grouped count per key; foreign keys one anti join per reference.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlytics.operators.quality import key_audit, orphan_audit, rule_audit

PLANTS = "('PLT-DET', 'PLT-CLV', 'PLT-CHI', 'PLT-MTY')"

# Declared CHECK rules of the operational tables, as Spark SQL predicates.
CHECK_RULES: dict[str, list[tuple[str, str]]] = {
    "machines": [
        ("chk_machines_machine_type_code", "machine_type_code IN ('MCH-LATHE', 'MCH-MILL', 'MCH-GRIND', "
                                           "'MCH-PRESS', 'MCH-CMM', 'MCH-CONV', 'MCH-ASSY')"),
        ("chk_machines_plant_code", f"plant_code IN {PLANTS}"),
        ("chk_machines_rated_capacity", "rated_capacity_per_hour IS NULL OR rated_capacity_per_hour > 0"),
    ],
    "products": [
        ("chk_products_cycle_time", "standard_cycle_time_sec > 0"),
        ("chk_products_material_cost", "standard_material_cost IS NULL OR standard_material_cost >= 0"),
        ("chk_products_labor_cost", "standard_labor_cost IS NULL OR standard_labor_cost >= 0"),
    ],
    "employees": [
        ("chk_employees_role_code", "role_code IN ('OPR-MCH', 'OPR-SET', 'QA-TECH', 'MNT-TECH', 'MNT-PLNR')"),
        ("chk_employees_department_code", "department_code IN ('DEPT-OPS', 'DEPT-QA', 'DEPT-MNT', 'DEPT-ENG')"),
    ],
    "production_orders": [
        ("chk_orders_status", "status IN ('Pending', 'In Progress', 'Complete', 'Cancelled')"),
        ("chk_orders_planned_units", "planned_units > 0"),
        ("chk_orders_actual_units", "actual_units IS NULL OR actual_units >= 0"),
        ("chk_orders_good_units", "good_units IS NULL OR good_units >= 0"),
        ("chk_orders_scrap_units", "scrap_units IS NULL OR scrap_units >= 0"),
        ("chk_orders_rework_units", "rework_units IS NULL OR rework_units >= 0"),
        ("chk_orders_actual_dates", "actual_end IS NULL OR actual_start IS NULL OR actual_end >= actual_start"),
    ],
    "downtime_events": [
        ("chk_downtime_event_type", "event_type IN ('Planned', 'Unplanned', 'Emergency')"),
        ("chk_downtime_minutes", "downtime_minutes IS NULL OR downtime_minutes >= 0"),
        ("chk_downtime_dates", "downtime_end IS NULL OR downtime_end >= downtime_start"),
    ],
    "sensor_readings": [
        ("chk_sensor_type", "sensor_type IN ('temperature', 'vibration', 'rpm', 'pressure', 'power', "
                            "'cutting_force', 'coolant_flow')"),
        ("chk_sensor_unit", "sensor_unit IN ('C', 'mm/s', 'RPM', 'PSI', 'kWh', 'N', 'L/min')"),
        ("chk_sensor_quality_score",
         "data_quality_score IS NULL OR (data_quality_score >= 0 AND data_quality_score <= 1)"),
    ],
    "quality_inspections": [
        ("chk_inspection_type", "inspection_type_code IN ('FIRST-ARTICLE', 'IN-PROCESS', 'FINAL', 'FUNCTIONAL')"),
        ("chk_inspection_sample_size", "sample_size >= 0"),
        ("chk_inspection_defects", "defects_found >= 0 AND defects_found <= sample_size"),
        ("chk_inspection_pass_fail", "pass_fail IN ('P', 'F')"),
    ],
    "defect_types": [
        ("chk_defect_category", "defect_category IN ('Dimensional', 'Surface', 'Structural', 'Functional', 'Other')"),
        ("chk_defect_severity", "severity_level IN ('Critical', 'Major', 'Minor')"),
    ],
    "maintenance_logs": [
        ("chk_maintenance_event_type", "event_type IN ('Planned', 'Unplanned', 'Emergency')"),
        ("chk_maintenance_minutes", "downtime_minutes IS NULL OR downtime_minutes >= 0"),
        ("chk_maintenance_repair_cost", "repair_cost IS NULL OR repair_cost >= 0"),
        ("chk_maintenance_dates", "downtime_end IS NULL OR downtime_end >= downtime_start"),
    ],
    "pm_schedules": [
        ("chk_pm_interval_days", "interval_days IS NULL OR interval_days > 0"),
        ("chk_pm_interval_hours", "interval_hours IS NULL OR interval_hours > 0"),
        ("chk_pm_interval_set", "interval_days IS NOT NULL OR interval_hours IS NOT NULL"),
    ],
    "spare_parts": [
        ("chk_parts_category", "part_category IS NULL OR part_category IN ('Bearings', 'Seals', 'Filters', "
                               "'Belts', 'Electronics', 'Hydraulics', 'Tooling', 'Other')"),
        ("chk_parts_stock_qty", "stock_qty >= 0"),
        ("chk_parts_reorder_point", "reorder_point IS NULL OR reorder_point >= 0"),
        ("chk_parts_lead_time", "lead_time_days IS NULL OR lead_time_days >= 0"),
        ("chk_parts_unit_cost", "unit_cost IS NULL OR unit_cost >= 0"),
    ],
    "material_movements": [
        ("chk_movements_type", "movement_type IN ('GOODS_ISSUE', 'GOODS_RECEIPT', 'STOCK_TRANSFER', 'RETURN')"),
        ("chk_movements_qty", "qty > 0"),
        ("chk_movements_unit_cost", "unit_cost IS NULL OR unit_cost >= 0"),
    ],
}

# Declared NOT NULL columns of the operational tables.
NOT_NULL: dict[str, list[str]] = {
    "machines": ["machine_id", "machine_name", "machine_type_code", "line_code", "plant_code", "is_active",
                 "created_at", "updated_at"],
    "products": ["product_code", "product_name", "product_family", "product_category",
                 "standard_cycle_time_sec", "is_active", "created_at", "updated_at"],
    "employees": ["employee_id", "role_code", "role_name", "department_code", "shift_assignment", "is_active",
                  "is_automated", "created_at", "updated_at"],
    "defect_types": ["defect_type_code", "defect_type_name", "defect_category", "severity_level",
                     "is_customer_escape_risk", "is_active"],
    "spare_parts": ["part_code", "part_description", "stock_qty", "updated_at"],
    "pm_schedules": ["pm_schedule_id", "machine_id", "pm_type", "is_active", "created_at", "updated_at"],
    "production_orders": ["order_id", "machine_id", "product_code", "shift_code", "planned_start",
                          "planned_units", "status", "created_at", "updated_at"],
    "downtime_events": ["event_id", "machine_id", "event_type", "downtime_start", "is_planned", "created_at"],
    "sensor_readings": ["reading_id", "machine_id", "sensor_type", "sensor_unit", "value", "reading_timestamp",
                        "is_anomaly_flagged"],
    "quality_inspections": ["inspection_id", "order_id", "machine_id", "inspection_type_code",
                            "inspection_timestamp", "sample_size", "defects_found", "pass_fail", "created_at"],
    "maintenance_logs": ["work_order_id", "machine_id", "event_type", "downtime_start", "created_at"],
    "material_movements": ["movement_id", "part_code", "movement_type", "qty", "movement_date", "created_at"],
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("production_orders", "machine_id", "machines", "machine_id"),
    ("downtime_events", "machine_id", "machines", "machine_id"),
    ("sensor_readings", "machine_id", "machines", "machine_id"),
    ("quality_inspections", "machine_id", "machines", "machine_id"),
    ("pm_schedules", "machine_id", "machines", "machine_id"),
    ("maintenance_logs", "machine_id", "machines", "machine_id"),
    ("production_orders", "product_code", "products", "product_code"),
    ("production_orders", "operator_id", "employees", "employee_id"),
    ("downtime_events", "reported_by", "employees", "employee_id"),
    ("quality_inspections", "inspector_id", "employees", "employee_id"),
    ("maintenance_logs", "technician_id", "employees", "employee_id"),
    ("material_movements", "created_by", "employees", "employee_id"),
    ("downtime_events", "order_id", "production_orders", "order_id"),
    ("quality_inspections", "order_id", "production_orders", "order_id"),
    ("quality_inspections", "defect_type_code", "defect_types", "defect_type_code"),
    ("maintenance_logs", "pm_schedule_id", "pm_schedules", "pm_schedule_id"),
    ("material_movements", "part_code", "spare_parts", "part_code"),
    ("material_movements", "work_order_id", "maintenance_logs", "work_order_id"),
]

PRIMARY_KEY_RULES = [
    ("machines", ["machine_id"]), ("products", ["product_code"]), ("employees", ["employee_id"]),
    ("defect_types", ["defect_type_code"]), ("spare_parts", ["part_code"]), ("pm_schedules", ["pm_schedule_id"]),
    ("production_orders", ["order_id"]), ("downtime_events", ["event_id"]),
    ("sensor_readings", ["reading_id", "reading_timestamp"]), ("quality_inspections", ["inspection_id"]),
    ("maintenance_logs", ["work_order_id"]), ("material_movements", ["movement_id"]),
]
UNIQUE_RULES = [
    ("production_orders", ["erp_order_id"]), ("machines", ["scada_tag_name"]),
    ("machines", ["asset_tag_number"]), ("machines", ["erp_work_center_code"]),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_constraint_audit(tables) -> DataFrame:
    """One row per declared CHECK or NOT NULL rule: violations and rows checked."""
    frames = []
    for table, nn in NOT_NULL.items():
        rules = CHECK_RULES.get(table, []) + [(f"nn_{table}_{c}", f"{c} IS NOT NULL") for c in nn]
        frames.append(rule_audit(tables[table], table, rules))
    return _union(frames)


def foreign_key_audit(tables) -> DataFrame:
    return _union([orphan_audit(tables[c], c, cc, tables[p], p, pc) for c, cc, p, pc in FOREIGN_KEYS])


def key_audits(tables) -> DataFrame:
    frames = [key_audit(tables[t], t, keys, "primary") for t, keys in PRIMARY_KEY_RULES]
    frames += [key_audit(tables[t], t, keys, "unique") for t, keys in UNIQUE_RULES]
    return _union(frames)


# ---------------------------------------------------------------- warehouse mart tests

def _unique_test(df: DataFrame, model: str, column: str) -> DataFrame:
    """dbt-style unique: number of distinct non-null values on more than one row."""
    failures = (df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
                .agg(F.count(F.lit(1)).alias("failures")))
    return failures.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                           F.lit("unique").alias("test"), "failures")


def _not_null_test(df: DataFrame, model: str, column: str) -> DataFrame:
    return df.agg(F.count_if(F.col(column).isNull()).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit("not_null").alias("test"), "failures")


def _relationship_test(df: DataFrame, model: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    child = df.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull())
    p = parent.select(F.col(parent_column).alias("_v")).distinct()
    return child.join(p, "_v", "left_anti").agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit("relationships").alias("test"),
        "failures")


def _accepted_values_test(df: DataFrame, model: str, column: str, values) -> DataFrame:
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values))).select(column).distinct()
    return bad.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit("accepted_values").alias("test"),
        "failures")


def mart_tests(marts: dict[str, DataFrame]) -> DataFrame:
    """The declared warehouse tests; one row per test with its failure count."""
    keys = [("dim_date", "date_key"), ("dim_machine", "machine_key"), ("dim_machine", "machine_id"),
            ("dim_product", "product_key"), ("dim_employee", "employee_key"), ("fact_production", "order_id"),
            ("fact_quality", "inspection_id"), ("fact_maintenance", "log_id"),
            ("fact_inventory", "movement_id"), ("fact_sensor_readings", "reading_id")]
    frames = []
    for model, column in keys:
        frames.append(_unique_test(marts[model], model, column))
        frames.append(_not_null_test(marts[model], model, column))
    for column in ("date_key", "machine_key", "product_key", "yield_pct"):
        frames.append(_not_null_test(marts["fact_production"], "fact_production", column))
    frames.append(_relationship_test(marts["fact_production"], "fact_production", "date_key", marts["dim_date"], "date_key"))
    frames.append(_relationship_test(marts["fact_production"], "fact_production", "machine_key",
                                     marts["dim_machine"], "machine_key"))
    frames.append(_relationship_test(marts["fact_production"], "fact_production", "product_key",
                                     marts["dim_product"], "product_key"))
    frames.append(_relationship_test(marts["fact_quality"], "fact_quality", "date_key", marts["dim_date"], "date_key"))
    frames.append(_accepted_values_test(marts["fact_inventory"], "fact_inventory", "movement_type",
                                        ["RECEIPT", "ISSUE", "TRANSFER", "ADJUSTMENT"]))
    return _union(frames).withColumn("failures", F.col("failures").cast("long")) \
        .withColumn("passed", F.col("failures") == 0)
