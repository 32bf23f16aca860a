"""Declared schemas of the twelve operational source tables, and of trade partners, shipments and energy prices.

The operational DDL defines the inputs: every reader (Parquet, CSV, JSON
lines, JDBC) applies these so a table has the same types whatever its format.
"""

from __future__ import annotations

from pyspark.sql import types as T

TABLE_DDL: dict[str, str] = {
    "machines": (
        "machine_id string, machine_name string, machine_type_code string, line_code string, "
        "plant_code string, manufacturer string, model_number string, "
        "rated_capacity_per_hour decimal(10,2), install_date date, is_active boolean, "
        "scada_tag_name string, asset_tag_number string, erp_work_center_code string, "
        "created_at timestamp, updated_at timestamp"
    ),
    "products": (
        "product_code string, product_name string, product_family string, product_category string, "
        "standard_cycle_time_sec decimal(10,3), standard_material_cost decimal(15,4), "
        "standard_labor_cost decimal(15,4), unit_price decimal(15,4), is_active boolean, "
        "erp_material_code string, created_at timestamp, updated_at timestamp"
    ),
    "employees": (
        "employee_id string, role_code string, role_name string, department_code string, "
        "shift_assignment string, skill_level int, training_certifications string, hire_date date, "
        "is_active boolean, is_automated boolean, created_at timestamp, updated_at timestamp"
    ),
    "defect_types": (
        "defect_type_code string, defect_type_name string, defect_category string, "
        "severity_level string, is_customer_escape_risk boolean, description string, is_active boolean"
    ),
    "spare_parts": (
        "part_code string, part_description string, part_category string, stock_qty decimal(10,2), "
        "reorder_point decimal(10,2), lead_time_days int, unit_cost decimal(15,4), "
        "supplier_code string, updated_at timestamp"
    ),
    "pm_schedules": (
        "pm_schedule_id int, machine_id string, pm_type string, interval_days int, "
        "interval_hours decimal(10,2), last_performed_date date, next_due_date date, "
        "is_active boolean, created_at timestamp, updated_at timestamp"
    ),
    "production_orders": (
        "order_id string, machine_id string, product_code string, shift_code string, "
        "operator_id string, planned_start timestamp, actual_start timestamp, actual_end timestamp, "
        "planned_units int, actual_units int, good_units int, scrap_units int, rework_units int, "
        "status string, erp_order_id string, created_at timestamp, updated_at timestamp"
    ),
    "downtime_events": (
        "event_id string, machine_id string, order_id string, event_type string, reason_code string, "
        "reason_description string, downtime_start timestamp, downtime_end timestamp, "
        "downtime_minutes decimal(10,2), reported_by string, is_planned boolean, created_at timestamp"
    ),
    "sensor_readings": (
        "reading_id bigint, machine_id string, sensor_type string, sensor_unit string, "
        "value decimal(14,6), reading_timestamp timestamp, is_anomaly_flagged boolean, "
        "data_quality_score decimal(4,3)"
    ),
    "quality_inspections": (
        "inspection_id string, order_id string, machine_id string, inspector_id string, "
        "inspection_type_code string, inspection_timestamp timestamp, sample_size int, "
        "defects_found int, defect_type_code string, defect_description string, "
        "measurement_value decimal(12,6), measurement_unit string, pass_fail string, "
        "created_at timestamp"
    ),
    "maintenance_logs": (
        "work_order_id string, machine_id string, technician_id string, event_type string, "
        "failure_code string, description string, downtime_start timestamp, downtime_end timestamp, "
        "downtime_minutes decimal(10,2), repair_cost decimal(15,4), root_cause string, "
        "pm_schedule_id int, created_at timestamp"
    ),
    "material_movements": (
        "movement_id bigint, part_code string, work_order_id string, movement_type string, "
        "qty decimal(10,4), unit_cost decimal(15,4), total_cost decimal(15,4), movement_date date, "
        "created_by string, created_at timestamp"
    ),
    "suppliers": "supplier_code string, supplier_name string, supplier_category string, updated_at timestamp",
    "customers": "customer_code string, customer_name string, region string, updated_at timestamp",
    "shipments": (
        "shipment_id string, customer_code string, order_id string, product_code string, quantity int, "
        "requested_date date, shipped_at timestamp, delivered_date date, carrier_name string, created_at timestamp"
    ),
    "tariffs": "plant_code string, hour_of_day bigint, valid_from date, period_name string, price_per_kwh decimal(10,5)",
}

# Reference tables keep their size as the plant grows; event tables grow with it.
REFERENCE_TABLES = ("machines", "products", "employees", "defect_types", "spare_parts", "pm_schedules")
EVENT_TABLES = ("production_orders", "downtime_events", "sensor_readings", "quality_inspections",
                "maintenance_logs", "material_movements")
# What the medallion flow ingests; TABLE_DDL also has tables that are read where they lie.
SOURCE_TABLES = REFERENCE_TABLES + EVENT_TABLES

# Primary key of each table (sensor readings are keyed by id and time).
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "machines": ("machine_id",),
    "products": ("product_code",),
    "employees": ("employee_id",),
    "defect_types": ("defect_type_code",),
    "spare_parts": ("part_code",),
    "pm_schedules": ("pm_schedule_id",),
    "production_orders": ("order_id",),
    "downtime_events": ("event_id",),
    "sensor_readings": ("reading_id", "reading_timestamp"),
    "quality_inspections": ("inspection_id",),
    "maintenance_logs": ("work_order_id",),
    "material_movements": ("movement_id",),
}

# High-water-mark column per table for incremental extraction; None means full replace.
MARK_COLUMNS: dict[str, str | None] = {
    "machines": "updated_at",
    "products": "updated_at",
    "employees": "updated_at",
    "defect_types": None,
    "spare_parts": "updated_at",
    "pm_schedules": "updated_at",
    "production_orders": "updated_at",
    "sensor_readings": "reading_timestamp",
    "downtime_events": "created_at",
    "quality_inspections": "created_at",
    "maintenance_logs": "created_at",
    "material_movements": "created_at",
}


def schema_of(table: str) -> T.StructType:
    """The declared StructType of a source table (needs an active session)."""
    return T.DataType.fromDDL(TABLE_DDL[table])


def columns_of(table: str) -> list[str]:
    """Column names in declared order; decimal(p,s) has no space after its comma."""
    return [part.split(" ")[0] for part in TABLE_DDL[table].split(", ")]
