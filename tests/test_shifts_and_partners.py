"""Shift report, deliveries and partner dimensions against reference SQL and by hand."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from table_folders import data_dir
from plantlytics.jobs import etl_sql, production, production_sql, warehouse
from plantlytics.operators import production as P
from plantlytics.operators import warehouse as W


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (production.on_time_delivery, production_sql.ON_TIME_DELIVERY_SQL),
    (production.shift_report, production_sql.SHIFT_REPORT_SQL),
    (warehouse.conformed_dimensions, etl_sql.CONFORMED_DIMENSIONS_SQL),
])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_same_rows(job(spark, data_dir(scale)), sql, data_dir(scale))


def test_partner_keys_are_stable(spark):
    source = lambda rows: spark.createDataFrame(rows, "c string, n string, g string")
    build = lambda rows, old=None: W.partner_dimension(source(rows), "c", "n", "g", "Unknown Customer", old)
    first = build([("B", "b", "x"), ("D", "d", "y")]).cache()
    second = {r.member_code: tuple(r) for r in build([("A", "a", None), ("D", "new", None)], first).collect()}
    assert second == {"UNKNOWN": (-1, "UNKNOWN", "Unknown Customer", "Unknown"), "B": (1, "B", "b", "x"),
                      "D": (2, "D", "new", None), "A": (3, "A", "a", None)}


def test_long_stop_is_split_over_shifts(spark):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    stops = table([("E1", "M", "2024-03-01 21:30:00", "2024-03-02 14:00:00"), ("E2", "M", "2024-03-02 05:59:59", None)],
                  "event_id string, machine_id string, downtime_start string, downtime_end string")
    stops = stops.withColumns({c: F.to_timestamp(c) for c in ("downtime_start", "downtime_end")})
    orders = table([], "order_id string, updated_at timestamp, machine_id string, planned_start timestamp, planned_units int, "
                       "good_units int, scrap_units int")
    checks = table([], "inspection_id string, machine_id string, inspection_timestamp timestamp, defects_found int")
    found = P.shift_report(table([("M", "L1")], "machine_id string, line_code string"), orders, stops, checks)
    assert sorted((str(r.shift_date), r.shift_code, r.stop_count, r.downtime_minutes) for r in found.collect()) == [
        ("2024-03-01", "SHIFT-B", 1, 30.0), ("2024-03-01", "SHIFT-C", 1, 480.0), ("2024-03-02", "SHIFT-A", 0, 480.0)]
