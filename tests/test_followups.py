"""Energy bill, restated reports, quality holds, effect of preventive work and parts demand."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from table_folders import data_dir
from plantlytics.jobs import maintenance, maintenance_sql, production, production_sql, reporting, reporting_sql
from plantlytics.operators import maintenance as M
from plantlytics.operators.restatements import late_data_restatements


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (production.energy_bill, production_sql.ENERGY_BILL_SQL),
    (reporting.late_data_restatements, reporting_sql.LATE_DATA_RESTATEMENTS_SQL),
    (maintenance.quality_holds, maintenance_sql.QUALITY_HOLDS_SQL),
    (maintenance.pm_effectiveness, maintenance_sql.PM_EFFECTIVENESS_SQL),
], ids=["energy_bill", "restatements", "quality_holds", "pm_effectiveness"])
def test_matches_reference_sql(spark, job, sql, scale):
    assert assert_same_rows(job(spark, data_dir(scale)), sql, data_dir(scale)) > 0


def test_order_that_moves_to_another_day_is_restated_on_both(spark):
    orders = spark.createDataFrame(
        [("O", "2024-03-01 12:00:00", "M", 5, "2024-03-01 08:00:00"), ("O", "2024-03-09 12:00:00", "M", 7, "2024-03-02 08:00:00"),
         ("P", "2024-03-03 00:00:00", "M", 1, "2024-03-01 08:00:00")],
        "order_id string, updated_at string, machine_id string, good_units int, actual_start string").withColumns(
        {c: F.to_timestamp(c) for c in ("updated_at", "actual_start")})
    stops = spark.createDataFrame([], "event_id string, created_at timestamp, machine_id string, downtime_minutes decimal(10,2), "
                                      "downtime_start timestamp")
    found = {str(r.report_date): (r.good_units_reported, r.good_units_now) for r in late_data_restatements(orders, stops).collect()}
    assert found == {"2024-03-01": (6, 1), "2024-03-02": (0, 7)}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_demand_forecast_beats_repeating_the_last_window(spark, scale):
    rows = maintenance.parts_demand_forecast(spark, data_dir(scale)).collect()
    starts = sorted({r.window_start for r in rows})
    assert len(starts) == 7 and len(rows) == 7 * len({r.part_code for r in rows})
    actual = {(r.part_code, r.window_start): r.actual_qty for r in rows}
    before = dict(zip(starts[1:], starts))
    past = [r for r in rows if r.window_start in starts[1:-1]]
    error = sum((r.expected_qty - r.actual_qty) ** 2 for r in past)
    assert error <= sum((actual[r.part_code, before[r.window_start]] - r.actual_qty) ** 2 for r in past)
    assert all(r.runs_short is None and r.actual_qty is not None for r in past)


def test_demand_forecast_sees_only_the_past(spark):
    moves = [(1, "A", "GOODS_ISSUE", "2024-01-01", 99), (2, "A", "GOODS_ISSUE", "2024-12-10", 13), (2, "A", "GOODS_ISSUE", "2024-12-10", 13),
             (3, "A", "GOODS_ISSUE", "2024-12-31", 500), (4, "A", "GOODS_RECEIPT", "2024-12-10", 70)]
    moves = spark.createDataFrame(moves, "movement_id long, part_code string, movement_type string, movement_date string, qty int")
    moves = moves.withColumn("movement_date", F.to_date("movement_date"))
    parts = spark.createDataFrame([("A", 0), ("B", 0)], "part_code string, stock_qty int")
    found = {(r.part_code, str(r.window_start)): r for r in M.parts_demand_forecast(moves, parts, "2024-12-31").collect()}
    last, earlier = found["A", "2024-12-31"], found["A", "2024-12-03"]
    assert (last.expected_qty, last.actual_qty, last.runs_short) == (1.0, None, True)
    assert (earlier.expected_qty, earlier.actual_qty, earlier.runs_short) == (0.0, 13.0, None)
    assert found["B", "2024-12-31"].runs_short is False
