"""Telemetry jobs agree with their reference SQL; the open-ended ones are checked
against small hand-built rows."""

import datetime as dt

import pytest
from plantlytics.operators import telemetry as T
from plantlytics.schemas import TABLE_DDL


def _readings(spark, rows):
    return spark.createDataFrame(rows, TABLE_DDL["sensor_readings"])


def _machines(spark):
    row = ("M1", "Mill", "CNC", "L1", "P1", None, None, None, None, True, "TAG-1", "AT-1", None,
           dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1))
    return spark.createDataFrame([row], TABLE_DDL["machines"])


def test_breach_run_crosses_midnight_and_repeated_write(spark):
    from decimal import Decimal as D
    t0 = dt.datetime(2024, 5, 1, 23, 59, 30)
    rows = [
        (1, "M1", "power", "kWh", D("110"), t0, False, None),
        (2, "TAG-1", "power", "kWh", D("120"), t0 + dt.timedelta(seconds=20), False, None),
        (3, "M1", "power", "kWh", D("105"), t0 + dt.timedelta(seconds=40), False, None),
        # a second write of the same instant; the newer reading id wins
        (4, "M1", "power", "kWh", D("50"), t0 + dt.timedelta(seconds=40), False, None),
        (5, "M1", "power", "kWh", D("130"), t0 + dt.timedelta(seconds=60), False, None),
        (6, "M1", "power", "kWh", D("131"), t0 + dt.timedelta(seconds=95), False, None),
    ]
    out = T.sustained_breaches(_readings(spark, rows), _machines(spark)).collect()
    assert [(r.run_start, r.run_end, r.readings, r.peak_value) for r in out] == [
        (t0 + dt.timedelta(seconds=60), t0 + dt.timedelta(seconds=95), 2, 131.0)]


def test_precursors_flag_rising_vibration_and_temperature(spark):
    from decimal import Decimal as D
    as_of = "2024-03-15 00:00:00"
    rows, rid = [], 0
    for day in range(14):
        ts = dt.datetime(2024, 3, 1) + dt.timedelta(days=day, hours=12)
        vib = D("2.0") if day < 7 else D("3.0")
        rid += 1
        rows.append((rid, "M1", "vibration", "mm/s", vib, ts, False, None))
        rid += 1
        rows.append((rid, "M1", "temperature", "C", D(40 + day), ts, False, None))
    out = T.failure_precursors(_readings(spark, rows), _machines(spark), as_of).collect()[0]
    assert out.vibration_change == pytest.approx(0.5)
    assert out.temp_slope_per_day == pytest.approx(1.0)
    assert out.bearing_precursor and not out.coolant_precursor
