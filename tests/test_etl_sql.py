"""Ingestion, audit, warehouse and file jobs agree with their reference SQL."""

import pytest

from compare import assert_same_rows
from table_folders import data_dir
from plantlytics.jobs import  warehouse
from plantlytics.jobs import etl_sql as S


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_working_calendar_matches_reference_sql(spark, scale):
    root = data_dir(scale)
    assert_same_rows(warehouse.working_calendar(spark, root), S.WORKING_CALENDAR_SQL, root)


def test_working_calendar_holidays_and_fiscal_year(spark):
    import datetime as dt

    from plantlytics.operators.warehouse import working_calendar

    days = spark.createDataFrame([(dt.date(2024, 7, 4),), (dt.date(2024, 7, 5),), (dt.date(2024, 7, 6),)],
                                 "full_date date")
    holidays = spark.createDataFrame([(dt.date(2024, 7, 4), "Independence Day")], "holiday_date date, name string")
    rows = {r.full_date: r for r in working_calendar(days, holidays, fiscal_start_month=7).collect()}
    assert rows[dt.date(2024, 7, 4)].is_holiday and not rows[dt.date(2024, 7, 4)].is_working_day
    assert rows[dt.date(2024, 7, 5)].is_working_day and rows[dt.date(2024, 7, 5)].shift_count_per_day == 3
    assert rows[dt.date(2024, 7, 6)].is_weekend and rows[dt.date(2024, 7, 6)].shift_count_per_day == 0
    first = rows[dt.date(2024, 7, 4)]
    assert (first.fiscal_year, first.fiscal_quarter, first.fiscal_week) == (2025, 1, 1)
