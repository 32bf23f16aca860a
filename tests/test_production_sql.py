"""Production jobs agree with their reference SQL, including brute-force range joins."""

import pytest

from compare import assert_same_rows
from table_folders import data_dir
from plantlytics.jobs import production as J
from plantlytics.jobs import production_sql as S

CASES = {
    "order_oee": (J.order_oee, S.ORDER_OEE_SQL),
    "oee_rollup": (J.oee_rollup, S.OEE_ROLLUP_SQL),
    "oee_by_shift": (J.oee_by_shift, S.OEE_BY_SHIFT_SQL),
    "production_summary": (J.production_summary, S.PRODUCTION_SUMMARY_SQL),
    "throughput_cycle_time": (J.throughput_cycle_time, S.THROUGHPUT_CYCLE_TIME_SQL),
    "production_efficiency": (J.production_efficiency, S.PRODUCTION_EFFICIENCY_SQL),
    "energy_per_order": (J.energy_per_order, S.ENERGY_PER_ORDER_SQL),
    "idle_energy": (J.idle_energy, S.IDLE_ENERGY_SQL),
    "dashboard_summary": (J.dashboard_summary, S.DASHBOARD_SUMMARY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    root = data_dir(scale)
    assert_same_rows(job(spark, root), sql, root)


WEEKLY_BY_SHIFT_SQL = """
WITH cur AS (SELECT * FROM production_orders
             QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
g AS (SELECT shift_code, CAST(date_trunc('week', actual_start) AS DATE) AS production_date,
             CAST(sum(actual_units) AS BIGINT) AS total_units, CAST(sum(good_units) AS BIGINT) AS good_units,
             CAST(sum(scrap_units) AS BIGINT) AS scrap_units, count(*) AS order_count
      FROM cur WHERE actual_start >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
        AND actual_start < TIMESTAMPTZ '2024-09-01 00:00:00+00' GROUP BY 1, 2)
SELECT shift_code, production_date, total_units, good_units, scrap_units,
       sign(good_units / nullif(total_units, 0)) * floor(abs(good_units / nullif(total_units, 0)) * 10000 + 0.5)
         / 10000 AS yield_rate,
       sign(scrap_units / nullif(total_units, 0)) * floor(abs(scrap_units / nullif(total_units, 0)) * 10000 + 0.5)
         / 10000 AS scrap_rate, order_count
FROM g
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_production_summary_by_shift_and_week(spark, scale):
    from plantlytics.jobs.common import open_tables
    from plantlytics.operators.production import production_summary

    root = data_dir(scale)
    df = production_summary(open_tables(spark, root).production_orders, "2024-03-01 00:00:00",
                            "2024-09-01 00:00:00", by=["shift_code"], grain="week")
    assert_same_rows(df, WEEKLY_BY_SHIFT_SQL, root)


WEEKLY_OEE_BY_SHIFT_SQL = S.OEE_BY_SHIFT_SQL.replace(
    "SELECT machine_id, shift_code, strftime(CAST(actual_end AS DATE), '%Y-%m') AS month,",
    "SELECT shift_code, strftime(date_trunc('week', actual_end), '%Y-%m-%d') AS period,").replace(
    "GROUP BY 1, 2, 3", "GROUP BY 1, 2")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_oee_rollup_by_shift_and_week(spark, scale):
    from plantlytics.jobs.common import open_tables
    from plantlytics.operators import production as P

    root = data_dir(scale)
    t = open_tables(spark, root)
    comps = P.order_components(t.production_orders, t.downtime_events, t.products)
    assert_same_rows(P.oee_rollup(comps, by=["shift_code"], grain="week"), WEEKLY_OEE_BY_SHIFT_SQL, root)


THROUGHPUT_BY_PRODUCT_SQL = S.THROUGHPUT_CYCLE_TIME_SQL.replace(
    "SELECT machine_id, sum(run_min)", "SELECT product_code, sum(run_min)").replace(
    "SELECT machine_id, run / 60.0", "SELECT product_code, run / 60.0")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_throughput_by_product(spark, scale):
    from plantlytics.jobs.common import open_tables
    from plantlytics.operators import production as P

    root = data_dir(scale)
    t = open_tables(spark, root)
    comps = P.order_components(t.production_orders, t.downtime_events, t.products)
    assert_same_rows(P.throughput_cycle_time(comps, by=["product_code"]), THROUGHPUT_BY_PRODUCT_SQL, root)


EFFICIENCY_BY_SHIFT_SQL = S.PRODUCTION_EFFICIENCY_SQL.replace(
    "  SELECT machine_id, count(*) AS order_count", "  SELECT shift_code, count(*) AS order_count").replace(
    "SELECT machine_id, order_count,", "SELECT shift_code, order_count,")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_production_efficiency_by_shift(spark, scale):
    from plantlytics.jobs.common import open_tables
    from plantlytics.operators import production as P

    root = data_dir(scale)
    t = open_tables(spark, root)
    df = P.production_efficiency(t.production_orders, t.products, t.machines, by=["shift_code"])
    assert_same_rows(df, EFFICIENCY_BY_SHIFT_SQL, root)
