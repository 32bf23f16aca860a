"""Listings are numbered without a global sort, and every page can be read by itself."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from table_folders import data_dir
from plantlytics.jobs.listings import listing_page, paged_listings
from plantlytics.jobs.listings_sql import PAGED_LISTINGS_SQL
from plantlytics.operators import listings as L


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_pages_match_reference_sql(spark, scale):
    assert_same_rows(paged_listings(spark, data_dir(scale)), PAGED_LISTINGS_SQL, data_dir(scale))


def _items(spark, times):
    rows = [(name, str(i), "M1", t, i if name == "readings" else None) for name in ("orders", "readings") for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "listing string, item_id string, machine_id string, item_time string, _number long").withColumn(
        "item_time", F.to_timestamp("item_time"))


def test_single_pages_equal_the_numbered_ones(spark):
    # many items within one second, minute and day, and some days without any
    times = ["2024-05-01 10:00:00"] * 12 + ["2024-05-01 10:00:00.5"] * 3 + ["2024-05-01 10:00:07"] * 4 + [
        f"2024-05-01 {h:02}:30:00" for h in range(9)] + ["2024-02-29 23:59:59.999999", "2030-01-01 00:00:00", "2024-03-01 00:00:00"]
    items = _items(spark, times)
    pages = L.all_pages(items, 7).collect()
    for listing in ("orders", "readings"):
        whole = [r.item_id for r in sorted((r for r in pages if r.listing == listing), key=lambda r: r.position)]
        assert len(whole) == len(times)
        last = None
        for page in range(1, 7):
            found = L.one_page(items, listing, page, 7).collect()
            assert [r.item_id for r in found] == whole[7 * page - 7:7 * page]
            if last:
                assert L.page_after(items, listing, last.item_time, last.item_id, 7).collect() == found
            last = found[-1] if found else None
    assert "TakeOrderedAndProject" in L.one_page(items, "orders", 2, 7)._jdf.queryExecution().toString()


def test_filters_and_refused_requests(spark):
    root = data_dir("odd")
    found = paged_listings(spark, root, "MCH-007", date(2024, 3, 1), date(2024, 3, 31), 500)
    assert found.where("machine_id <> 'MCH-007' or date(item_time) not between '2024-03-01' and '2024-03-31'").isEmpty()
    first = listing_page(spark, root, "readings", 1, "MCH-007", date(2024, 3, 1), date(2024, 3, 31), 500)
    assert first.count() == found.where("listing = 'readings' and page = 1").count() > 0
    for bad in ({"page_size": 501}, {"page_size": 0}, {"start_date": date(2024, 1, 2), "end_date": date(2024, 1, 1)},
                {"start_date": date(2023, 1, 1), "end_date": date(2024, 1, 2)}):
        with pytest.raises(ValueError):
            paged_listings(spark, root, **bad)
    with pytest.raises(ValueError):
        listing_page(spark, root, "shipments")
