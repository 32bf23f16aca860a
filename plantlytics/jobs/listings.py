"""Paged listings of orders, stops, readings and anomalies for an API layer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plantlytics.jobs.common import open_tables
from plantlytics.operators import listings as L


def _items(spark: SparkSession, root: str, machine_id: str | None, start_date: date | None,
           end_date: date | None, page_size: int) -> DataFrame:
    L.check_request(start_date, end_date, page_size)
    t = open_tables(spark, root)
    return L.listed_items(t.production_orders, t.downtime_events, t.sensor_readings, t.machines,
                          machine_id, start_date, end_date)


def paged_listings(spark: SparkSession, root: str, machine_id: str | None = None, start_date: date | None = None,
                   end_date: date | None = None, page_size: int = L.PAGE_SIZE) -> DataFrame:
    """All pages of all listings, newest items first, with optional machine and date filters."""
    return L.all_pages(_items(spark, root, machine_id, start_date, end_date, page_size), page_size)


def listing_page(spark: SparkSession, root: str, listing: str, page: int = 1, machine_id: str | None = None,
                 start_date: date | None = None, end_date: date | None = None, page_size: int = L.PAGE_SIZE) -> DataFrame:
    """One page of one listing, read without sorting the listing."""
    if listing not in L.LISTINGS or page < 1:
        raise ValueError(f"no page {page} of listing {listing!r}")
    return L.one_page(_items(spark, root, machine_id, start_date, end_date, page_size), listing, page, page_size)
