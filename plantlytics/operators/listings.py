"""Listings for an API layer: orders, stops, readings and anomalies, newest first, in pages.

All pages can be numbered at once, or a single page read on its own.  A single page is
found by counting rows per day, then per minute and second of the place where it starts,
so only the rows of one second are sorted, whatever the listing's length.  Who pages
forward gives the last item seen instead and needs no counts.
"""

from __future__ import annotations

from bisect import bisect_left
from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlytics.functions.machines import resolve_machine_ids
from plantlytics.functions.numbering import with_position
from plantlytics.functions.versions import latest_per_key, once_per_id

LISTINGS = ("orders", "stops", "readings", "anomalies")
PAGE_SIZE, LARGEST_PAGE = 50, 500
LONGEST_RANGE_DAYS = 365
COLUMNS = ["item_id", "machine_id", "item_time"]
# Lengths in seconds of the calendar units by which a page's start is narrowed down.
UNITS = {"day": 86_400, "minute": 60, "second": 1}


def _order() -> list[Column]:
    """Newest first; reading ids are compared as numbers, other ids by code point."""
    return [F.desc("item_time"), F.asc("_number"), F.asc("item_id")]


def check_request(start_date: date | None = None, end_date: date | None = None, page_size: int = PAGE_SIZE) -> None:
    """Refuse requests that an API must not serve."""
    if not 1 <= page_size <= LARGEST_PAGE:
        raise ValueError(f"page_size must be between 1 and {LARGEST_PAGE}, not {page_size}")
    if start_date and end_date:
        if start_date > end_date:
            raise ValueError(f"start_date {start_date} is after end_date {end_date}")
        if (end_date - start_date).days > LONGEST_RANGE_DAYS:
            raise ValueError(f"date ranges longer than {LONGEST_RANGE_DAYS} days are refused")


def listed_items(orders: DataFrame, stops: DataFrame, readings: DataFrame, machines: DataFrame,
                 machine_id: str | None = None, start_date: date | None = None, end_date: date | None = None) -> DataFrame:
    """``listing`` and its items: id as text, machine and time.

    Orders are listed in their newest version, stops once per event.  Readings are read
    once and flagged ones listed twice.  Dates are UTC days, both included.
    """
    number = F.lit(None).cast("long").alias("_number")
    current = latest_per_key(orders.select("order_id", "updated_at", "machine_id", "planned_start"), "order_id", "updated_at")
    events = once_per_id(stops.select("event_id", "machine_id", "downtime_start"), "event_id")
    kinds = F.when(F.col("is_anomaly_flagged"), F.array(F.lit("readings"), F.lit("anomalies"))).otherwise(F.array(F.lit("readings")))
    items = (current.select(F.lit("orders").alias("listing"), F.col("order_id").alias("item_id"), "machine_id",
                            F.col("planned_start").alias("item_time"), number)
             .unionByName(events.select(F.lit("stops").alias("listing"), F.col("event_id").alias("item_id"), "machine_id",
                                        F.col("downtime_start").alias("item_time"), number))
             .unionByName(readings.select(F.explode(kinds).alias("listing"), F.col("reading_id").cast("string").alias("item_id"),
                                          "machine_id", F.col("reading_timestamp").alias("item_time"),
                                          F.col("reading_id").alias("_number"))))
    items = resolve_machine_ids(items, machines)
    if machine_id is not None:
        items = items.where(F.col("machine_id") == machine_id)
    if start_date:
        items = items.where(F.col("item_time") >= F.lit(start_date).cast("timestamp"))
    if end_date:
        items = items.where(F.col("item_time") < F.date_add(F.lit(end_date), 1).cast("timestamp"))
    return items


def all_pages(items: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Every item with its position in its listing and the page it is on."""
    page = F.floor((F.col("position") - 1) / page_size) + 1
    return with_position(items, _order(), ("listing",)).select("listing", page.alias("page"), "position", *COLUMNS)


def _between(rows: DataFrame, start: int, end: int) -> DataFrame:
    """Rows from ``start`` to before ``end``, in seconds since 1970; a filter that the scan can use."""
    at = F.col("item_time")
    return rows.where((at >= F.timestamp_seconds(F.lit(start))) & (at < F.timestamp_seconds(F.lit(end))))


def _counts(rows: DataFrame, unit: str) -> list[tuple[int, int]]:
    """(start in seconds, rows) of each calendar unit that has rows, newest first."""
    at = F.unix_seconds(F.date_trunc(unit, "item_time")).alias("at")
    return [(r["at"], r["count"]) for r in rows.groupBy(at).count().orderBy(F.desc("at")).collect()]


def one_page(items: DataFrame, listing: str, page: int, page_size: int = PAGE_SIZE) -> DataFrame:
    """Page number ``page`` of one listing, in order; empty beyond the last page.

    The driver gets one count per day, then per minute of one day and per second of one minute.
    """
    rows, skip = items.where(F.col("listing") == listing), (page - 1) * page_size
    days = _counts(rows, "day")
    ends = list(accumulate(count for _, count in days))
    if not ends or skip >= ends[-1]:
        return rows.select("listing", *COLUMNS).limit(0)
    oldest = days[min(bisect_left(ends, skip + page_size), len(days) - 1)][0]
    counts = days
    for unit, narrower in (("day", "minute"), ("minute", "second"), ("second", None)):
        for start, count in counts:
            if skip < count:
                break
            skip -= count
        if narrower:
            counts = _counts(_between(rows, start, start + UNITS[unit]), narrower)
    found = _between(rows, oldest, start + 1).orderBy(*_order()).offset(skip).limit(page_size)
    return found.select("listing", *COLUMNS)


def page_after(items: DataFrame, listing: str, item_time: datetime, item_id: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """The ``page_size`` items that follow the last item seen, in order."""
    numbers = listing in ("readings", "anomalies")
    later_id = F.col("_number") > int(item_id) if numbers else F.col("item_id") > item_id
    seen = F.lit(item_time)
    rest = items.where((F.col("listing") == listing) & (F.col("item_time") <= seen)
                       & ((F.col("item_time") < seen) | later_id))
    return rest.orderBy(*_order()).limit(page_size).select("listing", *COLUMNS)
