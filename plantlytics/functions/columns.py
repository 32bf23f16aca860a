"""Column expressions shared by the operators: rounding, keys, ratios, times."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c, places: int) -> Column:
    """Round half away from zero on the double's own value (so 2.125 -> 2.13 and
    -2.125 -> -2.13).  Written with floor so the same expression can be stated in SQL."""
    x = col(c).cast("double")
    scale = float(10 ** places)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def ratio(num, den) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct(num, den, places: int = 2) -> Column:
    """100 * num / den rounded half away from zero; NULL when den is 0."""
    return round_half_away(F.try_divide(col(num).cast("double") * F.lit(100.0), col(den).cast("double")), places)


def date_key(c) -> Column:
    """yyyymmdd integer of a date or of a timestamp's UTC date."""
    d = F.to_date(col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def time_key(c) -> Column:
    """hour * 100 + minute of a timestamp in UTC."""
    return (F.hour(col(c)) * 100 + F.minute(col(c))).cast("int")


def month_label(c) -> Column:
    """'yyyy-MM' of a date or timestamp."""
    return F.date_format(col(c), "yyyy-MM")


def ts_lit(value) -> Column:
    """A timestamp literal from 'yyyy-MM-dd HH:mm:ss' (UTC) or a datetime."""
    if isinstance(value, datetime):
        return F.lit(value)
    return F.to_timestamp(F.lit(str(value)))


def minutes_between(end, start) -> Column:
    """(end - start) in fractional minutes."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))).cast("double") / F.lit(60_000_000.0)


def seconds_between(end, start) -> Column:
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))).cast("double") / F.lit(1_000_000.0)


def norm_status(c="status") -> Column:
    """Order status compared after trimming and ignoring case."""
    return F.lower(F.trim(col(c)))
