"""Ordered-sequence helpers for telemetry that stay balanced under skew.

A plain ``Window.partitionBy(machine, sensor).orderBy(ts)`` sends every reading
of one machine and sensor to one task; a machine that sends a third of all
telemetry would then sort a third of the table in one place.  These helpers
split each key's sequence into time buckets (one UTC day by default), do the
ordered work inside each bucket, and stitch bucket edges together through a
small per-(key, bucket) table: one row per key and day, which is ordered per
key cheaply.  The results are exact, not approximations at bucket edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def _with_bucket(df: DataFrame, ts: str, bucket: str) -> DataFrame:
    return df.withColumn(_B, F.date_trunc(bucket, F.col(ts)))


def with_previous(df: DataFrame, keys, order, cols, bucket: str = "day") -> DataFrame:
    """Add ``prev_<c>`` for each of ``cols``: the value in the previous row of the
    same key in ``order`` (the first element of ``order`` is the timestamp that
    buckets rows; the order columns must be unique within a key).  The previous
    row of a key's first row is NULL.  Keeps the bucket column ``_bucket``."""
    keys, order, cols = list(keys), list(order), list(cols)
    ts = order[0]
    d = _with_bucket(df, ts, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*[F.col(c) for c in order])
    d = d.withColumn("_first_in_bucket", F.lag(F.lit(1)).over(w).isNull())
    for c in cols:
        d = d.withColumn(f"prev_{c}", F.lag(F.col(c)).over(w))
    last = (d.groupBy(*keys, _B)
            .agg(F.max(F.struct(*[F.col(c) for c in order + [x for x in cols if x not in order]])).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy(_B)
    edges = last.withColumn("_edge", F.lag("_last").over(wb)).select(*keys, _B, "_edge")
    d = d.join(edges, keys + [_B], "left")
    for c in cols:
        d = d.withColumn(f"prev_{c}", F.when(F.col("_first_in_bucket"), F.col(f"_edge.{c}"))
                         .otherwise(F.col(f"prev_{c}")))
    return d.drop("_edge", "_first_in_bucket")


def with_run_id(df: DataFrame, keys, order, starts: str, bucket: str = "day") -> DataFrame:
    """Add ``run_id``: the number of rows with ``starts`` true at or before this row
    of the same key in ``order`` (a global running count, computed per bucket plus
    an offset from the key's earlier buckets).  Uses ``_bucket`` if present."""
    keys, order = list(keys), list(order)
    d = df if _B in df.columns else _with_bucket(df, order[0], bucket)
    flag = F.col(starts).cast("long")
    w = Window.partitionBy(*keys, _B).orderBy(*[F.col(c) for c in order]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_local_runs", F.sum(flag).over(w))
    per_bucket = d.groupBy(*keys, _B).agg(F.sum(flag).alias("_bucket_runs"))
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_offset", F.coalesce(F.sum("_bucket_runs").over(wb), F.lit(0))) \
        .select(*keys, _B, "_offset")
    d = d.join(offsets, keys + [_B], "left")
    return d.withColumn("run_id", F.col("_offset") + F.col("_local_runs")).drop("_offset", "_local_runs")


def with_running_max(df: DataFrame, keys, order, value: str, out: str, bucket: str = "day") -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows of the same key at or before
    this row in ``order`` (NULL values skipped).  Computed per time bucket and
    carried across buckets through a per-(key, bucket) table, like ``with_previous``."""
    keys, order = list(keys), list(order)
    d = _with_bucket(df, order[0], bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*[F.col(c) for c in order]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_local_max", F.max(value).over(w))
    per_bucket = d.groupBy(*keys, _B).agg(F.max(value).alias("_bucket_max"))
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_carry", F.max("_bucket_max").over(wb)).select(*keys, _B, "_carry")
    d = d.join(carry, keys + [_B], "left")
    return d.withColumn(out, F.greatest("_local_max", "_carry")).drop("_local_max", "_carry", _B)
