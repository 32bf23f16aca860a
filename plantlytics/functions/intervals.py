"""Point-in-interval joins that stay balanced under skew.

Joining readings to the order runs that contain them on ``machine_id`` alone
with a range condition puts all readings of a machine into one join task, and
a machine that sends a third of all telemetry would stall the stage.  Here each
interval is exploded into the time buckets it covers (an hour by default; order
runs span a handful), and the join key becomes (machine, bucket) plus the exact
range test.  Every point meets only the intervals of its own bucket, so results
are exact, and a hot machine is spread over as many tasks as it has hours.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_B = "_time_bucket"

_STEP = {"hour": "INTERVAL 1 HOUR", "day": "INTERVAL 1 DAY", "minute": "INTERVAL 1 MINUTE", "month": "INTERVAL 1 MONTH"}


def bucketed_intervals(intervals: DataFrame, start: str, end: str, bucket: str = "hour") -> DataFrame:
    """One row per (interval, bucket it overlaps); empty intervals (end <= start) vanish."""
    last = F.date_trunc(bucket, F.col(end) - F.expr("INTERVAL 1 MICROSECOND"))
    buckets = F.sequence(F.date_trunc(bucket, F.col(start)), last, F.expr(_STEP[bucket]))
    return (intervals.where(F.col(end) > F.col(start))
            .withColumn(_B, F.explode(buckets)))


def join_points_to_intervals(points: DataFrame, intervals: DataFrame, keys, ts: str, start: str, end: str,
                             how: str = "inner", bucket: str = "hour") -> DataFrame:
    """Join each point to the intervals of the same ``keys`` with start <= ts < end.
    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.  Interval columns must
    not share names with point columns other than ``keys``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    p = points.withColumn(_B, F.date_trunc(bucket, F.col(ts)))
    iv = bucketed_intervals(intervals, start, end, bucket)
    rest = [c for c in iv.columns if c not in keys and c != _B]
    renamed = iv.select(*[F.col(k).alias(f"_iv_{k}") for k in keys], F.col(_B).alias("_iv_bucket"), *rest)
    cond = [p[k] == renamed[f"_iv_{k}"] for k in keys]
    cond += [p[_B] == renamed["_iv_bucket"], p[ts] >= renamed[start], p[ts] < renamed[end]]
    joined = p.join(renamed, cond, how)
    drop = [_B] + ([] if how in ("left_semi", "left_anti") else [f"_iv_{k}" for k in keys] + ["_iv_bucket"])
    return joined.drop(*drop)


def _uncovered(rows: pd.DataFrame) -> pd.DataFrame:
    """Parts of intervals, given in the order of their starts, that no later row covers."""
    starts, ends = rows["_from"].tolist(), rows["_to"].tolist()
    found, running, now = [], [], 0
    for i, start in enumerate([*starts, max(ends)]):
        while running and now < start:
            last = running[-1]
            if ends[last] > now:
                found.append((last, now, min(ends[last], start)))
                now = found[-1][2]
            if ends[last] <= now:
                running.pop()
        running.append(i)
        now = start
    parts = pd.DataFrame(found, columns=["row", "_from", "_to"])
    return rows.iloc[parts["row"]].assign(_from=parts["_from"].to_numpy(), _to=parts["_to"].to_numpy())


def latest_started(intervals: DataFrame, key: str, start: str, end: str, name: str) -> DataFrame:
    """Cut intervals so that those of one ``key`` no longer overlap.

    Each moment stays with the interval that started latest, of equal starts with the
    greatest ``name``, and no moment is lost.  Returns ``key``, ``name``, ``start`` and
    ``end``; an interval may come in several parts.  A point then meets one part at most,
    however many intervals hold it.  A key's months are cut separately.
    """
    month = F.unix_micros(F.col(_B)), F.unix_micros(F.col(_B) + F.expr(_STEP["month"]))
    clipped = bucketed_intervals(intervals.select(key, name, start, end), start, end, "month").select(
        F.col(key).alias("_key"), F.col(name).alias("_name"), F.unix_micros(_B).alias(_B), F.unix_micros(start).alias("_start"),
        F.greatest(F.unix_micros(start), month[0]).alias("_from"), F.least(F.unix_micros(end), month[1]).alias("_to"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        return _uncovered(rows.sort_values(["_start", "_name"], na_position="first"))

    parts = clipped.groupBy("_key", _B).applyInPandas(cut, clipped.schema)
    return parts.select(F.col("_key").alias(key), F.col("_name").alias(name),
                        F.timestamp_micros("_from").alias(start), F.timestamp_micros("_to").alias(end))
