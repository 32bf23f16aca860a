"""The skew-safe building blocks equal their plain counterparts on built rows:
one hot key spanning several days, day edges, empty and inverted intervals."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from plantlytics.functions.intervals import join_points_to_intervals, latest_started
from plantlytics.functions.sequences import with_previous, with_run_id, with_running_max
from plantlytics.functions.versions import latest_per_key

BASE = dt.datetime(2024, 3, 1)


def _points(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        key = "HOT" if i % 10 else rng.choice(["A", "B"])
        # spread over four days, with rows on both sides of each midnight
        ts = BASE + dt.timedelta(minutes=rng.randrange(0, 4 * 24 * 60), seconds=i % 60)
        rows.append((key, ts, float(rng.randint(0, 9)), i))
    rows.append(("SOLO", BASE + dt.timedelta(hours=23, minutes=59, seconds=59), 1.0, 10_000))
    return spark.createDataFrame(rows, "k string, ts timestamp, v double, id long").dropDuplicates(["k", "ts"])


def test_with_previous_equals_lag(spark):
    df = _points(spark)
    got = with_previous(df, ["k"], ["ts"], ["ts", "v"]).select("k", "ts", "prev_ts", "prev_v")
    w = Window.partitionBy("k").orderBy("ts")
    want = df.select("k", "ts", F.lag("ts").over(w).alias("prev_ts"), F.lag("v").over(w).alias("prev_v"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_with_run_id_equals_running_count(spark):
    df = _points(spark).withColumn("starts", F.col("v") > 6)
    got = with_run_id(df, ["k"], ["ts"], "starts").select("k", "ts", "run_id")
    w = Window.partitionBy("k").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("k", "ts", F.sum(F.col("starts").cast("long")).over(w).alias("run_id"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_with_running_max_equals_window_max(spark):
    df = _points(spark).withColumn("m", F.when(F.col("v") > 7, F.col("ts")))
    got = with_running_max(df, ["k"], ["ts"], "m", "best").select("k", "ts", "best")
    w = Window.partitionBy("k").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("k", "ts", F.max("m").over(w).alias("best"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_interval_join_equals_brute_force(spark):
    points = _points(spark)
    rng = random.Random(3)
    ivs = []
    for j in range(40):
        start = BASE + dt.timedelta(minutes=rng.randrange(0, 4 * 24 * 60))
        length = dt.timedelta(minutes=rng.choice([0, 5, 90, 600, 1500, -30]))  # empty and inverted ones too
        ivs.append((rng.choice(["HOT", "A", "B", "NONE"]), f"I{j}", start, start + length))
    intervals = spark.createDataFrame(ivs, "k string, name string, s timestamp, e timestamp")
    got = join_points_to_intervals(points, intervals, "k", "ts", "s", "e").select("id", "name")
    pts = points.select("k", "ts", "id").collect()
    want = sorted((p.id, n) for p in pts for (k, n, s, e) in ivs if p.k == k and s <= p.ts < e)
    assert sorted((r.id, r.name) for r in got.collect()) == want
    anti = join_points_to_intervals(points, intervals, "k", "ts", "s", "e", how="left_anti").select("id")
    inside = {i for i, _ in want}
    assert sorted(r.id for r in anti.collect()) == sorted(p.id for p in pts if p.id not in inside)


def test_overlapping_intervals_leave_each_point_to_the_latest_started(spark):
    points, rng, ivs = _points(spark), random.Random(4), []
    for j in range(150):
        start = BASE + dt.timedelta(minutes=30 * rng.randrange(-20, 150))  # some start in the month before, some together
        ivs.append((rng.choice(["HOT", "A", "B"]), f"I{j:03d}", start, start + dt.timedelta(minutes=rng.choice([-30, 0, 45, 600, 3000]))))
    parts = latest_started(spark.createDataFrame(ivs, "k string, name string, s timestamp, e timestamp"), "k", "s", "e", "name")
    got = join_points_to_intervals(points, parts, "k", "ts", "s", "e").select("id", "name")
    inside = {p.id: [(s, n) for k, n, s, e in ivs if p.k == k and s <= p.ts < e] for p in points.collect()}
    assert max(map(len, inside.values())) > 5
    assert sorted((r.id, r.name) for r in got.collect()) == sorted((i, max(found)[1]) for i, found in inside.items() if found)


def test_latest_per_key_takes_greatest_order(spark):
    rows = [("a", 1, "x"), ("a", 3, "y"), ("a", 2, "z"), ("b", 5, None), ("b", 5, None), ("c", None, "n")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    got = {r.k: (r.o, r.v) for r in latest_per_key(df, "k", "o").collect()}
    assert got == {"a": (3, "y"), "b": (5, None), "c": (None, "n")}
