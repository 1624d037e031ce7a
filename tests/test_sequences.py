"""Bucketed sequence helpers equal plain per-key windows (invented sequences)."""

import datetime
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from touchline.operators.sequences import month_bucket, rolling_sum, runs, totals_before


def _rows():
    rng = random.Random(7)
    rows = []
    start = datetime.datetime(2000, 1, 1)
    for key, n in (("HOT", 400), ("A", 30), ("B", 3), (None, 12)):
        t = start
        for i in range(n):
            # Gaps of up to four months leave some buckets empty.
            t += datetime.timedelta(days=rng.choice([1, 2, 9, 40, 100]))
            rows.append((key, t, i, rng.choice([0, 1, 3]), rng.choice(["X", "X", "Y", "Z"])))
    return rows


def test_rolling_sum_and_runs_match_plain_windows(spark):
    df = spark.createDataFrame(_rows(), "k string, t timestamp_ntz, i int, v int, c string").withColumn(
        "_b", month_bucket(F.col("t")))
    order = ["t", "i"]
    got = {(r.k, r.i): (r.s, r.n) for r in rolling_sum(df, "k", "_b", order, "v", 5, "s", "n").collect()}
    frame = Window.partitionBy("k").orderBy(*order).rowsBetween(-4, 0)
    want = {(r.k, r.i): (r.s, r.n) for r in df.select(
        "k", "i", F.sum("v").over(frame).alias("s"), F.count(F.lit(1)).over(frame).alias("n")).collect()}
    assert got == want
    numbered = {(r.k, r.i): r.run for r in runs(df, "k", "_b", order, "c", "run").collect()}
    w = Window.partitionBy("k").orderBy(*order)
    start = F.when(F.lag("c").over(w).isNull() | (F.lag("c").over(w) != F.col("c")), 1).otherwise(0)
    plain = df.withColumn("s", start).withColumn("run", F.sum("s").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert numbered == {(r.k, r.i): r.run for r in plain.collect()}


def test_totals_before_leave_out_rows_of_the_same_time(spark):
    rows = [(k, t.replace(day=1 + t.day // 16), v) for k, t, _, v, _ in _rows()]  # many rows share a time
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int").withColumn("_b", month_bucket(F.col("t")))
    got = {(r.k, r.t): r.v for r in totals_before(df, "k", "_b", "t", ["v"]).collect()}
    assert len(set(rows)) < len(rows)
    assert got == {(k, t): sum(v for k2, t2, v in rows if k2 == k and t2 < t) for k, t, _ in rows}
