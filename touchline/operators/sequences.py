"""Ordered computations over each team's sequence of matches, split into buckets.

A window partitioned by team alone sends all of one team's rows to one task;
a team that plays a large share of all matches makes that task the bottleneck.
These helpers cut each key's ordered sequence into contiguous *buckets*
(months of kick-off), so a window runs per (key, bucket), and carry what
crosses a bucket edge explicitly:

* the last ``k`` rows before a bucket (its "halo") are found from the per-
  bucket tails with small windows over buckets, and joined by position --
  no pairs of rows or buckets are formed;
* running counts across buckets are per-bucket totals plus a prefix sum over
  the (few) buckets of a key.

Everything that is windowed per key alone is bounded by the number of
buckets of that key, not by its number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.joins import null_safe_join


def _halo(df: DataFrame, key: str, bucket: str, order: list[str], k: int) -> DataFrame:
    """The last ``k`` rows before each bucket of a key, tagged with that bucket in ``_target``."""
    tails = (df.withColumn("_from_end", F.row_number().over(
        Window.partitionBy(key, bucket).orderBy(*[F.col(c).desc() for c in order])))
        .where(F.col("_from_end") <= k).drop("_from_end"))
    # Position of each tail row in its key's sequence of tails.
    tails = tails.withColumn("_pos", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    per_bucket = tails.groupBy(key, bucket).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1))
    targets = per_bucket.select(key, F.col(bucket).alias("_target"), F.coalesce(before, F.lit(0)).alias("_before"))
    wanted = targets.where(F.col("_before") > 0).select(
        key, "_target", F.explode(F.sequence(F.greatest(F.col("_before") - k + 1, F.lit(1)), F.col("_before"))).alias("_pos"))
    return null_safe_join(tails, wanted, [key, "_pos"], "inner").drop("_pos")


def rolling_sum(df: DataFrame, key: str, bucket: str, order: list[str], value: str, k: int,
                sum_name: str, count_name: str) -> DataFrame:
    """Sum and count of ``value`` over each row and the ``k - 1`` rows before it, per key."""
    halo = _halo(df, key, bucket, order, k - 1).withColumn(bucket, F.col("_target")).drop("_target")
    rows = df.withColumn("_real", F.lit(True)).unionByName(halo.withColumn("_real", F.lit(False)))
    frame = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(-(k - 1), 0)
    return (rows.withColumn(sum_name, F.sum(value).over(frame)).withColumn(count_name, F.count(F.lit(1)).over(frame))
            .where(F.col("_real")).drop("_real"))


def runs(df: DataFrame, key: str, bucket: str, order: list[str], value: str, run_name: str) -> DataFrame:
    """Number the maximal runs of equal ``value`` along each key's order (1, 2, ...)."""
    halo = _halo(df, key, bucket, order, 1).withColumn(bucket, F.col("_target")).drop("_target")
    rows = df.withColumn("_real", F.lit(True)).unionByName(halo.withColumn("_real", F.lit(False)))
    in_bucket = Window.partitionBy(key, bucket).orderBy(*order)
    previous = F.lag(value).over(in_bucket)
    starts = rows.withColumn("_start", F.when(previous.isNull() | (previous != F.col(value)), 1).otherwise(0)).where(
        F.col("_real")).drop("_real")
    totals = starts.groupBy(key, bucket).agg(F.sum("_start").alias("_starts"))
    offsets = totals.select(key, bucket, F.coalesce(F.sum("_starts").over(
        Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    running = F.sum("_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    return (null_safe_join(starts, offsets, [key, bucket], "inner").withColumn(run_name, F.col("_offset") + running)
            .drop("_start", "_offset"))


def totals_before(df: DataFrame, key: str, bucket: str, time: str, values: list[str]) -> DataFrame:
    """Sums of ``values`` over each key's rows with a strictly earlier ``time``, per key and time.

    Rows of the same time don't see each other. ``bucket`` follows from ``time`` and grows with it.
    """
    sums = [F.sum(v).alias(v) for v in values]
    per_time = df.groupBy(key, bucket, time).agg(*sums)
    earlier_rows = (Window.unboundedPreceding, -1)
    in_bucket = Window.partitionBy(key, bucket).orderBy(time).rowsBetween(*earlier_rows)
    over_buckets = Window.partitionBy(key).orderBy(bucket).rowsBetween(*earlier_rows)
    before = per_time.groupBy(key, bucket).agg(*sums).select(key, bucket, *(F.sum(v).over(over_buckets).alias(f"_{v}") for v in values))
    within = per_time.select(key, bucket, time, *(F.sum(v).over(in_bucket).alias(v) for v in values))
    return null_safe_join(within, before, [key, bucket], "inner").select(
        key, time, *((F.coalesce(v, F.lit(0)) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values))


def month_bucket(ts: Column) -> Column:
    """Contiguous buckets of a kick-off order: the month of the kick-off (year * 12 + month)."""
    return F.year(ts) * 12 + F.month(ts)
