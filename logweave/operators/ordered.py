"""Ordered scans per key that do not put a whole key into one task.

A running total, a row number or "time since the previous event" per key is
naturally a window partitioned by the key, but then one hot key (say, a
customer holding a third of all orders) is sorted and scanned by a single
task. Here each key's rows are cut into ordered buckets (for example hours of
event time) and the scan runs in two levels:

1. a keyed aggregate per ``(key, bucket)`` -- small, combined map-side;
2. a window over that small table carries the total of all earlier buckets
   into each bucket;
3. the rows are joined to their bucket's carry and scanned by a window
   partitioned by ``(key, bucket)``. The join already clusters rows by
   ``(key, bucket)``, so the window adds no second shuffle.

The bucket column must be ordered consistently with the order columns
(every row of an earlier bucket sorts before every row of a later one).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _carry(df: DataFrame, keys: list[str], bucket: str, agg: Column, combine: str) -> DataFrame:
    """Per (keys, bucket): the combination of ``agg`` over all earlier buckets."""
    per_bucket = df.groupBy(*keys, bucket).agg(agg.alias("__part"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    fn = {"sum": F.sum, "max": F.max}[combine]
    return per_bucket.select(*keys, bucket, fn("__part").over(earlier).alias("__carry"))


def running_sum(
    df: DataFrame,
    keys: list[str],
    bucket: str,
    order: list[str],
    value: Column,
    out: str,
) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the key's rows up to and including
    this one, in ``order``. Null values count as 0."""
    v = F.coalesce(value, F.lit(0)).cast("long")
    staged = df.withColumn("__v", v)
    carry = _carry(staged, keys, bucket, F.sum("__v"), "sum")
    w = (
        Window.partitionBy(*keys, bucket)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        staged.join(carry, [*keys, bucket], "inner")
        .withColumn(out, F.coalesce(F.col("__carry"), F.lit(0)) + F.sum("__v").over(w))
        .drop("__v", "__carry")
    )


def running_max(
    df: DataFrame,
    keys: list[str],
    bucket: str,
    order: str,
    value: Column,
    out: str,
) -> DataFrame:
    """Adds ``out``: the largest ``value`` over the key's rows whose ``order`` is
    at or before this row's (ties included, so tied rows agree)."""
    staged = df.withColumn("__v", value)
    carry = _carry(staged, keys, bucket, F.max("__v"), "max")
    w = (
        Window.partitionBy(*keys, bucket)
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    here = F.max("__v").over(w)
    best = F.when(F.col("__carry").isNull() | (here > F.col("__carry")), here).otherwise(F.col("__carry"))
    return staged.join(carry, [*keys, bucket], "inner").withColumn(out, best).drop("__v", "__carry")


def next_value(
    df: DataFrame,
    keys: list[str],
    bucket: str,
    order: list[str],
    value: str,
    out: str,
) -> DataFrame:
    """Adds ``out``: ``value`` of the key's next row in ``order`` (null for the
    last row). A bucket's last row takes the first row of the next non-empty
    bucket, found over the small per-bucket table."""
    first = F.min(F.struct(*[F.col(c) for c in order], F.col(value).alias("__val")))
    per_bucket = df.groupBy(*keys, bucket).agg(first.alias("__first"))
    later = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(1, Window.unboundedFollowing)
    carry = per_bucket.select(*keys, bucket, F.min("__first").over(later)["__val"].alias("__carry"))
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    return (
        df.join(carry, [*keys, bucket], "inner")
        .withColumn(out, F.coalesce(F.lead(value).over(w), F.col("__carry")))
        .drop("__carry")
    )


def previous_value(
    df: DataFrame,
    keys: list[str],
    bucket: str,
    order: list[str],
    value: str,
    out: str,
) -> DataFrame:
    """Adds ``out``: ``value`` of the key's previous row in ``order`` (null for
    the first row). A bucket's first row takes the last row of the nearest
    earlier non-empty bucket, found over the small per-bucket table."""
    last = F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("__val")))
    per_bucket = df.groupBy(*keys, bucket).agg(last.alias("__last"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, bucket, F.max("__last").over(earlier)["__val"].alias("__carry"))
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    return (
        df.join(carry, [*keys, bucket], "inner")
        .withColumn(out, F.coalesce(F.lag(value).over(w), F.col("__carry")))
        .drop("__carry")
    )


def sequence_numbers(
    df: DataFrame,
    keys: list[str],
    bucket: str,
    order: list[str],
    out: str,
    base: int = 0,
) -> DataFrame:
    """Adds ``out``: dense numbers ``base, base+1, ...`` per key in ``order``
    (the order columns must make rows unique within a key)."""
    numbered = running_sum(df, keys, bucket, order, F.lit(1), "__n")
    return numbered.withColumn(out, F.col("__n") - 1 + F.lit(base)).drop("__n")


def session_starts(
    df: DataFrame,
    keys: list[str],
    bucket: str,
    time: str,
    gap_seconds: int,
    out: str = "session_start",
) -> DataFrame:
    """Adds ``out``: the start time of the activity session each row belongs to.

    Per key, rows in time order form one session until the time to the previous
    row exceeds ``gap_seconds`` (a gap of exactly ``gap_seconds`` continues the
    session). Sessions have no maximum length. The previous row of a bucket's
    first row is the latest row of the earlier buckets; the session start is the
    latest session-opening time at or before the row.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    micros = F.unix_micros(F.col(time))
    staged = df.withColumn("__t", micros)
    last_before = _carry(staged, keys, bucket, F.max("__t"), "max")
    w = Window.partitionBy(*keys, bucket).orderBy("__t")
    with_prev = staged.join(last_before, [*keys, bucket], "inner").withColumn(
        "__prev", F.coalesce(F.lag("__t").over(w), F.col("__carry"))
    )
    opens = with_prev.withColumn(
        "__open",
        F.when(F.col("__prev").isNull() | ((F.col("__t") - F.col("__prev")) > gap), F.col("__t")),
    ).drop("__carry", "__prev")
    opened_before = _carry(opens, keys, bucket, F.max("__open"), "max")
    # A range frame takes in every row at the same time, so rows tied with a
    # session-opening row see it whatever order the tie is read in.
    running = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        opens.join(opened_before, [*keys, bucket], "inner")
        .withColumn(
            out,
            F.timestamp_micros(F.coalesce(F.max("__open").over(running), F.col("__carry"))),
        )
        .drop("__t", "__open", "__carry")
    )
