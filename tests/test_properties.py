"""Properties on generated data: the two-level ordered scans equal a plain
sequential scan for any bucket width and any skew, and results do not depend
on how many shuffle partitions a job runs with."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import rows_of_spark
from logweave.operators.ordered import next_value, previous_value, running_sum, session_starts
from logweave.plans import orders

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

events = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(0, 5000), st.integers(-50, 50)),
    min_size=1,
    max_size=120,
)


@settings(max_examples=6, deadline=None)
@given(events, st.sampled_from([1, 7, 60, 600, 100000]))
def test_two_level_scans_equal_sequential(spark, rows, bucket_seconds):
    data = [(k, BASE + dt.timedelta(seconds=s), v, i) for i, (k, s, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k bigint, t timestamp, v bigint, seq bigint").withColumn(
        "b", F.floor(F.unix_seconds("t") / bucket_seconds)
    )
    order = ["t", "seq"]
    got = {r.seq: (r.total, r.nxt, r.prv) for r in (
        previous_value(
            next_value(running_sum(df, ["k"], "b", order, F.col("v"), "total"), ["k"], "b", order, "seq", "nxt"),
            ["k"], "b", order, "seq", "prv",
        ).collect()
    )}
    by_key = defaultdict(list)
    for k, t, v, i in data:
        by_key[k].append((t, i, v))
    for items in by_key.values():
        items.sort()
        total = 0
        for pos, (t, i, v) in enumerate(items):
            total += v
            nxt = items[pos + 1][1] if pos + 1 < len(items) else None
            prv = items[pos - 1][1] if pos > 0 else None
            assert got[i] == (total, nxt, prv)

    sessions = session_starts(df, ["k"], "b", "t", 300, "s").collect()
    starts = {r.seq: r.s.replace(tzinfo=None) for r in sessions}
    for items in by_key.values():
        start = prev = None
        for t, i, _ in items:
            naive = t.replace(tzinfo=None)
            if prev is None or (naive - prev).total_seconds() > 300:
                start = naive
            assert starts[i] == start
            prev = naive


def test_flagship_does_not_depend_on_partitioning(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of_spark(orders.customer_revenue_query(spark, odd))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of_spark(orders.customer_revenue_query(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_running_sum_matches_window_on_ties(spark):
    rows = [(1, BASE, 5, 0), (1, BASE, 7, 1), (1, BASE + dt.timedelta(seconds=1), 1, 2)]
    df = spark.createDataFrame(rows, "k bigint, t timestamp, v bigint, seq bigint").withColumn("b", F.lit(0))
    got = running_sum(df, ["k"], "b", ["t", "seq"], F.col("v"), "r")
    w = Window.partitionBy("k").orderBy("t", "seq").rowsBetween(Window.unboundedPreceding, 0)
    plain = df.withColumn("r", F.sum("v").over(w))
    assert rows_of_spark(got.select("seq", "r")) == rows_of_spark(plain.select("seq", "r"))
