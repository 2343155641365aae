"""Operator paths and laws: the bucketed as-of join equals the broadcast one,
two-level ordered scans equal plain windows, compaction and snapshot laws,
approximate reports within their error bounds, and the flagship's plan."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import brute
from helpers import rows_of_spark
from logweave.operators.asof import asof_lookup
from logweave.operators.changelog import table_snapshot
from logweave.operators import partitioning
from logweave.operators.maintenance import log_compact
from logweave.operators.ordered import running_sum, session_starts
from logweave.plans import changelogs, connect, logs, order_reports, orders
from logweave.sources.tables import read_table


def _orders(spark, folder):
    return read_table(spark, folder, "order_created")


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_bucketed_asof_equals_broadcast(spark, request, scale):
    folder = request.getfixturevalue(scale)
    facts = _orders(spark, folder).dropDuplicates(["partition", "offset"])
    products = read_table(spark, folder, "product_changelog")
    small = asof_lookup(facts, products, "productId", how="left")
    large = asof_lookup(facts, products, "productId", how="left", broadcast_limit=0)
    assert rows_of_spark(large) == rows_of_spark(small)
    for joined in (small, large):
        assert "__b" in joined._jdf.queryExecution().optimizedPlan().toString()  # joined on (key, time bucket)


def test_asof_with_one_product_that_changes_all_the_time(spark):
    """30,000 versions of one key, one of another, facts before, between and after them."""
    from logweave.operators.asof import _measured

    second = lambda c: F.timestamp_seconds(F.lit(1_700_000_000) + c)
    versions = spark.range(30_000).select(F.lit(1).cast("long").alias("key"), "id").union(spark.range(1).selectExpr("2L", "30000L"))
    changes = versions.select("key", F.col("id").alias("offset"), F.struct(F.col("id").alias("price")).alias("value"), second(2 * (F.col("id") % 30_000)).alias("timestamp"))
    facts = spark.range(-10, 70_000, 7).select(F.col("id").alias("at"), (1 + F.col("id") % 2).alias("productId"), second(F.col("id")).alias("timestamp"))
    buckets, small = _measured(changes, 2_000_000)
    assert small and changes.groupBy("key", buckets.of(F.col("timestamp"))).count().agg(F.max("count")).first()[0] <= 2
    for limit in (2_000_000, 0):
        found = {r["at"]: r.v_offset for r in asof_lookup(facts, changes, "productId", how="left", broadcast_limit=limit).collect()}
        for at, offset in found.items():
            one = min(at // 2, 29_999) if at >= 0 else None
            assert offset == (one if at % 2 == 0 else 30_000 if at >= 0 else None)
        assert len(found) == facts.count()


def test_running_sum_equals_plain_window(spark, sf0001):
    df = _orders(spark, sf0001).dropDuplicates(["partition", "offset"]).withColumn(
        "b", F.floor(F.unix_seconds("timestamp") / 600)
    )
    order = ["timestamp", "partition", "offset"]
    two_level = running_sum(df, ["customerId"], "b", order, F.col("productQty"), "r")
    w = Window.partitionBy("customerId").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    plain = df.withColumn("r", F.sum(F.col("productQty").cast("long")).over(w))
    cols = ["partition", "offset", "r"]
    assert rows_of_spark(two_level.select(*cols)) == rows_of_spark(plain.select(*cols))


def test_sessions_with_a_hot_key_and_ties(spark):
    """One customer holds a third of the rows; some events tie; gaps of exactly
    the gap length continue a session. Compared with a sequential scan."""
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(600):
        cust = 1 if i % 3 == 0 else 2 + i % 7
        minute = (i * 7) % 997 + (i // 3) * 11
        rows.append((cust, base + dt.timedelta(minutes=minute)))
    rows += [(1, base + dt.timedelta(minutes=5000)), (1, base + dt.timedelta(minutes=5030))]
    rows += [(1, base + dt.timedelta(minutes=5030))]
    df = spark.createDataFrame(rows, "customerId bigint, t timestamp").withColumn(
        "h", F.floor(F.unix_seconds("t") / 3600)
    )
    got = session_starts(df, ["customerId"], "h", "t", 1800)
    got_rows = Counter((r.customerId, r.session_start.replace(tzinfo=None)) for r in got.collect())
    expected = Counter()
    by_cust = defaultdict(list)
    for c, t in rows:
        by_cust[c].append(t.replace(tzinfo=None))
    for c, ts in by_cust.items():
        ts.sort()
        start = prev = None
        for t in ts:
            if prev is None or (t - prev).total_seconds() > 1800:
                start = t
            expected[(c, start)] += 1
            prev = t
    assert got_rows == expected


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_compaction_laws(spark, request, scale):
    folder = request.getfixturevalue(scale)
    for name, keep in (("product_changelog", True), ("customer_changelog", False)):
        log = read_table(spark, folder, name)
        once = log_compact(log, keep_tombstones=keep)
        twice = log_compact(once, keep_tombstones=keep)
        assert rows_of_spark(twice) == rows_of_spark(once)
        assert rows_of_spark(table_snapshot(once)) == rows_of_spark(table_snapshot(log))


def test_snapshot_asof_after_the_end_is_the_snapshot(spark, sf001):
    late = changelogs.product_snapshot_asof_job(spark, sf001, as_of="2100-01-01T00:00:00Z")
    assert rows_of_spark(late) == rows_of_spark(changelogs.product_snapshot_job(spark, sf001))


def test_validation_is_idempotent_and_changelog_ends_at_revenue(spark, sf001):
    validated = orders.order_validation_job(spark, sf001)
    again = orders.validate_orders(validated)
    assert rows_of_spark(again) == rows_of_spark(validated)
    updates = orders.revenue_changelog_job(spark, sf001)
    w = Window.partitionBy("id").orderBy(F.desc("ts"), F.desc("order_partition"), F.desc("order_offset"))
    positions = _orders(spark, sf001).select(
        F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"), F.col("timestamp").alias("ts")
    ).distinct()
    last = (
        updates.join(positions, ["order_partition", "order_offset"])
        .withColumn("rn", F.row_number().over(w))
        .filter("rn = 1")
        .select("id", "name", "revenue")
    )
    assert rows_of_spark(last) == rows_of_spark(orders.customer_revenue_query(spark, sf001))


def test_dead_letters_partition_the_valid_orders(spark, sf001):
    valid = orders.valid_records(_orders(spark, sf001)).count()
    dropped = orders.unmatched_orders_job(spark, sf001).count()
    kept = orders.product_orders_job(spark, sf001)
    live = orders.live_customers(read_table(spark, sf001, "customer_changelog"))
    summed = kept.join(live.withColumnRenamed("id", "customerId"), "customerId").count()
    assert valid == dropped + summed


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_distinct_customers_estimate_within_five_percent(spark, request, scale):
    folder = request.getfixturevalue(scale)
    rows = brute.read_rows(folder, "order_created")
    exact = defaultdict(set)
    for r in rows:
        exact[r["createdMs"] // 3_600_000 * 3_600_000].add(r["customerId"])
    got = order_reports.distinct_customers_per_hour_job(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        hour_ms = int(r.hour_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        n = len(exact[hour_ms])
        assert abs(r.customers - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_quantity_percentiles_within_rank_error(spark, request, scale):
    folder = request.getfixturevalue(scale)
    rows = brute.distinct_positions(brute.read_rows(folder, "order_created"), ("partition", "offset"))
    qty = defaultdict(list)
    for r in rows:
        qty[r["productId"]].append(r["productQty"])
    got = order_reports.quantity_percentiles_job(spark, folder).collect()
    assert {r.productId for r in got} == set(qty)
    for r in got:
        values = sorted(qty[r.productId])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            at_or_below = sum(1 for x in values if x <= v)
            below = sum(1 for x in values if x < v)
            # Some rank the value occupies lies within q*n +/- 0.01*n (rounded outward).
            assert at_or_below >= q * n - 0.01 * n - 1
            assert below <= q * n + 0.01 * n + 1


def test_order_generate_draws_live_keys(spark, sf001):
    generated = connect.order_generate_job(spark, sf001, seed=3)
    rows = generated.collect()
    n = _orders(spark, sf001).dropDuplicates(["partition", "offset"]).count()
    assert len(rows) == n
    assert sorted(r.id for r in rows) == list(range(1, n + 1))
    customers = {r.id for r in orders.live_customers(read_table(spark, sf001, "customer_changelog")).collect()}
    products = {r.productId for r in orders.live_products(read_table(spark, sf001, "product_changelog")).collect()}
    t0 = min(r["createdMs"] for r in brute.read_rows(sf001, "order_created"))
    for r in rows:
        assert r.customerId in customers and r.productId in products
        assert 1 <= r.productQty <= 1000 and r.valid is False
        assert r.createdMs == t0 + 10_000 * ((r.id - 1) // 3)
    per_product = Counter(r.productId for r in rows)
    expected = n / len(products)
    assert max(per_product.values()) < expected + 6 * expected**0.5


def test_flagship_plan(spark, sf001):
    """Two broadcast lookups, no Python evaluation, no cartesian product, and the
    order scan reads only the columns it needs."""
    plan = orders.customer_revenue_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "order_created" in line and "FileScan" in line]
    assert scan and "valid" not in scan[0].split("ReadSchema")[1]


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_lag_history_matches_python(spark, request, scale):
    from logweave.plans import logs

    folder = request.getfixturevalue(scale)
    positions = defaultdict(list)
    for r in brute.read_rows(folder, "order_created"):
        positions[("order.created", r["partition"])].append((r["timestamp"], r["offset"]))
    for r in brute.read_rows(folder, "people_log"):
        positions[(r["topic"], r["partition"])].append((r["timestamp"], r["offset"]))
    expected = set()
    for c in {tuple(sorted(r.items())) for r in brute.read_rows(folder, "consumer_offsets")}:
        c = dict(c)
        seen = [o for t, o in positions.get((c["topic"], c["partition"]), []) if t <= c["committed_at"]]
        end = max(seen) + 1 if seen else 0
        expected.add((c["group"], c["topic"], c["partition"], c["offset"], end, end - c["offset"]))
    got = {
        (r.group, r.topic, r.partition, r.committed, r.end_offset, r.lag)
        for r in logs.consumer_lag_history_job(spark, folder).collect()
    }
    assert got == expected


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_lateness_percentiles_within_rank_error(spark, request, scale):
    folder = request.getfixturevalue(scale)
    rows = brute.distinct_positions(brute.read_rows(folder, "order_created"), ("partition", "offset"))
    late = defaultdict(list)
    for r in rows:
        ms = (r["timestamp"] - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1)
        hour = r["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        late[hour].append(ms - r["createdMs"])
    got = order_reports.lateness_percentiles_job(spark, folder).collect()
    assert {r.hour_start.replace(tzinfo=None) for r in got} == set(late)
    for r in got:
        values = sorted(late[r.hour_start.replace(tzinfo=None)])
        n = len(values)
        assert r.records == n and r.max_ms == values[-1]
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            assert sum(1 for x in values if x <= v) >= q * n - 0.01 * n - 1
            assert sum(1 for x in values if x < v) <= q * n + 0.01 * n + 1


def test_broadcast_guard_checks_rows_and_bytes(spark):
    from logweave.operators.asof import broadcast_if_small, fits_broadcast

    wide = spark.range(50).select(F.col("id"), F.repeat(F.lit("x"), 1000).alias("name"))
    assert fits_broadcast(wide, 100)
    assert not fits_broadcast(wide, 49)
    assert not fits_broadcast(wide, 100, max_bytes=10_000)
    assert not fits_broadcast(wide, 0)
    hinted = broadcast_if_small(wide, 100).join(spark.range(10), "id")
    assert "BroadcastExchange" in hinted._jdf.queryExecution().executedPlan().toString()


def test_asof_with_all_versions_of_a_product_among_many_others(spark, monkeypatch):
    """One product has nearly all versions, in a burst; thousands have one each."""
    from logweave.operators import asof

    second = lambda c: F.timestamp_seconds(F.lit(1_700_000_000) + c)
    busy = spark.range(4_000).select(F.lit(0).cast("long").alias("key"), "id", (F.col("id") / 100).alias("at"))
    quiet = spark.range(1, 5_000).select(F.col("id").alias("key"), F.lit(9_999).cast("long"), (F.col("id") * 50).cast("double"))
    changes = busy.union(quiet).select("key", F.col("id").alias("offset"), F.struct(F.col("id").alias("price")).alias("value"), second(F.col("at")).alias("timestamp"))
    facts = spark.range(2_000).select("id", F.when(F.col("id") % 50 == 0, None).otherwise(0).cast("long").alias("productId"), second(F.col("id") / 40 - 5).alias("timestamp"))
    compared = []
    merged = asof._merged_lookup
    monkeypatch.setattr(asof, "_merged_lookup", lambda *given: compared.append(1) or merged(*given))
    for how in ("left", "inner"):
        found = {r.id: r.v_offset for r in asof_lookup(facts, changes, "productId", how=how).collect()}
        for i in range(2_000):
            offset = min(int((i / 40 - 5) * 100 + 1e-6), 3_999) if i % 50 and i >= 200 else None
            assert found.get(i) == offset, i
        assert len(found) == (2_000 if how == "left" else 1_764)
    assert len(compared) == 2


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_hot_keys_against_exact_counts(spark, request, scale):
    folder = request.getfixturevalue(scale)
    exact = defaultdict(Counter)
    for r in logs.keyed_records(spark, folder).collect():
        exact[r.topic][bytes(r.key)] += 1
    found = {(r.topic, bytes(r.key)): (r.records, r.keyed_records) for r in logs.hot_keys_job(spark, folder).collect()}
    for topic, counts in exact.items():
        n = counts.total()
        for key, count in counts.items():
            assert (topic, key) in found or count < 0.01 * n
    for (topic, key), (records, n) in found.items():
        assert n == exact[topic].total() and exact[topic][key] >= 0.009 * n
        assert abs(records - exact[topic][key]) <= 0.001 * n


def test_hot_keys_among_very_many(spark, monkeypatch):
    """200,000 keys, far more than the sketch keeps; key 7 has 5 % of the records."""
    keys = spark.range(200_000).select(F.when(F.col("id") % 20 == 0, 7).otherwise(F.col("id")).cast("string").cast("binary").alias("key"))
    (hot,) = partitioning.hot_keys(keys.withColumn("topic", F.lit("t"))).collect()
    assert bytes(hot.key) == b"7" and abs(hot.records - 10_001) <= 200
