"""Revenue kept up to date while orders arrive, against the whole log at once."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import rows_of_spark
from logweave.plans import orders
from logweave.schemas import TABLES
from logweave.streaming import deliveries, totals
from test_streaming import publish, stream_folder

CHANGELOGS = ["product_changelog", "customer_changelog"]


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_updates_in_time_order_equal_those_of_the_whole_log(spark, request, scale):
    src = request.getfixturevalue(scale)
    folder, parts = stream_folder(src, "order_created", CHANGELOGS, in_time_order=True)
    publish(parts[:2])
    totals.revenue_updates_stream_job(spark, folder, max_files=1)
    publish(parts[2:])
    updates = totals.revenue_updates_stream_job(spark, folder, max_files=1)
    expected = orders.revenue_changelog_job(spark, src)
    if scale == "sf0001":  # without records of equal time in different batches
        assert rows_of_spark(updates.select(*expected.columns)) == rows_of_spark(expected)
    assert updates.count() == expected.count()


def test_updates_in_any_order_add_up(spark, odd):
    folder, parts = stream_folder(odd, "order_created", CHANGELOGS)
    publish(parts[:1])
    totals.revenue_updates_stream_job(spark, folder)
    publish(parts[1:])
    found = totals.revenue_updates_stream_job(spark, folder, max_files=2).collect()
    again = totals.revenue_updates_stream_job(spark, folder).collect()
    assert len(found) == len(again) == len({(r.order_partition, r.order_offset) for r in found})
    by_customer = defaultdict(list)
    for r in found:
        by_customer[r.id].append((r.update_no, r.order_revenue, r.revenue, r.name))
    last = set()
    for customer, updates in by_customer.items():
        total = 0
        for i, (number, earned, revenue, name) in enumerate(sorted(updates), 1):
            total += earned
            assert (number, revenue) == (i, total)
        last.add((customer, name, total))
    assert last == {tuple(r) for r in orders.customer_revenue_query(spark, odd).collect()}


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_sessions_equal_those_of_the_whole_log(spark, request, scale):
    src = request.getfixturevalue(scale)
    folder, parts = stream_folder(src, "order_created", ["product_changelog"])
    publish(parts[:2])
    totals.revenue_session_stream_job(spark, folder, max_files=1)
    publish(parts[2:])
    sessions = totals.revenue_session_stream_job(spark, folder, max_files=1)
    assert rows_of_spark(sessions) == rows_of_spark(orders.session_revenue_job(spark, src))


def test_a_late_order_joins_two_sessions(spark):
    minute = lambda m, customer=1: (customer, m * 60_000, 10)
    empty = spark.createDataFrame([], totals.SESSIONS)
    schema = "customerId long, createdMs long, revenue long"
    first = totals.session_changes(spark.createDataFrame([minute(0), minute(45), minute(0, 2)], schema), empty, 0)
    assert {(r.customerId, r.first, r.orders) for r in first.collect()} == {(1, 0, 1), (1, 2_700_000, 1), (2, 0, 1)}
    second = totals.session_changes(spark.createDataFrame([minute(30)], schema), totals.newest_sessions(first), 1)
    assert {tuple(r) for r in second.collect()} == {(1, 0, 2_700_000, 3, 30, 1), (1, 2_700_000, None, None, None, 1)}
    kept = totals.newest_sessions(first.union(second)).where("orders IS NOT NULL")
    assert {(r.customerId, r.first, r.orders) for r in kept.collect()} == {(1, 0, 3), (2, 0, 1)}


def test_positions_are_remembered_as_ranges(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "read")
    schema = TABLES["order_created"]
    row = lambda offset: (0, offset, *[None] * (len(schema) - 2))
    batches = [range(0, 2_000), [5, 7, *range(1_990, 3_000)], [4_000], range(2_990, 4_001)]
    seen: set[int] = set()
    for i, offsets in enumerate(batches):
        batch = spark.createDataFrame([row(o) for o in offsets] * 2, schema)
        for _ in range(2):  # the second time is a replay
            found = deliveries.first_deliveries(batch, path, i, where=F.col("offset") != 999)
            assert sorted(r.offset for r in found.collect()) == sorted(set(offsets) - seen - {999})
        seen |= set(offsets)
    ranges = [[tuple(r) for r in deliveries.read_ranges(spark, path, schema[:1], i).collect()] for i in range(4)]
    assert ranges[0] == [(0, 0, 1_999)] and ranges[1] == [(0, 0, 2_999)] and ranges[3] == [(0, 0, 4_000)]
    assert sorted(ranges[2]) == [(0, 0, 2_999), (0, 4_000, 4_000)]
