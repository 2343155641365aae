"""The number of tasks follows the number of rows, whatever the session's default is."""

from __future__ import annotations

import os
import tempfile

import pytest

from logweave.operators import spread as spreading
from logweave.plans import orders
from logweave.sources.tables import read_table
from logweave.streaming import deliveries


@pytest.fixture
def small_tasks(spark, monkeypatch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 1_000)
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_hopping_windows(spark, sf0001, small_tasks):
    log, products = (read_table(spark, sf0001, name) for name in ("order_created", "product_changelog"))
    windows = orders.revenue_windows(log, products, "1 hour", "10 minutes")
    assert windows.rdd.getNumPartitions() == -(-6 * log.count() // 1_000)


def test_first_deliveries(spark, sf0001, small_tasks):
    log = read_table(spark, sf0001, "order_created")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "read")
    records = deliveries.first_deliveries(log, path, 0)
    assert records.rdd.getNumPartitions() == -(-log.count() // 1_000)
    assert records.count() == log.select("partition", "offset").distinct().count()
