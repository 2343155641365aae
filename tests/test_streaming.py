"""Streaming jobs equal their batch counterparts across batch splits, a stop
and a restart, with redelivered copies landing in different batches."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from helpers import rows_of_spark
from logweave.functions.draw import is_valid_order
from logweave.plans import changelogs, orders
from logweave.schemas import TABLES
from logweave.streaming import people as people_stream
from logweave.streaming import revenue, tables

PARTS = 4


def split_table(
    src_dir: str, name: str, dst_dir: str, parts: int = PARTS, in_time_order: bool = False
) -> list[str]:
    """Write the table as ``parts`` files. By default rows are dealt
    round-robin, so copies of one record usually land in different files; with
    ``in_time_order`` the files hold consecutive ranges of append time, as a
    log delivers them. Returns the file paths."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if in_time_order:
        table = table.sort_by("timestamp")
    idx = list(range(table.num_rows))
    size = -(-len(idx) // parts)
    paths = []
    for p in range(parts):
        if in_time_order:
            chunk = table.slice(p * size, size)
        else:
            chunk = table.take([i for i in idx if i % parts == p])
        path = os.path.join(dst_dir, f"{name}-part{p}.parquet")
        pq.write_table(chunk, path + ".tmp")
        paths.append(path)
    return paths


def publish(paths: list[str]) -> None:
    """Make split files visible to the stream (a rename, so no partial file is read)."""
    for path in paths:
        os.replace(path + ".tmp", path)


def stream_folder(
    src_dir: str, split: str, keep: list[str], in_time_order: bool = False
) -> tuple[str, list[str]]:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in keep:
        shutil.copy(os.path.join(src_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder, split_table(src_dir, split, folder, in_time_order=in_time_order)


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_customer_revenue_stream_equals_batch_after_restart(spark, request, scale):
    src = request.getfixturevalue(scale)
    folder, parts = stream_folder(src, "order_created", ["product_changelog", "customer_changelog"])
    publish(parts[:2])
    revenue.customer_revenue_stream_job(spark, folder, max_files=1)
    publish(parts[2:])
    result = revenue.customer_revenue_stream_job(spark, folder, max_files=1)
    expected = orders.customer_revenue_query(spark, src)
    assert rows_of_spark(result) == rows_of_spark(expected)


def test_order_validation_stream_equals_batch(spark, sf0001):
    folder, parts = stream_folder(sf0001, "order_created", [])
    publish(parts[:1])
    revenue.order_validation_stream_job(spark, folder, max_files=1)
    publish(parts[1:])
    result = revenue.order_validation_stream_job(spark, folder, max_files=2)
    expected = orders.validate_orders(
        spark.read.parquet(os.path.join(sf0001, "order_created.parquet")).dropDuplicates(["partition", "offset"])
    )
    assert rows_of_spark(result) == rows_of_spark(expected.select(*result.columns))


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_product_table_stream_equals_snapshot(spark, request, scale):
    src = request.getfixturevalue(scale)
    folder, parts = stream_folder(src, "product_changelog", [])
    publish(parts[:3])
    tables.product_table_stream_job(spark, folder, max_files=1)
    publish(parts[3:])
    result = tables.product_table_stream_job(spark, folder, max_files=1)
    assert rows_of_spark(result) == rows_of_spark(changelogs.product_snapshot_job(spark, src))


def test_live_lookup_prices_at_current_tables(spark, sf0001):
    """With tables that no longer change, live lookups price every order at the
    final product table: the latest-prices revenue."""
    folder, parts = stream_folder(sf0001, "order_created", ["product_changelog", "customer_changelog"])
    publish(parts[:2])
    revenue.live_lookup_job(spark, folder, max_files=1)
    publish(parts[2:])
    result = revenue.live_lookup_job(spark, folder, max_files=1)
    expected = orders.latest_prices_job(spark, sf0001)
    assert rows_of_spark(result) == rows_of_spark(expected)


def test_live_lookup_follows_changing_tables(spark):
    """Prices, names and customers that change between batches (all made up)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    at = lambda n: dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=n)

    def write(table: str, rows: list[tuple]) -> None:
        spark.createDataFrame(rows, TABLES[table]).coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet"), mode="append")

    def record(table: str, **given) -> tuple:
        return tuple(given.get(field.name) for field in TABLES[table])

    valid = [r.id for r in spark.range(1000).filter(is_valid_order("id")).limit(3).collect()]
    order = lambda i, customer: record("order_created", partition=0, offset=i, timestamp=at(i), id=valid[i], customerId=customer, productId=1, productQty=1, createdMs=0)
    change = lambda table, key, offset, **value: record(table, key=key, offset=offset, partition=0, timestamp=at(offset), value=value or None)
    write("product_changelog", [change("product_changelog", 1, 0, name="pen", price=10)])
    write("customer_changelog", [change("customer_changelog", k, k, name=n) for k, n in ((1, "Ada"), (2, "Bo"))])
    write("order_created", [order(0, 1), order(1, 2)])
    first = revenue.live_lookup_job(spark, folder)
    assert {tuple(r) for r in first.collect()} == {(1, "Ada", 10), (2, "Bo", 10)}
    write("product_changelog", [change("product_changelog", 1, 1, name="pen", price=25)])
    write("customer_changelog", [change("customer_changelog", 1, 3, name="Eve")])
    write("order_created", [order(2, 1)])
    second = revenue.live_lookup_job(spark, folder)
    assert {tuple(r) for r in second.collect()} == {(1, "Eve", 35), (2, "Bo", 10)}


@pytest.mark.parametrize("full_every", [2, 3])
def test_stored_changes_merge_and_replay(spark, monkeypatch, full_every):
    from logweave.operators.changelog import latest_per_key

    monkeypatch.setattr(tables, "FULL_EVERY", full_every)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")
    expected: dict[int, int] = {}
    for batch in range(7):
        rows = [(key, batch) for key in range(batch, batch + 3)]
        expected |= dict(rows)
        changes = spark.createDataFrame(rows, "key long, offset long")
        for _ in range(2):  # the second time is a replay
            tables.store_changes(changes, path, batch, latest_per_key)
        stored = tables.stored_table(spark, path, changes.schema, latest_per_key)
        assert {r.key: r.offset for r in stored.collect()} == expected


def test_people_consumers_resume_without_loss_or_repeats(spark, odd):
    folder, parts = stream_folder(odd, "people_log", [])
    publish(parts[:1])
    people_stream.json_consume_job(spark, folder, max_files=1)
    people_stream.avro_consume_job(spark, folder, max_files=1)
    publish(parts[1:])
    json_rows = people_stream.json_consume_job(spark, folder, max_files=1)
    avro_rows = people_stream.avro_consume_job(spark, folder, max_files=1)
    once = people_stream.json_consume_job(spark, odd)
    assert rows_of_spark(json_rows) == rows_of_spark(once)
    assert rows_of_spark(avro_rows) == rows_of_spark(people_stream.avro_consume_job(spark, odd))
    keys = json_rows.groupBy("topic", "partition", "offset").count()
    assert keys.filter("count > 1").count() == 0


def test_flow_metrics_per_batch_add_up_to_the_batch_totals(spark, odd):
    folder, parts = stream_folder(odd, "order_created", ["product_changelog"])
    publish(parts[:2])
    revenue.flow_metrics_stream_job(spark, folder, max_files=1)
    publish(parts[2:])
    streamed = revenue.flow_metrics_stream_job(spark, folder, max_files=1)
    again = revenue.flow_metrics_stream_job(spark, folder, max_files=1)
    expected = orders.flow_metrics_job(spark, odd)
    assert rows_of_spark(streamed) == rows_of_spark(expected)
    assert rows_of_spark(again) == rows_of_spark(expected)


def test_watermarked_windows_are_a_subset_of_batch_windows(spark, sf0001):
    """Closing windows at the watermark may drop late orders and hold back the
    last windows, but never invents revenue."""
    folder, parts = stream_folder(sf0001, "order_created", ["product_changelog"], in_time_order=True)
    publish(parts)
    streamed = {
        (r.customerId, r.window_start): r.revenue
        for r in revenue.watermarked_tumbling_job(spark, folder, max_files=1).collect()
    }
    batch = {
        (r.customerId, r.window_start): r.revenue
        for r in orders.tumbling_revenue_job(spark, sf0001).collect()
    }
    assert streamed
    assert set(streamed) <= set(batch)
    assert all(v <= batch[k] for k, v in streamed.items())


def test_bounded_dedupe_keeps_every_identity_once(spark, odd):
    """Delivered in time order, every order is at most hours late, well inside
    the de-duplication horizon: each identity comes out exactly once."""
    from logweave.plans import order_reports

    folder, parts = stream_folder(odd, "order_created", [], in_time_order=True)
    publish(parts)
    streamed = revenue.order_dedupe_stream_job(spark, folder, max_files=1)
    identity = ["id", "customerId", "productId", "productQty", "createdMs"]
    got = rows_of_spark(streamed.select(*identity))
    assert got == rows_of_spark(order_reports.dedupe_orders_job(spark, odd).select(*identity))


def test_bounded_dedupe_does_not_depend_on_the_batches(spark):
    """Copies 20 hours apart each, and one 30 hours after the last (all made up)."""
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    hours = [0, 20, 40, 70, 71, 130]
    order = {"customerId": 1, "productId": 1, "productQty": 1, "createdMs": 0, "partition": 0, "valid": False}
    schema = TABLES["order_created"]
    rows = [(h, {**order, "id": i, "offset": 10 * h + i, "timestamp": start + dt.timedelta(hours=h)}) for h in hours for i in range(2)]
    found = []
    for batches in ([hours], [[h] for h in hours], [hours[:3], hours[3:]]):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for batch in batches:  # files are read in the order in which they were written
            part = [tuple(r[f.name] for f in schema) for h, r in rows if h in batch]
            spark.createDataFrame(part, schema).coalesce(1).write.parquet(os.path.join(folder, "order_created.parquet"), mode="append")
        out = revenue.order_dedupe_stream_job(spark, folder, max_files=1)
        found.append(sorted(r.offset for r in out.collect()))
    assert found == [[0, 1, 700, 701, 1300, 1301]] * 3


def test_a_stream_reads_no_other_table(spark, sf0001):
    from logweave.sources.tables import read_table, read_table_stream

    folder, parts = stream_folder(sf0001, "people_log", [])
    publish(parts)
    shutil.copy(os.path.join(sf0001, "people_log.parquet"), os.path.join(folder, "people_log_old.parquet"))
    seen = []
    query = read_table_stream(spark, folder, "people_log").writeStream.foreachBatch(lambda b, i: seen.append(b.count()))
    query.option("checkpointLocation", tempfile.mkdtemp(prefix="run-", dir="/tmp")).trigger(availableNow=True).start().awaitTermination()
    assert sum(seen) == read_table(spark, sf0001, "people_log").count()


def test_streaming_sessions_match_batch_sessions(spark, sf0001):
    """On a stream, sessions come from Spark's session_window; with every
    session closed they equal the batch two-level result."""
    from pyspark.sql import functions as F

    from logweave.operators.streams import window_session
    from logweave.sources.tables import read_table_stream

    folder, parts = stream_folder(sf0001, "order_created", [], in_time_order=True)
    publish(parts)
    aggs = [F.count(F.lit(1)).alias("orders")]
    stream = read_table_stream(spark, folder, "order_created", 1).withColumn(
        "t", F.timestamp_millis("createdMs")
    )
    sessions = window_session(stream, "t", 1800, ["customerId"], aggs, watermark="1 day")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = os.path.join(scratch, "sessions")
    query = (
        sessions.writeStream.outputMode("complete")
        .foreachBatch(lambda b, i: b.write.mode("overwrite").parquet(out))
        .option("checkpointLocation", os.path.join(scratch, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    streamed = spark.read.parquet(out).select("customerId", "window_start", "orders")
    batch_src = spark.read.parquet(os.path.join(sf0001, "order_created.parquet")).withColumn(
        "t", F.timestamp_millis("createdMs")
    )
    batch = window_session(batch_src, "t", 1800, ["customerId"], aggs).select("customerId", "window_start", "orders")
    assert rows_of_spark(streamed) == rows_of_spark(batch)


def test_log_scan_decodes_keys(spark, sf0001):
    from logweave.sources.logs import log_scan

    people = log_scan(spark, os.path.join(sf0001, "people_log.parquet"), key_type="string")
    assert dict(people.dtypes)["key"] == "string"
    raw = spark.read.parquet(os.path.join(sf0001, "people_log.parquet"))
    assert people.count() == raw.count()
