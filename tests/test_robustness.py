"""Tables in part files, bytes that are not UTF-8, values that are nearly JSON, and logs
with thousands of partitions. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from logweave.functions.avro import AvroField, decode_record, schema_tagged_value
from logweave.plans import orders
from logweave.plans.connect import console_people
from logweave.plans.logs import replay_orders
from logweave.schemas import TABLES
from logweave.sources.people import is_json_object, key_text
from logweave.sources.tables import read_table, read_table_stream
from logweave.streaming import revenue

START = dt.datetime(2026, 3, 2)


def order(i: int, created_hours: float = 0.0, appended_hours: float = 0.0) -> tuple:
    created = (START + dt.timedelta(hours=created_hours)).replace(tzinfo=dt.timezone.utc)
    return (0, i, START + dt.timedelta(hours=appended_hours), i, 1, 1, 1, int(created.timestamp() * 1000), False)


def folder_of_parts(spark, source: str, names: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in names:
        read_table(spark, source, name).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_streams_read_folders_of_part_files(spark, sf0001):
    parts = folder_of_parts(spark, sf0001, ["order_created", "product_changelog"])
    expected = orders.flow_metrics_job(spark, sf0001).collect()
    assert revenue.flow_metrics_stream_job(spark, parts, max_files=1).collect() == expected
    assert expected[0]["rows"] == read_table(spark, sf0001, "order_created").count()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table_stream(spark, parts, "people_log")


def test_orders_that_arrive_long_after_their_creation_are_kept(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part, rows in enumerate([[order(1, 40, 40)], [order(2, 41, 41)], [order(3, 10, 42), order(3, 10, 42)]]):
        frame = spark.createDataFrame(rows, TABLES["order_created"])
        frame.coalesce(1).write.parquet(os.path.join(folder, f"order_created-{part}.parquet"))
    out = revenue.order_dedupe_stream_job(spark, folder, max_files=1)
    assert sorted(r.id for r in out.collect()) == [1, 2, 3]


def test_orders_appended_long_before_the_newest_ones_are_kept(spark):
    """Files cut by partition: a later one holds orders, and copies, appended days earlier."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part, rows in enumerate([[order(1, 40, 40), order(2, 90, 90)], [order(3, 100, 100)], [order(4, 41, 41), order(1, 40, 42), order(3, 100, 101)]]):
        frame = spark.createDataFrame(rows, TABLES["order_created"])
        frame.coalesce(1).write.parquet(os.path.join(folder, f"order_created-{part}.parquet"))
    out = revenue.order_dedupe_stream_job(spark, folder, max_files=1)
    assert sorted(r.id for r in out.collect()) == [1, 2, 3, 4]


def test_only_one_json_object_counts(spark):
    good = ['{"id":"1"}', ' {"a":{"b":[1,2]}}\n', "{}"]
    bad = ["{'id':'1'}", '{"id":NaN}', '{"id":"1"} junk', '{"id":"1"}{"id":"2"}', '{"a":1},{"b":2}', '{"a":1},"b":{"c":1}', "[1]", "1", "", "{bad"]
    rows = spark.createDataFrame([(x.encode(),) for x in good + bad] + [(b'{"id":"\xff"}',)], "value binary")
    found = rows.select(F.col("value"), is_json_object(F.col("value")).alias("ok")).collect()
    assert [bytes(r.value).decode() for r in found if r.ok] == good


def test_keys_and_avro_fields_that_are_not_utf8(spark):
    rows = spark.createDataFrame([(b"caf\xc3\xa9", "ab"), (b"\xff\xfe", "xy"), (None, None)], "key binary, name string")
    assert [r[0] for r in rows.select(key_text(F.col("key"))).collect()] == ["café", "��", None]
    field = AvroField("name")
    value = schema_tagged_value(1, [field], [F.col("name")])
    broken = F.expr("CASE WHEN name = 'xy' THEN concat(substring(v, 1, 6), X'FFFE') ELSE v END")
    values = rows.where("name IS NOT NULL").withColumn("v", value).select("name", broken.alias("v"))
    out = {r.name: (r.p_ok, r.p_name) for r in decode_record(values, "v", [field], "p_").collect()}
    assert out == {"ab": (True, "ab"), "xy": (False, None)}


def test_replay_of_five_thousand_partitions(spark):
    log = spark.range(15_000).select(
        (F.col("id") % 5000).cast("int").alias("partition"),
        F.floor(F.col("id") / 5000).alias("offset"),
        F.lit(START).alias("timestamp"),
        "id",
        *[F.lit(1).cast("long").alias(c) for c in ("customerId", "productId")],
        F.lit(1).alias("productQty"),
        F.lit(0).cast("long").alias("createdMs"),
        F.lit(False).alias("valid"),
    )
    commits = spark.range(5000).select(
        F.lit("revenue").alias("group"),
        F.lit("order.created").alias("topic"),
        F.col("id").cast("int").alias("partition"),
        (1 + F.col("id") % 2).alias("offset"),
        F.lit(START).alias("committed_at"),
    )
    assert replay_orders(log, commits, "revenue").count() == 2500 * 2 + 2500


def test_json_values_keep_their_spelling(spark):
    # Values made up for the test, each with the id that it should give.
    cases = [
        ('{"id": 1.50, "name": "a 2.50", "title": "t"}', "1.50"),
        ('{"name": "quote \\" 3.0", "id": -1E+3, "title": 2.0}', "-1E+3"),
        ('{"id": "1.50 ", "n": 7.10}', "1.50 "),
        ('{"id": 12345678901234567890.10}', "12345678901234567890.10"),
        ('{"id": {"a": 1}, "n": 2.0}', '{"a":1}'),
        ('{"id": true, "n": 2.0}', "true"),
        ('{"id": null, "n": 2.0}', None),
        ('{"id": 01.5}', None),
        ('{"n": 2.0, "id": 5, "long": "' + "x\\\\1" * 50_000 + '"}', "5"),
        ("1.50", None),
        ("", None),
    ]
    rows = spark.createDataFrame([(i, "k", text) for i, (text, _) in enumerate(cases)], "line_no int, key string, value string")
    found = {r.line_no: r for r in console_people(rows).collect()}
    assert [found[i].id for i in range(len(cases))] == [expected for _, expected in cases]
    assert (found[0].name, found[1].name, found[1].title) == ("a 2.50", 'quote " 3.0', "2.0")
