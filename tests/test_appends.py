"""Logs that grow by whole appends, and the jobs that append. Records are made up."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from helpers import rows_of_spark
from logweave.operators.ranges import BLOCK
from logweave.plans import connect, replays
from logweave.schemas import ORDER_DDL
from logweave.sources.appends import append_records, log_of, log_parts, read_log
from logweave.sources.tables import read_table
from logweave.streaming import replay
from test_streaming import publish, stream_folder

SCHEMA = "partition INT, offset BIGINT, seq BIGINT"


def append(spark, log: str, run: str, first: int, rows: int, fail: bool = False):
    seq = F.when(F.lit(fail) & (F.col("id") == first + rows - 1), F.raise_error(F.lit("made to fail")).cast("long")).otherwise(F.col("id"))
    records = spark.range(first, first + rows).select((F.col("id") % 3).cast("int").alias("partition"), seq.alias("seq"))
    return append_records(records, log, run, ["seq"], F.floor(F.col("seq") / BLOCK))


def test_appends_leave_no_gaps_and_count_once(spark):
    log = f"made.up.{uuid.uuid4().hex}"
    assert append(spark, log, "one", 0, 10).count() == 10
    with pytest.raises(Exception, match="made to fail"):
        append(spark, log, "two", 10, 5, fail=True).count()
    assert read_log(spark, log, SCHEMA).count() == 10
    added = append(spark, log, "two", 10, 5)
    again = append(spark, log, "two", 10, 5)
    assert rows_of_spark(added) == rows_of_spark(again)
    rows = sorted((r.seq, r.partition, r.offset) for r in read_log(spark, log, SCHEMA).collect())
    assert rows == [(i, i % 3, i // 3) for i in range(15)]


def test_generated_technologists_extend_the_log(spark, sf0001):
    before = read_table(spark, sf0001, "people_log")
    first = connect.technologist_generate_job(spark, sf0001, seed=1, run="one" + uuid.uuid4().hex).count()
    connect.technologist_generate_job(spark, sf0001, seed=2)
    log = read_log(spark, log_of(sf0001, "people_log"), "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY").where("topic = 'technologists'")
    parts = log_parts(spark, log_of(sf0001, "people_log"))
    old = before.where("topic = 'technologists'")
    assert log.count() == old.count() + (len(parts) - 1) * first
    ends = lambda df: {r[0]: r[1:] for r in df.groupBy("partition").agg(F.max("offset"), F.count_distinct("offset")).collect()}
    was, now = ends(old), ends(log)
    assert all(last - was.get(p, (-1, 0))[0] == n - was.get(p, (-1, 0))[1] for p, (last, n) in now.items())


def test_sent_again_orders_are_found(spark, odd):
    sent = replays.order_redrive_job(spark, odd)
    assert sent.count() > 0 and rows_of_spark(replays.order_redrive_job(spark, odd)) == rows_of_spark(sent)
    log = read_log(spark, log_of(odd, "order_created"), ORDER_DDL)
    assert log.count() == read_table(spark, odd, "order_created").count() + sent.count()
    changelogs = [read_table(spark, odd, f"{t}_changelog") for t in ("product", "customer")]
    assert replays.dropped_orders(log, *changelogs).isEmpty()


def test_replay_resumes_at_fixed_offsets(spark, odd):
    folder, parts = stream_folder(odd, "order_created", ["consumer_offsets"])
    whole = replay.order_reprocess_job(spark, odd)
    publish(parts)
    table = spark.read.parquet(*parts)
    table.coalesce(1).write.parquet(f"{folder}/order_created.parquet")
    assert rows_of_spark(replay.order_reprocess_job(spark, folder, max_files=1)) == rows_of_spark(whole)
    assert rows_of_spark(replay.order_reprocess_job(spark, folder)) == rows_of_spark(whole)
