"""A span of the order log processed again, as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.offsets import committed_offsets
from logweave.operators.records import ORDER_COLUMNS
from logweave.schemas import ORDER_DDL
from logweave.sources.sinks import read_batches, write_batch
from logweave.sources.tables import read_table, read_table_stream
from logweave.streaming.common import checkpoint_path, output_path, run_until_caught_up
from logweave.streaming.deliveries import first_deliveries

SINCE = "2026-03-05T12:00:00Z"
GROUP, TOPIC = "revenue-service", "order.created"
SPAN_DDL = "partition INT, start BIGINT, end BIGINT"


def read_since(orders: DataFrame, commits: DataFrame, group: str, topic: str, since: str) -> DataFrame:
    """Per partition, the offsets of what a group has read since a moment: from ``start``,
    the first record appended then or later, up to the group's position ``end``."""
    starts = orders.where(F.col("timestamp") >= F.to_timestamp(F.lit(since))).groupBy("partition").agg(F.min("offset").alias("start"))
    ends = committed_offsets(commits.where((F.col("group") == group) & (F.col("topic") == topic)))
    return starts.join(ends.select("partition", F.col("offset").alias("end")), "partition").where("end > start")


def replay_stream(stream: DataFrame, spans: DataFrame) -> DataFrame:
    """The records of a log stream from ``start`` up to but not including ``end`` of their
    partition. A span for each partition is little, so spans are broadcast; the lowest start
    and the highest end also let the scan skip files."""
    lowest, highest = spans.agg(F.min("start"), F.max("end")).first()
    near = stream.where((F.col("offset") >= (lowest or 0)) & (F.col("offset") < (highest or 0)))
    within = (F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("end"))
    return near.join(F.broadcast(spans), "partition").where(within).drop("start", "end")


def order_reprocess_job(spark: SparkSession, tables_dir: str, max_files: int | None = None, since: str = SINCE) -> DataFrame:
    """Read again what the revenue service has read since a moment. Start and end are fixed
    and stored before the first batch, so that later commits and restarts don't move them."""
    name = f"order_reprocess_{since}"
    path, read, spans = (output_path(spark, name + part, tables_dir) for part in ("", "_read", "_spans"))
    orders, commits = read_table(spark, tables_dir, "order_created"), read_table(spark, tables_dir, "consumer_offsets")
    read_since(orders, commits, GROUP, TOPIC, since).write.mode("ignore").parquet(spans)
    fixed = spark.read.schema(SPAN_DDL).parquet(spans)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(first_deliveries(batch, read, batch_id), path, batch_id)

    stream = replay_stream(read_table_stream(spark, tables_dir, "order_created", max_files), fixed)
    run_until_caught_up(stream.writeStream.foreachBatch(process), checkpoint_path(spark, name, tables_dir))
    return read_batches(spark, path, ORDER_DDL).select(*ORDER_COLUMNS)
