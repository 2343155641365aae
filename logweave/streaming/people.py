"""Continuous consumers of the people topics.

Each consumer reads the people log as a stream, keeps one record per log
position (see ``logweave.streaming.deliveries``), skips tombstones, writes readable records to its people table and unreadable
ones, with their position, to a quarantine table. Both writes replace only the
batch's own partition, so a batch replayed after a failure is written once;
progress is in the checkpoint, so a restart resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.people import (
    PEOPLE_AVRO_COLUMNS,
    PEOPLE_JSON_COLUMNS,
    decode_avro_people,
    decode_json_people,
    decode_technologists,
    split_readable,
)
from logweave.sources.sinks import read_batches, write_batch
from logweave.sources.tables import read_table_stream
from logweave.streaming.common import checkpoint_path, output_path, run_until_caught_up
from logweave.streaming.deliveries import PEOPLE_LOG, first_deliveries

JSON_TOPICS = ["people.basic.python", "people.basic.java"]
AVRO_TOPICS = ["people.avro.python", "people.avro.java"]

JSON_PEOPLE_DDL = (
    "topic STRING, partition INT, offset BIGINT, key STRING, id STRING, name STRING, "
    "title STRING, missing STRING"
)
AVRO_PEOPLE_DDL = (
    "topic STRING, partition INT, offset BIGINT, key STRING, schema_id INT, "
    "first_name STRING, last_name STRING, title STRING"
)
QUARANTINE_DDL = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, raw_key BINARY, "
    "value BINARY, reason STRING"
)


def consume(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    topics: list[str],
    decode: Callable[[DataFrame], DataFrame],
    columns: list[str],
    people_ddl: str,
    max_files: int | None = None,
) -> DataFrame:
    """Run a people consumer until it has caught up; returns its people table."""
    stream = read_table_stream(spark, tables_dir, "people_log", max_files)
    records = stream.filter(F.col("topic").isin(*topics))
    people_path = output_path(spark, name, tables_dir)
    quarantine_path = output_path(spark, name + "_quarantine", tables_dir)
    read_path = output_path(spark, name + "_read", tables_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(first_deliveries(batch, read_path, batch_id, PEOPLE_LOG)).persist()
        people, quarantine = split_readable(decoded, columns)
        write_batch(people, people_path, batch_id)
        write_batch(quarantine, quarantine_path, batch_id)
        decoded.unpersist()

    run_until_caught_up(records.writeStream.foreachBatch(process), checkpoint_path(spark, name, tables_dir))
    return read_batches(spark, people_path, people_ddl).select(*columns)


def quarantine_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Records a consumer could not read, with their position and raw bytes."""
    return read_batches(spark, output_path(spark, name + "_quarantine", tables_dir), QUARANTINE_DDL)


def json_consume_job(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Consumer of the JSON people topics (person records with missing-field tags)."""
    return consume(
        spark, tables_dir, "people_json_consume", JSON_TOPICS, decode_json_people, PEOPLE_JSON_COLUMNS,
        JSON_PEOPLE_DDL, max_files,
    )


def avro_consume_job(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Consumer of the Avro people topics, reading every writer schema as version 2."""
    return consume(
        spark, tables_dir, "people_avro_consume", AVRO_TOPICS, decode_avro_people, PEOPLE_AVRO_COLUMNS,
        AVRO_PEOPLE_DDL, max_files,
    )


TECHNOLOGIST_DDL = "partition INT, offset BIGINT, firstName STRING, lastName STRING, title STRING"


def technologist_sink_job(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Add a JSON document to the technologists collection for every new record. Earlier
    documents are never rewritten. Each batch also stores how many values it skipped
    because they can't be decoded."""
    name = "technologist_sink"
    stream = read_table_stream(spark, tables_dir, "people_log", max_files)
    records = stream.where("topic = 'technologists'")
    documents, skipped, read = (output_path(spark, name + part, tables_dir) for part in ("", "_skipped", "_read"))

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_technologists(first_deliveries(batch, read, batch_id)).persist()
        found = decoded.where("ok").select("partition", "offset", "firstName", "lastName", "title")
        write_batch(found, documents, batch_id, "json")
        write_batch(decoded.agg(F.count_if(~F.col("ok")).alias("skipped")), skipped, batch_id)
        decoded.unpersist()

    run_until_caught_up(records.writeStream.foreachBatch(process), checkpoint_path(spark, name, tables_dir))
    return read_batches(spark, documents, TECHNOLOGIST_DDL, "json").drop("batch_id")


def people_archive_job(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep every record of the people topics, as it is, in a table by topic and day."""
    name = "people_archive"
    stream = read_table_stream(spark, tables_dir, "people_log", max_files)
    # Dates follow UTC, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    records = stream.dropDuplicates(["topic", "partition", "offset"]).withColumn("day", day)
    archive = output_path(spark, name, tables_dir)
    run_until_caught_up(
        records.writeStream.format("parquet").partitionBy("topic", "day"), checkpoint_path(spark, name, tables_dir), archive
    )
    schema = "partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY, topic STRING, day DATE"
    return spark.read.schema(schema).parquet(archive).select("topic", "day", "partition", "offset", "timestamp", "key", "value")
