"""The people topics as a whole: one directory, any JSON, more partitions, new people."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.avro import AvroField, decode_records, header_schema_id
from logweave.functions.json_leaves import json_leaves
from logweave.functions.keys import title_case
from logweave.functions.murmur2 import default_partition
from logweave.operators.changelog import distinct_records
from logweave.operators.generate import draw_from, draw_uuid, indexed_options
from logweave.operators.ordered import sequence_numbers
from logweave.sources.people import PERSON_SCHEMAS, TECHNOLOGIST, TECHNOLOGIST_SCHEMA_ID, is_json_object, parse_json_object
from logweave.sources.sinks import publish_table
from logweave.sources.tables import read_table

POSITION = ["topic", "partition", "offset"]
JSON_TOPICS = "people.basic."
#: Drafts per numbering block of one request.
DRAFT_BLOCK = 65_536


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(read_table(spark, tables_dir, "people_log"), POSITION)


def directory(records: DataFrame) -> DataFrame:
    """``id``, ``name`` and ``title`` of every live record of any people topic, and
    whether it is ``readable``.

    JSON records hold the name as ``name`` or ``surname``. Avro records hold it whole or
    in two parts, which are joined by a space, and have no id."""
    live = records.where("value IS NOT NULL")
    fields = parse_json_object(F.col("value").cast("string"), ("id", "name", "surname", "title"))
    from_json = live.where(F.col("topic").startswith(JSON_TOPICS)).withColumn("p", fields).select(
        *POSITION, "value", "p.id", F.coalesce("p.name", "p.surname").alias("name"), "p.title", is_json_object(F.col("value")).alias("readable")
    )
    schemas = {**PERSON_SCHEMAS, TECHNOLOGIST_SCHEMA_ID: TECHNOLOGIST}
    tagged = live.where(~F.col("topic").startswith(JSON_TOPICS)).withColumn("schema_id", header_schema_id(F.col("value")))
    decoded = decode_records(tagged, "value", {f"s{i}_": (form, F.col("schema_id") == i) for i, form in schemas.items()})
    joined = lambda first, last: F.when(F.coalesce(first, last).isNotNull(), F.concat_ws(" ", first, last))
    name = F.coalesce("s1_name", joined("s2_first_name", "s2_last_name"), joined("s3_firstName", "s3_lastName"), joined("s4_firstName", "s4_lastName"))
    from_avro = decoded.select(
        *POSITION,
        "value",
        F.lit(None).cast("string").alias("id"),
        name.alias("name"),
        F.coalesce(*[f"s{i}_title" for i in schemas]).alias("title"),
        F.coalesce(*[F.when(F.col("schema_id") == i, F.col(f"s{i}_ok")) for i in schemas], F.lit(False)).alias("readable"),
    )
    return from_json.unionByName(from_avro)


def people_directory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one table of all people; unreadable records go to a table beside it."""
    people = publish_table(directory(_records(spark, tables_dir)), "people_directory_decoded")
    publish_table(people.where("NOT readable").select(*POSITION, "value"), "people_directory_quarantine")
    return publish_table(people.where("readable").select(*POSITION, "id", "name", "title"), "people_directory")


def schema_compatibility(records: DataFrame, schemas: dict[int, list[AvroField]]) -> DataFrame:
    """For each topic, the writer schemas found there and every reader schema: how many
    ``records`` were written, how many are ``readable``, and for how many of these a field
    is ``defaulted`` because the writer doesn't have it.

    Fields match by exact name. A reader can do without a field only if it may be null, so
    what counts is which fields a record holds: records are counted by that first."""
    tagged = records.where("value IS NOT NULL").withColumn("writer_id", header_schema_id(F.col("value")).cast("int"))
    decoded = decode_records(tagged, "value", {f"s{i}_": (form, F.col("writer_id") == i) for i, form in schemas.items()})
    names = lambda form: F.array(*[F.lit(f.name) for f in form]).cast("array<string>")
    of_writer = lambda column: F.coalesce(*[F.when(F.col("writer_id") == i, column(i, form)) for i, form in schemas.items()])
    held = lambda i, form: F.array_compact(F.array(*[F.when(F.col(f"s{i}_{f.name}").isNotNull(), F.lit(f.name)) for f in form]))
    kinds = (
        decoded.where(of_writer(lambda i, form: F.col(f"s{i}_ok")))
        .groupBy("topic", "writer_id", of_writer(held).alias("held"))
        .agg(F.count("*").alias("n"))
        .withColumn("written", of_writer(lambda i, form: names(form)))
    )
    readers = [
        F.struct(F.lit(i).alias("reader_id"), names(form).alias("fields"), names([f for f in form if not f.nullable]).alias("needed"))
        for i, form in schemas.items()
    ]
    readable = F.size(F.array_except("needed", "held")) == 0
    defaulted = readable & (F.size(F.array_except("fields", "written")) > 0)
    count = lambda which: F.sum(F.when(which, F.col("n")).otherwise(F.lit(0).cast("long")))
    return (
        kinds.select("topic", "writer_id", "held", "written", "n", F.inline(F.array(*readers)))
        .groupBy("topic", "writer_id", "reader_id")
        .agg(F.sum("n").alias("records"), count(readable).alias("readable"), count(defaulted).alias("defaulted"))
    )


def people_schema_compatibility_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What consumers with each person schema could read of the stored Avro records."""
    records = _records(spark, tables_dir).where(~F.col("topic").startswith(JSON_TOPICS))
    return schema_compatibility(records, {**PERSON_SCHEMAS, TECHNOLOGIST_SCHEMA_ID: TECHNOLOGIST})


def schemaless(records: DataFrame) -> DataFrame:
    """The leaves of every live JSON record; null for values that aren't JSON."""
    return records.where("value IS NOT NULL").select(*POSITION, "value", json_leaves("value").alias("leaves"))


def people_json_schemaless_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the JSON people topics, known or not, as one row; values that are
    not JSON go to a quarantine table."""
    records = _records(spark, tables_dir).where(F.col("topic").isin("people.basic.python", "people.basic.java"))
    read = publish_table(schemaless(records), "people_json_leaves")
    publish_table(read.where("leaves IS NULL").select(*POSITION, "value"), "people_json_leaves_quarantine")
    return read.select(*POSITION, F.inline("leaves"))


def resized(records: DataFrame, partitions: int) -> DataFrame:
    """Each record's ``new_partition`` and ``new_offset`` in a topic of ``partitions``.

    Keys go where the default partitioner puts them, records without a key go round in
    turn. Both numberings follow time, hour by hour, so no topic is sorted in one task."""
    order = ["timestamp", "partition", "offset"]
    timed = records.withColumn("__hour", F.floor(F.unix_seconds("timestamp") / 3600))
    keyed = timed.where("key IS NOT NULL").withColumn("new_partition", default_partition("key", partitions))
    keyless = sequence_numbers(timed.where("key IS NULL"), ["topic"], "__hour", order, "__turn")
    keyless = keyless.withColumn("new_partition", (F.col("__turn") % partitions).cast("int")).drop("__turn")
    placed = sequence_numbers(keyed.unionByName(keyless), ["topic", "new_partition"], "__hour", order, "new_offset")
    return placed.select(*POSITION, "new_partition", F.col("new_offset").cast("long"), "timestamp", "key", "value")


def people_topic_resize_job(spark: SparkSession, tables_dir: str, partitions: int = 6) -> DataFrame:
    """Publish the people topics anew with more partitions."""
    return publish_table(resized(_records(spark, tables_dir), partitions), "people_log_resized", ["topic", "new_partition", "new_offset"])


def generate_people(drafts: DataFrame, seed: int) -> DataFrame:
    """As many new people for each request as it has drafts. First name, last name and
    title are drawn independently from the distinct values of all drafts."""
    rows = drafts.select("request_id", "draft_id", F.floor(F.col("draft_id") / DRAFT_BLOCK).alias("__block"))
    rows = sequence_numbers(rows, ["request_id"], "__block", ["draft_id"], "seq")
    for field in ("first_name", "last_name", "title"):
        options = drafts.where("title != ''") if field == "title" else drafts
        rows = draw_from(rows, indexed_options(options, field), field, field, seed, "draft_id")
    return rows.select(
        "request_id",
        F.col("seq").cast("long"),
        draw_uuid(F.col("draft_id"), "id", seed).alias("id"),
        "first_name",
        "last_name",
        F.concat_ws(" ", "first_name", "last_name").alias("name"),
        title_case("title").alias("title"),
    )


def people_generate_job(spark: SparkSession, tables_dir: str, seed: int | None = None) -> DataFrame:
    """New people for every request of the people services."""
    return generate_people(read_table(spark, tables_dir, "person_draft"), random.randrange(1 << 30) if seed is None else seed)
