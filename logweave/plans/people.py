"""People feeds: publishing person drafts the way each service does, and reports
over the people topics (keys, partitions, writer formats)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.keys import full_name_key, slug_alnum, slug_whitespace, title_case
from logweave.functions.murmur2 import default_partition
from logweave.operators.changelog import distinct_records
from logweave.operators.ordered import sequence_numbers
from logweave.operators.partitioning import (
    key_partition_spread,
    partition_assign,
    partition_skew,
    resize_moves,
)
from logweave.sources.people import (
    PERSON_CAMEL,
    PERSON_V2,
    avro_value,
    decode_avro_people,
    decode_json_people,
    json_value,
    key_text,
    writer_format,
)
from logweave.sources.sinks import publish_table
from logweave.sources.tables import read_table

PUBLISH_PARTITIONS = 3
# Drafts per numbering block within one request time.
DRAFT_BLOCK = 65_536
PEOPLE_POSITION = ("topic", "partition", "offset")


def _drafts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "person_draft")


def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people_log")


# ------------------------------------------------------------ publishing


def publish_records(encoded: DataFrame, partitions: int = PUBLISH_PARTITIONS) -> DataFrame:
    """Keyed log records for encoded drafts (``draft_id, requested_at, topic,
    key, value``): partition by the default partitioner and offsets from 0 per
    partition in request order (requested_at, draft_id).

    Offsets are dense numbers per partition, computed by a two-level scan over
    blocks of (request time, draft id), so no partition -- not even one huge
    request -- is numbered by a single task."""
    keyed = encoded.withColumn("partition", default_partition(F.col("key"), partitions))
    block = F.struct(F.col("requested_at"), F.floor(F.col("draft_id") / DRAFT_BLOCK).alias("b"))
    numbered = sequence_numbers(
        keyed.withColumn("__block", block), ["partition"], "__block", ["requested_at", "draft_id"], "offset"
    )
    return numbered.select("draft_id", "topic", "partition", "offset", "key", "value")


def accepted(drafts: DataFrame) -> DataFrame:
    return drafts.filter(F.col("title").isNotNull())


def rejected(drafts: DataFrame) -> DataFrame:
    return drafts.filter(F.col("title").isNull()).withColumn("reason", F.lit("null title"))


def _encoded(drafts: DataFrame, topic: str, key: Column, value: Column, keep: Sequence[str]) -> DataFrame:
    return drafts.select(
        "draft_id", "requested_at", F.lit(topic).alias("topic"), key.alias("key"), value.alias("value"), *keep
    )


def python_json_values(drafts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Python JSON service: title-cased title, alphanumeric slug key, JSON
    ``{id, name, title}``."""
    ok = accepted(drafts).withColumn("__t", title_case("title"))
    value = json_value({"id": F.col("person_id"), "name": F.col("full_name"), "title": F.col("__t")})
    key = F.encode(slug_alnum(F.col("__t")), "UTF-8")
    return _encoded(ok, "people.basic.python", key, value, keep)


def java_json_values(drafts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Java JSON service: whitespace slug of the raw title as key, JSON
    ``{id, surname, title}`` with the title unchanged."""
    ok = accepted(drafts)
    value = json_value(
        {"id": F.col("person_id"), "surname": F.col("full_name"), "title": F.col("title")}
    )
    key = F.encode(slug_whitespace("title"), "UTF-8")
    return _encoded(ok, "people.basic.java", key, value, keep)


def python_avro_values(drafts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Python Avro service: schema-2 records keyed by the alphanumeric slug of
    the title-cased title."""
    ok = accepted(drafts).withColumn("__t", title_case("title"))
    value = avro_value(2, PERSON_V2, [F.col("first_name"), F.col("last_name"), F.col("__t")])
    key = F.encode(slug_alnum(F.col("__t")), "UTF-8")
    return _encoded(ok, "people.avro.python", key, value, keep)


def java_avro_values(drafts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Java Avro producer: schema-3 (camel-case) records keyed by the joined
    first and last name."""
    ok = accepted(drafts)
    value = avro_value(3, PERSON_CAMEL, [F.col("first_name"), F.col("last_name"), F.col("title")])
    key = F.encode(full_name_key("first_name", "last_name"), "UTF-8")
    return _encoded(ok, "people.avro.java", key, value, keep)


def python_json_records(drafts: DataFrame) -> DataFrame:
    return publish_records(python_json_values(drafts))


def java_json_records(drafts: DataFrame) -> DataFrame:
    return publish_records(java_json_values(drafts))


def python_avro_records(drafts: DataFrame) -> DataFrame:
    return publish_records(python_avro_values(drafts))


def java_avro_records(drafts: DataFrame) -> DataFrame:
    return publish_records(java_avro_values(drafts))


def _publish_job(spark: SparkSession, tables_dir: str, build, topic: str) -> DataFrame:
    """Quarantine drafts without a title, then publish the service's log atomically."""
    drafts = _drafts(spark, tables_dir)
    publish_table(rejected(drafts), f"{topic}.rejected")
    return publish_table(build(drafts), topic, ["partition", "offset"])


def people_json_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish drafts as the Python JSON service does (people.basic.python)."""
    return _publish_job(spark, tables_dir, python_json_records, "people.basic.python")


def people_java_json_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish drafts as the Java JSON service does (people.basic.java)."""
    return _publish_job(spark, tables_dir, java_json_records, "people.basic.java")


def people_avro_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish drafts as the Python Avro service does (people.avro.python, schema 2)."""
    return _publish_job(spark, tables_dir, python_avro_records, "people.avro.python")


def people_avro_java_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish drafts as the Java Avro producer does (people.avro.java, schema 3)."""
    return _publish_job(spark, tables_dir, java_avro_records, "people.avro.java")


# -------------------------------------------------------------- key rules


def title_slug_alnum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Python services' message key of every titled draft."""
    return accepted(_drafts(spark, tables_dir)).select("draft_id", slug_alnum("title").alias("slug"))


def title_slug_whitespace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Java service's message key of every titled draft."""
    return accepted(_drafts(spark, tables_dir)).select(
        "draft_id", slug_whitespace("title").alias("slug")
    )


def full_name_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Java Avro producer's message key (joined names) of every draft."""
    return _drafts(spark, tables_dir).select(
        "draft_id", full_name_key("first_name", "last_name").alias("key")
    )


def title_case_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every titled draft's title in title case, as the Python services publish it."""
    return accepted(_drafts(spark, tables_dir)).select("draft_id", title_case("title").alias("title"))


def key_rule_mismatch(drafts: DataFrame, partitions: int = PUBLISH_PARTITIONS) -> DataFrame:
    """Drafts whose title lands in different partitions under the alphanumeric
    and the whitespace key rules."""
    keys = accepted(drafts).select(
        "draft_id",
        slug_alnum("title").alias("key_alnum"),
        slug_whitespace("title").alias("key_whitespace"),
    )
    placed = keys.withColumn(
        "partition_alnum", default_partition(F.col("key_alnum"), partitions)
    ).withColumn("partition_whitespace", default_partition(F.col("key_whitespace"), partitions))
    return placed.filter(F.col("partition_alnum") != F.col("partition_whitespace"))


def people_key_rule_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drafts whose two key rules send the same title to different partitions."""
    return key_rule_mismatch(_drafts(spark, tables_dir))


# --------------------------------------------------------- topic reports


def people_records(people: DataFrame) -> DataFrame:
    return distinct_records(people, PEOPLE_POSITION)


def partition_assign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default-partitioner placement (of three) of every people record's key."""
    placed = partition_assign(people_records(_people(spark, tables_dir)), PUBLISH_PARTITIONS)
    return placed.select("topic", "partition", "offset", "assigned")


def partition_skew_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct keys per partition slot of each people topic, empty slots included."""
    keyed = people_records(_people(spark, tables_dir)).filter(F.col("key").isNotNull())
    config = read_table(spark, tables_dir, "topic_config").select("topic", "partitions")
    return partition_skew(keyed.select("topic", "key"), config)


def partition_resize_moves_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People keys that would change partition if their topic grew from three to six partitions."""
    keys = _people(spark, tables_dir).filter(F.col("key").isNotNull()).select("topic", "key").distinct()
    moved = resize_moves(keys, 3, 6)
    return moved.select("topic", key_text(F.col("key")).alias("key"), "from_partition", "to_partition")


def key_partition_consistency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People keys written to more than one partition of the same topic."""
    keyed = people_records(_people(spark, tables_dir)).filter(F.col("key").isNotNull())
    spread = key_partition_spread(keyed)
    return spread.select("topic", key_text(F.col("key")).alias("key"), "partitions", "records")


def people_title_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per message key in each people topic (tombstones not counted)."""
    live = people_records(_people(spark, tables_dir)).filter(
        F.col("key").isNotNull() & F.col("value").isNotNull()
    )
    counts = live.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    return counts.select("topic", key_text(F.col("key")).alias("key"), "records")


def schema_versions(people: DataFrame) -> DataFrame:
    """Records per topic and writer format, with first and last time seen."""
    records = people_records(people)
    return (
        records.withColumn("writer", writer_format(F.col("topic"), F.col("value")))
        .groupBy("topic", "writer")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def people_schema_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per people topic and writer format or schema id, with tombstones and corrupt values."""
    return schema_versions(_people(spark, tables_dir))


def publish_round_trip(drafts: DataFrame) -> DataFrame:
    """Encode every titled draft as each service publishes it, read it back with
    the consumer of its format, and count per topic what survives the trip:
    ``published``, ``readable``, ``names_lost`` (the draft had a name but the
    consumed person has none -- the Java JSON writer's ``surname`` and the
    camel-case Avro fields do not match the readers' field names) and
    ``titles_changed`` (the consumed title differs from the draft's title, as
    title-casing does). Aggregates only, so no decoded row is filtered."""
    own = {"d_full": "full_name", "d_first": "first_name", "d_last": "last_name", "d_title": "title"}
    drafts = drafts.withColumns({kept: F.col(field) for kept, field in own.items()})
    formats = [
        ([python_json_values, java_json_values], decode_json_people, "json"),
        ([python_avro_values, java_avro_values], decode_avro_people, "avro"),
    ]
    outcomes = []
    keep = list(own)
    for (python, java), decode, fmt in formats:
        # Each draft stands at its own position; the partitioner plays no part here.
        positioned = python(drafts, keep).unionByName(java(drafts, keep)).select(
            "topic",
            F.lit(0).alias("partition"),
            F.col("draft_id").alias("offset"),
            F.col("requested_at").alias("timestamp"),
            "key",
            "value",
            *keep,
        )
        decoded = decode(positioned, keep=keep)
        if fmt == "json":
            had_name, kept_name = F.col("d_full").isNotNull(), F.col("name").isNotNull()
        else:
            had_name = F.col("d_first").isNotNull() | F.col("d_last").isNotNull()
            kept_name = F.col("first_name").isNotNull() | F.col("last_name").isNotNull()
        outcomes.append(
            decoded.select(
                "topic",
                "readable",
                (F.col("readable") & had_name & ~kept_name).alias("__lost"),
                (F.col("readable") & (F.col("title") != F.col("d_title"))).alias("__changed"),
            )
        )
    return (
        outcomes[0]
        .unionByName(outcomes[1])
        .groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("published"),
            F.count_if("readable").alias("readable"),
            F.count_if("__lost").alias("names_lost"),
            F.count_if("__changed").alias("titles_changed"),
        )
    )


def people_publish_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What survives publishing the drafts and reading them back, per service."""
    return publish_round_trip(_drafts(spark, tables_dir))
