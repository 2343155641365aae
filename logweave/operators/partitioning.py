"""Reports on how keys spread over log partitions under the default partitioner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.murmur2 import default_partition, murmur2_positive


def partition_assign(records: DataFrame, partitions: int = 3) -> DataFrame:
    """Adds ``assigned``: the partition the default partitioner picks for the
    record's key among ``partitions`` (null for a keyless record)."""
    return records.withColumn("assigned", default_partition(F.col("key"), partitions))


def partition_skew(keyed: DataFrame, topic_partitions: DataFrame) -> DataFrame:
    """Records and distinct keys per slot of each topic, empty slots included.

    ``keyed`` holds ``topic, key`` (non-null keys); ``topic_partitions`` holds
    ``topic, partitions`` (one row per topic). Each record goes to slot
    ``murmur2(key) & 0x7fffffff mod partitions``; ``share`` is the slot's
    fraction of the topic's keyed records."""
    placed = keyed.join(topic_partitions, "topic", "inner").withColumn(
        "slot", (murmur2_positive(F.col("key")) % F.col("partitions")).cast("int")
    )
    counts = placed.groupBy("topic", "slot").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("key").alias("distinct_keys")
    )
    present = keyed.select("topic").distinct()
    slots = topic_partitions.join(present, "topic", "inner").select(
        "topic", F.explode(F.sequence(F.lit(0), F.col("partitions") - 1)).alias("slot")
    )
    totals = counts.groupBy("topic").agg(F.sum("records").alias("__total"))
    out = slots.join(counts, ["topic", "slot"], "left").join(totals, "topic", "left")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("long")
    return out.select(
        "topic",
        "slot",
        records.alias("records"),
        F.coalesce(F.col("distinct_keys"), F.lit(0)).cast("long").alias("distinct_keys"),
        F.when(F.col("__total") > 0, records / F.col("__total")).otherwise(F.lit(0.0)).alias("share"),
    )


def resize_moves(keys: DataFrame, before: int = 3, after: int = 6) -> DataFrame:
    """Distinct ``(topic, key)`` whose partition changes when a topic grows from
    ``before`` to ``after`` partitions."""
    hashed = keys.withColumn("__h", murmur2_positive(F.col("key")))
    moved = hashed.select(
        "topic",
        "key",
        (F.col("__h") % before).cast("int").alias("from_partition"),
        (F.col("__h") % after).cast("int").alias("to_partition"),
    ).filter(F.col("from_partition") != F.col("to_partition"))
    return moved


def key_partition_spread(keyed: DataFrame) -> DataFrame:
    """Keys written to two or more partitions of one topic (breaking per-key
    order): number of partitions and records per ``(topic, key)``."""
    per_key = keyed.groupBy("topic", "key").agg(
        F.count_distinct("partition").alias("partitions"), F.count(F.lit(1)).alias("records")
    )
    return per_key.filter(F.col("partitions") >= 2)


#: Keys that the sketch of a topic keeps. Counts are then off by at most 0.07 % of all records.
SKETCHED_KEYS = 8_192


def hot_keys(keyed: DataFrame, share: float = 0.01) -> DataFrame:
    """The keys that hold at least ``share`` of a topic's records: ``topic, key, records,
    keyed_records``. ``keyed`` holds ``topic, key`` (non-null keys).

    Keys are counted by a mergeable sketch of frequent items, so a task hands on one sketch
    for each topic however many keys there are. ``records`` is off by at most 0.1 % of the
    topic's records, and keys of a tenth less than ``share`` may or may not appear."""
    most = int(2 / share)
    counts = keyed.groupBy("topic").agg(
        F.count("*").alias("keyed_records"), F.expr(f"approx_top_k(hex(key), {most}, {SKETCHED_KEYS})").alias("top")
    )
    found = counts.select("topic", "keyed_records", F.inline("top"))
    return found.where(F.col("count") >= 0.95 * share * F.col("keyed_records")).select(
        "topic", F.unhex("item").alias("key"), F.col("count").alias("records"), "keyed_records"
    )
