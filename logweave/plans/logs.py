"""Jobs over whole logs: retention, replay, consumer positions and per-partition
summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.asof import broadcast_if_small
from logweave.operators.changelog import distinct_records
from logweave.operators.maintenance import log_retain
from logweave.operators.offsets import (
    commit_resets,
    committed_offsets,
    consumer_lag,
    partition_bounds,
    replay_starts,
)
from logweave.operators.ordered import running_max
from logweave.operators.records import ORDER_COLUMNS
from logweave.operators.partitioning import hot_keys
from logweave.schemas import CUSTOMER_TOPIC, ORDER_TOPIC, PRODUCT_TOPIC
from logweave.sources.sinks import publish_table
from logweave.sources.tables import read_table

REPLAY_GROUP = "revenue-service"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def retain_orders(orders: DataFrame, topic_config: DataFrame) -> DataFrame:
    """Records of the order log within its topic's retention, measured back from
    the log's latest timestamp (never the clock).

    The cut-off is computed first (one scalar: a max over the timestamp column
    and one configuration row) and then applied as a literal, so it reaches the
    Parquet scan as a pushed filter and row groups wholly older than the cut-off
    are skipped -- retention reads only the recent end of an append-ordered
    log."""
    as_of = orders.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    retention = topic_config.filter(F.col("topic") == ORDER_TOPIC).agg(F.max("retention_ms")).first()[0]
    if as_of is None or retention is None:
        return distinct_records(orders).select(*ORDER_COLUMNS)
    cutoff = F.timestamp_micros(F.lit(as_of - retention * 1000))
    return log_retain(orders, cutoff).select(*ORDER_COLUMNS)


def retain_people(people: DataFrame, topic_config: DataFrame) -> DataFrame:
    """Records of the people topics within each topic's own retention; topics
    that are not ``delete`` topics are kept whole.

    The configuration has one row per topic, so its ``delete`` rows are read
    on the driver and turned, with the log's latest time (one scalar), into a
    literal predicate per topic that the Parquet scan can push down."""
    as_of = people.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    policies = (
        topic_config.filter(F.col("cleanup_policy") == "delete")
        .select("topic", "retention_ms")
        .collect()
    )
    keep = ~F.col("topic").isin(*[p.topic for p in policies]) if policies else F.lit(True)
    if as_of is not None:
        for policy in policies:
            cutoff = F.timestamp_micros(F.lit(as_of - policy.retention_ms * 1000))
            keep = keep | ((F.col("topic") == policy.topic) & (F.col("timestamp") >= cutoff))
    return distinct_records(people.filter(keep), ("topic", "partition", "offset")).select(*people.columns)


def order_log_retain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply retention to order.created and publish the result atomically as the
    ``order_created`` log."""
    kept = retain_orders(_read(spark, tables_dir, "order_created"), _read(spark, tables_dir, "topic_config"))
    return publish_table(kept, ORDER_TOPIC, ["partition", "offset"])


def people_log_retain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply per-topic retention to the people topics and publish the result
    atomically as the ``people_log`` log."""
    kept = retain_people(_read(spark, tables_dir, "people_log"), _read(spark, tables_dir, "topic_config"))
    return publish_table(kept, "people_log", ["topic", "partition", "offset"])


def replay_orders(orders: DataFrame, commits: DataFrame, group: str = REPLAY_GROUP) -> DataFrame:
    """Order records a group has not processed yet: from its committed offset
    (inclusive) in each partition, or the whole partition when never committed.

    Every partition's start is joined to its records. The lowest start is also a
    literal predicate, so that the scan skips row groups that all partitions have
    behind them."""
    bounds = partition_bounds(orders.select("partition", "offset"), ORDER_TOPIC)
    starts = replay_starts(commits.filter(F.col("topic") == ORDER_TOPIC), bounds, group)
    starts = starts.select("partition", "start_offset")
    lowest = starts.agg(F.min("start_offset")).first()[0]
    ahead = orders.filter(F.col("offset") >= F.lit(lowest or 0))
    joined = ahead.join(broadcast_if_small(starts), "partition", "inner")
    return distinct_records(joined.filter(F.col("offset") >= F.col("start_offset"))).select(*ORDER_COLUMNS)


def order_log_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records the revenue service has not processed yet, from its committed offsets."""
    return replay_orders(
        _read(spark, tables_dir, "order_created"), _read(spark, tables_dir, "consumer_offsets")
    )


def committed_offsets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current position of every consumer group in every partition it committed."""
    return committed_offsets(_read(spark, tables_dir, "consumer_offsets"))


def all_partition_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and end offsets of every partition of the order and people logs."""
    orders = partition_bounds(_read(spark, tables_dir, "order_created").select("partition", "offset"), ORDER_TOPIC)
    people = partition_bounds(_read(spark, tables_dir, "people_log").select("topic", "partition", "offset"))
    return orders.unionByName(people)


def consumer_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every group is behind the end of every partition of the topics it reads."""
    return consumer_lag(
        _read(spark, tables_dir, "consumer_offsets"), all_partition_bounds(spark, tables_dir)
    )


def commit_resets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every commit that moved a group backwards, with the records it will read again."""
    return commit_resets(_read(spark, tables_dir, "consumer_offsets"))


def _summary_rows(log: DataFrame, topic: str | None, has_value: bool, has_key: bool) -> DataFrame:
    """One row per position: copies, tombstone and keyless flags, timestamp."""
    topic_col = F.col("topic") if topic is None else F.lit(topic)
    tomb = F.col("value").isNull() if has_value else F.lit(False)
    keyless = F.col("key").isNull() if has_key else F.lit(False)
    rows = log.select(
        topic_col.alias("topic"),
        "partition",
        "offset",
        "timestamp",
        tomb.alias("tomb"),
        keyless.alias("keyless"),
    )
    return rows.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("timestamp").alias("timestamp"),
        F.first("tomb").alias("tomb"),
        F.first("keyless").alias("keyless"),
    )


def log_topic_summary(
    orders: DataFrame, products: DataFrame, customers: DataFrame, people: DataFrame
) -> DataFrame:
    """Per topic and partition: records, redeliveries, offset range, tombstones,
    keyless records and time range of all stored logs."""
    positions = reduce(
        DataFrame.unionByName,
        [
            _summary_rows(orders, ORDER_TOPIC, False, False),
            _summary_rows(products, PRODUCT_TOPIC, True, True),
            _summary_rows(customers, CUSTOMER_TOPIC, True, True),
            _summary_rows(people, None, True, True),
        ],
    )
    return positions.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("redelivered"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_if("tomb").alias("tombstones"),
        F.count_if("keyless").alias("keyless"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def log_topic_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and partition: records, redeliveries, offsets, tombstones, keyless records, times."""
    return log_topic_summary(
        _read(spark, tables_dir, "order_created"),
        _read(spark, tables_dir, "product_changelog"),
        _read(spark, tables_dir, "customer_changelog"),
        _read(spark, tables_dir, "people_log"),
    )


def log_positions(orders: DataFrame, people: DataFrame) -> DataFrame:
    """Positions of every stored record: ``topic, partition, offset, timestamp``."""
    order_pos = orders.select(F.lit(ORDER_TOPIC).alias("topic"), "partition", "offset", "timestamp")
    return order_pos.unionByName(people.select("topic", "partition", "offset", "timestamp"))


def lag_history(commits: DataFrame, positions: DataFrame) -> DataFrame:
    """Lag of a group right after each of its commits: the partition's end
    offset at the commit time (one past the largest offset appended by then)
    minus the committed offset.

    Commits are few and positions many, so the commits are merged into the
    positions as markers and a running maximum of the offset per partition,
    in time order, gives every marker the end as it stood. The scan is
    two-level over hours, so no log partition is read by a single task."""
    marks = commits.select("group", "topic", "partition", "offset", "committed_at").distinct().select(
        "group",
        "topic",
        "partition",
        F.col("committed_at").alias("__t"),
        F.col("offset").alias("committed"),
        F.lit(None).cast("long").alias("offset"),
    )
    points = positions.select("topic", "partition", F.col("timestamp").alias("__t"), "offset")
    merged = marks.unionByName(points, allowMissingColumns=True).withColumn(
        "__hour", F.floor(F.unix_seconds("__t") / 3600)
    )
    scanned = running_max(merged, ["topic", "partition"], "__hour", "__t", F.col("offset"), "__last")
    end = F.coalesce(F.col("__last") + 1, F.lit(0).cast("long"))
    return scanned.filter(F.col("committed").isNotNull()).select(
        "group",
        "topic",
        "partition",
        F.col("__t").alias("committed_at"),
        "committed",
        end.alias("end_offset"),
        (end - F.col("committed")).alias("lag"),
    )


def consumer_lag_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag after every commit of every group, against the log as it stood then."""
    positions = log_positions(_read(spark, tables_dir, "order_created"), _read(spark, tables_dir, "people_log"))
    return lag_history(_read(spark, tables_dir, "consumer_offsets"), positions)


def keyed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic`` and ``key`` of every record with a key in the people and order logs; orders
    are keyed by their customer's id in decimal."""
    people = _read(spark, tables_dir, "people_log").select("topic", "partition", "offset", "key")
    customer = F.col("customerId").cast("string").cast("binary").alias("key")
    orders = _read(spark, tables_dir, "order_created").select(F.lit(ORDER_TOPIC).alias("topic"), "partition", "offset", customer)
    records = distinct_records(people.union(orders), ("topic", "partition", "offset"))
    return records.where(F.col("key").isNotNull()).select("topic", "key")


def hot_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with at least one percent of a topic's records, which overload their partition."""
    return hot_keys(keyed_records(spark, tables_dir))
