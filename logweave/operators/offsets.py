"""Consumer positions: committed offsets, lag, resets and replay starts.

A commit row says that a consumer group will next read ``offset`` in a
partition of a topic. The current position is the offset of the latest commit
(ties at the same time go to the larger offset); a later, smaller commit is a
reset and wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.ordered import previous_value

GROUP_KEY = ["group", "topic", "partition"]


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Current position per (group, topic, partition): ``offset, committed_at``."""
    latest = F.max(F.struct("committed_at", "offset")).alias("latest")
    return commits.groupBy(*GROUP_KEY).agg(latest).select(
        *GROUP_KEY, "latest.offset", "latest.committed_at"
    )


def partition_bounds(log: DataFrame, topic: str | None = None) -> DataFrame:
    """Per (topic, partition) of a log: first offset and end offset (last + 1).
    ``topic`` names the log's topic when it has no topic column."""
    keyed = log if topic is None else log.withColumn("topic", F.lit(topic))
    return keyed.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset")
    )


def consumer_lag(commits: DataFrame, bounds: DataFrame) -> DataFrame:
    """Lag of every group in every partition of every topic it has committed.

    A partition the group never committed counts from the partition's first
    offset. Rows: ``group, topic, partition, committed, end_offset, lag``."""
    groups = commits.select("group", "topic").distinct()
    position = committed_offsets(commits).select(*GROUP_KEY, F.col("offset").alias("__c"))
    per_partition = groups.join(bounds, "topic", "inner")
    joined = per_partition.join(position, GROUP_KEY, "left")
    committed = F.coalesce(F.col("__c"), F.col("first_offset"))
    return joined.select(
        *GROUP_KEY,
        committed.alias("committed"),
        "end_offset",
        (F.col("end_offset") - committed).alias("lag"),
    )


def commit_resets(commits: DataFrame) -> DataFrame:
    """Every commit that moved a group's position backwards, with the number of
    records it will read again.

    A group that commits after every record has a commit log as long as the
    data log, so the previous commit is found by a two-level scan over hours of
    commit time rather than one window per partition."""
    distinct = commits.select(*GROUP_KEY, "committed_at", "offset").distinct().withColumn(
        "__hour", F.floor(F.unix_seconds("committed_at") / 3600)
    )
    prev = previous_value(
        distinct, GROUP_KEY, "__hour", ["committed_at", "offset"], "offset", "from_offset"
    )
    return prev.filter(F.col("offset") < F.col("from_offset")).select(
        *GROUP_KEY,
        "committed_at",
        "from_offset",
        F.col("offset").alias("to_offset"),
        (F.col("from_offset") - F.col("offset")).alias("replayed"),
    )


def replay_starts(commits: DataFrame, bounds: DataFrame, group: str) -> DataFrame:
    """Per partition of a log: the offset a group resumes from (its committed
    offset, or the partition's first offset when it never committed there)."""
    mine = committed_offsets(commits.filter(F.col("group") == group)).select(
        "topic", "partition", F.col("offset").alias("__c")
    )
    return bounds.join(mine, ["topic", "partition"], "left").select(
        "topic", "partition", F.coalesce("__c", "first_offset").alias("start_offset")
    )
