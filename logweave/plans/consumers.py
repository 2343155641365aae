"""What consumer groups read over time, and what moving them to a point in time costs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.offsets import GROUP_KEY, committed_offsets
from logweave.operators.ordered import previous_value
from logweave.plans.logs import log_positions
from logweave.sources.tables import read_table

POSITION = ["topic", "partition", "offset"]
#: Where ``consumer_reset_plan_job`` moves the groups unless told otherwise.
RESET_TO = datetime(2026, 3, 5, 12, tzinfo=timezone.utc)


def consumer_throughput(commits: DataFrame, positions: DataFrame) -> DataFrame:
    """Per group, topic and hour: records ``consumed`` (by how much commits moved
    forward), ``resets`` and the records they ``replayed``, and records ``appended`` to
    the topic. Hours without commits and new records have no row.

    A commit counts in the hour in which it was made; the first one in a partition has
    nothing to be compared with and adds no records."""
    hour = lambda time: F.date_trunc("hour", time).alias("hour_start")
    distinct = commits.select(*GROUP_KEY, "committed_at", "offset").distinct()
    distinct = distinct.withColumn("__hour", F.floor(F.unix_seconds("committed_at") / 3600))
    moved = previous_value(distinct, GROUP_KEY, "__hour", ["committed_at", "offset"], "offset", "__from")
    advance = F.coalesce(F.col("offset") - F.col("__from"), F.lit(0))
    none = F.lit(0).cast("long")
    reads = moved.select(
        "group",
        "topic",
        hour("committed_at"),
        F.greatest(advance, none).alias("consumed"),
        (advance < 0).cast("long").alias("resets"),
        F.greatest(-advance, none).alias("replayed"),
        none.alias("appended"),
    )
    records = positions.groupBy(*POSITION).agg(F.first("timestamp").alias("timestamp"))
    arrived = records.groupBy("topic", hour("timestamp")).agg(F.count("*").alias("appended"))
    arrived = commits.select("group", "topic").distinct().join(arrived, "topic")
    counts = ["consumed", "resets", "replayed", "appended"]
    both = reads.unionByName(arrived, allowMissingColumns=True).groupBy("group", "topic", "hour_start")
    return both.agg(*[F.coalesce(F.sum(c), none).alias(c) for c in counts])


def consumer_reset_plan(commits: DataFrame, positions: DataFrame, reset_to: datetime) -> DataFrame:
    """Per group and partition of its topics: the ``committed`` position, the ``target``
    position for a restart at ``reset_to``, and how many records that repeats or skips.

    The target is the first record appended at or after ``reset_to``, or the end of the
    partition. A group without a commit in a partition stands at its first record."""
    records = positions.groupBy(*POSITION).agg(F.first("timestamp").alias("timestamp"))
    bounds = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first"),
        F.coalesce(F.min(F.when(F.col("timestamp") >= F.lit(reset_to), F.col("offset"))), F.max("offset") + 1).alias("target"),
    )
    now = committed_offsets(commits).select(*GROUP_KEY, F.col("offset").alias("committed"))
    plan = commits.select("group", "topic").distinct().join(bounds, "topic").join(now, GROUP_KEY, "left")
    plan = plan.select(*GROUP_KEY, F.coalesce("committed", "first").alias("committed"), "target")
    # Offsets can have gaps, so the records in between are counted.
    between = (F.col("offset") >= F.least("committed", "target")) & (F.col("offset") < F.greatest("committed", "target"))
    moved = records.join(plan, ["topic", "partition"]).where(between).groupBy(*GROUP_KEY).agg(F.count("*").alias("moved"))
    count = lambda when: F.when(when, F.coalesce("moved", F.lit(0))).otherwise(0).cast("long")
    return plan.join(moved, GROUP_KEY, "left").select(
        *GROUP_KEY,
        "committed",
        "target",
        count(F.col("target") < F.col("committed")).alias("replayed"),
        count(F.col("committed") < F.col("target")).alias("skipped"),
    )


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    logs = [read_table(spark, tables_dir, name) for name in ("order_created", "people_log")]
    return read_table(spark, tables_dir, "consumer_offsets"), log_positions(*logs)


def consumer_throughput_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records read by every group per topic and hour, beside those that arrived."""
    return consumer_throughput(*_inputs(spark, tables_dir))


def consumer_reset_plan_job(spark: SparkSession, tables_dir: str, reset_to: datetime = RESET_TO) -> DataFrame:
    """Every group's new positions for a restart at ``reset_to``, with their cost."""
    return consumer_reset_plan(*_inputs(spark, tables_dir), reset_to)
