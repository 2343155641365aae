"""What it takes to process orders again, and what it costs: dropped orders sent once more,
and revenue counted twice by a service that moved back in the log."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.draw import is_valid_order
from logweave.operators.asof import asof_merge
from logweave.operators.ordered import previous_value, running_sum
from logweave.operators.ranges import BLOCK
from logweave.operators.records import ORDER_COLUMNS
from logweave.plans.order_reports import ORDER_IDENTITY
from logweave.plans.orders import live_customers, live_products, price_orders, valid_records
from logweave.sources.appends import append_records, log_of
from logweave.sources.tables import read_table, table_path

ORDER_LOG = "order.created"
REVENUE_GROUP = "revenue-service"
HOUR_MILLIS = 3_600_000


def dropped_orders(orders: DataFrame, product_changelog: DataFrame, customer_changelog: DataFrame) -> DataFrame:
    """Valid orders of which no record ever found its product, though product and customer
    exist by now. One row each, without an offset: the partition is that of its first
    record, and the time is the latest in the three tables."""
    priced = price_orders(orders.filter(is_valid_order("id")), product_changelog, how="left")
    never = priced.groupBy(*ORDER_IDENTITY).agg(F.max("priced").alias("ever"), F.min("partition").alias("partition")).where("NOT ever")
    known = never.join(live_products(product_changelog).select("productId"), "productId", "left_semi")
    known = known.join(live_customers(customer_changelog).select(F.col("id").alias("customerId")), "customerId", "left_semi")
    times = orders.select("timestamp").union(product_changelog.select("timestamp")).union(customer_changelog.select("timestamp"))
    now = F.broadcast(times.agg(F.max("timestamp").alias("timestamp")))  # one row
    return known.join(now).select("partition", "timestamp", *ORDER_IDENTITY, F.lit(False).alias("valid"))


def order_redrive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append dropped orders to the order log again, so that the revenue service finds them.
    The log keeps its records; run again on the same tables, the job appends nothing more
    and returns the same orders."""
    orders, products, customers = (read_table(spark, tables_dir, t) for t in ("order_created", "product_changelog", "customer_changelog"))
    dropped = dropped_orders(orders, products, customers)
    ends = [t.agg(F.count("*"), F.max("offset"), F.max("timestamp").cast("string")).first() for t in (orders, products, customers)]
    run = "redrive-" + hashlib.sha1(repr((tables_dir, ends)).encode()).hexdigest()
    order = ["createdMs", "id", "customerId", "productId", "productQty"]
    block = F.floor(F.col("createdMs") / HOUR_MILLIS)
    log, table = log_of(tables_dir, "order_created"), table_path(tables_dir, "order_created")
    appended = append_records(dropped, log, run, order, block, first_part=table)
    return appended.select(*ORDER_COLUMNS)


def reads_by_offset(commits: DataFrame, starts: DataFrame) -> DataFrame:
    """How often a group has read the records of a partition: ``partition``, ``at``, ``reads``,
    which holds from offset ``at`` up to the next row.

    A commit reads from the offset of the commit before it, or the partition's first offset,
    up to its own; one that isn't above the one before it reads none. ``starts`` has the
    first offset of each partition."""
    hour = commits.distinct().withColumn("__hour", F.floor(F.unix_seconds("committed_at") / 3600))
    before = previous_value(hour, ["partition"], "__hour", ["committed_at", "offset"], "offset", "__before")
    read = before.join(F.broadcast(starts), "partition")  # one row for each partition
    read = read.select("partition", F.coalesce("__before", "first_offset").alias("first"), F.col("offset").alias("end")).where("end > first")
    steps = read.select("partition", F.col("first").alias("at"), F.lit(1).alias("step")).union(read.select("partition", "end", F.lit(-1)))
    steps = steps.groupBy("partition", "at").agg(F.sum("step").alias("step")).withColumn("__block", F.floor(F.col("at") / BLOCK))
    return running_sum(steps, ["partition"], "__block", ["at"], F.col("step"), "reads").select("partition", "at", "reads")


def replay_overcount(orders: DataFrame, product_changelog: DataFrame, commits: DataFrame) -> DataFrame:
    """Per customer, revenue with each order read once, and with each order as often as the
    group read it."""
    starts = orders.groupBy("partition").agg(F.min("offset").alias("first_offset"))
    reads = reads_by_offset(commits.select("partition", "offset", "committed_at"), starts)
    versions = reads.select("partition", F.col("at").alias("offset"), F.struct("at", "reads").alias("version"))
    priced = price_orders(valid_records(orders), product_changelog).select("partition", "offset", "customerId", "revenue")
    read = asof_merge(priced, versions, ["partition"], "offset", BLOCK).withColumn("reads", F.col("version.reads")).where("reads > 0")
    totals = read.groupBy("customerId").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("reads") > 1).alias("replayed_orders"),
        F.sum("revenue").cast("long").alias("revenue"),
        F.sum(F.col("revenue") * F.col("reads")).cast("long").alias("counted_revenue"),
    )
    return totals.withColumn("overcount", F.col("counted_revenue") - F.col("revenue"))


def replay_overcount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far customer totals are off because the revenue service has read orders again."""
    commits = read_table(spark, tables_dir, "consumer_offsets").where((F.col("group") == REVENUE_GROUP) & (F.col("topic") == ORDER_LOG))
    return replay_overcount(read_table(spark, tables_dir, "order_created"), read_table(spark, tables_dir, "product_changelog"), commits)
