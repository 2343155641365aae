"""Reports over the raw order log: traffic, customer profiles, lateness, id
reuse, approximate dashboards and the de-duplication of producer retries.

Redelivered copies are identical rows at the same position. Reports that need
exact counts collapse them first with a partial (map-side) aggregate on the
position, then group with partial aggregates again, so neither a hot grouping
key nor a record copied many times is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.draw import is_valid_order
from logweave.functions.times import hour_start, millis_to_timestamp, timestamp_to_millis
from logweave.operators.changelog import distinct_records
from logweave.sources.tables import read_table

ORDER_IDENTITY = ["id", "customerId", "productId", "productQty", "createdMs"]
ORDER_PAYLOAD = ["customerId", "productId", "productQty", "createdMs"]
LATE_AFTER_MS = 60_000


def count_by_key(records: DataFrame, key: str, out: str = "count") -> DataFrame:
    """Number of records per key (partial + final aggregate)."""
    return records.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def order_count_by_customer(orders: DataFrame) -> DataFrame:
    """Records per customer, valid or not; retries count as separate records."""
    return count_by_key(distinct_records(orders), "customerId", "orders")


def customer_order_stats(orders: DataFrame) -> DataFrame:
    """Per customer: records, valid records, units, distinct products and the
    first and last creation time."""
    records = distinct_records(orders)
    return records.groupBy("customerId").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(is_valid_order("id")).alias("valid_orders"),
        F.sum(F.col("productQty").cast("long")).alias("quantity"),
        F.count_distinct("productId").alias("distinct_products"),
        F.min("createdMs").alias("first_created_ms"),
        F.max("createdMs").alias("last_created_ms"),
    )


def hourly_order_volume(orders: DataFrame) -> DataFrame:
    """Per hour of arrival: records, distinct order ids and units."""
    records = distinct_records(orders)
    return records.groupBy(hour_start("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("id").alias("distinct_ids"),
        F.sum(F.col("productQty").cast("long")).alias("quantity"),
    )


def validation_rate(orders: DataFrame) -> DataFrame:
    """Per hour of event time: records, valid records and their share."""
    records = distinct_records(orders)
    hour = hour_start(millis_to_timestamp("createdMs")).alias("hour_start")
    agg = records.groupBy(hour).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(is_valid_order("id")).alias("valid_orders"),
    )
    return agg.withColumn("valid_share", F.col("valid_orders") / F.col("orders"))


def late_orders(orders: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Records appended more than ``late_after_ms`` after creation. Lateness is
    a property of the row, so the filter runs before copies are collapsed."""
    lateness = timestamp_to_millis("timestamp") - F.col("createdMs")
    late = orders.withColumn("lateness_ms", lateness).filter(F.col("lateness_ms") > late_after_ms)
    return distinct_records(late).select(
        "partition", "offset", "id", "createdMs", "timestamp", "lateness_ms"
    )


def order_id_reuse(orders: DataFrame) -> DataFrame:
    """Order ids carried by two or more different payloads (a restarted producer
    reissuing ids): distinct records, then distinct payloads per id, then ids."""
    records = distinct_records(orders.select("id", "partition", "offset", *ORDER_PAYLOAD))
    payloads = records.groupBy("id", *ORDER_PAYLOAD).agg(F.count(F.lit(1)).alias("n"))
    per_id = payloads.groupBy("id").agg(
        F.sum("n").cast("long").alias("records"),
        F.count(F.lit(1)).alias("payloads"),
        F.min("createdMs").alias("first_created_ms"),
        F.max("createdMs").alias("last_created_ms"),
    )
    return per_id.filter(F.col("payloads") >= 2)


def dedupe_orders(orders: DataFrame) -> DataFrame:
    """One row per order identity ``(id, customerId, productId, productQty,
    createdMs)``: the earliest copy (by timestamp, partition, offset) and the
    number of distinct positions carrying it. Records sharing an id but not the
    identity are different orders and all stay."""
    positions = orders.dropDuplicates([*ORDER_IDENTITY, "partition", "offset"])
    first = F.min(F.struct("timestamp", "partition", "offset", "valid")).alias("first")
    grouped = positions.groupBy(*ORDER_IDENTITY).agg(first, F.count(F.lit(1)).alias("copies"))
    return grouped.select(
        "first.partition",
        "first.offset",
        "first.timestamp",
        *ORDER_IDENTITY,
        "first.valid",
        "copies",
    )


def distinct_customers_per_hour(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per hour of event time (HyperLogLog++).
    The sketch ignores repeated values, so redelivered copies need no collapse
    and the log is never shuffled whole -- only per-task sketches are."""
    hour = hour_start(millis_to_timestamp("createdMs")).alias("hour_start")
    return orders.groupBy(hour).agg(F.approx_count_distinct("customerId", rsd).alias("customers"))


def quantity_percentiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of quantity per product.
    The quantile sketch merges per task, so a hot product is not gathered."""
    records = distinct_records(orders)
    q = F.percentile_approx("productQty", [0.5, 0.9, 0.99], accuracy)
    return records.groupBy("productId").agg(q.alias("q")).select(
        "productId",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def lateness_percentiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per hour of arrival: records, approximate median, 90th and 99th
    percentile and the exact maximum of lateness (append time minus creation
    time, in milliseconds) -- what a watermark's allowed lateness must cover.
    Lateness is a property of each row, so copies share it; records are still
    collapsed first so a redelivered burst does not skew the percentiles."""
    records = distinct_records(orders).select(
        hour_start("timestamp").alias("hour_start"),
        (timestamp_to_millis("timestamp") - F.col("createdMs")).alias("lateness_ms"),
    )
    q = F.percentile_approx("lateness_ms", [0.5, 0.9, 0.99], accuracy)
    return records.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("records"),
        q.alias("q"),
        F.max("lateness_ms").alias("max_ms"),
    ).select(
        "hour_start",
        "records",
        F.col("q")[0].alias("p50_ms"),
        F.col("q")[1].alias("p90_ms"),
        F.col("q")[2].alias("p99_ms"),
        "max_ms",
    )


def order_event_time(orders: DataFrame) -> DataFrame:
    """Creation time as a timestamp and append time as epoch milliseconds."""
    return distinct_records(orders).select(
        "partition",
        "offset",
        millis_to_timestamp("createdMs").alias("created_at"),
        timestamp_to_millis("timestamp").alias("appended_ms"),
    )


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_created")


def order_count_by_customer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order records per customer, valid or not."""
    return order_count_by_customer(_orders(spark, tables_dir))


def customer_order_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer order profile: counts, valid share, units, products, first and last order time."""
    return customer_order_stats(_orders(spark, tables_dir))


def hourly_order_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, distinct ids and units per hour of arrival."""
    return hourly_order_volume(_orders(spark, tables_dir))


def validation_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of orders validation accepts per hour of event time."""
    return validation_rate(_orders(spark, tables_dir))


def late_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders appended more than a minute after creation, with their lateness."""
    return late_orders(_orders(spark, tables_dir))


def order_id_reuse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids reissued for different orders by a restarted producer."""
    return order_id_reuse(_orders(spark, tables_dir))


def dedupe_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order log without retries and redeliveries: one row per order identity."""
    return dedupe_orders(_orders(spark, tables_dir))


def distinct_customers_per_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per hour of event time."""
    return distinct_customers_per_hour(_orders(spark, tables_dir))


def quantity_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of quantity per product."""
    return quantity_percentiles(_orders(spark, tables_dir))


def lateness_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate lateness percentiles per hour of arrival, for sizing watermarks."""
    return lateness_percentiles(_orders(spark, tables_dir))


def order_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation time as a timestamp and append time as epoch milliseconds, per record."""
    return order_event_time(_orders(spark, tables_dir))

