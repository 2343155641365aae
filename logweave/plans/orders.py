"""The order pipeline: validate orders, price them with the product version in
effect when they arrived, and total revenue per customer.

Each order record is flagged by the seeded validity draw (see
``logweave.functions.draw``), valid orders are priced with an as-of lookup into
the product changelog, order revenue is ``productQty * price`` as a 64-bit
integer, totals are summed per customer and named from the customer
changelog's latest version. The functions here are ``DataFrame -> DataFrame``
steps; the ``*_job`` functions read a folder of log tables and also publish
their outputs, as the services do.

Plan shape of the flagship at scale: one scan of the order log, the validity
filter before the de-duplicating shuffle (copies share their id, hence their
flag, so half the rows never shuffle), a broadcast (size-checked) or bucketed
range join to the product versions, a partial + final aggregate per customer,
and a join of the per-customer totals with the customer snapshot -- both keyed
aggregates on the customer id, so that join needs no further exchange of the
orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.draw import DEFAULT_PROBABILITY, DEFAULT_SEED, is_valid_order
from logweave.functions.times import millis_to_timestamp
from logweave.operators.aggregates import filter_valid, reduce_by_key
from logweave.operators.asof import DEFAULT_BROADCAST_LIMIT, asof_lookup, fits_broadcast
from logweave.operators.changelog import distinct_records, latest_per_key, table_snapshot
from logweave.operators.ordered import running_sum, session_starts
from logweave.operators.records import ORDER_COLUMNS, long_key
from logweave.operators.spread import spread
from logweave.sources.sinks import publish_table
from logweave.sources.tables import read_table

REVENUE_THRESHOLD = 1_000_000


# ---------------------------------------------------------------- steps


def validate_orders(
    orders: DataFrame,
    probability: float = DEFAULT_PROBABILITY,
    seed: int = DEFAULT_SEED,
    rule: Column | None = None,
) -> DataFrame:
    """Rewrite ``valid`` with the seeded draw (or a caller's rule); all orders stay."""
    flag = rule if rule is not None else is_valid_order("id", probability, seed)
    return orders.withColumn("valid", flag)


def valid_records(orders: DataFrame, rule: Column | None = None) -> DataFrame:
    """Distinct order records that pass validation. The filter runs before the
    de-duplication, which is equivalent because copies share their id."""
    flag = rule if rule is not None else is_valid_order("id")
    return distinct_records(filter_valid(orders, flag))


def price_orders(orders: DataFrame, product_changelog: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the product version in effect at each order's ``timestamp``.

    Adds ``productName``, ``price`` and ``revenue = productQty * price`` (64-bit)
    and ``priced`` (a live version was found). With ``how="inner"`` unpriced
    orders are dropped; with ``how="left"`` they are kept with nulls.
    """
    join = "left" if how == "left" else "inner"
    looked_up = asof_lookup(orders, product_changelog, "productId", "timestamp", how=join)
    priced = F.col("v_value").isNotNull()
    out = looked_up.select(
        *orders.columns,
        F.col("v_value.name").alias("productName"),
        F.col("v_value.price").alias("price"),
        (F.col("productQty").cast("long") * F.col("v_value.price").cast("long")).alias("revenue"),
        priced.alias("priced"),
    )
    return out if how == "left" else out.filter(F.col("priced"))


def live_customers(customer_changelog: DataFrame) -> DataFrame:
    """Customers whose latest changelog row is a live version: ``id, name``."""
    return table_snapshot(customer_changelog).select(
        F.col("key").alias("id"), F.col("value.name").alias("name")
    )


def live_products(product_changelog: DataFrame) -> DataFrame:
    """Products whose latest changelog row is a live version: ``productId, name, price``."""
    return table_snapshot(product_changelog).select(
        F.col("key").alias("productId"),
        F.col("value.name").alias("current_name"),
        F.col("value.price").alias("current_price"),
    )


def _lookup_join(facts: DataFrame, table: DataFrame, on, how: str, source: DataFrame) -> DataFrame:
    """Join per-row facts to a keyed table; broadcast it only when its source
    changelog is proven small, else a sort-merge join (with adaptive skew
    splitting of hot keys on the fact side)."""
    if fits_broadcast(source, DEFAULT_BROADCAST_LIMIT):
        table = F.broadcast(table)
    return facts.join(table, on, how)


def customer_revenue(
    orders: DataFrame,
    product_changelog: DataFrame,
    customer_changelog: DataFrame,
    rule: Column | None = None,
) -> DataFrame:
    """Revenue per customer: ``id, name, revenue``.

    Valid distinct orders priced at order time, summed per customer, named from
    the customer's latest live version. Customers without a live latest version
    or without priced orders have no row.
    """
    priced = price_orders(valid_records(orders, rule), product_changelog)
    return totals_with_names(priced, customer_changelog)


def totals_with_names(priced: DataFrame, customer_changelog: DataFrame) -> DataFrame:
    totals = reduce_by_key(priced.select(F.col("customerId").alias("id"), "revenue"), "id", "revenue")
    return totals.join(live_customers(customer_changelog), "id", "inner").select(
        "id", "name", "revenue"
    )


def product_orders(
    orders: DataFrame, product_changelog: DataFrame, rule: Column | None = None
) -> DataFrame:
    """Product-order records of valid orders, priced at order time."""
    priced = price_orders(valid_records(orders, rule), product_changelog)
    return priced.select(
        "partition",
        "offset",
        "id",
        "customerId",
        "productId",
        "productName",
        F.col("productQty").alias("productQuantity"),
        F.col("price").alias("productPrice"),
        "createdMs",
    )


def revenue_changelog(
    orders: DataFrame,
    product_changelog: DataFrame,
    customer_changelog: DataFrame,
    rule: Column | None = None,
) -> DataFrame:
    """The revenue table as a stream of updates: after each priced order (in
    order of timestamp, partition, offset) the customer's running total.

    The running total is a two-level ordered scan bucketed by minute of
    arrival, so a hot customer is scanned by many tasks.
    """
    priced = price_orders(valid_records(orders, rule), product_changelog)
    customers = live_customers(customer_changelog).withColumnRenamed("id", "customerId")
    named = _lookup_join(priced, customers, "customerId", "inner", customer_changelog)
    bucketed = named.withColumn("__minute", F.floor(F.unix_seconds("timestamp") / 60))
    running = running_sum(
        bucketed,
        ["customerId"],
        "__minute",
        ["timestamp", "partition", "offset"],
        F.col("revenue"),
        "running",
    )
    return running.select(
        F.col("partition").alias("order_partition"),
        F.col("offset").alias("order_offset"),
        F.col("customerId").alias("id"),
        "name",
        F.col("running").alias("revenue"),
    )


def revenue_at_latest_prices(
    orders: DataFrame, product_changelog: DataFrame, customer_changelog: DataFrame
) -> DataFrame:
    """Revenue per customer with every valid order priced at the current price."""
    current = live_products(product_changelog)
    priced = _lookup_join(valid_records(orders), current, "productId", "inner", product_changelog)
    priced = priced.withColumn(
        "revenue", F.col("productQty").cast("long") * F.col("current_price").cast("long")
    )
    return totals_with_names(priced, customer_changelog)


def repricing_impact(orders: DataFrame, product_changelog: DataFrame) -> DataFrame:
    """Per customer: revenue at order-time prices, at current prices, and the difference."""
    at_time = price_orders(valid_records(orders), product_changelog, how="left")
    current = live_products(product_changelog)
    both = _lookup_join(at_time, current, "productId", "left", product_changelog)
    now_rev = F.col("productQty").cast("long") * F.col("current_price").cast("long")
    agg = both.groupBy("customerId").agg(
        F.sum(F.coalesce(F.col("revenue"), F.lit(0))).cast("long").alias("revenue_at_order_time"),
        F.sum(F.coalesce(now_rev, F.lit(0))).cast("long").alias("revenue_at_current_prices"),
        F.max(F.col("priced") | F.col("current_price").isNotNull()).alias("__any"),
    )
    return agg.filter("__any").select(
        "customerId",
        "revenue_at_order_time",
        "revenue_at_current_prices",
        (F.col("revenue_at_current_prices") - F.col("revenue_at_order_time")).alias("delta"),
    )


def unmatched_orders(
    orders: DataFrame, product_changelog: DataFrame, customer_changelog: DataFrame
) -> DataFrame:
    """Dead letters: valid orders the revenue job drops, with the reason."""
    at_time = price_orders(valid_records(orders), product_changelog, how="left")
    live = live_customers(customer_changelog).select(
        F.col("id").alias("customerId"), F.lit(True).alias("__known")
    )
    checked = _lookup_join(at_time, live, "customerId", "left", customer_changelog)
    reason = F.when(~F.col("priced"), F.lit("unknown_product")).when(
        F.col("__known").isNull(), F.lit("unknown_customer")
    )
    return (
        checked.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("partition", "offset", "id", "customerId", "productId", "reason")
    )


def top_customers(revenue: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue, ties by smaller id: ``rank`` from 1.

    The limit after a sort runs as a per-partition top-k and a merge of k rows
    per partition, so the ranking never gathers all customers in one task."""
    top = revenue.orderBy(F.desc("revenue"), F.asc("id")).limit(k)
    w = Window.orderBy(F.desc("revenue"), F.asc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "name", "revenue")


def product_revenue(orders: DataFrame, product_changelog: DataFrame) -> DataFrame:
    """Orders, units and revenue per product from valid orders priced at order time."""
    priced = price_orders(valid_records(orders), product_changelog)
    return priced.groupBy("productId").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("productQty").cast("long")).alias("quantity"),
        F.sum("revenue").cast("long").alias("revenue"),
    )


def orders_over_threshold(
    orders: DataFrame, product_changelog: DataFrame, threshold: int = REVENUE_THRESHOLD
) -> DataFrame:
    """Priced valid orders whose revenue is at least ``threshold`` (a stateless map and filter)."""
    priced = price_orders(valid_records(orders), product_changelog)
    return priced.filter(F.col("revenue") >= F.lit(threshold)).select(
        "partition", "offset", "id", "customerId", "productId", "revenue"
    )


def flow_metrics(orders: DataFrame, product_changelog: DataFrame) -> DataFrame:
    """Counts and sums at each stage of the revenue pipeline, in one row:
    stored rows, distinct records, valid orders, priced orders and revenue."""
    records = orders.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("__copies"),
        F.first("id").alias("id"),
        F.first("productId").alias("productId"),
        F.first("productQty").alias("productQty"),
        F.first("timestamp").alias("timestamp"),
    )
    flagged = records.withColumn("__valid", is_valid_order("id"))
    looked = price_orders(flagged, product_changelog, how="left")
    priced = F.col("__valid") & F.col("priced")
    return looked.agg(
        F.sum("__copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("__valid")).alias("valid_orders"),
        F.count_if(priced).alias("priced_orders"),
        F.coalesce(F.sum(F.when(priced, F.col("revenue"))), F.lit(0)).cast("long").alias("revenue"),
    )


# ------------------------------------------------------------- windows


def _event_time_priced(
    orders: DataFrame, product_changelog: DataFrame, rule: Column | None = None
) -> DataFrame:
    priced = price_orders(valid_records(orders, rule), product_changelog)
    return priced.withColumn("event_time", millis_to_timestamp("createdMs"))


def revenue_windows(
    orders: DataFrame,
    product_changelog: DataFrame,
    size: str = "1 hour",
    slide: str | None = None,
    rule: Column | None = None,
) -> DataFrame:
    """Revenue per customer in epoch-aligned event-time windows ``[start, end)``;
    tumbling when ``slide`` is None, hopping otherwise (an order falls in every
    window that contains it). The number of tasks follows the number of orders and of
    windows they fall in. A customer's windows are shared out, so a hot one is harmless."""
    n_orders = orders.count()
    window = lambda time: F.window(time, size) if slide is None else F.window(time, size, slide)
    windows_each = orders.sparkSession.range(1).select(window(F.timestamp_seconds("id"))).count()
    priced = _event_time_priced(spread(orders, n_orders, "partition", "offset"), product_changelog, rule)
    placed = priced.select("customerId", window("event_time").alias("w"), "revenue").select(
        "customerId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "revenue"
    )
    return (
        spread(placed, n_orders * windows_each, "customerId", "window_start")
        .groupBy("customerId", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("long").alias("revenue"))
    )


def revenue_sessions(
    orders: DataFrame,
    product_changelog: DataFrame,
    gap_seconds: int = 1800,
    rule: Column | None = None,
) -> DataFrame:
    """Revenue per customer per activity session (closed after ``gap_seconds``
    without orders; exactly ``gap_seconds`` apart stays in the session). The
    session of each order is found by a two-level ordered scan bucketed by
    event minute, then sessions are a keyed aggregate."""
    priced = _event_time_priced(orders, product_changelog, rule).withColumn(
        "__minute", F.floor(F.col("createdMs") / 60_000)
    )
    tagged = session_starts(priced, ["customerId"], "__minute", "event_time", gap_seconds)
    return tagged.groupBy("customerId", "session_start").agg(
        (F.max("event_time") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast("long").alias("revenue"),
    )


# ---------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "order_created"),
        read_table(spark, tables_dir, "product_changelog"),
        read_table(spark, tables_dir, "customer_changelog"),
    )


def validated_log(orders: DataFrame) -> DataFrame:
    """The order.validated log: one row per distinct record, ``valid`` recomputed,
    keyed by the order id (8-byte big-endian)."""
    return validate_orders(distinct_records(orders)).select(
        long_key("id").alias("key"), *ORDER_COLUMNS
    )


def order_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation service, batch form: publish every distinct order with its
    recomputed flag to the ``order_validated`` log; returns the published log."""
    orders = read_table(spark, tables_dir, "order_created")
    published = publish_table(validated_log(orders), "order.validated", ["partition", "offset"])
    return published.select(*ORDER_COLUMNS)


def customer_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship batch job: validate, publish the validated log, then total the
    valid orders' revenue per customer from that log and publish the result as
    table ``customer_revenue`` (replaced atomically on rerun)."""
    orders, products, customers = _inputs(spark, tables_dir)
    validated = publish_table(validated_log(orders), "order.validated", ["partition", "offset"])
    valid = validated.filter(F.col("valid")).select(*ORDER_COLUMNS)
    priced = price_orders(valid, products)
    return publish_table(totals_with_names(priced, customers), "customer_revenue")


def customer_revenue_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship result without publishing anything (for previews and tests)."""
    return customer_revenue(*_inputs(spark, tables_dir))


def product_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-order records (order, product name and price at order time) of every valid order."""
    orders, products, _ = _inputs(spark, tables_dir)
    return product_orders(orders, products)


def revenue_changelog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the running totals to the ``customer_revenue_log`` log keyed
    by customer id; returns the updates."""
    updates = revenue_changelog(*_inputs(spark, tables_dir))
    published = publish_table(
        updates.withColumn("key", long_key("id")), "customer.revenue.log", ["order_partition", "order_offset"]
    )
    return published.select("order_partition", "order_offset", "id", "name", "revenue")


def latest_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per customer with every valid order priced at the product's current price."""
    return revenue_at_latest_prices(*_inputs(spark, tables_dir))


def repricing_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, revenue at order-time prices, at current prices, and the difference."""
    orders, products, _ = _inputs(spark, tables_dir)
    return repricing_impact(orders, products)


def unmatched_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters: valid orders the revenue job drops, with the reason (unknown product or customer)."""
    return unmatched_orders(*_inputs(spark, tables_dir))


def top_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the highest revenue, ranked (ties by smaller id)."""
    return top_customers(customer_revenue(*_inputs(spark, tables_dir)))


def product_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units and revenue per product from valid orders priced at order time."""
    orders, products, _ = _inputs(spark, tables_dir)
    return product_revenue(orders, products)


def orders_over_threshold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced valid orders whose revenue reaches 1,000,000 (cents): a stateless map and filter."""
    orders, products, _ = _inputs(spark, tables_dir)
    return orders_over_threshold(orders, products)


def flow_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, records, valid orders, priced orders and revenue of the whole order log, in one row."""
    orders, products, _ = _inputs(spark, tables_dir)
    return flow_metrics(orders, products)


def tumbling_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and orders per customer in one-hour event-time windows."""
    orders, products, _ = _inputs(spark, tables_dir)
    return revenue_windows(orders, products, "1 hour")


def hopping_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and orders per customer over the last hour, every ten minutes of event time."""
    orders, products, _ = _inputs(spark, tables_dir)
    return revenue_windows(orders, products, "1 hour", "10 minutes")


def session_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and orders per customer per session (closed after 30 minutes without orders)."""
    orders, products, _ = _inputs(spark, tables_dir)
    return revenue_sessions(orders, products, 1800)


__all__ = [
    "validate_orders",
    "valid_records",
    "price_orders",
    "live_customers",
    "live_products",
    "customer_revenue",
    "product_orders",
    "revenue_changelog",
    "revenue_at_latest_prices",
    "repricing_impact",
    "unmatched_orders",
    "top_customers",
    "product_revenue",
    "orders_over_threshold",
    "flow_metrics",
    "revenue_windows",
    "revenue_sessions",
    "latest_per_key",
]
