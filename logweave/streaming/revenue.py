"""Continuous order jobs: validation, the running revenue table, live lookups,
bounded-horizon de-duplication and watermarked hourly revenue.

Order records are read as a stream from the order log's files. Redelivered copies may
arrive in different batches, so jobs remember the offsets they have read, as ranges (see
``logweave.streaming.deliveries``); for them no order is ever late. Hourly revenue uses an
event-time watermark so that its state stays small; bounded de-duplication keeps when it
last saw each order within its horizon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from logweave.functions.draw import is_valid_order
from logweave.functions.times import millis_to_timestamp
from logweave.operators.changelog import latest_per_key
from logweave.operators.records import ORDER_COLUMNS
from logweave.plans.order_reports import ORDER_IDENTITY
from logweave.plans.orders import live_customers, live_products, price_orders, validated_log
from logweave.schemas import ORDER_DDL
from logweave.sources.sinks import read_batches, write_batch
from logweave.sources.tables import read_table, read_table_stream
from logweave.streaming.common import checkpoint_path, output_path, run_until_caught_up
from logweave.streaming.deliveries import first_deliveries
from logweave.streaming.tables import store_changes, stored_table
from logweave.streaming.totals import TOTALS, newest_totals

DEDUPE_HORIZON = "24 hours"
WINDOW_LATENESS = "2 hours"
LIVE_TOTALS = (
    StructType()
    .add("id", "long")
    .add("customer", StructType().add("name", "string"))
    .add("revenue", "long")
    .add("as_of", "long")
)


def order_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    return read_table_stream(spark, tables_dir, "order_created", max_files)


# ------------------------------------------------------------ validation


def order_validation_stream_job(
    spark: SparkSession, tables_dir: str, max_files: int | None = None
) -> DataFrame:
    """Validation service as a stream: every distinct order, flag recomputed,
    appended to the validated log once."""
    name = "order_validation_stream_batches"
    path, read = (output_path(spark, name + part, tables_dir) for part in ("", "_read"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(validated_log(first_deliveries(batch, read, batch_id)), path, batch_id)

    run_until_caught_up(
        order_stream(spark, tables_dir, max_files).writeStream.foreachBatch(publish),
        checkpoint_path(spark, name, tables_dir),
    )
    return read_batches(spark, path, "key BINARY, " + ORDER_DDL).select(*ORDER_COLUMNS)


# ------------------------------------------------- running revenue table


def customer_revenue_stream_job(
    spark: SparkSession, tables_dir: str, max_files: int | None = None
) -> DataFrame:
    """Streaming flagship: a running revenue total per customer. Each batch adds what its
    orders earned and stores only the totals that changed. Returns the revenue table: the
    last total per customer, named from the customer table as it stands now."""
    name = "customer_revenue_totals"
    products = read_table(spark, tables_dir, "product_changelog")
    path, read = (output_path(spark, name + part, tables_dir) for part in ("", "_read"))

    def add(batch: DataFrame, batch_id: int) -> None:
        priced = price_orders(first_deliveries(batch, read, batch_id, where=is_valid_order("id")), products)
        earned = priced.groupBy(F.col("customerId").alias("id")).agg(F.count("*").alias("updates"), F.sum("revenue").alias("revenue"))
        before = stored_table(batch.sparkSession, path, TOTALS, newest_totals, batch_id).alias("b")
        total = lambda c: (F.col(f"e.{c}") + F.coalesce(F.col(f"b.{c}"), F.lit(0))).alias(c)
        changed = earned.alias("e").join(before, F.col("e.id") == F.col("b.id"), "left").select("e.id", total("updates"), total("revenue"))
        store_changes(changed, path, batch_id, newest_totals)

    run_until_caught_up(
        order_stream(spark, tables_dir, max_files).writeStream.foreachBatch(add), checkpoint_path(spark, name, tables_dir)
    )
    latest = stored_table(spark, path, TOTALS, newest_totals)
    customers = live_customers(read_table(spark, tables_dir, "customer_changelog"))
    return latest.join(customers, "id", "inner").select("id", "name", "revenue")


def _merged_revenue(parts: DataFrame) -> DataFrame:
    """Add up what batches earned per customer, under the name of the last of them."""
    return parts.groupBy("id").agg(
        F.max_by("customer", "as_of").alias("customer"), F.sum("revenue").alias("revenue"), F.max("as_of").alias("as_of")
    )


def live_lookup_job(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Streaming revenue whose product and customer lookups use the tables as
    they stand when each batch runs (a product change affects later orders
    only). Orders and both changelogs feed one query: a batch first brings its stored
    tables up to date with the changes that arrived, then prices its orders with them, so
    no changelog is read twice. Returns the total per customer, named as of the last batch
    with an order of theirs; customers who were deleted by then have no row."""
    name = "customer_revenue_live_tables"
    path, read, *stored = (output_path(spark, name + part, tables_dir) for part in ("", "_read", "_products", "_customers"))
    sources = ("order_created", "product_changelog", "customer_changelog")
    streams = [read_table_stream(spark, tables_dir, source, max_files) for source in sources]
    columns = lambda n: [(F.struct("*") if i == n else F.lit(None).cast(s.schema)).alias(sources[i]) for i, s in enumerate(streams)]
    joined = streams[0].select(*columns(0)).union(streams[1].select(*columns(1))).union(streams[2].select(*columns(2)))

    def process(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        rows = lambda source: kept.where(F.col(source).isNotNull()).select(f"{source}.*")
        for source, table in zip(sources[1:], stored, strict=True):
            store_changes(latest_per_key(rows(source)), table, batch_id, latest_per_key)
        now = [stored_table(batch.sparkSession, t, s.schema, latest_per_key, batch_id + 1) for t, s in zip(stored, streams[1:], strict=True)]
        customers = live_customers(now[1]).select("id", F.struct("name").alias("customer"))  # a live customer may lack a name
        earned = F.col("productQty").cast("long") * F.col("current_price").cast("long")
        sums = (
            first_deliveries(rows("order_created"), read, batch_id, where=is_valid_order("id"))
            .join(live_products(now[0]), "productId", "inner")
            .groupBy(F.col("customerId").alias("id"))
            .agg(F.sum(earned).alias("revenue"))
        )
        added = sums.join(customers, "id", "left").select(
            "id", "customer", "revenue", F.lit(batch_id).cast("long").alias("as_of")
        )
        store_changes(added, path, batch_id, _merged_revenue)
        kept.unpersist()

    run_until_caught_up(joined.writeStream.foreachBatch(process), checkpoint_path(spark, name, tables_dir))
    totals = stored_table(spark, path, LIVE_TOTALS, _merged_revenue)
    return totals.filter(F.col("customer").isNotNull()).select("id", "customer.name", "revenue")


# ------------------------------------------------- bounded-state streams


def last_appended(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ORDER_IDENTITY).agg(F.max("last").alias("last"))


def order_dedupe_stream_job(
    spark: SparkSession, tables_dir: str, max_files: int | None = None
) -> DataFrame:
    """Remove retried copies of an order: a record is one if the same order (same identity)
    was appended at most the de-duplication horizon before it, itself a copy or not. The
    result is the same however the log is split into batches, as long as they follow its
    order of time. No order is too late: one that is read after newer ones passes, unless
    the last record of the same order lies within the horizon on either side. Orders that
    were last seen longer before a batch than the horizon are forgotten."""
    name = "order_dedupe_horizon"
    path, state = (output_path(spark, name + part, tables_dir) for part in ("", "_last"))
    identity = order_stream(spark, tables_dir).select(*ORDER_IDENTITY).schema
    known = StructType([*identity, StructField("last", TimestampType())])
    horizon = F.expr(f"INTERVAL {DEDUPE_HORIZON}")

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        before = stored_table(batch.sparkSession, state, known, last_appended, batch_id)
        same = F.lit(True)
        for c in ORDER_IDENTITY:
            same &= F.col(f"n.{c}").eqNullSafe(F.col(f"b.{c}"))
        in_turn = Window.partitionBy(*ORDER_IDENTITY).orderBy("timestamp", "partition", "offset")
        rows = batch.withColumn("__previous", F.lag("timestamp").over(in_turn))
        rows = rows.alias("n").join(before.alias("b"), same, "left").select("n.*", F.col("b.last").alias("__last"))
        near = lambda other: F.coalesce(F.col("timestamp").between(F.col(other) - horizon, F.col(other) + horizon), F.lit(False))
        write_batch(rows.where(~near("__previous") & ~near("__last")).drop("__previous", "__last"), path, batch_id)
        oldest = batch.agg(F.min("timestamp").alias("t")).select(F.unix_micros(F.col("t") - horizon)).first()[0] or 0
        recent = lambda rows: last_appended(rows.where(F.unix_micros("last") >= oldest))
        store_changes(recent(batch.withColumn("last", F.col("timestamp"))), state, batch_id, recent)

    run_until_caught_up(
        order_stream(spark, tables_dir, max_files).writeStream.foreachBatch(pass_on),
        checkpoint_path(spark, name, tables_dir),
    )
    return read_batches(spark, path, ORDER_DDL).drop("batch_id")


def watermarked_tumbling_job(
    spark: SparkSession, tables_dir: str, max_files: int | None = None
) -> DataFrame:
    """Hourly revenue per customer that closes each event-time window once the
    watermark (latest event time minus the allowed lateness) passes its end;
    orders arriving after that are dropped. Closed windows are appended to the
    sink exactly once."""
    name = "revenue_tumbling_watermarked"
    products = read_table(spark, tables_dir, "product_changelog")
    stream = order_stream(spark, tables_dir, max_files).filter(is_valid_order("id"))
    timed = stream.withColumn("event_time", millis_to_timestamp("createdMs")).withWatermark(
        "event_time", WINDOW_LATENESS
    )
    records = timed.dropDuplicatesWithinWatermark(["partition", "offset"])
    windows = (
        price_orders(records, products)
        .groupBy("customerId", F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("long").alias("revenue"))
        .select(
            "customerId",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "orders",
            "revenue",
        )
    )
    path = output_path(spark, name, tables_dir)
    run_until_caught_up(
        windows.writeStream.outputMode("append").format("parquet"),
        checkpoint_path(spark, name, tables_dir),
        path,
    )
    return spark.read.parquet(path)


# ------------------------------------------------------ flow observation

FLOW_METRICS_DDL = "rows BIGINT, records BIGINT, valid_orders BIGINT, priced_orders BIGINT, revenue BIGINT"


def flow_metrics_stream_job(
    spark: SparkSession, tables_dir: str, max_files: int | None = None
) -> DataFrame:
    """Observe the order flow batch by batch without changing it.

    The order rows pass through as delivered, copies included, into the
    ``order_flow_metrics_rows`` sink, by a query of their own; ``rows`` is their number.
    A second query publishes for every micro-batch ``records`` (positions first seen in
    the batch), ``valid_orders``, ``priced_orders`` and ``revenue``. Returns the totals
    over all batches; the per-batch rows are in the ``order_flow_metrics`` sink."""
    name = "order_flow_metrics"
    products = read_table(spark, tables_dir, "product_changelog")
    rows_path = output_path(spark, name + "_rows", tables_dir)
    read_path = output_path(spark, name + "_read", tables_dir)
    metrics_path = output_path(spark, name, tables_dir)

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, rows_path, batch_id)

    def measure(batch: DataFrame, batch_id: int) -> None:
        kept = first_deliveries(batch, read_path, batch_id).persist()
        flagged = kept.withColumn("__valid", is_valid_order("id"))
        priced = price_orders(flagged.filter("__valid"), products)
        counts = flagged.agg(
            F.count(F.lit(1)).alias("records"), F.count_if("__valid").alias("valid_orders")
        )
        sums = priced.agg(
            F.count(F.lit(1)).alias("priced_orders"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue"),
        )
        write_batch(counts.join(sums, how="left"), metrics_path, batch_id)
        kept.unpersist()

    delivered = order_stream(spark, tables_dir, max_files)
    run_until_caught_up(
        delivered.writeStream.foreachBatch(pass_on), checkpoint_path(spark, name + "_rows", tables_dir)
    )
    run_until_caught_up(
        order_stream(spark, tables_dir, max_files).writeStream.foreachBatch(measure),
        checkpoint_path(spark, name, tables_dir),
    )
    rows = read_batches(spark, rows_path, "partition INT").agg(F.count(F.lit(1)).alias("rows"))
    metrics = read_batches(
        spark, metrics_path, "records BIGINT, valid_orders BIGINT, priced_orders BIGINT, revenue BIGINT"
    )
    sums = metrics.agg(
        *[F.sum(c).cast("long").alias(c) for c in ("records", "valid_orders", "priced_orders", "revenue")]
    )
    return rows.join(sums).select("rows", "records", "valid_orders", "priced_orders", "revenue")
