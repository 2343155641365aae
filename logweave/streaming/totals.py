"""Revenue kept up to date order by order: running totals, their updates, and sessions.

Each micro-batch is priced, added to the table it changes, and stored under its own id. A
batch is an ordinary DataFrame there, so a customer with a third of all orders is spread
over many tasks, which a state per customer would not allow. A replayed batch starts from
the table before it and replaces its own earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweave.functions.draw import is_valid_order
from logweave.operators.ordered import running_sum
from logweave.operators.ranges import merge_ranges
from logweave.operators.records import long_key
from logweave.plans.orders import live_customers, price_orders
from logweave.sources.sinks import read_batches, write_batch
from logweave.sources.tables import read_table, read_table_stream
from logweave.streaming.common import checkpoint_path, output_path, run_until_caught_up
from logweave.streaming.deliveries import first_deliveries
from logweave.streaming.tables import store_changes, stored_table

TOTALS = StructType().add("id", "long").add("updates", "long").add("revenue", "long")
UPDATES_DDL = (
    "key BINARY, order_partition INT, order_offset BIGINT, id BIGINT, name STRING, update_no BIGINT, "
    "order_revenue BIGINT, revenue BIGINT"
)
SESSIONS = (
    StructType().add("customerId", "long").add("first", "long").add("last", "long").add("orders", "long").add("revenue", "long").add("as_of", "long")
)
SESSION_GAP_MILLIS = 30 * 60 * 1000
HOUR_MILLIS = 60 * 60 * 1000


def newest_totals(rows: DataFrame) -> DataFrame:
    """A customer's total after most updates is the latest."""
    latest = F.max_by(F.struct("updates", "revenue"), "updates").alias("t")
    return rows.groupBy("id").agg(latest).select("id", "t.updates", "t.revenue")


def revenue_updates(priced: DataFrame, before: DataFrame) -> DataFrame:
    """For each priced order its customer's new total (``revenue``) and the number of the
    update, continued from the totals ``before``. Orders count by time, partition and offset."""
    minute = priced.withColumn("__minute", F.floor(F.unix_seconds("timestamp") / 60))
    order = ["timestamp", "partition", "offset"]
    summed = running_sum(minute, ["customerId"], "__minute", order, F.col("revenue"), "__sum")
    numbered = running_sum(summed, ["customerId"], "__minute", order, F.lit(1), "__number")
    earlier = before.select(F.col("id").alias("customerId"), "updates", F.col("revenue").alias("__before"))
    return numbered.join(earlier, "customerId", "left").select(
        long_key("customerId").alias("key"),
        F.col("partition").alias("order_partition"),
        F.col("offset").alias("order_offset"),
        F.col("customerId").alias("id"),
        "name",
        (F.coalesce("updates", F.lit(0)) + F.col("__number")).alias("update_no"),
        F.col("revenue").alias("order_revenue"),
        (F.coalesce("__before", F.lit(0)) + F.col("__sum")).alias("revenue"),
    )


def revenue_updates_stream_job(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Publish every change of the customer revenue table: one update for each priced order
    of a known customer, appended to a log keyed by customer id.

    Orders count as they arrive: earlier batches first, within a batch by time, partition
    and offset. A late order counts on arrival and changes no earlier update. Customers and
    their names are those of the table when the batch runs. If batches arrive in the order
    of time, the updates equal those that the whole log gives at once."""
    name = "customer_revenue_updates"
    log, totals, read = (output_path(spark, name + part, tables_dir) for part in ("", "_totals", "_read"))
    products = read_table(spark, tables_dir, "product_changelog")

    def publish(batch: DataFrame, batch_id: int) -> None:
        orders = first_deliveries(batch, read, batch_id, where=is_valid_order("id"))
        customers = live_customers(read_table(spark, tables_dir, "customer_changelog")).withColumnRenamed("id", "customerId")
        priced = price_orders(orders, products).join(customers, "customerId").persist()
        before = stored_table(batch.sparkSession, totals, TOTALS, newest_totals, batch_id)
        write_batch(revenue_updates(priced, before), log, batch_id)
        priced.unpersist()
        written = read_batches(batch.sparkSession, log, UPDATES_DDL).where(F.col("batch_id") == batch_id)
        changed = newest_totals(written.select("id", F.col("update_no").alias("updates"), "revenue"))
        store_changes(changed, totals, batch_id, newest_totals)

    stream = read_table_stream(spark, tables_dir, "order_created", max_files)
    run_until_caught_up(stream.writeStream.foreachBatch(publish), checkpoint_path(spark, name, tables_dir))
    return read_batches(spark, log, UPDATES_DDL).drop("key", "batch_id")


def newest_sessions(rows: DataFrame) -> DataFrame:
    """The last stored form of every session. One without orders has become part of another."""
    latest = F.max_by(F.struct("last", "orders", "revenue", "as_of"), "as_of").alias("s")
    return rows.groupBy("customerId", "first").agg(latest).select("customerId", "first", "s.*")


def session_changes(orders: DataFrame, sessions: DataFrame, as_of: int) -> DataFrame:
    """What ``orders`` change in ``sessions``: new, longer and joined sessions, and those that
    are no more, without orders."""
    columns = ["customerId", "first", "last", "orders", "revenue"]
    time = F.col("createdMs")
    new = orders.select("customerId", time.alias("first"), time.alias("last"), F.lit(1).cast("long").alias("orders"), "revenue")
    old = sessions.where("orders IS NOT NULL").join(orders.select("customerId").distinct(), "customerId", "left_semi").select(*columns)
    both = merge_ranges(new.union(old), ["customerId"], SESSION_GAP_MILLIS, ("orders", "revenue"), HOUR_MILLIS).persist()
    changed = both.join(old, columns, "left_anti")
    none = [F.lit(None).cast("long").alias(c) for c in ("last", "orders", "revenue")]
    gone = old.join(both, ["customerId", "first"], "left_anti").select("customerId", "first", *none)
    return changed.union(gone).withColumn("as_of", F.lit(as_of).cast("long"))


def revenue_session_stream_job(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Revenue per customer and session, a session ending after 30 minutes without orders.

    No order is too late: it may begin a session, make one longer at either end, or close
    the gap between two, which then become one. However the log is split into batches, the
    sessions are those of the whole log."""
    name = "customer_revenue_sessions"
    table, read = (output_path(spark, name + part, tables_dir) for part in ("", "_read"))
    products = read_table(spark, tables_dir, "product_changelog")

    def update(batch: DataFrame, batch_id: int) -> None:
        orders = first_deliveries(batch, read, batch_id, where=is_valid_order("id"))
        priced = price_orders(orders, products).select("customerId", "createdMs", "revenue").persist()
        before = stored_table(batch.sparkSession, table, SESSIONS, newest_sessions, batch_id)
        store_changes(session_changes(priced, before, batch_id), table, batch_id, newest_sessions)
        priced.unpersist()

    stream = read_table_stream(spark, tables_dir, "order_created", max_files)
    run_until_caught_up(stream.writeStream.foreachBatch(update), checkpoint_path(spark, name, tables_dir))
    return stored_table(spark, table, SESSIONS, newest_sessions).where("orders IS NOT NULL").select(
        "customerId",
        F.timestamp_millis("first").alias("session_start"),
        F.timestamp_millis(F.col("last") + SESSION_GAP_MILLIS).alias("session_end"),
        "orders",
        "revenue",
    )
