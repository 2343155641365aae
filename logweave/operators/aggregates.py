"""Keyed folds and the small projections around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reduce_by_key(df: DataFrame, key: str, value: str, how: str = "sum", out: str | None = None) -> DataFrame:
    """Fold ``value`` per key with ``sum``, ``min``, ``max`` or ``count`` (a
    partial aggregate per task, then a final one per key). A key without rows
    has no result. Sums are 64-bit."""
    fn = {"sum": lambda c: F.sum(c.cast("long")), "min": F.min, "max": F.max, "count": F.count}[how]
    return df.groupBy(key).agg(fn(F.col(value)).alias(out or value))


def count_by_key(df: DataFrame, key: str, out: str = "count") -> DataFrame:
    """Number of rows per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def aggregate_by_key(df: DataFrame, key: str | list[str], aggs: list[Column]) -> DataFrame:
    """Fold rows per key into a result of any shape (the aggregate columns)."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(*aggs)


def filter_valid(orders: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Keep the rows the predicate accepts (by default the ``valid`` flag)."""
    return orders.filter(predicate if predicate is not None else F.col("valid"))


def key_by(df: DataFrame, expr: Column, out: str = "key") -> DataFrame:
    """Take the record key from a value expression."""
    return df.withColumn(out, expr)


def order_revenue(product_orders: DataFrame) -> DataFrame:
    """Re-key product orders by customer with their revenue: ``customerId,
    revenue = productQuantity * productPrice`` as a 64-bit integer."""
    return product_orders.select(
        "customerId",
        (F.col("productQuantity").cast("long") * F.col("productPrice").cast("long")).alias("revenue"),
    )
