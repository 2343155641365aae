"""Jobs over the compacted lookup topics (products, customers): current and
as-of snapshots, version histories, and log compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.changelog import snapshot_asof, table_snapshot, version_history
from logweave.operators.maintenance import log_compact
from logweave.schemas import CUSTOMER_TOPIC, PRODUCT_TOPIC
from logweave.sources.sinks import publish_table
from logweave.sources.tables import read_table

# Moment for the as-of product snapshot report.
PRODUCT_SNAPSHOT_AS_OF = "2026-03-05T12:00:00Z"


def product_table(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        F.col("key").alias("id"),
        F.col("value.name").alias("name"),
        F.col("value.price").alias("price"),
        "offset",
        "timestamp",
    )


def customer_table(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        F.col("key").alias("id"), F.col("value.name").alias("name"), "offset", "timestamp"
    )


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_changelog")


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_changelog")


def product_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current product table: last version per key, tombstoned keys absent."""
    return product_table(table_snapshot(_products(spark, tables_dir)))


def customer_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customer table; a live version with an empty or null name counts."""
    return customer_table(table_snapshot(_customers(spark, tables_dir)))


def product_snapshot_asof_job(
    spark: SparkSession, tables_dir: str, as_of: str = PRODUCT_SNAPSHOT_AS_OF
) -> DataFrame:
    """The product table as it stood at ``as_of`` (an ISO instant with its zone)."""
    moment = F.lit(as_of).cast("timestamp")
    return product_table(snapshot_asof(_products(spark, tables_dir), moment))


def product_price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity interval of every product version."""
    h = version_history(_products(spark, tables_dir))
    return h.select(
        F.col("key").alias("id"),
        "offset",
        F.col("value.name").alias("name"),
        F.col("value.price").alias("price"),
        "valid_from",
        "valid_to",
    )


def customer_name_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity interval of every customer version (renames and deletions)."""
    h = version_history(_customers(spark, tables_dir))
    return h.select(
        F.col("key").alias("id"), "offset", F.col("value.name").alias("name"), "valid_from", "valid_to"
    )


def product_log_compact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the products topic (tombstones kept) and publish it atomically
    as the ``products`` log."""
    compacted = log_compact(_products(spark, tables_dir), keep_tombstones=True)
    return publish_table(compacted, PRODUCT_TOPIC, ["partition", "offset"])


def customer_log_compact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the customers topic (tombstoned keys dropped) and publish it
    atomically as the ``customers`` log."""
    compacted = log_compact(_customers(spark, tables_dir), keep_tombstones=False)
    return publish_table(compacted, CUSTOMER_TOPIC, ["partition", "offset"])
