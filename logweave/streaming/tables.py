"""Tables kept current from a stream, stored as the changes of each micro-batch.

A batch stores only the keys it changed, under its own id, so a replayed batch replaces
its earlier attempt. Every ``FULL_EVERY``-th batch stores the whole table instead: readers
start from the last of those and merge the few batches after it. The work of a batch
follows the number of changed keys, and that of a reader the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logweave.operators.changelog import latest_per_key
from logweave.plans.changelogs import product_table
from logweave.sources.sinks import write_batch
from logweave.sources.tables import read_table_stream
from logweave.streaming.common import checkpoint_path, output_path, run_until_caught_up

FULL_EVERY = 50

Merge = Callable[[DataFrame], DataFrame]


def stored_table(spark: SparkSession, path: str, schema: StructType, merge: Merge, before: int | None = None) -> DataFrame:
    """The table after the last stored batch, or after the last one before batch ``before``.
    ``merge`` reduces rows of several batches to one per key. Before the first batch, it is
    empty."""
    if before == 0:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(StructType([*schema, StructField("batch_id", LongType())])).parquet(path)
    if before is None:
        before = (stored.agg(F.max("batch_id")).first()[0] or 0) + 1
    last_full = before // FULL_EVERY * FULL_EVERY - 1
    return merge(stored.filter((F.col("batch_id") >= last_full) & (F.col("batch_id") < before)).drop("batch_id"))


def store_changes(changes: DataFrame, path: str, batch_id: int, merge: Merge) -> None:
    """Store what a batch changed; every ``FULL_EVERY``-th time, the whole table."""
    if (batch_id + 1) % FULL_EVERY == 0:
        earlier = stored_table(changes.sparkSession, path, changes.schema, merge, batch_id)
        changes = merge(earlier.unionByName(changes))
    write_batch(changes, path, batch_id)


def maintain_table(
    spark: SparkSession,
    tables_dir: str,
    changelog: str,
    name: str,
    max_files: int | None = None,
) -> DataFrame:
    """Keep the table ``name`` current from the changelog stream until caught up; returns
    the stored table. The record with the largest offset wins, whatever order records
    arrive in. Tombstones stay stored, so that an older version that arrives late never
    brings a deleted key back."""
    path = output_path(spark, name, tables_dir)
    stream = read_table_stream(spark, tables_dir, changelog, max_files)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store_changes(latest_per_key(batch), path, batch_id, latest_per_key)

    run_until_caught_up(stream.writeStream.foreachBatch(upsert), checkpoint_path(spark, name, tables_dir))
    return stored_table(spark, path, stream.schema, latest_per_key)


def product_table_stream_job(
    spark: SparkSession, tables_dir: str, max_files: int | None = None
) -> DataFrame:
    """Current product table maintained from the products changelog stream."""
    stored = maintain_table(spark, tables_dir, "product_changelog", "product_table", max_files)
    return product_table(stored.filter(F.col("value").isNotNull()))
