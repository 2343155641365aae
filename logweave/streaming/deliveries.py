"""Records of a log that a job has read before, kept as ranges of offsets.

A broker may hand a record over twice, and the copies can fall in different micro-batches.
A job therefore remembers the log positions it has read: per partition one range of
offsets, and one more for every gap in it. Their number follows the gaps, not the records.

The ranges after each batch are stored under the batch's id, so a batch that is replayed
after a failure finds the ones before it and decides the same way again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from logweave.operators.ranges import merge_ranges, outside_ranges
from logweave.operators.spread import spread
from logweave.sources.sinks import write_batch

ORDER_LOG = ("partition",)
PEOPLE_LOG = ("topic", "partition")


def read_ranges(spark: SparkSession, path: str, keys: StructType, batch_id: int) -> DataFrame:
    """The ranges of offsets read up to and including batch ``batch_id``."""
    schema = StructType([*keys, *(StructType().add("first", "long").add("last", "long").add("batch_id", LongType()))])
    return spark.read.schema(schema).parquet(path).where(F.col("batch_id") == batch_id).drop("batch_id")


def first_deliveries(
    batch: DataFrame, path: str, batch_id: int, log: tuple[str, ...] = ORDER_LOG, where: Column | None = None
) -> DataFrame:
    """The records of a micro-batch at positions that no earlier batch had, one for each
    position, and of those only the ones that meet ``where``. Positions are told apart by
    ``log`` and ``offset``; those of the whole batch are remembered under ``path``. The number
    of tasks follows the size of the batch, as a first one may hold the whole log."""
    keys = list(log)
    n_rows = batch.count()
    read = batch.select(*keys, F.col("offset").alias("first"), F.col("offset").alias("last"))
    wanted = batch if where is None else batch.where(where)
    records = spread(wanted, n_rows, *keys, "offset").dropDuplicates([*keys, "offset"])
    if batch_id > 0:
        earlier = read_ranges(batch.sparkSession, path, StructType([batch.schema[k] for k in keys]), batch_id - 1)
        read = read.union(earlier)
        records = outside_ranges(records, earlier, keys, "offset")
    write_batch(merge_ranges(read, keys, n_rows=n_rows), path, batch_id)
    return records
