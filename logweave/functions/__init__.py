"""Column-level building blocks. Every function here returns a ``Column`` made of
built-in Spark expressions, which run inside the JVM and whole-stage codegen; only the
partitioner's hash runs in Arrow batches."""

from logweave.functions.draw import validity_draw, is_valid_order
from logweave.functions.murmur2 import default_partition, murmur2, murmur2_positive
from logweave.functions.times import (
    hour_start,
    millis_to_timestamp,
    timestamp_to_millis,
)

__all__ = [
    "validity_draw",
    "is_valid_order",
    "default_partition",
    "murmur2",
    "murmur2_positive",
    "hour_start",
    "millis_to_timestamp",
    "timestamp_to_millis",
]
