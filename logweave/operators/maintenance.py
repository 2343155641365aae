"""Log maintenance as batch rewrites: compaction and time retention.

Both keep records unchanged (same partition, offset, timestamp, key, value);
they only decide which records stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.changelog import distinct_records


def log_compact(
    log: DataFrame,
    keep_tombstones: bool = False,
    key: str = "key",
    group: tuple[str, ...] = ("partition",),
) -> DataFrame:
    """Keep only the last record (largest offset) per key in each partition.

    With ``keep_tombstones`` a key whose last record is a tombstone keeps that
    tombstone; otherwise the key disappears. The result is still a log: its
    records keep their original offsets. Compacting it again changes nothing.
    ``max_by`` aggregates map-side, so a key with many versions is cheap."""
    cols = log.columns
    latest = (
        log.groupBy(*group, key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("offset")).alias("__r"))
        .select("__r.*")
    )
    return latest if keep_tombstones else latest.filter(F.col("value").isNotNull())


def log_retain(log: DataFrame, cutoff: Column) -> DataFrame:
    """Distinct records appended at or after ``cutoff`` (a per-record cut)."""
    return distinct_records(log.filter(F.col("timestamp") >= cutoff), tuple(_position(log)))


def _position(log: DataFrame) -> list[str]:
    return ["topic", "partition", "offset"] if "topic" in log.columns else ["partition", "offset"]


def retention_cutoff(as_of: Column, retention_ms: Column) -> Column:
    """``as_of - retention_ms`` milliseconds, as a timestamp."""
    return F.timestamp_micros(F.unix_micros(as_of) - retention_ms * 1000)
