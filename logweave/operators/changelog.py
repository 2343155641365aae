"""From a changelog (one row per version of a key, a null value deleting the key)
to tables: the current snapshot, the snapshot as of a moment, and the validity
interval of every version.

All of these are keyed aggregates (combined map-side) or two-level ordered
scans per key (``logweave.operators.ordered``), so a key with a large share of
the versions is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.ordered import next_value, running_max

# Offsets per block in the two-level scan over a key's versions.
OFFSET_BLOCK = 65_536


def distinct_records(log: DataFrame, position: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per log position: redelivered copies (identical rows at the same
    position) collapse. Partial aggregation removes copies map-side first."""
    return log.dropDuplicates(list(position))


def latest_per_key(changelog: DataFrame, key: str = "key", order: str = "offset") -> DataFrame:
    """The row with the largest ``order`` for each key, tombstones included.

    ``max_by`` is a plain aggregate, so it combines map-side and a hot key
    costs no more than any other key."""
    cols = changelog.columns
    return (
        changelog.groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("__r"))
        .select("__r.*")
    )


def table_snapshot(changelog: DataFrame, key: str = "key", order: str = "offset") -> DataFrame:
    """Current table: last version per key wins, a tombstone (null value) deletes
    the key. Rows keep the changelog's columns."""
    return latest_per_key(changelog, key, order).filter(F.col("value").isNotNull())


def snapshot_asof(changelog: DataFrame, as_of: Column | str, key: str = "key") -> DataFrame:
    """The table as it stood at ``as_of``: only versions appended by then count."""
    moment = F.to_timestamp(F.lit(as_of)) if isinstance(as_of, str) else as_of
    return table_snapshot(changelog.filter(F.col("timestamp") <= moment), key)


def _hour(ts: str) -> Column:
    return F.floor(F.unix_seconds(F.col(ts)) / 3600)


def version_history(changelog: DataFrame, key: str = "key") -> DataFrame:
    """Every live version with its validity interval ``[valid_from, valid_to)``.

    Versions of a key are ordered by offset; a version is valid from its own
    timestamp until the timestamp of the key's next record (another version or a
    tombstone), open-ended (null) for the last one. Tombstones produce no row.
    The next record is found by a two-level scan over offset blocks, so a key
    with very many versions is not read by one task.
    """
    records = distinct_records(changelog).withColumn(
        "__blk", F.floor(F.col("offset") / F.lit(OFFSET_BLOCK))
    )
    nexts = next_value(records, [key], "__blk", ["offset"], "timestamp", "valid_to")
    return nexts.filter(F.col("value").isNotNull()).select(
        key, "offset", "value", F.col("timestamp").alias("valid_from"), "valid_to"
    )


def effective_versions(changelog: DataFrame, key: str = "key", small: bool = False) -> DataFrame:
    """Intervals over which one version of a key is in effect, for as-of lookups.

    The version in effect at time ``t`` is the key's record with the largest
    offset among those appended at or before ``t``. It can only change at a
    timestamp where the key has a record, so per key and timestamp we take the
    running maximum (by offset) over all records up to that timestamp and keep
    it until the key's next timestamp. Rows: ``key, valid_from, valid_to``
    (null when open-ended), ``offset`` of the version in effect and its
    ``value`` (null while the key is deleted).

    Both the running maximum and the next timestamp are two-level scans over
    hours of append time, so a key with very many versions is spread over many
    tasks. When the caller has proven the whole changelog small (``small``), no
    key can be large and one window per key does the same in fewer stages.
    """
    per_time = changelog.groupBy(key, "timestamp").agg(
        F.max(F.struct("offset", "value")).alias("latest")
    )
    if small:
        w = Window.partitionBy(key).orderBy("timestamp")
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return per_time.select(
            F.col(key),
            F.col("timestamp").alias("valid_from"),
            F.lead("timestamp").over(w).alias("valid_to"),
            F.max("latest").over(upto).alias("version"),
        ).select(key, "valid_from", "valid_to", "version.offset", "version.value")
    per_time = per_time.withColumn("__hour", _hour("timestamp"))
    running = running_max(per_time, [key], "__hour", "timestamp", F.col("latest"), "version")
    timed = next_value(running, [key], "__hour", ["timestamp"], "timestamp", "valid_to")
    return timed.select(
        F.col(key),
        F.col("timestamp").alias("valid_from"),
        "valid_to",
        F.col("version.offset").alias("offset"),
        F.col("version.value").alias("value"),
    )
