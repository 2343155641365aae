"""As-of lookups: attach to each fact the version of a key that was in effect at
the fact's time.

Spark has no as-of join. Two plans give the same result:

* ``asof_merge`` lays facts and versions of a key out in one order of time and carries the
  last version along, in two levels, so that neither a hot key nor one with very many
  versions is read by a single task. Its work grows with the number of rows, however
  versions are spread over keys and time.
* A changelog that is proven small is broadcast, so that the facts stay where they are: it
  is turned into disjoint validity intervals per key (``changelog.effective_versions``),
  cut at the borders of time buckets, and facts join them on ``(key, bucket)`` plus the
  range condition. That is only done if no bucket holds more than a few versions of a key.

Streams, which can't be sorted, always use the second plan.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.changelog import effective_versions
from logweave.operators.ordered import running_max

DEFAULT_BROADCAST_LIMIT = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
#: Buckets per version of an average key.
PER_VERSION = 4
#: Versions of a key in a bucket that a fact is compared with at most, unless it is streamed.
MOST_COMPARED = 32
#: Times are scanned in blocks of a minute.
BLOCK_MICROS = 60_000_000


def _bytes(df: DataFrame) -> Column:
    """The size of a row, measured as its JSON text."""
    return F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))


def fits_broadcast(df: DataFrame, limit: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``limit`` rows and about ``max_bytes`` of
    data (each row measured as its JSON text). Every task counts what it reads and
    hands on two numbers."""
    if limit <= 0:
        return False
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.sum(_bytes(df)).alias("b")).first()
    return stats["n"] <= limit and (stats["b"] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when ``fits_broadcast`` proves it small;
    otherwise unchanged, so the planner picks a shuffle join (and adaptive
    execution can still switch to a broadcast at run time)."""
    return F.broadcast(df) if fits_broadcast(df, limit) else df


class _Buckets(NamedTuple):
    """Equal stretches of time from the first version of a changelog to its last. All
    later times belong to the last bucket, since nothing changes any more."""

    start: int
    width: int
    last: int

    def of(self, time: Column) -> Column:
        return F.least(F.floor((F.unix_micros(time) - self.start) / self.width), F.lit(self.last))


def _measured(changelog: DataFrame, limit: int) -> tuple[_Buckets, bool]:
    """The buckets for a changelog, and whether its cut intervals fit a broadcast."""
    time = F.unix_micros("timestamp")
    stats = changelog.agg(
        F.count("key").alias("versions"),
        F.count_distinct("key").alias("keys"),
        F.sum(_bytes(changelog)).alias("bytes"),
        F.min(time).alias("first"),
        F.max(time).alias("last"),
    ).first()
    if not stats.versions or stats["first"] is None:
        return _Buckets(0, 1, 0), limit > 0
    buckets = PER_VERSION * stats.versions // stats["keys"]
    width = (stats["last"] - stats["first"]) // buckets + 1
    rows = (1 + PER_VERSION) * stats.versions
    small = rows <= limit and (1 + PER_VERSION) * stats.bytes <= DEFAULT_BROADCAST_BYTES
    return _Buckets(stats["first"], width, buckets - 1), small


def asof_merge(facts: DataFrame, versions: DataFrame, keys: list[str], at: str, block: int, out: str = "version") -> DataFrame:
    """``facts`` with ``out``, the largest ``version`` of the same keys whose ``at`` is not
    after the fact's, or null.

    ``versions`` has the columns ``keys``, ``at`` and ``version`` (of any type that has an
    order). ``at`` is a whole number; rows are scanned in blocks of ``block`` of it. Facts
    without a key or an ``at`` have no version."""
    complete = F.lit(True)
    for c in (*keys, at):
        complete &= F.col(c).isNotNull()
    version = versions.schema["version"].dataType
    rows = facts.where(complete).select(*keys, at, F.struct("*").alias("__fact"), F.lit(None).cast(version).alias("__version"))
    known = versions.where(complete).select(*keys, at, F.lit(None).cast(rows.schema["__fact"].dataType).alias("__fact"), F.col("version").alias("__version"))
    both = rows.union(known).withColumn("__b", F.floor(F.col(at) / block))
    found = running_max(both, keys, "__b", at, F.col("__version"), out).where(F.col("__fact").isNotNull())
    return found.select("__fact.*", out).union(facts.where(~complete).withColumn(out, F.lit(None).cast(version)))


def _merged_lookup(facts: DataFrame, changelog: DataFrame, key: str, time: str, how: str, prefix: str) -> DataFrame:
    versions = changelog.select(F.col("key").alias("__k"), F.unix_micros("timestamp").alias("__at"), F.struct("offset", "value").alias("version"))
    timed = facts.withColumns({"__k": F.col(key), "__at": F.unix_micros(F.col(time))})
    found = asof_merge(timed, versions, ["__k"], "__at", BLOCK_MICROS, "__latest")
    if how == "inner":
        found = found.where(F.col("__latest").isNotNull())
    return found.select(*facts.columns, F.col("__latest.offset").alias(f"{prefix}offset"), F.col("__latest.value").alias(f"{prefix}value"))


def asof_lookup(
    facts: DataFrame,
    changelog: DataFrame,
    fact_key: str,
    fact_time: str = "timestamp",
    how: str = "inner",
    prefix: str = "v_",
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Join each fact to the changelog version in effect at ``fact_time``.

    Adds ``<prefix>offset`` and ``<prefix>value`` (the version's offset and value;
    a null value means the key was deleted). With ``how="inner"`` facts without
    any version by their time are dropped; with ``how="left"`` they are kept
    with nulls. ``facts`` may be a stream.
    """
    buckets, small = _measured(changelog, broadcast_limit)
    if not facts.isStreaming:
        crowded = changelog.groupBy("key", buckets.of(F.col("timestamp"))).count().where(F.col("count") > MOST_COMPARED)
        if not small or not crowded.isEmpty():
            return _merged_lookup(facts, changelog, fact_key, fact_time, how, prefix)
    # Without an end, an interval reaches the last bucket: ``least`` skips nulls.
    until = buckets.of(F.col("valid_to") - F.expr("INTERVAL 1 MICROSECOND"))
    versions = effective_versions(changelog, small=small).select(
        F.col("key").alias("__k"),
        F.explode(F.sequence(buckets.of(F.col("valid_from")), until)).alias("__b"),
        F.col("valid_from").alias("__from"),
        F.col("valid_to").alias("__to"),
        F.col("offset").alias(f"{prefix}offset"),
        F.col("value").alias(f"{prefix}value"),
    )
    t = F.col(fact_time)
    in_range = (t >= F.col("__from")) & (F.col("__to").isNull() | (t < F.col("__to")))
    same = (F.col(fact_key) == F.col("__k")) & (buckets.of(t) == F.col("__b"))
    joined = facts.join(F.broadcast(versions) if small else versions, same & in_range, how)
    return joined.drop("__k", "__b", "__from", "__to")
