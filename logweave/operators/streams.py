"""Stream-shaped steps that work on batch and streaming DataFrames alike:
running totals, de-duplication of deliveries, event-time windows and
observation of a flow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from logweave.operators.ordered import session_starts


def stream_running_total(stream: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """Running total per key. On a stream, write it in ``update`` output mode:
    each batch emits only the keys whose total changed. No watermark, so the
    state holds every key (no record is ever late)."""
    return stream.groupBy(key).agg(F.sum(F.col(value).cast("long")).alias(out))


def dedupe_deliveries(
    df: DataFrame,
    identity: list[str],
    time: str | None = None,
    horizon: str | None = None,
) -> DataFrame:
    """Drop copies made by retries or redelivery: rows equal in ``identity``
    count once. With ``time`` and ``horizon`` (a stream), copies are only
    matched within the event-time horizon, so the state stays bounded."""
    if time is None or horizon is None:
        return df.dropDuplicates(identity)
    return df.withWatermark(time, horizon).dropDuplicatesWithinWatermark(identity)


def _window_select(grouped: DataFrame, keys: list[str]) -> DataFrame:
    return grouped.select(
        *keys,
        F.col("__w.start").alias("window_start"),
        F.col("__w.end").alias("window_end"),
        *[c for c in grouped.columns if c not in (*keys, "__w")],
    )


def window_tumbling(
    df: DataFrame, time: str, size: str, keys: list[str], aggs: list[Column], watermark: str | None = None
) -> DataFrame:
    """Aggregates over epoch-aligned, non-overlapping windows ``[start, end)``."""
    src = df.withWatermark(time, watermark) if watermark else df
    return _window_select(src.groupBy(*keys, F.window(time, size).alias("__w")).agg(*aggs), keys)


def window_hopping(
    df: DataFrame,
    time: str,
    size: str,
    slide: str,
    keys: list[str],
    aggs: list[Column],
    watermark: str | None = None,
) -> DataFrame:
    """Aggregates over overlapping windows of ``size`` starting every ``slide``;
    a row counts in every window that contains it."""
    src = df.withWatermark(time, watermark) if watermark else df
    return _window_select(src.groupBy(*keys, F.window(time, size, slide).alias("__w")).agg(*aggs), keys)


def window_session(
    df: DataFrame,
    time: str,
    gap_seconds: int,
    keys: list[str],
    aggs: list[Column],
    watermark: str | None = None,
    bucket_seconds: int = 60,
) -> DataFrame:
    """Aggregates over activity sessions: a session ends ``gap_seconds`` after its
    last row, a gap of exactly ``gap_seconds`` continues it, and sessions have no
    maximum length.

    A stream (``df.isStreaming``) uses Spark's ``session_window`` with the
    watermark. In batch, sessions come from a two-level ordered scan over time
    buckets, so a key holding a large share of the rows is split across tasks,
    then a keyed aggregate; ``window_end`` is the last row's time plus the gap."""
    if df.isStreaming:
        src = df.withWatermark(time, watermark) if watermark else df
        win = F.session_window(time, f"{gap_seconds} seconds").alias("__w")
        return _window_select(src.groupBy(*keys, win).agg(*aggs), keys)
    bucketed = df.withColumn("__bucket", F.floor(F.unix_seconds(F.col(time)) / bucket_seconds))
    tagged = session_starts(bucketed, keys, "__bucket", time, gap_seconds, "window_start")
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    return tagged.groupBy(*keys, "window_start").agg((F.max(time) + gap).alias("window_end"), *aggs)


def stream_observe(df: DataFrame, name: str, metrics: list[Column]) -> tuple[DataFrame, Observation]:
    """Watch rows pass without changing them: named metrics (counts, sums) are
    computed as the rows flow. For a batch DataFrame read the returned
    ``Observation`` after an action; a streaming query reports the metrics per
    batch in its progress (``observedMetrics``)."""
    if df.isStreaming:
        return df.observe(name, *metrics), None
    observation = Observation(name)
    return df.observe(observation, *metrics), observation
