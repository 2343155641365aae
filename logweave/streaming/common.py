"""Shared plumbing for the continuous jobs.

Every job keeps its progress in a checkpoint under the session's shared
checkpoint folder and writes through a sink that tolerates a replayed batch:
either Spark's file sink (exactly-once through its metadata log) or
``foreachBatch`` with a per-batch overwrite. Names include a digest of the
source folder, so two deployments reading different logs never share state.

``run_until_caught_up`` drives a query with ``availableNow``: it processes
everything present when it starts, in as many batches as the source limits
allow, then stops. Started again later, it resumes after the last committed
batch.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logweave.sources.sinks import sink_path, state_root, table_name


def _digest(source: str) -> str:
    return hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]


def stream_name(name: str, source: str) -> str:
    return f"{table_name(name)}_{_digest(source)}"


def checkpoint_path(spark: SparkSession, name: str, source: str) -> str:
    return f"{state_root(spark)}/logweave/{stream_name(name, source)}"


def output_path(spark: SparkSession, name: str, source: str) -> str:
    return sink_path(spark, f"streams/{stream_name(name, source)}")


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> StreamingQuery:
    """Start the query with its checkpoint, process all available input, wait."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = w.start(path) if path is not None else w.start()
    query.awaitTermination()
    return query
