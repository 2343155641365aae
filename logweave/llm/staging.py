"""Intermediate results that outlive the executors that made them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from logweave.sources.sinks import warehouse_root


def shared_folder(spark: SparkSession) -> str:
    """The cluster's ``spark.checkpoint.dir``; where that is unset, a folder in
    the warehouse, which all executors can reach as well."""
    return (spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_root(spark)}/staged").rstrip("/")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    The result no longer depends on the steps before it, so they run once, and a
    lost executor costs only the tasks it was running. Spark also knows its real
    size, which decides whether a later join broadcasts it. The files stay: the
    returned DataFrame reads them whenever it is used. They go with the rest of
    the checkpoint folder when the application's leftovers are cleared."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
