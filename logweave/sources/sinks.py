"""Where jobs write, and how they replace what they wrote.

* Tables and logs that a job produces live in the session catalog, stored
  under ``spark.sql.warehouse.dir`` (a shared location on a cluster).
* ``publish_table`` replaces a table atomically: the new contents are written
  to a fresh versioned folder first, and only then is the catalog entry pointed
  at it. Readers see the old version or the new one, never a half-written mix,
  and a failed write leaves the old version in place. Older version folders are
  left for the operator's retention tooling; this module never deletes data.
* ``write_batch`` is the idempotent sink for ``foreachBatch``: each micro-batch
  lands in its own ``batch_id=<n>`` partition through dynamic partition
  overwrite, so a batch replayed after a failure replaces its own earlier
  attempt instead of adding to it.
* ``state_root`` names the shared folder for streaming checkpoints: the
  session's ``spark.sql.streaming.checkpointLocation`` when set, else the
  cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NAME = re.compile(r"[^A-Za-z0-9_]")


def table_name(name: str) -> str:
    """Catalog name for a topic or table name (``order.validated`` -> ``order_validated``)."""
    return _NAME.sub("_", name)


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def state_root(spark: SparkSession) -> str:
    """Shared folder for streaming checkpoints, read from the session's settings."""
    root = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir or "
            "spark.sql.streaming.checkpointLocation"
        )
    return root.rstrip("/")


def _table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def publish_table(
    df: DataFrame, name: str, sort_by: list[str] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Write ``df`` as the new version of catalog table ``name`` and switch the
    table to it atomically; returns the published table. ``sort_by`` orders rows
    within each written file (for example a log by partition and offset), which
    keeps Parquet min/max statistics tight for later range filters."""
    spark = df.sparkSession
    tname = table_name(name)
    location = f"{warehouse_root(spark)}/logweave/{tname}/v-{uuid.uuid4().hex}"
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("errorifexists").format(fmt).save(location)
    if _table_exists(spark, tname):
        spark.sql(f"ALTER TABLE {tname} SET LOCATION '{location}'")
        spark.catalog.refreshTable(tname)
    else:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(f"CREATE TABLE {tname} ({ddl}) USING {fmt} LOCATION '{location}'")
    return spark.read.table(tname)


def sink_path(spark: SparkSession, name: str) -> str:
    """Folder of a streaming sink (or a log written batch by batch)."""
    return f"{warehouse_root(spark)}/logweave/{table_name(name)}"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Idempotent per-batch write: replaces the ``batch_id=<n>`` partition only."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .format(fmt)
        .save(path)
    )


def read_batches(spark: SparkSession, path: str, schema_ddl: str | None = None, fmt: str = "parquet") -> DataFrame:
    """All batches written by ``write_batch`` under ``path``, with their ``batch_id``."""
    reader = spark.read
    if schema_ddl:
        reader = reader.schema(schema_ddl + ", batch_id BIGINT")
    return reader.format(fmt).load(path)
