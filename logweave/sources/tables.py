"""Readers for log tables stored as Parquet, one dataset per table under a folder.

Tables are read with their declared schema (see ``logweave.schemas``), so a
Parquet scan prunes columns and pushes filters down as usual. A table is one file or
a folder of part files, for batch and streaming reads alike.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logweave.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table; known log tables use their declared schema."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table: ``<name>.parquet`` and any ``<name>-*.parquet``
    beside it, each a file or a folder of part files. A file added later is new input. A
    table that isn't there raises the same error as a batch read."""
    path = os.path.join(tables_dir, f"{name}{{.parquet,-*.parquet}}")
    spark.read.schema(TABLES[name]).parquet(path)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
