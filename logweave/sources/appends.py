"""Appending to logs that others read.

A log consists of parts: folders of Parquet files that are written once and never changed.
The catalog table ``<log>_parts`` lists them in order. To append is to write a new part and
then to switch that table to a list with one more row, so readers see all records of a part
or none, and a write that fails leaves nothing behind that counts. The list also says where
the offsets of each part end, which is where the next part begins.

Each append has a name of its own. Repeated under the same name, after a failure or by
mistake, it adds nothing and returns what it added the first time. One writer at a time may
append to a log, as the catalog can't tell that two have read the same list.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.ordered import sequence_numbers
from logweave.sources.sinks import publish_table, sink_path, table_name

PARTS = "part INT, run STRING, path STRING, ends ARRAY<STRUCT<place: STRING, next: BIGINT>>"


def _place(keys: list[str]) -> Column:
    return F.to_json(F.struct(*keys)).alias("place")


def log_of(tables_dir: str, table: str) -> str:
    """The name of the log that begins with a table of a folder."""
    return f"{table}.{hashlib.sha1(tables_dir.encode()).hexdigest()[:12]}"


def log_parts(spark: SparkSession, log: str) -> list:
    """The parts of a log, oldest first; none if it doesn't exist."""
    name = table_name(f"{log}_parts")
    return sorted(spark.read.table(name).collect(), key=lambda p: p.part) if spark.catalog.tableExists(name) else []


def read_log(spark: SparkSession, log: str, schema: str) -> DataFrame:
    """All records of a log, those of its first part included."""
    return spark.read.schema(schema).parquet(*[p.path for p in log_parts(spark, log)])


def append_records(
    records: DataFrame, log: str, run: str, order: list[str], block: Column, keys: tuple[str, ...] = ("partition",), first_part: str | None = None
) -> DataFrame:
    """Append ``records`` to ``log`` and return them with their ``offset``.

    Offsets continue without gaps from the end of each partition (``keys``), in ``order``;
    ``block`` cuts that order into stretches that a task can number. ``run`` names the
    append. A log that doesn't exist yet begins with ``first_part``, an existing folder or
    file of records, which stays where it is, or else with offset 0."""
    spark, parts = records.sparkSession, log_parts(spark=records.sparkSession, log=log)
    known = {p.run: p.path for p in parts}
    path = known.get(run)
    if path is None:
        rows = [tuple(p) for p in parts]
        if not parts and first_part:
            ends = spark.read.parquet(first_part).groupBy(*keys).agg((F.max("offset") + 1).alias("next")).select(_place(list(keys)), "next")
            rows = [(0, "", first_part, [tuple(r) for r in ends.collect()])]
        ends = {end[0]: end[1] for row in rows for end in row[3]}
        numbered = sequence_numbers(records.withColumn("__block", block), list(keys), "__block", order, "__nth")
        starts = F.broadcast(spark.createDataFrame(list(ends.items()), "place STRING, next BIGINT"))  # a row for each partition
        placed = numbered.withColumn("place", _place(list(keys))).join(starts, "place", "left")
        offset = F.coalesce("next", F.lit(0)) + F.col("__nth")
        path = f"{sink_path(spark, log)}/part-{uuid.uuid4().hex}"
        placed.withColumn("offset", offset).drop("place", "next", "__block", "__nth").write.parquet(path)
        added = spark.read.parquet(path).groupBy(*keys).agg((F.max("offset") + 1).alias("next")).select(_place(list(keys)), "next")
        rows.append((len(rows), run, path, [tuple(r) for r in added.collect()]))
        publish_table(spark.createDataFrame(rows, PARTS), f"{log}_parts")
    return spark.read.schema(records.withColumn("offset", F.lit(0).cast("long")).schema).parquet(path)
