"""Reading and replaying keyed logs.

A log is read as the envelope ``key, value, topic, partition, offset,
timestamp`` -- the columns Spark's Kafka source produces -- from Parquet
envelopes or, where the Kafka package is installed, straight from a broker
(options are passed through unchanged). Keys are decoded on request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.asof import broadcast_if_small
from logweave.operators.records import int_key, long_key, utf8_key
from logweave.schemas import ENVELOPE


def decode_key(key: Column, key_type: str) -> Column:
    """Key bytes as ``binary`` (unchanged), ``string`` (UTF-8), or a big-endian
    ``int`` (4 bytes) / ``long`` (8 bytes), two's complement."""
    if key_type == "binary":
        return key
    if key_type == "string":
        return F.make_valid_utf8(key.cast("string"))
    if key_type in ("int", "long"):
        unsigned = F.conv(F.hex(key), 16, 10).cast("decimal(20,0)")
        width = 2**32 if key_type == "int" else 2**64
        half = F.lit(str(width // 2)).cast("decimal(20,0)")
        full = F.lit(str(width)).cast("decimal(20,0)")
        signed = F.when(unsigned >= half, unsigned - full).otherwise(unsigned)
        return signed.cast(key_type if key_type == "int" else "long")
    raise ValueError(f"unknown key type {key_type!r}")


def encode_key(key: Column, key_type: str) -> Column:
    """The inverse of ``decode_key``."""
    return {"binary": lambda c: c, "string": utf8_key, "int": int_key, "long": long_key}[key_type](key)


def log_scan(
    spark: SparkSession,
    source: str,
    key_type: str = "binary",
    streaming: bool = False,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a log as keyed records with their positions.

    ``fmt="parquet"`` reads envelope files under ``source`` (a folder for a
    stream); ``fmt="kafka"`` passes ``options`` (``kafka.bootstrap.servers``,
    ``subscribe``, ``startingOffsets``...) to Spark's Kafka source, which needs
    its package on the classpath."""
    reader = spark.readStream if streaming else spark.read
    if fmt == "parquet":
        reader = reader.schema(ENVELOPE)
    reader = reader.format(fmt).options(**(options or {}))
    df = reader.load(source) if fmt != "kafka" else reader.load()
    return df.withColumn("key", decode_key(F.col("key"), key_type))


def log_replay(
    log: DataFrame,
    start: str | DataFrame = "earliest",
    end: DataFrame | None = None,
) -> DataFrame:
    """Records from ``start`` (inclusive) to ``end`` (exclusive) per partition.

    ``start`` is ``"earliest"`` (everything), ``"latest"`` (nothing stored
    yet), or a DataFrame of ``partition, offset`` (plus ``topic`` when the log
    has one) giving the first offset to read; partitions it does not name are
    read from their beginning. ``end`` is a DataFrame of the same shape with
    exclusive end offsets. Position tables have one row per log partition, so
    they are broadcast once their size is checked."""
    if isinstance(start, str):
        if start == "earliest":
            out = log
        elif start == "latest":
            out = log.limit(0)
        else:
            raise ValueError(f"unknown start {start!r}")
    else:
        on = [c for c in ("topic", "partition") if c in start.columns]
        starts = start.select(*on, F.col("offset").alias("__start"))
        out = log.join(broadcast_if_small(starts), on, "left").filter(
            F.col("__start").isNull() | (F.col("offset") >= F.col("__start"))
        ).drop("__start")
    if end is not None:
        on = [c for c in ("topic", "partition") if c in end.columns]
        ends = end.select(*on, F.col("offset").alias("__end"))
        out = out.join(broadcast_if_small(ends), on, "left").filter(
            F.col("__end").isNull() | (F.col("offset") < F.col("__end"))
        ).drop("__end")
    return out
