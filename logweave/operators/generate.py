"""Synthetic records drawn from option lists, generated in parallel.

Rows come from ``spark.range`` (split across tasks); each field is drawn by
hashing the row's sequence number with a per-field salt and taking it modulo
the option count, then looking the option up by its index. Option lists are
numbered densely with a two-level scan, so no list is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.ordered import sequence_numbers

OPTION_BUCKETS = 64


def indexed_options(values: DataFrame, column: str, out: str = "option") -> DataFrame:
    """Distinct non-null values of ``column`` numbered ``0..k-1``: ``idx, <out>``."""
    distinct = values.select(F.col(column).alias(out)).filter(F.col(out).isNotNull()).distinct()
    bucketed = distinct.withColumn("__b", F.pmod(F.xxhash64(out), F.lit(OPTION_BUCKETS)))
    numbered = sequence_numbers(bucketed, [], "__b", [out], "idx")
    return numbered.select("idx", out)


def draw_index(seq: Column, salt: str, count: Column, seed: int) -> Column:
    """Pseudo-random index in ``[0, count)`` for row ``seq``, independent per salt."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), seq), count)


def draw_from(
    rows: DataFrame, options: DataFrame, out: str, salt: str, seed: int, seq: str = "seq"
) -> DataFrame:
    """Adds ``out``: an option drawn uniformly for each row (options from
    ``indexed_options``). The option count is a scalar subquery."""
    k = options.select(F.count(F.lit(1))).scalar()
    picked = rows.withColumn("__idx", draw_index(F.col(seq), salt, k, seed))
    return picked.join(
        options.select(F.col("idx").alias("__idx"), F.col("option").alias(out)), "__idx", "inner"
    ).drop("__idx")


def uniform_int(seq: Column, salt: str, low: int, high: int, seed: int) -> Column:
    """Pseudo-random integer in ``[low, high]`` for row ``seq``."""
    return (F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), seq), F.lit(high - low + 1)) + low).cast("int")


def draw_uuid(seq: Column, salt: str, seed: int) -> Column:
    """A random-looking (version 4) UUID for row ``seq``."""
    digest = F.sha2(F.concat_ws(":", F.lit(seed), F.lit(salt), seq.cast("string")), 256)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("4"), F.substring(digest, 14, 3)),
        F.concat(F.lit("8"), F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )


def generate_records(spark, n: int, spec: dict[str, tuple], seed: int) -> DataFrame:
    """A table of ``n`` synthetic rows (``seq`` 0..n-1 plus one column per spec):

    * ``("options", df, column)`` -- uniform draw from the distinct values of a
      DataFrame column (the option list stays distributed);
    * ``("range", low, high)`` -- uniform integer in ``[low, high]``;
    * ``("sequence", start)`` -- ``start + seq``;
    * ``("uuid",)`` -- a UUID-shaped id derived from the seed and ``seq``.
    Draws are independent per column."""
    rows = spark.range(n).withColumnRenamed("id", "seq")
    for name, kind in spec.items():
        if kind[0] == "options":
            rows = draw_from(rows, indexed_options(kind[1], kind[2]), name, name, seed)
        elif kind[0] == "range":
            rows = rows.withColumn(name, uniform_int(F.col("seq"), name, kind[1], kind[2], seed))
        elif kind[0] == "sequence":
            rows = rows.withColumn(name, F.col("seq") + F.lit(kind[1]))
        elif kind[0] == "uuid":
            rows = rows.withColumn(name, draw_uuid(F.col("seq"), name, seed))
        else:
            raise ValueError(f"unknown column spec {kind[0]!r}")
    return rows
