"""Sets of whole numbers kept as ranges, such as the offsets that a job has read.

A log is read almost in order, so one range per partition and one more for every gap say
what thousands of millions of rows would. Ranges are ``first`` to ``last``, both inclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.asof import asof_merge
from logweave.operators.spread import spread

#: Numbers are scanned in blocks of this size before the blocks are put together.
BLOCK = 65_536


def _joined(rows: DataFrame, keys: list[str], apart: int, sums: list[str]) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(before.isNull() | (F.col("first") - before > apart), F.col("first"))
    begun = F.max("__opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    grouped = rows.withColumn("__opens", opens).withColumn("__begun", begun).groupBy(*keys, F.col("__begun"))
    return grouped.agg(F.max("last").alias("last"), *[F.sum(c).cast("long").alias(c) for c in sums]).withColumnRenamed("__begun", "first")


def merge_ranges(
    rows: DataFrame, keys: list[str], apart: int = 1, sums: tuple[str, ...] = (), block: int = BLOCK, n_rows: int | None = None
) -> DataFrame:
    """Per key, ranges that overlap or lie at most ``apart`` from each other become one
    (1: next to each other). Columns: ``keys``, ``first``, ``last`` and the totals of
    ``sums``. Ranges are joined within blocks first, so a key with very many is shared out.
    With ``n_rows``, about how many ``rows`` there are, the number of tasks follows them."""
    blocks = rows.withColumn("__block", F.floor(F.col("first") / block))
    if n_rows is not None:
        blocks = spread(blocks, n_rows, *keys, "__block")
    within = _joined(blocks, [*keys, "__block"], apart, list(sums))
    return _joined(within, keys, apart, list(sums)).select(*keys, "first", "last", *sums)


def outside_ranges(rows: DataFrame, ranges: DataFrame, keys: list[str], number: str) -> DataFrame:
    """The ``rows`` whose ``number`` lies in none of the ``ranges`` of their key. Ranges are
    disjoint, as from ``merge_ranges``. Rows without a key or number stay."""
    starts = ranges.select(*keys, F.col("first").alias(number), F.col("last").alias("version"))
    found = asof_merge(rows, starts, keys, number, BLOCK, "__last")
    inside: Column = F.coalesce(F.col("__last") >= F.col(number), F.lit(False))
    return found.where(~inside).drop("__last")
