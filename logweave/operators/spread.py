"""Shuffles whose tasks stay the same size while tables grow.

By default, a shuffle has the number of partitions that the session sets. That number is
the same for any table, so what a task reads and holds would grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a task gets from a shuffle.
ROWS_PER_TASK = 500_000


def spread(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``rows``, which are about ``n_rows``, dealt out by ``keys`` to as many tasks as their
    number asks for. Grouping by these keys, or by these and others, moves no row again.

    All rows with equal keys meet in one task, so the keys should tell most rows apart."""
    return rows.repartition(max(1, -(-n_rows // ROWS_PER_TASK)), *keys)
