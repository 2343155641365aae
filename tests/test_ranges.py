"""Ranges of numbers against sets in plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from logweave.operators.ranges import merge_ranges, outside_ranges

KEYED = "topic string, partition int, first long, last long, n long"


def by_hand(rows, apart: int) -> list[tuple]:
    out = []
    for topic, partition, first, last, n in sorted(rows):
        if out and out[-1][:2] == [topic, partition] and first - out[-1][3] <= apart:
            out[-1][3] = max(out[-1][3], last)
            out[-1][4] += n
        else:
            out.append([topic, partition, first, last, n])
    return [tuple(r) for r in out]


@pytest.mark.parametrize("seed,apart,block", [(1, 1, 65_536), (2, 1, 10), (3, 0, 7), (4, 30, 10)])
def test_merge(spark, seed, apart, block):
    rng = random.Random(seed)
    rows = []
    for _ in range(400):
        first = rng.randrange(900)
        rows.append((rng.choice("ab"), rng.randrange(2), first, first + rng.choice([0, 0, 0, 3, 60]), 1))
    merged = merge_ranges(spark.createDataFrame(rows, KEYED), ["topic", "partition"], apart, ("n",), block)
    assert sorted(tuple(r) for r in merged.collect()) == by_hand(rows, apart)


def test_outside(spark):
    rng = random.Random(5)
    ranges = by_hand([("a", p, f, f + rng.randrange(9), 1) for p in range(2) for f in rng.sample(range(200_000), 500)], 1)
    taken = {(p, i) for _, p, first, last, _ in ranges for i in range(first, last + 1)}
    rows = [(rng.randrange(3), rng.choice([rng.randrange(200_000), *[r[2] for r in ranges[:9]]])) for _ in range(3_000)]
    records = spark.createDataFrame([*rows, (None, 4), (1, None)], "partition int, offset long").withColumn("value", F.col("offset"))
    left = outside_ranges(records, spark.createDataFrame(ranges, KEYED), ["partition"], "offset")
    assert left.columns == records.columns
    expected = [r for r in rows if r not in taken] + [(None, 4), (1, None)]
    assert sorted(((r.partition, r.offset) for r in left.collect()), key=repr) == sorted(expected, key=repr)
