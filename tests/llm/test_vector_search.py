"""Best inner products against a full sort in plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from logweave.llm import vector_search as search


def by_hand(rows: dict, queries: list, k: int) -> set:
    out = set()
    for q in queries:
        scored = sorted((-sum(x * y for x, y in zip(rows[q], v, strict=True)), i) for i, v in rows.items() if i != q)
        out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])}
    return out


@pytest.mark.parametrize("shard_rows,query_rows,leaf_rows", [(8192, 1024, 128), (150, 17, 8)])
def test_against_full_sort(spark, monkeypatch, shard_rows, query_rows, leaf_rows):
    for name, value in (("SHARD_ROWS", shard_rows), ("QUERY_ROWS", query_rows), ("LEAF_ROWS", leaf_rows)):
        monkeypatch.setattr(search, name, value)
    rng = random.Random(4)
    centres = [[rng.randint(-60, 60) for _ in range(6)] for _ in range(9)]
    rows = {i: [x + rng.randint(-3, 3) for x in rng.choice(centres)] for i in range(600)}
    rows |= {1000 + i: rows[0] for i in range(200)} | {2000: [0] * 6}
    odd = [(3000, None), (3001, []), (3002, [1, None, 1, 1, 1, 1]), (None, [9] * 6), (3010, [9] * 5)]
    vectors = spark.createDataFrame([*rows.items(), *odd], "vec_id long, vector array<long>").withColumn("id", F.lit("x"))
    out = search.top_inner_products(vectors, F.col("vec_id") % 10 == 0, 7).collect()
    assert {tuple(r) for r in out} == by_hand(rows, [i for i in rows if i % 10 == 0], 7)


def test_large_numbers(spark, tmp_path):
    rng = random.Random(5)
    rows = {i: [rng.choice([-1, 1]) * rng.randrange(2**29, 2**30) if i % 3 else rng.randint(-9, 9) for _ in range(5)] for i in range(90)}
    vectors = spark.createDataFrame(list(rows.items()), "vec_id long, vector array<long>")
    assert {tuple(r) for r in search.top_inner_products(vectors, F.col("vec_id") % 20 == 0).collect()} == by_hand(rows, range(0, 90, 20), 20)
    spark.createDataFrame([(0, [1e9, 1.0]), (1, [3e38, -1.0]), (2, [0.5, 0.5])], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {(r.vec_id, r.score) for r in search.vector_search_report(spark, str(tmp_path)).collect()}
    assert found == {(1, 2**63 - 1), (2, 64 * 10**9 * 32 + 64 * 32)}


def test_few_rows(spark):
    rows = {0: [1, 2], 1: [3, 4], 20: [5, 6]}
    vectors = spark.createDataFrame(list(rows.items()), "vec_id long, vector array<long>")
    assert {tuple(r) for r in search.top_inner_products(vectors, F.col("vec_id") % 20 == 0).collect()} == by_hand(rows, [0, 20], 20)
    assert search.top_inner_products(vectors.limit(0), F.lit(True)).collect() == []
