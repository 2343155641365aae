"""The mix against targets found by sharing out the excess step by step."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from llm.rows import WORD, corpus, frame
from logweave.llm.mixing import mix, mix_plan


def targets_by_hand(sizes: dict, weights, max_repeats: int) -> dict:
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > max_repeats * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(max_repeats * sizes[s] for s in full)
        free -= full
    return target


@pytest.mark.parametrize("weights", [(1, 2, 3), (5, 0.1), (1,)])
def test_targets_and_budgets(spark, weights):
    rows = corpus(1, 300)
    plan = mix_plan(frame(spark, rows), weights).collect()
    assert len(plan) == len(rows)
    size = {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    by_source, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in plan:
        assert r.size == size[r.id]
        assert r.taken == r.repeats * r.size <= 3 * r.size
        by_source[r.source] += r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
    expected = targets_by_hand(by_source, weights, 3)
    # Copies of a text have different ids and so different keys.
    for r in plan:
        assert r.source_size == by_source[r.source]
        assert r.target == pytest.approx(expected[r.source])
    for source, want in expected.items():
        assert abs(taken[source] - want) <= largest[source] / 2 + 1e-6


def test_mixed_rows_keep_their_columns_and_follow_the_plan(spark):
    # "target", "size" and "key" are names the operator uses itself.
    docs = frame(spark, corpus(2)).withColumn("target", F.lit("x")).withColumn("size", F.lit(None).cast("int")).withColumn("key", F.col("doc_id"))
    out = mix(docs)
    assert out.columns == docs.columns
    got = Counter(r.doc_id for r in out.collect())
    assert got == Counter({r.id: r.repeats for r in mix_plan(docs).collect() if r.repeats})
    assert got == Counter(r.doc_id for r in mix(docs.repartition(7)).collect())


def test_empty_tables_and_tables_without_words(spark):
    assert mix_plan(frame(spark, [])).collect() == []
    assert mix(frame(spark, [])).collect() == []
    rows = mix_plan(frame(spark, [(1, None, None, None, None), (2, "", "en", "a", 0)])).collect()
    assert sorted((r.id, r.size, r.target, r.taken) for r in rows) == [(1, 0, 0.0, 0), (2, 0, 0.0, 0)]


def test_repeated_rows_are_taken_together(spark):
    rows = [(1, "a b c", "en", "s", 5)] * 4 + [(2, "d", "en", "t", 1)]
    plan = mix_plan(frame(spark, rows)).collect()
    assert len({r.repeats for r in plan if r.id == 1}) == 1
