"""Components against all pairs compared in plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from llm.rows import LOWER, WORD, corpus, frame
from logweave.llm import near_duplicates as near
from logweave.llm.components import connected_components


def shingles(text: str | None) -> frozenset:
    found = WORD.findall((text or "").translate(LOWER))
    if len(found) < 5:
        return frozenset([tuple(found)] if found else [])
    return frozenset(tuple(found[i : i + 5]) for i in range(len(found) - 4))


def by_hand(rows, percent: int) -> dict:
    sets = {r[0]: shingles(r[1]) for r in rows}
    home = {i: i for i in sets}
    find = lambda i: i if home[i] == i else find(home[i])
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                home[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def edited(rng: random.Random, text: list[str], edits: int) -> str:
    out = list(text)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"new{rng.randrange(999)}"
    return " ".join(out)


def copies(seed: int) -> list[tuple]:
    """Families of texts with a few words replaced, so that overlaps lie around the limit."""
    rng = random.Random(seed)
    rows = []
    for family in range(12):
        text = [f"f{family}w{rng.randrange(400)}" for _ in range(rng.choice([6, 60, 200, 400]))]
        rows += [edited(rng, text, rng.randint(0, 6)) for _ in range(rng.choice([1, 2, 9, 20]))]
    rng.shuffle(rows)
    return [(1000 + i, t, None, None, 0) for i, t in enumerate(rows)]


@pytest.mark.parametrize("seed,block_docs", [(1, 1024), (2, 5)])
def test_components(spark, monkeypatch, seed, block_docs):
    monkeypatch.setattr(near, "BLOCK_DOCS", block_docs)
    rows = corpus(seed, 100) + copies(seed)
    docs = frame(spark, rows).withColumn("node", F.lit("x")).withColumn("id", F.lit("y"))
    expected = by_hand(rows, 85)
    out = near.near_duplicates(docs).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in out} == expected
    assert all(r.kept == (r.id == r.component_id) for r in out)
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, c) in expected.items() if i == c)


@pytest.mark.parametrize("percent", [80, 85])
def test_least_overlap_has_a_common_key(percent):
    """Of 20,000 pairs of signatures that agree in just ``percent`` of their symbols on
    average, about one has no chunk with at most one difference."""
    chunks = near.chunks_for(percent)
    differ = np.random.default_rng(3).random((20_000, chunks, near.CHUNK)) >= percent / 100
    assert ((differ.sum(axis=2) > 1).all(axis=1)).sum() <= 5


def test_corpus_links_from_80_percent(spark):
    """Replacing one word of 60 leaves 51 of 61 shingles in common, 83.6 %."""
    text = [f"w{i}" for i in range(60)]
    other = [*text[:30], "new", *text[31:]]
    docs = frame(spark, [(1, " ".join(text), "en", "a", 0), (2, " ".join(other), "en", "a", 0)])
    assert [r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, "").collect()] == [1]
    assert near.drop_near_duplicates(docs).count() == 2


def test_tables_without_links(spark):
    assert near.near_duplicates(frame(spark, [])).collect() == []
    rows = [(1, None, None, None, None), (2, "", None, None, 0), (3, " ", None, None, 1), (None, "a b", None, None, 3)]
    out = near.near_duplicates(frame(spark, rows)).collect()
    assert sorted((r.id or 0, r.n_shingles, r.component_id, r.kept) for r in out) == [(0, 1, None, True), (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True)]


def test_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 200)]
    star = [(300, i) for i in range(301, 400)] + [(5, 399), (5, 5)]
    loop = [(500, 501), (501, 502), (502, 500), (502, 500)]
    out = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star + loop, "a long, b long"), "a", "b").collect()}
    assert out == {i: 100 for i in range(100, 201)} | {i: 5 for i in [5, *range(300, 400)]} | {i: 500 for i in (500, 501, 502)}
