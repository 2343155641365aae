"""The best documents against scores of all documents in plain Python. Texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import duckdb
import pytest

from llm.rows import LOWER, corpus, frame
from logweave.llm import lexical_search
from logweave.llm.lexical_search import build_index, lexical_search_report, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string, doc_id string"


def by_hand(rows, items, k: int) -> list[tuple]:
    terms = lambda text: Counter(TERM.findall((text or "").translate(LOWER)))
    docs = [(r[0], terms(r[1])) for r in rows if r[0] is not None]
    docs = [(i, t, t.total()) for i, t in docs if t]
    total = sum(n for _, _, n in docs)
    df = Counter(term for _, found, _ in docs for term in found)
    asked: dict = {}
    for i, text in ((i[0], i[1]) for i in items if i[0] is not None):
        asked.setdefault(i, set()).update(terms(text))
    out = []
    for item, wanted in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[t] + 1))) for t in wanted}
        scores = []
        for i, found, n in docs:
            norm = 100 - 90 + (90 * n * len(docs)) // total
            score = sum(w * ((10**9 * found[t]) // (1000 * found[t] + 8 * norm)) for t, w in weight.items())
            scores += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("seed,k,item_terms", [(1, 10, 200_000), (2, 3, 40), (3, 500, 200_000)])
def test_against_scores_of_all_documents(spark, monkeypatch, seed, k, item_terms):
    monkeypatch.setattr(lexical_search, "ITEM_TERMS", item_terms)
    rng = random.Random(seed)
    rows = [(r[0], r[1], "x", r[3], r[4]) for r in corpus(seed, 300)]
    rows += [(5000 + i, " ".join(rng.choices([f"rare{j}" for j in range(300)], k=rng.choice([1, 5, 900]))), None, None, 0) for i in range(60)]
    rows += [(None, "rare1 rare2", None, None, 0), rows[-1], (rows[-1][0], "rare3", None, None, 0)]
    words = [f"w{i}" for i in range(60)] + [f"RARE{i}" for i in range(300)] + ["Ünder", "the", "nowhere", "no-where"]
    items = [(i, "; ".join(rng.choices(words, k=rng.choice([1, 3, 30]))), "x") for i in range(30)]
    items += [(None, "w1", "x"), (100, None, "x"), (101, "", "x"), (2, "w9 rare7", "x")]
    docs = frame(spark, rows).selectExpr("*", "1 AS id", "2 AS item", "3 AS items").repartition(3)
    found = search(build_index(docs), docs, frame(spark, items, ITEMS), k).collect()
    assert sorted(tuple(r) for r in found) == by_hand(rows, items, k)


def test_no_rows(spark):
    docs, none = frame(spark, corpus(1)), frame(spark, [])
    items = frame(spark, [(1, "w1 w2", "")], ITEMS)
    assert search(build_index(none), none, items).collect() == []
    assert search(build_index(docs), docs, frame(spark, [], ITEMS)).collect() == []
    assert search(build_index(docs), docs, frame(spark, [(1, "nowhere", "")], ITEMS)).collect() == []


def test_report(spark, sf0001):
    read = lambda name: duckdb.sql(f"SELECT * FROM '{sf0001}/{name}.parquet'").fetchall()
    report = lexical_search_report(spark, sf0001)
    assert report.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(tuple(r) for r in report.collect()) == by_hand(read("documents"), read("benchmark"), 10)
