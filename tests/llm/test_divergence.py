"""Divergences against sums over all terms in plain Python. Texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from llm.rows import LOWER, corpus, frame
from logweave.llm import divergence
from logweave.llm.divergence import divergence_report, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_hand(rows, documents: int, top: int) -> list[tuple]:
    groups, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = TERM.findall((text or "").translate(LOWER))
        groups[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    out = []
    for lang in {lang for lang, _ in groups}:
        usual = [t for t, n in holders[lang].items() if n >= documents]
        sources = {s: c for (g, s), c in groups.items() if g == lang}

        def frequencies(counts: Counter, usual: list = usual) -> dict:
            total = sum(counts[t] for t in usual)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(usual)) for t in usual}

        whole = frequencies(sum(sources.values(), Counter()))
        shares = {s: frequencies(c) for s, c in sources.items()}
        for s, p in shares.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in usual), o.encode()) for o, q in shares.items() if o != s]
            terms = [(whole[t] - p[t], t.encode()) for t in usual if sources[s][t] and p[t] > whole[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(values, 1)]
    return sorted(out)


@pytest.mark.parametrize("seed,documents,top,block", [(1, 1, 50, 4096), (2, 3, 2, 7), (3, 30, 50, 5), (4, 1000, 50, 4096)])
def test_against_sums_over_all_terms(spark, monkeypatch, seed, documents, top, block):
    monkeypatch.setattr(divergence, "TERMS", block)
    monkeypatch.setattr(divergence, "SOURCES", block)
    rng = random.Random(seed)
    rows = [(i, t, lang, source and f"{source}{rng.randrange(6)}", n) for i, t, lang, source, n in corpus(seed, 300)]
    rows += [(1, "alone in its language", "xx", "one", 0), (2, None, "yy", None, 0), (3, "12 34", "yy", "b", 0), rows[0]]
    docs = frame(spark, rows).selectExpr("*", "1 AS term", "2 AS count").repartition(3)
    assert sorted(tuple(r) for r in source_divergence(docs, documents, top).collect()) == by_hand(rows, documents, top)


def test_terms_are_handed_on_in_parts(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_TERMS", 1)
    rows = corpus(5, 100)
    assert sorted(tuple(r) for r in source_divergence(frame(spark, rows), 2).collect()) == by_hand(rows, 2, 50)


def test_no_rows(spark):
    assert source_divergence(frame(spark, [])).collect() == []


def test_report(spark, sf001):
    report = divergence_report(spark, sf001)
    assert report.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
    rows = duckdb.sql(f"SELECT * FROM '{sf001}/documents.parquet'").fetchall()
    assert sorted(tuple(r) for r in report.collect()) == by_hand(rows, 30, 50)
