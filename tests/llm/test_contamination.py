"""Passages found by the join against a search through every text. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re

import duckdb
import pytest

from llm.rows import LOWER, corpus, frame
from logweave.llm.contamination import contamination_report, find_passages

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string, doc_id string"


def words_of(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def by_hand(rows, items, window: int) -> list[tuple]:
    windows = []
    for name, text in ((i[0], i[1]) for i in items if i[0] is not None):
        found = words_of(text)
        size = min(window, len(found))
        windows += [(str(name), found[i : i + size]) for i in range(len(found) - size + 1) if size]
    out = []
    for row in rows:
        found, hit, names = words_of(row[1]), set(), set()
        for name, part in windows:
            for i in range(len(found) - len(part) + 1):
                if found[i] == part[0] and found[i : i + len(part)] == part:
                    hit |= set(range(i, i + len(part)))
                    names.add(name)
        out.append((row[0], len(found), len(hit), sorted(names)))
    return out


def planted(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Items cut from the corpus or of their own, short and long ones, and documents that
    hold them whole, in part, twice, or with a word changed."""
    rng = random.Random(seed)
    rows = corpus(seed, 100)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ünder", "don't", "a-b"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 4, 9, 10, 11, 30]))), "x") for i in range(25)]
    items += [(None, "w1 w2", "x"), (100, None, "x"), (101, "", "x"), (102, "?!", "x"), (3, "w5 w6 w7", "x"), (103, items[7][1].upper(), "x")]
    items.append((104, "again and again and again and again and again and again", "x"))
    rows.append((999, "again and " * 40, None, None, 0))
    for i in range(60):
        part = (rng.choice(items)[1] or "").split(" ")
        if i % 3 == 0:
            part[rng.randrange(len(part))] = "other"
        filler = rng.choices(vocabulary, k=rng.randint(0, 12))
        cut = rng.randint(0, len(filler))
        rows.append((1000 + i // 2, " , ".join(filler[:cut] + part[rng.choice([0, 0, 1]) :] + filler[cut:] + part[:10]), None, None, 0))
    rows += [rows[-1]] * 3 + [(None, rows[-1][1], None, None, 0)]
    return rows, items


@pytest.mark.parametrize("seed,window", [(1, 10), (2, 10), (3, 4), (4, 1)])
def test_against_a_search_through_every_text(spark, seed, window):
    rows, items = planted(seed)
    found = find_passages(frame(spark, rows).selectExpr("*", "1 AS doc", "2 AS places"), frame(spark, items, ITEMS), window)
    order = lambda r: (str(r[0]), r[1:])
    assert sorted((tuple(r) for r in found.collect()), key=order) == sorted(by_hand(rows, items, window), key=order)


def test_no_rows(spark):
    rows, items = planted(5)
    assert find_passages(frame(spark, []), frame(spark, items, ITEMS)).collect() == []
    assert {(r.n_hit, len(r["items"])) for r in find_passages(frame(spark, rows), frame(spark, [], ITEMS)).collect()} == {(0, 0)}


def test_report(spark, sf0001):
    read = lambda name: duckdb.sql(f"SELECT * FROM '{os.path.join(sf0001, name)}.parquet'").fetchall()
    expected = {
        (i, n, hit, len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), hit > 0)
        for i, n, hit, names in by_hand(read("documents"), read("benchmark"), 10)
    }
    report = contamination_report(spark, sf0001)
    assert [t for _, t in report.dtypes] == ["bigint", "bigint", "bigint", "bigint", "string", "boolean"]
    assert {tuple(r) for r in report.collect()} == expected
    assert any(r[5] for r in expected)
