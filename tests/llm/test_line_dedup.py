from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from llm.rows import LOWER, corpus, frame
from logweave.llm.line_dedup import dedup_lines


def by_hand(rows, least: int, documents: int) -> dict:
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for r in rows:
        for line in (r[1] or "").split("\n"):
            if len(key(line)) >= least and r[0] is not None:
                holders[key(line)].add(r[0])
    drops = {k: max(v) for k, v in holders.items() if len(v) >= documents}
    return {r[0]: r[1] and "\n".join(x for x in r[1].split("\n") if drops.get(key(x), r[0]) == r[0] or r[0] is None) for r in rows}


@pytest.mark.parametrize("seed,least,documents", [(1, 20, 3), (2, 1, 3), (3, 4, 2), (4, 0, 3)])
def test_against_plain_python(spark, seed, least, documents):
    rows = corpus(seed, 200)
    rows.append((10_000, "\n".join(f"line {i % 90} of a long text" for i in range(200)), None, None, 0))
    rows += [(10_001 + i, f"LINE 7{i} of a long text \nline 3 of A long text\n", None, None, 0) for i in range(4)]
    rows.append((None, rows[0][1], None, None, 0))
    docs = frame(spark, rows).withColumn("id", F.lit(1)).withColumn("dropped", F.lit("x"))
    out = dedup_lines(docs, least, documents)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == by_hand(rows, least, documents)


def test_no_rows(spark):
    assert dedup_lines(frame(spark, [])).collect() == []
