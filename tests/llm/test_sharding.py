from __future__ import annotations

import zlib
from collections import defaultdict

from llm.rows import corpus, frame
from logweave.llm.sharding import shard_by_bytes


def shards(rows):
    by = defaultdict(list)
    for r in rows:
        by[r.shard].append(r)
    return by


def test_sizes_slots_and_checksums(spark):
    rows = [(i, f"text {i} " * (1 + i % 40), None, None, 0) for i in range(3000)]
    out = shard_by_bytes(frame(spark, rows), 8).collect()
    text = {r[0]: r[1].encode() for r in rows}
    assert sorted(r.id for r in out) == sorted(text)
    assert all(r.size == len(text[r.id]) + 1 and r.text_crc32 == zlib.crc32(text[r.id]) for r in out)
    by = shards(out)
    assert set(by) == set(range(8))
    fair = sum(r.size for r in out) / 8
    for of in by.values():
        assert abs(sum(r.size for r in of) - fair) < 0.03 * fair
        assert sorted(r.slot for r in of) == list(range(len(of)))


def test_copies_stay_together_unless_they_are_too_many(spark):
    rows = [(i, f"twin {i // 3} " * 9, None, None, 0) for i in range(3000)]
    rows += [(10_000 + i, "the hot text " * 9, None, None, 0) for i in range(1500)]
    out = shard_by_bytes(frame(spark, rows), 8).collect()
    homes = defaultdict(set)
    for r in out:
        homes[r.text_crc32].add(r.shard)
    assert sum(len(x) > 1 for x in homes.values()) == 1
    fair = sum(r.size for r in out) / 8
    assert all(abs(sum(r.size for r in of) - fair) < 0.05 * fair for of in shards(out).values())


def test_odd_rows(spark):
    assert shard_by_bytes(frame(spark, [])).collect() == []
    rows = corpus(3) + [(None, None, None, None, None), (5, "again", "x", "y", 5), (5, "again", "x", "y", 5)]
    out = shard_by_bytes(frame(spark, rows)).collect()
    assert len(out) == len(rows)
    assert [r.size for r in out if r.id is None] == [1]
    for of in shards(out).values():
        assert sorted(r.slot for r in of) == list(range(len(of)))
    again = shard_by_bytes(frame(spark, rows[::-1])).collect()
    assert sorted((str(r.id), r.shard) for r in out) == sorted((str(r.id), r.shard) for r in again)
