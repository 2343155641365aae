"""Memory for finding words depends on the length of a text, not on the number of texts."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from logweave.llm import words


def test_memory_for_many_texts():
    texts = pa.array([f"text {i} " + "of some words " * 200 for i in range(2_000)])
    tracemalloc.start()
    found = sum(len(block.hashes) for block in words.blocks(texts, fold_case=True))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 2_000 * 602
    assert peak < 32e6
