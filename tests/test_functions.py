"""Column functions against plain-Python versions of the same rules and
against fixed values."""

from __future__ import annotations

import hashlib
import os
import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.functions import (
    default_partition,
    is_valid_order,
    murmur2,
    validity_draw,
)


def murmur2_py(data: bytes) -> int:
    """Plain MurmurHash2 (seed 0x9747b28c, m 0x5bd1e995, r 24), signed 32-bit."""
    m, mask = 0x5BD1E995, 0xFFFFFFFF
    h = (0x9747B28C ^ len(data)) & mask
    words = len(data) // 4
    for i in range(words):
        k = int.from_bytes(data[4 * i : 4 * i + 4], "little")
        k = (k * m) & mask
        k ^= k >> 24
        k = (k * m) & mask
        h = ((h * m) & mask) ^ k
    base, rem = 4 * words, len(data) % 4
    if rem == 3:
        h ^= data[base + 2] << 16
    if rem >= 2:
        h ^= data[base + 1] << 8
    if rem >= 1:
        h ^= data[base]
        h = (h * m) & mask
    h ^= h >> 13
    h = (h * m) & mask
    h ^= h >> 15
    return h - (1 << 32) if h >= (1 << 31) else h


CHECK_VALUES = [
    ("21", -973932308, 0),
    ("abc", 479470107, 0),
    ("foobar", -790332482, 0),
    ("a-little-bit-long-string", -985981536, 2),
    ("chief-scientist", 1716797712, 0),
    ("", 275646681, 0),
]


def test_murmur2_check_values(spark):
    df = spark.createDataFrame([(k,) for k, _, _ in CHECK_VALUES] + [(None,)], "k string")
    rows = df.select(
        "k",
        murmur2(F.encode("k", "UTF-8")).alias("h"),
        default_partition(F.encode("k", "UTF-8"), 3).alias("p"),
    ).collect()
    got = {r.k: (r.h, r.p) for r in rows}
    for key, h, p in CHECK_VALUES:
        assert got[key] == (h, p)
        assert murmur2_py(key.encode()) == h
    assert got[None] == (None, None)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.binary(min_size=0, max_size=40), min_size=1, max_size=60))
def test_murmur2_matches_python(spark, keys):
    df = spark.createDataFrame([(bytearray(k),) for k in keys], "k binary")
    got = [r.h for r in df.select(murmur2("k").alias("h")).collect()]
    assert got == [murmur2_py(k) for k in keys]


def _drafts(spark, folder):
    return spark.read.parquet(os.path.join(folder, "person_draft.parquet"))


def title_case_py(text: str) -> str:
    out, prev_letter = [], False
    for ch in text:
        is_letter = unicodedata.category(ch).startswith("L")
        if is_letter:
            out.append(ch.lower() if prev_letter else ch.upper())
        else:
            out.append(ch)
        prev_letter = is_letter
    return "".join(out)


def test_validity_draw_matches_md5(spark):
    ids = [1, 2, 3, 42, 1000, -7, 9_223_372_036_854_775_807]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    rows = df.select("id", validity_draw("id").alias("d"), is_valid_order("id").alias("v")).collect()
    for r in rows:
        d = int(hashlib.md5(f"42:{r.id}".encode()).hexdigest()[:8], 16) / 2**32
        assert r.d == pytest.approx(d, abs=0)
        assert r.v == (d <= 0.5)
    assert rows[0].d == pytest.approx(1494077868 / 2**32, abs=0)
