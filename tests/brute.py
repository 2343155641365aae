"""Plain-Python versions of the people-topic rules, for brute-force checks."""

from __future__ import annotations

import json
import os
import re
import unicodedata

import pyarrow.parquet as pq

from test_functions import murmur2_py

JAVA_WS = re.compile(r"[ \t\n\x0b\f\r]+")


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def distinct_positions(rows: list[dict], keys=("topic", "partition", "offset")) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = tuple(r[c] for c in keys)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def positive(key: bytes) -> int:
    return murmur2_py(key) & 0x7FFFFFFF


def json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse_person_json(value: bytes | None):
    """dict of id/name/title, or None when not one UTF-8 JSON object."""
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    return {f: json_text(obj.get(f)) for f in ("id", "name", "title")}


def read_varint(data: bytes, pos: int):
    value, shift = 0, 0
    for i in range(5):
        if pos + i >= len(data):
            return None
        b = data[pos + i]
        value |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            return value, i + 1
    return None


def decode_avro(value: bytes, fields: list[tuple[str, bool]]):
    """Field dict of a schema-tagged record body, or None if not exactly one record."""
    pos, out = 5, {}
    for name, nullable in fields:
        if nullable:
            got = read_varint(value, pos)
            if got is None or got[0] not in (0, 2):
                return None
            pos += got[1]
            if got[0] == 0:
                out[name] = None
                continue
        got = read_varint(value, pos)
        if got is None or got[0] % 2:
            return None
        n = got[0] // 2
        start = pos + got[1]
        if start + n > len(value):
            return None
        out[name] = value[start : start + n].decode("utf-8", errors="replace")
        pos = start + n
    return out if pos == len(value) else None


def schema_id(value: bytes):
    if value is None or len(value) < 5 or value[0] != 0:
        return None
    return int.from_bytes(value[1:5], "big")


def title_case(text: str) -> str:
    out, prev = [], False
    for ch in text:
        letter = unicodedata.category(ch).startswith("L")
        out.append((ch.lower() if prev else ch.upper()) if letter else ch)
        prev = letter
    return "".join(out)
