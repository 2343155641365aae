"""Jobs over all people topics against plain Python versions of their rules."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

import brute
from logweave.functions.json_leaves import leaves
from logweave.plans import feeds
from logweave.sources.tables import read_table
from logweave.streaming import people as people_stream
from test_people import TECH, V1, V2, V3


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def records(folder):
    return brute.distinct_positions(brute.read_rows(folder, "people_log"))


def position(r) -> tuple:
    return r["topic"], r["partition"], r["offset"]


def person(r) -> tuple | None:
    if r["topic"].startswith("people.basic."):
        if brute.parse_person_json(r["value"]) is None:
            return None
        fields = json.loads(r["value"])
        name = fields.get("name") if fields.get("name") is not None else fields.get("surname")
        return tuple(brute.json_text(x) for x in (fields.get("id"), name, fields.get("title")))
    schema = {1: V1, 2: V2, 3: V3, 4: TECH}.get(brute.schema_id(r["value"]))
    found = brute.decode_avro(r["value"], schema) if schema else None
    if found is None:
        return None
    *names, title = found.values()
    return None, " ".join(n for n in names if n is not None) if any(n is not None for n in names) else None, title


def test_directory(spark, folder, records):
    expected = {(*position(r), *p) for r in records if r["value"] is not None and (p := person(r))}
    assert {tuple(r) for r in feeds.people_directory_job(spark, folder).collect()} == expected
    unread = {position(r) for r in records if r["value"] is not None and person(r) is None}
    assert {position(r) for r in spark.table("people_directory_quarantine").collect()} == unread


def test_resize(spark, folder, records):
    expected, turn, ends = {}, Counter(), defaultdict(int)
    for r in sorted(records, key=lambda r: (r["topic"], r["timestamp"], r["partition"], r["offset"])):
        if r["key"] is None:
            new = turn[r["topic"]] % 6
            turn[r["topic"]] += 1
        else:
            new = brute.positive(r["key"]) % 6
        expected[position(r)] = new, ends[r["topic"], new]
        ends[r["topic"], new] += 1
    got = feeds.people_topic_resize_job(spark, folder).collect()
    assert len(got) == len(expected)
    assert {position(r): (r.new_partition, r.new_offset) for r in got} == expected


def test_generated_people(spark, folder):
    drafts = read_table(spark, folder, "person_draft").collect()
    got = feeds.people_generate_job(spark, folder, seed=3).collect()
    wanted = Counter(d.request_id for d in drafts)
    assert {(r.request_id, r.seq) for r in got} == {(q, i) for q, n in wanted.items() for i in range(n)}
    assert len(got) == len(drafts) == len({r.id for r in got})
    assert {r.first_name for r in got} <= {d.first_name for d in drafts}
    assert {r.title for r in got} <= {brute.title_case(d.title) for d in drafts if d.title}
    assert all(r.name == f"{r.first_name} {r.last_name}" for r in got)


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        (b'{"a/b": [1.50, true, {}], "~": null, "a": "x", "a": "\\u00e9"}',
         [("/a", "string", "é"), ("/a~1b/0", "number", "1.50"), ("/a~1b/1", "boolean", "true"), ("/a~1b/2", "object", None), ("/~0", "null", None)]),
        (b" 1e400 ", [("", "number", "1e400")]),
        (b"[]", [("", "array", None)]),
        (b"", None), (b"{} x", None), (b"NaN", None), (b"{'a': 1}", None), (b'"\xff"', None), (b"[" * 200_000, None),
    ],
)
def test_leaves(value, expected):
    found = leaves(value)
    assert (found and sorted(tuple(x.values()) for x in found)) == expected


def test_schemaless_ingest(spark, folder, records):
    live = [r for r in records if r["topic"].startswith("people.basic.") and r["value"] is not None]
    expected = {(*position(r), *x.values()) for r in live for x in leaves(r["value"]) or []}
    assert {tuple(r) for r in feeds.people_json_schemaless_ingest_job(spark, folder).collect()} == expected
    unread = {position(r) for r in live if leaves(r["value"]) is None}
    assert {position(r) for r in spark.table("people_json_leaves_quarantine").collect()} == unread


def test_streams_add_nothing_when_they_start_again(spark, folder, records):
    technologists = [r for r in records if r["topic"] == "technologists" and r["value"] is not None]
    decoded = {(r["partition"], r["offset"], *person(r)[1:]) for r in technologists if brute.schema_id(r["value"]) == 4 and person(r)}
    for _ in range(2):
        got = people_stream.technologist_sink_job(spark, folder).collect()
        assert len(got) == len(decoded)
        assert {(r.partition, r.offset, f"{r.firstName} {r.lastName}", r.title) for r in got} == decoded
        archive = people_stream.people_archive_job(spark, folder).collect()
        assert len(archive) == len(records)
        assert {position(r): (r.key, r.value) for r in archive} == {position(r): (r["key"], r["value"]) for r in records}
        assert all(r.day == r.timestamp.date() for r in archive)


def test_schema_compatibility(spark, folder, records):
    schemas, expected = {1: V1, 2: V2, 3: V3, 4: TECH}, defaultdict(lambda: [0, 0, 0])
    for r in records:
        if r["value"] is None or r["topic"].startswith("people.basic.") or brute.schema_id(r["value"]) not in schemas:
            continue
        writer = brute.schema_id(r["value"])
        held = brute.decode_avro(r["value"], schemas[writer])
        if held is None:
            continue
        for reader, fields in schemas.items():
            counts = expected[r["topic"], writer, reader]
            counts[0] += 1
            if all(nullable or held.get(name) is not None for name, nullable in fields):
                counts[1] += 1
                counts[2] += any(name not in held for name, _ in fields)
    found = {tuple(r)[:3]: list(r)[3:] for r in feeds.people_schema_compatibility_job(spark, folder).collect()}
    assert found == expected
    assert all(records == readable and not defaulted for (_, w, r), (records, readable, defaulted) in found.items() if w == r)
