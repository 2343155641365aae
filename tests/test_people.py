"""People-topic jobs against brute-force Python versions of their rules."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

import brute
from logweave.plans import connect, people
from logweave.streaming import people as people_stream

SCALES = ["sf001", "odd"]
V1 = [("name", False), ("title", False)]
V2 = [("first_name", True), ("last_name", True), ("title", False)]
V3 = [("firstName", True), ("lastName", True), ("title", False)]
TECH = [("firstName", False), ("lastName", False), ("title", False)]


def key_text(k):
    return None if k is None else k.decode("utf-8", errors="replace")


@pytest.fixture(scope="module", params=SCALES)
def folder(request):
    return request.getfixturevalue(request.param)


def test_json_consume(spark, folder):
    rows = brute.distinct_positions(brute.read_rows(folder, "people_log"))
    expected = set()
    for r in rows:
        if r["topic"] not in ("people.basic.python", "people.basic.java") or r["value"] is None:
            continue
        p = brute.parse_person_json(r["value"])
        if p is None:
            continue
        missing = ",".join(f for f in ("id", "name", "title") if p[f] is None)
        expected.add((r["topic"], r["partition"], r["offset"], key_text(r["key"]), p["id"], p["name"], p["title"], missing))
    got = {tuple(r) for r in people_stream.json_consume_job(spark, folder).collect()}
    assert got == expected


def test_avro_consume(spark, folder):
    rows = brute.distinct_positions(brute.read_rows(folder, "people_log"))
    expected = set()
    for r in rows:
        if r["topic"] not in ("people.avro.python", "people.avro.java") or r["value"] is None:
            continue
        sid = brute.schema_id(r["value"])
        schema = {1: V1, 2: V2, 3: V3}.get(sid)
        rec = brute.decode_avro(r["value"], schema) if schema else None
        if rec is None:
            continue
        expected.add((
            r["topic"], r["partition"], r["offset"], key_text(r["key"]), sid,
            rec.get("first_name"), rec.get("last_name"), rec["title"],
        ))
    got = {tuple(r) for r in people_stream.avro_consume_job(spark, folder).collect()}
    assert got == expected


def test_schema_versions(spark, folder):
    rows = brute.distinct_positions(brute.read_rows(folder, "people_log"))
    agg = defaultdict(list)
    for r in rows:
        v = r["value"]
        if v is None:
            writer = "tombstone"
        elif r["topic"].startswith("people.basic."):
            writer = "json" if _is_object(v) else "corrupt"
        else:
            sid = brute.schema_id(v)
            writer = f"schema-{sid}" if sid is not None else "corrupt"
        agg[(r["topic"], writer)].append(r["timestamp"])
    expected = {(t, w, len(ts)) for (t, w), ts in agg.items()}
    got = {(r.topic, r.writer, r.records) for r in people.people_schema_versions_job(spark, folder).collect()}
    assert got == expected


def _is_object(v: bytes) -> bool:
    try:
        return isinstance(json.loads(v.decode("utf-8")), dict)
    except (UnicodeDecodeError, ValueError):
        return False


def test_partition_reports(spark, folder):
    rows = brute.distinct_positions(brute.read_rows(folder, "people_log"))
    config = {r["topic"]: r["partitions"] for r in brute.read_rows(folder, "topic_config")}
    assign = {(r["topic"], r["partition"], r["offset"]): (None if r["key"] is None else brute.positive(r["key"]) % 3) for r in rows}
    got = {(r.topic, r.partition, r.offset): r.assigned for r in people.partition_assign_job(spark, folder).collect()}
    assert got == assign

    keyed = [r for r in rows if r["key"] is not None]
    slots = defaultdict(list)
    totals = Counter()
    for r in keyed:
        if r["topic"] in config:
            slots[(r["topic"], brute.positive(r["key"]) % config[r["topic"]])].append(r["key"])
            totals[r["topic"]] += 1
    expected = set()
    for topic in {r["topic"] for r in keyed if r["topic"] in config}:
        for s in range(config[topic]):
            ks = slots.get((topic, s), [])
            expected.add((topic, s, len(ks), len(set(ks)), round(len(ks) / totals[topic], 9) if totals[topic] else 0.0))
    got = {(r.topic, r.slot, r.records, r.distinct_keys, round(r.share, 9)) for r in people.partition_skew_job(spark, folder).collect()}
    assert got == expected

    moves = set()
    for topic, key in {(r["topic"], r["key"]) for r in keyed}:
        h = brute.positive(key)
        if h % 3 != h % 6:
            moves.add((topic, key_text(key), h % 3, h % 6))
    got = {tuple(r) for r in people.partition_resize_moves_job(spark, folder).collect()}
    assert got == moves

    spread = defaultdict(list)
    for r in keyed:
        spread[(r["topic"], r["key"])].append(r["partition"])
    expected = {(t, key_text(k), len(set(p)), len(p)) for (t, k), p in spread.items() if len(set(p)) >= 2}
    got = {tuple(r) for r in people.key_partition_consistency_job(spark, folder).collect()}
    assert got == expected

    counts = Counter((r["topic"], r["key"]) for r in keyed if r["value"] is not None)
    expected = {(t, key_text(k), n) for (t, k), n in counts.items()}
    got = {tuple(r) for r in people.people_title_counts_job(spark, folder).collect()}
    assert got == expected


def _check_log(published, drafts, topic, key_of, check_value):
    """Keys, partitions, dense offsets per partition in request order, values."""
    by_id = {d["draft_id"]: d for d in drafts if d["title"] is not None}
    rows = published.collect()
    assert {r.draft_id for r in rows} == set(by_id)
    per_partition = defaultdict(list)
    for r in rows:
        d = by_id[r.draft_id]
        key = key_of(d).encode("utf-8")
        assert r.topic == topic
        assert bytes(r.key) == key
        assert r.partition == brute.positive(key) % 3
        check_value(d, bytes(r.value))
        per_partition[r.partition].append(((d["requested_at"], d["draft_id"]), r.offset))
    for items in per_partition.values():
        items.sort()
        assert [o for _, o in items] == list(range(len(items)))


def test_publish_jobs(spark, folder):
    drafts = brute.read_rows(folder, "person_draft")

    def py_json(d, v):
        t = brute.title_case(d["title"])
        assert json.loads(v.decode("utf-8")) == {"id": d["person_id"], "name": d["full_name"], "title": t}

    def java_json(d, v):
        assert json.loads(v.decode("utf-8")) == {"id": d["person_id"], "surname": d["full_name"], "title": d["title"]}

    def py_avro(d, v):
        assert brute.schema_id(v) == 2
        assert brute.decode_avro(v, V2) == {
            "first_name": d["first_name"], "last_name": d["last_name"], "title": brute.title_case(d["title"])
        }

    def java_avro(d, v):
        assert brute.schema_id(v) == 3
        assert brute.decode_avro(v, V3) == {"firstName": d["first_name"], "lastName": d["last_name"], "title": d["title"]}

    def alnum(d):
        return "".join(c if ("a" <= c <= "z" or "0" <= c <= "9") else "-" for c in brute.title_case(d["title"]).lower())

    def ws(d):
        return brute.JAVA_WS.sub("-", d["title"].lower())

    def full(d):
        joined = (d["first_name"] if d["first_name"] is not None else "null") + (
            d["last_name"] if d["last_name"] is not None else "null"
        )
        return brute.JAVA_WS.sub("-", joined.lower())

    _check_log(people.people_json_publish_job(spark, folder), drafts, "people.basic.python", alnum, py_json)
    _check_log(people.people_java_json_publish_job(spark, folder), drafts, "people.basic.java", ws, java_json)
    _check_log(people.people_avro_publish_job(spark, folder), drafts, "people.avro.python", alnum, py_avro)
    _check_log(people.people_avro_java_publish_job(spark, folder), drafts, "people.avro.java", full, java_avro)


def test_key_rule_mismatch(spark, folder):
    expected = set()
    for d in brute.read_rows(folder, "person_draft"):
        if d["title"] is None:
            continue
        a = "".join(c if ("a" <= c <= "z" or "0" <= c <= "9") else "-" for c in d["title"].lower())
        w = brute.JAVA_WS.sub("-", d["title"].lower())
        pa_, pw = brute.positive(a.encode()) % 3, brute.positive(w.encode()) % 3
        if pa_ != pw:
            expected.add((d["draft_id"], a, w, pa_, pw))
    got = {tuple(r) for r in people.people_key_rule_mismatch_job(spark, folder).collect()}
    assert got == expected


def test_console_lines(spark, folder):
    expected = set()
    for r in brute.read_rows(folder, "console_lines"):
        line = r["line"]
        if "|" not in line:
            continue
        key, value = line.split("|", 1)
        p = brute.parse_person_json(value.encode("utf-8"))
        p = p or {"id": None, "name": None, "title": None}
        expected.add((r["line_no"], key, value, p["id"], p["name"], p["title"]))
    got = {tuple(r) for r in connect.console_line_ingest_job(spark, folder).collect()}
    assert got == expected


def test_technologist_export_and_generate(spark, folder):
    rows = brute.distinct_positions(brute.read_rows(folder, "people_log"))
    docs = set()
    for r in rows:
        if r["topic"] != "technologists" or r["value"] is None or brute.schema_id(r["value"]) != 4:
            continue
        rec = brute.decode_avro(r["value"], TECH)
        if rec is not None:
            docs.add((r["partition"], r["offset"], rec["firstName"], rec["lastName"], rec["title"]))
    got = {tuple(r) for r in connect.technologist_export_job(spark, folder).collect()}
    assert got == docs

    generated = connect.technologist_generate_job(spark, folder, seed=7).collect()
    assert len(generated) == len(docs)
    assert sorted(r.seq for r in generated) == list(range(len(docs)))
    options = [{d[i] for d in docs} for i in (2, 3, 4)]
    for r in generated:
        assert r.key == r.lastName
        assert r.firstName in options[0] and r.lastName in options[1] and r.title in options[2]
    if len(docs) >= 200:
        counts = Counter(r.lastName for r in generated)
        expected = len(generated) / len(options[1])
        assert all(abs(c - expected) < 6 * expected**0.5 + 1 for c in counts.values())


def test_publish_round_trip(spark, folder):
    drafts = [d for d in brute.read_rows(folder, "person_draft") if d["title"] is not None]
    n = len(drafts)
    retitled = sum(1 for d in drafts if brute.title_case(d["title"]) != d["title"])
    named = sum(1 for d in drafts if d["first_name"] is not None or d["last_name"] is not None)
    expected = {
        ("people.basic.python", n, n, 0, retitled),
        ("people.basic.java", n, n, n, 0),
        ("people.avro.python", n, n, 0, retitled),
        ("people.avro.java", n, n, named, 0),
    }
    got = {tuple(r) for r in people.people_publish_round_trip_job(spark, folder).collect()}
    assert got == expected


def test_generic_json_ingest_agrees_with_the_consumer(spark, folder):
    from pyspark.sql import functions as F

    from logweave.schemas import PERSON_JSON
    from logweave.sources.codecs import json_ingest

    log = spark.read.parquet(f"{folder}/people_log.parquet").filter(
        F.col("topic").isin("people.basic.python", "people.basic.java") & F.col("value").isNotNull()
    ).dropDuplicates(["topic", "partition", "offset"])
    generic = json_ingest(log, PERSON_JSON).filter(~F.col("corrupt")).select(
        "topic", "partition", "offset", "id", "name", "title"
    )
    consumer = people_stream.json_consume_job(spark, folder).select(
        "topic", "partition", "offset", "id", "name", "title"
    )
    assert {tuple(r) for r in generic.collect()} == {tuple(r) for r in consumer.collect()}
