"""Small worked examples: a handful of orders against four customers and four
products, a product changelog with a price change and a deletion, and the
key, codec and schema rules, each with its expected result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logweave.functions.avro import AvroField
from logweave.operators import (
    commit_resets,
    committed_offsets,
    consumer_lag,
    count_by_key,
    generate_records,
    log_compact,
    log_retain,
    partition_bounds,
    retention_cutoff,
    table_snapshot,
    window_hopping,
    window_session,
    window_tumbling,
)
from logweave.plans import connect, orders
from logweave.sources.codecs import (
    avro_ingest,
    avro_publish,
    contract_check,
    json_ingest,
    json_publish,
    schema_evolve,
)
from logweave.sources.logs import decode_key, encode_key, log_replay

T0 = 1_700_000_040  # a minute boundary, in epoch seconds


def at(t: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(T0 + t, dt.timezone.utc)


ORDERS = [  # id, customerId, productId, productQty, t, valid
    (1, 1000, 5000, 10, 0, True),
    (2, 1001, 5100, 2, 5, True),
    (3, 1000, 5200, 3, 10, True),
    (4, 1002, 5300, 100, 15, False),
    (5, 1000, 5100, 1, 21, True),
    (6, 1001, 9999, 7, 30, True),
    (7, 9999, 5000, 4, 40, True),
    (8, 1001, 5300, 1000, 60, True),
]
PRODUCTS = [(5000, "Wonka Bars", 5), (5100, "Chia Pet", 18), (5200, "Stress Ball", 4), (5300, "Back Scratcher", 7)]
CUSTOMERS = [(1000, "Acme Corp."), (1001, "Hooli Corp"), (1002, "Wayne Enterprise"), (1003, "Mystery Inc")]
CHANGES = [(4, 5100, 20, 20), (5, 5300, None, 50)]  # offset, key, price (None: tombstone), t


@pytest.fixture(scope="module")
def tables(spark):
    order_rows = [
        (0, i - 1, at(t), i, c, p, q, (T0 + t) * 1000, v) for i, c, p, q, t, v in ORDERS
    ]
    orders_df = spark.createDataFrame(
        order_rows,
        "partition int, offset bigint, timestamp timestamp, id bigint, customerId bigint, "
        "productId bigint, productQty int, createdMs bigint, valid boolean",
    )
    product_ddl = "partition int, offset bigint, timestamp timestamp, key bigint, value struct<id: bigint, name: string, price: int>"
    seed_rows = [(0, i, at(-100), k, (k, n, p)) for i, (k, n, p) in enumerate(PRODUCTS)]
    fixed = spark.createDataFrame(seed_rows, product_ddl)
    names = dict((k, n) for k, n, _ in PRODUCTS)
    change_rows = [(0, o, at(t), k, None if p is None else (k, names[k], p)) for o, k, p, t in CHANGES]
    changing = spark.createDataFrame(seed_rows + change_rows, product_ddl)
    customers = spark.createDataFrame(
        [(0, i, at(-100), k, (k, n)) for i, (k, n) in enumerate(CUSTOMERS)],
        "partition int, offset bigint, timestamp timestamp, key bigint, value struct<id: bigint, name: string>",
    )
    return orders_df, fixed, changing, customers


def valid():
    """The stored flag as the validation rule, so the examples choose which orders are valid."""
    return F.col("valid")


def test_totals(spark, tables):
    o, fixed, _, customers = tables
    got = {(r.id, r.name, r.revenue) for r in orders.customer_revenue(o, fixed, customers, rule=valid()).collect()}
    assert got == {(1000, "Acme Corp.", 80), (1001, "Hooli Corp", 7036)}


def test_changelog(spark, tables):
    o, fixed, _, customers = tables
    rows = orders.revenue_changelog(o, fixed, customers, rule=valid()).orderBy("order_offset").collect()
    by_customer: dict[int, list[int]] = {}
    for r in rows:
        by_customer.setdefault(r.id, []).append(r.revenue)
    assert by_customer == {1000: [50, 62, 80], 1001: [36, 7036]}


def _relative(rows):
    """Windows of known customers, times relative to T0. The window reports
    price orders without a customer lookup; the examples list known customers."""
    known = {k for k, _ in CUSTOMERS}
    return {
        (r.customerId, int(r[1].timestamp()) - T0, int(r[2].timestamp()) - T0, r.revenue)
        for r in rows
        if r.customerId in known
    }


def test_windows(spark, tables):
    o, fixed, _, _ = tables
    tumbling = orders.revenue_windows(o, fixed, "60 seconds", rule=valid()).collect()
    assert _relative(tumbling) == {(1000, 0, 60, 80), (1001, 0, 60, 36), (1001, 60, 120, 7000)}
    hopping = orders.revenue_windows(o, fixed, "60 seconds", "10 seconds", rule=valid()).collect()
    expected = {(1000, -50, 10, 50), (1000, -40, 20, 62), (1000, 10, 70, 30), (1000, 20, 80, 18)}
    expected |= {(1000, s, s + 60, 80) for s in (-30, -20, -10, 0)}
    expected |= {(1001, s, s + 60, 36) for s in (-50, -40, -30, -20, -10, 0)}
    expected |= {(1001, s, s + 60, 7000) for s in (10, 20, 30, 40, 50, 60)}
    assert _relative(hopping) == expected
    sessions = orders.revenue_sessions(o, fixed, 10, rule=valid()).collect()
    assert _relative(sessions) == {(1000, 0, 20, 62), (1000, 21, 31, 18), (1001, 5, 15, 36), (1001, 60, 70, 7000)}


def test_generic_windows_agree(spark, tables):
    o, _, _, _ = tables
    timed = o.filter(valid()).withColumn("t", F.col("timestamp"))
    aggs = [F.sum("productQty").alias("revenue")]
    tum = window_tumbling(timed, "t", "60 seconds", ["customerId"], aggs).collect()
    assert {(r.customerId, int(r.window_start.timestamp()) - T0) for r in tum} == {
        (1000, 0), (1001, 0), (1001, 60), (9999, 0)
    }
    hop = window_hopping(timed, "t", "60 seconds", "30 seconds", ["customerId"], aggs).collect()
    assert len(hop) == 8  # 1000: starts -30, 0; 1001: -30, 0, 30, 60; 9999: 0, 30
    ses = window_session(timed, "t", 10, ["customerId"], aggs).collect()
    got = {(r.customerId, int(r.window_start.timestamp()) - T0, int(r.window_end.timestamp()) - T0, r.revenue) for r in ses}
    assert got == {(1000, 0, 20, 13), (1000, 21, 31, 1), (1001, 5, 15, 2), (1001, 30, 40, 7), (1001, 60, 70, 1000), (9999, 40, 50, 4)}


def test_changelog_examples(spark, tables):
    o, _, changing, customers = tables
    snap = {(r.key, r.value.price) for r in table_snapshot(changing).collect()}
    assert snap == {(5000, 5), (5100, 20), (5200, 4)}
    assert {r.offset for r in log_compact(changing).collect()} == {0, 2, 4}
    assert {r.offset for r in log_compact(changing, keep_tombstones=True).collect()} == {0, 2, 4, 5}
    cutoff = retention_cutoff(F.lit(at(60)), F.lit(40_000))
    assert {r.offset for r in log_retain(changing, cutoff).collect()} == {4, 5}
    asof = {(r.id, r.revenue) for r in orders.customer_revenue(o, changing, customers, rule=valid()).collect()}
    assert asof == {(1000, 82), (1001, 36)}
    current = orders.live_products(changing)
    priced = o.filter(valid()).join(current, "productId").groupBy("customerId").agg(
        F.sum(F.col("productQty") * F.col("current_price")).alias("r")
    )
    names = orders.live_customers(customers).withColumnRenamed("id", "customerId")
    assert {(r.customerId, r.r) for r in priced.join(names, "customerId").collect()} == {(1000, 82), (1001, 40)}


def test_offsets_lag_and_replay(spark, tables):
    _, _, changing, _ = tables
    log = changing.withColumn("topic", F.lit("products"))
    commits = spark.createDataFrame(
        [("g", "products", 0, 3, at(70))], "group string, topic string, partition int, offset bigint, committed_at timestamp"
    )
    pos = committed_offsets(commits).first()
    assert pos.offset == 3
    lag = consumer_lag(commits, partition_bounds(log.select("topic", "partition", "offset"))).first()
    assert (lag.committed, lag.end_offset, lag.lag) == (3, 6, 3)
    replayed = log_replay(log, commits.select("topic", "partition", "offset"))
    assert sorted(r.offset for r in replayed.collect()) == [3, 4, 5]
    assert log_replay(log, "latest").count() == 0
    back = commits.unionByName(
        spark.createDataFrame([("g", "products", 0, 1, at(80))], commits.schema)
    )
    reset = commit_resets(back).first()
    assert (reset.from_offset, reset.to_offset, reset.replayed) == (3, 1, 2)


def test_key_codecs(spark):
    df = spark.createDataFrame([(1000,), (-1,)], "k int")
    enc = df.select(encode_key(F.col("k"), "int").alias("b"))
    assert [bytes(r.b).hex().upper() for r in enc.collect()] == ["000003E8", "FFFFFFFF"]
    back = enc.select(decode_key(F.col("b"), "int").alias("k"))
    assert [r.k for r in back.collect()] == [1000, -1]
    longs = spark.createDataFrame([(2**40,), (-5,)], "k bigint").select(encode_key(F.col("k"), "long").alias("b"))
    assert [r.k for r in longs.select(decode_key(F.col("b"), "long").alias("k")).collect()] == [2**40, -5]


def test_json_codec(spark):
    schema = StructType([StructField(n, StringType()) for n in ("id", "name", "title")])
    values = [b'{"id":"1","surname":"x","title":"t"}', b"{bad", None]
    log = spark.createDataFrame([(bytearray(v) if v else None,) for v in values], "value binary")
    rows = json_ingest(log, schema).collect()
    assert (rows[0].id, rows[0].name, rows[0].title, rows[0].corrupt) == ("1", None, "t", False)
    assert rows[1].corrupt is True
    assert rows[2].corrupt is False and rows[2].id is None
    people = spark.createDataFrame([("7", None, "T")], "id string, name string, title string")
    out = json_publish(people, F.lit("k"), ["id", "name", "title"]).first()
    assert bytes(out.value).decode() == '{"id":"7","name":null,"title":"T"}'


def test_schema_evolution(spark):
    v1 = [AvroField("name"), AvroField("title")]
    v2 = [AvroField("first_name", True), AvroField("last_name", True), AvroField("title")]
    old = spark.createDataFrame([("A B", "T")], "name string, title string")
    new = spark.createDataFrame([("Ann", None, "U")], "first_name string, last_name string, title string")
    log = avro_publish(old, F.lit("a"), v1, 1).unionByName(avro_publish(new, F.lit("b"), v2, 2))
    rows = avro_ingest(log, {1: v1, 2: v2}, ["first_name", "last_name", "title"]).orderBy("schema_id").collect()
    assert [(r.schema_id, r.first_name, r.last_name, r.title, r.readable) for r in rows] == [
        (1, None, None, "T", True),
        (2, "Ann", None, "U", True),
    ]
    reader = StructType([StructField(n, StringType()) for n in ("first_name", "last_name", "title")])
    evolved = schema_evolve(old, reader, {"first_name": None, "last_name": None}).first()
    assert tuple(evolved) == (None, None, "T")
    with pytest.raises(ValueError):
        schema_evolve(old, reader, {})
    evolved_df = schema_evolve(old, reader, {"first_name": None, "last_name": None})
    checked = contract_check(evolved_df, {"first_name": "string", "title": "string"})
    assert checked.first().violations == "first_name"


def test_console_line_example(spark):
    line = 'chief-scientist|{"name":"Martin Fowler", "title":"Chief Scientist"}'
    lines = spark.createDataFrame([(1, line), (2, "no separator")], "line_no bigint, line string")
    records, rejected = connect.delimited_ingest(lines)
    person = connect.console_people(records).first()
    assert (person.key, person.id, person.name, person.title) == ("chief-scientist", None, "Martin Fowler", "Chief Scientist")
    assert rejected.first().line_no == 2


def test_generate_records(spark):
    options = spark.createDataFrame([("Bill",), ("Sue",), ("Pat",), ("Jo",)], "first string")
    rows = generate_records(
        spark, 400, {"first": ("options", options, "first"), "qty": ("range", 1, 1000), "n": ("sequence", 1), "uid": ("uuid",)}, seed=1
    ).collect()
    assert len(rows) == 400 and sorted(r.n for r in rows) == list(range(1, 401))
    assert {r.first for r in rows} <= {"Bill", "Sue", "Pat", "Jo"}
    assert all(1 <= r.qty <= 1000 for r in rows)
    assert all(len(r.uid) == 36 and r.uid[14] == "4" for r in rows)
    counts = count_by_key(spark.createDataFrame([(r.first,) for r in rows], "first string"), "first").collect()
    assert all(50 <= c["count"] <= 150 for c in counts)
