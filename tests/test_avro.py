"""The Avro codec against fixed bytes and a plain-Python decoder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logweave.functions.avro import AvroField, decode_record, header_schema_id, schema_tagged_value

V2 = [AvroField("first_name", True), AvroField("last_name", True), AvroField("title")]


def zigzag_varint(n: int) -> bytes:
    z, out = n * 2, bytearray()
    while True:
        byte = z & 0x7F
        z >>= 7
        if z:
            out.append(byte | 0x80)
        else:
            out.append(byte)
            return bytes(out)


def encode_py(schema_id: int, fields, values) -> bytes:
    out = bytearray(b"\x00" + schema_id.to_bytes(4, "big"))
    for f, v in zip(fields, values):
        if f.nullable:
            if v is None:
                out += b"\x00"
                continue
            out += b"\x02"
        data = v.encode("utf-8")
        out += zigzag_varint(len(data)) + data
    return bytes(out)


CASES = [
    (None, "Lee", "T"),
    ("Mary Ann", None, "Café ☕"),
    ("A" * 70, "B" * 200, "x" * 9000),
    (None, None, ""),
]


def test_encoder_writes_exact_bytes(spark):
    df = spark.createDataFrame(CASES, "f string, l string, t string")
    got = [bytes(r.v) for r in df.select(
        schema_tagged_value(2, V2, [F.col("f"), F.col("l"), F.col("t")]).alias("v")
    ).collect()]
    assert got == [encode_py(2, V2, c) for c in CASES]
    assert got[0].hex() == "0000000002" + "00" + "02" + "06" + b"Lee".hex() + "02" + b"T".hex()


def test_decoder_round_trip_and_corrupt_values(spark):
    good = [encode_py(2, V2, c) for c in CASES]
    # Deliberately corrupted values, made up for the test.
    bad = [
        good[0][:-1],                 # body cut short
        good[0] + b"\x00",            # a trailing byte
        b"\x00\x00\x00\x00\x02\x04",  # union branch 2 does not exist
        b"\x00\x00\x00\x00\x02\x03",  # negative branch index
        b"\x00\x00\x00",              # shorter than the header
        b"\x01" + good[0][1:],        # wrong magic byte
    ]
    values = [(bytearray(v),) for v in good + bad]
    df = spark.createDataFrame(values, "value binary").withColumn("sid", header_schema_id(F.col("value")))
    out = decode_record(df, "value", V2, "p_", when=F.col("sid") == 2).collect()
    for row, case in zip(out[: len(good)], CASES):
        assert row.p_ok
        assert (row.p_first_name, row.p_last_name, row.p_title) == case
    for row in out[len(good):]:
        assert not row.p_ok


@pytest.mark.parametrize("sid,expected", [(2, 2), (9, 9)])
def test_header_schema_id(spark, sid, expected):
    df = spark.createDataFrame([(bytearray(b"\x00" + sid.to_bytes(4, "big") + b"\x00"),)], "v binary")
    assert df.select(header_schema_id(F.col("v"))).first()[0] == expected
