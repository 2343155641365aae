"""Schema-tagged Avro record values, encoded and decoded.

A schema-tagged value is byte 0, the writer schema id as 4 bytes big-endian,
then the Avro binary body of one record. People records are flat: every field
is a ``string`` or a ``["null", "string"]`` union. In the Avro binary format a
string is its UTF-8 byte length as a zig-zag variable-length integer followed
by the bytes, and a union is the zig-zag branch index followed by the branch's
value (nothing for ``null``).

Spark's ``to_avro``/``from_avro`` need the external spark-avro package and do
not speak the 5-byte header. Values are built here from the hex text of their bytes,
inside the JVM. They are read in Arrow batches: where a field begins depends on the
one before it, and numpy takes that step for all values of a batch at once.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Python workers then need only numpy and pyarrow, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_VARINT_BYTES = 5
#: Byte 0 and the schema id.
HEADER_BYTES = 5


@dataclass(frozen=True)
class AvroField:
    """One flat record field: a string, optionally in a null|string union."""

    name: str
    nullable: bool = False


def _hex_byte(value: Column) -> Column:
    return F.lpad(F.hex(value), 2, "0")


def varint_hex(value: Column) -> Column:
    """Hex text of the Avro variable-length encoding of a non-negative long
    (already zig-zag mapped): 7 bits per byte, low bits first, high bit set on
    every byte but the last."""
    parts = []
    for i in range(MAX_VARINT_BYTES):
        chunk = F.shiftright(value, 7 * i).bitwiseAND(F.lit(0x7F))
        more = value >= F.lit(1 << (7 * (i + 1)))
        byte = F.when(more, chunk.bitwiseOR(F.lit(0x80))).otherwise(chunk)
        if i == 0:
            parts.append(_hex_byte(byte))
        else:
            parts.append(F.when(value >= F.lit(1 << (7 * i)), _hex_byte(byte)).otherwise(F.lit("")))
    return F.concat(*parts)


def string_hex(text: Column) -> Column:
    """Hex text of an Avro ``string``: zig-zag length, then the UTF-8 bytes."""
    data = F.encode(text, "UTF-8")
    return F.concat(varint_hex(F.octet_length(data).cast("long") * 2), F.hex(data))


def optional_string_hex(text: Column) -> Column:
    """Hex text of a ``["null", "string"]`` union: branch 0 for null, else branch 1."""
    return F.when(text.isNull(), F.lit("00")).otherwise(F.concat(F.lit("02"), string_hex(text)))


def schema_tagged_value(schema_id: int, fields: list[AvroField], values: list[Column]) -> Column:
    """Binary value: byte 0, 4-byte big-endian schema id, then the record body."""
    header = "00" + format(schema_id, "08X")
    body = [
        optional_string_hex(v) if f.nullable else string_hex(v) for f, v in zip(fields, values)
    ]
    return F.unhex(F.concat(F.lit(header), *body))


def header_schema_id(value: Column) -> Column:
    """Writer schema id of a schema-tagged value, or null when the value is shorter
    than 5 bytes or its first byte is not 0."""
    ok = (F.octet_length(value) >= 5) & (F.substring(value, 1, 1) == F.unhex(F.lit("00")))
    sid = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    return F.when(ok, sid)


def _varints(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The variable-length integers that begin at ``at`` (still zig-zag mapped), where
    each ends, and whether it ends within 5 bytes."""
    number, end, open_ = np.zeros_like(at), at.copy(), np.ones(len(at), bool)
    for i in range(MAX_VARINT_BYTES):
        byte = data[np.minimum(at + i, len(data) - 1)].astype(np.int64)
        number += np.where(open_, (byte & 0x7F) << (7 * i), 0)
        end += open_
        open_ &= byte >= 0x80
    return number, end, ~open_


def _slices(data: np.ndarray, start: np.ndarray, length: np.ndarray, present: np.ndarray) -> pa.Array:
    """``length`` bytes from each ``start``; null where not ``present``."""
    length = np.where(present, length, 0)
    ends = np.concatenate([[0], np.cumsum(length)])
    taken = data[np.repeat(start - ends[:-1], length) + np.arange(ends[-1])]
    parts = [pa.array(present).buffers()[1], pa.py_buffer(ends), pa.py_buffer(taken)]
    return pa.Array.from_buffers(pa.large_binary(), len(start), parts).cast(pa.binary())


def _record_reader(fields: list[AvroField]) -> Callable[[pa.Array], pa.Array]:
    def read(values: pa.Array) -> pa.Array:
        """Whether each value is exactly one record, and the bytes of its fields."""
        values = values.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1] if len(values) else np.zeros(1, np.int64)
        # A byte that never ends an integer stands behind the data.
        data = np.append(np.frombuffer(data or b"", np.uint8), np.uint8(0x80))
        at, end = bounds[:-1] + HEADER_BYTES, bounds[1:]
        ok = values.is_valid().to_numpy(zero_copy_only=False) & (at <= end)
        found = []
        for field in fields:
            present = np.ones(len(at), bool)
            if field.nullable:
                branch, at, whole = _varints(data, at)
                ok &= whole & ((branch == 0) | (branch == 2))
                present = branch == 2
            size, start, whole = _varints(data, at)
            after = start + size // 2
            ok &= ~present | (whole & (size % 2 == 0) & (after <= end))
            at = np.where(present, after, at)
            found.append((start, size // 2, present))
        ok &= at == end
        columns = [_slices(data, start, size, present & ok) for start, size, present in found]
        return pa.StructArray.from_arrays([pa.array(ok), *columns], ["ok", *[f.name for f in fields]])

    return read


def decode_records(
    df: DataFrame,
    value: str,
    schemas: dict[str, tuple[list[AvroField], Column | None]],
) -> DataFrame:
    """Decode ``value`` under several writer schemas at once.

    ``schemas`` maps a column prefix to ``(fields, guard)``; each adds
    ``<prefix><field>`` columns and ``<prefix>ok`` (true only when the body is
    exactly one record of that schema using every byte, its strings valid UTF-8),
    decoding only rows where its guard holds. Fields are null where it is not ok."""
    records, columns = {}, {}
    for prefix, (fields, guard) in schemas.items():
        form = ",".join(["ok boolean", *[f"`{f.name}` binary" for f in fields]])
        # Else Spark decodes again wherever a later step uses a field.
        read = F.arrow_udf(_record_reader(fields), f"struct<{form}>").asNondeterministic()
        record = f"{prefix}_record"
        records[record] = read(F.col(value) if guard is None else F.when(guard, F.col(value)))
        texts = {f.name: F.col(record)[f.name].cast("string") for f in fields}
        ok = F.col(record)["ok"]
        for text in texts.values():
            ok = ok & F.coalesce(F.is_valid_utf8(text), F.lit(True))
        columns[f"{prefix}ok"] = ok
        columns |= {prefix + name: F.when(ok, text) for name, text in texts.items()}
    return df.withColumns(records).withColumns(columns).drop(*records)


def decode_record(
    df: DataFrame,
    value: str,
    fields: list[AvroField],
    prefix: str,
    when: Column | None = None,
) -> DataFrame:
    """Decode the body of schema-tagged ``value`` as one record of ``fields``:
    adds ``<prefix><field>`` columns and ``<prefix>ok`` (see ``decode_records``)."""
    return decode_records(df, value, {prefix: (fields, when)})
