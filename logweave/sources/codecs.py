"""Record codecs at table level: JSON and schema-tagged Avro logs in and out,
projection of old records to a newer reader schema, and contract checks.

These generalise the person codecs in ``logweave.sources.people`` to any flat
record schema. Everything is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweave.functions.avro import AvroField, decode_records, header_schema_id, schema_tagged_value


def json_publish(df: DataFrame, key: Column, columns: list[str]) -> DataFrame:
    """``key, value`` records whose value is a UTF-8 JSON object of ``columns``
    (nulls written as ``null``, not omitted)."""
    obj = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return df.select(key.alias("key"), F.encode(obj, "UTF-8").alias("value"))


def json_ingest(log: DataFrame, schema: StructType) -> DataFrame:
    """Parse each value as one JSON object of ``schema``: fields match by exact
    name, unknown fields are ignored, missing ones are null, and ``corrupt``
    is true for a value that is not valid UTF-8 holding one JSON object.
    Tombstones (null values) keep ``corrupt`` false and all fields null."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    text = F.col("value").cast("string")
    parsed = F.from_json(
        text, ddl + ", `_corrupt` STRING", {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
    )
    bad = F.col("value").isNotNull() & ~F.coalesce(
        F.is_valid_utf8(text) & parsed.isNotNull() & parsed["_corrupt"].isNull(), F.lit(False)
    )
    out = log.withColumn("__p", parsed).withColumn("corrupt", bad)
    return out.select(
        *[c for c in log.columns],
        *[F.when(~F.col("corrupt"), F.col(f"__p.{f.name}")).alias(f.name) for f in schema.fields],
        "corrupt",
    )


def avro_publish(df: DataFrame, key: Column, fields: list[AvroField], schema_id: int) -> DataFrame:
    """``key, value`` records whose value is byte 0, the 4-byte schema id and
    the Avro binary body of ``fields`` taken from the columns of the same names."""
    value = schema_tagged_value(schema_id, fields, [F.col(f.name) for f in fields])
    return df.select(key.alias("key"), value.alias("value"))


def avro_ingest(
    log: DataFrame,
    writer_schemas: dict[int, list[AvroField]],
    reader: list[str],
    defaults: dict[str, object] | None = None,
) -> DataFrame:
    """Read values written under several schema ids as one table of ``reader``
    fields. Each value is decoded with its writer schema; reader fields take the
    writer field of the same name, else their default (``defaults``), else
    null. Adds ``schema_id`` and ``readable`` (false for a bad header, an
    unknown id, or a body that is not exactly one record). Persist the result
    before filtering on ``readable`` (see ``people.split_readable``)."""
    defaults = defaults or {}
    live = log.withColumn("__sid", header_schema_id(F.col("value")))
    decoded = decode_records(
        live,
        "value",
        {f"__w{sid}_": (fields, F.col("__sid") == sid) for sid, fields in writer_schemas.items()},
    )
    readable = F.lit(False)
    for sid in writer_schemas:
        readable = F.when(F.col("__sid") == sid, F.col(f"__w{sid}_ok")).otherwise(readable)
    outputs = []
    for name in reader:
        value = F.lit(defaults.get(name))
        for sid, fields in writer_schemas.items():
            if any(f.name == name for f in fields):
                value = F.when(F.col("__sid") == sid, F.col(f"__w{sid}_{name}")).otherwise(value)
        outputs.append(value.cast("string").alias(name))
    return decoded.select(
        *log.columns,
        F.col("__sid").cast("int").alias("schema_id"),
        *outputs,
        F.coalesce(readable, F.lit(False)).alias("readable"),
    )


def schema_evolve(
    df: DataFrame,
    reader_schema: StructType,
    defaults: dict[str, object] | None = None,
    renames: dict[str, str] | None = None,
) -> DataFrame:
    """Read rows written under an older schema with ``reader_schema``. Fields
    match by name (after optional ``renames`` of old to new names); fields the
    writer lacks take their default; removed fields are dropped. A field the
    writer lacks and that has no default is an error, as in Avro resolution; a
    stored null stays null (a default only fills an absent field)."""
    defaults = defaults or {}
    renamed = df
    for old, new in (renames or {}).items():
        renamed = renamed.withColumnRenamed(old, new)
    cols = []
    for field in reader_schema.fields:
        if field.name in renamed.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"field {field.name!r} is missing and has no default")
    return renamed.select(*cols)


def contract_check(df: DataFrame, required: dict[str, str]) -> DataFrame:
    """Adds ``violations``: the required fields (name -> type) that are null or
    do not convert to their type, comma-separated in the given order; empty
    when the row meets the contract."""
    checks = [
        F.when(F.col(name).try_cast(dtype).isNull(), F.lit(name)) for name, dtype in required.items()
    ]
    return df.withColumn("violations", F.concat_ws(",", *checks))
