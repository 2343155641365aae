"""Person records on the people topics: JSON and schema-tagged Avro values, in
both directions.

Publishing turns person drafts into ``key, value`` bytes; consuming turns raw
records back into typed rows and separates the ones that cannot be read
(quarantine) from the ones that can. Tombstones (null values) are neither:
they are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.avro import (
    AvroField,
    decode_record,
    decode_records,
    header_schema_id,
    schema_tagged_value,
)

# Writer schemas of person records, by schema id.
PERSON_V1 = [AvroField("name"), AvroField("title")]
PERSON_V2 = [AvroField("first_name", True), AvroField("last_name", True), AvroField("title")]
PERSON_CAMEL = [AvroField("firstName", True), AvroField("lastName", True), AvroField("title")]
TECHNOLOGIST = [AvroField("firstName"), AvroField("lastName"), AvroField("title")]
PERSON_SCHEMAS = {1: PERSON_V1, 2: PERSON_V2, 3: PERSON_CAMEL}
TECHNOLOGIST_SCHEMA_ID = 4

JSON_PERSON_FIELDS = ("id", "name", "title")
#: A number in JSON text that may have several spellings.
FRACTION = r":\s*-?[0-9]+[.eE]"
#: All up to the next number (strings are passed whole), and the number.
NEXT_NUMBER = r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def json_value(fields: dict[str, Column]) -> Column:
    """UTF-8 JSON object of the given fields, nulls written as ``null``."""
    obj = F.to_json(F.struct(*[c.alias(n) for n, c in fields.items()]), {"ignoreNullFields": "false"})
    return F.encode(obj, "UTF-8")


def avro_value(schema_id: int, fields: list[AvroField], values: list[Column]) -> Column:
    """Schema-tagged Avro value of one record."""
    return schema_tagged_value(schema_id, fields, values)


def key_text(key: Column) -> Column:
    """Key bytes as UTF-8 text (null stays null); bytes that are not UTF-8 become
    replacement characters, so that one bad key never stops a job."""
    return F.make_valid_utf8(key.cast("string"))


#: What standard JSON allows; Spark's parser accepts more by default.
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_value(text: Column) -> Column:
    """True when nothing follows the first JSON value of ``text``. The parser stops after
    that value, so the text must also parse as an array element and as a field."""
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    wrapped = F.concat(F.lit('{"v":'), text, F.lit("}"))
    field = F.from_json(wrapped, "v STRING, `_corrupt` STRING", {**STRICT_JSON, "columnNameOfCorruptRecord": "_corrupt"})
    return F.coalesce((F.size(element) == 1) & field["_corrupt"].isNull(), F.lit(False))


def parse_json_object(text: Column, fields: Sequence[str] = JSON_PERSON_FIELDS) -> Column:
    """Struct of ``fields`` and ``_corrupt`` parsed from JSON text. Fields match
    by exact name, unknown fields are ignored, a non-string value keeps its JSON
    text, and ``_corrupt`` holds the input when it is not a JSON object.

    The parser respells numbers (1.50 becomes 1.5), so texts with fractions are parsed
    a second time with all numbers made strings."""
    form = ", ".join(f"`{name}` STRING" for name in [*fields, "_corrupt"])
    parse = lambda json: F.from_json(json, form, {**STRICT_JSON, "columnNameOfCorruptRecord": "_corrupt"})
    quoted = F.when(text.rlike(FRACTION), parse(F.regexp_replace(text, NEXT_NUMBER, '$1"$2"')))

    def chosen(both: Column) -> Column:
        plain, exact = both["plain"], both["exact"]
        is_number = lambda name: plain[name].isNotNull() & exact[name].rlike("^-?[0-9][0-9.eE+-]*$")
        values = [F.when(is_number(name), exact[name]).otherwise(plain[name]).alias(name) for name in fields]
        return F.when(plain.isNotNull(), F.struct(*values, plain["_corrupt"].alias("_corrupt")))

    # An array of one, so that each text is parsed once for all fields.
    return F.transform(F.array(F.struct(parse(text).alias("plain"), quoted.alias("exact"))), chosen)[0]


def is_json_object(value: Column) -> Column:
    """True when the bytes are valid UTF-8 holding one JSON object."""
    text = value.cast("string")
    parsed = F.from_json(
        text, "`_corrupt` STRING", {**STRICT_JSON, "columnNameOfCorruptRecord": "_corrupt"}
    )
    return F.coalesce(
        F.is_valid_utf8(text) & parsed.isNotNull() & parsed["_corrupt"].isNull() & is_one_value(text), F.lit(False)
    )


PEOPLE_JSON_COLUMNS = ["topic", "partition", "offset", "key", "id", "name", "title", "missing"]
PEOPLE_AVRO_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "key",
    "schema_id",
    "first_name",
    "last_name",
    "title",
]
QUARANTINE_COLUMNS = ["topic", "partition", "offset", "timestamp", "raw_key", "value", "reason"]


def decode_json_people(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode live records of the JSON people topics.

    Rows: ``topic, partition, offset, key, id, name, title, missing`` where
    ``missing`` lists the null fields among id, name, title, plus ``readable``
    (one UTF-8 JSON object) and, for the others, ``reason`` with the raw
    ``raw_key``/``value``/``timestamp`` kept for quarantine, and any ``keep``
    columns carried through. Use ``split_readable`` to separate the two."""
    live = records.filter(F.col("value").isNotNull())
    text = F.col("value").cast("string")
    parsed = live.withColumn("__p", parse_json_object(text)).withColumn(
        "readable",
        F.coalesce(
            F.is_valid_utf8(text) & F.col("__p").isNotNull() & F.col("__p._corrupt").isNull() & is_one_value(text),
            F.lit(False),
        ),
    )
    missing = F.concat_ws(
        ",",
        *[F.when(F.col(f"__p.{f}").isNull(), F.lit(f)) for f in ("id", "name", "title")],
    )
    return parsed.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").alias("raw_key"),
        "value",
        key_text(F.col("key")).alias("key"),
        F.col("__p.id").alias("id"),
        F.col("__p.name").alias("name"),
        F.col("__p.title").alias("title"),
        missing.alias("missing"),
        "readable",
        F.when(~F.col("readable"), F.lit("not a JSON object")).alias("reason"),
        *(keep or []),
    )


def split_readable(decoded: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(readable rows with columns, quarantined rows with their raw bytes)``.

    Persist ``decoded`` first, so that the decoder runs once for both."""
    people = decoded.filter(F.col("readable")).select(*columns)
    quarantine = decoded.filter(~F.col("readable")).select(*QUARANTINE_COLUMNS)
    return people, quarantine


def decode_avro_people(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode live records of the Avro people topics.

    Each value is read with its writer schema (ids 1, 2 and 3) and projected to
    reader schema 2 by exact field name: schema 1's ``name`` and schema 3's
    ``firstName``/``lastName`` have no counterpart, so ``first_name`` and
    ``last_name`` are null for them. A value is not ``readable`` when its
    header is bad, its schema id unknown, or its body is not exactly one
    record; ``reason`` says which. ``keep`` columns are carried through. Use
    ``split_readable`` to separate them."""
    live = records.filter(F.col("value").isNotNull()).withColumn(
        "__sid", header_schema_id(F.col("value"))
    )
    decoded = decode_records(
        live,
        "value",
        {f"__s{sid}_": (fields, F.col("__sid") == sid) for sid, fields in PERSON_SCHEMAS.items()},
    )
    ok = F.coalesce(
        F.when(F.col("__sid") == 1, F.col("__s1_ok"))
        .when(F.col("__sid") == 2, F.col("__s2_ok"))
        .when(F.col("__sid") == 3, F.col("__s3_ok")),
        F.lit(False),
    )
    title = F.coalesce(F.col("__s1_title"), F.col("__s2_title"), F.col("__s3_title"))
    reason = (
        F.when(F.col("__sid").isNull(), F.lit("bad header"))
        .when(~F.col("__sid").isin(*PERSON_SCHEMAS), F.lit("unknown schema id"))
        .otherwise(F.lit("bad record body"))
    )
    return decoded.withColumn("readable", ok).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").alias("raw_key"),
        "value",
        key_text(F.col("key")).alias("key"),
        F.col("__sid").cast("int").alias("schema_id"),
        F.when(F.col("__sid") == 2, F.col("__s2_first_name")).alias("first_name"),
        F.when(F.col("__sid") == 2, F.col("__s2_last_name")).alias("last_name"),
        title.alias("title"),
        "readable",
        F.when(~F.col("readable"), reason).alias("reason"),
        *(keep or []),
    )


def decode_technologists(records: DataFrame) -> DataFrame:
    """Live technologist records with ``firstName, lastName, title, ok``; ``ok``
    is true when the value is a schema-4 record using every byte."""
    live = records.filter(F.col("value").isNotNull()).withColumn(
        "__sid", header_schema_id(F.col("value"))
    )
    decoded = decode_record(
        live, "value", TECHNOLOGIST, "__t_", when=F.col("__sid") == TECHNOLOGIST_SCHEMA_ID
    )
    return decoded.select(
        *records.columns,
        F.col("__t_firstName").alias("firstName"),
        F.col("__t_lastName").alias("lastName"),
        F.col("__t_title").alias("title"),
        F.coalesce(F.col("__t_ok"), F.lit(False)).alias("ok"),
    )


def writer_format(topic: Column, value: Column) -> Column:
    """Which writer produced a record: ``tombstone``, ``json``, ``schema-N`` or
    ``corrupt`` (JSON topics are those named ``people.basic.*``)."""
    sid = header_schema_id(value)
    json_topic = topic.startswith("people.basic.")
    return (
        F.when(value.isNull(), F.lit("tombstone"))
        .when(json_topic & is_json_object(value), F.lit("json"))
        .when(json_topic, F.lit("corrupt"))
        .when(sid.isNotNull(), F.concat(F.lit("schema-"), sid.cast("string")))
        .otherwise(F.lit("corrupt"))
    )
