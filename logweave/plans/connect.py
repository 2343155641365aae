"""Feeds at the edges of the logs: a console of typed ``key|value`` lines, a
document collection exported from the technologists topic, and generators
that produce synthetic technologists and orders shaped like the real feeds."""

from __future__ import annotations

import random
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweave.functions.murmur2 import default_partition
from logweave.operators.changelog import distinct_records
from logweave.operators.generate import draw_from, indexed_options, uniform_int
from logweave.operators.ranges import BLOCK
from logweave.plans.orders import live_customers, live_products
from logweave.sources.appends import append_records, log_of
from logweave.sources.people import TECHNOLOGIST, avro_value, decode_technologists, is_one_value, parse_json_object
from logweave.sources.sinks import publish_table
from logweave.sources.tables import read_table, table_path

SEPARATOR = "|"
TECHNOLOGIST_TOPIC = "technologists"
# The order producer's pace: three orders, then a ten-second pause.
ORDERS_PER_TICK = 3
TICK_MS = 10_000
MAX_QTY = 1000


def delimited_ingest(lines: DataFrame, separator: str = SEPARATOR) -> tuple[DataFrame, DataFrame]:
    """Split ``line`` at the first separator into ``key`` and ``value``, both
    kept exactly; further separators stay in the value. Returns
    ``(records, rejected)``; lines without a separator are rejected."""
    pos = F.instr(F.col("line"), separator)
    has_sep = pos > 0
    records = lines.filter(has_sep).select(
        "line_no",
        F.substr(F.col("line"), F.lit(1), pos - 1).alias("key"),
        F.substr(F.col("line"), pos + len(separator)).alias("value"),
    )
    rejected = lines.filter(~has_sep).withColumn("reason", F.lit("no separator"))
    return records, rejected


def console_people(records: DataFrame) -> DataFrame:
    """Read each value as a person: top-level ``id``, ``name``, ``title`` of a
    JSON object, all null when the value is not a JSON object."""
    parsed = records.withColumn("__p", parse_json_object(F.col("value")))
    is_object = F.col("__p").isNotNull() & F.col("__p._corrupt").isNull() & is_one_value(F.col("value"))
    return parsed.select(
        "line_no",
        "key",
        "value",
        *[F.when(is_object, F.col(f"__p.{f}")).alias(f) for f in ("id", "name", "title")],
    )


def console_line_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the console lines as keyed person records; publish the records as
    the ``console_people`` log and quarantine lines without a separator."""
    lines = read_table(spark, tables_dir, "console_lines")
    records, rejected = delimited_ingest(lines)
    publish_table(rejected, "console_people.rejected")
    people = console_people(records).withColumn("key_bytes", F.encode("key", "UTF-8"))
    published = publish_table(people, "console_people", ["line_no"])
    return published.select("line_no", "key", "value", "id", "name", "title")


def technologist_documents(people: DataFrame) -> DataFrame:
    """Every technologists record decoded: ``partition, offset, firstName,
    lastName, title`` plus ``ok`` (a decodable schema-4 value).

    The result is persisted: filters on ``ok`` then apply to the cached rows
    instead of being pushed down into (and inlined through) the decoder."""
    records = distinct_records(
        people.filter(F.col("topic") == TECHNOLOGIST_TOPIC), ("topic", "partition", "offset")
    )
    decoded = decode_technologists(records).select(
        "partition", "offset", "firstName", "lastName", "title", "ok"
    )
    return decoded.persist()


def technologist_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the technologists topic as a JSON document collection (replaced
    atomically, so a rerun never writes a document twice) and record how many
    undecodable values were skipped in ``technologists_export_report``."""
    docs = technologist_documents(read_table(spark, tables_dir, "people_log"))
    seen = Observation("technologist_export")
    observed = docs.observe(
        seen,
        F.count_if(F.col("ok")).alias("documents"),
        F.count_if(~F.col("ok")).alias("skipped"),
    )
    published = publish_table(
        observed.filter("ok").drop("ok"), "technologists_collection", ["partition", "offset"], fmt="json"
    )
    counts = seen.get
    report = spark.createDataFrame(
        [(int(counts.get("documents", 0)), int(counts.get("skipped", 0)))],
        "documents BIGINT, skipped BIGINT",
    )
    publish_table(report, "technologists_export_report")
    return published.select("partition", "offset", "firstName", "lastName", "title")


def generate_technologists(decoded: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` technologists with each field drawn independently and uniformly from
    the distinct values seen in ``decoded``; key = lastName."""
    rows = decoded.sparkSession.range(n).withColumnRenamed("id", "seq")
    for field in ("firstName", "lastName", "title"):
        rows = draw_from(rows, indexed_options(decoded, field), field, field, seed)
    return rows.select("seq", F.col("lastName").alias("key"), "firstName", "lastName", "title")


def technologist_generate_job(spark: SparkSession, tables_dir: str, seed: int | None = None, run: str | None = None) -> DataFrame:
    """Generate as many technologists as the feed holds and append them to the
    ``technologists`` topic of the people log, keyed by lastName (Avro schema 4 values),
    from where its offsets end. Each call appends once;
    a call that repeats the ``run`` of an earlier one returns what that appended."""
    docs = technologist_documents(read_table(spark, tables_dir, "people_log")).filter("ok")
    n = docs.count()
    seed = random.randrange(1 << 30) if seed is None else seed
    generated = generate_technologists(docs, n, seed)
    records = generated.select(
        "*",
        F.lit(TECHNOLOGIST_TOPIC).alias("topic"),
        default_partition(F.encode("key", "UTF-8"), 3).alias("partition"),
        F.current_timestamp().alias("timestamp"),
        avro_value(4, TECHNOLOGIST, [F.col("firstName"), F.col("lastName"), F.col("title")]).alias("value"),
    )
    log, table = log_of(tables_dir, "people_log"), table_path(tables_dir, "people_log")
    block = F.floor(F.col("seq") / BLOCK)
    appended = append_records(records, log, run or uuid.uuid4().hex, ["seq"], block, ("topic", "partition"), table)
    return appended.select("seq", "key", "firstName", "lastName", "title")


def generate_orders(
    spark: SparkSession,
    n: int,
    start_ms,
    customers: DataFrame,
    products: DataFrame,
    seed: int,
) -> DataFrame:
    """``n`` orders with consecutive ids from 1, customer and product drawn
    uniformly from the live tables, quantity uniform in 1..1000, and creation
    times paced three per ten seconds from ``start_ms``."""
    rows = spark.range(n).withColumnRenamed("id", "seq")
    rows = draw_from(rows, indexed_options(customers, "id"), "customerId", "customer", seed)
    rows = draw_from(rows, indexed_options(products, "productId"), "productId", "product", seed)
    return rows.select(
        (F.col("seq") + 1).alias("id"),
        F.col("customerId").cast("long"),
        F.col("productId").cast("long"),
        uniform_int(F.col("seq"), "qty", 1, MAX_QTY, seed).alias("productQty"),
        (start_ms + F.floor(F.col("seq") / ORDERS_PER_TICK) * TICK_MS).cast("long").alias("createdMs"),
        F.lit(False).alias("valid"),
    )


def order_generate_job(spark: SparkSession, tables_dir: str, seed: int | None = None) -> DataFrame:
    """As many synthetic orders as the order log holds, from its earliest
    creation time, drawn from the current customer and product tables."""
    orders = distinct_records(read_table(spark, tables_dir, "order_created"))
    n = orders.count()
    start_ms = orders.select(F.min("createdMs")).scalar()
    customers = live_customers(read_table(spark, tables_dir, "customer_changelog"))
    products = live_products(read_table(spark, tables_dir, "product_changelog"))
    seed = random.randrange(1 << 30) if seed is None else seed
    return generate_orders(spark, n, start_ms, customers, products, seed)
