"""Declared schemas of the log tables and of the records they carry.

Logs are read with these schemas instead of inferring them, so a reader fails
fast on a mismatched file and the plan carries exact types.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Position of a record in a partitioned log.
POSITION = ["partition", "offset"]

ORDER_CREATED = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("id", LongType()),
        StructField("customerId", LongType()),
        StructField("productId", LongType()),
        StructField("productQty", IntegerType()),
        StructField("createdMs", LongType()),
        StructField("valid", BooleanType()),
    ]
)

ORDER_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ORDER_CREATED)

PRODUCT_VALUE = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("price", IntegerType()),
    ]
)

CUSTOMER_VALUE = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
    ]
)


def changelog_schema(value: StructType) -> StructType:
    """A compacted-topic changelog: one row per version of a key; a null value deletes it."""
    return StructType(
        [
            StructField("partition", IntegerType()),
            StructField("offset", LongType()),
            StructField("timestamp", TimestampType()),
            StructField("key", LongType()),
            StructField("value", value),
        ]
    )


PRODUCT_CHANGELOG = changelog_schema(PRODUCT_VALUE)
CUSTOMER_CHANGELOG = changelog_schema(CUSTOMER_VALUE)

# Raw records of several topics; key and value are undecoded bytes.
ENVELOPE = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

PERSON_DRAFT = StructType(
    [
        StructField("draft_id", LongType()),
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("person_id", StringType()),
        StructField("full_name", StringType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("title", StringType()),
    ]
)

CONSOLE_LINES = StructType(
    [
        StructField("line_no", LongType()),
        StructField("typed_at", TimestampType()),
        StructField("line", StringType()),
    ]
)

CONSUMER_OFFSETS = StructType(
    [
        StructField("group", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("committed_at", TimestampType()),
    ]
)

TOPIC_CONFIG = StructType(
    [
        StructField("topic", StringType()),
        StructField("partitions", IntegerType()),
        StructField("replicas", IntegerType()),
        StructField("cleanup_policy", StringType()),
        StructField("retention_ms", LongType()),
    ]
)

# Person record of the JSON topics, as the consumers read it.
PERSON_JSON = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("title", StringType()),
    ]
)

TABLES = {
    "order_created": ORDER_CREATED,
    "product_changelog": PRODUCT_CHANGELOG,
    "customer_changelog": CUSTOMER_CHANGELOG,
    "people_log": ENVELOPE,
    "person_draft": PERSON_DRAFT,
    "console_lines": CONSOLE_LINES,
    "consumer_offsets": CONSUMER_OFFSETS,
    "topic_config": TOPIC_CONFIG,
}

# Topic names as the logs are known to consumers and in topic configuration.
ORDER_TOPIC = "order.created"
VALIDATED_TOPIC = "order.validated"
REVENUE_TOPIC = "customer.revenue"
PRODUCT_TOPIC = "products"
CUSTOMER_TOPIC = "customers"
