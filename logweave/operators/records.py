"""Record-level helpers shared by the order jobs: binary keys and the fixed
column lists of the order records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_COLUMNS = [
    "partition",
    "offset",
    "timestamp",
    "id",
    "customerId",
    "productId",
    "productQty",
    "createdMs",
    "valid",
]


def long_key(value: Column | str) -> Column:
    """8-byte big-endian encoding of a 64-bit integer key (two's complement)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.unhex(F.lpad(F.hex(v.cast("long")), 16, "0"))


def int_key(value: Column | str) -> Column:
    """4-byte big-endian encoding of a 32-bit integer key (two's complement)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.unhex(F.lpad(F.hex(v.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))


def utf8_key(value: Column | str) -> Column:
    """UTF-8 bytes of a text key."""
    v = F.col(value) if isinstance(value, str) else value
    return F.encode(v, "UTF-8")
