"""Event-time conversions.

Orders carry their creation time as epoch milliseconds (``createdMs``) and the
log stamps each record with its append ``timestamp``. These helpers convert
between the two without depending on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_timestamp(millis: Column | str) -> Column:
    """The UTC instant ``millis`` milliseconds after the epoch."""
    return F.timestamp_millis(_col(millis))


def timestamp_to_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, rounded toward negative infinity."""
    return F.unix_millis(_col(ts))


def hour_start(ts: Column | str) -> Column:
    """Start of the epoch-aligned UTC hour containing ``ts``."""
    micros = F.unix_micros(_col(ts))
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, hour))
