"""The seeded validity draw used by the order validation service.

Validation accepts an order with probability ``p``. To make the decision
reproducible across reruns, retries and repartitioning, the draw is a hash of
the order id instead of a random number: the first 8 hex digits of
``md5("<seed>:<id>")`` read as an unsigned 32-bit number and divided by 2^32.
Every copy of an order (same id) therefore gets the same flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
DEFAULT_PROBABILITY = 0.5


def validity_draw(order_id: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Uniform draw in [0, 1) derived from the order id and a seed."""
    oid = F.col(order_id) if isinstance(order_id, str) else order_id
    digest = F.md5(F.concat(F.lit(f"{seed}:"), oid.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)


def is_valid_order(
    order_id: Column | str,
    probability: float = DEFAULT_PROBABILITY,
    seed: int = DEFAULT_SEED,
) -> Column:
    """True when the order's draw is at most ``probability``."""
    return validity_draw(order_id, seed) <= F.lit(probability)
