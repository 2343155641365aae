"""How many orders of each product to expect in the hours of the coming day."""

from __future__ import annotations

from datetime import UTC, date, datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.changelog import distinct_records
from logweave.sources.sinks import publish_table
from logweave.sources.tables import read_table

HOUR_MS = 3_600_000
#: Days of history that a forecast looks back to; each is a bit of a 64-bit number.
HISTORY_DAYS = 28


def hourly_demand(orders: DataFrame, day: date) -> DataFrame:
    """For each product known before ``day`` and each ``hour`` of a day: the ``orders`` of
    that day, those ``last`` known of the day before, and those of the days ``before`` it.

    An order belongs to the hour it was created in and is known if it was appended before
    ``day``. Bit ``i`` of ``days`` says whether some are known of the ``i``-th day back."""
    start = int(datetime(day.year, day.month, day.day, tzinfo=UTC).timestamp() * 1000)
    ahead = F.floor((F.col("createdMs") - start) / HOUR_MS)
    known = F.col("timestamp") < F.timestamp_millis(F.lit(start))
    timed = orders.select("productId", F.pmod(ahead, F.lit(24)).cast("int").alias("hour"), F.floor(ahead / 24).alias("day"), known.alias("known"))
    past = F.col("known") & F.col("day").between(-HISTORY_DAYS, -1)
    counts = timed.groupBy("productId", "hour").agg(
        F.count_if(F.col("day") == 0).alias("orders"),
        F.count_if(past & (F.col("day") == -1)).alias("last"),
        F.count_if(past & (F.col("day") < -1)).alias("before"),
        F.bit_or(F.when(past, F.expr("shiftleft(1L, cast(-day AS int))")).otherwise(F.lit(0).cast("long"))).alias("days"),
        F.bool_or("known").alias("known"),
    )
    cell = F.struct("orders", "last", "before", "days")
    products = counts.groupBy("productId").agg(F.map_from_entries(F.collect_list(F.struct("hour", cell))).alias("hours"), F.bool_or("known").alias("known"))
    grid = products.where("known").select("productId", "hours", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    zero = F.lit(0).cast("long")
    filled = [F.coalesce(F.col("hours")[F.col("hour")][name], zero).alias(name) for name in ("orders", "last", "before", "days")]
    return grid.select("productId", F.timestamp_millis(start + F.col("hour") * HOUR_MS).alias("hour_start"), "hour", *filled)


def forecast_demand(demand: DataFrame) -> DataFrame:
    """``forecast`` for every row of ``hourly_demand``, which is read several times.

    Two estimates are mixed: the product's own orders in that hour of an average day, and
    its orders of an average day spread over the hours as all products' orders are. The
    first is right for products with hours of their own but noisy for rare ones. How much
    each counts is fitted to the last known day, estimated from the days before it."""
    hours = demand.groupBy("hour").agg(F.sum("before").alias("b"), F.sum("last").alias("l"), F.bit_or("days").alias("days")).collect()
    days = 0
    for row in hours:  # 24 at most
        days |= row.days
    n_all, n_before = max(days.bit_count(), 1), max((days & ~0b11).bit_count(), 1)
    all_before, all_known = sum(r.b for r in hours) or 1, sum(r.b + r.l for r in hours) or 1
    shares = {r.hour: (r.b / all_before, (r.b + r.l) / all_known) for r in hours}
    share = lambda i: F.element_at(F.array(*[F.lit(float(shares.get(h, (0, 0))[i])) for h in range(24)]), F.col("hour") + 1)

    totals = demand.groupBy("productId").agg(F.sum("before").alias("b"), F.sum(F.col("before") + F.col("last")).alias("k"))
    rows = demand.join(totals, "productId").select(
        *demand.columns,
        (F.col("before") / n_before).alias("own_before"),
        (F.col("b") / n_before * share(0)).alias("spread_before"),
        ((F.col("before") + F.col("last")) / n_all).alias("own"),
        (F.col("k") / n_all * share(1)).alias("spread"),
    )
    product = lambda a, b: F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0))
    x, y, z = "own_before", "spread_before", "last"
    xx, xy, yy, xz, yz = rows.agg(product(x, x), product(x, y), product(y, y), product(x, z), product(y, z)).first()
    own, spread = np.linalg.lstsq(np.array([[xx, xy], [xy, yy]]), np.array([xz, yz]), rcond=None)[0].tolist()
    forecast = F.greatest(F.col("own") * own + F.col("spread") * spread, F.lit(0.0))
    return rows.select("productId", "hour_start", "orders", forecast.alias("forecast"))


def product_demand_forecast_job(spark: SparkSession, tables_dir: str, day: date = date(2026, 3, 8)) -> DataFrame:
    """Forecast the orders of every product for each hour of ``day``, beside what came."""
    orders = distinct_records(read_table(spark, tables_dir, "order_created"), ["partition", "offset"])
    return forecast_demand(publish_table(hourly_demand(orders, day), "product_hourly_demand"))
