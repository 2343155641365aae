"""The demand forecast: counted orders against SQL, and how good the forecast is."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from helpers import duck
from pyspark.sql import functions as F

from logweave.plans.demand import forecast_demand, hourly_demand, product_demand_forecast_job
from logweave.sources.tables import read_table

DAY = dt.date(2026, 3, 8)

#: Orders of each hour, and those known of the same hour of the day before.
COUNTED = """
WITH records AS (SELECT DISTINCT ON (partition, "offset") * FROM order_created),
hourly AS (
    SELECT productId, createdMs // 3600000 AS hour, count(*) AS n, count(*) FILTER (timestamp < TIMESTAMP '2026-03-08') AS known
    FROM records GROUP BY ALL),
grid AS (
    SELECT productId, epoch_ms(TIMESTAMP '2026-03-08') // 3600000 + h AS hour
    FROM (SELECT DISTINCT productId FROM records WHERE timestamp < TIMESTAMP '2026-03-08'), range(24) AS r(h))
SELECT productId, hour, coalesce(today.n, 0), coalesce(yesterday.known, 0)
FROM grid LEFT JOIN hourly AS today USING (productId, hour)
LEFT JOIN (SELECT productId, hour + 24 AS hour, known FROM hourly) AS yesterday USING (productId, hour)
"""


@pytest.mark.parametrize("scale", ["sf0001", "sf001", "odd"])
def test_forecast_counts_every_hour_and_beats_the_day_before(spark, request, scale):
    folder = request.getfixturevalue(scale)
    expected = {(p, h): (n, before) for p, h, n, before in duck(folder).execute(COUNTED).fetchall()}
    hour = (F.unix_seconds("hour_start") / 3600).cast("long")
    found = product_demand_forecast_job(spark, folder).select("productId", hour, "orders", "forecast").collect()
    assert {(p, h): n for p, h, n, _ in found} == {at: n for at, (n, _) in expected.items()}
    assert len(found) == len(expected)
    assert all(math.isfinite(f) and f >= 0 for *_, f in found)
    error = sum((f - n) ** 2 for *_, n, f in found)
    assert error < 0.8 * sum((before - n) ** 2 for n, before in expected.values())


def test_forecast_knows_nothing_of_the_day_itself(spark, sf0001):
    orders = read_table(spark, sf0001, "order_created").dropDuplicates(["partition", "offset"])
    known = orders.where(F.col("timestamp") < F.lit(DAY))
    forecasts = [{(r.productId, r.hour_start): r.forecast for r in forecast_demand(hourly_demand(x, DAY)).collect()} for x in (orders, known)]
    assert forecasts[0] == pytest.approx(forecasts[1])


def test_forecast_without_history(spark, sf0001):
    orders = read_table(spark, sf0001, "order_created")
    assert forecast_demand(hourly_demand(orders.limit(0), DAY)).count() == 0
    # Known before the day, but created long before the days that count.
    old = orders.limit(1).withColumn("createdMs", F.lit(0).cast("long")).withColumn("timestamp", F.lit(dt.datetime(2026, 3, 1)))
    assert [(r.orders, r.forecast) for r in forecast_demand(hourly_demand(old, DAY)).collect()] == [(0, 0.0)] * 24
