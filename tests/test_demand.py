"""Demand forecast: its rows, its error on a month it has not seen, and stores and products with little history."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from shoken.plans import common, demand
from shoken.sources.tables import Sources

MARCH = dt.date(2025, 3, 1)


def test_forecast_beats_simple_ones(spark, sf001):
    src = Sources(spark, sf001)
    sold = {}
    monthly = demand.monthly_units(common.valid_receipts(src.receipts, src.stores), src.receipt_lines, src.products)
    for r in monthly.collect():
        sold.setdefault((r.store_id, r.product_id), {})[r.month] = r.units
    closed = {r.store_id for r in src.stores.where("closed_on < '2025-03-01'").collect()}
    got = {(r.store_id, r.product_id): r.forecast_units for r in demand.store_product_demand_forecast(spark, sf001).collect()}
    assert set(got) == {k for k, months in sold.items() if k[0] not in closed and any(dt.date(2024, 3, 1) <= m < MARCH for m in months)}
    assert all(math.isfinite(v) and v >= 0 for v in got.values())

    def error(forecast):
        return sum((forecast(k) - sold[k].get(MARCH, 0)) ** 2 for k in got)

    assert error(got.get) <= 0.9 * min(error(lambda k: 0), error(lambda k: sold[k].get(dt.date(2024, 3, 1), 0)))


def _made(spark, rows):
    """Made-up monthly sales of one unit each."""
    made = spark.createDataFrame(rows, "store_id long, product_id long, month string, sales long")
    return made.select("store_id", "product_id", F.lit("工具").alias("category"), F.to_date("month").alias("month"), "sales",
                       F.col("sales").alias("units"))


def test_new_and_closed_stores(spark):
    months = [f"{y}-{m:02d}-01" for y, m in [(2023, m) for m in range(4, 13)] + [(2024, m) for m in range(1, 13)] + [(2025, 1), (2025, 2)]]
    rows = [(s, 7, m, 100) for s in (1, 2, 3) for m in months] + [(4, 7, m, 100) for m in months[-3:]] + [(1, 8, "2023-05-01", 5)]
    stores = spark.createDataFrame([(1, None), (2, dt.date(2025, 3, 1)), (3, dt.date(2025, 2, 28)), (4, None)], "store_id long, closed_on date")
    got = {(r.store_id, r.product_id): r.forecast_units for r in demand.forecast_units(_made(spark, rows), stores, MARCH).collect()}
    assert set(got) == {(1, 7), (2, 7), (4, 7)}  # store 3 has closed, product 8 was not sold in the year
    assert all(60 < v < 160 for v in got.values()) and got[1, 7] == got[2, 7]
    # What happens in the month itself or later has no influence.
    later = _made(spark, [*rows, (1, 7, "2025-03-01", 10_000), (1, 9, "2025-04-01", 3)])
    assert {(r.store_id, r.product_id): r.forecast_units for r in demand.forecast_units(later, stores, MARCH).collect()} == got


def test_no_sales_at_all(spark):
    stores = spark.createDataFrame([(1, None)], "store_id long, closed_on date")
    assert demand.forecast_units(_made(spark, []), stores, MARCH).collect() == []
