"""Small cases for the Gold rules: tiers, bands, scores, store rows and trends."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoken.plans import gold, marts


def _receipts(spark, rows):
    schema = "receipt_id long, store_id long, member_id long, sold_at timestamp_ntz, amount decimal(18,2)"
    return spark.createDataFrame(rows, schema)


def test_trade_area_tiers(spark):
    areas = spark.createDataFrame([(i, "東京都", f"{c}市", 35.0, 139.0) for i, c in enumerate("ABCD")],
                                  "area_code long, prefecture string, city string, lat double, lon double")
    members = spark.createDataFrame([(i, f"東京都{c}市1") for i, c in enumerate("ABCD")], "member_id long, address string")
    t = dt.datetime(2024, 1, 1, 10)
    vr = _receipts(spark, [(i, 1, i, t, Decimal(a)) for i, a in enumerate([60, 20, 10, 10])])
    got = {r.city: r.tier for r in gold.trade_area_origins(vr, members, areas).collect()}
    assert got == {"A市": "primary", "B市": "primary", "C市": "secondary", "D市": "fringe"}


def test_ring_band_boundary(spark):
    d = F.lit(3000)
    assert spark.range(1).select(gold._band(d).alias("b")).first().b == "3000-5000"
    assert spark.range(1).select(gold._band(F.lit(2999)).alias("b")).first().b == "0-3000"
    assert spark.range(1).select(gold._band(F.lit(10000)).alias("b")).first().b == "10000+"
    assert spark.range(1).select(gold._band(F.lit(None).cast("bigint")).alias("b")).first().b == "unknown"


def test_rfm_scores_equal_values(spark):
    metrics = spark.createDataFrame(
        [(i, 10, f, Decimal(f)) for i, f in enumerate([1, 1, 1, 2, 9])],
        "member_id long, recency_days int, frequency long, monetary decimal(28,2)",
    )
    got = {r.member_id: r.f_score for r in gold.rfm_segments(metrics).collect()}
    assert [got[i] for i in range(5)] == [1, 1, 1, 4, 5]


def test_store_without_sales(spark):
    stores = spark.createDataFrame([(1, "a", 100, None), (2, "b", 200, 0)], "store_id long, store_name string, floor_area_m2 int, parking_spaces int")
    vr = _receipts(spark, [(1, 1, None, dt.datetime(2024, 1, 1), Decimal("5.00"))])
    rows = {r.store_id: r for r in gold.store_summary(vr, stores).collect()}
    assert rows[2].sales_count == 0 and rows[2].revenue == Decimal("0.00") and rows[2].mean_ticket is None
    assert rows[2].revenue_per_parking is None and rows[1].revenue_per_parking is None
    assert rows[1].revenue_rank == 1 and rows[2].revenue_rank == 2


def test_trend_gap_month(spark):
    monthly = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), Decimal("10.00")), (1, dt.date(2024, 3, 1), Decimal("30.00"))],
        "store_id long, month date, revenue decimal(28,2)",
    )
    rows = {r.month: r for r in marts.monthly_trend(monthly).collect()}
    march = rows[dt.date(2024, 3, 1)]
    assert march.prev_revenue is None and march.growth is None
    assert march.running_revenue == Decimal("40.00") and march.moving_mean_3 == 20.0
