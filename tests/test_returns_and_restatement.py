"""Returns, month closes and new stores on small made-up rows whose answer is plain to see."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoken.plans.new_store import new_store_losses
from shoken.plans.restatement import restate_months


def at(day, month=5, hour=10):
    return dt.datetime(2023, month, day, hour)


LINE = "receipt_id long, line_no int, store_id long, member_id long, product_id long, sold_at timestamp_ntz, quantity int, " \
       "unit_price decimal(18,2), subtotal decimal(18,2)"


def test_a_late_copy_restates_the_month(spark):
    rows = [  # receipt, store, sold, amount, arrived, file
        (1, 1, at(30), 100, at(30, hour=12), "a"), (1, 1, at(30), 150, at(2, 6), "b"),  # corrected after the close
        (2, 1, at(31), 70, at(1, 6), "a"),  # arrived after the close
        (3, 1, at(3), 40, at(3, hour=11), "a"), (3, 1, at(3), None, at(9, 6), "b"),  # later found invalid
        (4, 1, at(4), 5, at(4), "a"), (4, 1, at(4), 5, at(4), "a"),  # an exact repeat
        (5, 1, at(5), 9, dt.datetime(2023, 6, 1), "a"),  # at the close itself: too late
        (6, 1, at(6), 3, at(6), "a"), (6, 2, at(6), 3, at(6), "b"), (7, 99, at(6), 3, at(6), "a"),
    ]
    df = spark.createDataFrame([(r, s, t, None if a is None else Decimal(a), i, f) for r, s, t, a, i, f in rows],
                               "receipt_id long, store_id long, sold_at timestamp_ntz, amount decimal(18,2), ingested_at timestamp_ntz, source_file string")
    stores = spark.createDataFrame([(1,), (2,), (None,)], "store_id long")
    got = {r.store_id: tuple(map(int, r[2:])) for r in restate_months(df, stores).collect()}
    assert got == {1: (3, 4, 145, 234, 89), 2: (1, 1, 3, 3, 0)}


def test_a_new_store_takes_its_share(spark):
    areas = spark.createDataFrame([(1, 35.0, 135.0), (2, 35.0, 136.0), (3, 35.1, 135.0)], "area_code long, lat double, lon double")
    spend = spark.createDataFrame([(1, 900.0)], "area_code long, spend double")
    stores = spark.createDataFrame([(10, 35.0, 135.0, 10_000), (11, 35.0, 135.0, 20_000), (12, 36.0, 139.0, 5_000)],
                                   "store_id long, lat double, lon double, floor_area_m2 int")
    out = new_store_losses(spend, areas, stores, areas).select("site_area_code", "store_id", F.round("store_revenue", 6), F.round("lost_revenue", 1))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in out.collect()}
    assert set(got) == {(1, 10), (1, 11), (3, 10), (3, 11)}  # nothing within reach of area 2 has spending
    assert got[1, 10] == (300.0, 75.0) and got[1, 11] == (600.0, 150.0)
    assert 0 < got[3, 10][1] < 1
