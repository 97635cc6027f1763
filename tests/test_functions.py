"""Unit tests of column helpers and small operators on rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from shoken.functions.parsing import normalize_payment, parse_list_price, parse_multi_format_date
from shoken.functions.text import collapse_space, nfkc, remove_space
from shoken.operators.address import locate_addresses


def test_nfkc_and_spaces(spark):
    df = spark.createDataFrame([("ｸﾚｼﾞｯﾄ",), ("ＱＲ決済",), ("　a　 b ",), (None,)], "s string")
    rows = df.select(nfkc("s").alias("n"), collapse_space(nfkc("s")).alias("c"), remove_space(nfkc("s")).alias("r")).collect()
    assert [r.n for r in rows] == ["クレジット", "QR決済", " a  b ", None]
    assert [r.c for r in rows] == ["クレジット", "QR決済", "a b", None]
    assert [r.r for r in rows] == ["クレジット", "QR決済", "ab", None]


def test_date_formats(spark):
    vals = ["2024年1月2日", "2024-02-30", "2021/4/1", "２０２１０４０１", "", None, "不明", "0000-00-00"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    d, e = parse_multi_format_date(F.col("s"))
    rows = df.select(d.alias("d"), e.alias("e")).collect()
    assert [r.d for r in rows] == [dt.date(2024, 1, 2), None, dt.date(2021, 4, 1), dt.date(2021, 4, 1), None, None, None, None]
    assert [r.e for r in rows] == [False, True, False, False, False, False, True, True]


def test_list_prices(spark):
    vals = ["1280", "1,280", "１２８０", "¥1,280", " 1280　", "1280.0", "オープン価格", None, "  "]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    p, e = parse_list_price(F.col("s"))
    rows = df.select(p.alias("p"), e.alias("e")).collect()
    assert [r.p for r in rows] == [Decimal("1280.00")] * 6 + [None, None, None]
    assert [r.e for r in rows] == [False] * 6 + [True, False, False]


def test_payment_methods(spark):
    vals = ["現金", "クレジット", "ｸﾚｼﾞｯﾄ", "credit", " CREDIT ", "電子マネー", "QR決済", "ＱＲ決済", "商品券", None, "ポイント"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r.m for r in df.select(normalize_payment(F.col("s")).alias("m")).collect()]
    assert got == ["cash", "card", "card", "card", "card", "e_money", "qr", "qr", "voucher", "other", "other"]


def test_address_longest_prefix(spark):
    areas = spark.createDataFrame(
        [(1, "東京都", "府中市"), (2, "京都府", "京都市"), (3, "三重県", "四日市市"), (4, "三重県", "四日市"),
         (5, "東京都", "東村山市"), (6, "東京都", "東村")],
        "area_code long, prefecture string, city string",
    )
    addr = spark.createDataFrame([("東京都府中市宮町1",), ("京都府京都市中京区1",), ("不明",), ("三重県四日市市1",), ("東京都東村山市1",)], "a string")
    got = {r.a: r.city for r in locate_addresses(addr, "a", areas).collect()}
    assert got == {"東京都府中市宮町1": "府中市", "京都府京都市中京区1": "京都市", "三重県四日市市1": "四日市市", "東京都東村山市1": "東村山市"}
