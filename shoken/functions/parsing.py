"""Parsers for loosely typed source text: dates, prices, payment and weather labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoken.functions.text import nfkc, remove_space, trim_space

# Registration-date layouts accepted from the member export, tried in this order.
MEMBER_DATE_FORMATS = ("yyyy-MM-dd", "yyyy/M/d", "yyyy年M月d日", "yyyyMMdd")

# Payment spellings (after NFKC folding, trimming and lower-casing) and their method.
PAYMENT_METHODS = {
    "クレジット": "card",
    "credit": "card",
    "現金": "cash",
    "電子マネー": "e_money",
    "qr決済": "qr",
    "商品券": "voucher",
}

# Weather label variants and the canonical label they stand for.
WEATHER_LABEL_FIXES = {"晴": "晴れ", "くもり": "曇り"}


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_multi_format_date(c, formats: Sequence[str] = MEMBER_DATE_FORMATS) -> tuple[Column, Column]:
    """Parse NFKC-folded text with the first format that fits.

    Returns (date, error): error is true when the text is non-empty but no format
    yields a valid calendar date, false for NULL or blank text.
    """
    text = trim_space(nfkc(_col(c)))
    parsed = F.coalesce(*[F.try_to_date(text, f) for f in formats])
    blank = text.isNull() | (text == "")
    err = F.when(blank, F.lit(False)).otherwise(parsed.isNull())
    return parsed, err


def price_text(c) -> Column:
    """List-price text ready for a decimal cast: folded, spaces, one leading ¥ and commas removed."""
    t = remove_space(nfkc(_col(c)))
    t = F.regexp_replace(t, r"^¥", "")
    return F.regexp_replace(t, ",", "")


def parse_list_price(c) -> tuple[Column, Column]:
    """Parse list-price text to DECIMAL(18,2) rounded half up; returns (price, error).

    The error flag is true only when the text was non-NULL, non-blank and unreadable
    (for example `オープン価格`).
    """
    raw = _col(c)
    text = price_text(raw)
    price = text.try_cast("decimal(38,12)")
    price = F.when(price.isNotNull(), F.round(price, 2).cast("decimal(18,2)"))
    blank = raw.isNull() | (trim_space(nfkc(raw)) == "")
    err = F.when(blank, F.lit(False)).otherwise(price.isNull())
    return price, err


def normalize_payment(c) -> Column:
    """Map a payment spelling to card, cash, e_money, qr, voucher or other."""
    key = F.lower(trim_space(nfkc(_col(c))))
    expr = F.lit("other")
    for spelling, method in reversed(list(PAYMENT_METHODS.items())):
        expr = F.when(key == spelling, F.lit(method)).otherwise(expr)
    return expr


def normalize_weather_label(c) -> Column:
    """Trim a weather label and map its variants to the canonical label; NULL stays NULL."""
    t = trim_space(_col(c))
    out = t
    for variant, label in WEATHER_LABEL_FIXES.items():
        out = F.when(t == variant, F.lit(label)).otherwise(out)
    return out
