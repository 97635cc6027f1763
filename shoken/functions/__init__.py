"""Column-expression helpers: text folding, parsing and geodesy.

All helpers return `pyspark.sql.Column`s built from built-in Spark functions, so
they run inside the JVM and stay visible to the optimizer.
"""
from shoken.functions.parsing import (
    normalize_payment,
    normalize_weather_label,
    parse_list_price,
    parse_multi_format_date,
    price_text,
)
from shoken.functions.text import (
    collapse_space,
    has_letter_or_digit,
    nfkc,
    remove_space,
    trim_space,
)

__all__ = [
    "collapse_space",
    "has_letter_or_digit",
    "nfkc",
    "normalize_payment",
    "normalize_weather_label",
    "parse_list_price",
    "parse_multi_format_date",
    "price_text",
    "remove_space",
    "trim_space",
]
