"""Declared schemas of the source tables, used to type Bronze text in the Silver layer."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names and Spark SQL types of each source table, in table order.
SOURCE_SCHEMAS = {
    "areas": "area_code bigint, prefecture string, city string, lat double, lon double, households int",
    "stores": "store_id bigint, store_name string, address string, lat double, lon double, floor_area_m2 int, "
              "parking_spaces int, opened_on date, closed_on date",
    "products": "product_id bigint, jan_code string, product_name string, category string, unit_price string, "
                "description string",
    "weather": "obs_date date, prefecture string, weather string, temp_c decimal(4,1), precip_mm decimal(5,1), "
               "reported_at timestamp_ntz",
    "facilities": "facility_id bigint, facility_type string, facility_name string, lat double, lon double, "
                  "nearest_store_id bigint",
    "members": "member_id bigint, member_name string, address string, phone string, email string, birth_year int, "
               "home_store_id bigint, registered_on string",
    "member_changes": "member_id bigint, version bigint, committed_at timestamp_ntz, op string, member_name string, "
                      "address string, phone string, email string, home_store_id bigint",
    "receipts": "receipt_id bigint, store_id bigint, member_id bigint, sold_at timestamp_ntz, amount decimal(18,2), "
                "payment string, register_no int, source_file string, ingested_at timestamp_ntz",
    "receipt_lines": "receipt_id bigint, line_no int, product_id bigint, quantity int, unit_price decimal(18,2), "
                     "subtotal decimal(18,2)",
    "feedback": "feedback_id bigint, store_id bigint, member_id bigint, posted_at timestamp_ntz, channel string, "
                "rating int, body string, topic_label string",
}


def columns_of(table: str) -> list[tuple[str, str]]:
    parts = re.split(r",\s*(?=[a-z_][a-z0-9_]*\s)", SOURCE_SCHEMAS[table])
    return [tuple(p.strip().split(" ", 1)) for p in parts]


def column_names(table: str) -> list[str]:
    return [c for c, _ in columns_of(table)]


def cast_columns(df: DataFrame, table: str) -> DataFrame:
    """Type Bronze text columns by the declared schema; unreadable text becomes NULL (never an error)."""
    out = []
    for name, dtype in columns_of(table):
        c = F.col(name)
        out.append(c.alias(name) if dtype == "string" else c.try_cast(dtype).alias(name))
    return df.select(*out)
