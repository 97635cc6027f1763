"""Keys, comments and column masks of the Silver and Gold tables.

Spark's Parquet tables have no constraints, so keys and masks are declared as table
properties: `primary_key`, `foreign_key.<column>` and `mask.<column>`. The settings are
kept in the workspace, and every overwrite of a table applies them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoken.plans.governance import mask_columns
from shoken.plans.pipeline import medallion_refresh
from shoken.sources.catalog import (
    Workspace,
    record_settings,
    rewrite_table,
    session_workspace,
    table_comments,
    table_properties,
)

# Table comment and primary key of each table.
TABLES = {
    "silver_stores": ("Store master with the area each store lies in", ("store_id",)),
    "silver_products": ("Product master with list prices", ("product_id",)),
    "silver_members": ("Member master with home area", ("member_id",)),
    "silver_receipts": ("Valid receipts, one row per sale", ("receipt_id",)),
    "silver_receipt_lines": ("Lines of valid receipts", ("receipt_id", "line_no")),
    "silver_weather": ("Daily weather per prefecture", ("obs_date", "prefecture")),
    "silver_member_merge": ("Current members from the change log", ("member_id",)),
    "gold_store_summary": ("Sales, members and productivity per store", ("store_id",)),
    "gold_trade_area_origins": ("Home cities of each store's members", ("store_id", "prefecture", "city")),
    "gold_trade_area_rings": ("Sales per store by distance from the member's home", ("store_id", "band")),
    "gold_category_sales": ("Sales per store and product category", ("store_id", "category")),
    "gold_monthly_store_sales": ("Sales per store and month", ("store_id", "month")),
    "gold_weather_sales": ("Sales per store and kind of weather", ("store_id", "weather")),
    "gold_facility_profile": ("Facilities around each store by type", ("nearest_store_id", "facility_type")),
    "gold_home_store_flow": ("Member purchases by home store and store of purchase", ("home_store_id", "store_id")),
    "gold_rfm_metrics": ("Recency, frequency and spend per member", ("member_id",)),
    "gold_rfm_segments": ("RFM scores and segment per member", ("member_id",)),
}

# What a column means; a name means the same in every table.
COLUMNS = {
    "address": "Postal address in normal form",
    "amount": "Receipt total in yen; negative for returns",
    "area_code": "Area that the address lies in",
    "band": "Distance band from the member's home city to the store",
    "birth_year": "Year of birth",
    "category": "Product category",
    "city": "City",
    "closed_on": "Last trading day; NULL while open",
    "committed_at": "Time at which the change was committed",
    "date_error": "Whether the registration date could not be read",
    "days": "Trading days",
    "description": "Product description",
    "email": "E-mail address",
    "f_score": "Frequency score, 5 is best",
    "facilities": "Number of facilities",
    "facility_type": "Kind of facility",
    "floor_area_m2": "Sales floor in square metres",
    "frequency": "Number of purchases",
    "home_store_id": "Store at which the member registered",
    "hour": "Hour of the sale",
    "ingested_at": "Arrival time of the receipt",
    "jan_code": "Article number (JAN)",
    "last_purchase": "Date of the last purchase",
    "lat": "Latitude in degrees",
    "lift": "Revenue per day relative to the store's mean day",
    "line_no": "Line number within the receipt",
    "list_price": "List price in yen",
    "lon": "Longitude in degrees",
    "m_score": "Spend score, 5 is best",
    "mean_distance_m": "Mean distance to the store in metres",
    "mean_precip_mm": "Mean precipitation in millimetres",
    "mean_temp_c": "Mean temperature in degrees Celsius",
    "mean_ticket": "Revenue per sale in yen",
    "member_count": "Different members who bought",
    "member_id": "Member; NULL for guests",
    "member_known": "Whether the member is in the member master",
    "member_name": "Name of the member",
    "members": "Different members",
    "min_distance_m": "Distance of the nearest facility in metres",
    "monetary": "Total spend in yen",
    "month": "First day of the month",
    "nearest_store_id": "Store nearest to the facility",
    "obs_date": "Day of the observation",
    "opened_on": "First trading day",
    "parking_spaces": "Parking spaces",
    "payment": "Payment method",
    "phone": "Phone number",
    "precip_mm": "Precipitation in millimetres",
    "prefecture": "Prefecture",
    "price_error": "Whether the list price could not be read",
    "product_id": "Product",
    "product_name": "Name of the product",
    "quantity": "Units sold",
    "r_score": "Recency score, 5 is best",
    "receipt_id": "Receipt",
    "recency_days": "Days since the last purchase",
    "registered_on": "Date of registration",
    "reported_at": "Time of the weather report",
    "revenue": "Revenue in yen",
    "revenue_per_day": "Revenue per trading day in yen",
    "revenue_per_m2": "Revenue per square metre in yen",
    "revenue_per_parking": "Revenue per parking space in yen",
    "revenue_rank": "Rank of the store by revenue",
    "sale_date": "Date of the sale",
    "sales_count": "Number of sales",
    "segment": "RFM segment",
    "share": "Share of the revenue",
    "sold_at": "Time of the sale",
    "store_id": "Store",
    "store_name": "Name of the store",
    "subtotal": "Line total in yen",
    "temp_c": "Temperature in degrees Celsius",
    "tier": "Primary, secondary or fringe part of the trade area",
    "unit_price": "Price per unit in yen",
    "version": "Version of the change log that the row stems from",
    "weather": "Kind of weather",
    "weekday": "Day of the week",
}

# The table column that a column refers to, wherever it occurs.
REFERENCES = {
    "store_id": "silver_stores.store_id",
    "home_store_id": "silver_stores.store_id",
    "nearest_store_id": "silver_stores.store_id",
    "member_id": "silver_members.member_id",
    "product_id": "silver_products.product_id",
    "receipt_id": "silver_receipts.receipt_id",
}

# How personal columns of the member tables look to everyone but exempt roles.
MEMBER_MASKS = {"member_name": "redact", "address": "redact", "phone": "last4", "email": "email", "birth_year": "decade"}
MASKED_TABLES = ("silver_members", "silver_member_merge")


def _layer(name: str) -> str:
    return name.split("_", 1)[0]


def record_table_settings(spark: SparkSession, ws: Workspace, name: str) -> None:
    """Record the comments, keys and masks of one stored table."""
    comment, key = TABLES[name]
    columns = [c for c in spark.table(ws.table_name(_layer(name), name)).columns if c in COLUMNS]
    properties = {"primary_key": ",".join(key)}
    properties |= {f"foreign_key.{c}": REFERENCES[c] for c in columns if c in REFERENCES and REFERENCES[c] != f"{name}.{c}"}
    if name in MASKED_TABLES:
        properties |= {f"mask.{c}": MEMBER_MASKS[c] for c in columns if c in MEMBER_MASKS}
    record_settings(spark, ws, _layer(name), name, comment, {c: COLUMNS[c] for c in columns}, properties)


def recorded_settings(spark: SparkSession, ws: Workspace) -> DataFrame:
    """One row per table and column with the settings that the catalog has on record."""
    rows = []
    for name in TABLES:
        full = ws.table_name(_layer(name), name)
        properties = table_properties(spark, full)
        key = properties.get("primary_key", "").split(",")
        for column, comment in table_comments(spark, full)[1].items():
            rows.append((name, column, comment, column in key, properties.get(f"foreign_key.{column}"), f"mask.{column}" in properties))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, comment string, primary_key boolean, refers_to string, masked boolean")


def table_for_role(spark: SparkSession, ws: Workspace, name: str, role: str) -> DataFrame:
    """A Silver or Gold table as `role` may see it: masked columns are readable by exempt roles only.

    Access to the files themselves has to be restricted where they are stored.
    """
    full = ws.table_name(_layer(name), name)
    masks = {k.removeprefix("mask."): v for k, v in table_properties(spark, full).items() if k.startswith("mask.")}
    return mask_columns(spark.table(full), masks, role)


def apply_table_settings(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Build the Silver and Gold tables, record their settings, overwrite each table once more
    and return what is on record then."""
    ws = ws or session_workspace(spark, "settings")
    medallion_refresh(spark, root, ws)
    for name in TABLES:
        record_table_settings(spark, ws, name)
        rewrite_table(spark, ws, _layer(name), name)
    return recorded_settings(spark, ws)
