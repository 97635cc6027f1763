"""Business constants shared by the jobs."""

import datetime as dt

# Business span of the chain's data: first and last trading day.
SPAN_START = dt.date(2023, 4, 1)
SPAN_END = dt.date(2025, 3, 31)

# Mean Earth radius used for all haversine distances, in metres.
EARTH_RADIUS_M = 6371008.8

# Product id of the carrier bag sold at the till.
CARRIER_BAG_ID = 200001

# The ten product categories, in catalogue order.
CATEGORIES = ("園芸", "工具", "塗料", "木材", "金物", "電材", "水道", "収納", "日用品", "アウトドア")

# Customer-feedback topics, in priority order (ties are broken by this order).
TOPICS = ("品揃え", "価格", "接客", "店内環境", "駐車場", "その他")

# Facility type that marks a competing store.
COMPETITOR_TYPE = "競合店"
