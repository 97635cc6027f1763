"""What a new store in each city would take from the existing ones, by a Huff gravity model.

An area's members spend in each store within reach in proportion to its floor area over the squared
distance. A new site adds one term to that sum. For each area the sum over the existing stores is
taken once, and each site within reach only changes it by its own term, so the work grows with
the areas, stores and sites that lie near each other and not with all combinations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoken.constants import SPAN_END
from shoken.operators.spatial import sites_within
from shoken.plans import common
from shoken.plans.oracle_common import MEMBER_AREA_CTE, VALID_RECEIPTS_CTE, haversine_sql
from shoken.sources.tables import Sources

REACH_M = 30_000
NEAREST_M = 500


def _pull(floor_m2: Column) -> Column:
    return floor_m2 / F.pow(F.greatest(F.col("distance_m"), F.lit(NEAREST_M)), F.lit(2.0))


def area_spend(vr: DataFrame, members: DataFrame, areas: DataFrame) -> DataFrame:
    """(area_code, spend): what members who live in an area spent at any store."""
    spend = vr.where("member_id is not null").groupBy("member_id").agg(F.sum("amount").alias("spend"))
    return spend.join(common.member_areas(members, areas).select("member_id", "area_code"), "member_id") \
        .groupBy("area_code").agg(F.sum("spend").cast("double").alias("spend"))


def new_store_losses(spend: DataFrame, areas: DataFrame, outlets: DataFrame, sites: DataFrame, site_m2: float = 10_000) -> DataFrame:
    """One row (site_area_code, store_id, store_revenue, lost_revenue) per site and store that share an area.

    `spend` is (area_code, spend), `outlets` are stores with a place and a floor area, and `sites` are
    rows of `areas` where a store of `site_m2` square metres might open.
    """
    spending = areas.join(spend, "area_code").select("area_code", "lat", "lon", "spend")
    near = sites_within(spending, outlets, REACH_M, pid="area_code", sid="store_id") \
        .join(outlets.select("store_id", "floor_area_m2"), "store_id").select("area_code", "store_id", _pull(F.col("floor_area_m2")).alias("pull"))
    total = near.groupBy("area_code").agg(F.sum("pull").alias("total")).join(spend, "area_code")
    shares = near.join(total, "area_code").withColumn("revenue", F.col("spend") * F.col("pull") / F.col("total"))
    stores = shares.groupBy("store_id").agg(F.sum("revenue").alias("store_revenue"))
    rivals = sites_within(spending, sites.select(F.col("area_code").alias("site_area_code"), "lat", "lon"), REACH_M,
                          pid="area_code", sid="site_area_code").select("area_code", "site_area_code", _pull(F.lit(site_m2)).alias("new"))
    # With the new term the store keeps total / (total + new) of its revenue from the area.
    lost = shares.join(rivals, "area_code").groupBy("site_area_code", "store_id").agg(
        F.sum(F.col("revenue") * F.col("new") / (F.col("total") + F.col("new"))).alias("lost_revenue"))
    return lost.join(stores, "store_id").select("site_area_code", "store_id", "store_revenue", "lost_revenue")


def new_store_impact_simulation(spark: SparkSession, root: str) -> DataFrame:
    """A new store in every city in turn, on the last year's spending and the stores open at its end."""
    src = Sources(spark, root)
    year_start = dt.date(SPAN_END.year - 1, SPAN_END.month, SPAN_END.day) + dt.timedelta(days=1)
    vr = common.valid_receipts(src.receipts, src.stores).where(F.col("sold_at") >= common.ts_ntz(f"{year_start} 00:00:00"))
    end = F.lit(SPAN_END)
    outlets = src.stores.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("floor_area_m2") > 0)
                               & (F.col("opened_on") <= end) & (F.col("closed_on").isNull() | (F.col("closed_on") > end)))
    return new_store_losses(area_spend(vr, src.members, src.areas), src.areas, outlets, src.areas)


# Forms all combinations of areas, stores and sites.
NEW_STORE_SQL = f"""
WITH {VALID_RECEIPTS_CTE}, {MEMBER_AREA_CTE},
spend AS (SELECT area_code, sum(amount)::DOUBLE AS spend FROM vr JOIN member_area USING (member_id)
          WHERE sold_at >= TIMESTAMP '2024-04-01' GROUP BY area_code),
outlet AS (SELECT store_id AS id, lat, lon, floor_area_m2 AS m2 FROM stores WHERE lat IS NOT NULL AND lon IS NOT NULL
           AND floor_area_m2 > 0 AND opened_on <= DATE '2025-03-31' AND (closed_on IS NULL OR closed_on > DATE '2025-03-31')),
reach AS (
  SELECT a.area_code, spend, o.id, o.kind, o.m2 / pow(greatest(500, {haversine_sql('a.lat', 'a.lon', 'o.lat', 'o.lon')}), 2) AS pull
  FROM areas a JOIN spend USING (area_code) CROSS JOIN (
    SELECT 'store' AS kind, * FROM outlet UNION ALL SELECT 'site', area_code, lat, lon, 10000 FROM areas) o
  WHERE {haversine_sql('a.lat', 'a.lon', 'o.lat', 'o.lon')} <= 30000),
base AS (SELECT area_code, sum(pull) AS total FROM reach WHERE kind = 'store' GROUP BY area_code),
pairs AS (SELECT DISTINCT x.id AS site, s.id AS store FROM reach s JOIN reach x USING (area_code) WHERE s.kind = 'store' AND x.kind = 'site')
SELECT p.site AS site_area_code, p.store AS store_id, sum(s.spend * s.pull / b.total) AS store_revenue,
  sum(s.spend * s.pull * coalesce(x.pull, 0) / (b.total * (b.total + coalesce(x.pull, 0)))) AS lost_revenue
FROM pairs p JOIN reach s ON s.kind = 'store' AND s.id = p.store JOIN base b USING (area_code)
LEFT JOIN reach x ON x.kind = 'site' AND x.id = p.site AND x.area_code = s.area_code
GROUP BY p.site, p.store
"""
