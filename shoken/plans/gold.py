"""Gold layer: store, trade-area, category, calendar, weather and RFM tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoken.constants import SPAN_END
from shoken.functions.geo import haversine_m
from shoken.operators.ranking import bucket_edges, count_smaller
from shoken.plans import common
from shoken.plans.oracle_common import LINE_CATEGORY_CTE as _LC
from shoken.plans.oracle_common import MEMBER_AREA_CTE as _MA
from shoken.plans.oracle_common import STORE_AREA_CTE as _SA
from shoken.plans.oracle_common import STORE_PREFECTURE_CTE as _SP
from shoken.plans.oracle_common import VALID_LINES_CTE as _VL
from shoken.plans.oracle_common import VALID_RECEIPTS_CTE as _VR
from shoken.plans.oracle_common import haversine_sql as _hav
from shoken.sources.catalog import Workspace, ensure_checkpoint_dir, stored_table
from shoken.sources.tables import Sources


def _ratio(num, den):
    """num / den as a double; NULL when den is NULL or 0."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(num.cast("double") / den.cast("double"))


def _vr(src: Sources) -> DataFrame:
    return common.valid_receipts(src.receipts, src.stores)


# ---------------------------------------------------------------- store summary
def store_summary(vr: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store: sales, distinct members, revenue, mean ticket, revenue per m2 and per parking space, rank."""
    agg = vr.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.count_distinct("member_id").alias("member_count"),
        F.sum("amount").alias("revenue"),
    )
    s = stores.select("store_id", "store_name", "floor_area_m2", "parking_spaces").join(agg, "store_id", "left")
    s = s.select(
        "store_id",
        "store_name",
        F.coalesce("sales_count", F.lit(0)).cast("bigint").alias("sales_count"),
        F.coalesce("member_count", F.lit(0)).cast("bigint").alias("member_count"),
        F.coalesce("revenue", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("revenue"),
        "floor_area_m2",
        "parking_spaces",
    )
    # The store master is a small dimension, so one window over it is cheap.
    return s.select(
        "store_id",
        "store_name",
        "sales_count",
        "member_count",
        "revenue",
        _ratio("revenue", "sales_count").alias("mean_ticket"),
        _ratio("revenue", "floor_area_m2").alias("revenue_per_m2"),
        _ratio("revenue", "parking_spaces").alias("revenue_per_parking"),
        F.rank().over(Window.orderBy(F.col("revenue").desc())).cast("int").alias("revenue_rank"),
    )


def gold_store_summary(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    src = Sources(spark, root)
    return stored_table(store_summary(_vr(src), src.stores), "gold", "gold_store_summary", ws)


# ---------------------------------------------------------------- calendar tables
def daily_store_sales(vr: DataFrame) -> DataFrame:
    return vr.groupBy("store_id", F.to_date("sold_at").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.count_distinct("member_id").alias("member_count"),
        F.count(F.when(F.col("member_id").isNull(), 1)).alias("guest_count"),
        F.sum("amount").cast("decimal(28,2)").alias("revenue"),
    )


def gold_daily_store_sales(spark: SparkSession, root: str) -> DataFrame:
    return daily_store_sales(_vr(Sources(spark, root)))


def monthly_store_sales(vr: DataFrame) -> DataFrame:
    m = vr.groupBy("store_id", F.trunc("sold_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.count_distinct("member_id").alias("member_count"),
        F.sum("amount").cast("decimal(28,2)").alias("revenue"),
    )
    return m.withColumn("mean_ticket", _ratio("revenue", "sales_count"))


def gold_monthly_store_sales(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    return stored_table(monthly_store_sales(_vr(Sources(spark, root))), "gold", "gold_monthly_store_sales", ws)


# ---------------------------------------------------------------- categories
def category_sales(vl: DataFrame) -> DataFrame:
    """Per store and category: units, revenue and share of the store's line revenue (lines carry category)."""
    agg = vl.groupBy("store_id", "category").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("subtotal").cast("decimal(28,2)").alias("revenue"),
    )
    store_total = F.sum("revenue").over(Window.partitionBy("store_id"))
    return agg.withColumn("share", _ratio(F.col("revenue"), store_total))


def categorized_valid_lines(src: Sources, vr: DataFrame | None = None) -> DataFrame:
    vr = _vr(src) if vr is None else vr
    vl = common.valid_lines(src.receipt_lines, vr)
    return common.category_or_unknown(vl, src.products)


def gold_category_sales(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    return stored_table(category_sales(categorized_valid_lines(Sources(spark, root))), "gold", "gold_category_sales", ws)


# ---------------------------------------------------------------- weather
def store_prefectures(stores: DataFrame, areas: DataFrame) -> DataFrame:
    return common.located_stores(stores, areas).select("store_id", "prefecture")


def store_days_with_weather(vr: DataFrame, stores: DataFrame, areas: DataFrame, weather: DataFrame) -> DataFrame:
    days = vr.groupBy("store_id", F.to_date("sold_at").alias("sale_date")).agg(
        F.sum("amount").cast("decimal(28,2)").alias("revenue")
    )
    return common.store_day_weather(days, store_prefectures(stores, areas), weather)


def weather_sales(store_days: DataFrame) -> DataFrame:
    """Per store and weather label: trading days, revenue per day, lift over the store's mean day."""
    per = store_days.groupBy("store_id", "weather").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("revenue").alias("_rev"),
        F.avg(F.col("temp_c").cast("double")).alias("mean_temp_c"),
        F.avg(F.col("precip_mm").cast("double")).alias("mean_precip_mm"),
    )
    w = Window.partitionBy("store_id")
    store_mean = F.sum("_rev").over(w).cast("double") / F.sum("days").over(w)
    per = per.withColumn("revenue_per_day", F.col("_rev").cast("double") / F.col("days"))
    per = per.withColumn("lift", F.when(store_mean != 0, F.col("revenue_per_day") / store_mean - 1))
    return per.select("store_id", "weather", "days", "revenue_per_day", "lift", "mean_temp_c", "mean_precip_mm")


def gold_weather_sales(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    src = Sources(spark, root)
    return stored_table(weather_sales(store_days_with_weather(_vr(src), src.stores, src.areas, src.weather)), "gold", "gold_weather_sales", ws)


# ---------------------------------------------------------------- facilities
def facility_profile(facilities: DataFrame, stores: DataFrame) -> DataFrame:
    s = stores.select(F.col("store_id").alias("nearest_store_id"), F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    f = facilities.join(s, "nearest_store_id", "inner")
    f = f.withColumn("_d", haversine_m("lat", "lon", "s_lat", "s_lon"))
    return f.groupBy("nearest_store_id", "facility_type").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.min("_d").alias("min_distance_m"),
        F.avg("_d").alias("mean_distance_m"),
    )


def gold_facility_profile(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    src = Sources(spark, root)
    return stored_table(facility_profile(src.facilities, src.stores), "gold", "gold_facility_profile", ws)


# ---------------------------------------------------------------- home-store flow
def member_home_store(members: DataFrame, stores: DataFrame) -> DataFrame:
    """(member_id, home_store_id): the smallest recorded home store, kept only when it is a known store."""
    home = members.groupBy("member_id").agg(F.min("home_store_id").alias("home_store_id"))
    known = stores.select(F.col("store_id").alias("home_store_id")).distinct()
    return home.join(known, "home_store_id", "left_semi")


def home_store_flow(vr: DataFrame, members: DataFrame, stores: DataFrame) -> DataFrame:
    # Pre-aggregate receipts to (store, member) before the member join.
    sm = vr.where(F.col("member_id").isNotNull()).groupBy("store_id", "member_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_rev")
    )
    sm = sm.join(member_home_store(members, stores), "member_id", "inner")
    flow = sm.groupBy("home_store_id", "store_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("_n").cast("bigint").alias("sales_count"),
        F.sum("_rev").cast("decimal(28,2)").alias("revenue"),
    )
    home_total = F.sum("revenue").over(Window.partitionBy("home_store_id"))
    return flow.withColumn("share", _ratio(F.col("revenue"), home_total))


def gold_home_store_flow(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    src = Sources(spark, root)
    return stored_table(home_store_flow(_vr(src), src.members, src.stores), "gold", "gold_home_store_flow", ws)


def member_leakage(vr: DataFrame, members: DataFrame, stores: DataFrame, areas: DataFrame) -> DataFrame:
    """Per home store and month: its members' spend, and the share spent at stores in another prefecture.

    Receipts are pre-aggregated to (store, member, month) before the member join.
    A purchase counts as leaked only when both prefectures are known and differ.
    """
    sm = vr.where(F.col("member_id").isNotNull()).groupBy("store_id", "member_id", F.trunc("sold_at", "month").alias("month")).agg(
        F.sum("amount").alias("_rev")
    )
    sm = sm.join(member_home_store(members, stores), "member_id", "inner")
    pref = store_prefectures(stores, areas)
    sm = sm.join(pref, "store_id", "left").join(
        pref.select(F.col("store_id").alias("home_store_id"), F.col("prefecture").alias("_home_pref")), "home_store_id", "left"
    )
    other = F.col("prefecture").isNotNull() & F.col("_home_pref").isNotNull() & (F.col("prefecture") != F.col("_home_pref"))
    g = sm.groupBy("home_store_id", "month").agg(
        F.sum("_rev").cast("decimal(28,2)").alias("member_revenue"),
        F.coalesce(F.sum(F.when(other, F.col("_rev"))), F.lit(0)).cast("decimal(28,2)").alias("other_prefecture_revenue"),
    )
    return g.withColumn("leakage_share", _ratio(F.col("other_prefecture_revenue"), F.col("member_revenue")))


def store_member_leakage(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return member_leakage(_vr(src), src.members, src.stores, src.areas)


# ---------------------------------------------------------------- RFM
def rfm_metrics(vr: DataFrame, as_of: dt.date = SPAN_END) -> DataFrame:
    """Per member as of a date: last purchase, days since it, purchase count and spend."""
    r = vr.where(F.col("member_id").isNotNull() & (F.to_date("sold_at") <= F.lit(as_of)))
    m = r.groupBy("member_id").agg(
        F.max(F.to_date("sold_at")).alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").cast("decimal(28,2)").alias("monetary"),
    )
    return m.select(
        "member_id",
        "last_purchase",
        F.datediff(F.lit(as_of), F.col("last_purchase")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def gold_rfm_metrics(spark: SparkSession, root: str, as_of: dt.date = SPAN_END, ws: Workspace | None = None) -> DataFrame:
    return stored_table(rfm_metrics(_vr(Sources(spark, root)), as_of), "gold", "gold_rfm_metrics", ws)


SEGMENT_RULES = (
    ("champion", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("loyal", "r_score >= 3 AND f_score >= 3"),
    ("occasional", "r_score >= 3"),
    ("at_risk", "f_score >= 3"),
)


def rfm_segments(metrics: DataFrame, bins: int = 5) -> DataFrame:
    """Score R, F and M from 1 to `bins` by the share of members with a strictly worse value.

    score = 1 + floor(bins * worse / total); equal values get equal scores.
    """
    m = metrics.select(
        "member_id",
        (-F.col("recency_days")).alias("_r"),
        F.col("frequency").alias("_f"),
        F.col("monetary").alias("_m"),
    )
    ensure_checkpoint_dir(metrics.sparkSession)
    m = m.checkpoint()
    # One pass for the member count and the bucket edges of the three values (a few scalars).
    edges = bucket_edges(m, ["_r", "_f", "_m"])
    total = m.count()
    m = count_smaller(m, "_r", "_wr", edges=edges["_r"])
    m = count_smaller(m, "_f", "_wf", edges=edges["_f"])
    m = count_smaller(m, "_m", "_wm", edges=edges["_m"])

    def score(worse):
        return F.expr(f"1 + ({bins} * {worse}) div {max(total, 1)}").cast("int")

    m = m.select("member_id", score("_wr").alias("r_score"), score("_wf").alias("f_score"), score("_wm").alias("m_score"))
    seg = F.lit("dormant")
    for name, cond in reversed(SEGMENT_RULES):
        seg = F.when(F.expr(cond), F.lit(name)).otherwise(seg)
    return m.withColumn("segment", seg)


def gold_rfm_segments(spark: SparkSession, root: str, as_of: dt.date = SPAN_END, ws: Workspace | None = None) -> DataFrame:
    return stored_table(rfm_segments(gold_rfm_metrics(spark, root, as_of)), "gold", "gold_rfm_segments", ws)


# ---------------------------------------------------------------- trade area
def _store_member_totals(vr: DataFrame) -> DataFrame:
    return vr.where(F.col("member_id").isNotNull()).groupBy("store_id", "member_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_rev")
    )


def trade_area_origins(vr: DataFrame, members: DataFrame, areas: DataFrame, cuts=(0.7, 0.9)) -> DataFrame:
    """Per store and member home city: members, revenue, share and primary/secondary/fringe tier."""
    sm = _store_member_totals(vr).join(common.member_areas(members, areas), "member_id", "inner")
    per = sm.groupBy("store_id", "prefecture", "city").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("_rev").cast("decimal(28,2)").alias("revenue"),
    )
    total = F.sum("revenue").over(Window.partitionBy("store_id"))
    order = Window.partitionBy("store_id").orderBy(F.col("revenue").desc(), "prefecture", "city")
    before = F.coalesce(F.sum("revenue").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    per = per.withColumn("_total", total).withColumn("_before", before)
    per = per.withColumn("share", _ratio(F.col("revenue"), F.col("_total")))
    # Tier thresholds compared in exact decimal arithmetic: before / total < cut  <=>  before < cut * total.
    lo, hi = (F.lit(str(c)).cast("decimal(4,3)") for c in cuts)
    tier = (
        F.when(F.col("_total") == 0, F.lit("fringe"))
        .when(F.col("_before") < lo * F.col("_total"), F.lit("primary"))
        .when(F.col("_before") < hi * F.col("_total"), F.lit("secondary"))
        .otherwise(F.lit("fringe"))
    )
    return per.withColumn("tier", tier).select("store_id", "prefecture", "city", "members", "revenue", "share", "tier")


def gold_trade_area_origins(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    src = Sources(spark, root)
    return stored_table(trade_area_origins(_vr(src), src.members, src.areas), "gold", "gold_trade_area_origins", ws)


RING_EDGES_M = (3000, 5000, 10000)


def _band(distance, edges=RING_EDGES_M):
    expr = F.lit(f"{edges[-1]}+")
    bounds = (0,) + tuple(edges)
    for lo, hi in reversed(list(zip(bounds[:-1], bounds[1:]))):
        expr = F.when(distance < hi, F.lit(f"{lo}-{hi}")).otherwise(expr)
    return F.when(distance.isNull(), F.lit("unknown")).otherwise(expr)


def trade_area_rings(vr: DataFrame, members: DataFrame, areas: DataFrame, stores: DataFrame,
                     edges=RING_EDGES_M) -> DataFrame:
    """Per store and distance band between member home city and store: members, sales, revenue, share."""
    sm = _store_member_totals(vr)
    loc = common.member_areas(members, areas).select("member_id", F.col("lat").alias("m_lat"), F.col("lon").alias("m_lon"))
    st = stores.select("store_id", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    sm = sm.join(loc, "member_id", "left").join(st, "store_id", "left")
    sm = sm.withColumn("band", _band(haversine_m("m_lat", "m_lon", "s_lat", "s_lon"), edges))
    per = sm.groupBy("store_id", "band").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("_n").cast("bigint").alias("sales_count"),
        F.sum("_rev").cast("decimal(28,2)").alias("revenue"),
    )
    total = F.sum("revenue").over(Window.partitionBy("store_id"))
    return per.withColumn("share", _ratio(F.col("revenue"), total))


def gold_trade_area_rings(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    src = Sources(spark, root)
    return stored_table(trade_area_rings(_vr(src), src.members, src.areas, src.stores), "gold", "gold_trade_area_rings", ws)


# ---------------------------------------------------------------- reference SQL (DuckDB)

STORE_SUMMARY_SQL = f"""
WITH {_VR},
agg AS (SELECT store_id, count(*) AS n, count(DISTINCT member_id) AS m, sum(amount) AS rev FROM vr GROUP BY store_id)
SELECT s.store_id, s.store_name, coalesce(a.n, 0) AS sales_count, coalesce(a.m, 0) AS member_count,
  coalesce(a.rev, 0) AS revenue,
  CASE WHEN coalesce(a.n, 0) = 0 THEN NULL ELSE a.rev::DOUBLE / a.n END AS mean_ticket,
  CASE WHEN coalesce(s.floor_area_m2, 0) = 0 THEN NULL ELSE coalesce(a.rev, 0)::DOUBLE / s.floor_area_m2 END AS revenue_per_m2,
  CASE WHEN coalesce(s.parking_spaces, 0) = 0 THEN NULL ELSE coalesce(a.rev, 0)::DOUBLE / s.parking_spaces END AS revenue_per_parking,
  rank() OVER (ORDER BY coalesce(a.rev, 0) DESC) AS revenue_rank
FROM stores s LEFT JOIN agg a USING (store_id)
"""

DAILY_STORE_SALES_SQL = f"""
WITH {_VR}
SELECT store_id, sold_at::DATE AS sale_date, count(*) AS sales_count, count(DISTINCT member_id) AS member_count,
  count(*) FILTER (WHERE member_id IS NULL) AS guest_count, sum(amount) AS revenue
FROM vr GROUP BY ALL
"""

MONTHLY_STORE_SALES_SQL = f"""
WITH {_VR}
SELECT store_id, date_trunc('month', sold_at)::DATE AS month, count(*) AS sales_count,
  count(DISTINCT member_id) AS member_count, sum(amount) AS revenue, sum(amount)::DOUBLE / count(*) AS mean_ticket
FROM vr GROUP BY ALL
"""

FACILITY_PROFILE_SQL = f"""
SELECT f.nearest_store_id, f.facility_type, count(*) AS facilities,
  min({_hav('f.lat', 'f.lon', 's.lat', 's.lon')}) AS min_distance_m,
  avg({_hav('f.lat', 'f.lon', 's.lat', 's.lon')}) AS mean_distance_m
FROM facilities f JOIN stores s ON f.nearest_store_id = s.store_id
GROUP BY ALL
"""

HOME_STORE_FLOW_SQL = f"""
WITH {_VR},
home AS (SELECT member_id, min(home_store_id) AS home_store_id FROM members GROUP BY member_id),
r AS (SELECT h.home_store_id, vr.* FROM vr JOIN home h USING (member_id)
      WHERE h.home_store_id IN (SELECT store_id FROM stores)),
g AS (SELECT home_store_id, store_id, count(DISTINCT member_id) AS members, count(*) AS sales_count, sum(amount) AS revenue
      FROM r GROUP BY ALL)
SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY home_store_id) = 0 THEN NULL
  ELSE revenue::DOUBLE / sum(revenue) OVER (PARTITION BY home_store_id) END AS share FROM g
"""

RFM_METRICS_SQL = f"""
WITH {_VR}
SELECT member_id, max(sold_at::DATE) AS last_purchase, date_diff('day', max(sold_at::DATE), DATE '2025-03-31') AS recency_days,
  count(*) AS frequency, sum(amount) AS monetary
FROM vr WHERE member_id IS NOT NULL AND sold_at::DATE <= DATE '2025-03-31' GROUP BY member_id
"""

RFM_SEGMENTS_SQL = f"""
WITH {_VR},
m AS (
  SELECT member_id, date_diff('day', max(sold_at::DATE), DATE '2025-03-31') AS recency_days,
    count(*) AS frequency, sum(amount) AS monetary
  FROM vr WHERE member_id IS NOT NULL AND sold_at::DATE <= DATE '2025-03-31' GROUP BY member_id),
s AS (
  SELECT member_id,
    1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1)) // count(*) OVER () AS r_score,
    1 + (5 * (rank() OVER (ORDER BY frequency ASC) - 1)) // count(*) OVER () AS f_score,
    1 + (5 * (rank() OVER (ORDER BY monetary ASC) - 1)) // count(*) OVER () AS m_score
  FROM m)
SELECT *, CASE
  WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'champion'
  WHEN r_score >= 3 AND f_score >= 3 THEN 'loyal'
  WHEN r_score >= 3 THEN 'occasional'
  WHEN f_score >= 3 THEN 'at_risk'
  ELSE 'dormant' END AS segment
FROM s
"""


# Reference SQL below also needs the `nfkc` function (see oracle_common).
CATEGORY_SALES_SQL = f"""
WITH {_VR}, {_VL}, {_LC},
g AS (SELECT store_id, category, sum(quantity) AS quantity, sum(subtotal) AS revenue FROM vlc GROUP BY ALL)
SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY store_id) = 0 THEN NULL
  ELSE revenue::DOUBLE / sum(revenue) OVER (PARTITION BY store_id) END AS share FROM g
"""

TRADE_AREA_ORIGINS_SQL = f"""
WITH {_VR}, {_MA},
r AS (SELECT vr.store_id, a.prefecture, a.city, vr.member_id, vr.amount
      FROM vr JOIN member_area ma USING (member_id) JOIN areas a ON a.area_code = ma.area_code),
g AS (SELECT store_id, prefecture, city, count(DISTINCT member_id) AS members, sum(amount) AS revenue FROM r GROUP BY ALL),
o AS (SELECT *, sum(revenue) OVER (PARTITION BY store_id) AS total,
        coalesce(sum(revenue) OVER (PARTITION BY store_id ORDER BY revenue DESC, prefecture, city
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM g)
SELECT store_id, prefecture, city, members, revenue,
  CASE WHEN total = 0 THEN NULL ELSE revenue::DOUBLE / total END AS share,
  CASE WHEN total = 0 THEN 'fringe' WHEN before < 0.7 * total THEN 'primary' WHEN before < 0.9 * total THEN 'secondary'
    ELSE 'fringe' END AS tier
FROM o
"""

TRADE_AREA_RINGS_SQL = f"""
WITH {_VR}, {_MA},
r AS (SELECT vr.store_id, vr.member_id, vr.amount, {_hav('a.lat', 'a.lon', 's.lat', 's.lon')} AS d
      FROM vr LEFT JOIN member_area ma USING (member_id) LEFT JOIN areas a ON a.area_code = ma.area_code
      JOIN stores s ON s.store_id = vr.store_id WHERE vr.member_id IS NOT NULL),
b AS (SELECT *, CASE WHEN d IS NULL THEN 'unknown' WHEN d < 3000 THEN '0-3000' WHEN d < 5000 THEN '3000-5000'
        WHEN d < 10000 THEN '5000-10000' ELSE '10000+' END AS band FROM r),
g AS (SELECT store_id, band, count(DISTINCT member_id) AS members, count(*) AS sales_count, sum(amount) AS revenue
      FROM b GROUP BY ALL)
SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY store_id) = 0 THEN NULL
  ELSE revenue::DOUBLE / sum(revenue) OVER (PARTITION BY store_id) END AS share FROM g
"""

WEATHER_SALES_SQL = f"""
WITH {_VR}, {_SA},
w AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY obs_date, prefecture ORDER BY reported_at DESC) AS rn
      FROM weather) WHERE rn = 1),
d AS (SELECT store_id, sold_at::DATE AS sale_date, sum(amount) AS revenue FROM vr GROUP BY ALL),
x AS (SELECT d.*, w.temp_c, w.precip_mm,
        coalesce(CASE regexp_replace(w.weather, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') WHEN '晴' THEN '晴れ'
          WHEN 'くもり' THEN '曇り' ELSE regexp_replace(w.weather, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') END,
          'unknown') AS weather
      FROM d JOIN store_area sa USING (store_id) LEFT JOIN areas a ON a.area_code = sa.area_code
      LEFT JOIN w ON w.obs_date = d.sale_date AND w.prefecture = a.prefecture),
g AS (SELECT store_id, weather, count(*) AS days, sum(revenue)::DOUBLE / count(*) AS revenue_per_day,
        avg(temp_c::DOUBLE) AS mean_temp_c, avg(precip_mm::DOUBLE) AS mean_precip_mm, sum(revenue) AS rev FROM x GROUP BY ALL)
SELECT store_id, weather, days, revenue_per_day,
  CASE WHEN sum(rev) OVER (PARTITION BY store_id) = 0 THEN NULL
    ELSE revenue_per_day / (sum(rev) OVER (PARTITION BY store_id)::DOUBLE / sum(days) OVER (PARTITION BY store_id)) - 1 END AS lift,
  mean_temp_c, mean_precip_mm
FROM g
"""

MEMBER_LEAKAGE_SQL = f"""
WITH {_VR}, {_SP},
home AS (SELECT member_id, min(home_store_id) AS home_store_id FROM members GROUP BY member_id),
r AS (SELECT h.home_store_id, date_trunc('month', vr.sold_at)::DATE AS month, vr.amount,
        sp.prefecture AS p, hp.prefecture AS hp
      FROM vr JOIN home h USING (member_id) LEFT JOIN store_pref sp ON sp.store_id = vr.store_id
      LEFT JOIN store_pref hp ON hp.store_id = h.home_store_id
      WHERE h.home_store_id IN (SELECT store_id FROM stores))
SELECT home_store_id, month, sum(amount) AS member_revenue,
  coalesce(sum(amount) FILTER (WHERE p IS NOT NULL AND hp IS NOT NULL AND p <> hp), 0) AS other_prefecture_revenue,
  CASE WHEN sum(amount) = 0 THEN NULL
    ELSE coalesce(sum(amount) FILTER (WHERE p IS NOT NULL AND hp IS NOT NULL AND p <> hp), 0)::DOUBLE / sum(amount) END AS leakage_share
FROM r GROUP BY ALL
"""
