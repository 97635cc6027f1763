"""Sales marts: best sellers, store rankings, trends, Pareto classes, payment, returns, baskets, cohorts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoken.constants import CARRIER_BAG_ID, SPAN_END, SPAN_START
from shoken.functions.parsing import normalize_payment, parse_multi_format_date
from shoken.operators.cleaning import period_trend, sales_by_period
from shoken.operators.ranking import ordered_prefix
from shoken.plans import common
from shoken.plans.gold import _ratio, monthly_store_sales, rfm_metrics, rfm_segments, store_prefectures
from shoken.plans.oracle_common import LINE_CATEGORY_CTE as _LC
from shoken.plans.oracle_common import STORE_PREFECTURE_CTE as _SP
from shoken.plans.oracle_common import folded_collapsed, folded_trim
from shoken.plans.oracle_common import VALID_LINES_CTE as _VL
from shoken.plans.oracle_common import VALID_RECEIPTS_CTE as _VR
from shoken.plans.silver import pick_member_copy
from shoken.sources.tables import Sources


def _vr(src: Sources) -> DataFrame:
    return common.valid_receipts(src.receipts, src.stores)


def _vl(src: Sources, vr: DataFrame | None = None, cols=("store_id",)) -> DataFrame:
    return common.valid_lines(src.receipt_lines, _vr(src) if vr is None else vr, cols)


# ---------------------------------------------------------------- best sellers
def product_revenue(vl: DataFrame, by=()) -> DataFrame:
    return vl.where(F.col("product_id").isNotNull()).groupBy(*by, "product_id").agg(
        F.sum("subtotal").cast("decimal(28,2)").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )


def top_products(vl: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the greatest line revenue; the lower product id first on ties."""
    top = product_revenue(vl).orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k)
    names = common.product_names(products).dropDuplicates(["product_id"])
    top = top.join(names, "product_id", "left")
    # At most k rows remain, so a single-partition window is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "product_id", "product_name", "revenue", "quantity")


def top_products_overall(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    src = Sources(spark, root)
    return top_products(_vl(src), src.products, k)


def top_products_by_store(vl: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    per = product_revenue(vl, ("store_id",))
    w = Window.partitionBy("store_id").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    top = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    names = common.product_names(products).dropDuplicates(["product_id"])
    top = top.join(names, "product_id", "left")
    return top.select("store_id", "rank", "product_id", "product_name", "revenue", "quantity")


def top_products_per_store(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    src = Sources(spark, root)
    return top_products_by_store(_vl(src), src.products, k)


# ---------------------------------------------------------------- store ranks and trends
def store_revenue(vr: DataFrame, stores: DataFrame) -> DataFrame:
    rev = vr.groupBy("store_id").agg(F.sum("amount").alias("_rev"))
    s = stores.select("store_id").join(rev, "store_id", "left")
    return s.select("store_id", F.coalesce("_rev", F.lit(0)).cast("decimal(28,2)").alias("revenue"))


def rank_in_prefecture(vr: DataFrame, stores: DataFrame, areas: DataFrame) -> DataFrame:
    s = store_revenue(vr, stores).join(store_prefectures(stores, areas), "store_id", "left")
    w = Window.partitionBy("prefecture").orderBy(F.col("revenue").desc())
    w_rows = Window.partitionBy("prefecture").orderBy(F.col("revenue").desc(), F.col("store_id").asc())
    s = s.select(
        "store_id", "prefecture", "revenue",
        F.rank().over(w).cast("int").alias("rank"),
        F.dense_rank().over(w).cast("int").alias("dense_rank"),
        F.row_number().over(w_rows).cast("int").alias("row_num"),
        F.count(F.lit(1)).over(Window.partitionBy("prefecture")).alias("_n"),
    )
    return s.withColumn("quartile", F.expr("1 + (4 * (row_num - 1)) div _n").cast("int")).drop("_n")


def rank_stores_in_prefecture(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return rank_in_prefecture(_vr(src), src.stores, src.areas)


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """Previous calendar month, growth, running total and 3-month moving mean per store."""
    t = period_trend(monthly.select("store_id", "month", "revenue"), ["store_id"], "month", "revenue", "month", 3)
    return t.select(
        "store_id", "month", "revenue", "prev_revenue", "growth",
        F.col("running_revenue").cast("decimal(28,2)").alias("running_revenue"), "moving_mean_3",
    )


def monthly_store_trend(spark: SparkSession, root: str) -> DataFrame:
    return monthly_trend(monthly_store_sales(_vr(Sources(spark, root))))


def yoy_growth(monthly: DataFrame, start=dt.date(2024, 4, 1), end=dt.date(2025, 3, 1)) -> DataFrame:
    cur = monthly.where(F.col("month").between(F.lit(start), F.lit(end))).select("store_id", "month", F.col("revenue").alias("_cur"))
    prev = monthly.where(F.col("month").between(F.add_months(F.lit(start), -12), F.add_months(F.lit(end), -12))).select(
        "store_id", F.add_months("month", 12).alias("month"), F.col("revenue").alias("_prev")
    )
    j = cur.join(prev, ["store_id", "month"], "full_outer")
    zero = F.lit(0).cast("decimal(28,2)")
    j = j.select(
        "store_id", "month",
        F.coalesce("_cur", zero).alias("revenue"),
        F.coalesce("_prev", zero).alias("revenue_last_year"),
    )
    return j.withColumn("yoy", _ratio(F.col("revenue"), F.col("revenue_last_year")) - 1)


def store_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    return yoy_growth(monthly_store_sales(_vr(Sources(spark, root))))


# ---------------------------------------------------------------- Pareto classes
def abc_classes(vl: DataFrame, cuts=(0.8, 0.95)) -> DataFrame:
    """Pareto classes of products by revenue: A while the share before is under 80 %, B under 95 %, else C.

    Positions and running totals come from bucketed prefix sums, not from one
    window over the whole catalogue.
    """
    rev = product_revenue(vl).select("product_id", "revenue")
    total = rev.agg(F.sum("revenue")).first()[0]
    ranked = ordered_prefix(rev, "revenue", "product_id", "revenue")
    total_lit = F.lit(total if total is not None else 0).cast("decimal(28,2)")
    a, b = (F.lit(str(c)).cast("decimal(4,3)") for c in cuts)
    cls = F.when(F.col("_before") < a * total_lit, "A").when(F.col("_before") < b * total_lit, "B").otherwise("C")
    return ranked.select(
        "product_id", "revenue", F.col("_position").alias("position"),
        _ratio(F.col("_before"), total_lit).alias("cum_share_before"),
        cls.alias("class"),
    )


def product_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    return abc_classes(_vl(Sources(spark, root)))


# ---------------------------------------------------------------- payment, returns, baskets, hours
def payment_share(vr: DataFrame) -> DataFrame:
    # Aggregate on the raw spelling first, so text folding runs once per (store, spelling).
    raw = vr.groupBy("store_id", "payment").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_rev"))
    raw = raw.withColumn("method", normalize_payment(F.col("payment")))
    per = raw.groupBy("store_id", "method").agg(
        F.sum("_n").cast("bigint").alias("receipts"), F.sum("_rev").cast("decimal(28,2)").alias("revenue")
    )
    return per.withColumn("share", F.col("receipts") / F.sum("receipts").over(Window.partitionBy("store_id")))


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    return payment_share(_vr(Sources(spark, root)))


def returns_by_category(vl_cat: DataFrame) -> DataFrame:
    ret = F.col("quantity") < 0
    g = vl_cat.groupBy("store_id", "category").agg(
        F.count(F.when(ret, 1)).cast("bigint").alias("return_lines"),
        (-F.coalesce(F.sum(F.when(ret, F.col("quantity"))), F.lit(0))).cast("bigint").alias("returned_units"),
        (-F.coalesce(F.sum(F.when(ret, F.col("subtotal"))), F.lit(0))).cast("decimal(28,2)").alias("returned_value"),
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("subtotal"))), F.lit(0)).cast("decimal(28,2)").alias("gross_value"),
    )
    return g.withColumn("return_rate", _ratio(F.col("returned_value"), F.col("gross_value")))


def returns_summary(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return returns_by_category(common.category_or_unknown(_vl(src), src.products))


def basket_profile(vr: DataFrame, lines: DataFrame, bag_id: int = CARRIER_BAG_ID) -> DataFrame:
    vl = common.valid_lines(lines, vr)
    per_receipt = vl.groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_units"),
        F.max((F.col("product_id") == bag_id).cast("int")).alias("_bag"),
    )
    r = vr.select("receipt_id", "store_id").join(per_receipt, "receipt_id", "left")
    g = r.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum(F.coalesce("_lines", F.lit(0))).alias("_l"),
        F.sum(F.coalesce("_units", F.lit(0))).alias("_u"),
        F.count(F.when(F.col("_lines") == 1, 1)).alias("_single"),
        F.count(F.when(F.col("_bag") == 1, 1)).alias("_bags"),
    )
    return g.select(
        "store_id", "receipts",
        (F.col("_l") / F.col("receipts")).alias("mean_lines"),
        (F.col("_u") / F.col("receipts")).alias("mean_units"),
        (F.col("_single") / F.col("receipts")).alias("single_line_share"),
        (F.col("_bags") / F.col("receipts")).alias("bag_share"),
    )


def basket_size_profile(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return basket_profile(_vr(src), src.receipt_lines)


def hourly_profile(vr: DataFrame) -> DataFrame:
    g = vr.groupBy("store_id", (F.weekday("sold_at") + 1).alias("weekday"), F.hour("sold_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("amount").cast("decimal(28,2)").alias("revenue")
    )
    return g.withColumn("share", F.col("sales_count") / F.sum("sales_count").over(Window.partitionBy("store_id")))


def store_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return hourly_profile(_vr(Sources(spark, root)))


# ---------------------------------------------------------------- members
AGE_BANDS = ((0, 30, "<30"), (30, 40, "30-39"), (40, 50, "40-49"), (50, 60, "50-59"), (60, 70, "60-69"))


def member_birth_years(members: DataFrame) -> DataFrame:
    m = pick_member_copy(members)
    return m.select("member_id", F.when(F.col("birth_year") != 1900, F.col("birth_year")).alias("birth_year"))


def age_profile(vr: DataFrame, members: DataFrame, ref_year: int = 2025) -> DataFrame:
    sm = vr.where(F.col("member_id").isNotNull()).groupBy("store_id", "member_id").agg(F.sum("amount").alias("_rev"))
    sm = sm.join(member_birth_years(members), "member_id", "left")
    age = F.lit(ref_year) - F.col("birth_year")
    band = F.lit("70+")
    for lo, hi, name in reversed(AGE_BANDS):
        band = F.when(age < hi, F.lit(name)).otherwise(band)
    band = F.when(F.col("birth_year").isNull(), F.lit("unknown")).otherwise(band)
    g = sm.withColumn("band", band).groupBy("store_id", "band").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("_rev").cast("decimal(28,2)").alias("revenue")
    )
    return g.withColumn("share", F.col("buyers") / F.sum("buyers").over(Window.partitionBy("store_id")))


def member_age_profile(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return age_profile(_vr(src), src.members)


def cohort_retention(vr: DataFrame, last_month: dt.date = dt.date(2025, 3, 1)) -> DataFrame:
    """Monthly retention of cohorts by month of first purchase, zero-activity months included."""
    active = vr.where(F.col("member_id").isNotNull()).select("member_id", F.trunc("sold_at", "month").alias("month")).distinct()
    cohort = active.groupBy("member_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    act = active.join(cohort, "member_id").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset")
    ).groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active"))
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(F.lit(last_month), "cohort_month").cast("int"))).alias("month_offset"),
    )
    out = grid.join(act, ["cohort_month", "month_offset"], "left")
    out = out.select("cohort_month", "month_offset", "cohort_size", F.coalesce("active", F.lit(0)).cast("bigint").alias("active"))
    return out.withColumn("retention", F.col("active") / F.col("cohort_size"))


def member_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(_vr(Sources(spark, root)))


def acquisition(members: DataFrame, stores: DataFrame, vr: DataFrame, window_days: int = 30,
                start=SPAN_START, end=SPAN_END) -> DataFrame:
    m = pick_member_copy(members)
    reg, _ = parse_multi_format_date(F.col("registered_on"))
    m = m.select("member_id", F.col("home_store_id"), reg.alias("reg"))
    m = m.join(stores.select(F.col("store_id").alias("home_store_id")).distinct(), "home_store_id", "left_semi")
    m = m.where(F.col("reg").between(F.lit(start), F.lit(end)))
    buys = vr.where(F.col("member_id").isNotNull()).select("member_id", F.to_date("sold_at").alias("d")).distinct()
    bought = m.join(buys, "member_id").where(
        (F.col("d") >= F.col("reg")) & (F.col("d") <= F.date_add("reg", window_days))
    ).select("member_id").distinct().withColumn("_b", F.lit(1))
    m = m.join(bought, "member_id", "left")
    return m.groupBy("home_store_id", F.trunc("reg", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("new_members"), F.count("_b").alias("buyers_30d")
    )


def new_member_acquisition(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return acquisition(src.members, src.stores, _vr(src))


def segment_migration(vr: DataFrame, first=dt.date(2024, 3, 31), second=dt.date(2025, 3, 31)) -> DataFrame:
    a = rfm_segments(rfm_metrics(vr, first)).select("member_id", F.col("segment").alias("from_segment"))
    b = rfm_segments(rfm_metrics(vr, second)).select("member_id", F.col("segment").alias("to_segment"))
    j = b.join(a, "member_id", "left").withColumn("from_segment", F.coalesce("from_segment", F.lit("new")))
    return j.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("members"))


def rfm_segment_migration(spark: SparkSession, root: str) -> DataFrame:
    return segment_migration(_vr(Sources(spark, root)))


def gold_weekly_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per store and ISO week (its Monday): sales count, distinct members and revenue."""
    weekly = sales_by_period(_vr(Sources(spark, root)), "week")
    return weekly.withColumnRenamed("period", "week")


def reactivations(vr: DataFrame, members: DataFrame, stores: DataFrame, gap_days: int = 180) -> DataFrame:
    """Members buying again after at least `gap_days` without a purchase, per home store and month of return.

    Receipts are reduced to distinct (member, purchase date) first, so each
    member's window holds at most one row per day, however many receipts it has.
    """
    days = vr.where(F.col("member_id").isNotNull()).select("member_id", F.to_date("sold_at").alias("d")).distinct()
    w = Window.partitionBy("member_id").orderBy("d")
    days = days.withColumn("_prev", F.lag("d").over(w))
    back = days.where(F.datediff("d", "_prev") >= gap_days)
    home = members.groupBy("member_id").agg(F.min("home_store_id").alias("home_store_id"))
    home = home.join(stores.select(F.col("store_id").alias("home_store_id")).distinct(), "home_store_id", "left_semi")
    back = back.join(home, "member_id", "left")
    return back.groupBy("home_store_id", F.trunc("d", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reactivations"),
        F.count_distinct("member_id").alias("members"),
        F.avg(F.datediff("d", "_prev")).alias("mean_gap_days"),
    )


def member_reactivation(spark: SparkSession, root: str, gap_days: int = 180) -> DataFrame:
    src = Sources(spark, root)
    return reactivations(_vr(src), src.members, src.stores, gap_days)


# ---------------------------------------------------------------- dashboard rollup
def sales_rollup(vr: DataFrame, stores: DataFrame, areas: DataFrame) -> DataFrame:
    """Revenue and counts by prefecture > store > month with subtotals at every level."""
    # Aggregate to the finest level first; the rollup then expands only the small result.
    base = vr.groupBy("store_id", F.trunc("sold_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_rev")
    ).join(store_prefectures(stores, areas), "store_id", "left")
    r = base.rollup("prefecture", "store_id", "month").agg(
        F.sum("_n").cast("bigint").alias("sales_count"),
        F.sum("_rev").cast("decimal(28,2)").alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "store").when(F.col("_gid") == 3, "prefecture").otherwise("total")
    return r.select(level.alias("level"), "prefecture", "store_id", "month", "sales_count", "revenue")


def dashboard_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return sales_rollup(_vr(src), src.stores, src.areas)


# ---------------------------------------------------------------- reference SQL (DuckDB)
HOURLY_PROFILE_SQL = f"""
WITH {_VR},
g AS (SELECT store_id, isodow(sold_at) AS weekday, hour(sold_at) AS hour, count(*) AS sales_count, sum(amount) AS revenue
      FROM vr GROUP BY ALL)
SELECT *, sales_count::DOUBLE / sum(sales_count) OVER (PARTITION BY store_id) AS share FROM g
"""

BASKET_PROFILE_SQL = f"""
WITH {_VR}, {_VL},
pr AS (SELECT receipt_id, count(*) AS nl, sum(quantity) AS nu, bool_or(product_id = 200001) AS bag FROM vl GROUP BY receipt_id)
SELECT vr.store_id, count(*) AS receipts, sum(coalesce(nl, 0))::DOUBLE / count(*) AS mean_lines,
  sum(coalesce(nu, 0))::DOUBLE / count(*) AS mean_units,
  (count(*) FILTER (WHERE nl = 1))::DOUBLE / count(*) AS single_line_share,
  (count(*) FILTER (WHERE bag))::DOUBLE / count(*) AS bag_share
FROM vr LEFT JOIN pr USING (receipt_id) GROUP BY vr.store_id
"""

_MONTHLY = f"""
WITH {_VR},
m AS (SELECT store_id, date_trunc('month', sold_at)::DATE AS month, sum(amount) AS revenue FROM vr GROUP BY ALL)
"""

MONTHLY_TREND_SQL = _MONTHLY + """
SELECT a.store_id, a.month, a.revenue, p.revenue AS prev_revenue,
  CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL ELSE a.revenue::DOUBLE / p.revenue - 1 END AS growth,
  (SELECT sum(b.revenue) FROM m b WHERE b.store_id = a.store_id AND b.month <= a.month) AS running_revenue,
  (SELECT avg(b.revenue::DOUBLE) FROM m b WHERE b.store_id = a.store_id
     AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month) AS moving_mean_3
FROM m a LEFT JOIN m p ON p.store_id = a.store_id AND p.month = a.month - INTERVAL 1 MONTH
"""

YOY_GROWTH_SQL = _MONTHLY + """
, k AS (SELECT DISTINCT store_id, month FROM m WHERE month BETWEEN DATE '2024-04-01' AND DATE '2025-03-01'
        UNION SELECT DISTINCT store_id, (month + INTERVAL 12 MONTH)::DATE FROM m
        WHERE month BETWEEN DATE '2023-04-01' AND DATE '2024-03-01')
SELECT k.store_id, k.month, coalesce(c.revenue, 0) AS revenue, coalesce(p.revenue, 0) AS revenue_last_year,
  CASE WHEN coalesce(p.revenue, 0) = 0 THEN NULL ELSE coalesce(c.revenue, 0)::DOUBLE / p.revenue - 1 END AS yoy
FROM k LEFT JOIN m c ON c.store_id = k.store_id AND c.month = k.month
LEFT JOIN m p ON p.store_id = k.store_id AND p.month = k.month - INTERVAL 12 MONTH
"""

ABC_CLASSES_SQL = f"""
WITH {_VR}, {_VL},
p AS (SELECT product_id, sum(subtotal) AS revenue FROM vl WHERE product_id IS NOT NULL GROUP BY product_id),
o AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS position,
        coalesce(sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
        sum(revenue) OVER () AS total FROM p)
SELECT product_id, revenue, position, before::DOUBLE / total AS cum_share_before,
  CASE WHEN before < 0.8 * total THEN 'A' WHEN before < 0.95 * total THEN 'B' ELSE 'C' END AS class
FROM o
"""

COHORT_RETENTION_SQL = f"""
WITH {_VR},
a AS (SELECT DISTINCT member_id, date_trunc('month', sold_at)::DATE AS month FROM vr WHERE member_id IS NOT NULL),
c AS (SELECT member_id, min(month) AS cohort_month FROM a GROUP BY member_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
g AS (SELECT s.*, k AS month_offset FROM s,
      range(0, date_diff('month', s.cohort_month, DATE '2025-03-01') + 1) AS t(k)),
act AS (SELECT c.cohort_month, date_diff('month', c.cohort_month, a.month) AS month_offset, count(*) AS active
        FROM a JOIN c USING (member_id) GROUP BY ALL)
SELECT g.cohort_month, g.month_offset, g.cohort_size, coalesce(act.active, 0) AS active,
  coalesce(act.active, 0)::DOUBLE / g.cohort_size AS retention
FROM g LEFT JOIN act USING (cohort_month, month_offset)
"""

RANK_IN_PREFECTURE_SQL = f"""
WITH {_VR}, {_SP},
r AS (SELECT s.store_id, sp.prefecture, coalesce((SELECT sum(amount) FROM vr WHERE vr.store_id = s.store_id), 0) AS revenue
      FROM stores s JOIN store_pref sp USING (store_id))
SELECT store_id, prefecture, revenue,
  rank() OVER (PARTITION BY prefecture ORDER BY revenue DESC) AS rank,
  dense_rank() OVER (PARTITION BY prefecture ORDER BY revenue DESC) AS dense_rank,
  row_number() OVER (PARTITION BY prefecture ORDER BY revenue DESC, store_id) AS row_num,
  1 + (4 * (row_number() OVER (PARTITION BY prefecture ORDER BY revenue DESC, store_id) - 1))
      // count(*) OVER (PARTITION BY prefecture) AS quartile
FROM r
"""

SALES_ROLLUP_SQL = f"""
WITH {_VR}, {_SP},
b AS (SELECT sp.prefecture, vr.store_id, date_trunc('month', sold_at)::DATE AS month, amount
      FROM vr JOIN store_pref sp USING (store_id))
SELECT CASE grouping(prefecture, store_id, month) WHEN 0 THEN 'month' WHEN 1 THEN 'store' WHEN 3 THEN 'prefecture'
  ELSE 'total' END AS level, prefecture, store_id, month, count(*) AS sales_count, sum(amount) AS revenue
FROM b GROUP BY ROLLUP (prefecture, store_id, month)
"""


# Reference SQL below also needs the `nfkc` function (see oracle_common).
_NAMES = f"names AS (SELECT product_id, {folded_collapsed('product_name')} AS product_name FROM products)"

TOP_PRODUCTS_OVERALL_SQL = f"""
WITH {_VR}, {_VL}, {_NAMES},
p AS (SELECT product_id, sum(subtotal) AS revenue, sum(quantity) AS quantity FROM vl WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY revenue DESC, product_id) AS rank, p.product_id, names.product_name, revenue, quantity
  FROM p LEFT JOIN names USING (product_id)) WHERE rank <= 20
"""

TOP_PRODUCTS_PER_STORE_SQL = f"""
WITH {_VR}, {_VL}, {_NAMES},
p AS (SELECT store_id, product_id, sum(subtotal) AS revenue, sum(quantity) AS quantity FROM vl
      WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT * FROM (
  SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC, product_id) AS rank, p.product_id,
    names.product_name, revenue, quantity
  FROM p LEFT JOIN names USING (product_id)) WHERE rank <= 5
"""

PAYMENT_MIX_SQL = f"""
WITH {_VR},
m AS (SELECT store_id, amount, CASE lower({folded_trim('payment')})
        WHEN 'クレジット' THEN 'card' WHEN 'credit' THEN 'card' WHEN '現金' THEN 'cash' WHEN '電子マネー' THEN 'e_money'
        WHEN 'qr決済' THEN 'qr' WHEN '商品券' THEN 'voucher' ELSE 'other' END AS method FROM vr),
g AS (SELECT store_id, method, count(*) AS receipts, sum(amount) AS revenue FROM m GROUP BY ALL)
SELECT *, receipts::DOUBLE / sum(receipts) OVER (PARTITION BY store_id) AS share FROM g
"""

RETURNS_SUMMARY_SQL = f"""
WITH {_VR}, {_VL}, {_LC}
SELECT store_id, category, count(*) FILTER (WHERE quantity < 0) AS return_lines,
  -coalesce(sum(quantity) FILTER (WHERE quantity < 0), 0) AS returned_units,
  -coalesce(sum(subtotal) FILTER (WHERE quantity < 0), 0) AS returned_value,
  coalesce(sum(subtotal) FILTER (WHERE quantity > 0), 0) AS gross_value,
  CASE WHEN coalesce(sum(subtotal) FILTER (WHERE quantity > 0), 0) = 0 THEN NULL
    ELSE (-coalesce(sum(subtotal) FILTER (WHERE quantity < 0), 0))::DOUBLE / sum(subtotal) FILTER (WHERE quantity > 0) END AS return_rate
FROM vlc GROUP BY ALL
"""

_PICK = """pick AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY
    phone NULLS LAST, email NULLS LAST, address NULLS LAST, member_name NULLS LAST, registered_on NULLS LAST,
    birth_year NULLS LAST, home_store_id NULLS LAST) AS rn FROM members) WHERE rn = 1)"""

AGE_PROFILE_SQL = f"""
WITH {_VR}, {_PICK},
r AS (SELECT vr.store_id, vr.member_id, vr.amount, nullif(p.birth_year, 1900) AS byear FROM vr LEFT JOIN pick p USING (member_id)
      WHERE vr.member_id IS NOT NULL),
b AS (SELECT *, CASE WHEN byear IS NULL THEN 'unknown' WHEN 2025 - byear < 30 THEN '<30' WHEN 2025 - byear < 40 THEN '30-39'
        WHEN 2025 - byear < 50 THEN '40-49' WHEN 2025 - byear < 60 THEN '50-59' WHEN 2025 - byear < 70 THEN '60-69' ELSE '70+' END AS band
      FROM r),
g AS (SELECT store_id, band, count(DISTINCT member_id) AS buyers, sum(amount) AS revenue FROM b GROUP BY ALL)
SELECT g.*, buyers::DOUBLE / (SELECT count(DISTINCT member_id) FROM b WHERE b.store_id = g.store_id) AS share FROM g
"""

NEW_MEMBER_ACQUISITION_SQL = f"""
WITH {_VR}, {_PICK},
t AS (SELECT member_id, home_store_id, {folded_trim('registered_on')} AS t FROM pick),
m AS (SELECT member_id, home_store_id, CASE
    WHEN t ~ '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN try_strptime(t, '%Y-%m-%d')
    WHEN t ~ '^[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}$' THEN try_strptime(t, '%Y/%m/%d')
    WHEN t ~ '^[0-9]{{4}}年[0-9]{{1,2}}月[0-9]{{1,2}}日$' THEN try_strptime(t, '%Y年%m月%d日')
    WHEN t ~ '^[0-9]{{8}}$' THEN try_strptime(t, '%Y%m%d') END::DATE AS reg
  FROM t WHERE home_store_id IN (SELECT store_id FROM stores)),
k AS (SELECT * FROM m WHERE reg BETWEEN DATE '2023-04-01' AND DATE '2025-03-31')
SELECT home_store_id, date_trunc('month', reg)::DATE AS month, count(*) AS new_members,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM vr WHERE vr.member_id = k.member_id
    AND vr.sold_at::DATE BETWEEN k.reg AND k.reg + INTERVAL 30 DAY)) AS buyers_30d
FROM k GROUP BY ALL
"""

WEEKLY_SALES_SQL = f"""
WITH {_VR}
SELECT store_id, date_trunc('week', sold_at)::DATE AS week, count(*) AS sales_count,
  count(DISTINCT member_id) AS member_count, sum(amount) AS revenue
FROM vr GROUP BY ALL
"""

_SEGMENTS_AT = """
{name}_m AS (SELECT member_id, date_diff('day', max(sold_at::DATE), DATE '{as_of}') AS recency_days, count(*) AS frequency,
             sum(amount) AS monetary FROM vr WHERE member_id IS NOT NULL AND sold_at::DATE <= DATE '{as_of}' GROUP BY member_id),
{name}_s AS (SELECT member_id,
    1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1)) // count(*) OVER () AS r,
    1 + (5 * (rank() OVER (ORDER BY frequency) - 1)) // count(*) OVER () AS f,
    1 + (5 * (rank() OVER (ORDER BY monetary) - 1)) // count(*) OVER () AS m FROM {name}_m),
{name} AS (SELECT member_id, CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'champion' WHEN r >= 3 AND f >= 3 THEN 'loyal'
             WHEN r >= 3 THEN 'occasional' WHEN f >= 3 THEN 'at_risk' ELSE 'dormant' END AS segment FROM {name}_s)
"""

SEGMENT_MIGRATION_SQL = f"""
WITH {_VR}, {_SEGMENTS_AT.format(name="a", as_of="2024-03-31")}, {_SEGMENTS_AT.format(name="b", as_of="2025-03-31")}
SELECT coalesce(a.segment, 'new') AS from_segment, b.segment AS to_segment, count(*) AS members
FROM b LEFT JOIN a USING (member_id) GROUP BY ALL
"""

REACTIVATION_SQL = f"""
WITH {_VR},
d AS (SELECT DISTINCT member_id, sold_at::DATE AS d FROM vr WHERE member_id IS NOT NULL),
l AS (SELECT *, lag(d) OVER (PARTITION BY member_id ORDER BY d) AS prev FROM d),
home AS (SELECT member_id, min(home_store_id) AS h FROM members GROUP BY member_id),
b AS (SELECT l.*, CASE WHEN home.h IN (SELECT store_id FROM stores) THEN home.h END AS home_store_id
      FROM l LEFT JOIN home USING (member_id) WHERE date_diff('day', prev, d) >= 180)
SELECT home_store_id, date_trunc('month', d)::DATE AS month, count(*) AS reactivations,
  count(DISTINCT member_id) AS members, avg(date_diff('day', prev, d)) AS mean_gap_days
FROM b GROUP BY ALL
"""
