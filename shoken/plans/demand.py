"""Units of each product that each store will sell next month, to plan replenishment.

Most products sell a few times a year in a store, so a store's own history says little. The
number of sales and the units per sale are therefore estimated apart, and each is drawn
towards what is known of the product and the store, the more so the thinner the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoken.constants import SPAN_END
from shoken.plans import common
from shoken.sources.catalog import ensure_checkpoint_dir
from shoken.sources.tables import Sources

SIZE_WEIGHT = 50.0  # sales that the wider mean of units per sale counts for
SEASON_WEIGHT = 1000.0  # sales that the category's season counts for in the product's


def _drawn(total: Column, count: Column, mean: Column, weight: float) -> Column:
    """`total / count`, drawn towards `mean` as if that had been seen `weight` times more."""
    return (total + weight * mean) / (count + weight)


def _sales(condition: Column | None = None) -> Column:
    """The number of sales, all or those that meet a condition."""
    counted = F.col("sales") if condition is None else F.when(condition, F.col("sales")).otherwise(0)
    return F.sum(counted).cast("double")


def monthly_units(vr: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """(store_id, product_id, category, month, sales, units) of known products; returns do not count."""
    sold = common.valid_lines(lines.where("quantity > 0"), vr, ("store_id", "sold_at")).groupBy(
        "store_id", "product_id", F.trunc("sold_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"))
    kinds = common.product_category(products).groupBy("product_id").agg(F.coalesce(F.min("category"), F.lit("unknown")).alias("category"))
    return sold.join(kinds, "product_id")


def forecast_units(monthly: DataFrame, stores: DataFrame, month: dt.date) -> DataFrame:
    """One row (store_id, product_id, forecast_units) for what each open store sold in the year before `month`.

    `month` is the first day of the month to forecast; only earlier months are used. The forecast is
    the product of four numbers: the yearly number of sales, units per sale, the month's share
    of the year, and the growth of the last three months over the same months a year before.
    """
    ensure_checkpoint_dir(monthly.sparkSession)
    first = month.replace(year=month.year - 1)
    past = monthly.where(F.col("month") < F.lit(month)).checkpoint()
    year = past.where(F.col("month") >= F.lit(first))
    season = F.col("month") == F.lit(first)

    def since(months: int) -> Column:
        return F.col("month") >= F.add_months(F.lit(month), -months)

    recent = past.agg(_sales(since(3)).alias("now"), _sales(since(15) & ~since(12)).alias("before")).first()
    growth = recent["now"] / recent["before"] if recent["now"] and recent["before"] else 1.0

    kinds = year.groupBy("category").agg(
        (F.sum("units") / F.sum("sales")).alias("kind_size"), (_sales(season) / F.sum("sales")).alias("kind_season"))
    items = year.groupBy("product_id", "category").agg(
        _sales().alias("item_sales"), F.sum("units").alias("item_units"), _sales(season).alias("item_season")).join(
        kinds, "category").select(
        "product_id", "item_sales", _drawn(F.col("item_units"), F.col("item_sales"), F.col("kind_size"), SIZE_WEIGHT).alias("item_size"),
        _drawn(F.col("item_season"), F.col("item_sales"), F.col("kind_season"), SEASON_WEIGHT).alias("season"))
    # A store that opened during the year was there for only a part of the chain's sales.
    months = {r["month"]: r["sales"] for r in year.groupBy("month").agg(_sales().alias("sales")).collect()}
    total = sum(months.values())
    present = F.lit(0.0)
    for m, sales in months.items():
        present = present + F.when(F.col("opened") <= F.lit(m), sales / total).otherwise(0.0)
    places = year.groupBy("store_id").agg(_sales().alias("store_sales"), F.min("month").alias("opened")).withColumn("present", present)
    open_stores = stores.where(F.col("closed_on").isNull() | (F.col("closed_on") >= F.lit(month))).select("store_id").distinct()

    pairs = year.groupBy("store_id", "product_id").agg(_sales().alias("n"), F.sum("units").alias("units")).join(
        items, "product_id").join(places, "store_id").withColumn("usual", F.col("item_sales") * F.col("store_sales") / F.lit(total or 1.0))
    # How far stores differ in what they sell, beyond chance: the chi-square statistic over all pairs of store and
    # product, sold or not, against its expected value.
    fit = pairs.agg(F.sum(F.col("n") * F.col("n") / F.col("usual")).alias("chi")).first()
    spread = ((fit["chi"] or 0.0) - total - float(items.count()) * places.count()) / (total or 1.0)
    weight = 1 / max(spread, 1e-6)
    yearly = F.col("usual") * (F.col("n") + weight) / (F.col("usual") + weight) / F.col("present")
    size = _drawn(F.col("units"), F.col("n"), F.col("item_size"), SIZE_WEIGHT)
    return pairs.join(open_stores, "store_id", "left_semi").select(
        "store_id", "product_id", (yearly * size * F.col("season") * F.lit(growth)).alias("forecast_units"))


def store_product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units of each product that each open store will sell in the last month of the business span."""
    src = Sources(spark, root)
    monthly = monthly_units(common.valid_receipts(src.receipts, src.stores), src.receipt_lines, src.products)
    return forecast_units(monthly, src.stores, SPAN_END.replace(day=1))
