"""Monthly sales as the books stood at month end, beside what is known today.

Two times matter for a receipt: when the sale took place and when a copy of it arrived. A copy
holds from its arrival until the next copy of the receipt arrives. A copy therefore counts in the closing
figures of its month if the month closed while it held, and in the current figures if it
is the last. Each receipt is looked at once, whatever the number of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoken.plans import common
from shoken.sources.tables import Sources


def restate_months(receipts: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store and month: receipts and revenue at the close (00:00 on the first of the next month) and now."""
    copies = receipts.select("receipt_id", "store_id", "sold_at", "amount", "ingested_at", "source_file")
    arrival = Window.partitionBy("receipt_id").orderBy("ingested_at", "source_file")
    held = copies.withColumn("until", F.lead("ingested_at").over(arrival))
    month = F.trunc("sold_at", "month")
    close = F.add_months(month, 1).cast("timestamp_ntz")
    at_close = (F.col("ingested_at") < close) & (F.col("until").isNull() | (F.col("until") >= close))
    known = stores.select("store_id").where("store_id is not null").distinct()
    rows = held.where(common.receipt_is_valid()).select(
        "store_id", month.alias("month"), "amount", at_close.alias("at_close"), F.col("until").isNull().alias("now")) \
        .where("at_close or now").join(known, "store_id", "left_semi")

    def revenue(state: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(state), F.col("amount"))), F.lit(0)).cast("decimal(28,2)")

    out = rows.groupBy("store_id", "month").agg(
        F.count_if(F.col("at_close")).alias("closing_count"), F.count_if(F.col("now")).alias("current_count"),
        revenue("at_close").alias("closing_revenue"), revenue("now").alias("current_revenue"))
    return out.withColumn("restated", (F.col("current_revenue") - F.col("closing_revenue")).cast("decimal(28,2)"))


def month_close_restatement(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return restate_months(src.receipts, src.stores)


# Rebuilds the state of all receipts at the close of each month.
MONTH_CLOSE_SQL = """
WITH closes AS (SELECT unnest(generate_series(DATE '2023-04-01', DATE '2025-03-01', INTERVAL 1 MONTH))::DATE AS month),
states AS (
  SELECT m.month, m.month + INTERVAL 1 MONTH AS at, true AS closing FROM closes m
  UNION ALL SELECT NULL, TIMESTAMP '9999-01-01', false),
held AS (
  SELECT s.month AS closed, s.closing, r.*, row_number() OVER (
    PARTITION BY s.at, r.receipt_id ORDER BY r.ingested_at DESC, r.source_file DESC) AS rn
  FROM states s JOIN receipts r ON r.ingested_at < s.at),
good AS (
  SELECT closing, store_id, date_trunc('month', sold_at)::DATE AS month, amount FROM held
  WHERE rn = 1 AND amount IS NOT NULL AND sold_at >= TIMESTAMP '2023-04-01' AND sold_at < TIMESTAMP '2025-04-01'
    AND store_id IN (SELECT store_id FROM stores) AND (NOT closing OR closed = date_trunc('month', sold_at)::DATE))
SELECT store_id, month, count(*) FILTER (closing) AS closing_count, count(*) FILTER (NOT closing) AS current_count,
  coalesce(sum(amount) FILTER (closing), 0) AS closing_revenue, coalesce(sum(amount) FILTER (NOT closing), 0) AS current_revenue,
  coalesce(sum(amount) FILTER (NOT closing), 0) - coalesce(sum(amount) FILTER (closing), 0) AS restated
FROM good GROUP BY store_id, month
"""
