"""Cheap approximate answers: distinct members, ticket quantiles and heavy-hitter products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoken.plans import common
from shoken.sources.catalog import ensure_checkpoint_dir
from shoken.sources.tables import Sources


def arrival_valid_receipts(receipts: DataFrame, stores: DataFrame) -> DataFrame:
    """Valid rows first, then one per receipt_id: its first arrival (as the receipt stream keeps it)."""
    known = stores.select("store_id").where(F.col("store_id").isNotNull()).distinct()
    valid = receipts.where(common.receipt_is_valid()).join(known, "store_id", "left_semi")
    return common.first_receipt_copies(valid)


def distinct_members_monthly(vr: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct members per store and month (relative standard deviation `rsd`)."""
    m = vr.where(F.col("member_id").isNotNull())
    return m.groupBy("store_id", F.trunc("sold_at", "month").alias("month")).agg(
        F.approx_count_distinct("member_id", rsd).cast("bigint").alias("approx_members")
    )


def approx_distinct_members_monthly(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return distinct_members_monthly(arrival_valid_receipts(src.receipts, src.stores))


def ticket_quantiles(vr: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of receipt amounts per store; rank error at most n / accuracy."""
    g = vr.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select("store_id", "n", F.col("_q")[0].cast("decimal(18,2)").alias("p50"), F.col("_q")[1].cast("decimal(18,2)").alias("p90"))


def approx_ticket_quantiles(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return ticket_quantiles(common.valid_receipts(src.receipts, src.stores))


def heavy_hitters(vl: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least `min_share` of valid lines.

    Counting per product with map-side partial aggregation is already cheap (one
    small row per product and partition crosses the shuffle, however hot a
    product is), so the counts returned are exact rather than sketched.
    """
    v = vl.where(F.col("product_id").isNotNull())
    ensure_checkpoint_dir(vl.sparkSession)
    counts = v.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines")).checkpoint()
    total = counts.agg(F.sum("est_lines")).first()[0] or 0
    return counts.where(F.col("est_lines") >= F.lit(total * min_share))


def approx_product_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    vr = common.valid_receipts(src.receipts, src.stores)
    return heavy_hitters(common.valid_lines(src.receipt_lines, vr))
