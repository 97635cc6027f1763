"""Streams split into several micro-batches, restarted and fed re-delivered data equal the batch answers."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoken.plans import sketches
from shoken.sources.catalog import Workspace
from shoken.sources.tables import Sources
from shoken.streaming import members, receipts


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _same(a, b):
    assert _rows(a) == _rows(b.select(*a.columns))


def _land_in_arrival_order(df, folder, parts, order_col):
    """Write `df` as `parts` Parquet files, in `order_col` order, named so that listing keeps that order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch_{p:03d}"))


def test_receipt_streams_restart(spark, sf001, scratch_dir):
    src = Sources(spark, sf001)
    staged = os.path.join(scratch_dir, "staged")
    _land_in_arrival_order(src.receipts, staged, 6, "ingested_at")
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    ws = Workspace(os.path.join(scratch_dir, "ws"))
    glob = source + "/*/*.parquet"
    # First run sees three files, a restart sees all six; a third run finds nothing new.
    for p in range(1, 4):
        os.rename(os.path.join(staged, f"batch_{p:03d}"), os.path.join(source, f"batch_{p:03d}"))
    receipts.ingest_receipts(spark, glob, src.stores, ws, max_files_per_batch=1).awaitTermination()
    for p in range(4, 7):
        os.rename(os.path.join(staged, f"batch_{p:03d}"), os.path.join(source, f"batch_{p:03d}"))
    receipts.ingest_receipts(spark, glob, src.stores, ws, max_files_per_batch=2).awaitTermination()
    receipts.ingest_receipts(spark, glob, src.stores, ws).awaitTermination()

    expected = sketches.arrival_valid_receipts(src.receipts, src.stores).select(*receipts.SILVER_COLUMNS)
    got = receipts.silver_stream_receipts(spark, ws)
    assert got.groupBy("receipt_id").count().where("count > 1").count() == 0
    _same(got, expected)

    receipts.hourly_revenue(spark, ws).awaitTermination()
    hourly = receipts.hourly_revenue_table(spark, ws)
    batch_hourly = expected.groupBy("store_id", F.date_trunc("hour", "sold_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("amount").cast("decimal(28,2)").alias("revenue")
    ).withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
    _same(hourly.select(*batch_hourly.columns), batch_hourly)

    last = expected.agg(F.max("sold_at")).first()[0]
    receipts.drain_visit_sessions(spark, ws, last)
    sessions = receipts.sessions_table(spark, ws)
    # Brute force: a new session starts when the gap to the member's previous receipt is 2 hours or more.
    m = expected.where(F.col("member_id").isNotNull())
    w = Window.partitionBy("member_id").orderBy("sold_at", "receipt_id")
    m = m.withColumn("_gap", F.col("sold_at") - F.lag("sold_at").over(w) >= F.expr("INTERVAL 2 HOURS"))
    m = m.withColumn("_s", F.sum(F.coalesce(F.col("_gap").cast("int"), F.lit(1))).over(w))
    brute = m.groupBy("member_id", "_s").agg(
        F.min("sold_at").alias("session_start"),
        (F.max("sold_at") + F.expr("INTERVAL 2 HOURS")).alias("session_end"),
        F.count(F.lit(1)).alias("receipts"),
        F.countDistinct("store_id").alias("stores"),
        F.sum("amount").cast("decimal(28,2)").alias("revenue"),
    ).drop("_s")
    _same(sessions.select(*brute.columns), brute)
