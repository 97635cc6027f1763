"""Keep the daily store sales table current as receipts arrive in batches.

State lives in the workspace:
- `_state/daily_sales/copies`: the latest copy of each receipt in each batch, valid or
  not, by batch and sale month;
- `gold/daily_store_sales`: versions of the daily table, one folder each;
- `_state/daily_sales/versions`: the finished versions. The last one is the table.

A receipt may be sent again with other values, so a batch recomputes the months of its
own copies and of all earlier copies of the same receipts. It writes a new version and
then records it. A batch that stopped on the way is simply merged again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoken.plans import common
from shoken.plans.gold import daily_store_sales
from shoken.sources.catalog import Workspace, ensure_checkpoint_dir, session_workspace
from shoken.sources.tables import Sources

COPY_COLUMNS = ("receipt_id", "store_id", "member_id", "sold_at", "amount", "ingested_at", "source_file")
NO_MONTH = dt.date(1900, 1, 1)  # receipts without a sale time in the business span


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def merge_receipt_batch(batch: DataFrame, stores: DataFrame, ws: Workspace, batch_id: int) -> None:
    """Merge one arrival batch of raw receipts into the daily store sales table."""
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    path = ws.state("daily_sales/copies")
    month = F.when(common.in_business_span(F.col("sold_at")), F.trunc("sold_at", "month")).otherwise(F.lit(NO_MONTH))
    new = common.latest_receipt_copies(batch).select(*COPY_COLUMNS, month.alias("sale_month")).checkpoint()
    touched = new.select("sale_month")
    known = _read(spark, path)
    if known is not None:
        sent = new.select(F.col("receipt_id").alias("_id"))
        touched = touched.union(known.join(sent, F.col("receipt_id").eqNullSafe(F.col("_id")), "left_semi").select("sale_month")) \
            .union(known.where(F.col("batch_id") == batch_id).select("sale_month"))
    months = [r[0] for r in touched.distinct().collect()]
    if not months:
        return
    new.write.mode("overwrite").partitionBy("sale_month").parquet(f"{path}/batch_id={batch_id}")

    copies = spark.read.parquet(path)
    inside = F.col("sale_month").isin(months)
    later = copies.where(~inside).select(F.col("receipt_id").alias("_id"), F.struct("ingested_at", "source_file").alias("_sent"))
    replaced = F.col("receipt_id").eqNullSafe(F.col("_id")) & (F.col("_sent") > F.struct("ingested_at", "source_file"))
    current = common.latest_receipt_copies(copies.where(inside)).join(later, replaced, "left_anti")
    daily = daily_store_sales(common.valid_copies(current, stores))
    versions = _versions(spark, ws)
    if versions:
        daily = daily.unionByName(spark.read.parquet(versions[-1][1]).where(~F.trunc("sale_date", "month").isin(months)))
    version = f"{ws.table_path('gold', 'daily_store_sales')}/{uuid.uuid4().hex}"
    daily.write.parquet(version)
    spark.createDataFrame([(len(versions) + 1, version)], "number int, path string").write.mode("append").parquet(ws.state("daily_sales/versions"))


def _versions(spark: SparkSession, ws: Workspace) -> list[tuple[int, str]]:
    """Number and folder of each finished version of the daily table, oldest first; one row per merged batch."""
    found = _read(spark, ws.state("daily_sales/versions"))
    return [] if found is None else sorted(tuple(r) for r in found.collect())


def daily_table(spark: SparkSession, ws: Workspace) -> DataFrame:
    return spark.read.parquet(_versions(spark, ws)[-1][1])


def backfill_daily_sales(receipts: DataFrame, stores: DataFrame, ws: Workspace, days: int = 90) -> DataFrame:
    """Merge the receipts in arrival order, one batch per `days` of ingested_at; returns the daily table."""
    spark = receipts.sparkSession
    bounds = receipts.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    if bounds[0] is None:
        raise ValueError("no receipts to merge")
    start, end = bounds[0], bounds[1]
    batch_id, lo = 0, start
    while lo <= end:
        hi = lo + dt.timedelta(days=days)
        batch = receipts.where((F.col("ingested_at") >= common.wall_clock(lo)) & (F.col("ingested_at") < common.wall_clock(hi)))
        batch_id += 1
        merge_receipt_batch(batch, stores, ws, batch_id)
        lo = hi
    return daily_table(spark, ws)


def incremental_daily_sales_merge(spark: SparkSession, root: str, ws: Workspace | None = None, days: int = 90) -> DataFrame:
    src = Sources(spark, root)
    ws = ws or session_workspace(spark, "daily_merge")
    return backfill_daily_sales(src.receipts, src.stores, ws, days)
