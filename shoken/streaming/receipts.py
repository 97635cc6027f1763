"""Receipt streams: exactly-once Bronze-to-Silver ingestion, hourly revenue and visit sessions.

Every sink is written per micro-batch into its own `_epoch=<id>` folder in
overwrite mode (or by replacing whole partitions), so a micro-batch replayed
after a failure or restart replaces what it wrote instead of adding it twice.
Checkpoints live in the workspace, a shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoken.plans import common
from shoken.sources.catalog import Workspace, ensure_checkpoint_dir
from shoken.sources.schemas import SOURCE_SCHEMAS
from shoken.streaming.clock import to_instant, to_wall_clock

SILVER_COLUMNS = ("receipt_id", "store_id", "member_id", "sold_at", "amount", "payment", "ingested_at")
SILVER_SCHEMA = (
    "receipt_id bigint, store_id bigint, member_id bigint, sold_at timestamp_ntz, amount decimal(18,2), "
    "payment string, ingested_at timestamp_ntz"
)
# Copies of a receipt arrive at most this far apart, and receipts at most this late.
LATENESS = dt.timedelta(days=22)
# Folder label of end-of-stream heartbeat rows (micro-batch ids are never negative).
HEARTBEAT_EPOCH = -1


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _run(stream: DataFrame, fn, checkpoint: str, available_now: bool = True, output_mode: str = "append"):
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- Bronze -> Silver
def ingest_receipts(spark: SparkSession, source: str, stores: DataFrame, ws: Workspace,
                    max_files_per_batch: int | None = None, available_now: bool = True):
    """Stream raw receipt files into the Silver stream table, first-arrived copy per receipt, invalid rows quarantined.

    The Silver stream table is partitioned by ingest month and micro-batch. A batch
    checks its receipts only against the months a copy can come from (at most 22
    days back), so the check reads a bounded slice however long the stream runs;
    and it replaces only its own micro-batch partitions, so a replay is harmless.
    """
    silver_path = ws.table_path("silver", "stream_receipts")
    quarantine_path = ws.table_path("silver", "stream_receipts_quarantine")
    reader = spark.readStream.schema(SOURCE_SCHEMAS["receipts"])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    raw = reader.parquet(source)
    known = stores.select("store_id").where(F.col("store_id").isNotNull()).distinct().withColumn("_known", F.lit(True))

    def process(batch: DataFrame, epoch: int) -> None:
        b = batch.join(known, "store_id", "left").withColumn(
            "_valid", F.coalesce(F.col("_known"), F.lit(False)) & common.receipt_is_valid()
        ).drop("_known").cache()
        b.where(~F.col("_valid")).drop("_valid").write.mode("overwrite").parquet(f"{quarantine_path}/_epoch={epoch}")
        first = common.first_receipt_copies(b.where(F.col("_valid"))).select(*SILVER_COLUMNS)
        done = _read(spark, silver_path)
        lo = b.agg(F.min("ingested_at")).first()[0]
        if done is not None and lo is not None:
            since = (lo - LATENESS).date().replace(day=1)
            earlier = done.where((F.col("_ingest_month") >= F.lit(since)) & (F.col("_epoch") != epoch))
            first = first.join(earlier.select("receipt_id"), "receipt_id", "left_anti")
        out = first.withColumn("_ingest_month", F.trunc("ingested_at", "month")).withColumn("_epoch", F.lit(epoch))
        out = out.repartition("_ingest_month")
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_ingest_month", "_epoch").parquet(silver_path)
        b.unpersist()

    return _run(raw, process, ws.state("streams/ingest_receipts"), available_now)


def silver_stream_receipts(spark: SparkSession, ws: Workspace) -> DataFrame:
    t = spark.read.parquet(ws.table_path("silver", "stream_receipts"))
    return t.where(F.col("store_id").isNotNull() & (F.col("_epoch") >= 0)).select(*SILVER_COLUMNS)


def _silver_stream(spark: SparkSession, ws: Workspace) -> DataFrame:
    files = ws.table_path("silver", "stream_receipts") + "/_ingest_month=*/_epoch=*/*.parquet"
    return spark.readStream.schema(SILVER_SCHEMA).parquet(files)


# ---------------------------------------------------------------- hourly revenue
def hourly_revenue(spark: SparkSession, ws: Workspace, available_now: bool = True):
    """Event-time hourly revenue per store, updated as late receipts arrive (lateness bound 22 days).

    The aggregation emits changed windows (update mode); each micro-batch replaces
    those windows in the output table by rewriting only the months they fall in.
    """
    out_path = ws.table_path("gold", "stream_hourly_revenue")
    ensure_checkpoint_dir(spark)
    s = _silver_stream(spark, ws).withColumn("_t", to_instant(F.col("sold_at")))
    s = s.withWatermark("_t", f"{LATENESS.days} days").where(F.col("store_id").isNotNull())
    agg = s.groupBy("store_id", F.window("_t", "1 hour")).agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("amount").alias("revenue")
    )
    agg = agg.select(
        "store_id",
        to_wall_clock(F.col("window.start")).alias("window_start"),
        to_wall_clock(F.col("window.end")).alias("window_end"),
        "sales_count",
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
    ).withColumn("month", F.trunc("window_start", "month"))

    def upsert(batch: DataFrame, epoch: int) -> None:
        changed = batch.cache()
        months = [r[0] for r in changed.select("month").distinct().collect()]
        if not months:
            changed.unpersist()
            return
        current = _read(spark, out_path)
        merged = changed
        if current is not None:
            keep = current.where(F.col("month").isin(months)).join(changed.select("store_id", "window_start"), ["store_id", "window_start"], "left_anti")
            merged = keep.select(*changed.columns).unionByName(changed)
        merged = merged.checkpoint().repartition("month")
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(out_path)
        changed.unpersist()

    return _run(agg, upsert, ws.state("streams/hourly_revenue"), available_now, "update")


def hourly_revenue_table(spark: SparkSession, ws: Workspace) -> DataFrame:
    return spark.read.parquet(ws.table_path("gold", "stream_hourly_revenue")).drop("month")


# ---------------------------------------------------------------- visit sessions
# Spark joins events that are exactly one gap apart, and two hours already part two
# sessions: the gap is a microsecond shorter, which is added to the session's end again.
SESSION_GAP = "1 hour 59 minutes 59 seconds 999999 microseconds"


def visit_sessions(spark: SparkSession, ws: Workspace, available_now: bool = True):
    """Member shopping sessions: receipts less than two hours apart, closed once the watermark passes them."""
    out_path = ws.table_path("gold", "stream_member_sessions")
    s = _silver_stream(spark, ws).withColumn("_t", to_instant(F.col("sold_at")))
    # Guests form no sessions. Heartbeat rows (no member either) must reach the watermark
    # operator; their session rows are dropped at the sink.
    s = s.where(F.col("member_id").isNotNull() | (F.col("receipt_id") == -1))
    s = s.withWatermark("_t", f"{LATENESS.days} days")
    agg = s.groupBy("member_id", F.session_window("_t", SESSION_GAP)).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.size(F.collect_set("store_id")).cast("bigint").alias("stores"),
        F.sum("amount").cast("decimal(28,2)").alias("revenue"),
    )
    agg = agg.select(
        "member_id",
        to_wall_clock(F.col("session_window.start")).alias("session_start"),
        to_wall_clock(F.col("session_window.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
        "receipts", "stores", "revenue",
    )

    def write(batch: DataFrame, epoch: int) -> None:
        batch.where(F.col("member_id").isNotNull()).write.mode("overwrite").parquet(f"{out_path}/_epoch={epoch}")

    return _run(agg, write, ws.state("streams/visit_sessions"), available_now, "append")


def close_receipt_stream(spark: SparkSession, ws: Workspace, at: dt.datetime, tag: int = HEARTBEAT_EPOCH) -> None:
    """Append an end-of-stream heartbeat (a receipt row without store or member) sold at `at`.

    Session windows are emitted only when the watermark passes them; a heartbeat
    far enough after the last sale lets a finite stream close its last sessions.
    Heartbeats carry no store, member or amount, so no aggregate counts them.
    """
    hb = spark.createDataFrame([(-1, None, None, at, None, None, at)], SILVER_SCHEMA)
    folder = f"/_ingest_month={at.date().replace(day=1).isoformat()}/_epoch={tag}"
    hb.write.mode("overwrite").parquet(ws.table_path("silver", "stream_receipts") + folder)


def drain_visit_sessions(spark: SparkSession, ws: Workspace, last_sale: dt.datetime) -> None:
    """Run the session stream over everything landed, then close all open sessions.

    A watermark moved by one micro-batch only evicts state in the next one, and
    an available-now run stops when the input is drained; so two heartbeats are
    fed in two runs: the first moves the watermark past every session, the
    second gives the query the batch in which it emits them.
    """
    visit_sessions(spark, ws).awaitTermination()
    for i, extra in enumerate((1, 2)):
        close_receipt_stream(spark, ws, last_sale + LATENESS + dt.timedelta(days=extra), HEARTBEAT_EPOCH - i)
        visit_sessions(spark, ws).awaitTermination()


def sessions_table(spark: SparkSession, ws: Workspace) -> DataFrame:
    return spark.read.parquet(ws.table_path("gold", "stream_member_sessions")).drop("_epoch")
