"""Streaming jobs run to completion over the source tables (one pass over the available files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoken.sources.catalog import Workspace, session_workspace
from shoken.sources.tables import Sources, table_path
from shoken.streaming import members, receipts


def table_glob(root: str, name: str) -> str:
    """A glob matching a source table's Parquet file or folder (file streams need a glob or folder)."""
    path = table_path(root, name)
    return path[:-1] + f"[{path[-1]}]"


def _ingest(spark: SparkSession, root: str, ws: Workspace) -> None:
    receipts.ingest_receipts(spark, table_glob(root, "receipts"), Sources(spark, root).stores, ws).awaitTermination()


def stream_bronze_receipts(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    ws = ws or session_workspace(spark, "stream_receipts")
    _ingest(spark, root, ws)
    return receipts.silver_stream_receipts(spark, ws)


def stream_store_hourly_revenue(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    ws = ws or session_workspace(spark, "stream_hourly")
    _ingest(spark, root, ws)
    receipts.hourly_revenue(spark, ws).awaitTermination()
    return receipts.hourly_revenue_table(spark, ws)


def stream_member_visit_sessions(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    ws = ws or session_workspace(spark, "stream_sessions")
    _ingest(spark, root, ws)
    last = receipts.silver_stream_receipts(spark, ws).agg(F.max("sold_at")).first()[0]
    if last is None:
        receipts.visit_sessions(spark, ws).awaitTermination()
    else:
        receipts.drain_visit_sessions(spark, ws, last)
    return receipts.sessions_table(spark, ws)


def stream_member_changes_apply(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    ws = ws or session_workspace(spark, "stream_members")
    members.apply_member_changes(spark, table_glob(root, "member_changes"), ws).awaitTermination()
    return members.stream_members_table(spark, ws)
