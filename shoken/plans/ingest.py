"""Ingestion jobs over a workspace: landing, Bronze loads, file views and incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoken.sources import copy_into as incremental
from shoken.sources.catalog import Workspace, save_table, session_workspace
from shoken.sources.landing import bronze_frame, land_csv_exports as land_tables, read_files_view as files_view
from shoken.sources.schemas import column_names
from shoken.sources.tables import SOURCE_TABLES, Sources


def land_csv_exports(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Land every source table as CSV under the workspace's landing folder; one report row per table."""
    src = Sources(spark, root)
    ws = ws or session_workspace(spark, "landing")
    return land_tables({n: src.table(n) for n in SOURCE_TABLES}, ws.path("landing"))


def ingest_bronze(spark: SparkSession, ws: Workspace, dataset: str, batch_id: int) -> DataFrame:
    """Load the landed CSV files of one dataset into its Bronze table (all text, nothing dropped)."""
    rows = bronze_frame(spark, ws.landing(dataset), column_names(dataset), batch_id)
    return save_table(rows, ws, "bronze", dataset, comment=f"Landed {dataset} records as text")


def bronze_ingest_csv(spark: SparkSession, root: str, ws: Workspace | None = None, batch_id: int = 1) -> DataFrame:
    """Land the receipts and load them into the Bronze receipts table."""
    ws = ws or session_workspace(spark, "bronze")
    land_tables({"receipts": Sources(spark, root).receipts}, ws.path("landing"))
    return ingest_bronze(spark, ws, "receipts", batch_id)


def read_files_view(spark: SparkSession, root: str, ws: Workspace | None = None, view: str = "receipts_files") -> DataFrame:
    """Land the receipts, then expose the landed files as a SQL view with their source paths."""
    ws = ws or session_workspace(spark, "files")
    land_tables({"receipts": Sources(spark, root).receipts}, ws.path("landing"))
    return files_view(spark, ws.landing("receipts") + "/*.csv", column_names("receipts"), view)


def bronze_copy_into(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Land the receipts and load new files into Bronze twice; the second run finds nothing new."""
    ws = ws or session_workspace(spark, "copy_into")
    land_tables({"receipts": Sources(spark, root).receipts}, ws.path("landing"))
    cols = column_names("receipts")
    incremental.copy_into(spark, ws.landing("receipts"), cols, ws, "receipts")
    incremental.copy_into(spark, ws.landing("receipts"), cols, ws, "receipts")
    return incremental.loaded_files(spark, ws, "receipts")
