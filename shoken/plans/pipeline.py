"""The whole chain: landed CSV -> Bronze -> Silver -> Gold, restartable step by step.

Every step writes its own tables through `save_table` and then records a marker
in the workspace state. A rerun (or a restart after a stop) skips the steps whose
marker exists and re-registers their tables; an interrupted step is simply done
again, and since every write overwrites, the tables end up identical.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoken.constants import SPAN_END
from shoken.plans import gold, history, silver
from shoken.plans.common import category_or_unknown, tasks_for_lines, valid_lines
from shoken.plans.governance import TABLE_COMMENTS
from shoken.plans.quality import PRIMARY_KEYS
from shoken.sources.catalog import Workspace, note, noted, register_table, save_table, session_workspace
from shoken.sources.landing import bronze_frame, land_csv_exports
from shoken.sources.schemas import SOURCE_SCHEMAS, cast_columns, column_names
from shoken.sources.tables import SOURCE_TABLES, Sources


def _marker(ws: Workspace, run: str, step: str) -> str:
    return ws.state(f"pipeline/{run}/{step}")


class Steps:
    """Tables of one run; those already written are not built again."""

    def __init__(self, spark: SparkSession, ws: Workspace, run: str):
        self.spark, self.ws, self.run = spark, ws, run
        self.report: list[tuple[str, str]] = []

    def table(self, layer: str, name: str, build, report: bool = True, **save_kwargs) -> DataFrame:
        step = f"{layer}.{name}"
        if noted(self.spark, _marker(self.ws, self.run, step)):
            df = register_table(self.spark, self.ws, layer, name)
        else:
            df = save_table(build(), self.ws, layer, name, **save_kwargs)
            note(self.spark, _marker(self.ws, self.run, step), step)
        if report:
            self.report.append((layer, name))
        return df


def run_pipeline(spark: SparkSession, sources: dict[str, DataFrame], ws: Workspace, run: str = "default",
                 as_of: dt.date = SPAN_END, receipt_buckets: int | None = None) -> DataFrame:
    """Land, ingest, clean and aggregate; returns (layer, table_name, rows) for every Bronze, Silver and Gold table.

    Silver receipts and receipt lines are bucketed alike on receipt_id, so the
    line-to-receipt joins downstream read co-located files instead of shuffling.
    One task joins a whole bucket, so their number, `receipt_buckets`, follows the number of
    lines by default (16 at least). Receipts are also partitioned by sale month; each month
    holds one file per bucket.
    """
    steps = Steps(spark, ws, run)
    if not noted(spark, _marker(ws, run, "landing")):
        land_csv_exports({n: sources[n] for n in SOURCE_TABLES}, ws.path("landing"))
        note(spark, _marker(ws, run, "landing"), "landing")

    bronze = {}
    for name in SOURCE_TABLES:
        cols = column_names(name)
        bronze[name] = steps.table(
            "bronze", name, lambda n=name, c=cols: bronze_frame(spark, ws.landing(n), c, 1),
            comment=f"{TABLE_COMMENTS[name]} (landed text)",
        )
    typed = {n: cast_columns(bronze[n], n) for n in SOURCE_TABLES}

    def key_props(n):
        return {"primary_key": ",".join(PRIMARY_KEYS[n])} if n in PRIMARY_KEYS else None

    s_stores = steps.table("silver", "silver_stores", lambda: silver.build_silver_stores(typed["stores"], typed["areas"]),
                           comment="Typed store master with area", properties=key_props("stores"))
    s_products = steps.table("silver", "silver_products", lambda: silver.build_silver_products(typed["products"]),
                             comment="Typed product master", properties=key_props("products"))
    steps.table("silver", "silver_members",
                lambda: silver.build_silver_members(typed["members"], typed["areas"], typed["stores"]),
                comment="Typed member master", properties=key_props("members"))
    good, bad = silver.build_silver_receipts_split(typed["receipts"], typed["stores"], typed["members"])
    buckets = receipt_buckets or max(16, tasks_for_lines(bronze["receipt_lines"]))
    s_receipts = steps.table("silver", "silver_receipts",
                             lambda: good.withColumn("sale_month", F.trunc("sale_date", "month")).repartition(buckets, "receipt_id"),
                             partition_by=("sale_month",), bucket_by=(buckets, "receipt_id"),
                             comment="Valid receipts, one per sale",
                             properties=key_props("receipts"))
    # The quarantine is written with the Silver receipts but is not one of the reported tables.
    steps.table("silver", "receipts_quarantine", lambda: bad, report=False, comment="Rejected receipts with the reason")
    steps.table("silver", "silver_receipt_lines",
                lambda: silver.build_silver_receipt_lines(typed["receipt_lines"], s_receipts, typed["products"], bucketed=True),
                bucket_by=(buckets, "receipt_id"), comment="Lines of valid receipts with product and sale columns")
    steps.table("silver", "silver_weather", lambda: silver.build_silver_weather(typed["weather"]),
                comment="Daily weather, latest report per prefecture and day")
    steps.table("silver", "silver_member_merge", lambda: history.members_at_version(typed["member_changes"]),
                comment="Current members from the change log")

    vr = s_receipts.drop("sale_month")
    src = typed
    gold_tables = {
        "gold_store_summary": lambda: gold.store_summary(vr, src["stores"]),
        "gold_trade_area_origins": lambda: gold.trade_area_origins(vr, src["members"], src["areas"]),
        "gold_trade_area_rings": lambda: gold.trade_area_rings(vr, src["members"], src["areas"], src["stores"]),
        "gold_category_sales": lambda: gold.category_sales(
            category_or_unknown(valid_lines(src["receipt_lines"], vr, bucketed=True), src["products"])),
        "gold_monthly_store_sales": lambda: gold.monthly_store_sales(vr),
        "gold_weather_sales": lambda: gold.weather_sales(
            gold.store_days_with_weather(vr, src["stores"], src["areas"], src["weather"])),
        "gold_facility_profile": lambda: gold.facility_profile(src["facilities"], src["stores"]),
        "gold_home_store_flow": lambda: gold.home_store_flow(vr, src["members"], src["stores"]),
        "gold_rfm_metrics": lambda: gold.rfm_metrics(vr, as_of),
    }
    for name, build in gold_tables.items():
        steps.table("gold", name, build, comment=name.replace("_", " "))
    metrics = register_table(spark, ws, "gold", "gold_rfm_metrics")
    steps.table("gold", "gold_rfm_segments", lambda: gold.rfm_segments(metrics), comment="RFM segments")

    rows = [(layer, name, spark.table(ws.table_name(layer, name)).count()) for layer, name in steps.report]
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")


def medallion_refresh(spark: SparkSession, root: str, ws: Workspace | None = None, run: str = "default") -> DataFrame:
    src = Sources(spark, root)
    ws = ws or session_workspace(spark, "medallion")
    return run_pipeline(spark, {n: src.table(n) for n in SOURCE_SCHEMAS}, ws, run)
