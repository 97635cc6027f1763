"""Landing round trips, Bronze loads, incremental file loads, the pipeline and the daily merge."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from shoken.plans import common, gold, incremental, pipeline
from shoken.sources import catalog, copy_into
from shoken.sources.catalog import Workspace
from shoken.sources.tables import Sources


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_copy_into_reports_files_without_records(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in [new]")
    os.makedirs(source)
    for name, text in {"a{1}.csv": "k,t\n1,x\n2,y\n", "b.csv": "k,t\n"}.items():
        with open(os.path.join(source, name), "w") as f:
            f.write(text)
    ws = Workspace(os.path.join(scratch_dir, "ws"))
    pattern = os.path.join(scratch_dir, "in*")
    copy_into.copy_into(spark, pattern, ["k", "t"], ws, "small")
    with open(os.path.join(source, "c.csv"), "w") as f:
        f.write("k,t\n")
    copy_into.copy_into(spark, pattern, ["k", "t"], ws, "small")
    loaded = {os.path.basename(r._source_file)[0]: (r.rows, r.batch_id) for r in copy_into.loaded_files(spark, ws, "small").collect()}
    assert loaded == {"a": (2, 1), "b": (0, 1), "c": (0, 2)}


def test_daily_merge_equals_batch_and_reruns(spark, sf001, scratch_dir):
    src = Sources(spark, sf001)
    ws = Workspace(os.path.join(scratch_dir, "ws"))
    got = incremental.backfill_daily_sales(src.receipts, src.stores, ws, days=120)
    expected = gold.gold_daily_store_sales(spark, sf001)
    assert _rows(got.select(*expected.columns)) == _rows(expected)
    # Rerunning an early batch changes nothing.
    lo = src.receipts.agg(F.min("ingested_at")).first()[0]
    import datetime as dt

    batch = src.receipts.where(F.col("ingested_at") < F.lit((lo + dt.timedelta(days=120)).isoformat(sep=" ")).cast("timestamp_ntz"))
    incremental.merge_receipt_batch(batch, src.stores, ws, 1)
    assert _rows(incremental.daily_table(spark, ws).select(*expected.columns)) == _rows(expected)


def test_daily_merge_follows_receipts_sent_again(spark, sf0001, scratch_dir):
    """Made-up receipts: one loses its store, one moves to another month, one stays."""
    src = Sources(spark, sf0001)
    store = src.stores.where("store_id is not null").first()["store_id"]
    rows = [(1, store, "2024-01-05 10:00:00", 100, "2024-01-06 00:00:00"), (2, store, "2024-02-05 10:00:00", 200, "2024-02-06 00:00:00"),
            (3, store, "2024-03-05 10:00:00", 300, "2024-03-06 00:00:00"), (1, None, "2024-01-05 10:00:00", 100, "2024-03-07 00:00:00"),
            (2, store, "2024-04-05 10:00:00", 200, "2024-04-06 00:00:00")]
    made = spark.createDataFrame(rows, "receipt_id long, store_id long, sold_at string, amount int, ingested_at string")
    known = {f.name: F.col(f.name) if f.name in made.columns else F.lit(None) for f in src.receipts.schema}
    receipts = made.select(*[known[f.name].cast(f.dataType).alias(f.name) for f in src.receipts.schema])
    ws = Workspace(os.path.join(scratch_dir, "ws"))
    expected = gold.daily_store_sales(common.valid_receipts(receipts, src.stores))
    assert expected.count() == 2
    got = incremental.backfill_daily_sales(receipts, src.stores, ws, days=30)
    assert _rows(got.select(*expected.columns)) == _rows(expected)
    incremental.merge_receipt_batch(receipts.where("ingested_at < '2024-01-10'"), src.stores, ws, 1)
    assert _rows(incremental.daily_table(spark, ws).select(*expected.columns)) == _rows(expected)
