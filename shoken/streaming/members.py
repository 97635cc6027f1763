"""Apply the member change log as a stream, idempotently.

The member table keeps, per member, the image of its highest applied version,
including deletes as tombstones, so a re-delivered or older change can be
recognized and ignored. It is bucketed by a hash of member_id; a micro-batch
rewrites only the buckets its members fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoken.operators.dedup import first_per_key
from shoken.plans.history import STATE_COLUMNS
from shoken.sources.catalog import Workspace, ensure_checkpoint_dir
from shoken.sources.schemas import SOURCE_SCHEMAS

BUCKETS = 64


def apply_member_changes(spark: SparkSession, source: str, ws: Workspace, max_files_per_batch: int | None = None,
                         available_now: bool = True):
    table = ws.table_path("silver", "stream_members")
    ensure_checkpoint_dir(spark)
    reader = spark.readStream.schema(SOURCE_SCHEMAS["member_changes"])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    changes = reader.parquet(source).withColumn("bucket", F.pmod(F.xxhash64("member_id"), F.lit(BUCKETS)))
    cols = [*STATE_COLUMNS, "op", "bucket"]

    def merge(batch: DataFrame, epoch: int) -> None:
        latest = first_per_key(batch.select(*cols), ["member_id"], [F.col("version").desc()]).cache()
        buckets = [r[0] for r in latest.select("bucket").distinct().collect()]
        if not buckets:
            latest.unpersist()
            return
        try:
            current = spark.read.parquet(table).where(F.col("bucket").isin(buckets)).select(*cols)
            candidates = current.unionByName(latest)
        except AnalysisException:
            candidates = latest
        # The highest version wins; an equal version is the same change delivered again.
        merged = first_per_key(candidates, ["member_id"], [F.col("version").desc()]).checkpoint().repartition("bucket")
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table)
        latest.unpersist()

    writer = changes.writeStream.foreachBatch(merge).option("checkpointLocation", ws.state("streams/member_changes"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_members_table(spark: SparkSession, ws: Workspace) -> DataFrame:
    t = spark.read.parquet(ws.table_path("silver", "stream_members"))
    return t.where(F.col("op") != "delete").select(*STATE_COLUMNS)
