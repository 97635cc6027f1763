"""Incremental file loading into Bronze: load each landed file exactly once.

A Structured Streaming file source with an `availableNow` trigger does the
bookkeeping: its checkpoint records every file path it has taken, so a rerun
with no new file adds nothing, a file rewritten in place is not taken again,
and a run stopped part-way resumes from the last committed micro-batch.

The stream carries only the paths of new files. Each micro-batch reads its files and
writes the records, and the list of files, to folders of its own (`_epoch=<id>`) in
overwrite mode, so a micro-batch replayed after a failure replaces its own output
instead of appending it twice.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoken.sources.catalog import Workspace
from shoken.sources.landing import bronze_columns, read_csv_text

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _next_run(spark: SparkSession, runs_path: str) -> int:
    try:
        last = spark.read.parquet(runs_path).agg(F.max("run_id")).first()[0]
    except AnalysisException:
        last = None
    run = (last or 0) + 1
    spark.createDataFrame([(run,)], "run_id bigint").write.mode("append").parquet(runs_path)
    return run


def copy_into(spark: SparkSession, source_dir: str, columns: Sequence[str], ws: Workspace, dataset: str,
              max_files_per_batch: int | None = None) -> int:
    """Load every new CSV file under `source_dir` into the Bronze folder of `dataset`; returns the run number."""
    state = ws.state(f"copy_into/{dataset}")
    run = _next_run(spark, f"{state}/runs")
    target = ws.table_path("bronze", dataset)
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    files = reader.load(source_dir).select("path", F.col("_metadata.file_path").alias("_source_file"))

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        found = batch.distinct().collect()  # Spark lists a file twice if its path holds brackets
        paths = [re.sub(r"([\\{}\[\]*?])", r"\\\1", f["path"]) for f in found]  # a path, not a pattern
        records = bronze_columns(read_csv_text(spark, paths, columns), columns, run, source="file_path")
        records.write.mode("overwrite").parquet(f"{target}/_epoch={epoch_id}")
        listed = spark.createDataFrame([(f["_source_file"], run) for f in found], "_source_file string, batch_id bigint")
        listed.write.mode("overwrite").parquet(f"{state}/files/_epoch={epoch_id}")

    query = (
        files.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return run


def bronze_table(spark: SparkSession, ws: Workspace, dataset: str) -> DataFrame:
    """The Bronze rows loaded so far (without the internal micro-batch folder column)."""
    return spark.read.parquet(ws.table_path("bronze", dataset)).drop("_epoch")


def loaded_files(spark: SparkSession, ws: Workspace, dataset: str) -> DataFrame:
    """One row per loaded file, files without records included: its record count and the run that loaded it."""
    counts = bronze_table(spark, ws, dataset).groupBy("_source_file").agg(F.count(F.lit(1)).alias("rows"))
    files = spark.read.parquet(f"{ws.state(f'copy_into/{dataset}')}/files")
    return files.join(counts, "_source_file", "left").select("_source_file", F.coalesce("rows", F.lit(0)).alias("rows"), "batch_id")
