"""Session settings for running the jobs on a large cluster.

The jobs only use public Spark settings. These are starting points for
hundreds of executors reading tens of terabytes; tune them to the cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings, by name, that the jobs are designed around.
CLUSTER_SETTINGS = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed ones,
    # and switch sort-merge joins to broadcast when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Enough initial shuffle partitions for the largest stage; adaptive
    # execution coalesces them for the small ones.
    "spark.sql.shuffle.partitions": "4000",
    # Scan splits of about 256 MB of Parquet.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Broadcast only dimensions known to be small (stores, areas, products).
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Dynamic partition overwrite is set per write by the jobs that need it.
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "shoken", checkpoint_dir: str | None = None, **overrides: str) -> SparkSession:
    """A session with the cluster settings; `checkpoint_dir` must be a shared folder."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**CLUSTER_SETTINGS, **overrides}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
