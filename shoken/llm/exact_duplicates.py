"""Exact duplicates of a new batch of texts within the batch and against stored snapshots.

A snapshot is immutable. It holds one row per different text (its digest, the row that stays
and the number of rows) and, for each bucket of digests, a static filter of about nine bits a
text. A new batch is first grouped by digest on its own. The filters then screen the digests
of these groups, and only those that a filter knows are joined to the snapshot's exact rows,
where the bytes of the two texts are compared.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoken.llm.fuse_filter import FuseFilter, build
from shoken.llm.joins import broadcast_if_small, join_groups
from shoken.sources.catalog import ensure_checkpoint_dir
from shoken.sources.tables import read_table

BUCKET = 500_000  # digests per filter, and digests that are screened in one place


@dataclass(frozen=True)
class Snapshot:
    """Stored groups (digest, id, rows) and their filters, one for each of `buckets` buckets."""

    groups: DataFrame
    filters: DataFrame
    buckets: int


def text_digests(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, digest) of each row; a NULL text counts as empty."""
    return df.select(F.col(id).cast("long").alias("id"), F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest"))


def group_texts(digests: DataFrame) -> DataFrame:
    """One row per different text: the largest id, which stays, and the number of rows."""
    return digests.groupBy("digest").agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("rows"))


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def _build(rows: pa.Table) -> pa.Table:
    made = build(rows["key"].to_numpy().view(np.uint64))
    return pa.table({"bucket": rows["bucket"][:1].combine_chunks(), "seed": pa.array([made.seed], pa.int32()),
                     "segment": pa.array([made.segment], pa.int32()), "places": pa.array([made.table.tobytes()], pa.binary())})


def store_snapshot(groups: DataFrame, folder: str) -> Snapshot:
    """Write the groups and filters of a new snapshot to `folder`, a new and shared folder."""
    spark = groups.sparkSession
    groups.write.parquet(f"{folder}/groups")
    stored = spark.read.parquet(f"{folder}/groups")
    buckets = 1 + stored.count() // BUCKET
    keys = stored.select(_bucket(buckets).alias("bucket"), F.xxhash64(F.lit(1), "digest").alias("key"))
    keys.groupBy("bucket").applyInArrow(_build, "bucket int, seed int, segment int, places binary").write.parquet(f"{folder}/filters")
    return Snapshot(stored, spark.read.parquet(f"{folder}/filters"), buckets)


def _screen(rows: pa.Table, filters: pa.Table) -> pa.Table:
    known = np.zeros(len(rows), dtype=bool)
    for f in filters.to_pylist():
        known = FuseFilter(f["seed"], f["segment"], np.frombuffer(f["places"], np.uint8)).may_contain(rows["key"].to_numpy().view(np.uint64))
    return rows.select(["digest"]).filter(pa.array(known))


def perhaps_known(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The digests of stored `groups` that the snapshot's filters know: all that it holds, and one in 256 others."""
    parts = 1 + groups.count() // (snapshot.buckets * BUCKET)
    rows = groups.select("digest", F.xxhash64(F.lit(1), "digest").alias("key"), _bucket(snapshot.buckets).alias("bucket"),
                         F.pmod(F.xxhash64(F.lit(2), "digest"), F.lit(parts)).cast("int").alias("part"))
    filters = snapshot.filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.groupBy("bucket", "part").cogroup(filters.groupBy("bucket", "part")).applyInArrow(_screen, "digest binary")


def equal_bytes(pairs: DataFrame, old_texts: DataFrame, new_texts: DataFrame) -> DataFrame:
    """The `pairs` (digest, old_id, new_id, ...) whose two texts, given as (id, text), are the same byte for byte."""
    def texts(rows: DataFrame, id: str) -> DataFrame:
        wanted = broadcast_if_small(pairs.select(F.col(id).alias("id"), "digest"), 2_000_000)
        return rows.join(wanted, "id").select("digest", F.coalesce("text", F.lit("")).alias("text"))

    both = texts(old_texts, "old_id").unionByName(texts(new_texts, "new_id"))
    same = both.groupBy("digest").agg((F.min("text") == F.max("text")).alias("same")).where("same").select("digest")
    return pairs.join(same, "digest", "left_semi")


def find_known(groups: DataFrame, snapshot: Snapshot, old_texts: DataFrame, new_texts: DataFrame) -> DataFrame:
    """The new `groups` whose text the snapshot holds: (digest, old_id, old_rows, new_id, new_rows)."""
    old = snapshot.groups.select("digest", F.col("id").alias("old_id"), F.col("rows").alias("old_rows"))
    new = groups.select("digest", F.col("id").alias("new_id"), F.col("rows").alias("new_rows"))
    pairs = perhaps_known(groups, snapshot).join(new, "digest").join(old, "digest").checkpoint()
    return equal_bytes(pairs, old_texts, new_texts)


def exact_duplicates(old: DataFrame, new: DataFrame, folder: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (id, keep_id, group_size, kept, text_sha256) for each row of a corpus `old` and of a batch `new`.

    Texts are equal when they are identical; a NULL text counts as empty. Of equal texts the row
    with the largest id stays. Ids should be unique: rows that share the largest one all stay,
    and a row without id only stays if no equal text has one. `old` is stored as a snapshot in
    `folder`, a new folder, which later batches can be held against.
    """
    ensure_checkpoint_dir(old.sparkSession)
    rows = text_digests(old, id, text).withColumn("is_new", F.lit(False)).unionByName(
        text_digests(new, id, text).withColumn("is_new", F.lit(True))).checkpoint()
    snapshot = store_snapshot(group_texts(rows.where("not is_new")), folder)
    groups = group_texts(rows.where("is_new")).checkpoint()

    def texts(df: DataFrame) -> DataFrame:
        return df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))

    known = find_known(groups, snapshot, texts(old), texts(new)).select(
        "digest", F.greatest("old_id", "new_id").alias("keep_id"), (F.col("old_rows") + F.col("new_rows")).alias("group_size")).checkpoint()
    sides = snapshot.groups.withColumn("is_new", F.lit(False)).unionByName(groups.withColumn("is_new", F.lit(True)))
    repeated = sides.join(known, "digest", "left").where("rows > 1 or group_size is not null").select(
        "digest", "is_new", "rows", F.coalesce("keep_id", "id").alias("keep_id"), F.coalesce("group_size", "rows").alias("group_size")).checkpoint()
    out = join_groups(rows, repeated, ["digest", "is_new"], "rows", "left")
    keep = F.when(F.col("rows").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return out.select(F.col("id").alias(id), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                      keep.eqNullSafe(F.col("id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents: the older half is the stored corpus, the newer half a batch that arrives."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    middle = F.lit(docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0])
    is_new = F.coalesce(F.col("doc_id") > middle, F.lit(False))
    return exact_duplicates(docs.where(~is_new), docs.where(is_new), f"{ensure_checkpoint_dir(spark)}/snapshot-{uuid.uuid4().hex}")
