"""From raw documents to training pieces, in five stages.

Each stage takes what the previous one kept. All but the last return documents with
their columns unchanged, whatever the columns are called. `run` stores every stage as
Parquet and reads it back; given the folder of a run that stopped, it goes on after the
last finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoken.llm.decontaminate import find_benchmark_passages
from shoken.llm.joins import broadcast_if_small
from shoken.llm.near_duplicates import duplicate_components
from shoken.llm.quality_rules import keep_good_texts
from shoken.llm.secrets import find_secrets
from shoken.llm.segmentation import encode
from shoken.llm.spans import masked
from shoken.sources.catalog import ensure_checkpoint_dir, note, noted
from shoken.sources.tables import read_table


def _text_and_rest(docs: DataFrame) -> DataFrame:
    """The text beside all other columns in `rest`, so that no column added by an operator can clash with them."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail a quality rule, and those of hosts that nearly always do."""
    ensure_checkpoint_dir(spark)
    return keep_good_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-equal texts."""
    copies = duplicate_components(docs).where(~F.col("kept")).select("doc_id").distinct().checkpoint()
    return docs.join(broadcast_if_small(copies, 2_000_000), "doc_id", "left_anti").select(*[docs[f"`{c}`"] for c in docs.columns])


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_benchmark_passages(_text_and_rest(docs), read_table(spark, root, "benchmark"))
    return found.where(F.size("hit_runs") == 0).select("text", "rest.*").select(*[f"`{c}`" for c in docs.columns])


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace each secret by its kind in brackets; `n_chars` follows."""
    found = find_secrets(_text_and_rest(docs))
    clean = found.select(masked(F.col("text"), F.col("secrets")).alias("text"), "rest.*", (F.size("secrets") > 0).alias("_masked_"))
    n_chars = F.when(F.col("_masked_"), F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", n_chars).select(*[f"`{c}`" for c in docs.columns])


def to_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of the best segmentation of each document, with the scores of the two best."""
    coded = encode(docs.select("doc_id", "lang", "source", "text"))
    return coded.select("doc_id", "lang", "source", F.col("segmentations")[0]["ids"].alias("ids"),
                        F.col("segmentations")["score"].alias("scores"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scan", mask_secrets),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents under `root`.

    `folder` is a shared folder for the stages of this run; by default it is a new one in the
    session's checkpoint folder.
    """
    folder = folder or f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = noted(spark, f"{folder}/{number}-finished")
        if path is None:
            path = f"{folder}/{number}-{uuid.uuid4().hex}"
            stage(spark, docs, root).write.parquet(path)
            note(spark, f"{folder}/{number}-finished", path)
        docs = spark.read.parquet(path)
    return docs
