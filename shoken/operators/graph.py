"""Connected components of a bipartite entity-attribute graph.

Entities (e.g. member ids) link to attribute values (e.g. a phone number). Two
entities sharing a value are in one component. Linking through the value node,
instead of emitting every entity pair that shares it, keeps the edge count equal
to the number of (entity, value) facts even when one value is shared by a third
of all entities.

Each round lets an entity adopt the smallest label among the values it holds,
passes that finding on to the entity its old label names, and then replaces the
label by the label's own label. Chains therefore shrink by a constant factor per
round, and the number of rounds grows with the logarithm of the longest chain.
Each round is checkpointed to the session's reliable checkpoint directory, so
lineage stays short and lost executors only cost one round. The facts of a small
graph fit one task, which runs the same rounds on arrays: every shuffle costs the
driver a plan and a thread, and iterative jobs ask for components again and again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoken.sources.catalog import ensure_checkpoint_dir


ROWS_PER_TASK = 100_000


def in_few_tasks(df: DataFrame, rows: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """`df`, which has at most `rows` rows, in no more partitions than they need.

    Iterative jobs run many small steps; stored rows that fit one task are grouped without a shuffle if this is called
    as they are read.
    """
    return df.coalesce(1 + rows // rows_per_task)


def _small_components(facts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Components (e, label) of the facts (e, v) of one task."""
    rows = pd.concat(facts, ignore_index=True)
    ids, e = np.unique(rows["e"].to_numpy(), return_inverse=True)
    v, values = pd.factorize(rows["v"])
    label, low = None, np.arange(len(ids))
    while label is None or (low < label).any():
        label = low
        seen = np.full(len(values), len(ids))
        np.minimum.at(seen, v, label[e])
        low = label.copy()
        np.minimum.at(low, e, seen[v])
        np.minimum.at(low, label, low.copy())
        low = low[low]
    yield pd.DataFrame({"e": ids, "label": ids[label]})


def connected_components(facts: DataFrame, entity: str = "entity", value: str = "value") -> DataFrame:
    """Return (entity, component) where component is the smallest entity id in its component.

    `facts` holds (entity bigint, value of any simple type) pairs; entities without any fact are absent.
    """
    ensure_checkpoint_dir(facts.sparkSession)
    edges = facts.select(F.col(entity).cast("bigint").alias("e"), F.col(value).alias("v")).where(
        F.col("e").isNotNull() & F.col("v").isNotNull()
    ).distinct().checkpoint()
    n = edges.count()
    if 0 < n <= ROWS_PER_TASK:
        labels = edges.coalesce(1).mapInPandas(_small_components, "e bigint, label bigint").checkpoint()
        return labels.select(F.col("e").alias(entity), F.col("label").alias("component"))
    edges = in_few_tasks(edges, n)
    labels = edges.select("e").distinct().withColumn("label", F.col("e")).checkpoint()
    while True:
        labels = in_few_tasks(labels, n)
        seen = edges.join(labels, "e").groupBy("v").agg(F.min("label").alias("seen"))
        found = edges.join(seen, "v").groupBy("e").agg(F.min("seen").alias("found")).join(labels, "e")
        # One row for the entity itself, and one for the entity that its label names.
        told = found.select("found", F.explode(F.array(
            F.struct("e", F.col("label").alias("old")), F.struct(F.col("label").alias("e"), F.lit(None).alias("old")))).alias("to"))
        low = in_few_tasks(told.groupBy("to.e").agg(F.max("to.old").alias("old"), F.min("found").alias("low")).checkpoint(), n)
        if low.where(F.col("low") < F.col("old")).isEmpty():
            return labels.select(F.col("e").alias(entity), F.col("label").alias("component"))
        roots = low.select(F.col("e").alias("low"), F.col("low").alias("root"))
        labels = low.join(roots, "low").select("e", F.col("root").alias("label")).checkpoint()
