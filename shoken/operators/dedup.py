"""Row deduplication operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first in `order`.

    Planned as `row_number() = 1`, which Spark turns into a window group limit:
    one shuffle on the key, and a partial limit before it.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exact repeats."""
    return df.distinct()
