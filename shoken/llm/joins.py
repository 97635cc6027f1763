"""Joins with a side that is usually small, and joins whose keys may be very uneven."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVY = 10_000
FEW = 200_000


def broadcast_if_small(rows: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """Mark a stored result for broadcast if it has at most `most_rows` rows.

    A larger one is left to a shuffled join, in which adaptive execution splits hot keys.
    """
    return F.broadcast(rows) if rows.limit(most_rows + 1).count() <= most_rows else rows


def join_groups(rows: DataFrame, groups: DataFrame, key: list[str], size: str, how: str = "inner") -> DataFrame:
    """Join each row to the one row of its group, also when a few groups hold most rows.

    `groups` is stored and says in `size` how many rows a key has. A few groups are broadcast.
    Of many, at most 10,000 can hold more than a ten-thousandth of all rows: these are broadcast, and their rows stay
    where they are. All others are joined by a shuffle, in which no key is large.
    """
    if groups.limit(FEW + 1).count() <= FEW:
        return rows.join(F.broadcast(groups), key, how)
    total = groups.agg(F.sum(size)).first()[0] or 0
    heavy = F.col(size) > total / HEAVY
    large, others = F.broadcast(groups.where(heavy)), groups.where(~heavy)
    return rows.join(large, key).unionByName(rows.join(large, key, "left_anti").join(others, key, how))
