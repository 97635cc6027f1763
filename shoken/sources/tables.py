"""Readers for the chain's source tables.

Each source table is one Parquet dataset named `<table>.parquet` under a root
folder (a file or a directory of part files). Readers declare no schema: Parquet
carries it, and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# The source tables of the chain, in landing order.
SOURCE_TABLES = (
    "areas",
    "stores",
    "products",
    "weather",
    "facilities",
    "members",
    "member_changes",
    "receipts",
    "receipt_lines",
    "feedback",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table from `root`."""
    return spark.read.parquet(table_path(root, name))


@dataclass
class Sources:
    """Lazy access to the source tables under one root folder.

    `src.receipts` reads `<root>/receipts.parquet` on first use and caches the
    DataFrame object (not its data), so several jobs composed in one plan share
    one scan definition.
    """

    spark: SparkSession
    root: str
    _frames: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
