"""Locate free-text Japanese addresses in the table of city areas.

An address is matched to the `areas` row whose prefecture followed by city is its
longest prefix. Matching by prefix against the known cities avoids the classic
trap of a lazy pattern that cuts `四日市市` to `四日市`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoken.functions.text import nfkc, remove_space


def normalized_address(c) -> F.Column:
    """NFKC-folded address with all white space removed."""
    return remove_space(nfkc(c))


def area_keys(areas: DataFrame) -> DataFrame:
    return areas.select(
        "area_code",
        "prefecture",
        "city",
        F.concat("prefecture", "city").alias("_key"),
    ).withColumn("_klen", F.length("_key"))


def locate_addresses(addresses: DataFrame, address_col: str, areas: DataFrame) -> DataFrame:
    """Map each distinct address text to (area_code, prefecture, city) of its longest area prefix.

    `addresses[address_col]` must already be normalized. Returns one row per
    distinct non-NULL address that matches; unmatched addresses have no row.
    Candidate prefixes are generated only at the lengths that area keys have
    (a handful of small integers read from `areas`), and joined to the area keys
    by equality, so no address is compared with every area.
    """
    keys = area_keys(areas)
    lengths = sorted(r[0] for r in keys.select("_klen").distinct().collect() if r[0] is not None)
    if not lengths:
        schema = "address string, area_code bigint, prefecture string, city string"
        return addresses.sparkSession.createDataFrame([], schema).withColumnRenamed("address", address_col)
    distinct_addr = addresses.select(F.col(address_col).alias("_addr")).where(F.col("_addr").isNotNull()).distinct()
    cand = distinct_addr.select(
        "_addr",
        F.explode(F.array(*[F.lit(n) for n in lengths])).alias("_klen"),
    ).where(F.length("_addr") >= F.col("_klen"))
    cand = cand.withColumn("_key", F.substring("_addr", 1, F.col("_klen")))
    matched = cand.join(keys, ["_key", "_klen"], "inner")
    best = matched.groupBy("_addr").agg(
        F.min(F.struct((-F.col("_klen")).alias("neg_len"), "area_code", "prefecture", "city")).alias("b")
    )
    return best.select(
        F.col("_addr").alias(address_col),
        F.col("b.area_code").alias("area_code"),
        F.col("b.prefecture").alias("prefecture"),
        F.col("b.city").alias("city"),
    )


def with_area(df: DataFrame, raw_address_col: str, areas: DataFrame, out_address_col: str = "address_norm") -> DataFrame:
    """Add the normalized address and its area (area_code, prefecture, city) to `df`."""
    norm = df.withColumn(out_address_col, normalized_address(F.col(raw_address_col)))
    located = locate_addresses(norm, out_address_col, areas)
    return norm.join(located, out_address_col, "left")
