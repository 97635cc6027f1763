from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoken.llm import exact_duplicates as dup
from shoken.llm.fuse_filter import build


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 1000, 60_000])
def test_filters_know_their_own_numbers_and_few_others(n):
    random = np.random.default_rng(n)
    own, others = random.integers(0, 1 << 63, n, dtype=np.uint64), random.integers(0, 1 << 63, 50_000, dtype=np.uint64)
    made = build(np.concatenate([own, own]))
    assert made.may_contain(own).all()
    assert made.may_contain(others).mean() < 0.01
    assert n < 1000 or len(made.table) < 1.5 * n


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    out = []
    for i, text in rows:
        ids = groups[text or ""]
        keep = max((x for x in ids if x is not None), default=None)
        out.append((i, keep, len(ids), i == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=str)


def test_batch_against_snapshot_equals_brute_force(spark, scratch_dir):
    old = [(1, "a"), (2, "a"), (3, None), (4, "é"), (5, "only old"), (6, "x" * 100_000), (60, "kept from before"), (7, "a ")]
    new = [(10, "a"), (11, ""), (12, "x" * 100_000), (13, "new twice"), (14, "new twice"), (15, "only new"), (8, "kept from before"),
           (None, "a"), (None, "no id"), (16, "A")]
    old_df = spark.createDataFrame(old, "doc_id long, text string").withColumn("digest", F.lit("another column"))
    new_df = spark.createDataFrame(new, "doc_id long, text string").withColumn("rows", F.lit(0))
    got = dup.exact_duplicates(old_df, new_df, os.path.join(scratch_dir, "a")).collect()
    assert sorted(map(tuple, got), key=str) == expected(old + new)
    for i, (a, b) in enumerate([(old_df, new_df.limit(0)), (old_df.limit(0), new_df), (old_df.limit(0), new_df.limit(0))]):
        want = expected([*(old if i == 0 else []), *(new if i == 1 else [])])
        assert sorted(map(tuple, dup.exact_duplicates(a, b, os.path.join(scratch_dir, f"b{i}")).collect()), key=str) == want


def test_equal_digests_with_other_bytes_are_told_apart(spark):
    pairs = spark.createDataFrame([(b"1", 1, 2), (b"2", 3, 4)], "digest binary, old_id long, new_id long")
    old = spark.createDataFrame([(1, "same"), (3, "one")], "id long, text string")
    new = spark.createDataFrame([(2, "same"), (4, "other")], "id long, text string")
    assert [r.old_id for r in dup.equal_bytes(pairs, old, new).collect()] == [1]


def test_many_buckets_and_parts(spark, sf0001, monkeypatch):
    monkeypatch.setattr(dup, "BUCKET", 20)
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, dup.document_exact_duplicates(spark, sf0001).collect()), key=str) == expected(rows)
