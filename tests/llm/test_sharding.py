from __future__ import annotations

from collections import defaultdict

from shoken.llm.sharding import histogram_shards, shard_documents


def _check(rows, shards, most_off):
    by = defaultdict(list)
    for r in rows:
        by[r.shard].append(r)
    assert set(by) <= set(range(shards))
    for part in by.values():
        assert sorted(r.slot for r in part) == list(range(len(part)))
    sizes = [sum(max(r.size or 0, 0) for r in by[i]) for i in range(shards)]
    assert max(sizes) - min(sizes) <= most_off, sizes


def test_one_key_with_most_rows_is_split(spark):
    rows = [(7 if i % 3 else i, i, 10 + i % 5) for i in range(3000)] + [(None, -1, None), (-5, -2, 3)]
    out = histogram_shards(spark.createDataFrame(rows, "k long, id long, size long"), "k", "size", 4).collect()
    assert sorted(r.id for r in out) == sorted(r[1] for r in rows)
    _check(out, 4, 60)
    assert next(r for r in out if r.k is None).shard == 0
    by_key = sorted((r.k if r.k is not None else -9, r.shard) for r in out)
    assert [s for _, s in by_key] == sorted(s for _, s in by_key)


def test_empty_unsized_repeated_and_clashing(spark):
    schema = "k long, size long, shard string"
    assert histogram_shards(spark.createDataFrame([], schema), "k", "size", 4).collect() == []
    out = histogram_shards(spark.createDataFrame([(i, None, "x") for i in range(80)], schema), "k", "size", 4).collect()
    _check(out, 4, 0)
    assert all(sum(r.shard == s for r in out) == 20 for s in range(4))
    same = histogram_shards(spark.createDataFrame([(1, 5, "x")] * 9, schema), "k", "size", 3).collect()
    assert len(same) == 9 and len({r.shard for r in same}) == 1
    _check(same, 3, 45)


def test_documents(spark, sf001):
    rows = shard_documents(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    _check(rows, 8, 2 * max(r.size for r in rows))
