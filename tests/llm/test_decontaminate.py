from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa

from shoken.llm.arrow_text import Words
from shoken.llm.decontaminate import IS_WORD, WindowSet, document_contamination, find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    w = words(text)
    hit, found = set(), set()
    for name, item in items:
        v = words(item)
        n = min(10, len(v))
        for k in range(len(v) - n + 1 if v and name is not None else 0):
            for i in range(len(w) - n + 1):
                if w[i:i + n] == v[k:k + n]:
                    hit.update(range(i, i + n))
                    found.add(str(name))
    return len(w), sorted(hit), sorted(found)


def test_equals_brute_force(spark):
    long = " ".join(f"w{i}" for i in range(25))
    items = [(1, long), (10, "Two WORDS"), (2, "one"), (3, ""), (4, None), (None, "zzz"), (5, "é à é à é à é à é à é à"), (1, long),
             (6, "x " * 12), (7, "w3 w4 w5 w6 w7 w8 w9 w10 w11 w12")]
    texts = [None, "", "one", "two, words!two words", "words two", "zzz", long, long[:40], "a " * 300 + long.upper() + " b" * 900,
             "w9 w10 w11 w12 w13 w14 w15 w16 w17", "w9 w10 w11 w12 w13 w14 w15 w16 w17 w18", "x " * 2000, "é à é à é à é à é à é", "é à é à é à é à é",
             " ".join(f"w{i % 25}" for i in range(700)), "two", "words"]
    df = spark.createDataFrame(list(enumerate(texts)), "items int, text string").withColumnRenamed("items", "i").coalesce(1)
    bench = spark.createDataFrame(items, "item_id int, text string")
    for block in (1 << 20, 20):
        for r in find_benchmark_passages(df, bench, block_bytes=block).collect():
            runs = r.hit_runs
            hit = sorted({x for a, b in zip(runs[::2], runs[1::2]) for x in range(a, b)})
            assert (r.n_words, hit, r["items"]) == expected(texts[r.i], items), (r.i, block)
            assert sum(runs[1::2]) - sum(runs[::2]) == len(hit)
    assert all(r["items"] == [] for r in find_benchmark_passages(df, bench.limit(0)).collect())
    assert find_benchmark_passages(df.limit(0), bench).collect() == []


def test_words_with_equal_hashes_are_told_apart():
    text, item = (Words(pa.array([t], pa.large_string()), IS_WORD) for t in ("one two six", "one six two three"))
    assert text.equal(np.array([0, 1, 1, 2, 2]), item, np.array([0, 1, 2, 1, 3])).tolist() == [True, False, True, True, False]
    item.hash[:] = text.hash[0]  # as if all words had the same hash
    text.hash[:] = text.hash[0]
    end, _ = WindowSet(item, np.array([0, 1, 2]), 2, np.array([0, 0, 0])).find(text)
    assert end.tolist() == []


def test_documents(spark, sf0001):
    items = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = document_contamination(spark, sf0001).collect()
    assert len(rows) == len(texts)
    hits = [r for r in rows if r.contaminated]
    assert hits
    for r in hits + rows[:15]:
        n, hit, found = expected(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (n, len(hit), len(found), hashlib.sha256(",".join(found).encode()).hexdigest())
