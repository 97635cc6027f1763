from __future__ import annotations

import random
import re

from shoken.llm.near_duplicates import document_near_duplicates, duplicate_components


def expected(rows, size, percent):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    by_shingle = {}
    for i, s in sets.items():
        for g in s:
            by_shingle.setdefault(g, []).append(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in sets.items():
        for j in {j for g in s for j in by_shingle[g] if j < i}:
            both = len(s & sets[j])
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {(i, len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_equals_brute_force(spark):
    rnd = random.Random(5)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "a b"), (4, "A\tb"), (5, "a b c"), (6, "a"), (7, "b")]
    base = [f"w{rnd.randrange(5000)}" for _ in range(120)]
    for _ in range(60):  # variants of one text, many of them alike only over others
        v = list(base)
        for _ in range(rnd.randrange(1, 5)):
            v[rnd.randrange(len(v))] = f"x{rnd.randrange(9999)}"
        rows.append((len(rows), " ".join(v)))
    chain = [f"c{i}" for i in range(150)]
    rows += [(len(rows) + k, " ".join(chain[k * 4:k * 4 + 90])) for k in range(15)]
    rows += [(len(rows) + k, "same words in each of these texts") for k in range(40)]
    rows += [(len(rows), "long " * 30000 + " ".join(base))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r) for r in duplicate_components(df).collect()}
    assert got == expected(rows, 5, 80)


def test_missing_and_repeated_ids(spark):
    df = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "a b c"), (3, "a b c"), (9, "a b c")], "doc_id long, text string")
    got = sorted(map(tuple, duplicate_components(df.withColumn("component_id", df.text)).collect()), key=str)
    assert got == [(3, 1, 3, True)] * 2 + [(9, 1, 3, False)] + [(None, 1, None, True)] * 2
    assert duplicate_components(df.limit(0)).collect() == []


def test_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert {tuple(r) for r in document_near_duplicates(spark, sf001).collect()} == expected(rows, 3, 85)
