from __future__ import annotations

import re
from itertools import permutations

from shoken.llm import filter_audit
from shoken.llm.filter_audit import audit_orders, document_filter_audit, failure_counts


def failures(rows):
    """{row number: letters of the failed filters}"""
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    out = []
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        out.append({"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                    "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                    "E": i is not None and first[text] < i})
    return out


def expected(rows, labels):
    fails, out = failures(rows), []
    for part in {lang or "" for _, _, lang in rows}:
        mine = [(f, labels.get(i, (0, 0))) for f, (i, _, lang) in zip(fails, rows) if (lang or "") == part]
        shapley, lines = dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = mine
            for step, x in enumerate(order, 1):
                gone = [d for d in left if d[0][x]]
                left = [d for d in left if not d[0][x]]
                shapley[x] += len(gone)
                lines.append((x, part, "".join(order), step, len(left), len(gone), sum(f[x] for f, _ in mine) - len(gone),
                              sum(f[x] and sum(f.values()) == 1 for f, _ in mine), sum(q == 1 for _, (q, _) in gone),
                              sum(t == 1 for _, (_, t) in gone)))
        out += [(*line[1:], shapley[line[0]]) for line in lines]
    return sorted(out)


def test_made_up_rows(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "PART", 3)
    many = " ".join(f"w{i}" for i in range(250))
    rows = [(i, t, lang) for i, (t, lang) in enumerate([
        (many, "en"), (many, "en"), (many, "de"), (many.upper(), "en"), ("a b " * 200, None), ("a b " * 200, ""), (None, None), ("", "en"),
        (many + " #", "en"), ("A", "de"), ("É" * 40 + "A", "de"), (" \t", "fr")] + [("same", "en")] * 20)]
    rows.append((None, "same", "en"))
    labels = {0: (1, 0), 1: (1, 1), 2: (None, 1), 3: (0, None), 99: (1, 1)}
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'x' as failed", "'y' as hash")
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, audit_orders(failure_counts(df, known)).collect())) == expected(rows, labels)
    assert audit_orders(failure_counts(df.limit(0), known)).collect() == []


def test_documents_equal_brute_force(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect()}
    assert sorted(map(tuple, document_filter_audit(spark, sf0001).collect())) == expected(rows, labels)
