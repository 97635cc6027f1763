from __future__ import annotations

import re
from collections import Counter

from shoken.llm.quality_rules import apply_host_verdicts, document_quality, keep_good_texts, measure_texts

SPACE = re.compile(r"[^ \t-\r]+")


def expected(text):
    text = text or ""
    w = SPACE.findall(text)
    grams = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    n = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if n[g] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if SPACE.search(x)]
    base = len(w) < 50 or 100 * len(covered) > 50 * len(w)
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), base)


def test_measures_equal_brute_force(spark, sf0001):
    odd = [None, "", " \n\t", "a", "a a a a", "x y z\nx y z\n\n", "é b c é b c", "a b c " * 5000, "#*$%&|<>\r\n#", "w\n" * 300]
    docs = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    texts = odd + docs
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumnRenamed("i", "n_words_before")
    for r in measure_texts(df).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == expected(texts[r.n_words_before]), texts[r.n_words_before][:50]


def test_hosts_need_evidence(spark):
    rows = [("bad", True)] * 60 + [("good", False)] * 200 + [("good", True)] * 5 + [("tiny", True)] + [(None, True), (None, False)]
    rows += [("bad", False)] + [(f"h{i}", False) for i in range(40)]
    df = spark.createDataFrame(rows, "source string, base_failed boolean")
    out = apply_host_verdicts(df).collect()
    assert len(out) == len(rows)
    assert not any(r.kept for r in out if r.source == "bad")
    assert all(r.kept != r.base_failed for r in out if r.source != "bad")
    assert next(r for r in out if r.source == "tiny").host_rate < 0.8
    assert apply_host_verdicts(df.limit(0)).collect() == []


def test_documents(spark, sf0001):
    out = document_quality(spark, sf0001)
    assert out.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert out.where("kept and base_failed").isEmpty()


def test_filter_on_a_rule_over_long_texts(spark):
    long = " ".join(f"w{i}" for i in range(5000))
    df = spark.createDataFrame([(1, long, "a"), (2, "x y z " * 1700, "a"), (3, None, None)], "i int, text string, source string")
    assert [r.i for r in measure_texts(df).where("not base_failed").collect()] == [1]
    assert [r.n_words for r in measure_texts(df).where("base_failed").orderBy("i").collect()] == [5100, 0]
    assert [r.i for r in keep_good_texts(df).collect()] == [1]


def test_good_texts_are_those_with_a_good_verdict(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumnRenamed("lang", "rejected")
    kept = {r.doc_id for r in document_quality(spark, sf0001).where("kept").collect()}
    out = keep_good_texts(docs)
    assert out.columns == docs.columns
    assert {r.doc_id for r in out.collect()} == kept
