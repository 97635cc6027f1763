from __future__ import annotations

from pyspark.sql import functions as F
from span_rules import PERSONAL, spans

from shoken.llm.personal_data import KINDS, document_personal_data, find_personal_data, reliable_contexts
from shoken.llm.spans import masked, written

# Invented identifiers, made up for these tests.
ODD = [
    None, "", "a@b.c_d@e.f.g", "a@b.c.@x.y", ".a@b", "é😀 x@y.zz 1.2.3.4.5.6.7.8", "256.1.1.1 01.002.3.255 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1111, 4111  1111 1111 1111", "41111111111111111111", "1 4111111111111111",
    "+1 (620) 555-8424 +12 +1--------- +1 23 45 67 89 0x", "+" * 50 + "1" * 12, "7" * 50000, "a" * 50000 + "@", "1.2.3.4 " * 4000,
    "a.b@" * 300 + "c.d", "1" * 14 + " " + "2" * 14,
]


def test_pattern_spans_equal_plain_search(spark, sf0001):
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for r in find_personal_data(df).select("i", *[F.size(k).alias(k) for k in KINDS], written(F.col("personal_data")).alias("w")).collect():
        counts, expected, _ = spans(texts[r.i], PERSONAL)
        assert ([r[k] for k in KINDS], r.w) == (counts, expected), (texts[r.i] or "")[:60]


def test_reliable_label_reveals_a_number_without_country_code(spark):
    texts = [f"Mobil: +49 30 555 {i:04d} bitte" for i in range(30)] + ["Mobil: 030 555 7788 danke", "Ref: 030 555 7788"]
    texts += [f"Ref: wort{i}" for i in range(9)]
    df = spark.createDataFrame([(t, "x") for t in texts], "text string, email string")
    out = find_personal_data(df).select("text", "personal_data", masked(F.col("text"), F.col("personal_data")).alias("m")).collect()
    got = {r.text: r.m for r in out}
    assert got["Mobil: 030 555 7788 danke"] == "Mobil: [phone] danke"
    assert got["Ref: 030 555 7788"] == "Ref: 030 555 7788"
    assert got["Mobil: +49 30 555 0003 bitte"] == "Mobil: [phone] bitte"
    assert find_personal_data(df.limit(0)).collect() == []


def test_words_around_known_identifiers_reveal_others_in_running_text(spark):
    # Made-up sentences and numbers.
    texts = [f"Please call +49 30 555 {i:04d} {w}" for i, w in enumerate(["today", "now", "soon", "later"] * 5)]
    texts += [f"{w} user{i}@example.com is my address" for i, w in enumerate(["so", "and", "yes", "well"] * 5)]
    new = {"You can call 0170 1234567, or write": "You can call [phone], or write", "call\n(030) 555-7788": "call\n[phone]",
           "here anna@intranet is fine": "here [email] is fine", "we sold 0170 1234567 pieces": "we sold 0170 1234567 pieces"}
    df = spark.createDataFrame([(t,) for t in [*texts, *new]], "text string")
    out = find_personal_data(df).select("text", masked(F.col("text"), F.col("personal_data")).alias("m")).collect()
    got = {r.text: r.m for r in out}
    assert {t: got[t] for t in new} == new


def test_scores_settle_before_contexts_are_chosen(spark):
    # Made-up numbers: 40 % of those after "Tel" have a country code, 10 % of those after "Order".
    links = [("tel _", f"+49 30 555 {i:04d}" if i % 5 < 2 else f"030 555 {i:04d}") for i in range(100)]
    links += [("order _", f"+49 40 555 {i:04d}" if i % 10 < 1 else f"040 555 {i:04d}") for i in range(100)]
    found = reliable_contexts(spark.createDataFrame(links, "context string, value string")).collect()
    assert [tuple(r) for r in found] == [("tel _", "phone")]


def test_revealed_identifiers_teach_further_contexts(spark):
    # Made-up numbers. No number after "Rufnummer" has a country code; twelve of them also stand after "call".
    texts = [f"please call +49 30 555 {i:04d}" for i in range(40)]
    texts += [f"{w} 030 777 {i:04d}" for w in ("please call", "Rufnummer") for i in range(12)]
    texts += [f"Lager 030 777 {i:04d}" for i in range(3)] + [f"Lager 040 111 {i:04d}" for i in range(12)]
    new = {"Rufnummer 0170 1234567": "Rufnummer [phone]", "Lager 0170 7654321": "Lager 0170 7654321", "Rufnummer": "Rufnummer"}
    df = spark.createDataFrame([(t,) for t in [*texts, *new]], "text string")
    out = find_personal_data(df).select("text", masked(F.col("text"), F.col("personal_data")).alias("m")).collect()
    got = {r.text: r.m for r in out}
    assert {t: got[t] for t in new} == new


def test_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = document_personal_data(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        counts, _, digest = spans(texts[r.doc_id], PERSONAL)
        assert ([r.n_email, r.n_ip, r.n_card, r.n_phone], r.base_sha256) == (counts, digest)
