from __future__ import annotations

import base64
import gzip
import hashlib
import os

from shoken.llm.warc import page_captures, read_captures, write_captures


def test_round_trip(spark, scratch_dir):
    bodies = [None, "", "a", "a", "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "\r\n", "x\r\n", "\r\n\r\n", "a", "long " * 200000, "\n"]
    rows = [(100 - i, f"http://h/{i}\r\nX: y", b, "k") for i, b in enumerate(bodies)] + [(5, None, "a", "k"), (5, "u", "other", "k")]
    df = spark.createDataFrame(rows, "page long, url string, html string, kind string")
    path = os.path.join(scratch_dir, "warc")
    write_captures(df, path, key="page", url="url", payload="html")
    got = read_captures(spark, path).collect()
    assert len(got) == len(rows)
    whole = {r.id: r.response.payload.decode() for r in got if r.response.kind == "response"}
    seen = sorted((int(r.id.split(":")[2]), whole.get(r.response.refers_to) if r.response.kind == "revisit" else r.response.payload.decode())
                  for r in got if ":5:" not in r.id)
    assert seen == sorted((k, b or "") for k, _, b, _ in rows if k != 5)
    assert all(r.response.digest == r.response.payload_digest for r in got if r.response.kind == "response")
    assert sorted(r.response.kind for r in got).count("revisit") == 4
    assert all(len(r.requests) == (2 if ":5:" in r.id else 1) for r in got)
    with gzip.open(os.path.join(path, next(f for f in os.listdir(path) if f.endswith(".gz"))), "rb") as f:
        assert f.read(8) == b"WARC/1.1"
    empty = os.path.join(scratch_dir, "empty")
    write_captures(df.limit(0), empty, key="page", url="url", payload="html")
    assert read_captures(spark, empty).collect() == []


def test_pages(spark, sf0001):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    first = {}
    for k in sorted(pages):
        first.setdefault(pages[k], k)
    want = {(k, len(b), base64.b32encode(hashlib.sha1(b).digest()).decode(), "response" if first[b] == k else "revisit",
             None if first[b] == k else first[b]) for k, b in pages.items()}
    rows = page_captures(spark, sf0001).collect()
    assert len(rows) == len(pages) and {tuple(r)[:5] for r in rows} == want
