"""Jobs without reference SQL checked against brute-force answers computed in the test."""

from __future__ import annotations

import math
import re
import unicodedata

from pyspark.sql import functions as F

from shoken.plans import common, identity, sketches
from shoken.sources.tables import Sources

R = 6371008.8


def _dist(a, b, c, d):
    if None in (a, b, c, d):
        return None
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return math.floor(2 * R * math.asin(math.sqrt(min(1.0, h))) + 0.5)


def _member_area(src):
    areas = [(r.area_code, r.prefecture + r.city, r.lat, r.lon) for r in src.areas.collect()]
    best = {}
    for m in src.members.select("member_id", "address").collect():
        if m.address is None:
            continue
        a = re.sub(r"\s+", "", unicodedata.normalize("NFKC", m.address))
        hits = [x for x in areas if a.startswith(x[1])]
        if not hits:
            continue
        code = min(hits, key=lambda x: (-len(x[1]), x[0]))[0]
        best[m.member_id] = min(best.get(m.member_id, code), code)
    return best, {a[0]: a for a in areas}


def test_duplicate_clusters(spark, sf001):
    src = Sources(spark, sf001)
    facts = identity.member_contacts(src.members, src.member_changes).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for f in facts:
        a, b = find(("m", f.member_id)), find(("c", f.contact))
        if a != b:
            parent[a] = b
    groups = {}
    for f in facts:
        groups.setdefault(find(("m", f.member_id)), set()).add(f.member_id)
    expected = {m: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for m in g}
    got = {r.member_id: (r.cluster_id, r.cluster_size) for r in identity.member_duplicate_clusters(spark, sf001).collect()}
    assert got == expected


def test_sketch_bounds(spark, sf001):
    src = Sources(spark, sf001)
    vr = sketches.arrival_valid_receipts(src.receipts, src.stores).where("member_id is not null")
    exact = {(r.store_id, r.month): r.n for r in vr.groupBy("store_id", F.trunc("sold_at", "month").alias("month")).agg(F.countDistinct("member_id").alias("n")).collect()}
    approx = {(r.store_id, r.month): r.approx_members for r in sketches.approx_distinct_members_monthly(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (3 if n < 60 else 0.05 * n), (k, n, approx[k])

    vr = common.valid_receipts(src.receipts, src.stores)
    amounts = {}
    for r in vr.select("store_id", "amount").collect():
        amounts.setdefault(r.store_id, []).append(r.amount)
    for r in sketches.approx_ticket_quantiles(spark, sf001).collect():
        xs = sorted(amounts[r.store_id])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            k = math.ceil(q * n)
            lo, hi = xs.index(v) + 1, n - xs[::-1].index(v)
            tol = max(1, 0.01 * n)
            assert lo - tol <= k <= hi + tol
