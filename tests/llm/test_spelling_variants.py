from __future__ import annotations

import re
from collections import Counter

import pytest

from shoken.llm import spelling_variants as sv


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | \
        {a + c + b[1:] for a, b in cuts if b for c in letters} - {word}


def is_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    return a != b and any(a[:i] == b[:i] and b[i + 1:] == a[i + (len(a) == len(b)):] for i in range(len(b)))


def expected(texts):
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if k > 1 and len(w) >= 7}
    letters = {c for w in n for c in w}
    long = [w for w in n if len(w) > 50]
    found = {w: edits(w, letters) & n.keys() - {w} if len(w) < 50 else {x for x in long if abs(len(x) - len(w)) < 2 and is_edit(x, w)} for w in n}
    near = {w: sorted(found[w], key=lambda x: (-n[x], x)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= 10 * n[w] else None for w in n}
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(out, key=str)


# Made-up words and mistakes.
ODD = ["Strasse " * 300 + "Strase strasser " * 5 + "STRASEE strass " * 2, None, "", "à" * 30_000 + " " + "à" * 29_999, "à" * 29_999 + " " + "à" * 30_000,
       "recieve receive receive recieve receiver×receiver Éclaire éclaire Éclaire éclaire", "abcdefg bacdefg " * 2, "aaaaaaa aaaaaaaa aaaaaaab " * 2,
       "counter " * 2000 + "countr counterr countter " * 20 + "cunterr counttter " * 2]


@pytest.mark.parametrize("part", [2048, 3])
def test_equals_brute_force(spark, sf0001, monkeypatch, part):
    monkeypatch.setattr(sv, "PART", part)
    monkeypatch.setattr(sv, "CELLS", 1000 if part == 3 else sv.CELLS)
    texts = ODD + ([r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()] if part > 3 else ODD[5:])
    df = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    assert sorted(map(tuple, sv.spelling_variants(df).collect()), key=str) == expected(texts)


def test_no_words(spark):
    assert sv.spelling_variants(spark.createDataFrame([(None,), ("",), ("short words",)], "text string")).collect() == []
