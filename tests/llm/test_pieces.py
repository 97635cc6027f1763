from __future__ import annotations

import tracemalloc
from functools import lru_cache

import sentencepiece

from shoken.llm import segmentation
from shoken.llm.pieces import UNIT, default_model, load_pieces
from shoken.llm.segmentation import NO_SECOND, KnownWords, best_segmentations, best_with_gap, decoded, document_pieces, encode
from shoken.llm.token_counts import count_tokens

TEXTS = [None, "", " ", "the", "  two  spaces ", "The\n\nb\tc\r\n", "Über 門 ▁ 😀 naïve", "x" * 30000, "the ering of " * 3000, "\n", "0 0"]


def all_ways(text, pieces):
    """Every segmentation, by plain recursion."""
    @lru_cache(None)
    def ways(at):
        if at == len(text):
            return [(0, ())]
        steps = [(len(p), s, (i,)) for p, (s, i) in pieces.scores.items() if text.startswith(p, at)]
        if text[at] not in pieces.scores:
            raw = text[at].encode()
            steps.append((1, len(raw) * pieces.byte_score, tuple(pieces.byte_ids[b] for b in raw)))
        return [(s + t, i + j) for n, s, i in steps for t, j in ways(at + n)]
    return sorted(ways(0), reverse=True)


def test_best_segmentations_equal_all_ways():
    pieces = load_pieces(default_model())
    for text in (" there", " to a", "é\x01x", " naïve", "ab"):
        want, got = all_ways(text, pieces), best_segmentations(text, pieces, 7)
        assert [s for s, _ in got] == [s for s, _ in want[:7]]
        assert best_with_gap(text, pieces)[::2] == (want[0][0], want[0][0] - want[1][0] if len(want) > 1 else NO_SECOND)
        assert {i for _, i in got} <= {i for _, i in want}


def test_known_words_stay_few_and_right(monkeypatch):
    monkeypatch.setattr(segmentation, "MOST_WORDS", 1000)
    pieces = load_pieces(default_model())
    known = KnownWords(pieces)
    for start in range(0, 3000, 300):
        words = [" the", " the", " é\x01x", "ab" * 30, *[f" word{i}" for i in range(start, start + 300)]]
        for word, i in zip(words, known.find(words)):
            ids = known.ids[known.first[i]:known.first[i] + known.count[i]]
            assert (known.score[i], tuple(ids), known.gap[i]) == best_with_gap(word, pieces)
        assert " the" in known.number and len(known.number) <= 1000
    assert len(known.find([f" more{i}" for i in range(2000)])) == 2000


def test_the_words_of_a_worker_take_little_memory():
    known = KnownWords(load_pieces(default_model()))
    tracemalloc.start()
    known.find([f" {i}" for i in range(50_000)])
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept / 50_000 * segmentation.MOST_WORDS < 80 << 20


def test_texts_are_restored_in_order_of_score(spark):
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "i int, text string, segmentations string")
    pieces, model = load_pieces(default_model()), sentencepiece.SentencePieceProcessor(model_file=default_model())
    coded = encode(df, n=4)
    for r in coded.withColumn("decoded", decoded(coded.segmentations[0]["ids"])).collect():
        assert r.decoded == (r.text or "")
        scores = [s.score for s in r.segmentations]
        assert scores == sorted(scores, reverse=True) and len({tuple(s.ids) for s in r.segmentations}) == len(scores)
        if (r.text or "").strip()[:1].isalpha() and r.text[0] != " ":  # elsewhere the library's decoder may keep the added space
            assert model.decode(list(r.segmentations[0].ids)) == r.text
        if r.text in ("the", "0 0"):
            want = all_ways(" " + r.text, pieces)[:4]
            assert [round(s / UNIT) for s in scores] == [s for s, _ in want]
    counts = {r.i: r.n_tokens for r in count_tokens(df).collect()}
    assert counts == {r.i: len(r.segmentations[0].ids) for r in coded.collect()}
    assert encode(df.limit(0)).collect() == count_tokens(df.limit(0)).collect() == []


def test_documents(spark, sf0001):
    out = document_pieces(spark, sf0001)
    assert out.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert out.where("not restored or second_score > score").isEmpty()
