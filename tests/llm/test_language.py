from __future__ import annotations

from shoken.llm.language import document_languages, learn_languages, predict_language

SAYINGS = {
    "en": "the weather is nice today and we are going to the river with the children",
    "de": "das Wetter ist heute schön und wir gehen mit den Kindern an den Fluss",
    "fr": "il fait beau aujourd'hui et nous allons à la rivière avec les enfants",
}


def test_odd_texts_and_many_languages(spark):
    rows = [(lang, f"{text} {i}") for lang, text in SAYINGS.items() for i in range(5)]
    rows += [(f"x{i:02d}", " ".join(chr(0x4E00 + i * 40 + k) * 3 for k in range(30)) + f" {j}") for i in range(70) for j in range(3)]
    rows += [(None, "the the the"), ("en", None)]
    known = learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert len(known.languages) == 73
    texts = [(None, "und"), ("", "und"), ("12 !?", "und"), ("THE WEATHER IS NICE", "en"), ("wir gehen heute", "de"), ("avec les enfants", "fr"),
             ("a", None), (SAYINGS["fr"] * 3000, "fr"), (chr(0x4E00 + 69 * 40) * 3, "x69")]
    df = spark.createDataFrame([(t, w, "s") for t, w in texts], "text string, want string, score string").coalesce(1)
    out = predict_language(df, known).collect()
    assert len(out) == len(texts)
    for r in out:
        assert r.want in (None, r.lang_pred) and 0 <= r.score <= 1
    assert predict_language(df.limit(0), known).collect() == []
    none = learn_languages(df.select("text", "want").limit(0), lang="want")
    assert {r.lang_pred for r in predict_language(df, none).collect()} == {"und"}


def test_copies_of_a_text_teach_nothing_more(spark):
    rows = [(lang, f"{text} {i}") for lang, text in SAYINGS.items() for i in range(4)] + [("en", "quite another saying")]
    once, often = (learn_languages(spark.createDataFrame(x, "lang string, text string")) for x in (rows, rows + rows[-1:] * 50))
    assert once.languages == often.languages and (once.slots == often.slots).all()


def test_held_out_accuracy(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_languages(spark, sf001).collect()
    assert len(rows) == len(truth)
    judged = [r for r in rows if r.held_out and truth[r.doc_id] and r.lang_pred != "und"]
    assert len(judged) > 100
    assert sum(r.lang_pred == truth[r.doc_id] for r in judged) >= 0.97 * len(judged)
