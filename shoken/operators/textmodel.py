"""Supervised text classification with MLlib, with cross-fitted (held-out) predictions.

Text is folded (NFKC) and cut into character unigrams and bigrams, which suits
Japanese text without a word segmenter; the n-grams are hashed into a sparse
count vector and a multinomial naive Bayes model is fitted.

Cross-fitting: rows are split into `folds` groups by a hash of a caller-chosen
key. Each group is predicted by a model fitted on the labelled rows of the other
groups only, so every labelled row gets a prediction that did not see its own
label. Rows sharing the key (for example equal texts) share a group and so get
the same prediction.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoken.functions.text import nfkc
from shoken.sources.catalog import ensure_checkpoint_dir


def _featurize(df: DataFrame, text: Column) -> DataFrame:
    chars = F.filter(F.split(F.lower(nfkc(text)), ""), lambda c: c != "")
    return df.withColumn("_chars", F.coalesce(chars, F.array().cast("array<string>")))


def _pipeline(num_features: int, smoothing: float) -> Pipeline:
    return Pipeline(stages=[
        NGram(n=2, inputCol="_chars", outputCol="_bigrams"),
        SQLTransformer(statement="SELECT *, concat(_chars, _bigrams) AS _grams FROM __THIS__"),
        HashingTF(inputCol="_grams", outputCol="features", numFeatures=num_features),
        NaiveBayes(featuresCol="features", labelCol="_label", weightCol="_weight", smoothing=smoothing,
                   modelType="multinomial"),
    ])


def keyword_hits(text: Column, keywords: dict[str, Sequence[str]]) -> list[Column]:
    """Per label (in `keywords` order), the number of keyword occurrences in the NFKC-folded text."""
    folded = F.lower(nfkc(text))
    hits = []
    for label in keywords:
        n = F.lit(0)
        for kw in keywords[label]:
            needle = nfkc(F.lit(kw.lower()))
            count = (F.length(folded) - F.length(F.replace(folded, needle, F.lit("")))) / F.length(needle)
            n = n + F.coalesce(count.cast("int"), F.lit(0))
        hits.append(n)
    return hits


def keyword_classify(text: Column, keywords: dict[str, Sequence[str]]) -> Column:
    """Label with the most keyword hits in the NFKC-folded text; label order breaks ties; no hit gives NULL.

    Runs as column expressions (literal substring counts), so it needs no model.
    """
    labels = list(keywords)
    hits = keyword_hits(text, keywords)
    # Pick the largest count; earlier labels win ties because the comparison is strict.
    best_label, best_n = F.lit(None).cast("string"), F.lit(0)
    for label, n in zip(labels, hits):
        take = n > best_n
        best_label = F.when(take, F.lit(label)).otherwise(best_label)
        best_n = F.when(take, n).otherwise(best_n)
    return F.when(text.isNotNull(), best_label)


def crossfit_classify(
    df: DataFrame,
    text: Column,
    label: Column,
    labels: Sequence[str],
    fold_key: Column,
    folds: int = 5,
    num_features: int = 1 << 16,
    smoothing: float = 0.5,
    lexicon: dict[str, Sequence[str]] | None = None,
    lexicon_weight: float = 2.0,
) -> DataFrame:
    """Add `predicted` (one of `labels`) to every row of `df`, predicted out of fold.

    `label` may be NULL (unlabelled rows are predicted but not trained on);
    labels outside `labels` are ignored for training. `lexicon` maps labels to
    indicative phrases; each phrase joins every fold's training set as a small
    weighted document, a prior that matters when labelled rows are few and
    fades as they grow.
    """
    label_arr = F.array(*[F.lit(x) for x in labels])
    data = _featurize(df, text)
    data = data.withColumn("_label", (F.array_position(label_arr, label) - 1).cast("double"))
    data = data.withColumn("_fold", F.pmod(F.xxhash64(fold_key), F.lit(folds))).withColumn("_weight", F.lit(1.0))
    data = data.cache()
    prior = None
    if lexicon:
        spark = df.sparkSession
        rows = [(phrase, lab) for lab, phrases in lexicon.items() if lab in labels for phrase in phrases]
        prior = _featurize(spark.createDataFrame(rows, "_text string, _lab string"), F.col("_text"))
        prior = prior.select(
            "_chars",
            (F.array_position(label_arr, F.col("_lab")) - 1).cast("double").alias("_label"),
            F.lit(lexicon_weight).alias("_weight"),
        )
    parts = []
    for k in range(folds):
        train = data.where((F.col("_fold") != k) & (F.col("_label") >= 0)).select("_chars", "_label", "_weight")
        if prior is not None:
            train = train.unionByName(prior)
        model = _pipeline(num_features, smoothing).fit(train)
        scored = model.transform(data.where(F.col("_fold") == k))
        parts.append(scored)
    out = reduce(DataFrame.unionByName, parts)
    out = out.withColumn("predicted", F.element_at(label_arr, F.col("prediction").cast("int") + 1))
    # Log posterior per label (in `labels` order), for callers that combine evidence.
    out = out.withColumn("scores", vector_to_array("rawPrediction"))
    drop = ["_chars", "_bigrams", "_grams", "features", "_label", "_fold", "_weight", "rawPrediction", "probability",
            "prediction"]
    # Materialize the predictions in the reliable checkpoint folder, then release the cached inputs.
    ensure_checkpoint_dir(df.sparkSession)
    out = out.drop(*drop).checkpoint()
    data.unpersist()
    return out


def classify_text(df: DataFrame, column: str, labels: Sequence[str], backend: str = "keywords", *,
                  keywords: dict[str, Sequence[str]] | None = None, label_column: str | None = None,
                  fold_key: str | None = None) -> DataFrame:
    """Give each text one of `labels` (or NULL) with the `keywords` backend (no training) or the
    `naive_bayes` backend (trained on `label_column`, predictions cross-fitted)."""
    if backend == "keywords":
        if not keywords:
            raise ValueError("the keywords backend needs keywords per label")
        chosen = {lab: keywords.get(lab, ()) for lab in labels}
        return df.withColumn("predicted", keyword_classify(F.col(column), chosen))
    if backend == "naive_bayes":
        if label_column is None:
            raise ValueError("the naive_bayes backend needs a label column to train on")
        key = F.col(fold_key or column)
        out = crossfit_classify(df, F.col(column), F.col(label_column), labels, key, lexicon=keywords)
        return out.drop("scores")
    raise ValueError("backend must be 'keywords' or 'naive_bayes'")
