"""Quality rules with a verdict per host.

Each text is measured and held against two rules. The failures are then counted
per host, and each host's failure rate is shrunk towards the rate of all hosts with
a beta prior fitted to them: a host with few pages needs more than a bad page or
two to be rejected. The verdict on a host is joined back to its documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoken.llm.joins import broadcast_if_small
from shoken.sources.catalog import ensure_checkpoint_dir
from shoken.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(grams: Column) -> Column:
    """Words covered by three-word windows that occur more than once; `grams` is sorted by window, then place."""
    places = F.array_sort(F.filter(F.transform(grams, lambda g, i: F.when(
        (g["gram"] == F.get(grams, i - 1)["gram"]) | (g["gram"] == F.get(grams, i + 1)["gram"]), g["place"])),
        lambda p: p.isNotNull()))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("bigint").alias("words"))
    return F.aggregate(places, start, lambda sofar, p: F.struct(
        p.alias("last"), (sofar["words"] + F.least(F.lit(3), p - sofar["last"])).alias("words")), lambda s: s["words"])


def _count_repeated(words: Column) -> Column:
    grams = F.when(F.size(words) >= 3, F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))).otherwise(F.array().cast("array<bigint>"))

    def count(g: Column) -> Column:
        ordered = F.sort_array(F.transform(g, lambda gram, i: F.struct(gram.alias("gram"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(g)) < F.size(g), _bind(ordered, _repeated_words)).otherwise(F.lit(0).cast("bigint"))

    return _bind(grams, count)


def _failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def text_fails(text: Column) -> Column:
    """Whether a text fails a rule: fewer than 50 words, or more than half of them in repeated windows."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")
    return _bind(words, lambda w: _failed(F.size(w), _count_repeated(w)))


def measure_texts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the five measures and `base_failed`; a NULL text has no words.

    Words are runs without white space. `n_repeat_words` counts the words that lie in
    a window of three words found twice or more in the text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measures(w: Column) -> Column:
        return _bind(_count_repeated(w), lambda repeated: F.struct(
            F.size(w).cast("bigint").alias("n_words"), F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            repeated.alias("n_repeat_words"), _failed(F.size(w), repeated).alias("base_failed")))

    # One expression holds all measures: a filter on one of them, which Spark moves down to the scan, copies it once.
    all_of_them = _bind(F.filter(F.split(body, SPACE), lambda w: w != ""), measures)
    names = (*MEASURES, "base_failed")
    rest = F.struct(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in names])
    return df.select(rest.alias("row"), all_of_them.alias("measures")).select("row.*", "measures.*")


def judge_hosts(hosts: DataFrame, reject_rate: float = 0.8) -> DataFrame:
    """Add the shrunk failure `rate` and `rejected` to rows of (host, pages, failures).

    The prior is a beta distribution with the mean and variance of the hosts' rates
    (method of moments), less the variance that chance alone gives. If hosts differ by
    no more than chance, the prior is as strong as all pages together, and if all
    pages or none failed, every host keeps that rate.
    """
    rate = F.col("failures") / F.col("pages")
    m = hosts.agg(F.sum("failures").alias("f"), F.sum("pages").alias("n"), F.count(F.lit(1)).alias("k"),
                  F.sum(rate * rate * F.col("pages")).alias("sq")).select(
        F.col("n"), (F.col("f") / F.col("n")).alias("mean"), (F.col("k") / F.col("n")).alias("noise"), F.col("sq"))
    mean = F.col("mean")
    # Page-weighted variance between hosts, corrected for binomial noise.
    between = (F.col("sq") / F.col("n") - mean * mean - mean * (1 - mean) * F.col("noise")) / F.greatest(1 - F.col("noise"), F.lit(1e-9))
    strength = F.when(between <= 0, F.col("n")).otherwise(F.greatest(F.least(mean * (1 - mean) / between - 1, F.col("n")), F.lit(1.0)))
    prior = m.select(mean.alias("_mean"), strength.alias("_strength")).first()
    if prior is None or prior["_mean"] is None:
        return hosts.withColumn("rate", F.lit(0.0)).withColumn("rejected", F.lit(False))
    shrunk = (F.col("failures") + prior["_mean"] * prior["_strength"]) / (F.col("pages") + prior["_strength"])
    return hosts.withColumn("rate", shrunk).withColumn("rejected", shrunk > reject_rate)


def host_verdicts(judged: DataFrame, host: str = "source", reject_rate: float = 0.8) -> DataFrame:
    """One row (host, rate, rejected) for each host of rows with `base_failed`."""
    counts = judged.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("pages"), F.sum(F.col("base_failed").cast("bigint")).alias("failures")).checkpoint()
    return broadcast_if_small(judge_hosts(counts, reject_rate).select("host", "rate", "rejected"))


def apply_host_verdicts(measured: DataFrame, host: str = "source", reject_rate: float = 0.8) -> DataFrame:
    """Add `host_rate` and `kept` to measured rows: kept if neither the row nor its host fails.

    Rows without a host (NULL) are judged alone.
    """
    verdicts = host_verdicts(measured, host, reject_rate)
    rows = measured.drop("host_rate", "kept")
    kept = ~rows["base_failed"] & ~F.coalesce(verdicts["rejected"], F.lit(False))
    return rows.join(verdicts, rows[host] == verdicts["host"], "left").select(
        *[rows[f"`{c}`"] for c in rows.columns], verdicts["rate"].alias("host_rate"), kept.alias("kept"))


def keep_good_texts(df: DataFrame, text: str = "text", host: str = "source", reject_rate: float = 0.8) -> DataFrame:
    """The rows of `df`, unchanged, that pass the rules and whose host is not rejected.

    Texts are read twice, first to count the failures of each host, so no text is stored or shuffled.
    """
    failures = df.select(F.col(host).alias("host"), text_fails(F.col(text)).alias("base_failed"))
    bad = host_verdicts(failures, "host", reject_rate).where("rejected")
    good = df.where(~text_fails(F.col(text)))
    return good.join(bad, good[host] == bad["host"], "left_anti")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures, rule result, host rate and final verdict of every document; `source` is the host."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    measured = measure_texts(docs).drop("text").checkpoint()
    return apply_host_verdicts(measured).select("doc_id", *MEASURES, "base_failed", "kept", "source", "host_rate")
