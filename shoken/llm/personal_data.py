"""Personal data by fixed patterns, and by the words that turn out to stand around it.

E-mail addresses, IP addresses, card numbers and phone numbers that patterns find
are the seeds. The words before and after a value are its contexts ("call _", "_ is my
number"), whatever separates them from it. Contexts and values score each other over this
graph until the scores settle: a context counts as much as the share of its different values
that are known identifiers, and another value somewhat less than its best context. Contexts
that end up reliable then mark identifiers that no pattern covers, such as a phone number
without a country code. These count as known from then on and lead to further contexts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoken.llm.joins import broadcast_if_small
from shoken.llm.spans import find_spans, merged, tagged, text_key, with_found, written
from shoken.sources.catalog import ensure_checkpoint_dir
from shoken.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
NEEDS = ("@", ".", None, "+")
# Each pattern may only start where a longer match could not have started earlier,
# and never gives back what it took, so long runs of one character stay linear.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTETS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
# What may be an identifier: all that the patterns find, a number of four digits or more
# with its separators, and a word with an @ or four digits.
NUMBER = r"(?<![\p{L}0-9])\(?(?=(?:[0-9][\x20()./+-]*+){4})[0-9][0-9\x20()./+-]*(?<=[0-9])"
WORD = r"(?<![^\s\"',;:=#<>()])(?=[^\s\"',;:=#<>()@]*+@|(?:[^\s\"',;:=#<>()0-9]*+[0-9]){4})[^\s\"',;<>()]+(?<=[\p{L}0-9])"
CANDIDATE = "|".join((EMAIL, CARD, IP, PHONE, NUMBER, WORD))
TELLING = r"[0-9](?:[^0-9]*+[0-9]){3}|@"
# A shorter number may be a year or an amount: it speaks for no context.
SPEAKING = r"@|[0-9](?:[^0-9]*+[0-9]){6}"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(OCTETS)
    if kind == "card":
        return F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    return F.lit(True)


def pattern_spans(text: Column) -> list[Column]:
    """Spans of each kind that the fixed patterns find, in the order of KINDS."""
    def valid(kind: str):
        return lambda s: _valid(kind, s["match"])
    return [F.filter(find_spans(text, pattern, needs), valid(kind))
            for kind, pattern, needs in zip(KINDS, (EMAIL, IP, CARD, PHONE), NEEDS)]


def _contexts(before: Column, after: Column) -> Column:
    """The contexts of a value between two stretches of text: one or two words before it, one after it, or both."""
    # Read backwards, the words before the value come first, however long the text before them is.
    words = F.split(F.reverse(F.lower(F.regexp_extract(
        F.reverse(before), r"^[^\p{L}]*+(\p{L}++(?:[^\p{L}]++\p{L}++)?)", 1))), r"[^\p{L}]++")
    last, following = F.element_at(words, -1), F.lower(F.regexp_extract(after, r"^[^\p{L}]*+(\p{L}++)", 1))
    return F.array_compact(F.array(
        F.when(last != "", F.concat(last, F.lit(" _"))),
        F.when(F.size(words) > 1, F.concat(F.array_join(words, " "), F.lit(" _"))),
        F.when(following != "", F.concat(F.lit("_ "), following)),
        F.when((last != "") & (following != ""), F.concat(last, F.lit(" _ "), following))))


def values_in_context(text: Column) -> Column:
    """Values that may be identifiers, with the words around them: (value, start, end, contexts)."""
    pieces = F.struct(find_spans(text, CANDIDATE).alias("spans"), F.split(text, CANDIDATE, -1).alias("gaps"))
    rows = F.transform(F.array(pieces), lambda p: F.transform(p["spans"], lambda s, i: F.struct(
        s["match"].alias("value"), s["start"].alias("start"), s["end"].alias("end"),
        _contexts(p["gaps"][i], p["gaps"][i + 1]).alias("contexts"))))[0]
    return F.filter(rows, lambda r: r["value"].rlike(TELLING) & (F.size(r["contexts"]) > 0))


def _possible(kind: Column, value: Column) -> Column:
    """Whether a value can be of a kind at all: only e-mail addresses have an @, only IP addresses may have letters."""
    return F.when(kind == "email", value.contains("@")).when(kind == "ip", value.rlike(r"^[0-9A-Fa-f]*[.:][0-9A-Fa-f.:]+$")) \
        .otherwise(~value.rlike(r"[@\p{L}]"))


def _seed_kind(value: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(list(zip(KINDS, (EMAIL, IP, CARD, PHONE)))):
        kind = F.when(value.rlike(f"^(?:{pattern})$") & _valid(name, value), F.lit(name)).otherwise(kind)
    return kind


def _settled_scores(links: DataFrame, sizes: DataFrame, seeds: int, damping: float, tolerance: float) -> DataFrame:
    """Scores (context, kind, trust) of the contexts with `seeds` known values of a kind, once no score changes any more."""
    known = links.where("seed is not null").groupBy("context", F.col("seed").alias("kind")).agg(
        F.count(F.lit(1)).alias("known"), F.sum("weight").alias("seeded")).where(F.col("known") >= seeds).drop("known")
    # Contexts with fewer known values cannot qualify; they leave the graph here.
    known = known.join(sizes, "context").checkpoint()
    scores = known.withColumn("trust", F.col("seeded") / (F.col("values") + 1))
    open_links = links.where("seed is null").where(F.col("value").rlike(SPEAKING)) \
        .join(broadcast_if_small(known.select("context", "kind")), "context") \
        .where(_possible(F.col("kind"), F.col("value"))).select("context", "kind", "value").checkpoint()
    change = 1.0 if open_links.take(1) else 0.0
    while change > tolerance:
        scored = open_links.join(broadcast_if_small(scores.select("context", "kind", "trust")), ["context", "kind"])
        best = scored.groupBy("value", "kind").agg(F.max(F.struct("trust", "context")).alias("best"))
        own = F.col("best.context") == F.col("context")
        # What a context gives to values that it supports best comes back to it; that part is solved at once.
        support = open_links.join(best, ["value", "kind"]).groupBy("context", "kind").agg(
            F.sum(F.when(own, 0.0).otherwise(damping * F.col("best.trust"))).alias("others"), F.count(F.when(own, 1)).alias("own"))
        trust = (F.col("seeded") + F.coalesce("others", F.lit(0.0))) / (F.col("values") + 1 - damping * F.coalesce("own", F.lit(0)))
        new = scores.withColumnRenamed("trust", "old").join(support, ["context", "kind"], "left") \
            .select("context", "kind", "seeded", "values", "old", trust.alias("trust")).checkpoint()
        change = new.agg(F.max(F.abs(F.col("trust") - F.col("old")))).first()[0]
        scores = new.drop("old")
    return scores.select("context", "kind", "trust")


def reliable_contexts(links: DataFrame, confidence: float = 0.8, seeds: int = 5, damping: float = 0.9,
                      tolerance: float = 0.001) -> DataFrame:
    """Contexts (context, kind) that announce one kind, from `links` of (context, value).

    A context needs `seeds` known values of the kind and a score of `confidence`: the summed
    scores of its different values over their number plus one. A value that a pattern knows scores 1,
    another one `damping` times its best context. The damping keeps contexts with a small share of
    known values from confirming themselves, and makes the scores settle: rounds go on until
    none changes by more than `tolerance`.

    Values that reliable contexts reveal are then known too and teach further contexts, until they
    reveal no more. Each such step away from the patterns multiplies their weight by `damping`, so that
    a chain of guesses ends by itself.
    """
    links = links.distinct().withColumn("seed", _seed_kind(F.col("value"))).withColumn("weight", F.lit(1.0)).checkpoint()
    sizes = links.groupBy("context").agg(F.count(F.lit(1)).alias("values")).checkpoint()
    reliable, weight = None, 1.0
    while True:
        scores = _settled_scores(links, sizes, seeds, damping, tolerance).where(F.col("trust") >= confidence)
        fresh = scores.groupBy("context").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"), F.max("trust").alias("trust"))
        if reliable is not None:
            fresh = fresh.join(broadcast_if_small(reliable), "context", "left_anti")
        fresh = fresh.checkpoint()
        reliable = fresh if reliable is None else reliable.unionByName(fresh).checkpoint()
        revealed = links.where("seed is null").where(F.col("value").rlike(SPEAKING)).join(broadcast_if_small(fresh), "context") \
            .where(_possible(F.col("kind"), F.col("value"))).groupBy("value") \
            .agg(F.max_by("kind", F.struct("trust", "kind")).alias("revealed")).checkpoint()
        if not revealed.take(1):
            return reliable.select("context", "kind")
        weight *= damping
        links = links.join(broadcast_if_small(revealed), "value", "left").select(
            "context", "value", F.coalesce("seed", "revealed").alias("seed"),
            F.when(F.col("revealed").isNull(), F.col("weight")).otherwise(weight).alias("weight")).checkpoint()


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """Add `email`, `ip`, `card`, `phone` (pattern spans) and `personal_data` (all tagged spans) to `df`.

    A NULL text counts as empty and has no spans. Values found by their context carry the
    kind that the context announces, unless a pattern span of that kind overlaps them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    values = df.where(F.col(text).rlike("[0-9@]")).select(text_key(body).alias("key"), F.explode(values_in_context(body)).alias("v")) \
        .select("key", "v.*").distinct().checkpoint()
    each = values.withColumn("context", F.explode("contexts")).drop("contexts")
    contexts = broadcast_if_small(reliable_contexts(each.select("context", "value")).checkpoint())
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    found = each.join(contexts, "context").where(_possible(F.col("kind"), F.col("value"))).groupBy("key").agg(
        F.collect_set(F.struct("start", rank.alias("rank"), "end", "kind")).alias("spans")).checkpoint()
    out = with_found(df.drop(*KINDS, "personal_data"), body, found)
    for kind, spans in zip(KINDS, pattern_spans(body)):
        out = out.withColumn(kind, spans)
    base = [tagged(F.col(kind), kind, i) for i, kind in enumerate(KINDS)]
    fresh = F.filter("_found", lambda s: ~F.exists(F.flatten(F.array(*base)), lambda b: (
        (b["kind"] == s["kind"]) & (b["start"] < s["end"]) & (s["start"] < b["end"]))))
    return out.withColumn("personal_data", merged([*base, fresh])).drop("_found")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern spans, and the list of all spans."""
    found = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    base = merged([tagged(F.col(kind), kind, i) for i, kind in enumerate(KINDS)])
    return found.select("doc_id", *[F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("personal_data")).alias("spans"))
