"""Pattern matches inside texts as spans, with Spark's own string and array functions.

A span is a struct of `start` and `end` (code points, end exclusive), the matched
text `match` and the 48 characters `before` it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoken.llm.joins import broadcast_if_small

SPAN = "array<struct<start:bigint,end:bigint,match:string,before:string>>"
TAGGED = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"
BLOCK = 256  # matches per block when positions are summed up


def none_found() -> Column:
    return F.array().cast(SPAN)


def find_spans(text: Column, pattern: str, needs: str | None = None) -> Column:
    """All leftmost, non-overlapping matches of `pattern` in `text`, in order.

    `needs` is a string that every match contains; texts without it are passed over fast.

    Positions are running sums over the gaps between matches. They are summed in
    blocks and the blocks shifted afterwards, so a text with very many matches does
    not copy a growing array once per match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    pairs = F.zip_with(gaps, found, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("length"), match.alias("match"), F.right(gap, F.lit(48)).alias("before")))

    def block(rows: Column) -> Column:
        start = F.struct(F.lit(0).cast("bigint").alias("at"), none_found().alias("spans"))
        return F.aggregate(rows, start, lambda sofar, row: F.struct(
            (sofar["at"] + row["gap"] + row["length"]).alias("at"),
            F.array_append(sofar["spans"], F.struct(
                (sofar["at"] + row["gap"]).alias("start"), (sofar["at"] + row["gap"] + row["length"]).alias("end"),
                row["match"].alias("match"), row["before"].alias("before"))).alias("spans")))

    # The pairs are bound to a lambda variable, so that they are built once.
    cut = F.transform(F.array(pairs), lambda rows: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(rows) - 1) / BLOCK).cast("int")),
        lambda i: block(F.slice(rows, i * BLOCK + 1, F.lit(BLOCK)))))[0]
    empty = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("blocks"))
    joined = F.aggregate(cut, empty, lambda sofar, part: F.struct(
        (sofar["at"] + part["at"]).alias("at"),
        F.array_append(sofar["blocks"], F.transform(part["spans"], lambda s: F.struct(
            (s["start"] + sofar["at"]).alias("start"), (s["end"] + sofar["at"]).alias("end"),
            s["match"].alias("match"), s["before"].alias("before")))).alias("blocks")))
    possible = text.rlike(pattern) if needs is None else text.contains(needs) & text.rlike(pattern)
    return F.when(possible, F.flatten(joined["blocks"])).otherwise(none_found())


def tagged(spans: Column, kind: str, rank: int) -> Column:
    """Spans as (start, rank, end, kind), the order in which span lists are written."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def merged(kinds: Sequence[Column]) -> Column:
    """One sorted list from several lists of tagged spans."""
    return F.sort_array(F.flatten(F.array(*kinds)))


def written(spans: Column) -> Column:
    """`kind:start:end` of each tagged span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each stretch that tagged spans cover replaced by its kind in brackets."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))
    cut = F.aggregate(spans, start, lambda sofar, s: F.when(s["end"] <= sofar["at"], sofar).otherwise(F.struct(
        s["end"].alias("at"),
        F.concat(sofar["parts"], F.array(
            F.substring(text, (sofar["at"] + 1).cast("int"), F.greatest(s["start"] - sofar["at"], F.lit(0)).cast("int")),
            F.when(s["start"] >= sofar["at"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise(""))).alias("parts"))))
    whole = F.transform(F.array(cut), lambda c: F.concat(
        F.array_join(c["parts"], ""), F.substring(text, (c["at"] + 1).cast("int"), F.length(text))))[0]
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def text_key(text: Column) -> Column:
    """128 bits that stand for a text, so that equal texts are worked on once."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text, F.octet_length(text)).alias("b"))


def with_found(df: DataFrame, text: Column, found: DataFrame) -> DataFrame:
    """Add `_found`, the spans that the stored rows `found` (key, spans) hold for each row's text."""
    found = broadcast_if_small(found.select(F.col("key").alias("_key"), F.col("spans").alias("_found")))
    return df.withColumn("_text_key", text_key(text)).join(found, F.col("_text_key") == F.col("_key"), "left") \
        .withColumn("_found", F.coalesce("_found", F.array().cast(TAGGED))).drop("_text_key", "_key")
