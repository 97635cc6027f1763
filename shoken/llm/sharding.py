"""Balanced shards by histogram sort.

Rows are ordered by a key. The splitters between ranges are found by counting:
each round sums the exact bytes below evenly spaced candidate boundaries, keeps
only the gap between two candidates in which a splitter must lie, and probes that
gap more finely, until every splitter is within its tolerance. Only then do the
rows move, in a single exchange.

The order has two 64-bit words: the key itself and a hash of the row. One key
value that holds a third of all rows is therefore split between shards like any
other range. Rows equal in every column stay side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoken.sources.catalog import ensure_checkpoint_dir
from shoken.sources.tables import read_table

WORD = 64
TOP_BIT = 1 << (WORD - 1)
PROBE_BITS = 6  # one round places 2^6 candidates in each open gap


def _signed(bits: int) -> int:
    """64 unsigned bits as the signed long that Spark stores."""
    return bits - (1 << WORD) if bits >= TOP_BIT else bits


@dataclass
class Splitter:
    """A boundary: the bytes wanted below it, the gap that holds it, and what lies below that gap.

    `words` are the two unsigned 64-bit words of the position; only their leading
    bits are known while the search goes on.
    """

    target: float
    tolerance: float
    words: list[int]
    bytes_below: int = 0
    rows_below: int = 0
    done: bool = False


def _refine(points: DataFrame, splitters: list[Splitter], word: int, depth: int) -> None:
    """Search one word of the position from bit `depth` down, all splitters at once."""
    column = F.col(("high", "low")[word])
    while depth < WORD:
        still = [s for s in splitters if not s.done]
        if not still:
            return
        bits = min(PROBE_BITS, WORD - depth)
        rest = WORD - depth - bits
        gap = F.shiftrightunsigned(column, WORD - depth) if depth else F.lit(0).cast("long")
        outer = F.col("high") if word else F.lit(0).cast("long")
        rows = points.where(gap.isin(list({_signed(s.words[word] >> (WORD - depth)) for s in still})))
        if word:
            rows = rows.where(outer.isin(list({_signed(s.words[0]) for s in still})))
        step = F.shiftrightunsigned(column, rest).bitwiseAND(F.lit((1 << bits) - 1))
        sums = rows.groupBy(outer.alias("outer"), gap.alias("gap"), step.alias("step")).agg(
            F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        counts: dict[tuple[int, int], list] = {}
        for r in sums.collect():  # at most 2^PROBE_BITS rows for each splitter's gap
            counts.setdefault((r.outer, r.gap), []).append((r.step, r.bytes, r.rows))
        for s in still:
            inside = counts[_signed(s.words[0]) if word else 0, _signed(s.words[word] >> (WORD - depth))]
            for at, size, n in sorted(inside):
                if s.bytes_below + size > s.target:
                    break
                s.bytes_below, s.rows_below = s.bytes_below + size, s.rows_below + n
            s.words[word] += at << rest
            s.done = s.target - s.bytes_below <= s.tolerance
            after = s.words[word] + (1 << rest)
            if not s.done and s.bytes_below + size - s.target <= s.tolerance and after < 1 << WORD:
                s.words[word], s.done = after, True
                s.bytes_below, s.rows_below = s.bytes_below + size, s.rows_below + n
        depth += bits


def _range_of(position: Column, cuts: list[tuple[int, int]]) -> Column:
    """How many of the sorted cuts lie at or below the position: a binary search in a constant array."""
    steps = max(1, len(cuts).bit_length())
    known = [F.struct(F.lit(a).cast("long").alias("high"), F.lit(b).cast("long").alias("low")) for a, b in cuts]
    padded = F.array(*known, *[F.lit(None)] * ((1 << steps) - len(known)))
    jumps = F.array(*[F.lit(1 << i) for i in reversed(range(steps))])
    return F.aggregate(jumps, F.lit(0), lambda at, jump: at + F.when(
        F.element_at(padded, at + jump) <= position, jump).otherwise(0))


def histogram_shards(df: DataFrame, key: str, size: str, shards: int, *, tolerance: float = 0.0005) -> DataFrame:
    """Add `shard` (0 to shards - 1, ranges of `key` in order) and `slot` (gapless from 0 in each shard).

    The bytes below each shard boundary are within `tolerance` of a shard's equal
    share, or within one row if that is larger. Each shard is sorted as several
    ranges, as many as the session has shuffle partitions, so no task handles a whole
    shard. `key` is an integer column; NULL keys come first. A NULL or negative size
    counts as 0; if no row has a size, rows are balanced. An empty table gives no rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    rows = df.drop("shard", "slot")
    key_word = F.coalesce(F.col(key).cast("long"), F.lit(-TOP_BIT))
    position = F.struct(key_word.alias("high"), F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]).alias("low"))
    flip = F.lit(-TOP_BIT)  # turns signed order into the order of unsigned bits
    points = rows.select(position.alias("at"), F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0)).alias("bytes")) \
        .select(F.col("at.high").bitwiseXOR(flip).alias("high"), F.col("at.low").bitwiseXOR(flip).alias("low"), "bytes").checkpoint()
    signed_key = F.col("high").bitwiseXOR(flip)
    total, count, least, most = points.agg(F.sum("bytes"), F.count(F.lit(1)), F.min(signed_key), F.max(signed_key)).first()
    if count and not total:
        points, total = points.withColumn("bytes", F.lit(1)), count

    each = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    share = (total or 0) / (shards * each)
    splitters = []
    if count:
        least, most = least + TOP_BIT, most + TOP_BIT
        shared = WORD - (least ^ most).bit_length()
        start = least >> (WORD - shared) << (WORD - shared)
        splitters = [Splitter(share * i, share * (tolerance * each if i % each == 0 else 0.05), [start, 0])
                     for i in range(1, shards * each)]
        _refine(points, splitters, 0, shared)
        _refine(points, splitters, 1, 0)
        splitters.sort(key=lambda s: s.words)
    before = [0, *[s.rows_below for s in splitters]]
    offsets = F.array(*[F.lit(n - before[i - i % each]).cast("long") for i, n in enumerate(before)])
    cuts = [(_signed(s.words[0] ^ TOP_BIT), _signed(s.words[1] ^ TOP_BIT)) for s in splitters]
    dealt = rows.withColumn("_position", position).withColumn("_range", _range_of(F.col("_position"), cuts)) \
        .repartitionById(shards * each, "_range")
    place = F.row_number().over(Window.partitionBy("_range").orderBy("_position"))
    return dealt.withColumn("shard", F.floor(F.col("_range") / each).cast("int")) \
        .withColumn("slot", place - 1 + F.element_at(offsets, F.col("_range") + 1)).drop("_position", "_range")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, in order of doc_id.

    Size is the text's UTF-8 bytes plus 1; `text_crc32` lets a reader verify a shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return histogram_shards(sized, "doc_id", "size", 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
