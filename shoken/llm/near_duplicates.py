"""Near-duplicate documents by min-max hashing of word shingles.

Each text is a set of word shingles. Under each of 64 hash functions both the smallest
and the largest value of the set are kept, so one evaluation gives two samples of the
set. Four samples make a band, and texts that agree in a band are candidates. Texts at
a similarity of 0.8 miss all 32 bands about once in twenty million pairs.

Candidates are confirmed on their full sets, yet no group is expanded into all pairs.
In each round the members of a band are compared with a few pivots, first those that
share large bands most often, which lie in the middle of their group. Confirmed links
join texts into components. Further pivots come only from outside a band's largest
component, and a band is finished once all members outside it have been pivots: of two members
in different components, one has then been compared with the other.

Large groups hold many texts that differ by slightly too much. Every text therefore
carries the parity of its shingle counts in 512 hash buckets. Each shingle that only one
of two texts has changes one parity, so texts whose parities differ in too many buckets
cannot be alike, and the join leaves them out before any text is read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField

from shoken.llm.arrow_text import WHITE, Words, add_columns, mix
from shoken.llm.joins import broadcast_if_small, join_groups
from shoken.operators.graph import connected_components, in_few_tasks
from shoken.sources.catalog import ensure_checkpoint_dir
from shoken.sources.tables import read_table

HASHES = 64
BAND = 4
PARITIES = 8  # numbers of 64 bits
PART = 256  # members of a band that are compared in one place
ROWS_PER_TASK = 10_000  # members of all bands
IS_WORD = np.ones(256, dtype=bool)
IS_WORD[list(WHITE)] = False
_random = np.random.default_rng(11)
FACTORS = _random.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MASKS = _random.integers(0, 1 << 63, HASHES, dtype=np.uint64)


class ShingleSets:
    """Distinct shingle hashes of each text, sorted: those of text i are first[i] to first[i + 1]."""

    def __init__(self, column: pa.Array, size: int):
        words = Words(column, IS_WORD)
        n = np.diff(words.first)
        count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
        text = np.repeat(np.arange(words.texts), count)
        start = words.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        length = np.minimum(n, size)[text]
        shingle = length.astype(np.uint64)
        for i in range(size):
            inside = length > i
            following = words.hash[np.where(inside, start + i, 0)] if len(words.hash) else shingle
            shingle = np.where(inside, mix(shingle * np.uint64(5) + following), shingle)
        order = np.lexsort((shingle, text))
        text, shingle = text[order], shingle[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
        self.text, self.hash = text[new], shingle[new]
        self.first = np.searchsorted(self.text, np.arange(words.texts + 1))
        self.size = np.diff(self.first)


def _sketch(size: int):
    def compute(column: pa.Array) -> list[pa.Array]:
        sets = ShingleSets(column, size)
        full = np.flatnonzero(sets.size)
        at = sets.first[full]
        ends = np.zeros((len(full), 2, HASHES), dtype=np.uint64)
        prints = np.zeros((2, len(column)), dtype=np.uint64)
        if len(full):
            for i in range(HASHES):
                value = (sets.hash ^ MASKS[i]) * FACTORS[i]
                ends[:, 0, i] = np.minimum.reduceat(value, at)
                ends[:, 1, i] = np.maximum.reduceat(value, at)
            prints[0, full] = np.add.reduceat(mix(sets.hash), at)
            prints[1, full] = np.add.reduceat(mix(sets.hash ^ MASKS[0]), at)
        parity = np.zeros((len(column), PARITIES), dtype=np.uint64)
        bucket = mix(sets.hash ^ MASKS[1])
        np.bitwise_xor.at(parity, (sets.text, (bucket >> np.uint64(6)) % np.uint64(PARITIES)), np.uint64(1) << (bucket & np.uint64(63)))
        samples = ends.reshape(len(full), -1, BAND)
        bands = np.tile(np.arange(samples.shape[1], dtype=np.uint64), (len(full), 1))
        for i in range(BAND):
            bands = mix(bands * np.uint64(7) + samples[:, :, i])
        lengths = np.zeros(len(column) + 1, dtype=np.int32)
        lengths[full + 1] = bands.shape[1]
        return [pa.array(sets.size, pa.int64()), pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)),
                pa.FixedSizeListArray.from_arrays(pa.array(parity.ravel().view(np.int64)), PARITIES).cast(pa.list_(pa.int64())),
                pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), pa.array(bands.ravel().view(np.int64)))]
    return compute


def _alike(size: int, percent: int):
    def compute(left: pa.Array, right: pa.Array) -> list[pa.Array]:
        a, b = ShingleSets(left, size), ShingleSets(right, size)
        text, shingle = np.concatenate([a.text, b.text]), np.concatenate([a.hash, b.hash])
        order = np.lexsort((shingle, text))
        text, shingle = text[order], shingle[order]
        shared = np.bincount(text[1:][(text[1:] == text[:-1]) & (shingle[1:] == shingle[:-1])], minlength=len(left))
        return [pa.array((100 * shared >= percent * (a.size + b.size - shared)) & (shared > 0))]
    return compute


def _texts(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Texts of the documents in the stored `pairs`."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return docs.join(broadcast_if_small(ids, 2_000_000), "id", "left_semi").groupBy("id").agg(F.min("text").alias("text"))


def _may_be_alike(percent: int) -> Column:
    """False only for texts whose sizes or parities rule out a link between a member and its pivot."""
    n, m = F.col("n"), F.col("pivot.n")
    differ = sum((F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("pivot.parity")[i])) for i in range(PARITIES)), F.lit(0))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * differ <= (100 - percent) * (n + m))


def _component(labels: DataFrame) -> Column:
    return F.coalesce(labels["component"], F.col("id"))


def _members(banded: DataFrame, sketches: DataFrame) -> DataFrame:
    """Stored members of shared bands, with what the comparison needs; a large band is dealt over several parts."""
    texts = banded.groupBy("id").agg(F.sum("size").alias("weight"), F.collect_list(F.struct("band", "size")).alias("bands"))
    features = sketches.groupBy("id").agg(F.min(F.struct("n", "parity")).alias("f"))
    parts = F.ceil(F.col("size") / PART).cast("int")
    return texts.join(features, "id").select("id", "weight", "f.n", "f.parity", F.inline("bands")).select(
        "band", parts.alias("parts"), F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"), "id", "weight", "n", "parity",
        F.col("id").alias("component")).checkpoint()


def _for_each_part(rows: DataFrame) -> DataFrame:
    """Rows about a band, copied to each of its parts."""
    return rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")


def _largest_components(members: DataFrame) -> DataFrame:
    """The `largest` component of each band that still holds several."""
    counts = members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("rows"), F.max("parts").alias("parts"))
    return counts.groupBy("band").agg(F.max("parts").alias("parts"), F.max(F.struct("rows", "component"))["component"].alias("largest"),
                                      F.count(F.lit(1)).alias("components")).where("components > 1").drop("components")


def duplicate_components(df: DataFrame, id: str = "doc_id", text: str = "text", *, words: int = 5,
                         percent: int = 80) -> DataFrame:
    """One row (id, n_shingles, component_id, kept) for each row of `df`.

    Texts are linked when their sets of `words`-word shingles have a Jaccard similarity
    of at least `percent` in a hundred. A-Z count as lower case; a text with fewer words
    is one shingle; a text without words, or NULL, is linked with nothing. `component_id`
    is the smallest id reachable over links, and that document is `kept`. Ids are integers
    and should be unique: of rows that share an id, the smallest text is compared. A row
    without id keeps a NULL component and is kept.
    """
    ensure_checkpoint_dir(df.sparkSession)
    docs = df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    fields = [StructField("n", LongType()), StructField("print_a", LongType()), StructField("print_b", LongType()),
              StructField("parity", ArrayType(LongType())), StructField("bands", ArrayType(LongType()))]
    sketches = add_columns(docs, "text", fields, _sketch(words)).drop("text").checkpoint()

    # Equal sets are one class; its smallest id stands for it from here on.
    prints = ["print_a", "print_b"]
    classes = sketches.where("n > 0 and id is not null").groupBy(*prints).agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    banded = classes.join(sketches.select(*prints, "id", "bands"), [*prints, "id"]).select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1").checkpoint()
    members = _members(join_groups(banded, shared, ["band"], "size"), sketches)

    links, labels, slots = None, None, 1
    candidates = members
    while not candidates.isEmpty():
        n = members.count()
        members, candidates = in_few_tasks(members, n, ROWS_PER_TASK), in_few_tasks(candidates, n, ROWS_PER_TASK)
        pivots = in_few_tasks(candidates.groupBy("band", F.pmod(F.xxhash64("id"), F.lit(slots)).alias("slot")).agg(
            F.max(F.struct("weight", "id", "n", "component", "parity")).alias("pivot"), F.max("parts").alias("parts")).checkpoint(),
            n, ROWS_PER_TASK)
        pairs = members.join(_for_each_part(pivots.select("band", "parts", "pivot")), ["band", "part"]) \
            .where((F.col("component") != F.col("pivot.component")) & _may_be_alike(percent)).select(
            F.least("id", "pivot.id").alias("a"), F.greatest("id", "pivot.id").alias("b")).distinct().checkpoint()
        texts = _texts(docs, pairs).checkpoint()
        both = pairs.join(texts.withColumnRenamed("id", "a"), "a").join(
            texts.select(F.col("id").alias("b"), F.col("text").alias("other")), "b")
        fresh = add_columns(both, "text", [StructField("alike", BooleanType())], _alike(words, percent), also=("other",)) \
            .where("alike").select("a", "b").checkpoint()
        if labels is None or not fresh.isEmpty():
            links = fresh if links is None else links.unionByName(fresh)
            labels = connected_components(
                links.select(F.explode(F.array("a", "b")).alias("id"), F.col("a").alias("hub")), "id", "hub")
        used = pivots.select("band", F.col("pivot.id").alias("id"))
        rest = members.drop("component").join(used, ["band", "id"], "left_anti").join(labels, "id", "left") \
            .withColumn("component", _component(labels))
        rest = in_few_tasks(rest.checkpoint(), n, ROWS_PER_TASK)
        members = rest.join(_for_each_part(_largest_components(rest)), ["band", "part"]).checkpoint()
        # Any two members of different components have one outside the largest: its turn as a pivot tests them.
        candidates = members.where("component <> largest")
        members = members.drop("largest")
        slots *= 64

    moved = classes.withColumn("component", F.col("id"))
    if labels is not None:
        moved = classes.join(labels, "id", "left").select(*prints, "copies", "id", _component(labels).alias("component"))
    moved = moved.where("copies > 1 or component < id").select(*prints, "copies", "component").checkpoint()
    component = F.when(F.col("id").isNotNull() & (F.col("n") > 0), F.coalesce("component", "id")).otherwise(F.col("id"))
    return join_groups(sketches.select("id", "n", *prints), moved, prints, "copies", "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal documents: three-word shingles, similarity of at least 0.85."""
    return duplicate_components(read_table(spark, root, "documents"), words=3, percent=85)
