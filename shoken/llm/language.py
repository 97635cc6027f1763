"""Language of texts by n-gram filters that hold one bit per language.

From labelled texts, the n-grams typical of each language go into a Bloom filter whose
slots are bitmasks: bit i of a slot belongs to language i. Looking up an n-gram reads two
slots, and their common bits name all languages that have the n-gram at once. For each
text and language these bits are counted over all n-grams. The count is corrected for
the share of lookups that the filter answers wrongly, and the highest one decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from shoken.llm.arrow_text import add_columns, text_bytes
from shoken.llm.spans import text_key
from shoken.sources.tables import read_table

GRAM = 4  # bytes of an n-gram
UNKNOWN = "und"
_NO_LETTER = np.zeros(256, dtype=bool)
_NO_LETTER[:128] = True
_NO_LETTER[65:91] = _NO_LETTER[97:123] = False


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, n-gram) for all n-grams of lower-cased texts; everything but letters counts as a space."""
    gap, none = pa.scalar("  ", pa.large_string()), pa.scalar("", pa.large_string())
    padded = pc.binary_join_element_wise(gap, pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), "")), gap, none)
    raw, offsets = text_bytes(padded)
    raw = np.where(_NO_LETTER[raw], 32, raw).astype(np.uint32)
    n = max(0, len(raw) - GRAM + 1)
    gram = np.zeros(n, dtype=np.uint32)
    for i in range(GRAM):
        gram |= raw[i:i + n] << np.uint32(8 * i)
    text = np.repeat(np.arange(len(column)), np.diff(offsets))[:n]
    inside = np.ones(n, dtype=bool)
    for end in offsets[1:-1]:
        inside[end - GRAM + 1:end] = False
    # Two spaces in the middle: the n-gram spans a gap and tells nothing.
    inside &= ~((raw[1:1 + n] == 32) & (raw[2:2 + n] == 32))
    return text[inside], gram[inside]


@dataclass(frozen=True)
class LanguageFilter:
    """`slots[p]` holds languages 64 p to 64 p + 63; `wrong` is each language's rate of false answers."""

    languages: tuple[str, ...]
    slots: np.ndarray
    wrong: np.ndarray

    def common_bits(self, gram: np.ndarray) -> np.ndarray:
        a, b = _places(gram, self.slots.shape[1])
        return self.slots[:, a] & self.slots[:, b]


def _places(gram: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint64(64 - (size.bit_length() - 1))
    wide = gram.astype(np.uint64) + np.uint64(1)
    return tuple(((wide * np.uint64(f)) >> shift).astype(np.int64) for f in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93))


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", *, sample: int = 1000,
                    typical: float = 0.3, least: int = 3) -> LanguageFilter:
    """Learn from at most `sample` texts of each language, chosen by a hash of the text.

    An n-gram belongs to a language if at least `least` of its texts have it, and at least
    `typical` times as large a share of them as in the language where it is most common.
    Copies of a text count once. Rows without text or language are left out.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    # A hash first thins out large languages to about twice the sample, so that none fills a task.
    different = rows.select("lang", text_key(F.col("text")).alias("key")).distinct()
    shares = {r.lang: min(1.0, 2 * sample / r["count"]) for r in different.groupBy("lang").count().collect()}
    if shares:
        share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("lang"))
        rows = rows.where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 30)) < share * (1 << 30))
    rows = rows.distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    rows = rows.withColumn("place", place).where(F.col("place") <= sample).select("text", "lang")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row per language
    languages = tuple(sorted(sizes))
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int") - 1 if languages else F.lit(0)

    def count(batches):
        for batch in batches:
            text, gram = _grams(batch.column(0))
            code = batch.column(1).to_numpy().astype(np.uint64)[text]
            once = np.unique(np.stack([text.astype(np.uint64), code << np.uint64(32) | gram]), axis=1)[1]
            key, n = np.unique(once, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array((key >> np.uint64(32)).astype(np.int32)),
                                              pa.array((key & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counts = rows.select("text", number.alias("lang")).mapInArrow(count, "lang int, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    share = F.col("n") / F.element_at(F.array(*[F.lit(float(sizes[x])) for x in languages] or [F.lit(1.0)]), F.col("lang") + 1)
    top = F.max("share").over(Window.partitionBy("gram"))
    chosen = counts.withColumn("share", share).withColumn("top", top).where(F.col("share") >= typical * F.col("top"))
    table = chosen.select("lang", "gram").toArrow()  # bounded by the sample
    code, gram = table.column("lang").to_numpy(), table.column("gram").to_numpy()
    size = 1 << max(16, int(8 * max(1, len(gram))).bit_length())
    slots = np.zeros((len(languages) // 64 + 1, size), dtype=np.uint64)
    for at in _places(gram, size):
        np.bitwise_or.at(slots, (code // 64, at), np.uint64(1) << (code % 64).astype(np.uint64))
    fill = [np.count_nonzero(slots[i // 64] >> np.uint64(i % 64) & np.uint64(1)) / size for i in range(len(languages))]
    return LanguageFilter(languages, slots, np.array(fill) ** 2)


def predict_language(df: DataFrame, known: LanguageFilter, text: str = "text") -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1, the corrected share of n-grams that the language has) to `df`.

    A text that is NULL or has no letter is `und` with score 0, as is every text if no
    language was learned. Equal scores go to the first language in alphabetical order.
    """
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]

    def compute(column: pa.Array) -> list[pa.Array]:
        text, gram = _grams(column)
        bits, total = known.common_bits(gram), np.maximum(np.bincount(text, minlength=len(column)), 1)
        shares = np.empty((len(known.languages), len(column)))
        for i, wrong in enumerate(known.wrong):
            has = (bits[i // 64] >> np.uint64(i % 64) & np.uint64(1)).astype(bool)
            shares[i] = (np.bincount(text[has], minlength=len(column)) / total - wrong) / (1 - wrong)
        best = shares.argmax(axis=0)
        names = np.array(known.languages, dtype=object)[best]
        return [pa.array(names, pa.string()), pa.array(np.clip(shares.max(axis=0), 0, 1))]

    body = F.coalesce(F.col(text), F.lit(""))
    judged = body.rlike(r"\p{L}") if known.languages else F.lit(False)
    if not known.languages:
        return df.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    return add_columns(df, text, fields, compute) \
        .withColumn("score", F.when(judged, F.col("score")).otherwise(0.0)) \
        .withColumn("lang_pred", F.when(judged, F.col("lang_pred")).otherwise(UNKNOWN))


def held_out(id: Column) -> Column:
    """A quarter of all documents, by id, that no model learns from."""
    return F.crc32(id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are not held out."""
    docs = read_table(spark, root, "documents").withColumn("held_out", F.coalesce(held_out(F.col("doc_id")), F.lit(False)))
    known = learn_languages(docs.where(~F.col("held_out")))
    return predict_language(docs.select("doc_id", "held_out", "text"), known).drop("text")
