"""Spelling variants: rare words that are one edit away from a much more frequent one.

Words are near if one inserted, deleted or replaced letter turns one into the other. Such an edit
changes the letter counts of a word by one or two in all, so the squared distance of two count
vectors is at most two. A NumPy product of two blocks of count vectors (their Gram matrix) gives all
these distances at once, and only the few pairs that pass are compared letter by letter.

A block holds the words with the same number of letters in each of six classes, and thus of one
length. An edit moves a word to the same or a neighbouring block, so each block meets
only its neighbours. Large blocks are cut into parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoken.sources.catalog import ensure_checkpoint_dir

CAPITALS = "".join(map(chr, range(0x41, 0x5B)))
ALPHABET = CAPITALS.lower() + "".join(map(chr, range(0xC0, 0x100)))
CLASSES = 6
PART = 2048  # words of a part
CELLS = 1 << 22  # distances that are computed at once
PLACE = np.zeros(256, dtype=np.int64)
PLACE[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))


def count_words(df: DataFrame, text: str = "text", letters: int = 7, times: int = 2) -> DataFrame:
    """Words (word, n) of at least `letters` letters that occur `times` times or more in all texts.

    A word is a maximal run of A-Z, a-z and the letters from À to ÿ, of which only A-Z are lower-cased.
    """
    # Shorter runs hold no match, and of longer ones the greedy pattern takes all.
    runs = df.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(f"[A-Za-zÀ-ÿ]{{{letters},}}"), F.lit(0))).alias("run"))
    each = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return each.groupBy(F.translate("run", CAPITALS, CAPITALS.lower()).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= times)


def _in_blocks(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(block, part, words) with lists of (word, n), and (block, parts)."""
    letters = ["".join(c for i, c in enumerate(ALPHABET) if i % CLASSES != k) for k in range(CLASSES)]
    blocks = words.withColumn("block", F.array(*[F.length(F.translate("word", others, "")) for others in letters]))
    size = F.greatest(F.count(F.lit(1)) / PART, F.sum(F.length("word")) / (PART * 32))
    parts = blocks.groupBy("block").agg(F.ceil(size).cast("int").alias("parts")).checkpoint()
    dealt = blocks.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    return dealt.groupBy("block", "part").agg(F.collect_list(F.struct("word", "n")).alias("words")).checkpoint(), parts


def _steps() -> list[list[int]]:
    """What an edit adds to the class counts of a word, each pair of neighbouring blocks in one direction only."""
    unit = np.eye(CLASSES, dtype=int)
    return [[0] * CLASSES, *(-unit).tolist(), *[(unit[i] - unit[j]).tolist() for i, j in combinations(range(CLASSES), 2)]]


class _Block:
    """Letters and letter counts of words of at most `width` letters."""

    def __init__(self, words: list[str], width: int, number: type):
        self.words = np.array(words, dtype=object)
        self.length = np.array([len(w) for w in words])
        raw = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        word = np.repeat(np.arange(len(words)), self.length)
        at = np.arange(len(raw)) - np.repeat(np.cumsum(self.length) - self.length, self.length)
        self.letters = np.zeros((len(words), width), np.uint8)
        self.letters[word, at] = raw
        size = len(ALPHABET)
        self.counts = np.bincount(word * size + PLACE[raw], minlength=len(words) * size).reshape(-1, size).astype(number)
        self.square = (self.counts * self.counts).sum(axis=1)


def _one_edit(short: np.ndarray, long: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether one edit parts each pair of rows of letters; `long` has one letter more where `longer` says so."""
    n = short.shape[1]
    other = short != long[:, :n]
    shifted = short != long[:, 1:]
    before = np.where(other.any(axis=1), other.argmax(axis=1), n)
    after = np.where(shifted.any(axis=1), shifted[:, ::-1].argmax(axis=1), n)
    return np.where(longer, before + after >= n, other.sum(axis=1) == 1)


def near_pairs(words: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of near pairs; `words` are of one length, and `others` as long or one letter longer."""
    n = len(words[0])
    # Small whole numbers are exact in single precision; very long words need double.
    number = np.float32 if n < 2000 else np.float64
    a, b = _Block(words, n, number), _Block(others, n + 1, number)
    found = []
    step = max(1, CELLS // len(others))
    for start in range(0, len(words), step):
        part = slice(start, start + step)
        distance = a.counts[part] @ b.counts.T
        distance *= -2
        distance += b.square
        distance += a.square[part, None]
        i, j = np.divmod(np.flatnonzero(distance.ravel() <= 2), len(others))
        i += start
        for some in np.array_split(np.arange(len(i)), 1 + len(i) * n // CELLS):
            near = _one_edit(a.letters[i[some]], b.letters[j[some]], b.length[j[some]] > n)
            found.append((i[some][near], j[some][near]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            mine, theirs = batch["words"][row].values, batch["others"][row].values
            own = theirs.field("own").to_numpy(zero_copy_only=False)
            i, j = near_pairs(mine.field("word").to_pylist(), theirs.field("word").to_pylist())
            # Words of the same block meet twice, once from each side.
            back = ~own[j]
            a, b = mine.take(pa.array(i)), theirs.take(pa.array(j))
            c, d = mine.take(pa.array(i[back])), theirs.take(pa.array(j[back]))
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([a.field("word"), d.field("word")]), pa.concat_arrays([b.field("word"), c.field("word")]),
                pa.concat_arrays([b.field("n"), c.field("n")])], names=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for each two near words of `words` (word, n), in both directions."""
    blocks, parts = _in_blocks(words)
    steps = F.array(*[F.array(*map(F.lit, s)) for s in _steps()])
    to = F.transform(steps, lambda s: F.zip_with("block", s, lambda a, b: a + b))
    sent = blocks.select("block", F.col("part").alias("from_part"), "words", F.explode(to).alias("to")).withColumnRenamed("block", "origin")
    own = F.col("origin") == F.col("block")
    sent = sent.join(parts.withColumnRenamed("block", "to"), "to").withColumnRenamed("to", "block") \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .select("block", "part", "from_part", F.transform("words", lambda w: F.struct(w["word"].alias("word"), w["n"].alias("n"), own.alias("own"))).alias("words"))
    # Parts of the same number come together: at most one from each neighbour.
    others = sent.groupBy("block", "part", "from_part").agg(F.flatten(F.collect_list("words")).alias("others"))
    return blocks.join(others, ["block", "part"]).select("words", "others").mapInArrow(_compare, "word string, near string, near_n long")


def spelling_variants(df: DataFrame, text: str = "text", letters: int = 7, times: int = 2, ratio: int = 10) -> DataFrame:
    """One row (word, form, root, n, n_near, form_n) for each word of `count_words`.

    `form` is the most frequent near word (ties: the first in code-point order) if it is at least `ratio`
    times as frequent, else NULL. `root` is the last word on the way over forms. Words are letters only, and NULL
    texts have none.
    """
    ensure_checkpoint_dir(df.sparkSession)
    words = count_words(df, text, letters, times).checkpoint()
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("best"))
    much = -F.col("best.less") >= ratio * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", F.when(much, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(much, -F.col("best.less")).alias("form_n")).checkpoint()
    # Each form is `ratio` times as frequent as the word before it, so the way up is short.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    links = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
    while True:
        roots = roots.join(links, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return forms.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
