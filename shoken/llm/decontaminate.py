"""Benchmark passages in documents, by Wu-Manber search over words.

All windows of ten consecutive words of the benchmark items are searched at once.
The search looks at the last two words of the place where a window could end. A
shift table says how many words may be skipped because no window has these two words
nearer to its end. Where the shift is zero, the bucket of windows that end in the two
words is narrowed by their first two, and the remaining ones are compared word by word.

Many stretches of text advance side by side in numpy arrays. The search works on 64-bit
hashes of words; where all hashes of a window agree, the words themselves are compared.
A long benchmark list is searched in blocks of bounded size. Each block is a pass of its
own over the documents, stored before the next one, so neither a task nor the driver
holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from shoken.llm.arrow_text import Words, add_columns, mix
from shoken.sources.catalog import ensure_checkpoint_dir
from shoken.sources.tables import read_table

WINDOW = 10
LANE = 256  # words that one lane of the search covers
TABLE_BITS = 18
# Words are runs of digits, letters and all bytes beyond ASCII.
IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[48:58] = IS_WORD[97:123] = IS_WORD[128:] = True


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(3) + second)


class WindowSet:
    """Windows of one length with their shift table and suffix buckets."""

    def __init__(self, words: Words, start: np.ndarray, length: int, items: np.ndarray):
        """Windows of `length` words that begin at the `start` words; `items`: the number of the item each comes from."""
        self.length = m = length
        self.block = b = min(2, m)
        self.words = words
        rows, first, inverse = np.unique(words.hash[start[:, None] + np.arange(m)], axis=0, return_index=True, return_inverse=True)
        key = self._key(rows[:, m - b:], rows[:, :b])
        order = np.argsort(key, kind="stable")
        self.rows, self.key, self.start = rows[order], key[order], start[first[order]]
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        owners = np.unique(np.stack([place[inverse.ravel()], items]), axis=1)
        self.items, self.first_item = owners[1], np.searchsorted(owners[0], np.arange(len(rows) + 1))
        self.shift = np.full(1 << TABLE_BITS, m - b + 1, dtype=np.int64)
        for end in range(b, m + 1):
            np.minimum.at(self.shift, self._slot(rows[:, end - b:end]), m - end)

    def _slot(self, block: np.ndarray) -> np.ndarray:
        h = _pair(block[:, 0], block[:, -1])
        return (h >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    @staticmethod
    def _key(suffix: np.ndarray, prefix: np.ndarray) -> np.ndarray:
        return _pair(_pair(suffix[:, 0], suffix[:, -1]), _pair(prefix[:, 0], prefix[:, -1]))

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(last word of the occurrence, number of the window) for every occurrence."""
        h, m, b = words.hash, self.length, self.block
        at = np.arange(0, len(h), LANE)
        stop = np.minimum(at + LANE, len(h))
        at = np.maximum(at, m - 1)
        ends = []
        while True:
            live = at < stop
            at, stop = at[live], stop[live]
            if not len(at):
                break
            shift = self.shift[self._slot(np.stack([h[at - b + 1], h[at]], axis=1))]
            ends.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
        end = np.concatenate(ends) if ends else np.empty(0, np.int64)
        end = end[words.text[end] == words.text[end - m + 1]]
        start = end - m + 1
        key = self._key(np.stack([h[end - b + 1], h[end]], axis=1), np.stack([h[start], h[start + b - 1]], axis=1))
        low, high = np.searchsorted(self.key, key, "left"), np.searchsorted(self.key, key, "right")
        n = high - low
        which = np.repeat(np.arange(len(end)), n)
        window = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[which]
        same = np.ones(len(which), dtype=bool)
        for i in range(m):
            same &= self.rows[window, i] == h[start[which] + i]
        which, window = which[same], window[same]
        for i in range(m):
            same = words.equal(start[which] + i, self.words, self.start[window] + i)
            which, window = which[same], window[same]
        return end[which], window


def window_sets(texts: pa.Array) -> list[WindowSet]:
    """The windows of all items by length: ten words, or the whole item if it has fewer."""
    words = Words(texts, IS_WORD)
    n = np.diff(words.first)
    out = []
    for m in np.unique(np.minimum(n[n > 0], WINDOW)):
        fit = np.flatnonzero(n >= m) if m == WINDOW else np.flatnonzero(n == m)
        count = n[fit] - m + 1
        item = np.repeat(fit, count)
        start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + words.first[item]
        out.append(WindowSet(words, start, int(m), item))
    return out


def _blocks(items: DataFrame, most_bytes: int) -> Iterator[tuple[list[str], list[str]]]:
    names, texts, size = [], [], 0
    for r in items.toLocalIterator():
        names.append(r.item)
        texts.append(r.text)
        size += len(r.text)
        if size >= most_bytes:
            yield names, texts
            names, texts, size = [], [], 0
    if names:
        yield names, texts


def _runs(hit: np.ndarray, words: Words) -> pa.Array:
    """Runs of hit words of each text as start, end, start, end, ... counted within the text."""
    edges = np.zeros(len(hit) + 1, dtype=bool)
    edges[1:-1] = hit[1:] != hit[:-1]
    edges[:1], edges[-1] = hit[:1], len(hit) and hit[-1]
    cut = np.zeros(len(hit) + 1, dtype=np.int64)
    borders = words.first[(words.first > 0) & (words.first < len(hit))]
    both = np.unique(borders[hit[borders] & hit[borders - 1]]) if len(borders) else borders
    cut[both] = 2  # a run that goes on into the next text ends and starts here
    cut[edges] = 1
    places = np.repeat(np.arange(len(cut)), cut)
    # An odd place closes a run and belongs to the text of the word before it.
    word = places - (np.arange(len(places)) % 2)
    text = words.text[word] if len(word) else word
    offsets = np.searchsorted(text, np.arange(words.texts + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(places - words.first[text], pa.int64()))


def _search(names: list[str], texts: list[str]):
    labels = np.array(names, dtype=object)
    sets = []  # filled once in each task, as the tables are much larger than the texts

    def compute(column: pa.Array, runs: pa.Array, found: pa.Array) -> list[pa.Array]:
        if texts and not sets:
            sets.extend(window_sets(pa.array(texts, pa.large_string())))
        words = Words(column, IS_WORD)
        change = np.zeros(len(words.hash) + 1, dtype=np.int64)
        bounds = runs.flatten().to_numpy(zero_copy_only=False)
        lengths = np.diff(runs.offsets.to_numpy())
        bounds = bounds + np.repeat(words.first[:-1], lengths)
        np.add.at(change, bounds[::2], 1)
        np.add.at(change, bounds[1::2], -1)
        owners = []
        for s in sets:
            end, window = s.find(words)
            np.add.at(change, end - s.length + 1, 1)
            np.add.at(change, end + 1, -1)
            pairs = np.unique(np.stack([words.text[end], window]), axis=1)
            n = s.first_item[pairs[1] + 1] - s.first_item[pairs[1]]
            item = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(s.first_item[pairs[1]], n)
            owners.append(np.stack([np.repeat(pairs[0], n), s.items[item]]))
        pairs = np.unique(np.concatenate(owners, axis=1), axis=1) if owners else np.empty((2, 0), np.int64)
        lists = found.to_pylist()
        for text, item in zip(*pairs.tolist()):
            lists[text].append(labels[item])
        return [pa.array(np.diff(words.first), pa.int64()), _runs(np.cumsum(change[:-1]) > 0, words),
                pa.array([sorted(set(x)) for x in lists], pa.list_(pa.string()))]

    return compute


def find_benchmark_passages(df: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id",
                            item_text: str = "text", block_bytes: int = 16 << 20) -> DataFrame:
    """Add `n_words`, `hit_runs` and `items` to `df`.

    `hit_runs` holds start and end (exclusive) of each run of words inside a benchmark
    window; `items` the ids, as sorted strings, of all items with a window in the text.
    A NULL text has no words. Items without words or id are ignored; an item given twice
    counts once. With an empty benchmark nothing is hit.
    """
    long_list, names = ArrayType(LongType()), ArrayType(StringType())
    out = df.drop("n_words").withColumn("hit_runs", F.array().cast(long_list)).withColumn("items", F.array().cast(names))
    fields = [StructField("n_words", LongType()), StructField("hit_runs", long_list), StructField("items", names)]
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).dropna()
    blocks = _blocks(items, block_bytes)
    block = next(blocks, ([], []))
    while True:
        out = add_columns(out, text, fields, _search(*block), also=("hit_runs", "items"))
        block = next(blocks, None)
        if block is None:
            return out
        ensure_checkpoint_dir(df.sparkSession)
        out = out.checkpoint()


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and from how many items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, root, "benchmark"))
    n_hit = F.aggregate("hit_runs", F.lit(0).cast("bigint"), lambda a, x: x - a)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
