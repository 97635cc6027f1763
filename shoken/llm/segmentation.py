"""SentencePiece encoding with the n best segmentations, and decoding.

A forward pass gives each place of a text the score of the best way to reach it. A
backward A* search then starts at the end of the text and uses these scores as an exact
estimate of the rest, so segmentations come out in order of their score.

Pieces do not cross word borders, so a text is segmented word by word. Each distinct
word gets its best segmentation and its gap: what the second best loses. The n best
segmentations of a text differ from the best one only in the n - 1 words with the
smallest gaps, and only these words are searched backward.

The forward pass runs over all new words of a batch at once, length by length. Words
with characters that take several byte pieces are segmented one at a time. A worker
remembers its most used words, in a few arrays rather than an object for each word.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from shoken.llm.arrow_text import add_columns
from shoken.llm.pieces import UNIT, Pieces, default_model, load_pieces
from shoken.sources.tables import read_table

MOST_WORDS = 300_000  # words that a Python worker remembers
LONGEST_IN_BATCH = 40  # longer words are rare and segmented one at a time
Segmentation = tuple[int, tuple[int, ...]]
Group = tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]
NO_SECOND = 1 << 62
FACTOR = 0x9E3779B97F4A7C15


def _byte_pieces(letter: str, pieces: Pieces) -> tuple[int, ...]:
    return tuple(pieces.byte_ids[b] for b in letter.encode("utf-8", "surrogatepass"))


def best_with_gap(word: str, pieces: Pieces) -> tuple[int, tuple[int, ...], int]:
    """Score and ids of the best segmentation, and the loss of the second best.

    The second best leaves the best path once, at the place where another piece that
    ends there loses least.
    """
    known, longest, reach, back = pieces.scores, pieces.longest, [0], [0]
    for end in range(1, len(word) + 1):
        best, origin = None, 0
        for start in range(end - longest if end > longest else 0, end):
            piece = known.get(word[start:end])
            if piece and (best is None or reach[start] + piece[0] > best):
                best, origin = reach[start] + piece[0], start
        if word[end - 1] not in known:
            spelled = reach[end - 1] + len(_byte_pieces(word[end - 1], pieces)) * pieces.byte_score
            if best is None or spelled > best:
                best, origin = spelled, -1
        reach.append(best)
        back.append(origin)
    ids, gap, end = [], NO_SECOND, len(word)
    while end:
        origin = back[end]
        for start in range(end - longest if end > longest else 0, end):
            if start != origin and (piece := known.get(word[start:end])):
                gap = min(gap, reach[end] - reach[start] - piece[0])
        if origin < 0:
            ids.extend(reversed(_byte_pieces(word[end - 1], pieces)))
            end -= 1
        else:
            if word[end - 1] not in known:
                gap = min(gap, reach[end] - reach[end - 1] - len(_byte_pieces(word[end - 1], pieces)) * pieces.byte_score)
            ids.append(known[word[origin:end]][1])
            end = origin
    return reach[-1], tuple(reversed(ids)), gap


class PieceTable:
    """Looks up many pieces at once by a 64-bit hash of their characters."""

    def __init__(self, pieces: Pieces):
        # An ASCII character without a piece is one byte piece.
        known = {chr(b): (pieces.byte_score, pieces.byte_ids[b]) for b in range(128)} | pieces.scores
        names = list(known)
        keys = np.zeros(len(names), dtype=np.uint64)
        for i, name in enumerate(names):
            h = 0
            for c in name:
                h = (h + ord(c) + 1) * FACTOR & (1 << 64) - 1
            keys[i] = h
        order = np.argsort(keys)
        self.keys = keys[order]
        self.scores, self.ids = (np.array([known[n][i] for n in names], dtype=np.int64)[order] for i in (0, 1))
        self.possible = np.zeros(1 << 20, dtype=bool)
        self.possible[self.keys >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in `hashes` that are pieces, and the numbers of these pieces."""
        at = np.flatnonzero(self.possible[hashes >> np.uint64(44)])
        number = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[number] == hashes[at]
        return at[same], number[same]


def _one_at_a_time(words: list[str], pieces: Pieces) -> Group:
    found = [best_with_gap(word, pieces) for word in words]
    scores, gaps, counts = (np.array(x, dtype=np.int64) for x in ([f[0] for f in found], [f[2] for f in found], [len(f[1]) for f in found]))
    return words, scores, gaps, counts, np.fromiter(chain.from_iterable(f[1] for f in found), np.int32)


def best_of_words(words: list[str], pieces: Pieces, table: PieceTable) -> Iterator[Group]:
    """Groups of the words with what `best_with_gap` returns for each: scores, gaps, numbers of pieces, and all ids in a row."""
    by_length: dict[int, list[str]] = {}
    for word in words:
        by_length.setdefault(len(word), []).append(word)
    for length, group in by_length.items():
        if length > LONGEST_IN_BATCH:
            yield _one_at_a_time(group, pieces)
            continue
        letters = np.frombuffer("".join(group).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length).T.astype(np.uint64)
        reach = np.full((length + 1, len(group)), -NO_SECOND, dtype=np.int64)
        reach[0] = 0
        second, back, piece = np.full_like(reach, -NO_SECOND), np.zeros_like(reach, np.int32), np.zeros_like(reach, np.int32)
        spelled = np.zeros(len(group), dtype=bool)
        for start in range(length):
            hashes = np.zeros(len(group), dtype=np.uint64)
            for end in range(start + 1, min(length, start + pieces.longest) + 1):
                hashes = (hashes + letters[end - 1] + np.uint64(1)) * np.uint64(FACTOR)
                at, number = table.find(hashes)
                if end == start + 1:
                    known = np.zeros(len(group), dtype=bool)
                    known[at] = True
                    spelled |= ~known
                score, before = reach[start, at] + table.scores[number], reach[end, at]
                second[end, at] = np.maximum(second[end, at], np.minimum(score, before))
                better = score > before
                at = at[better]
                reach[end, at], back[end, at], piece[end, at] = score[better], start, table.ids[number[better]]
        if spelled.any():
            yield _one_at_a_time([group[i] for i in np.flatnonzero(spelled)], pieces)
        fast = rows = np.flatnonzero(~spelled)
        place, gap, count_ = np.full(len(group), length), np.full(len(group), NO_SECOND), np.zeros(len(group), dtype=np.int64)
        path = np.zeros((len(group), length), dtype=np.int32)  # filled from the right
        while len(rows):
            end = place[rows]
            other = second[end, rows]
            gap[rows] = np.where(other > -NO_SECOND, np.minimum(gap[rows], reach[end, rows] - other), gap[rows])
            count_[rows] += 1
            path[rows, length - count_[rows]] = piece[end, rows]
            place[rows] = back[end, rows]
            rows = rows[place[rows] > 0]
        used = np.arange(length) >= length - count_[fast, None]
        yield [group[i] for i in fast], reach[length, fast], gap[fast], count_[fast], path[fast][used]


def _runs(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each run, one run after the other."""
    return np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())


class KnownWords:
    """Words with their best segmentations. When there are more than MOST_WORDS, the most used half of that number stays."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.table = pieces, PieceTable(pieces)
        self.number: dict[str, int] = {}
        self.score, self.gap, self.count, self.uses = (np.empty(0, np.int64) for _ in range(4))
        self.first, self.ids = np.empty(0, np.int64), np.empty(0, np.int32)

    def _shrink(self) -> None:
        stay = np.sort(np.argsort(-self.uses, kind="stable")[:MOST_WORDS // 2])
        words = list(self.number)
        self.number = {words[old]: new for new, old in enumerate(stay.tolist())}
        self.ids = self.ids[_runs(self.first[stay], self.count[stay])]
        self.score, self.gap, self.count = self.score[stay], self.gap[stay], self.count[stay]
        self.uses = self.uses[stay] // 2  # so that words of earlier texts give way in time
        self.first = np.cumsum(self.count) - self.count

    def find(self, words: list[str]) -> np.ndarray:
        """The numbers of the words, after those not yet known are segmented; they hold until the next call."""
        distinct = set(words)
        fresh = distinct.difference(self.number)
        if len(self.number) + len(fresh) > MOST_WORDS:
            self._shrink()
            fresh = distinct.difference(self.number)
        if fresh:
            names, *columns = zip(*best_of_words(list(fresh), self.pieces, self.table))
            self.number.update(zip(chain.from_iterable(names), count(len(self.number))))
            self.score, self.gap, self.count, self.ids = (
                np.concatenate([old, *new]) for old, new in zip((self.score, self.gap, self.count, self.ids), columns))
            self.first = np.cumsum(self.count) - self.count
            self.uses = np.concatenate([self.uses, np.zeros(len(fresh), np.int64)])
        numbers = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        self.uses += np.bincount(numbers, minlength=len(self.uses))
        return numbers


def best_segmentations(word: str, pieces: Pieces, n: int) -> list[Segmentation]:
    """The n most probable segmentations (score, piece ids), best first."""
    known, reach = pieces.scores, [0]
    into: list[list[tuple[int, int, tuple[int, ...]]]] = [[]]
    for end in range(1, len(word) + 1):
        edges = []
        for start in range(max(0, end - pieces.longest), end):
            piece = known.get(word[start:end])
            if piece:
                edges.append((start, piece[0], (piece[1],)))
        if word[end - 1] not in known:
            spelled = _byte_pieces(word[end - 1], pieces)
            edges.append((end - 1, len(spelled) * pieces.byte_score, spelled))
        into.append(edges)
        reach.append(max(reach[start] + score for start, score, _ in edges))
    found: list[Segmentation] = []
    order = count(0, -1)  # of equal paths the newest goes on, or ties would multiply
    heap = [(-reach[-1], next(order), len(word), 0, None)]
    while heap and len(found) < n:
        total, _, at, behind, path = heapq.heappop(heap)
        if at == 0:
            ids: list[int] = []
            while path:
                ids.extend(path[0])
                path = path[1]
            found.append((-total, tuple(ids)))
            continue
        for start, score, ids in into[at]:
            heapq.heappush(heap, (-(reach[start] + score + behind), next(order), start, score + behind, (ids, path)))
    return found


def best_of_text(words: list[str], gaps: np.ndarray, pieces: Pieces, n: int) -> list[tuple[int, dict[int, tuple[int, ...]]]]:
    """The n best segmentations of a text: what each loses against the best, and the words that it segments otherwise."""
    choices: list[tuple[int, dict[int, tuple[int, ...]]]] = [(0, {})]
    for i in np.argsort(gaps, kind="stable")[:n - 1].tolist():
        if gaps[i] < NO_SECOND:
            ways = best_segmentations(words[i], pieces, n)
            choices = heapq.nsmallest(n, ((loss + ways[0][0] - score, {**changed, i: ids} if k else changed)
                                          for loss, changed in choices for k, (score, ids) in enumerate(ways)), key=lambda c: c[0])
    return choices


# Kept by a Python worker from task to task.
_known: dict[str, KnownWords] = {}


def encode(df: DataFrame, text: str = "text", model: str | None = None, n: int = 2) -> DataFrame:
    """Add `segmentations`: the n best as structs of `score` and piece `ids`, best first.

    A NULL or empty text has one segmentation without pieces. Short texts may have fewer than n.
    """
    path = model or default_model()
    pieces = load_pieces(path)
    kind = ArrayType(StructType([StructField("score", DoubleType()), StructField("ids", ArrayType(IntegerType()))]))

    def compute(column: pa.Array) -> list[pa.Array]:
        if path not in _known:
            _known[path] = KnownWords(pieces)
        known = _known[path]
        texts = [pieces.segments(t) if t else [] for t in column.to_pylist()]
        numbers = known.find(list(chain.from_iterable(texts)))
        gaps, lengths = known.gap[numbers], known.count[numbers]
        best = known.ids[_runs(known.first[numbers], lengths)]
        total, place = (np.concatenate([[0], np.cumsum(x)]) for x in (known.score[numbers], lengths))
        ids, sizes, scores, counts, start = [best[:0]], [0], [], [0], 0
        for words in texts:
            stop = start + len(words)
            for loss, changed in best_of_text(words, gaps[start:stop], pieces, n):
                at, size = start, 0
                for i, other in sorted(changed.items()):
                    ids += best[place[at]:place[start + i]], np.array(other, np.int32)
                    size += len(ids[-2]) + len(other)
                    at = start + i + 1
                ids.append(best[place[at]:place[stop]])
                sizes.append(size + len(ids[-1]))
                scores.append(int(total[stop] - total[start] - loss) * UNIT)
            counts.append(len(scores))
            start = stop
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
        rows = pa.StructArray.from_arrays([pa.array(scores, pa.float64()), lists], ["score", "ids"])
        return [pa.ListArray.from_arrays(pa.array(counts, pa.int32()), rows)]

    return add_columns(df, text, [StructField("segmentations", kind)], compute)


def decoded(ids: Column, model: str | None = None) -> Column:
    """The text that an array of piece ids stands for; NULL ids give NULL."""
    pieces = load_pieces(model or default_model())
    raw = {i: p.encode().hex() for p, (_, i) in pieces.scores.items()} | {i: f"{b:02x}" for b, i in enumerate(pieces.byte_ids)}
    table = F.split(F.lit(",".join(raw.get(i, "") for i in range(max(raw) + 1))), ",")
    text = F.decode(F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), "")), "UTF-8")
    return F.substring(text, 2, 2**31 - 1)  # without the space that encoding puts in front


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, the score of its two best segmentations, and whether decoding restores the text."""
    docs = encode(read_table(spark, root, "documents").select("doc_id", "text"))
    best = F.col("segmentations")[0]
    return docs.select("doc_id", F.size(best["ids"]).cast("bigint").alias("n_pieces"), best["score"].alias("score"),
                       F.get("segmentations", F.lit(1))["score"].alias("second_score"), best["ids"].alias("ids"),
                       (decoded(best["ids"]) == F.coalesce("text", F.lit(""))).alias("restored"))
