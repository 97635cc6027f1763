"""Token counts by dynamic programming over a trie of pre-tokens.

The number of tokens of a text is the number of pieces in its most probable
segmentation under a unigram model. Texts are cut into pre-tokens that no piece
crosses. The distinct pre-tokens of a task go into one trie, whose nodes hold the
forward score and token count of their prefix. A prefix shared by many pre-tokens is
thus scored once, and the node where a pre-token ends gives its count.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField

from shoken.llm.arrow_text import add_columns
from shoken.llm.pieces import Pieces, default_model, load_pieces
from shoken.sources.tables import read_table

MOST_NODES = 1_000_000  # a trie that grows beyond this is started anew, which bounds its memory


class PrefixTrie:
    """Prefixes of pre-tokens with the score and token count of their best segmentation."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.clear()

    def clear(self) -> None:
        self.child: dict[int, int] = {}
        self.score, self.tokens = [0], [0]
        self.counts: dict[str, int] = {}

    def count(self, pretoken: str) -> int:
        known = self.counts.get(pretoken)
        if known is None:
            if len(self.score) > MOST_NODES:
                self.clear()
            known = self.counts[pretoken] = self.tokens[self._insert(pretoken)]
        return known

    def _insert(self, word: str) -> int:
        path, node, child = [0], 0, self.child
        for end, letter in enumerate(word, 1):
            edge = node << 21 | ord(letter)
            node = child.get(edge, 0)
            if not node:
                node = child[edge] = len(self.score)
                self._score(word, end, path)
            path.append(node)
        return node

    def _score(self, word: str, end: int, path: list[int]) -> None:
        scores, pieces = self.score, self.pieces.scores
        size = len(word[end - 1].encode("utf-8", "surrogatepass"))
        before = path[end - 1]
        best, tokens = scores[before] + size * self.pieces.byte_score, self.tokens[before] + size
        for start in range(max(0, end - self.pieces.longest), end):
            piece = pieces.get(word[start:end])
            if piece:
                total = scores[path[start]] + piece[0]
                if total > best:
                    best, tokens = total, self.tokens[path[start]] + 1
        scores.append(best)
        self.tokens.append(tokens)


_tries: dict[str, PrefixTrie] = {}  # kept by a Python worker from task to task


def count_tokens(df: DataFrame, text: str = "text", model: str | None = None) -> DataFrame:
    """Add `n_tokens` to `df`. A NULL or empty text has none.

    `model` is a SentencePiece file that the caller can read; its pieces travel to the tasks.
    """
    path = model or default_model()
    pieces = load_pieces(path)

    def compute(column: pa.Array) -> list[pa.Array]:
        trie = _tries.setdefault(path, PrefixTrie(pieces))
        count = trie.count
        return [pa.array([sum(map(count, pieces.segments(t))) if t else 0 for t in column.to_pylist()], pa.int64())]

    return add_columns(df, text, [StructField("n_tokens", LongType())], compute)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document."""
    return count_tokens(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")
