"""Texts of Arrow batches as arrays of bytes and words, for operators that run inside Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 2 << 20  # text worked on at once; one longer text is worked on alone

WHITE = bytes([0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# One random odd number per byte value, and powers of an odd number, for word hashes.
_SALT = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        _tables["up"], _tables["down"] = _powers(_BASE, size), _powers(_INVERSE, size)
    return _tables["up"], _tables["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets of each text; NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, at - at[0]


class Words:
    """Words of several texts in a row: byte bounds, text number and a 64-bit hash of each word.

    A word is a run of bytes for which `is_word` (256 flags) holds; A-Z count as lower case.
    """

    def __init__(self, column: pa.Array, is_word: np.ndarray):
        raw, offsets = text_bytes(column)
        self.texts, n = len(column), len(raw)
        self.bytes = _LOWER[raw]
        inside = np.zeros(n + 1, dtype=bool)
        inside[:n] = is_word[self.bytes]
        edge = np.zeros(n + 1, dtype=bool)
        edge[offsets] = True
        before = np.zeros(n + 1, dtype=bool)
        before[1:] = inside[:n]
        self.start = np.flatnonzero(inside & (~before | edge))
        self.end = np.flatnonzero(before & (~inside | edge))
        self.text = np.searchsorted(offsets, self.start, side="right") - 1
        up, down = _power_tables(n + 1)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_SALT[self.bytes] * up[:n], out=total[1:])
        self.hash = mix((total[self.end] - total[self.start]) * down[self.start] + (self.end - self.start).astype(np.uint64))
        # Words of text i are first[i] to first[i + 1].
        self.first = np.searchsorted(self.start, offsets)

    def equal(self, at: np.ndarray, other: Words, there: np.ndarray) -> np.ndarray:
        """Whether the words with the numbers `at` are, byte for byte, those of `other` with the numbers `there`."""
        same = self.end[at] - self.start[at] == other.end[there] - other.start[there]
        left, right = self.start[at[same]], other.start[there[same]]
        if len(left):
            length = self.end[at[same]] - left
            first = np.cumsum(length) - length
            step = np.arange(length.sum()) - np.repeat(first, length)
            bytes_agree = self.bytes[np.repeat(left, length) + step] == other.bytes[np.repeat(right, length) + step]
            same[same] = np.logical_and.reduceat(bytes_agree, first)
        return same


def slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about SLICE_BYTES of text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def add_columns(df: DataFrame, text: str, fields: list[StructField],
                compute: Callable[[pa.Array], list[pa.Array]], also: tuple[str, ...] = ()) -> DataFrame:
    """Add columns computed from the texts of each slice; same-named columns are replaced.

    `compute` gets the text column of a slice, and the columns named in `also`, and returns one array per field.
    """
    names = {f.name.lower() for f in fields}
    kept = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in names]
    schema = StructType([*[df.schema.fields[i] for i in kept], *fields])
    place, others = df.columns.index(text), [df.columns.index(c) for c in also]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, place):
                new = compute(part.column(place), *[part.column(i) for i in others])
                yield pa.RecordBatch.from_arrays([*[part.column(i) for i in kept], *new], names=schema.names)

    return df.mapInArrow(run, schema)
