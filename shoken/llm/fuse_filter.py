"""Static binary-fuse filters: small tables that say whether a number may be in a fixed set.

Each number has three places in neighbouring segments of a table of bytes, and the bytes
there combine to its fingerprint. The table takes about nine bits a number. A number of the
set is always recognised; one in 256 others is, too.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from shoken.llm.arrow_text import mix


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment: int  # places in a segment, a power of two
    table: np.ndarray

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = mix(keys ^ mix(np.full(1, self.seed, np.uint64)))
        span, inner = np.uint64(len(self.table) - 2 * self.segment), np.uint64(self.segment - 1)
        first = ((h >> np.uint64(32)) * span) >> np.uint64(32)
        second = (first + np.uint64(self.segment)) ^ ((h >> np.uint64(18)) & inner)
        third = (first + np.uint64(2 * self.segment)) ^ (h & inner)
        return np.stack([first, second, third]).astype(np.int64), (mix(h) & np.uint64(255)).astype(np.uint8)

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        places, prints = self._places(keys)
        return np.bitwise_xor.reduce(self.table[places], axis=0) == prints


def build(keys: np.ndarray) -> FuseFilter:
    """The filter of a set of 64-bit numbers.

    Numbers that have a place to themselves are set aside, layer by layer, which frees places
    of others. In reverse order each can then set its own place without changing one set before.
    A seed that leaves some over is replaced by the next; larger tables follow if that goes on.
    """
    keys = np.unique(keys.astype(np.uint64))
    n = max(len(keys), 2)
    segment = min(1 << int(math.log(n) / math.log(3.33) + 2.25), 1 << 18)
    seed, factor = 0, max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    while True:
        segments = max(math.ceil(n * factor / segment), 3)
        out = FuseFilter(seed, segment, np.zeros(segments * segment, np.uint8))
        layers = _layers(out, keys)
        if layers is not None:
            break
        seed, factor = seed + 1, factor * 1.02
    places, prints = out._places(keys)
    for key, own in reversed(layers):
        out.table[own] = prints[key] ^ np.bitwise_xor.reduce(out.table[places[:, key]], axis=0)
    return out


def _layers(empty: FuseFilter, keys: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Layers of (number of the key, its own place), or None if some keys never get a place to themselves."""
    places, _ = empty._places(keys)
    number = np.arange(len(keys))
    users = np.bincount(places.ravel(), minlength=len(empty.table))
    who = np.zeros(len(empty.table), np.int64)  # sum of the numbers of a place's keys
    np.add.at(who, places.ravel(), np.tile(number, 3))
    layers, left = [], len(keys)
    check = np.flatnonzero(users == 1)
    while left:
        if not len(check):
            return None
        key, at = np.unique(who[check], return_index=True)
        layers.append((key, check[at]))
        freed = places[:, key].ravel()
        np.subtract.at(users, freed, 1)
        np.subtract.at(who, freed, np.tile(key, 3))
        left -= len(key)
        freed = np.unique(freed)
        check = freed[users[freed] == 1]
    return layers
