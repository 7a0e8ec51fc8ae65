"""Minimal perfect hashes: ``n`` keys take the slots 0 to ``n - 1``, each its own.

A shard of keys is hashed into a bitmap with room for twice as many.  Keys that are alone
at their bit stay; the others go on to a smaller bitmap, and so on.  A key's slot is the
number of bits set before its own, so the hash takes about three bits a key.  A key that
was never stored also ends at some slot, so each slot keeps its key for comparison.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from reelstats.llm.words import mix

#: Step between the hashes of two levels, and the bits of a level for each key.
LEVEL_STEP, ROOM = 0xA0761D6478BD642F, 2


def _bit(keys: np.ndarray, level: int, words: np.ndarray | int) -> np.ndarray:
    return mix(keys + np.uint64(level * LEVEL_STEP % 2**64)) % (np.asarray(words, np.uint64) * np.uint64(64))


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For distinct 64-bit ``keys``: words of each level, their bits, and the keys' order by slot."""
    if len(np.unique(keys)) < len(keys):
        raise ValueError("keys repeat")
    left, sizes, bits, order = np.arange(len(keys)), [], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    while len(left):
        words = -(-ROOM * len(left) // 64)
        at = _bit(keys[left], len(sizes), words).astype(np.int64)
        alone = np.bincount(at, minlength=64 * words) == 1
        settled = alone[at]
        order.append(left[settled][np.argsort(at[settled])])
        bits.append(np.packbits(alone, bitorder="little").view("<u8"))
        left = left[~settled]
        sizes.append(words)
    return np.array(sizes, np.int64), np.concatenate(bits), np.concatenate(order)


class PerfectHashes:
    """Several shards side by side; their slots are numbered on from shard to shard."""

    def __init__(self, shards: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        """Each shard: words of each level, their bits, and the keys by slot."""
        sizes, bits, keys = zip(*shards)
        self.keys = np.concatenate(keys)
        self.first = np.concatenate([[0], np.cumsum([len(k) for k in keys])])
        self.words = np.zeros((max(map(len, sizes)) + 1, len(sizes)), np.int64)
        for shard, size in enumerate(sizes):
            self.words[:len(size), shard] = size
        ends = np.cumsum(self.words.T.ravel()).reshape(self.words.T.shape).T
        self.start = ends - self.words
        self.bits = np.concatenate(bits)
        self.before = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64) - np.bitwise_count(self.bits)

    def find(self, keys: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """The slot of each key in its shard, or -1 where it is not stored."""
        slots, live = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, words in enumerate(self.words):
            live = live[words[shards[live]] > 0]
            if not len(live):
                break
            shard = shards[live]
            bit = _bit(keys[live], level, words[shard])
            word, bit = self.start[level][shard] + (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
            held = self.bits[word]
            set_ = (held >> bit) & np.uint64(1) == 1
            slots[live[set_]] = (self.before[word] + np.bitwise_count(held & ((np.uint64(1) << bit) - np.uint64(1))))[set_]
            live = live[~set_]
        known = np.flatnonzero(slots >= 0)
        slots[known[self.keys[slots[known]] != keys[known]]] = -1
        return slots
