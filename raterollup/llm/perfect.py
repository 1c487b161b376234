"""Minimal perfect hashing: the numbers 0 to n - 1 for n known keys, in about four bits a key."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from raterollup.llm.words import mix


class Level(NamedTuple):
    """A bit for each slot that exactly one key hit, in words of 64, and the number of bits before each word."""

    bits: np.ndarray
    before: np.ndarray


def _slots(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    return mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(64 * words)


class PerfectHash:
    """Keys that share a slot with others go on to the next level, until none are left.

    ``of`` gives each known key a number of its own. Any number may come out for an unknown
    key, or -1, so callers keep the keys by number and compare.
    """

    def __init__(self, keys: np.ndarray):
        """``keys`` are different unsigned 64-bit integers."""
        self.size, self.levels, done = len(keys), [], 0
        while len(keys):
            words = len(keys) // 32 + 1
            slots = _slots(keys, len(self.levels), words)
            alone = np.bincount(slots.astype(np.int64), minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            counts = np.bitwise_count(bits).astype(np.int64)
            self.levels.append(Level(bits, done + np.cumsum(counts) - counts))
            done += int(counts.sum())
            keys = keys[~alone[slots]]

    def of(self, keys: np.ndarray) -> np.ndarray:
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for k, level in enumerate(self.levels):
            slots = _slots(keys[left], k, len(level.bits))
            word, bit = (slots >> np.uint64(6)).astype(np.int64), slots & np.uint64(63)
            own = level.bits[word] >> bit
            hit = own & np.uint64(1) == 1
            below = np.bitwise_count(level.bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (level.before[word] + below)[hit]
            left = left[~hit]
        return out
