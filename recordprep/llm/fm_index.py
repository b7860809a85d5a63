"""An FM-index over a sequence of numbered words.

``FmIndex`` sorts the suffixes of a text, keeps the last column of the
sorted rotations in a wavelet matrix and finds phrases by backward search:
two rank queries for each word, whatever the length of the text.  Places
come from sampled suffix positions.  All queries work on many phrases at once.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling; only suffixes still tied are sorted again.

    Each 0 counts as a terminator of its own, smaller than any word, and the last symbol has to be 0.
    """
    n, ends = len(symbols), np.flatnonzero(symbols == 0)
    first = symbols.astype(np.int64) + len(ends)
    first[ends] = np.arange(len(ends))
    order = np.argsort(first, kind="stable")
    key, rank, step = first[order], np.empty(n, np.int64), 1
    slots = np.arange(n)
    while True:
        new = np.append(True, key[1:] != key[:-1])
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        tied = ~(new & np.append(new[1:], True))
        slots = slots[tied]
        if not len(slots):
            return order
        at = order[slots]
        key = rank[at] * n + rank[at + step]
        by = np.argsort(key, kind="stable")
        order[slots], key, step = at[by], key[by], step * 2


class WaveletMatrix:
    """Ranks of symbols in a sequence, one bit of the symbol for each level."""

    def __init__(self, sequence: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (sequence >> bit & 1).astype(bool)
            self.levels.append((bit, np.append(0, np.cumsum(ones)).astype(np.int32)))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        starts = np.zeros_like(ends)
        for bit, ones in self.levels:
            one, zeros = symbols >> bit & 1 == 1, len(ones) - 1 - ones[-1]
            starts = np.where(one, zeros + ones[starts], starts - ones[starts])
            ends = np.where(one, zeros + ones[ends], ends - ones[ends])
        return ends - starts


class FmIndex:
    """``symbols``: words numbered from 1, with a 0 after each passage; no phrase crosses a 0."""

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.ranks = WaveletMatrix(self.last, int(symbols.max()).bit_length())
        self.before = np.append(0, np.cumsum(np.bincount(symbols)))
        # passages begin at a sampled position, so a walk back never leaves its passage
        self.sampled = (order % sample == 0) | (self.last == 0)
        self.positions = order[self.sampled]
        self.place = np.cumsum(self.sampled, dtype=np.int32) - 1

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of sorted suffixes that begin with each phrase; phrases are rows, filled up with 0 on the left."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for words in phrases.T[::-1]:
            live = np.flatnonzero((words > 0) & (low < high))
            known = words[live] < len(self.before) - 1
            high[live[~known]] = low[live[~known]]
            live = live[known]
            word = words[live]
            low[live] = self.before[word] + self.ranks.rank(word, low[live])
            high[live] = self.before[word] + self.ranks.rank(word, high[live])
        return low, high

    def locate(self, slots: np.ndarray) -> np.ndarray:
        """Where in the text the sorted suffixes with these numbers begin."""
        slots, steps = slots.copy(), np.zeros(len(slots), np.int64)
        walking = np.flatnonzero(~self.sampled[slots])
        while len(walking):
            word = self.last[slots[walking]]
            slots[walking] = self.before[word] + self.ranks.rank(word, slots[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[slots[walking]]]
        return self.positions[self.place[slots]] + steps
