"""A bidirectional FM-index over a vocabulary, and searches in it that allow one error.

The index holds each word between delimiters, once as written and once
reversed, as sorted suffixes with the letter before each in a wavelet matrix.  A pattern is a range of
suffixes in either order.  Adding a letter at one end narrows the range there by ranks, and the
other range by how many smaller letters stood in that place, so a pattern can grow at both ends.

All searches run on many patterns at once.
"""

from __future__ import annotations

import numpy as np

from recordprep.llm.fm_index import suffix_order


class _Letters:
    """A sequence of letters as a wavelet matrix: ranks, and the letters of a range, with the smaller ones counted."""

    def __init__(self, sequence: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (sequence >> bit & 1).astype(bool)
            self.levels.append((bit, np.append(0, np.cumsum(ones)).astype(np.int32)))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])
        self.origin = np.searchsorted(_reversed_bits(sequence, bits), _reversed_bits(np.arange(1 << bits), bits))

    def follow(self, letters: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each letter occurs before ``low`` and before ``high``, and how many between them are smaller."""
        smaller = np.zeros_like(low)
        for bit, ones in self.levels:
            one, zeros = letters >> bit & 1 == 1, len(ones) - 1 - ones[-1]
            low_ones, high_ones = ones[low], ones[high]
            smaller += np.where(one, high - low - (high_ones - low_ones), 0)
            low, high = np.where(one, zeros + low_ones, low - low_ones), np.where(one, zeros + high_ones, high - high_ones)
        return low - self.origin[letters], high - self.origin[letters], smaller

    def between(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The different letters of each range in ascending order: the range's number, the letter, and its ranks as in ``follow``."""
        which, letters = np.arange(len(low)), np.zeros(len(low), np.int64)
        for bit, ones in self.levels:
            zeros, low_ones, high_ones = len(ones) - 1 - ones[-1], ones[low], ones[high]
            low, high = np.concatenate([low - low_ones, zeros + low_ones]), np.concatenate([high - high_ones, zeros + high_ones])
            which, letters = np.tile(which, 2), np.concatenate([letters, letters | 1 << bit])
            held = low < high
            low, high, which, letters = low[held], high[held], which[held], letters[held]
        order = np.lexsort((letters, which))
        low, high, which, letters = (x[order] for x in (low, high, which, letters))
        return which, letters, low - self.origin[letters], high - self.origin[letters]


def _reversed_bits(values: np.ndarray, bits: int) -> np.ndarray:
    """Keys by which the last level of a wavelet matrix is sorted."""
    return sum((values >> i & 1) << bits - 1 - i for i in range(bits))


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words end to end, and where each begins (one more entry than words)."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64), np.append(0, np.cumsum(list(map(len, words)))).astype(np.int64)


class _Side:
    """Suffixes of the words in one direction; ``words`` are different and in order."""

    def __init__(self, words: list[str], alphabet: np.ndarray):
        codes, ends = _codes(words)
        text = np.append(np.insert(np.searchsorted(alphabet, codes) + 1, ends[:-1], 0), 0)
        before = text[suffix_order(text) - 1]
        before[0] = len(alphabet) + 1  # nothing stands before the first delimiter
        self.letters = _Letters(before, int(len(alphabet) + 1).bit_length())
        self.starts = np.append(0, np.cumsum(np.bincount(text, minlength=len(alphabet) + 1)))


class TwoWayIndex:
    """``words`` are different words without a null character; ``asked`` are words that will be searched."""

    def __init__(self, words: list[str], asked: list[str]):
        self.alphabet = np.unique(np.concatenate([_codes(words)[0], _codes(asked)[0]]))
        self.words = sorted(words)
        self.forward = _Side(self.words, self.alphabet)
        self.mirrored = sorted(w[::-1] for w in words)
        self.backward = _Side(self.mirrored, self.alphabet)

    def near(self, asked: list[str], exact: np.ndarray, from_end: bool = False) -> tuple[np.ndarray, list[str]]:
        """The words one inserted, deleted or replaced letter away from each asked one, with the error behind its first ``exact``
        letters, or, ``from_end``, before its last ones.  Returns the number of the asked word and the found word, for each find."""
        if not self.words or not asked:
            return np.zeros(0, np.int64), []
        if from_end:
            which, found = _one_error(self.backward, self.forward, *self._pattern([w[::-1] for w in asked]), exact)
            return which, [self.mirrored[i][::-1] for i in found.tolist()]
        which, found = _one_error(self.forward, self.backward, *self._pattern(asked), exact)
        return which, [self.words[i] for i in found.tolist()]

    def _pattern(self, asked: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Letters of the asked words, each with a delimiter behind it, and where each begins."""
        codes, ends = _codes(asked)
        return np.insert(np.searchsorted(self.alphabet, codes) + 1, ends[1:], 0), ends[:-1] + np.arange(len(asked))


def _one_error(left: _Side, right: _Side, pattern: np.ndarray, begin: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Match the first ``exact`` letters of each word from the middle to the left, with the delimiter before them, then the others to the
    right with one error.  Returns the word's number and the rank of the found word, once for each."""

    def grow(side: _Side, letters, own, other, size):
        """Add a letter at the side whose range is ``own``."""
        low, high, smaller = side.letters.follow(letters, own, own + size)
        return side.starts[letters] + low, other + smaller, high - low

    which, place = np.arange(len(begin)), begin + exact - 1
    first = pattern[place]
    low, mirrored, size = left.starts[first], right.starts[first], left.starts[first + 1] - left.starts[first]
    done = []
    while len(which):
        place = place - 1
        letters = np.where(place < begin[which], 0, pattern[np.maximum(place, 0)])
        low, mirrored, size = grow(left, letters, low, mirrored, size)
        held, whole = size > 0, place < begin[which]
        done.append([x[held & whole] for x in (which, low, mirrored, size)])
        held &= ~whole
        which, place, low, mirrored, size = (x[held] for x in (which, place, low, mirrored, size))
    which, low, mirrored, size = map(np.concatenate, zip(*done))
    place = begin[which] + exact[which]

    wrong = []  # ranges with their one error behind them
    while len(which):
        want = pattern[place]
        inside = want > 0
        # the word found lacks this letter; of several equal ones, the last is taken to be missing
        lacks = inside & (want != pattern[np.minimum(place + 1, len(pattern) - 1)])
        wrong.append([x[lacks] for x in (which, place + 1, low, mirrored, size)])
        at, letters, begins, ends = right.letters.between(mirrored, mirrored + size)
        count = ends - begins
        before = np.cumsum(count) - count
        before -= before[np.searchsorted(at, at)]
        grown = [which[at], place[at], low[at] + before, right.starts[letters] + begins, count]
        other = (letters != want[at]) & (letters > 0)
        wrong.append([x[other] for x in grown])  # it has a further letter here
        replaced = other & inside[at]
        wrong.append([grown[0][replaced], grown[1][replaced] + 1, *(x[replaced] for x in grown[2:])])
        same = (letters == want[at]) & inside[at]
        which, place, low, mirrored, size = (x[same] for x in grown)
        place = place + 1

    which, place, low, mirrored, size = map(np.concatenate, zip(*wrong)) if wrong else [np.zeros(0, np.int64)] * 5
    found = []
    while len(which):
        letters = pattern[place]
        mirrored, low, size = grow(right, letters, mirrored, low, size)
        held, whole = size > 0, letters == 0
        found.append((which[held & whole], low[held & whole]))
        held &= ~whole
        which, place, low, mirrored, size = which[held], place[held] + 1, low[held], mirrored[held], size[held]
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))
