"""FM-index of a sequence of word numbers: a Burrows-Wheeler transform in a bit-packed wavelet matrix."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Answers how often a number stands before a place. Keeps one bit per value and binary digit, and running counts."""

    def __init__(self, values: np.ndarray, distinct: int):
        self.digits = range(max(distinct - 1, 1).bit_length() - 1, -1, -1)
        self.levels = []
        for digit in self.digits:
            ones = (values >> digit & 1).astype(bool)
            bits = np.packbits(np.append(ones, np.zeros(128 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int32)[:-1]]).astype(np.int32)
            self.levels.append((bits, before, len(ones) - int(np.count_nonzero(ones))))
            values = np.concatenate([values[~ones], values[ones]])
        self.start = self._follow(np.arange(distinct), np.zeros(distinct, np.int64))

    def _follow(self, values: np.ndarray, places: np.ndarray) -> np.ndarray:
        for digit, (bits, before, zeros) in zip(self.digits, self.levels):
            word = places >> 6
            ones = before[word] + np.bitwise_count(bits[word] & ((np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)))
            places = np.where(values >> digit & 1, zeros + ones, places - ones)
        return places

    def rank(self, values: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For each pair: occurrences of the value before the place."""
        return self._follow(values, places) - self.start[values]


class WordIndex:
    """Finds all occurrences of phrases of up to ``depth`` words.

    ``words`` holds numbers from 0 to ``distinct`` - 1; 0 separates texts and occurs in no phrase.
    """

    def __init__(self, words: np.ndarray, distinct: int, depth: int):
        rank, sorted_words = words, 1
        while sorted_words < depth:
            # Sorted by twice as many words, or by ``depth``.
            shift = min(sorted_words, depth - sorted_words)
            rank = np.unique(rank * (int(rank.max(initial=0)) + 1) + np.roll(rank, -shift), return_inverse=True)[1]
            sorted_words += shift
        self.order = np.argsort(rank, kind="stable")
        self.before = WaveletMatrix(words[self.order - 1], distinct)
        self.below = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=distinct))])

    def match(self, words: np.ndarray, ends: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matching statistics of the phrases of ``words`` before ``ends``, which are indexed themselves.

        Backward search extends each phrase to the left until it has ``depth`` words or occurs only once. Returns the
        words matched so far and the interval of its occurrences in ``order``.
        """
        last = words[ends - 1]
        low, high = self.below[last], self.below[last + 1]
        matched = np.ones(len(ends), np.int64)
        for step in range(2, depth + 1):
            open_ = np.flatnonzero(high - low > 1)
            if not len(open_):
                break
            word = words[ends[open_] - step]
            bounds = self.before.rank(np.tile(word, 2), np.concatenate([low[open_], high[open_]])) + np.tile(self.below[word], 2)
            low[open_], high[open_] = np.split(bounds, 2)
            matched[open_] = step
        return matched, low, high
