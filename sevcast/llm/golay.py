"""The perfect binary Golay code of length 23: every 23-bit word is within 3 bits of one codeword."""

from __future__ import annotations

import numpy as np

# Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
LENGTH, CHECK_BITS = 23, 11


def syndromes(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the generator; codewords have remainder 0."""
    left = values.astype(np.int64)
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        left = np.where(left >> bit & 1, left ^ (GENERATOR << (bit - CHECK_BITS)), left)
    return left


def errors_by_syndrome() -> np.ndarray:
    """The one error pattern of at most 3 bits behind each of the 2,048 syndromes."""
    bits = [1 << i for i in range(LENGTH)]
    patterns = {0, *bits, *(a | b for a in bits for b in bits), *(a | b | c for a in bits for b in bits for c in bits)}
    patterns = np.array(sorted(patterns), dtype=np.int64)
    table = np.zeros(1 << CHECK_BITS, dtype=np.int64)
    table[syndromes(patterns)] = patterns
    return table


def codeword_index(values: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """The 12 message bits of the codeword nearest to each 23-bit word; ``errors`` is errors_by_syndrome()."""
    return (values ^ errors[syndromes(values)]) >> CHECK_BITS


def nearby_codewords(bits: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """For every word of ``bits`` bits, the distinct codewords nearest to it or to a one-bit change of it.

    Two words that differ in at most one bit share a codeword: the one nearest to either of them is in
    both lists. Returned as the flat lists and the start of each word's list (with the end last).
    """
    word = np.arange(1 << bits, dtype=np.int64)
    own = codeword_index(word, errors_by_syndrome())
    found = np.stack([own] + [own[word ^ (1 << i)] for i in range(bits)], axis=1)
    found.sort(axis=1)
    fresh = np.ones(found.shape, dtype=bool)
    fresh[:, 1:] = found[:, 1:] != found[:, :-1]
    return found[fresh], np.concatenate([[0], np.cumsum(fresh.sum(axis=1))])
