"""The binary Golay code (23, 12): every 23-bit word lies within 3 bits of one codeword."""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH, CHECKS = 23, 11
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR = 0b110001110101


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each word by the generator."""
    rest = words.astype(np.uint32)
    for bit in range(LENGTH - 1, CHECKS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - CHECKS)), rest)
    return rest


@cache
def _errors() -> np.ndarray:
    """The lightest error of each syndrome; those of up to 3 bits take up all syndromes."""
    patterns = np.array(
        [sum(1 << bit for bit in bits) for weight in range(4) for bits in combinations(range(LENGTH), weight)],
        dtype=np.uint32,
    )
    table = np.zeros(1 << CHECKS, dtype=np.uint32)
    table[syndrome(patterns)] = patterns
    return table


def nearest_index(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword nearest to each word."""
    return (words.astype(np.uint32) ^ _errors()[syndrome(words)]) >> CHECKS


def nearby_indices(words: np.ndarray, width: int = LENGTH) -> np.ndarray:
    """For each word, the indices of codewords nearest to it or to a word one bit away.

    Flips the lowest `width` bits. The first column is the word's own index;
    repeated indices are -1.
    """
    flips = np.concatenate([[0], 1 << np.arange(width)]).astype(np.uint32)
    found = nearest_index(words.astype(np.uint32)[:, None] ^ flips).astype(np.int32)
    order = np.argsort(found, axis=1, kind="stable")
    ordered = np.take_along_axis(found, order, axis=1)
    again = np.zeros(found.shape, dtype=bool)
    again[:, 1:] = ordered[:, 1:] == ordered[:, :-1]
    repeated = np.zeros(found.shape, dtype=bool)
    np.put_along_axis(repeated, order, again, axis=1)
    found[repeated] = -1
    return found
