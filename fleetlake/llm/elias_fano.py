"""Elias-Fano coding of ascending numbers, with access to any one of them.

Of each number the low bits are stored as they are and the high bits as the
gaps between ones in a bit string: about 2 + log2(largest / count) bits each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Every so many numbers the place of the one in the high bits is kept.
SAMPLED = 256


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, numbers: np.ndarray) -> EliasFano:
        """`numbers`: not negative and ascending; equal ones may follow each other."""
        numbers = np.asarray(numbers, dtype=np.int64)
        if not len(numbers):
            return cls(0, 0, b"", b"", b"")
        low_bits = max(0, int(numbers[-1] // len(numbers)).bit_length() - 1)
        low = (numbers[:, None] >> np.arange(low_bits) & 1).astype(np.uint8)
        ones = (numbers >> low_bits) + np.arange(len(numbers))
        high = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
        high[ones] = 1
        pack = lambda bits: np.packbits(bits, bitorder="little").tobytes()
        return cls(len(numbers), low_bits, pack(low.ravel()), pack(high), ones[::SAMPLED].astype("<u4").tobytes())

    def _join(self, high: np.ndarray, first: int) -> np.ndarray:
        """Numbers from place `first` on, of which the high parts are given."""
        begin, end = first * self.low_bits, (first + len(high)) * self.low_bits
        octets = np.frombuffer(self.low, np.uint8)[begin // 8 : -(-end // 8)]
        bits = np.unpackbits(octets, bitorder="little")[begin % 8 :][: end - begin].reshape(len(high), self.low_bits)
        return (high << self.low_bits) + bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def decode(self) -> np.ndarray:
        """All numbers."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return self._join(ones - np.arange(self.count), 0)

    def select(self, place: int) -> int:
        """The number at `place`, from the bits between two samples."""
        if not 0 <= place < self.count:
            raise IndexError(place)
        samples = np.frombuffer(self.samples, "<u4")
        sample = place // SAMPLED
        begin = int(samples[sample])
        end = int(samples[sample + 1]) if sample + 1 < len(samples) else 8 * len(self.high)
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8)[begin // 8 : -(-end // 8)], bitorder="little")
        one = begin + int(np.flatnonzero(bits[begin % 8 :])[place % SAMPLED])
        return int(self._join(np.array([one - place]), place)[0])
