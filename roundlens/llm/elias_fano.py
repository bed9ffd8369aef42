"""Elias-Fano coding of ascending integers: about two bits more than the high-low split needs.

Each number is cut in two. The low bits are stored as they are. The high bits are stored in unary: a
one for every number, and a zero for every step of the high part. The i-th number's high part is then
the place of the i-th one, less i. To find that place at once, the places of every ``SAMPLE``-th one
are kept; from there on a few bytes are searched.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLE = 512


@dataclass
class EliasFano:
    """``n`` ascending numbers from 0 to ``top``; ``self[i]`` reads one of them, ``self.all()`` all."""

    n: int
    top: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @staticmethod
    def low_bits(n: int, top: int) -> int:
        return max(0, (top // max(n, 1)).bit_length() - 1)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n, top = len(values), int(values[-1]) if len(values) else 0
        width = cls.low_bits(n, top)
        places = (values >> width) + np.arange(n)
        ones = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        ones[places] = 1
        low = (values[:, None] >> np.arange(width)) & 1
        return cls(n, top, np.packbits(low.astype(np.uint8), bitorder="little"), np.packbits(ones, bitorder="little"), places[::SAMPLE].astype(np.uint64))

    def all(self) -> np.ndarray:
        width = self.low_bits(self.n, self.top)
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        bits = np.unpackbits(self.low, count=self.n * width, bitorder="little").reshape(self.n, width)
        return ((places - np.arange(self.n)) << width) + bits.astype(np.int64) @ (1 << np.arange(width, dtype=np.int64))

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        width = self.low_bits(self.n, self.top)
        start, rest = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte, skipped = start // 8, start % 8
        while True:
            # the ones from the sampled one on, a few bytes at a time
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + 128], bitorder="little")[skipped:])
            if rest < len(ones):
                high = byte * 8 + skipped + int(ones[rest]) - i
                break
            rest, byte, skipped = rest - len(ones), byte + 128, 0
        first = i * width
        piece = np.unpackbits(self.low[first // 8 : (first + width + 7) // 8], bitorder="little")
        low = piece[first % 8 : first % 8 + width].astype(np.int64) @ (1 << np.arange(width, dtype=np.int64))
        return (high << width) + int(low)

    def to_bytes(self) -> bytes:
        sizes = np.array([self.n, self.top, len(self.low), len(self.high), len(self.samples)], np.int64)
        return b"".join(a.tobytes() for a in (sizes, self.low, self.high, self.samples))

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, top, low, high, samples = np.frombuffer(data, np.int64, 5).tolist()
        rest = np.frombuffer(data, np.uint8, offset=40)
        return cls(n, top, rest[:low], rest[low : low + high], rest[low + high : low + high + 8 * samples].view(np.uint8).copy().view(np.uint64))
