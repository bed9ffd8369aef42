"""Words, word hashes and window hashes of whole texts, as numpy arrays.

The text operators all need the same three things from a batch of documents: where its words
are, a 64-bit hash of each word, and a hash of every run of L words. Here a batch is one byte
buffer, so each step is a few passes of numpy over all its documents at once and no Python
object is made per word. Hashes depend on the words alone, never on the batch, the task or the
machine, so they can be compared across the whole table.

Batches are cut to a quarter of a megabyte of text before any array is made. One document is never cut,
so a very long text costs memory in proportion to its own length only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

#: Word bytes when words are runs of anything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Word bytes when words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
for _low, _high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    ALPHANUMERIC[_low:_high] = True

_U = np.uint64
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class _Powers:
    """Powers of an odd base modulo 2**64, and of its inverse; longer tables are made on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (
                np.multiply.accumulate(np.concatenate([[_U(1)], np.full(size - 1, _U(b))]))
                for b in (self.base, self.inverse)
            )
        return self.up[:n], self.down[:n]


_BYTE_POWERS = _Powers(0x9E3779B97F4A7C13)
_WORD_POWERS = _Powers(0xD6E8FEB86659FD93)


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for many runs, from one prefix sum."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def run_hashes_of_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every run."""
    return _run_hashes(_BYTE_VALUES[data], starts, ends, _BYTE_POWERS)


@dataclass
class Words:
    """The words of some documents: word i is ``data[start[i]:end[i]]`` and stands in row ``row[i]``.

    Row r has the words ``first[r]`` to ``first[r + 1] - 1``.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of every word; ``fold_case`` treats A-Z as a-z."""
        values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[self.data]
        return _run_hashes(values, self.start, self.end, _BYTE_POWERS)

    def windows(self, length: int) -> np.ndarray:
        """Index of the first word of every run of ``length`` words that stays in one row."""
        last = np.repeat(self.first[1:] - length, self.counts)
        return np.flatnonzero(np.arange(len(self.start)) <= last)


def window_hashes(word_hashes: np.ndarray, starts: np.ndarray, length) -> np.ndarray:
    """A 64-bit hash of the ``length`` words from each start on."""
    return _run_hashes(word_hashes, starts, starts + length, _WORD_POWERS)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text begins; null is an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def split_words(column: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Find the words of a text column: the longest runs of ``word_bytes`` inside each text."""
    data, offsets = text_buffer(column)
    inside = word_bytes[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(begins)
    return Words(data, offsets, start, np.flatnonzero(stops) + 1, np.searchsorted(start, offsets))


def sliced(batches: Iterable[pa.RecordBatch], *columns: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds at most ``size`` bytes in its text ``columns``, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = sum(text_buffer(batch.column(column))[1] for column in columns or ("text",))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
