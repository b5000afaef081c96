"""Text columns as flat byte arrays, with vectorised words and rolling hashes.

A task gets Arrow batches; `blocks` cuts them into runs of rows of bounded text
size, so that the arrays of a block stay small however large a batch is. Only a
single text longer than the limit makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; a bijection for each seed."""
    x = values + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = [mix(np.arange(256, dtype=np.uint64), seed) for seed in (101, 202)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64, for n positions."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        made = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (made[0], made[1])
    return _powers


class RollingHash:
    """Hashes of any spans of a sequence of 64-bit codes, from one prefix sum."""

    def __init__(self, codes: np.ndarray):
        up, self._down = _power_tables(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * up[: len(codes)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of the window of that width at each position where one fits."""
        n = len(self._sums) - width
        if n <= 0:
            return np.empty(0, dtype=np.uint64)
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n])


@dataclass
class Block:
    """Some rows: their batch, the bytes of all texts and where each text starts."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray
    notes: dict[str, np.ndarray] | None = None

    @cached_property
    def lowered(self) -> np.ndarray:
        """The bytes with A-Z in lower case."""
        return _LOWER[self.data]

    @cached_property
    def byte_hash(self) -> RollingHash:
        """Hashes of any byte spans."""
        return RollingHash(_BYTE_CODES[0][self.data])

    @cached_property
    def words(self) -> Words:
        """Runs of bytes other than ASCII white space."""
        inside = ~_WHITE[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = self.offsets[1:] > self.offsets[:-1]
        heads, tails = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        first[heads] = inside[heads]
        last[tails] = inside[tails]
        starts = np.flatnonzero(first)
        return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.offsets))

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the lines between newlines, and each row's first line."""
        breaks = np.flatnonzero(self.data == 10)
        counts = np.diff(np.searchsorted(breaks, self.offsets)) + 1
        offsets = np.concatenate([[0], np.cumsum(counts)])
        starts, ends = np.empty(offsets[-1], np.int64), np.empty(offsets[-1], np.int64)
        first, last = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
        first[offsets[:-1]], last[offsets[1:] - 1] = True, True
        starts[first], starts[~first] = self.offsets[:-1], breaks + 1
        ends[last], ends[~last] = self.offsets[1:], breaks
        return starts, ends, offsets

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False, seed: int = 0) -> np.ndarray:
        """Hashes of byte spans; seeds 0 and 1 are independent."""
        return RollingHash(_BYTE_CODES[seed][self.lowered if lower else self.data]).spans(starts, ends)


@dataclass
class Words:
    """Byte ranges of words, and the index of each document's first word."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and n + 1 offsets. Null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.empty(0, np.uint8)
    return flat, at - at[0]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Runs of whole rows whose texts have about ``limit`` bytes at most."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield Block(batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
            row = end


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each range, one range after the other."""
    total = int(lengths.sum())
    if not total:
        return np.empty(0, dtype=np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow string column from bytes and n + 1 offsets."""
    large = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    return large.cast(pa.string())
