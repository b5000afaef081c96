"""Compact n-gram levels: monotone sequences in Elias-Fano code."""

from __future__ import annotations

import numpy as np


class EliasFano:
    """Increasing 64-bit numbers: upper bits in unary, lower bits as they are.

    `find` searches only among the numbers that share the upper bits asked for.
    """

    def __init__(self, values: np.ndarray):
        n = max(len(values), 1)
        top = int(values[-1]) if len(values) else 0
        self.low_bits = np.uint64(max((top // n).bit_length() - 1, 0))
        upper = (values >> self.low_bits).astype(np.int64)
        bits = np.zeros(len(values) + (int(upper[-1]) if len(values) else 0) + 2, dtype=bool)
        bits[upper + np.arange(len(values))] = True
        self.upper, self.n_bits = np.packbits(bits), len(bits)
        kind = np.uint8 if self.low_bits <= 8 else np.uint16 if self.low_bits <= 16 else np.uint32 if self.low_bits <= 32 else np.uint64
        self.lower = (values & ((np.uint64(1) << self.low_bits) - np.uint64(1))).astype(kind)

    def starts(self) -> np.ndarray:
        """The index of the first number of each upper part, and the count at the end."""
        zeros = np.flatnonzero(np.unpackbits(self.upper, count=self.n_bits) == 0)
        return np.concatenate([[0], zeros - np.arange(len(zeros))])

    def values(self) -> np.ndarray:
        """All numbers."""
        upper = np.flatnonzero(np.unpackbits(self.upper, count=self.n_bits)) - np.arange(len(self.lower))
        return (upper.astype(np.uint64) << self.low_bits) | self.lower

    def find(self, values: np.ndarray) -> np.ndarray:
        """The index of each value, or -1."""
        starts = self.starts()
        upper = values >> self.low_bits
        inside = upper < np.uint64(len(starts) - 1)
        place = np.where(inside, upper, 0).astype(np.int64)
        low, high = starts[place], np.where(inside, starts[place + 1], starts[place])
        ends, wanted = high.copy(), values & ((np.uint64(1) << self.low_bits) - np.uint64(1))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (self.lower[np.minimum(middle, len(self.lower) - 1)] < wanted)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        hit = low < ends
        hit[hit] = self.lower[low[hit]] == wanted[hit]
        return np.where(hit, low, -1)


#: Quantised logarithms have this step and reach 16 digits.
STEP = 1 / 2000


def packed_logs(logs: np.ndarray) -> np.ndarray:
    """Decimal logarithms in two bytes each."""
    return np.clip(np.rint(logs / STEP), -32000, 32000).astype(np.int16)


def unpacked(codes: np.ndarray) -> np.ndarray:
    return codes * STEP


class Level:
    """The children of each node of the level above, in order below it, with quantised logarithms.

    Monotone pointers in Elias-Fano code say where the children of each node begin.
    """

    def __init__(self, n_parents: int, edges: np.ndarray, **logs: np.ndarray):
        """``edges`` are sorted: the number of the parent * 2**32 + the 32-bit child."""
        self.pointers = EliasFano(np.searchsorted(edges, np.arange(n_parents + 1, dtype=np.uint64) << np.uint64(32)).astype(np.uint64))
        self.children = edges.astype(np.uint32)
        self.logs = {name: packed_logs(values) for name, values in logs.items()}

    def find(self, parents: np.ndarray, children: np.ndarray) -> np.ndarray:
        """The node of each child, or -1: its successor among the children of that parent only."""
        pointers = self.pointers.values().astype(np.int64)
        low, ends = pointers[parents], pointers[parents + 1]
        found, open_ = np.full(len(low), -1), np.flatnonzero(low < ends)
        low, high, ends, wanted = low[open_], ends[open_], ends[open_], children[open_]
        for _ in range(int((high - low).max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            less = (self.children[np.minimum(middle, len(self.children) - 1)] < wanted) & (low < high)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        hit = np.flatnonzero(low < ends)
        hit = hit[self.children[low[hit]] == wanted[hit]]
        found[open_[hit]] = low[hit]
        return found

    def weights(self, name: str, nodes: np.ndarray, unseen: np.ndarray) -> np.ndarray:
        """A logarithm of each node, or its value in ``unseen`` where the node is -1."""
        logs, seen = unseen.astype(np.float64), nodes >= 0
        logs[seen] = unpacked(self.logs[name][nodes[seen]])
        return logs


class NgramTrie:
    """Words; below each, the words before it; below those, the words before them."""

    def __init__(self, words: np.ndarray, contexts: np.ndarray, pairs: Level, triples: Level):
        """``words`` and ``contexts`` are sorted; ``pairs`` has their numbers."""
        self.words, self.contexts, self.pairs, self.triples = EliasFano(words), EliasFano(contexts), pairs, triples

    def find(self, before: np.ndarray, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nodes of each pair and of each triple of words, -1 for those not seen."""
        node, second = self.words.find(word), self.contexts.find(context)
        pair, triple = np.full(len(word), -1), np.full(len(word), -1)
        known = np.flatnonzero((node >= 0) & (second >= 0))
        pair[known] = self.pairs.find(node[known], second[known].astype(np.uint32))
        known = np.flatnonzero(pair >= 0)
        triple[known] = self.triples.find(pair[known], before[known])
        return pair, triple
