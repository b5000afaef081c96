"""Minimal perfect hashing of 64-bit keys with numpy."""

from __future__ import annotations

import numpy as np

from tracklens.llm.textarrays import mix


class PerfectHash:
    """Maps n distinct keys to 0..n-1 with about three bits a key.

    Each level is a bit array of twice as many bits as keys are left; a key that has
    a bit to itself stays there, the others go to the next level. A key's number is
    the count of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self._starts = np.cumsum([0, *(int(bits.sum()) for bits in levels)])
        self._ranks = [np.cumsum(bits, dtype=np.int64) - 1 for bits in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            slots = mix(keys, len(levels) + 1) % np.uint64(max(64, 2 * len(keys)))
            uses = np.bincount(slots.astype(np.int64), minlength=max(64, 2 * len(keys)))
            levels.append(uses == 1)
            keys = keys[uses[slots.astype(np.int64)] != 1]
        return cls(levels)

    def __len__(self) -> int:
        return int(self._starts[-1])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; for a key outside the set, any number or -1."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            slots = (mix(keys[left], level + 1) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[slots]
            found[left[hit]] = self._starts[level] + self._ranks[level][slots[hit]]
            left = left[~hit]
        return found

    def pack(self) -> list[bytes]:
        return [len(bits).to_bytes(8, "little") + np.packbits(bits).tobytes() for bits in self.levels]

    @classmethod
    def unpack(cls, levels: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(x, np.uint8, offset=8), count=int.from_bytes(x[:8], "little")).astype(bool) for x in levels])
