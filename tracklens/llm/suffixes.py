"""Suffix arrays of byte texts, sorted in two stages."""

from __future__ import annotations

import numpy as np


def _eight_bytes(text: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from each position on as one number, the first byte on top."""
    padded = np.concatenate([text, np.zeros(depth + 16, np.uint8)])
    keys = np.zeros(len(text) + depth + 8, np.uint64)
    for i in range(8):
        keys = (keys << np.uint64(8)) | padded[i : i + len(keys)]
    return keys


def _sorted_directly(at: np.ndarray, keys: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` bytes that follow, eight more in each round."""
    at = at[np.argsort(keys[at], kind="stable")]
    same = np.concatenate([[False], keys[at[1:]] == keys[at[:-1]]]) if len(at) else np.zeros(0, bool)
    group = np.cumsum(~same)
    for offset in range(8, depth, 8):
        tied = same.copy()
        tied[:-1] |= same[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            break
        own, found = at[places], keys[at[places] + offset]
        order = np.lexsort((found, group[places]))
        at[places], found = own[order], found[order]
        equal = np.concatenate([[False], (found[1:] == found[:-1]) & (group[places][1:] == group[places][:-1])])
        same[places] = equal
        group = np.cumsum(~same)
    return at


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes, in the order of at least their first ``depth`` bytes.

    Only suffixes smaller than their successor are sorted directly. The others follow
    from one scan over the buckets of first bytes: whatever is in place puts the suffix
    before it, if that is larger, at the next free place of its bucket.
    """
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    # A run of equal bytes is as the byte after it says; the last suffix counts as smaller.
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    rises = np.append(text[change[:-1] + 1] > text[change[:-1]], True)
    smaller = np.repeat(rises, np.diff(change, prepend=-1))
    direct = _sorted_directly(np.flatnonzero(smaller), _eight_bytes(text, depth), depth)
    cuts = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    done: list[np.ndarray] = []

    def place_before(found: np.ndarray, byte: int) -> np.ndarray:
        """Queue the larger suffixes before these; return those of the same bucket."""
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        heads = np.flatnonzero(np.diff(first, prepend=-1)) if len(first) else []
        again = before[:0]
        for a, b in zip(heads, [*heads[1:], len(first)]):
            if first[a] == byte:
                again = before[a:b]
            else:
                waiting[first[a]].append(before[a:b])
        return again

    for byte in range(256):
        wave = np.concatenate(waiting[byte]) if waiting[byte] else direct[:0]
        while len(wave):
            done.append(wave)
            wave = place_before(wave, byte)
        own = direct[cuts[byte] : cuts[byte + 1]]
        if len(own):
            done.append(own)
            place_before(own, byte)
    return np.concatenate(done)


def repeated_starts(text: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """Which positions start a string of that length that another valid one starts too."""
    order = suffix_array(text, length)
    order = order[valid[order]]
    keys = _eight_bytes(text, length)
    pairs = np.arange(len(order) - 1) if len(order) > 1 else np.empty(0, np.int64)
    for offset in [*range(0, length - 7, 8), length - 8]:
        pairs = pairs[keys[order[pairs] + offset] == keys[order[pairs + 1] + offset]]
    found = np.zeros(len(text), dtype=bool)
    found[order[pairs]] = True
    found[order[pairs + 1]] = True
    return found
