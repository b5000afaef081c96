"""Byte-level BPE ids of many texts, encoding each distinct word once in a while.

The split pattern of the vocabulary never joins a word to what stands before its
leading white space, so a text's ids are those of its pieces ``white space + word``
in a row. Distinct pieces are encoded together and kept in a cache of bounded size.
"""

from __future__ import annotations

import base64
import os
import re
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken

from tracklens.llm.textarrays import Block, ragged

VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE_PIECES = 400_000

#: White space beyond ASCII in UTF-8; a text that has some is encoded as one piece.
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder of vocabulary files, by default that of ``TOKENIZER_DIR``."""
    return folder or os.environ["TOKENIZER_DIR"]


class PieceTokenizer:
    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self._bpe = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self._sizes[rank] = len(token)
        self._forget()

    @classmethod
    def load(cls, folder: str) -> PieceTokenizer:
        return cls(Path(folder, VOCABULARY).read_bytes())

    def _forget(self) -> None:
        self._known: dict[int, int] = {}
        self._starts = self._lengths = np.empty(0, np.int64)
        self._ids = np.empty(0, np.uint32)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and n + 1 offsets."""
        data, offsets = block.data, block.offsets
        rows = len(offsets) - 1
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(rows + 1, np.int64)
        whole = np.zeros(rows, dtype=bool)
        wide = [m.start() for m in _WIDE_SPACE.finditer(data.data)]
        whole[np.searchsorted(offsets, wide, side="right") - 1] = True

        words = block.words
        edges = np.zeros(len(data) + 1, dtype=np.int8)
        edges[words.starts] += 1
        edges[words.ends] -= 1
        white = np.cumsum(edges[:-1], dtype=np.int8) == 0
        cut = white.copy()
        cut[1:] &= ~white[:-1]
        filled = offsets[1:] > offsets[:-1]
        for row in np.flatnonzero(whole):
            cut[offsets[row] : offsets[row + 1]] = False
        cut[offsets[:-1][filled]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        owners = np.searchsorted(offsets, starts, side="right") - 1

        codes, pieces = pd.factorize(block.span_hashes(starts, ends))
        first = np.empty(len(pieces), np.int64)
        first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
        if len(self._known) + len(pieces) > CACHE_PIECES:
            self._forget()
        keys = pieces.tolist()
        slots = np.fromiter(map(self._known.get, keys, [-1] * len(keys)), np.int64, len(keys))
        new = np.flatnonzero(slots < 0)
        if len(new):
            at = first[new]
            slots[new] = np.arange(len(new)) + len(self._known)
            self._known.update(zip(pieces[new].tolist(), slots[new].tolist()))
            self._learn(data, starts[at], ends[at], white[starts[at]], white[ends[at] - 1] | whole[owners[at]])
        slots = slots[codes]
        lengths = self._lengths[slots]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        return self._ids[ragged(self._starts[slots], lengths)], sums[np.searchsorted(starts, offsets)]

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, spaced: np.ndarray, alone: np.ndarray) -> None:
        """Add the ids of pieces to the cache, in order."""
        lengths = np.zeros(len(starts), np.int64)
        heads = np.zeros(len(starts), np.int64)
        joined = np.flatnonzero(~alone)
        # A piece without white space begins a text; a newline, itself one token, stands in for it.
        lead = (~spaced[joined]).astype(np.int64)
        sizes = ends[joined] - starts[joined] + lead
        text = data[np.maximum(ragged(starts[joined] - lead, sizes), 0)]
        text[(np.cumsum(sizes) - sizes)[lead > 0]] = 10
        ids = self._bpe.encode_to_numpy(text.tobytes().decode()) if len(text) else np.empty(0, np.uint32)
        bounds = np.searchsorted(np.cumsum(self._sizes[ids]), np.cumsum(sizes), side="right")
        begins = np.concatenate([[0], bounds[:-1]]) if len(bounds) else bounds
        heads[joined], lengths[joined] = begins + lead, bounds - begins - lead
        parts, size = [ids], len(ids)
        for i in np.flatnonzero(alone):
            own = np.array(self._bpe.encode_ordinary(data[starts[i] : ends[i]].tobytes().decode()), np.uint32)
            heads[i], lengths[i] = size, len(own)
            parts.append(own)
            size += len(own)
        self._starts = np.concatenate([self._starts, heads + len(self._ids)])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._ids = np.concatenate([self._ids, *parts])
