"""Word shingles: hashes of every run of a few words, with A-Z in lower case."""

from __future__ import annotations

import numpy as np

from tracklens.llm.textarrays import Block, RollingHash

WORDS = 5


def shingles(block: Block, width: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts in text order, and n + 1 offsets.

    A text with fewer words than ``width`` has its whole sequence as one shingle; one
    without words has none.
    """
    words = block.words
    rolling = RollingHash(block.span_hashes(words.starts, words.ends, lower=True))
    counts = words.counts
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    starts = np.arange(offsets[-1]) + np.repeat(words.offsets[:-1] - offsets[:-1], sizes)
    return rolling.spans(starts, np.minimum(starts + width, np.repeat(words.offsets[1:], sizes))), offsets
