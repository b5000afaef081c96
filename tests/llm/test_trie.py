"""The n-gram trie finds what it holds, below the right context, and nothing else."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tracklens.llm.trie import STEP, EliasFano, Level


@pytest.mark.parametrize("top", [1, 40, 1 << 20, (1 << 64) - 1])
def test_monotone_numbers_come_back(top):
    rng = random.Random(top)
    numbers = np.array(sorted({rng.randint(0, top) for _ in range(500)}), dtype=np.uint64)
    packed = EliasFano(numbers)
    assert (packed.values() == numbers).all()
    assert (packed.find(numbers) == np.arange(len(numbers))).all()
    others = np.array([x for x in (rng.randint(0, top) for _ in range(500)) if x not in set(numbers.tolist())], dtype=np.uint64)
    assert (packed.find(others) == -1).all()
    assert len(EliasFano(numbers[:0]).values()) == 0


def test_children_are_found_below_their_parent_only():
    rng = random.Random(5)
    # Some parents have no child; one has most of them, and the greatest 32-bit number is among them.
    held = sorted({(rng.choice([2, 2, 2, 3, 7]), rng.choice([rng.randrange(300), (1 << 32) - 1])) for _ in range(600)})
    edges = np.array([p << 32 | c for p, c in held], dtype=np.uint64)
    logs = np.array([-p - c % 7 for p, c in held], dtype=float)
    level = Level(9, edges, seen=logs)
    asked = [(p, c) for p in range(9) for c in [*range(310), (1 << 32) - 1]]
    nodes = level.find(np.array([p for p, _ in asked]), np.array([c for _, c in asked], dtype=np.uint32))
    places = {edge: i for i, edge in enumerate(held)}
    assert nodes.tolist() == [places.get(edge, -1) for edge in asked]
    found = level.weights("seen", nodes, np.full(len(asked), 9.0))
    assert np.abs(found - [logs[places[e]] if e in places else 9.0 for e in asked]).max() <= STEP
    empty = Level(3, edges[:0], seen=logs[:0])
    assert (empty.find(np.array([0, 2]), np.array([1, 1], dtype=np.uint32)) == -1).all()
