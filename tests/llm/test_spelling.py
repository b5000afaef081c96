"""Spelling variants against brute force on small made-up words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from tracklens.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(words: list[str]) -> set[tuple]:
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= 7).items() if c >= 2}
    near = {w: [v for v in n if _near(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return rows


def test_variants_match_brute_force(spark):
    # Made-up words of few letters, so that many are near; chains of forms, ties, and one very long word.
    rng = random.Random(4)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(1500)]
    words += ["aabbaabb"] * 900 + ["aabbaabé"] * 80 + ["aabbaaé"] * 7 + ["zzzzzzz"] * 2 + [None, ""]
    long = "".join(rng.choice("abcd") for _ in range(5000))
    words += [long] * 20 + [long[:100] + long[101:]] * 2 + [long[:4000] + "x" + long[4001:]] * 2 + [long + "y"] * 3
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    got = [tuple(r) for r in spelling.spelling_variants(table).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(words)
    assert any(r[1] and r[1] != r[2] for r in got)


def test_slips_are_planted_by_document(spark):
    # Made-up texts.
    texts = [(i, f"Wordings wordings,ÄÖÜàéîõ×Überall {'Q' * i}short xx{i}abcdefghijk") for i in range(80)] + [(80, None), (81, ""), (None, "nowordid")]
    docs = spark.createDataFrame([(i, t, "w") for i, t in texts], "doc_id long, text string, word string")
    expected = Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for i, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(lower)
            check = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if check % 31 == 0:
                run = run[: check % len(run)] + run[check % len(run) + 1 :]
            expected[run] += len(run) >= 7
    got = Counter(r["word"] for r in spelling.words_with_slips(docs).collect() if len(r["word"]) >= 7)
    assert got == +expected


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
