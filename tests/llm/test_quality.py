"""Measurements, verdicts and ablations of the rule ledger against a plain count of each text."""

from __future__ import annotations

import random
import re

import pytest

from tracklens.llm import quality

SCHEMA = "doc_id long, text string, n_words string, failed_rules string, source string"


def _texts() -> list[str | None]:
    # Made-up texts: some repeat words or lines, shout, or are full of signs, so that each rule fails for some.
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgé") for _ in range(rng.randint(3, 9)))
    line = lambda n: " ".join(word() for _ in range(n))
    texts = [None, "", " \n\t\n", "one", line(19), line(20), "x y " * 40, "###\n" + line(30)]
    for _ in range(150):
        lines = [line(rng.randint(0, 12)) for _ in range(rng.randint(1, 12))]
        lines += rng.choices(lines, k=rng.choice([0, 0, 1, 4, 9]))
        text = "\n".join(lines)
        texts.append(rng.choice([text, text, text.upper(), text.replace("a", "# "), text.replace(" ", ""), re.sub(r"(\w)\w*", r"\1", text)]))
    return texts + texts[5:9]


def _plain(text: str | None) -> tuple[dict[str, int], set[str]]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    m = {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered), "n_lines": len(lines),
    }
    letters, upper = len(re.findall("[A-Za-zÀ-ÿ]", text)), len(re.findall("[A-Z]", text))
    n = m["n_words"]
    fails = {
        "few_words": n < 20, "repeated_words": m["n_repeat_words"] > 0.3 * n, "symbols": m["n_symbols"] > n / 4, "upper_case": upper > letters / 2,
        "long_words": m["word_chars"] > 20 * n, "short_words": m["word_chars"] < 2 * n, "repeated_lines": 10 * m["n_dup_lines"] > 3 * max(m["n_lines"], 4),
    }
    return m, {name for name, failed in fails.items() if failed}


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [(i, t, "clash", "clash", "kept") for i, t in enumerate(_texts())]
    return quality.quality_ledger(spark.createDataFrame(rows, SCHEMA)).cache()


def test_ledger_and_verdicts_match_a_plain_count(ledger):
    got = {r["doc_id"]: r for r in quality.apply_policy(ledger).collect()}
    bits = {r.name: 1 << r.bit for r in quality.rules()}
    for i, text in enumerate(_texts()):
        measures, failed = _plain(text)
        assert {k: got[i][k] for k in measures} == measures
        assert got[i]["failed_rules"] == sum(bits[name] for name in failed)
        assert got[i]["kept"] == (not failed) and got[i]["source"] == "kept"


@pytest.mark.parametrize("version", sorted(quality.POLICIES))
def test_ablation_counts_what_each_rule_removes_alone(ledger, version):
    rules = quality.POLICIES[version]
    failed = [_plain(t)[1] & set(rules) for t in _texts()]
    wanted = {rule: (sum(rule in f for f in failed), sum(f == {rule} for f in failed)) for rule in rules}
    assert {r["rule"]: (r["n_failed"], r["n_failed_alone"]) for r in quality.ablation(ledger, version).collect()} == wanted
    assert all(n for n, _ in wanted.values())
