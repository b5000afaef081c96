"""Quality rules as a ledger: measure once, decide many times.

`quality_ledger` measures every text once and stores the measurements beside one
integer whose bits say which rules the text fails. A policy is a set of rules, so
`apply_policy` is one bitwise AND over the ledger, and `ablation` counts what each
rule removes alone from the same column; neither reads a text again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.frames import documents, stored, text_columns
from tracklens.llm.textarrays import Block, RollingHash, mix

REPEAT_WINDOW = 8

MEASURES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "n_letters": "long",
    "n_upper": "long",
    "n_lines": "long",
}

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_LETTER = _UPPER.copy()
_LETTER[97:123] = True
_LETTER[0xC3:0xF5] = True  # lead bytes of letters and signs beyond ASCII


@dataclass(frozen=True)
class Rule:
    """A named condition under which a text fails; its bit never changes once used."""

    bit: int
    name: str
    fails: Column


def rules() -> list[Rule]:
    """All rules, over whole-number measurements, so that limits are exact."""
    c = F.col
    return [
        Rule(0, "few_words", c("n_words") < 20),
        Rule(1, "repeated_words", 100 * c("n_repeat_words") > 30 * c("n_words")),
        Rule(2, "symbols", 100 * c("n_symbols") > 25 * c("n_words")),
        Rule(3, "upper_case", 100 * c("n_upper") > 50 * c("n_letters")),
        Rule(4, "long_words", c("word_chars") > 20 * c("n_words")),
        Rule(5, "short_words", 10 * c("word_chars") < 20 * c("n_words")),
        Rule(6, "repeated_lines", 100 * c("n_dup_lines") > 30 * F.greatest(c("n_lines"), F.lit(4))),
    ]


#: Rules in force, by version. A new policy gets a new version; old ones stay as they are.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "upper_case"),
    "v2": ("few_words", "repeated_words", "symbols", "upper_case", "long_words", "short_words", "repeated_lines"),
}


def _per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return np.diff(sums[offsets])


def _repeat_words(codes: np.ndarray, owners: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Words of each row that lie in a window found at least twice in the row."""
    hashes = RollingHash(codes).windows(width)
    whole = owners[: len(hashes)] == owners[width - 1 :] if len(hashes) else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    keys = mix(hashes[at] ^ mix(owners[at].astype(np.uint64), 1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(codes) + 1, dtype=np.int32)
    np.add.at(covered, at[twice], 1)
    np.add.at(covered, at[twice] + width, -1)
    return _per_row(np.cumsum(covered[:-1]) > 0, offsets)


def _lines(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word in each row, and how many of them equal an earlier one."""
    starts, ends, offsets = block.lines
    words = block.words
    filled = np.searchsorted(words.starts, starts) < np.searchsorted(words.ends, ends, side="right")
    owners = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[filled]
    keys = mix(block.span_hashes(starts[filled], ends[filled]) ^ mix(owners.astype(np.uint64), 1))
    _, first = np.unique(keys, return_index=True)
    rows = len(offsets) - 1
    n_lines = np.bincount(owners, minlength=rows)
    return n_lines, n_lines - np.bincount(owners[first], minlength=rows)


def _measure(block: Block) -> dict[str, np.ndarray]:
    words, data = block.words, block.data
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = np.concatenate([[0], np.cumsum(heads[words.ends] - heads[words.starts])])
    codes = block.span_hashes(words.starts, words.ends)
    n_lines, n_dup_lines = _lines(block)
    return {
        "n_words": words.counts,
        "word_chars": np.diff(chars[words.offsets]),
        "n_symbols": _per_row(_SYMBOLS[data], block.offsets),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _repeat_words(codes, words.owners, words.offsets, REPEAT_WINDOW),
        "n_letters": _per_row(_LETTER[data], block.offsets),
        "n_upper": _per_row(_UPPER[data], block.offsets),
        "n_lines": n_lines,
    }


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Measurements and ``failed_rules`` (a bit for each failed rule), without the text.

    A null text counts as empty. Input columns named like a measurement are replaced.
    """
    ledger = text_columns(docs, MEASURES, _measure, drop=["text", "failed_rules"])
    bits = sum((F.when(r.fails, F.lit(1 << r.bit)).otherwise(0) for r in rules()), F.lit(0))
    return ledger.withColumn("failed_rules", bits.cast("long"))


def policy_mask(version: str) -> int:
    """The bits of the rules that a policy has in force."""
    return sum(1 << r.bit for r in rules() if r.name in POLICIES[version])


def apply_policy(ledger: DataFrame, version: str = "v2") -> DataFrame:
    """Add ``kept``: no rule of the policy has failed."""
    return ledger.withColumn("kept", F.col("failed_rules").bitwiseAND(F.lit(policy_mask(version))) == 0)


def ablation(ledger: DataFrame, version: str = "v2") -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that fail only it.

    The second count is what the policy would keep if the rule were dropped.
    """
    failed = F.col("failed_rules").bitwiseAND(F.lit(policy_mask(version)))
    sets = ledger.groupBy(failed.alias("failed")).count()
    named = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in rules() if r.name in POLICIES[version]])
    return (
        sets.select("failed", "count", F.inline(named))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"),
        )
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements and verdict for every document, from a ledger that is written first."""
    ledger = apply_policy(stored(quality_ledger(documents(spark, sf_dir).select("doc_id", "text")), "quality-ledger"))
    base = F.col("failed_rules").bitwiseAND(F.lit(policy_mask("base"))) != 0
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), "kept", "failed_rules",
    )
