"""Spelling variants: rare words that differ by one character from a common one.

All words form a trie, held as a distributed table of edges. Every word walks along it
as a state (word, node, edits). One join makes the edit: it leaves out a character of the
trie's word, in place of one of its own (a replacement) or of none (an insertion).
Further joins follow the rest level by level, and states that end at a word are
neighbours.

Two things keep the states few. An edit is only made in the second half of a word, where
few words share a node; a second trie of reversed words has the first halves. And an edge
spans several characters, twice as many on each level, so that even a word of a million
characters ends after some twenty levels.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.frames import bounded_batches, documents, stored
from tracklens.llm.textarrays import RollingHash, mix, ragged

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 7
LEAST = 2
#: How many times as frequent as a word its form is.
RATIO = 10
#: Characters that an edge of the first level spans.
WIDTH = 4


def words_with_slips(docs: DataFrame, one_in: int = 31) -> DataFrame:
    """(word): every run of letters, A-Z in lower case, some less one character.

    A run loses a character where ``one_in`` divides the checksum of its document's id
    and itself, always the same one in a document. This plants misspellings whose right
    form is known. Null texts have no runs, and a null id counts as empty text. Only runs
    that can still have `SHORTEST` characters are returned.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{SHORTEST},}})"), F.lit(1))).alias("run"))
    lowered = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    # Few runs have capitals, and a search for them is faster than a translation.
    runs = runs.withColumn("run", F.when(F.col("run").rlike("[A-Z]"), lowered).otherwise(F.col("run")))
    check = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("run")))
    place = (F.col("check") % F.length("run")).cast("int")
    slipped = F.concat(F.substring("run", F.lit(1), place), F.substring("run", place + 2, F.length("run")))
    return runs.withColumn("check", check).select(F.when(F.col("check") % one_in == 0, slipped).otherwise(F.col("run")).alias("word"))


class _Words:
    """The characters of some words, forwards or backwards, and hashes of their parts."""

    def __init__(self, words: pa.Array, backward: bool):
        self.sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        hashes = RollingHash(mix(self.codes.astype(np.uint64)))
        #: What a word is known by in both tries.
        self.ids = hashes.spans(self.starts, self.starts + self.sizes)
        if backward:
            ends = np.repeat(2 * self.starts + self.sizes - 1, self.sizes)
            self.codes = self.codes[ends - np.arange(len(self.codes))]
            hashes = RollingHash(mix(self.codes.astype(np.uint64)))
        self.hashes = hashes

    def nodes(self, owner: np.ndarray, at: np.ndarray, left: np.ndarray) -> np.ndarray:
        """The node before position ``at``; a word's own id where nothing is left of it."""
        return np.where(left > 0, self.hashes.spans(self.starts[owner], at), self.ids[owner])

    def pieces(self, at: np.ndarray, left: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the next piece on a level, and its length."""
        size = np.minimum(left, WIDTH << level)
        return mix(self.hashes.spans(at, at + size) + left.astype(np.uint64), level + 1), size

    def skips(self) -> tuple[np.ndarray, ...]:
        """Each place in the second half where a word can lose a character: (owner, at, next, left)."""
        first, counts = self.sizes // 2, self.sizes - self.sizes // 2
        owner, place = np.repeat(np.arange(len(counts)), counts), ragged(first, counts)
        at = self.starts[owner] + place
        return owner, at, at + 1, self.sizes[owner] - place - 1

    def gaps(self) -> tuple[np.ndarray, ...]:
        """Each place in the second half where a word can gain a character, as in `skips`."""
        first = (self.sizes + 1) // 2
        counts = self.sizes - first + 1
        owner, place = np.repeat(np.arange(len(counts)), counts), ragged(first, counts)
        at = self.starts[owner] + place
        return owner, at, at, self.sizes[owner] - place


def _rows(words: DataFrame, fields: str, make: Callable[[_Words], list], backward: bool) -> DataFrame:
    names = [f.split()[0] for f in fields.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                made = make(_Words(batch.column("word"), backward))
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in made], names=names)

    return words.select("word").mapInArrow(run, fields)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def edit_edges(words: DataFrame, backward: bool) -> DataFrame:
    """(step, skipped, node): edges that leave out a character, then span a first piece."""

    def make(w: _Words) -> list:
        owner, at, after, left = w.skips()
        piece, size = w.pieces(after, left, 0)
        step = w.hashes.spans(w.starts[owner], at) ^ piece
        return [_signed(step), w.codes[at].astype(np.int32), _signed(w.nodes(owner, after + size, left - size))]

    return _rows(words, "step long, skipped int, node long", make, backward)


def edges(words: DataFrame, backward: bool, level: int) -> DataFrame:
    """(step, node): edges of a further level."""
    before = 1 + WIDTH * ((1 << level) - 1)

    def make(w: _Words) -> list:
        first = w.sizes // 2 + before
        counts = np.maximum(w.sizes - first, 0)
        owner, place = np.repeat(np.arange(len(counts)), counts), ragged(first, counts)
        at, left = w.starts[owner] + place, w.sizes[owner] - place
        piece, size = w.pieces(at, left, level)
        return [_signed(w.hashes.spans(w.starts[owner], at) ^ piece), _signed(w.nodes(owner, at + size, left - size))]

    return _rows(words, "step long, node long", make, backward).distinct()


def _rest(w: _Words, at: np.ndarray, left: np.ndarray) -> pa.Array:
    """The pieces of all further levels; null where nothing is left."""
    rows, found, level = [], [], 1
    open_rows = np.flatnonzero(left > 0)
    while len(open_rows):
        piece, size = w.pieces(at[open_rows], left[open_rows], level)
        rows.append(open_rows)
        found.append(piece)
        at, left = at.copy(), left.copy()
        at[open_rows] += size
        left[open_rows] -= size
        open_rows, level = open_rows[left[open_rows] > 0], level + 1
    if not rows:
        return pa.nulls(len(at), pa.list_(pa.int64()))
    owner = np.concatenate(rows)
    values = _signed(np.concatenate(found)[np.argsort(owner, kind="stable")])
    counts = np.bincount(owner, minlength=len(at))
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values), mask=pa.array(counts == 0))


def start_states(words: DataFrame, backward: bool) -> DataFrame:
    """(word, step, own, rest): words about to make an edit, ``own`` being the character replaced."""

    def make(w: _Words) -> list:
        skips, gaps = w.skips(), w.gaps()
        owner, at, after, left = (np.concatenate(x) for x in zip(skips, gaps))
        own = np.concatenate([w.codes[skips[1]].astype(np.int32), np.full(len(gaps[0]), -1, np.int32)])
        piece, size = w.pieces(after, left, 0)
        step = w.hashes.spans(w.starts[owner], at) ^ piece
        return [_signed(w.ids[owner]), _signed(step), own, _rest(w, after + size, left - size)]

    return _rows(words, "word long, step long, own int, rest array<long>", make, backward)


def one_edit_pairs(words: DataFrame, longest: int) -> DataFrame:
    """(word, near): hashes of all words that differ by one edit; an insertion is listed once."""
    found = None
    for backward in (False, True):
        states = start_states(words, backward).join(edit_edges(words, backward), "step").filter("own <> skipped")
        states = stored(states.select("word", "node", "rest"), "edited")
        ended, level = states.filter("rest IS NULL").select("word", "node"), 1
        while WIDTH * ((1 << level) - 1) < (longest + 1) // 2:
            on = states.filter(F.size("rest") >= level)
            on = on.withColumn("step", F.col("node").bitwiseXOR(F.col("rest")[level - 1])).drop("node")
            states = on.join(edges(words, backward, level), "step").select("word", "node", "rest")
            ended = ended.unionByName(states.filter(F.size("rest") == level).select("word", "node"))
            level += 1
        found = found.unionByName(ended) if found else ended
    return found.select("word", F.col("node").alias("near"))


def _with_ids(words: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_signed(_Words(batch.column("word"), False).ids))], names=["word", "n", "id"])

    return words.mapInArrow(run, "word string, n long, id long")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where following forms ends.

    Each round doubles the steps taken. Forms are more frequent than their words, so
    there are no circles.
    """
    roots, moved = stored(forms.select("word", F.col("form").alias("root")), "forms"), 1
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        moved = roots.filter("moved").limit(1).count()
        roots = roots.drop("moved")
    return roots


def spelling_variants(words: DataFrame, shortest: int = SHORTEST, least: int = LEAST, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each distinct word of ``words`` (word).

    Words count from ``shortest`` characters and ``least`` occurrences (n) on. Near are
    words that differ by one inserted, deleted or replaced character, n_near of them. The
    form is the most frequent near word, of equal ones the first in code-point order, if
    it is at least ``ratio`` (over 1) times as frequent; else null, as is form_n. The root
    is where following forms ends, the word itself if it has none. Null words are left
    out, and an empty table gives none.
    """
    bounded_batches(words.sparkSession)
    counted = words.filter(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    known = stored(_with_ids(counted), "words")
    longest = known.agg(F.max(F.length("word"))).first()[0] or 0
    pairs = one_edit_pairs(known, longest)
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()
    near = known.select(F.col("id").alias("near"), F.col("word").alias("near_word"), F.col("n").alias("near_n"))
    best = both.join(near, "near").groupBy(F.col("word").alias("id")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near_word").alias("form"))).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    found = stored(known.join(best, "id", "left").select(
        "word", F.when(is_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "neighbours")
    roots = last_forms(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, with planted slips."""
    return spelling_variants(words_with_slips(documents(spark, sf_dir)))
