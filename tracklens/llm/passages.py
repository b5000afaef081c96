"""Remove long word passages that an earlier document has too.

Only anchors are compared at first: windows that start at positions of a difference
cover, modulo its period. Wherever two documents share a long enough window, some
anchor lies at the same place within both. Windows around shared anchors are then
compared whole, and a window is removed where a smaller document id has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.frames import (
    Dealer, bounded_batches, by_shard, documents, gathered, n_shards, note_rows, noted_blocks, text_columns, with_notes,
)
from tracklens.llm.textarrays import Block, RollingHash, blocks, mix, ragged, strings

WINDOW = 50
PERIOD = 31
#: Every difference modulo 31 is that of two of these.
COVER = (1, 5, 11, 24, 25, 27)

_ANCHORS = {"key": "u8", "doc": "i8", "known": "u1"}
_WINDOWS = {"key": "u8", "doc": "i8", "at": "i4", "known": "u1"}
_SHARED = {"doc": "i8", "key": "u8"}
_REPEATED = {"doc": "i8", "at": "i4"}


def _doc_ids(block: Block) -> np.ndarray:
    return block.rows.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)


def _codes(block: Block) -> np.ndarray:
    return block.span_hashes(block.words.starts, block.words.ends)


def _anchors(block: Block, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where anchors start in the words of the block, and their hashes."""
    words = block.words
    width = window - PERIOD + 1
    places = np.zeros(PERIOD, dtype=bool)
    places[list(COVER)] = True
    owners = words.owners
    at = np.flatnonzero(places[(np.arange(len(owners)) - words.offsets[owners]) % PERIOD])
    at = at[at + width <= words.offsets[owners[at] + 1]]
    return at, RollingHash(_codes(block)).spans(at, at + width)


def _groups(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys: the start of each group, and the group of each entry."""
    heads = np.concatenate([[True], key[1:] != key[:-1]])[: len(key)]
    return np.flatnonzero(heads), np.cumsum(heads) - 1


def _ask_anchors(key: np.ndarray, doc: np.ndarray, known: np.ndarray) -> dict[str, np.ndarray]:
    """One question for each anchor; what documents of this task share is known already."""
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])])
    key, doc = key[new], doc[new]
    starts, group = _groups(key)
    shared = np.bincount(group)[group] > 1
    first = np.zeros(len(key), dtype=bool)
    first[starts] = True
    told = np.flatnonzero(shared)
    asked = np.flatnonzero(first)
    return {
        "key": np.concatenate([key[asked], key[told]]),
        "doc": np.concatenate([doc[asked], doc[told]]),
        # 0: tell the document; 1: told already, only counts; 2: only to be told.
        "known": np.concatenate([shared[asked].astype(np.uint8), np.full(len(told), 2, np.uint8)]),
        "route": np.concatenate([key[asked], mix(doc[told].astype(np.uint64))]),
    }


def _ask_windows(key: np.ndarray, doc: np.ndarray, at: np.ndarray, known: np.ndarray) -> dict[str, np.ndarray]:
    """Questions for the first document of this task with a window; the others are settled."""
    order = np.lexsort((doc, key))
    key, doc, at = key[order], doc[order], at[order]
    starts, group = _groups(key)
    later = doc > doc[starts][group]
    return {"key": key, "doc": doc, "at": at, "known": later * np.uint8(2), "route": np.where(later, mix(doc.astype(np.uint64)), key)}


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Notes (doc, at): word positions of windows that a smaller document id has."""
    spark = docs.sparkSession
    bounded_batches(spark)
    shards = n_shards(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealer = Dealer(shards, _ANCHORS, merge=_ask_anchors)
        for block in blocks(batches):
            at, keys = _anchors(block, window)
            doc = _doc_ids(block)[block.words.owners[at]]
            yield from dealer.add(key=keys, doc=doc, known=np.zeros(len(at), np.uint8))
        yield from dealer.flush()

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in gathered(batches, _ANCHORS):
            order = np.argsort(x["key"], kind="stable")
            key, doc, known = (x[n][order] for n in _ANCHORS)
            asked = known < 2
            _, group = _groups(key)
            shared = np.bincount(group, asked)[group] > 1
            tell = (known == 2) | (shared & (known == 0))
            yield from note_rows(_SHARED, shards, doc=doc[tell], key=key[tell])

    dealt = docs.mapInArrow(anchors, Dealer.schema(_ANCHORS))
    shared = by_shard(dealt, shards).mapInArrow(share, Dealer.schema(_SHARED))
    suspects = with_notes(docs, shared)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealer = Dealer(shards, _WINDOWS, merge=_ask_windows)
        for block in noted_blocks(batches, _SHARED):
            words, doc = block.words, _doc_ids(block)
            at, keys = _anchors(block, window)
            told, rows = block.notes["key"], block.notes["row"]
            salt = mix(np.arange(len(doc), dtype=np.uint64), 1)
            at = at[np.isin(keys ^ salt[words.owners[at]], told ^ salt[rows])]
            near = np.zeros(len(words.starts) + 1, np.int32)
            np.add.at(near, np.maximum(at - PERIOD + 1, words.offsets[words.owners[at]]), 1)
            np.add.at(near, at + 1, -1)
            at = np.flatnonzero(np.cumsum(near) > 0)
            owners = words.owners[at]
            fits = at + window <= words.offsets[owners + 1]
            at, owners = at[fits], owners[fits]
            keys = RollingHash(_codes(block)).spans(at, at + window)
            yield from dealer.add(key=keys, doc=doc[owners], at=at - words.offsets[owners], known=np.zeros(len(at), np.uint8))
        yield from dealer.flush()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in gathered(batches, _WINDOWS):
            order = np.lexsort((x["doc"], x["known"], x["key"]))
            key, doc, at, known = (x[n][order] for n in _WINDOWS)
            starts, group = _groups(key)
            gone = (known == 2) | (doc > doc[starts][group])
            yield from note_rows(_REPEATED, shards, doc=doc[gone], at=at[gone])

    dealt = suspects.mapInArrow(windows, Dealer.schema(_WINDOWS))
    return by_shard(dealt, shards).mapInArrow(compare, Dealer.schema(_REPEATED))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents less all words in windows that a smaller ``doc_id`` has.

    The words that stay are joined by single spaces. Adds ``n_words`` (before) and
    ``n_removed``, replacing columns of those names. A null text has no words and comes
    back empty. Rows without ``doc_id`` keep their words and are not compared; rows that
    share an id are one document.
    """
    def clean(block: Block) -> dict[str, object]:
        words = block.words
        at, rows = block.notes["at"], block.notes["row"]
        covered = np.zeros(len(words.starts) + window + 1, np.int32)
        # Rows that share an id may differ in length: a position past a text's end is not its own.
        first = words.offsets[rows] + at
        first = first[first + window <= words.offsets[rows + 1]]
        np.add.at(covered, first, 1)
        np.add.at(covered, first + window, -1)
        gone = np.cumsum(covered)[: len(words.starts)] > 0
        kept, owners = np.flatnonzero(~gone), words.owners
        last = np.zeros(len(kept), dtype=np.int64)
        if len(kept):
            last[:-1] = owners[kept[1:]] == owners[kept[:-1]]
        lengths = words.ends[kept] - words.starts[kept] + last
        data = np.append(block.data, np.uint8(32))
        text = data[ragged(words.starts[kept], lengths)]
        text[(np.cumsum(lengths) - 1)[last > 0]] = 32
        sums = np.concatenate([[0], np.cumsum(lengths)])
        return {
            "text": strings(text, sums[np.searchsorted(kept, words.offsets)]),
            "n_words": words.counts,
            "n_removed": np.bincount(owners[gone], minlength=len(words.counts)),
        }

    return text_columns(
        docs, {"text": "string", "n_words": "long", "n_removed": "long"}, clean, notes=repeated_windows(docs, window), kinds=_REPEATED
    )


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document before and after, and a digest of those that stay."""
    cleaned = drop_repeated_passages(documents(spark, sf_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
