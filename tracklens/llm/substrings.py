"""Remove every long byte string that occurs more than once in a corpus.

A string of `LENGTH` bytes belongs to the least hash among the short grams in it, so
equal strings belong to equal grams. Stretches of text whose gram occurs elsewhere are
dealt by gram and sorted there by a suffix array; neighbours with a common prefix of
the full length are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.frames import Dealer, bounded_batches, by_shard, documents, gathered, n_shards, note_rows, noted_blocks, text_columns, widened, with_notes
from tracklens.llm.suffixes import repeated_starts
from tracklens.llm.textarrays import Block, blocks, mix, ragged

LENGTH = 200
GRAM = 20
#: Grams in a string; strings that belong to one gram start within as many bytes.
REACH = LENGTH - GRAM + 1
_STRETCH = LENGTH + REACH - 1
#: Stretches sorted at a time, which bounds memory whatever a shard holds.
SORTED_STRETCHES = 8_000

_GRAMS = {"key": "u8", "doc": "i8", "known": "u1"}
_SHARED = {"doc": "i8", "key": "u8"}
_STRETCHES = {"gram": "u8", "key": "u8", "doc": "i8", "at": "i4", "size": "u2", "text": f"V{_STRETCH}"}
_SPANS = {"doc": "i8", "at": "i4", "size": "u2"}
#: Runs known to repeat before they are compared; they travel with the stretches, by document.
_TOLD = {"told_doc": "i8", "told_at": "i4", "told_size": "u2"}


def _stretches(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that belong to one gram: first, count, gram hash and row."""
    grams = block.byte_hash.windows(GRAM)
    n = len(block.data) - LENGTH + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64), np.empty(0, np.int64))
    # The least hash with its place, the first of equals, in each window of REACH grams.
    bits = np.uint64(max(len(grams), 1).bit_length())
    ranked = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    padded = np.full(-(-len(ranked) // REACH) * REACH, np.uint64(2**64 - 1))
    padded[: len(ranked)] = ranked
    rows = padded.reshape(-1, REACH)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    place = (np.minimum(behind[:n], ahead[REACH - 1 : REACH - 1 + n]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    owners = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))[:n]
    valid = np.arange(n) + LENGTH <= block.offsets[owners + 1]
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (place[1:] != place[:-1]) | (owners[1:] != owners[:-1])
    first = np.flatnonzero(new)
    sums = np.concatenate([[0], np.cumsum(valid)])
    counts = np.diff(np.append(sums[first], sums[-1]))
    return first, counts, grams[place[first]], owners[first]


def _ask(key: np.ndarray, doc: np.ndarray, known: np.ndarray) -> dict[str, np.ndarray]:
    """One question for each gram; what repeats within this task is known already."""
    order = np.argsort(key, kind="stable")
    key, doc = key[order], doc[order]
    heads = np.concatenate([[True], key[1:] != key[:-1]])
    group = np.cumsum(heads) - 1
    shared = np.bincount(group)[group] > 1
    asked = np.flatnonzero(heads)
    told = np.flatnonzero(shared & np.concatenate([[True], (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])]))
    return {
        "key": np.concatenate([key[asked], key[told]]),
        "doc": np.concatenate([doc[asked], doc[told]]),
        # 0: tell the document; 1: told already, only counts; 2: only to be told.
        "known": np.concatenate([shared[asked].astype(np.uint8), np.full(len(told), 2, np.uint8)]),
        "route": np.concatenate([key[asked], mix(doc[told].astype(np.uint64))]),
    }


def _once(columns: dict[str, np.ndarray], told: Dealer) -> tuple[dict[str, np.ndarray], list[pa.RecordBatch]]:
    """Only the first of equal stretches, and what is to be told of all that have an equal.

    All strings in such a stretch occur again, so there is nothing left to compare it for,
    and a passage of very many documents comes to its gram's task once for each batch.
    """
    _, first, group, copies = np.unique(columns["key"], return_index=True, return_inverse=True, return_counts=True)
    again = copies[group] > 1
    tell = list(told.add(**{f"told_{k}": columns[k][again] for k in _SPANS}))
    return {k: v[first] for k, v in columns.items()}, tell


def _repeated_in(text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each string start in stretches (rows of ``text``): does the string occur again?"""
    # Stretches in a row, each ended by a zero; stored bytes are one up, so none is zero.
    ends = np.cumsum(sizes + LENGTH)
    starts = ends - sizes - LENGTH
    joined = np.zeros(int(ends[-1]), np.uint8)
    joined[ragged(starts, sizes + LENGTH - 1)] = text.ravel()[ragged(np.arange(len(text)) * _STRETCH, sizes + LENGTH - 1)]
    at = ragged(starts, sizes)
    valid = np.zeros(len(joined), dtype=bool)
    valid[at] = True
    return repeated_starts(joined, valid, LENGTH)[at]


def _sort_stretches(x: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc, at, size) of the runs of repeated string starts in all stretches of a shard."""
    text = x["text"].view(np.uint8).reshape(-1, _STRETCH)
    order = np.argsort(x["key"], kind="stable")
    key = x["key"][order]
    heads = np.concatenate([[True], key[1:] != key[:-1]])
    group = np.cumsum(heads) - 1
    own = order[heads]
    sizes = x["size"][own].astype(np.int64)
    first = np.cumsum(sizes) - sizes
    found = np.repeat(np.bincount(group) > 1, sizes)
    # Equal strings have one gram: a stretch alone with its gram has nothing to be sorted with.
    _, gram, rivals = np.unique(x["gram"][own], return_inverse=True, return_counts=True)
    rows = np.flatnonzero(rivals[gram] > 1)
    rows = rows[np.argsort(gram[rows], kind="stable")]
    while len(rows):
        # Whole grams, some megabytes of text at a time.
        end = np.searchsorted(gram[rows], gram[rows[min(SORTED_STRETCHES, len(rows)) - 1]], side="right")
        part, rows = rows[:end], rows[end:]
        found[ragged(first[part], sizes[part])] |= _repeated_in(text[own[part]], sizes[part])
    # Runs of repeated starts in each distinct stretch, then in each place it occurs.
    rises, falls = found.copy(), found.copy()
    rises[1:] &= ~found[:-1]
    rises[first] = found[first]
    falls[:-1] &= ~found[1:]
    falls[first + sizes - 1] = found[first + sizes - 1]
    low, high = np.flatnonzero(rises), np.flatnonzero(falls) + 1
    whose = np.searchsorted(first, low, side="right") - 1
    begin = np.searchsorted(whose, np.arange(len(own)))
    runs = np.diff(np.append(begin, len(low)))
    each = ragged(begin[group], runs[group])
    places = np.repeat(order, runs[group])
    return x["doc"][places], x["at"][places] + low[each] - first[whose[each]], (high - low)[each]


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Notes (doc, at, size): runs of byte positions where a repeated string starts."""
    spark = docs.sparkSession
    bounded_batches(spark)
    shards = n_shards(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealer = Dealer(shards, _GRAMS, merge=_ask)
        for block in blocks(batches):
            _, _, keys, rows = _stretches(block)
            doc = block.rows.column("doc_id").to_numpy()[rows]
            yield from dealer.add(key=keys, doc=doc, known=np.zeros(len(doc), np.uint8))
        yield from dealer.flush()

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in gathered(batches, _GRAMS):
            _, group = np.unique(x["key"], return_inverse=True)
            shared = np.bincount(group, x["known"] < 2)[group] > 1
            tell = (x["known"] == 2) | (shared & (x["known"] == 0))
            yield from note_rows(_SHARED, shards, doc=x["doc"][tell], key=x["key"][tell])

    shared = by_shard(docs.mapInArrow(grams, Dealer.schema(_GRAMS)), shards).mapInArrow(share, Dealer.schema(_SHARED))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealer = Dealer(shards, _STRETCHES, limit=1)
        told = Dealer(shards, _TOLD, merge=lambda **x: {**x, "route": mix(x["told_doc"].astype(np.uint64))})
        held: list[dict[str, np.ndarray]] = []

        def settled() -> Iterator[pa.RecordBatch]:
            if held:
                once, tell = _once({k: np.concatenate([h[k] for h in held]) for k in _STRETCHES}, told)
                held.clear()
                yield from tell
                yield from dealer.add(**once)

        for block in noted_blocks(batches, _SHARED):
            first, counts, keys, rows = _stretches(block)
            salt = mix(np.arange(block.rows.num_rows, dtype=np.uint64), 1)
            wanted = np.isin(keys ^ salt[rows], block.notes["key"] ^ salt[block.notes["row"]])
            first, counts, keys, rows = first[wanted], counts[wanted], keys[wanted], rows[wanted]
            for a in range(0, len(first), 60_000):
                part = slice(a, a + 60_000)
                at, sizes = first[part], counts[part] + LENGTH - 1
                text = np.zeros((len(at), _STRETCH), np.uint8)
                # UTF-8 has no byte 255, so one can be added to each.
                text.ravel()[ragged(np.arange(len(at)) * _STRETCH, sizes)] = block.data[ragged(at, sizes)] + np.uint8(1)
                held.append({
                    "gram": keys[part], "key": block.byte_hash.spans(at, at + sizes), "doc": block.rows.column("doc_id").to_numpy()[rows[part]],
                    "at": at - block.offsets[rows[part]], "size": counts[part], "text": text.view(f"V{_STRETCH}").ravel(),
                })
                if sum(len(h["key"]) for h in held) >= 60_000:
                    yield from settled()
        yield from settled()
        yield from told.flush()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in gathered(batches, both):
            found = _sort_stretches(x) if len(x["key"]) else [np.empty(0, np.int64)] * 3
            doc, at, size = (np.concatenate([x[f"told_{k}"], v]) for k, v in zip(_SPANS, found))
            yield from note_rows(_SPANS, shards, doc=doc, at=at, size=size)

    both = {**_STRETCHES, **_TOLD}
    dealt = with_notes(docs, shared).mapInArrow(lambda batches: widened(stretches(batches), both), Dealer.schema(both))
    return by_shard(dealt, shards).mapInArrow(compare, Dealer.schema(_SPANS))


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``kept``: its UTF-8 bytes less every repeated string.

    All copies go, also within one text. ``kept`` is binary, as a cut may fall within a
    character. Adds ``n_bytes`` (before), ``n_removed`` and ``n_spans``, the number of
    separate cuts; columns of these names are replaced. A null text is empty. Rows
    without ``doc_id`` are neither cut nor compared.
    """

    def clean(block: Block) -> dict[str, object]:
        notes, rows = block.notes, block.rows.num_rows
        first = block.offsets[notes["row"]] + notes["at"]
        last = first + notes["size"] + LENGTH - 1
        fits = last <= block.offsets[notes["row"] + 1]
        edges = np.zeros(len(block.data) + 1, np.int32)
        np.add.at(edges, first[fits], 1)
        np.add.at(edges, last[fits], -1)
        gone = np.cumsum(edges[:-1]) > 0
        cut = gone.copy()
        cut[1:] &= ~gone[:-1]
        heads = block.offsets[:-1][np.diff(block.offsets) > 0]
        cut[heads] = gone[heads]
        removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[block.offsets]) for x in (gone, cut))
        sizes = np.diff(block.offsets)
        bounds = np.concatenate([[0], np.cumsum(sizes - removed)]).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(bounds), pa.py_buffer(block.data[~gone])])
        return {"kept": kept, "n_bytes": sizes, "n_removed": removed, "n_spans": spans}

    fields = {"kept": "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    return text_columns(docs, fields, clean, drop=["text"], notes=repeated_strings(docs), kinds=_SPANS)


def document_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of every document before and after, and a digest of those that stay."""
    cleaned = drop_repeated_strings(documents(spark, sf_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
