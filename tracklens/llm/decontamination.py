"""Find short benchmark items inside long documents.

Items are partitioned by their number of shingles. For each size, documents are seen
as overlapping passages of a fitting length, so that an item makes up a good part of
the passage it lies in, and passages that share a MinHash value with an item are
candidates. Each is verified by the exact share of the item's shingles that the whole
document has.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.frames import documents, free_name, text_columns
from tracklens.llm.shingles import shingles
from tracklens.llm.textarrays import Block, blocks, mix

THRESHOLD = 0.75
HASHES = 64
#: Items searched for in one pass over the documents; more take more passes.
ITEMS_AT_ONCE = 50_000
_CELL = 8
_FACTORS = mix(np.arange(HASHES, dtype=np.uint64), 77) | np.uint64(1)


def _minima(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each hash function, the least value from each start to the next."""
    if not len(starts):
        return np.empty((HASHES, 0), np.uint32)
    return np.stack([np.minimum.reduceat(((codes * f) >> np.uint64(32)).astype(np.uint32), starts) for f in _FACTORS])


@dataclass
class ItemIndex:
    """Items of up to ``size`` shingles by their MinHash values."""

    size: int
    values: list[np.ndarray]
    items: list[np.ndarray]
    filters: np.ndarray

    @classmethod
    def build(cls, size: int, minima: np.ndarray, items: np.ndarray) -> ItemIndex:
        order = np.argsort(minima, axis=1, kind="stable")
        filters = np.zeros((HASHES, 1 << 16), dtype=bool)
        for k in range(HASHES):
            filters[k, minima[k] & 0xFFFF] = True
        return cls(size, [minima[k, order[k]] for k in range(HASHES)], [items[order[k]] for k in range(HASHES)], filters)

    def search(self, minima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (passage, item) that share a value."""
        passages, items = [], []
        for k in range(HASHES):
            at = np.flatnonzero(self.filters[k][minima[k] & 0xFFFF])
            low = np.searchsorted(self.values[k], minima[k][at])
            sizes = np.searchsorted(self.values[k], minima[k][at], side="right") - low
            passages.append(np.repeat(at, sizes))
            items += [self.items[k][a : a + n] for a, n in zip(low[sizes > 0], sizes[sizes > 0])]
        return np.concatenate(passages), np.concatenate(items) if items else np.empty(0, np.int64)


@dataclass
class Items:
    ids: np.ndarray
    sets: list[np.ndarray]
    indexes: list[ItemIndex]

    @classmethod
    def of(cls, table: pa.Table) -> Items:
        ids, sets = [], []
        for block in blocks(table.to_batches()):
            codes, offsets = shingles(block)
            sets += [np.unique(codes[a:b]) for a, b in zip(offsets, offsets[1:])]
            ids += block.rows.column("item_id").to_pylist()
        filled = [i for i, s in enumerate(sets) if len(s)]
        ids, sets = np.array(ids, np.int64)[filled], [sets[i] for i in filled]
        sizes = np.array([len(s) for s in sets])
        classes = np.maximum(_CELL, 2 ** np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
        indexes = []
        for size in np.unique(classes):
            own = np.flatnonzero(classes == size)
            starts = np.cumsum([0, *sizes[own][:-1]])
            indexes.append(ItemIndex.build(int(size), _minima(np.concatenate([sets[i] for i in own]), starts), own))
        return cls(ids, sets, indexes)

    def find(self, block: Block, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, item, share of the item's shingles) of all pairs at the threshold."""
        codes, offsets = shingles(block)
        cells = -(-np.diff(offsets) // _CELL)
        owners = np.repeat(np.arange(len(cells)), cells)
        first = np.concatenate([[0], np.cumsum(cells)])
        within = np.arange(first[-1]) - first[owners]
        minima = _minima(codes, offsets[owners] + within * _CELL)
        pairs = []
        for index in self.indexes:
            heads = np.flatnonzero(within % (index.size // _CELL) == 0)
            if not len(heads):
                continue
            halves = np.minimum.reduceat(minima, heads, axis=1)
            rows = owners[heads]
            both = np.flatnonzero(rows[1:] == rows[:-1])
            halves[:, both] = np.minimum(halves[:, both], halves[:, both + 1])
            passage, item = index.search(halves)
            pairs.append(np.unique(rows[passage] * len(self.ids) + item))
        keys = np.concatenate(pairs) if pairs else np.empty(0, np.int64)
        rows, items = keys // max(len(self.ids), 1), keys % max(len(self.ids), 1)
        shares = np.array([np.isin(self.sets[i], codes[offsets[r] : offsets[r + 1]]).mean() for r, i in zip(rows, items)])
        good = np.flatnonzero(shares >= threshold) if len(shares) else np.empty(0, np.int64)
        good = good[np.argsort(rows[good], kind="stable")]
        return rows[good], self.ids[items[good]], shares[good]


def find_items(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, column: str = "found_items") -> DataFrame:
    """Add an array of (item_id, containment) to each document, empty where none is found.

    ``items`` has ``item_id`` and ``text``; those without id or words are never found.
    An item with fewer than five words is found only in a text of just these words.
    """
    usable = items.select(F.col("item_id").cast("long"), "text").filter("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    passes = usable.count() // ITEMS_AT_ONCE + 1
    kind = "array<struct<item_id: bigint, containment: double>>"
    found = docs
    names = []
    for i in range(passes):
        part = usable.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        shared = docs.sparkSession.sparkContext.broadcast(Items.of(part.toArrow()))
        names.append(free_name(found, f"{column}_{i}"))

        def search(block: Block, shared=shared, name=names[-1]) -> dict[str, object]:
            rows, ids, shares = shared.value.find(block, threshold)
            offsets = np.searchsorted(rows, np.arange(len(block.offsets))).astype(np.int32)
            pairs = pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(shares, pa.float64())], names=["item_id", "containment"])
            return {name: pa.ListArray.from_arrays(pa.array(offsets), pairs)}

        found = text_columns(found, {names[-1]: kind}, search)
    return found.withColumn(column, F.array_distinct(F.concat(*names))).drop(*names)


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents in which no item is found."""
    name = free_name(docs, "found_items")
    return find_items(docs, items, threshold, name).filter(F.size(name) == 0).drop(name)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each benchmark item in each document that contains it."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = find_items(documents(spark, sf_dir).select("doc_id", "text"), items)
    return found.select("doc_id", F.inline("found_items"))
