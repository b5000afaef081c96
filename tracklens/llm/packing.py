"""Pack token sequences into as few fixed-size training sequences as possible.

Best fit in bulk: pieces are range-sorted by length, and one round handles all
pieces of one length, longest first. The round sweeps the open gaps for the
smallest that holds the length; the n-th piece of the length takes the n-th such
gap, so no two want the same, and the gaps shrink together. Equal lengths and equal
gaps are runs, so a round matches a few runs however many documents there are, and
the match of each document is looked up by its rank where the document is.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.frames import bounded_batches, documents, stored
from tracklens.llm.textarrays import blocks, ragged
from tracklens.llm.tokens import VOCABULARY, PieceTokenizer, tokenizer_folder

CAPACITY = 2048
END_ID = 0


def document_pieces(docs: DataFrame, capacity: int = CAPACITY, folder: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenise each text, end it with `END_ID` and cut it into pieces that fit.

    A null or empty text is the end token alone. Only documents over ``capacity`` are
    cut; then all pieces but the first are full. ``with_ids`` adds the token ids.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    vocabulary = spark.sparkContext.broadcast(Path(tokenizer_folder(folder), VOCABULARY).read_bytes())
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PieceTokenizer(vocabulary.value)
        for block in blocks(batches):
            found, offsets = tokenizer.encode(block)
            rows = len(offsets) - 1
            ends = offsets[1:] + np.arange(1, rows + 1)
            ids = np.full(len(found) + rows, END_ID, dtype="<u4")
            ids[np.arange(len(found)) + np.repeat(np.arange(rows), np.diff(offsets))] = found
            sizes = np.diff(ends, prepend=0)
            counts = -(-sizes // capacity)
            owners = np.repeat(np.arange(rows), counts)
            piece = ragged(np.zeros(rows, np.int64), counts)
            short = sizes - (counts - 1) * capacity
            length = np.where(piece == 0, short[owners], capacity)
            start = np.where(piece == 0, 0, short[owners] + (piece - 1) * capacity)
            at = (ends - sizes)[owners] + start
            sums = np.fromiter((zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist())), np.int64, len(at))
            columns = [block.rows.column("doc_id").take(pa.array(owners)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(sums)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)).astype(np.int32)), pa.array(ids.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def match_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Match all pieces, given as a count for each length.

    Returns (length, rank, sequence, offset): pieces of that length from that rank on
    go to sequences from that one on, at that offset, up to the next entry's rank.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sizes: list[int] = []
    opened, matches = 0, []

    def leave(gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if not gaps[gap]:
                insort(sizes, gap)
            gaps[gap].append((sequence, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                more = -(-left // (capacity // length))
                leave(capacity, opened, more)
                opened += more
                continue
            gap = sizes[at]
            sequence, count = gaps[gap].pop()
            if not gaps[gap]:
                sizes.pop(at)
            used = min(count, left)
            matches.append((length, rank, sequence, capacity - gap))
            leave(gap, sequence + used, count - used)
            leave(gap - length, sequence, used)
            rank, left = rank + used, left - used
    return matches


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``capacity``.

    Other columns pass through. Sequences have no gap between their pieces.
    """
    bounded_batches(pieces.sparkSession)
    names = [c for c in pieces.columns if c not in ("part", "rank", "sequence_id", "offset")]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields if f.name in names)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            heads = np.flatnonzero(np.diff(lengths, prepend=-1))
            sizes = np.diff(np.append(heads, len(lengths)))
            base = np.array([seen[n] for n in lengths[heads].tolist()], np.int64)
            for n, size in zip(lengths[heads].tolist(), sizes.tolist()):
                seen[n] += size
            part = np.full(len(lengths), TaskContext.get().partitionId(), np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part), pa.array(ragged(base, sizes))], names=[*names, "part", "rank"])

    order = [c for c in ("length", "doc_id", "piece") if c in names]
    # Range sorting reads its input twice, so what it reads is written first.
    ordered = stored(pieces.select(*names), "pieces").repartitionByRange(*order).sortWithinPartitions(*order)
    ranked = stored(ordered.mapInArrow(rank, f"{fields}, part long, rank long"), "ranked-pieces")

    # Sorted by length, the parts have about one row for each of them and each length.
    runs = ranked.groupBy("part", "length").count().orderBy("part").collect()
    counts: dict[int, int] = defaultdict(int)
    before: dict[tuple[int, int], int] = {}
    for part, length, count in runs:
        before[part, length] = counts[length]
        counts[length] += count
    table = np.array(sorted(match_runs(counts, capacity)), np.int64).reshape(-1, 4)
    plan = pieces.sparkSession.sparkContext.broadcast((before, table))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, table = plan.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            lengths, parts, ranks = (batch.column(n).to_numpy() for n in ("length", "part", "rank"))
            pairs, codes = np.unique((parts << 32) + lengths, return_inverse=True)
            base = np.array([before[p >> 32, p & 0xFFFFFFFF] for p in pairs.tolist()], np.int64)
            ranks = ranks + base[codes] if len(base) else ranks
            at = np.searchsorted(keys, (lengths << 48) + ranks, side="right") - 1
            columns = [batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(table[at, 2] + ranks - table[at, 1]), pa.array(table[at, 3])], names=[*names, "sequence_id", "offset"])

    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of `CAPACITY` tokens."""
    return pack_pieces(document_pieces(documents(spark, sf_dir)))
