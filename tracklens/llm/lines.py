"""Drop lines that an earlier document already has.

Distinct lines are counted by hash and dealt to shards. Each shard becomes one row
of an index: a minimal perfect hash and, at the number it gives a line, a
fingerprint, the count of documents and the first of them. Documents send only
their line hashes to the shards and learn which to drop; no line text is joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.frames import bounded_batches, documents, free_name, stored, text_columns
from tracklens.llm.perfecthash import PerfectHash
from tracklens.llm.textarrays import Block, blocks, mix, ragged, strings

MIN_CHARS = 10
#: Line hashes that one task looks up or indexes at once.
SHARD_KEYS = 1_000_000


def _line_keys(block: Block, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which lines have a key long enough, with two independent hashes of each key."""
    starts, ends, _ = block.lines
    words = block.words
    first = np.searchsorted(words.starts, starts)
    last = np.searchsorted(words.ends, ends, side="right") - 1
    filled = np.flatnonzero(last >= first)
    starts, ends = words.starts[first[filled]], words.ends[last[filled]]
    heads = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    long = heads[ends] - heads[starts] >= min_chars
    starts, ends = starts[long], ends[long]
    return filled[long], block.span_hashes(starts, ends, lower=True), block.span_hashes(starts, ends, lower=True, seed=1)


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row (line_key, fingerprint, doc_id) for each distinct long line of a document."""
    bounded_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            at, keys, checks = _line_keys(block, min_chars)
            offsets = block.lines[2]
            owners = np.searchsorted(offsets, at, side="right") - 1
            _, once = np.unique(mix(keys ^ mix(owners.astype(np.uint64), 1)), return_index=True)
            doc_ids = block.rows.column("doc_id").to_numpy(zero_copy_only=False)[owners[once]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[once].view(np.int64)), pa.array((checks[once] >> np.uint64(33)).astype(np.int32)), pa.array(doc_ids.astype(np.int64))],
                names=["line_key", "fingerprint", "doc_id"],
            )

    ids = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    return ids.mapInArrow(run, "line_key long, fingerprint int, doc_id long")


def line_index(hashes: DataFrame, shards: int) -> DataFrame:
    """One row for each shard: levels of the perfect hash and the packed arrays."""
    counted = hashes.groupBy("line_key", "fingerprint").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    # One entry for each key; two lines of one key are told apart by the fingerprint of the more frequent.
    single = counted.groupBy("line_key").agg(
        F.max(F.struct(F.when(F.col("first") < F.col("last"), F.col("n")).otherwise(1).alias("n"), "first", "fingerprint")).alias("line")
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("shard", pa.int32()), ("line_key", pa.int64()), ("n", pa.int64()), ("first", pa.int64()), ("fingerprint", pa.int32())]))
        if not table.num_rows:
            return
        keys = table["line_key"].to_numpy().view(np.uint64)
        hashed = PerfectHash.build(keys)
        order = np.argsort(hashed.find(keys))
        packed = [table[name].to_numpy()[order].astype(kind).tobytes() for name, kind in (("fingerprint", np.int32), ("n", np.uint32), ("first", np.int64))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(table["shard"].to_numpy()[:1]), pa.array([hashed.pack()], pa.list_(pa.binary())), *(pa.array([x], pa.binary()) for x in packed)],
            names=["shard", "levels", "fingerprints", "counts", "firsts"],
        )

    keyed = single.select(_shard("line_key", shards), "line_key", "line.n", "line.first", "line.fingerprint")
    return keyed.repartitionById(shards, "shard").mapInArrow(build, "shard int, levels array<binary>, fingerprints binary, counts binary, firsts binary")


def _shard(column: str, shards: int):
    return F.pmod(F.shiftright(column, 20), F.lit(shards)).cast("int").alias("shard")


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, lines): hashes of the lines that a document with a smaller id has too.

    A shard that many documents ask, as for a line that a third of them share, is
    copied, and the questions are dealt over its copies.
    """
    hashes = stored(line_hashes(docs, min_chars), "line-hashes")
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), hashes.count() // SHARD_KEYS + 1)
    index = stored(line_index(hashes, shards), "line-index")

    asked = hashes.select(_shard("line_key", shards), "line_key", "fingerprint", "doc_id")
    copies = asked.groupBy("shard").agg((F.count(F.lit(1)) / SHARD_KEYS).cast("int").alias("more"))
    asked = asked.join(copies, "shard").withColumn("copy", F.pmod(F.xxhash64("doc_id"), F.col("more") + 1).cast("int"))
    indexed = index.join(copies, "shard").withColumn("copy", F.explode(F.sequence(F.lit(0), "more")))
    both = indexed.drop("more").unionByName(asked.drop("more"), allowMissingColumns=True)
    both = both.repartition(shards, "shard", "copy").sortWithinPartitions("shard", "copy", F.col("levels").isNull())

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, fingerprints, counts, firsts = PerfectHash([]), None, None, None
        for batch in batches:
            heads = np.flatnonzero(batch.column("levels").is_valid().to_numpy(zero_copy_only=False))
            cuts = sorted({0, *heads.tolist(), batch.num_rows})
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                if a in heads:
                    row = part.slice(0, 1).to_pylist()[0]
                    hashed = PerfectHash.unpack(row["levels"])
                    fingerprints, counts, firsts = (np.frombuffer(row[n], k) for n, k in (("fingerprints", np.int32), ("counts", np.uint32), ("firsts", np.int64)))
                    part = part.slice(1)
                if not part.num_rows:
                    continue
                keys = part.column("line_key").to_numpy()
                slots = hashed.find(keys.view(np.uint64))
                doc_ids = part.column("doc_id").to_numpy()
                drop = (slots >= 0) & (fingerprints[slots] == part.column("fingerprint").to_numpy()) & (counts[slots] > 1) & (firsts[slots] < doc_ids)
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids[drop]), pa.array(keys[drop])], names=["doc_id", "line_key"])

    found = both.mapInArrow(probe, "doc_id long, line_key long")
    return found.groupBy("doc_id").agg(F.collect_list("line_key").alias("lines"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents without lines that a document with a smaller ``doc_id`` has.

    Lines are compared without outer white space and with A-Z in lower case; shorter
    ones than ``min_chars`` stay. Adds ``n_lines`` (before) and ``n_dropped``,
    replacing columns of those names. A null or empty text is one empty line and comes
    back empty. Rows without ``doc_id`` are neither changed nor counted; rows that
    share an id count as one document.
    """
    name, doc_id = free_name(docs, "repeated"), free_name(docs, "repeated_in")
    found = repeated_lines(docs, min_chars).select(F.col("doc_id").alias(doc_id), F.col("lines").alias(name))
    joined = docs.join(found, F.col("doc_id").cast("long") == F.col(doc_id), "left").drop(doc_id)

    def clean(block: Block) -> dict[str, object]:
        starts, ends, offsets = block.lines
        at, keys, _ = _line_keys(block, min_chars)
        rows = len(offsets) - 1
        owners = np.repeat(np.arange(rows), np.diff(offsets))
        lists = block.rows.column(name)
        sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        wanted = lists.flatten().to_numpy().view(np.uint64)
        salt = mix(np.arange(rows, dtype=np.uint64), 1)
        gone = np.zeros(len(starts), dtype=bool)
        gone[at] = np.isin(keys ^ salt[owners[at]], wanted ^ np.repeat(salt, sizes))
        # A kept line takes the newline before it along, but for the first that is kept.
        kept = np.flatnonzero(~gone)
        lead = np.ones(len(kept), dtype=bool)
        lead[np.unique(owners[kept], return_index=True)[1]] = False
        lengths = ends[kept] - starts[kept] + lead
        text = block.data[np.maximum(ragged(starts[kept] - lead, lengths), 0)]
        text[(np.cumsum(lengths) - lengths)[lead]] = 10
        sums = np.concatenate([[0], np.cumsum(lengths)])
        return {
            "text": strings(text, sums[np.searchsorted(kept, offsets)]),
            "n_lines": np.diff(offsets),
            "n_dropped": np.bincount(owners[gone], minlength=rows),
        }

    return text_columns(joined, {"text": "string", "n_lines": "long", "n_dropped": "long"}, clean, drop=[name])


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of every document before and after, and a digest of what stays."""
    cleaned = drop_repeated_lines(documents(spark, sf_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
