"""Near-duplicate documents by word shingles.

Documents with equal shingle sets form a class. Classes are compared by MinHash
signatures in a multi-index Hamming join: signatures are cut into chunks, and by the
pigeonhole principle two signatures within the allowed distance have a chunk with at
most one error. Each chunk is indexed once for each place the error may be at, so all
such pairs meet. Classes that meet form clusters, within which links are confirmed on
the full shingle sets; no step lists all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.frames import Dealer, bounded_batches, by_shard, documents, gathered, likely_among, n_shards, stored
from tracklens.llm.shingles import shingles
from tracklens.llm.textarrays import Block, blocks, mix
from tracklens.operators.components import connected_components

SIMILARITY = 75  # per cent
CHUNKS = 12
CHUNK = 4
SYMBOLS = CHUNKS * CHUNK
#: With more errors than this, each chunk may have two.
DISTANCE = 2 * CHUNKS - 1
#: Shingles of a cluster that one task compares; larger clusters are compared in blocks.
CLUSTER_SHINGLES = 4_000_000

_FACTORS = mix(np.arange(SYMBOLS, dtype=np.uint64), 55) | np.uint64(1)
_KEYS = {"key": "u8", "doc": "i8", "sketch": "V24"}


def _sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, in order, and n + 1 offsets."""
    codes, offsets = shingles(block)
    owners = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((codes, owners))
    codes = codes[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owners[1:] != owners[:-1])
    return codes[new], np.concatenate([[0], np.cumsum(np.bincount(owners[new], minlength=len(offsets) - 1))])


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key, signature); no signature for an empty set."""
    bounded_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            codes, offsets = _sets(block)
            sizes = np.diff(offsets)
            filled = np.flatnonzero(sizes)
            starts = offsets[:-1][filled]
            signs = np.empty((len(filled), SYMBOLS), np.uint16)
            for k, factor in enumerate(_FACTORS if len(filled) else ()):
                signs[:, k] = (mix(np.minimum.reduceat(codes * factor, starts)) & np.uint64(0xFFFF)).astype(np.uint16)
            keys = [b""] * len(sizes)
            packed: list[bytes | None] = [None] * len(sizes)
            if len(filled):
                sums = np.stack([np.add.reduceat(mix(codes, 1), starts), np.add.reduceat(mix(codes, 2), starts)], axis=1)
                for i, row in enumerate(filled.tolist()):
                    keys[row], packed[row] = sums[i].tobytes(), signs[i].tobytes()
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(sizes), pa.array(keys, pa.binary()), pa.array(packed, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, set_key binary, signature binary")


def chunk_keys(signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) for each chunk of each signature and each place of one error."""
    keys = []
    for chunk in range(CHUNKS):
        for wrong in range(CHUNK):
            code = np.full(len(signs), chunk * CHUNK + wrong, np.uint64)
            for i in range(CHUNK):
                if i != wrong:
                    code = (code << np.uint64(16)) | signs[:, chunk * CHUNK + i]
            keys.append(mix(code, chunk * CHUNK + wrong))
    return np.tile(np.arange(len(signs)), SYMBOLS), np.concatenate(keys)


def _sketches(signs: np.ndarray) -> np.ndarray:
    """Four bits of each symbol, packed in 24 bytes."""
    low = (signs & 15).astype(np.uint8)
    return np.ascontiguousarray(low[:, ::2] | (low[:, 1::2] << 4)).view("V24").ravel()


def _errors(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """In how many symbols sketches (rows of three 64-bit words) differ at least."""
    x = one ^ others
    x = (x | (x >> np.uint64(1)) | (x >> np.uint64(2)) | (x >> np.uint64(3))) & np.uint64(0x1111111111111111)
    return np.bitwise_count(x).sum(axis=-1)


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all of 0..n-1 that are connected, without testing every pair.

    ``linked(i, others)`` says which of the others i has a link to. Only what is not
    reached yet is tested.
    """
    found, left = [], np.arange(n)
    while len(left) > 1:
        frontier, left = [int(left[0])], left[1:]
        while frontier and len(left):
            i = frontier.pop()
            hit = linked(i, left)
            found += [(i, int(j)) for j in left[hit]]
            frontier += left[hit].tolist()
            left = left[~hit]
    return found


def similar_signatures(classes: DataFrame) -> DataFrame:
    """(a, b): links that connect all classes connected by signatures within `DISTANCE`."""
    shards = n_shards(classes.sparkSession)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealer = Dealer(shards, _KEYS, limit=1_000_000)
        for batch in batches:
            signs = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS)
            doc, sketch = batch.column("doc_id").to_numpy(), _sketches(signs)
            rows, found = chunk_keys(signs)
            yield from dealer.add(key=found, doc=doc[rows], sketch=sketch[rows])
        yield from dealer.flush()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in gathered(batches, _KEYS):
            order = np.argsort(x["key"], kind="stable")
            key, doc = x["key"][order], x["doc"][order]
            words = x["sketch"].view(np.uint64).reshape(-1, 3)[order]
            heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            sizes = np.diff(np.append(heads, len(key)))
            twos = heads[sizes == 2]
            twos = twos[_errors(words[twos], words[twos + 1]) <= DISTANCE]
            pairs = [np.stack([doc[twos], doc[twos + 1]], axis=1)]
            for a, n in zip(heads[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                own = words[a : a + n]
                links = spanning_links(n, lambda i, others: _errors(own[i], own[others]) <= DISTANCE)
                pairs.append(doc[a + np.array(links, np.int64).reshape(-1, 2)])
            both = np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

    dealt = classes.mapInArrow(keys, Dealer.schema(_KEYS))
    return by_shard(dealt, shards).mapInArrow(meet, "a long, b long").distinct()


def _link_sets(doc: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between documents that connect all that are connected by similar sets."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(codes, np.cumsum(sizes)[:-1])
    marks = np.zeros(len(codes), dtype=bool)
    held: dict[str, np.ndarray] = {}

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        if len(held.get("others", ())) != len(others):
            held.update(others=others, codes=np.concatenate([parts[j] for j in others]), starts=np.cumsum(sizes[others]) - sizes[others])
        marks[parts[i]] = True
        common = np.add.reduceat(marks[held["codes"]], held["starts"], dtype=np.int64)
        marks[parts[i]] = False
        return 100 * common >= SIMILARITY * (sizes[i] + sizes[others] - common)

    return [(doc[i], doc[j]) for i, j in spanning_links(len(doc), linked)]


def confirmed_links(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """(a, b): links on full shingle sets within clusters (doc_id, n_shingles, cluster).

    A cluster with too many shingles for a task is cut into blocks, and every two
    blocks meet in a task of their own.
    """
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / CLUSTER_SHINGLES).cast("int").alias("blocks"))
    placed = clusters.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    placed = placed.select("doc_id", "cluster", "block", "blocks")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            codes, offsets = _sets(block)
            packed = pa.array([codes[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())
            names = ["doc_id", "cluster", "block", "blocks"]
            yield pa.RecordBatch.from_arrays([*(block.rows.column(n) for n in names), packed], names=[*names, "shingles"])

    # Only texts that are likely in a cluster are exchanged.
    likely = likely_among(docs.select(F.col("doc_id").cast("long"), "text"), clusters).filter("__likely").drop("__likely")
    texts = likely.join(placed, "doc_id")
    full = texts.mapInArrow(sets, "doc_id long, cluster long, block int, blocks int, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = full.withColumn("other", other).select(
        "cluster", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "doc_id", "shingles"
    )
    keys = ["cluster", "one", "two"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, doc, own, links = None, [], [], []
        for batch in batches:
            for *key, doc_id, packed in zip(*(batch.column(n).to_pylist() for n in (*keys, "doc_id", "shingles"))):
                if key != now:
                    links += _link_sets(doc, own) if len(doc) > 1 else []
                    now, doc, own = key, [], []
                doc.append(doc_id)
                own.append(np.frombuffer(packed, np.uint64))
        links += _link_sets(doc, own) if len(doc) > 1 else []
        table = np.array(links, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], names=["a", "b"])

    return met.repartition(n_shards(docs.sparkSession), *keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): the least document id that links lead to.

    Two documents are linked if their sets of five-word shingles (A-Z in lower case)
    have a Jaccard similarity of 0.75 or more. Null and wordless texts have no links.
    Each row of a repeated id has the component of its own text; a row without id has the
    one of its text, or none.
    """
    found = stored(signatures(docs), "signatures")
    with_set = found.filter("signature IS NOT NULL AND doc_id IS NOT NULL")
    classes = stored(
        with_set.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "shingle-sets"
    )
    clusters = connected_components(similar_signatures(classes.select("doc_id", "signature")))
    members = stored(classes.join(clusters, classes["doc_id"] == clusters["node"]).select("doc_id", "n_shingles", F.col("component").alias("cluster")), "clusters")
    components = connected_components(confirmed_links(docs, members))
    merged = classes.join(components, classes["doc_id"] == components["node"], "left").select(
        "set_key", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
    return found.join(merged, ["set_key", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates: that with the least id."""
    gone = stored(near_duplicates(docs).filter("component_id < doc_id").select("doc_id"), "near-duplicates")
    marked = likely_among(docs, gone)
    kept = marked.filter("__likely").join(gone, "doc_id", "left_anti").select(*docs.columns)
    return marked.filter("NOT __likely").select(*docs.columns).unionByName(kept)


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    found = near_duplicates(documents(spark, sf_dir))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
