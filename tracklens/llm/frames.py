"""How the text jobs read, store and exchange DataFrames."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklens.llm.textarrays import Block, blocks, ragged
from tracklens.session import checkpoint_root

ARROW_BATCH_BYTES = 16 << 20


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table of a dataset folder."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def bounded_batches(spark: SparkSession) -> None:
    """Keep Arrow batches small, however long the texts in them are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared checkpoint folder and read it back.

    What follows starts from those files, so a lost executor costs no more than
    reading them again.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def n_shards(spark: SparkSession) -> int:
    """How many parts keyed data is dealt into: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def free_name(df: DataFrame, name: str) -> str:
    """A column name that the DataFrame does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """The DataFrame less the named columns, in any case."""
    gone = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in gone])


_BITMAP = 32_768  # bits in what bitmap_construct_agg makes
_BITMAPS = 2048


def likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``__likely``: false where a document's id surely isn't in ``ids`` (doc_id).

    Ids are hashed to 2**26 bits, which are broadcast as 8 MB at most. Texts of other
    documents then need no exchange. Many millions of ids fill the bits and make more
    documents likely, but never lose one.
    """
    bit = lambda: F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(_BITMAP * _BITMAPS))
    maps = ids.select(bit().alias("bit")).groupBy(F.floor(F.col("bit") / _BITMAP).alias("__map")).agg(F.bitmap_construct_agg(F.col("bit") % _BITMAP).alias("__bits"))
    placed = docs.withColumn("__bit", bit()).withColumn("__map", F.floor(F.col("__bit") / _BITMAP))
    place = F.col("__bit") % _BITMAP
    byte = F.conv(F.hex(F.substring("__bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.expr("shiftright(__byte, cast(__bit % 8 as int)) & 1") == 1
    found = placed.join(F.broadcast(maps), "__map", "left").withColumn("__byte", byte)
    return found.withColumn("__likely", F.coalesce(marked, F.lit(False))).drop("__bit", "__map", "__bits", "__byte")


def text_columns(
    docs: DataFrame,
    fields: Mapping[str, str],
    compute: Callable[[Block], Mapping[str, object]],
    drop: Iterable[str] = (),
    notes: DataFrame | None = None,
    kinds: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add columns computed from blocks of texts.

    ``fields`` maps new column names to Spark types; columns of the same name are
    replaced, the others pass through, less those in ``drop``. With ``notes``, packed
    arrays of ``kinds`` by document, a block has those of its rows.
    """
    bounded_batches(docs.sparkSession)
    gone = {n.lower() for n in (*fields, *drop)}
    kept = [f for f in docs.schema.fields if f.name.lower() not in gone]
    added = T._parse_datatype_string(", ".join(f"`{k}` {v}" for k, v in fields.items()))
    schema = T.StructType(kept + list(added.fields))
    kept_names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in noted_blocks(batches, kinds) if kinds else blocks(batches):
            made = compute(block)
            columns = [block.rows.column(n) for n in kept_names]
            columns += [v if isinstance(v, pa.Array) else pa.array(v) for v in (made[n] for n in fields)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept_names, *fields])

    return (with_notes(docs, notes) if kinds else docs).mapInArrow(run, schema)


def in_planes(values: np.ndarray) -> bytes:
    """The bytes of an array, first those lowest in each number: high ones compress well."""
    if values.dtype.kind == "V" or values.itemsize == 1:
        return values.tobytes()
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(packed: Iterable[bytes], kind: str) -> np.ndarray:
    """One array of all that `in_planes` packed."""
    dtype = np.dtype(kind)
    if dtype.kind == "V" or dtype.itemsize == 1:
        return np.frombuffer(b"".join(packed), dtype)
    parts = [np.frombuffer(x, np.uint8).reshape(dtype.itemsize, -1).T for x in packed if x]
    return np.ascontiguousarray(np.concatenate(parts)).view(dtype).ravel() if parts else np.empty(0, dtype)


class Dealer:
    """Collects keyed arrays in a task and hands them out as one row for each shard.

    A row holds the values of a shard as packed bytes, in the order they came.
    ``merge`` may combine what has gathered (such as equal keys) before it leaves, and
    add ``route``, hashes that decide the shard in place of the first column.
    """

    def __init__(self, shards: int, kinds: Mapping[str, str], limit: int = 2_000_000, merge: Callable | None = None):
        self.shards, self.kinds, self.limit, self.merge = shards, dict(kinds), limit, merge
        self.held: list[dict[str, np.ndarray]] = []
        self.size = 0

    @staticmethod
    def schema(kinds: Mapping[str, str]) -> str:
        return ", ".join(["shard int", *(f"{k} binary" for k in kinds)])

    def add(self, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.held.append({k: columns[k].astype(kind, copy=False) for k, kind in self.kinds.items()})
        self.size += len(next(iter(columns.values())))
        if self.size >= self.limit:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        """The rows for what has gathered, one for each shard."""
        if not self.size:
            return
        columns = {k: np.concatenate([h[k] for h in self.held]) for k in self.kinds}
        self.held, self.size = [], 0
        if self.merge:
            columns = self.merge(**columns)
        shard = shard_of(columns.pop("route", next(iter(columns.values()))), self.shards)
        order = np.argsort(shard, kind="stable")
        present, at = np.unique(shard[order], return_index=True)
        ends = np.append(at[1:], len(order))
        arrays = [pa.array(present.astype(np.int32))]
        for k in columns:
            values = columns[k][order]
            arrays.append(pa.array([in_planes(values[a:b]) for a, b in zip(at, ends)], pa.binary()))
        yield pa.RecordBatch.from_arrays(arrays, names=["shard", *columns])


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of 64-bit hashes, by their upper half."""
    found = (keys.view(np.uint64) >> np.uint64(32)) % np.uint64(shards)
    return found.astype(np.uint16 if shards < 1 << 16 else np.uint32)


def gathered(batches: Iterable[pa.RecordBatch], kinds: Mapping[str, str]) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """The arrays of each shard from rows sorted by shard."""
    shard, held = None, {k: [] for k in kinds}

    def joined() -> dict[str, np.ndarray]:
        return {k: from_planes(v, kinds[k]) for k, v in held.items()}

    for batch in batches:
        columns = [batch.column(k).to_pylist() for k in kinds]
        for i, s in enumerate(batch.column("shard").to_pylist()):
            if s != shard:
                if shard is not None:
                    yield shard, joined()
                shard, held = s, {k: [] for k in kinds}
            for k, values in zip(kinds, columns):
                held[k].append(values[i] or b"")
    if shard is not None:
        yield shard, joined()


def widened(batches: Iterable[pa.RecordBatch], kinds: Mapping[str, str]) -> Iterator[pa.RecordBatch]:
    """`Dealer` rows with all columns of ``kinds``, so that one exchange can carry several sorts of them."""
    for batch in batches:
        columns = [batch.column(k) if k in batch.schema.names else pa.nulls(len(batch), pa.binary()) for k in kinds]
        yield pa.RecordBatch.from_arrays([batch.column("shard"), *columns], names=["shard", *kinds])


def by_shard(df: DataFrame, shards: int) -> DataFrame:
    """All rows of a shard together in one task, one shard in each."""
    return df.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard")


_SPREAD = 2654435761


def _document_shard(doc_ids: np.ndarray, shards: int) -> np.ndarray:
    return (doc_ids % (1 << 31) * _SPREAD >> 16) % shards


def note_rows(kinds: Mapping[str, str], shards: int, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What a task has to tell documents (``doc`` and more), as `Dealer` rows by document."""
    if len(columns["doc"]):
        shard = _document_shard(columns["doc"], shards).astype(np.uint64) << np.uint64(32)
        dealer = Dealer(shards, kinds, limit=1 << 62, merge=lambda **x: {**x, "route": shard})
        yield from dealer.add(**columns)
        yield from dealer.flush()


def with_notes(docs: DataFrame, notes: DataFrame) -> DataFrame:
    """Documents and the notes for them in the same tasks, the notes first.

    Read with `noted_blocks`. Notes carry no text and arrive packed, so only the
    documents' own rows are exchanged, once.
    """
    shards = n_shards(docs.sparkSession)
    spread = F.shiftright(F.pmod(F.col("doc_id").cast("long"), F.lit(1 << 31)) * F.lit(_SPREAD), 16)
    shard = F.pmod(F.coalesce(spread, F.xxhash64("text")), F.lit(shards)).cast("int")
    told = notes.select(*[F.col(c).alias(f"__{c}") for c in notes.columns])
    both = docs.withColumn("__shard", shard).unionByName(told, allowMissingColumns=True)
    first = F.col(f"__{notes.columns[1]}").isNull()
    return both.repartitionById(shards, F.col("__shard")).sortWithinPartitions(first)


def noted_blocks(batches: Iterable[pa.RecordBatch], kinds: Mapping[str, str]) -> Iterator[Block]:
    """Blocks of documents with ``notes``: the row of each note and its values."""
    held: dict[str, list] = {k: [] for k in kinds}
    notes: dict[str, np.ndarray] = {}
    first = f"__{next(iter(kinds))}"
    for batch in batches:
        told = len(batch) - batch.column(first).null_count
        for k in kinds:
            held[k] += batch.column(f"__{k}").slice(0, told).to_pylist()
        if told == len(batch):
            continue
        if not notes:
            notes = {k: from_planes(v, kinds[k]) for k, v in held.items()}
            order = np.argsort(notes["doc"], kind="stable")
            notes = {k: v[order] for k, v in notes.items()}
        for block in blocks([batch.slice(told)]):
            ids = block.rows.column("doc_id")
            doc = pc.fill_null(ids.cast(pa.int64()), 0).to_numpy(zero_copy_only=False)
            low = np.searchsorted(notes["doc"], doc)
            sizes = np.where(ids.is_valid().to_numpy(zero_copy_only=False), np.searchsorted(notes["doc"], doc, side="right") - low, 0)
            at = ragged(low, sizes)
            block.notes = {k: v[at] for k, v in notes.items()} | {"row": np.repeat(np.arange(len(doc)), sizes)}
            yield block
