"""Hard negatives for contrastive training.

For an anchor and one of its positives, a hard negative is a row of another label that
scores high, but not so high that its label may be wrong: within a window set by the
positive's score. Scores are exact integer products of anchor and candidate tiles.

Anchors are taken a part of bounded size at a time. The part is broadcast, every task
goes through its candidates tile by tile and keeps only the best rows of each anchor so
far, and Spark merges what the tasks have kept. Positives are found first, as their
scores set the windows. No scores are stored, and no candidates are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklens.llm.frames import bounded_batches, stored
from tracklens.llm.strassen import product

#: Anchors whose vectors and windows are broadcast at once.
PART = 16_384
#: Rows on each side of a tile of scores.
TILE = 1024
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: The window of a negative's score, in per cent of the positive's.
LOWEST, HIGHEST = 30, 90

_NONE = np.iinfo(np.int64).min


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector): usable rows, each component x as floor(scale * x).

    Left out are rows without id, label or vector, and those with a null or non-finite
    component. Of rows that share an id, the one with the least label and vector counts.
    """
    infinite = float("inf")
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite))
    usable = rows.filter("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").filter(~unusable)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    whole = usable.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector")).alias("row"))
    return whole.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector")


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros, and so do longer ones' partners."""
    sizes = column.value_lengths().to_numpy()
    matrix = np.zeros((len(column), max(int(sizes.max(initial=0)), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return matrix


@dataclass
class Part:
    """Some anchors, and for each row of ``bounds`` the anchor and scores it looks for."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    #: Of each search: its anchor's place, a number to tell it by, the least and greatest score.
    bounds: np.ndarray


class Best:
    """The best ``size`` rows of each search so far: higher scores first, then lower ids."""

    def __init__(self, searches: int, size: int):
        self.size = size
        self.scores = np.full((searches, size), _NONE)
        self.ids = np.full((searches, size), np.iinfo(np.int64).max)

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge scores (one row for each search in ``at``) of candidates with ascending ids.

        `_NONE` marks what doesn't count.
        """
        hit = scores.max(axis=1, initial=_NONE) > self.scores[at, -1]
        # An equal score can still count by its lower id.
        hit |= (scores.max(axis=1, initial=_NONE) == self.scores[at, -1]) & (self.scores[at, -1] > _NONE)
        at, scores = at[hit], scores[hit]
        if not len(at):
            return
        if scores.shape[1] > self.size:
            least = np.partition(scores, -self.size, axis=1)[:, -self.size, None]
            above, tied = scores > least, scores == least
            taken = above | (tied & (np.cumsum(tied, axis=1) <= self.size - above.sum(axis=1, keepdims=True)))
            columns = np.nonzero(taken)[1].reshape(len(at), self.size)
        else:
            columns = np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
        both = np.concatenate([self.scores[at], np.take_along_axis(scores, columns, axis=1)], axis=1)
        names = np.concatenate([self.ids[at], ids[columns]], axis=1)
        order = np.lexsort((names, ~both), axis=1)[:, : self.size]
        self.scores[at], self.ids[at] = np.take_along_axis(both, order, axis=1), np.take_along_axis(names, order, axis=1)


def _searched(candidates: DataFrame, part: Part, same_label: bool, size: int) -> DataFrame:
    """(anchor_id, search, found_id, score): the best rows within the bounds of each search."""
    sent = candidates.sparkSession.sparkContext.broadcast(part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = sent.value
        best = Best(len(part.bounds), size)
        anchor_at, _, low, high = part.bounds.T
        for batch in batches:
            order = np.argsort(batch.column("vec_id").to_numpy())
            ids, labels = batch.column("vec_id").to_numpy()[order], batch.column("label").to_numpy()[order]
            vectors = _matrix(batch.column("vector"), part.vectors.shape[1])[order]
            width = vectors.shape[1] - part.vectors.shape[1]
            anchors = np.pad(part.vectors, ((0, 0), (0, width)))
            # Positives share the anchor's label, so only tiles of one label are multiplied for them.
            groups = [(np.flatnonzero(part.labels == x), np.flatnonzero(labels == x)) for x in np.unique(labels)] if same_label else [(np.arange(len(anchors)), np.arange(len(ids)))]
            for rows, columns in groups:
                for i in range(0, len(rows), TILE):
                    own = rows[i : i + TILE]
                    searches = np.flatnonzero(np.isin(anchor_at, own))
                    place = np.searchsorted(own, anchor_at[searches])
                    for j in range(0, len(columns), TILE):
                        other = columns[j : j + TILE]
                        scores = product(anchors[own], vectors[other].T)
                        apart = part.labels[own][:, None] != labels[other]
                        scores[(apart if same_label else ~apart) | (part.ids[own][:, None] == ids[other])] = _NONE
                        # As many searches at a time as keep the copies of their scores small.
                        for k in range(0, len(searches), TILE):
                            at, found = searches[k : k + TILE], scores[place[k : k + TILE]]
                            found[(found < low[at, None]) | (found > high[at, None])] = _NONE
                            best.add(at, found, ids[other])
        search, rank = np.nonzero(best.scores > _NONE)
        for i in range(0, len(search), 100_000):
            at, n = search[i : i + 100_000], rank[i : i + 100_000]
            columns = [part.ids[anchor_at[at]], part.bounds[at, 1], best.ids[at, n], best.scores[at, n]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "search", "found_id", "score"])

    kept = candidates.mapInArrow(run, "anchor_id long, search long, found_id long, score long")
    order = Window.partitionBy("anchor_id", "search").orderBy(F.desc("score"), "found_id")
    return kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` have vec_id, label and embedding; ``is_anchor`` is a condition on vec_id and
    label. An anchor's positives are its best rows of the same label. Its negatives for
    a positive are the best rows of other labels with ``lowest`` to ``highest`` per cent
    of the positive's score. Equal scores are ordered by id.

    `whole_vectors` says which rows take part. Vectors may differ in length: missing
    components count as 0. Scores are 64-bit integers. An anchor without positives, or a
    positive without negatives, has no rows; an empty table gives none. Other columns are
    ignored.
    """
    spark = rows.sparkSession
    bounded_batches(spark)
    candidates = stored(whole_vectors(rows), "vectors")
    anchors = candidates.filter(is_anchor)
    parts = -(-anchors.count() // PART)
    found = []
    for k in range(parts):
        own = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == k).orderBy("vec_id").toArrow()
        if not own.num_rows:
            continue
        ids, vectors = own.column("vec_id").to_numpy(), _matrix(own.column("vector").combine_chunks())
        every = np.stack([np.arange(len(ids)), np.zeros_like(ids), np.full_like(ids, _NONE + 1), np.full_like(ids, np.iinfo(np.int64).max)], axis=1)
        part = Part(ids, own.column("label").to_numpy(), vectors, every)
        best = _searched(candidates, part, True, positives).select("anchor_id", "found_id", "score").orderBy("anchor_id", "found_id").toArrow()
        score = best.column("score").to_numpy()
        # 100 * negative lies between lowest and highest times the positive's score.
        low, high = -(-lowest * score // 100), highest * score // 100
        windows = np.stack([np.searchsorted(ids, best.column("anchor_id").to_numpy()), best.column("found_id").to_numpy(), low, high], axis=1)
        negative = _searched(candidates, replace(part, bounds=windows), False, negatives)
        scored = spark.createDataFrame(best).select("anchor_id", F.col("found_id").alias("search"), F.col("score").alias("positive_score"))
        found.append(stored(negative.join(scored, ["anchor_id", "search"]), "negatives"))
    if not found:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole.select("anchor_id", F.col("search").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector of ``embeddings``, against all vectors.

    Every seventh vector counts under the next label, which shows how mining copes with
    wrong labels.
    """
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)
