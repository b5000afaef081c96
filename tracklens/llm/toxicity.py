"""Toxicity scores from subword vectors.

A word is the mean of the vectors of its character n-grams, a passage the average of
its words, and a linear softmax turns that into a probability; vectors and softmax
are trained together. Misspelt and unseen words share n-grams with known ones. A text
is as toxic as its most toxic passage, so a few words count in a long text too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.frames import documents, text_columns
from tracklens.llm.sampling import id_remainder, sample_texts
from tracklens.llm.textarrays import Block, blocks, mix, ragged

BUCKETS = 1 << 17
SIZE = 8
ORDERS = (3, 4, 5)
PASSAGE = 32
#: Scale of the softmax on an averaged passage, so that one word can decide.
GAIN = 32.0
SAMPLE_ROWS = {1: 1500, 0: 3000}
SAMPLE_CHARS = 20_000
#: Texts in an update of the model, so that few labels still make many updates.
BATCH_TEXTS = 16
#: N-grams that tell less of the label are not learnt from, or few labels would be learnt
#: by heart. Chance alone brings about one of all `BUCKETS` over it.
EVIDENCE = 20.0
#: One in so many texts of each label is kept aside to tell when to stop.
KEPT_ASIDE = 5
#: Training stops after so many epochs in which the loss on those texts fell by less than this share.
PATIENCE = 3
LEAST_FALL = 0.005

_EDGE = np.zeros(256, dtype=bool)
_EDGE[list(b".,;:!?\"'()[]{}-_*#$%&|<>/")] = True


@dataclass
class Bag:
    """Distinct words with their n-gram buckets, and the words of each passage."""

    grams: np.ndarray
    gram_offsets: np.ndarray
    words: np.ndarray
    passages: np.ndarray
    owners: np.ndarray


def subwords(block: Block) -> Bag:
    """Cut texts into passages of words, and words without outer marks into n-grams."""
    starts, ends = block.words.starts.copy(), block.words.ends.copy()
    for _ in range(4):
        starts += (ends > starts) & _EDGE[block.data[np.minimum(starts, len(block.data) - 1)]] if len(starts) else 0
        ends -= (ends > starts) & _EDGE[block.data[ends - 1]] if len(ends) else 0
    hashes = block.span_hashes(starts, ends, lower=True)
    _, first, words = np.unique(hashes, return_index=True, return_inverse=True)
    # Each distinct word once, between two marks, so that n-grams know where it begins and ends.
    sizes = ends[first] - starts[first] + 2
    at = np.maximum(ragged(starts[first] - 1, sizes), 0)
    text = block.lowered[np.minimum(at, max(len(block.data) - 1, 0))].astype(np.uint64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    text[offsets[:-1]], text[offsets[1:] - 1] = 1, 2
    owners = np.repeat(np.arange(len(first)), sizes)
    found, whose = [mix(hashes[first], 9) % np.uint64(BUCKETS)], [np.arange(len(first))]
    for order in ORDERS:
        code = text[: max(len(text) - order + 1, 0)]
        for i in range(1, order):
            code = (code << np.uint64(8)) | text[i : len(text) - order + 1 + i]
        inside = owners[: len(code)] == owners[order - 1 :] if len(code) else np.zeros(0, bool)
        found.append(mix(code[inside], order) % np.uint64(BUCKETS))
        whose.append(owners[: len(code)][inside])
    whose_all = np.concatenate(whose)
    order_by_word = np.argsort(whose_all, kind="stable")
    grams = np.concatenate(found)[order_by_word].astype(np.int64)
    gram_offsets = np.concatenate([[0], np.cumsum(np.bincount(whose_all, minlength=len(first)))])
    counts = np.maximum(-(-block.words.counts // PASSAGE), 1)
    rows = np.repeat(np.arange(len(counts)), counts)
    passage = block.words.offsets[:-1][rows] + ragged(np.zeros(len(counts), np.int64), counts) * PASSAGE
    return Bag(grams, gram_offsets, words.reshape(-1), np.append(passage, len(words)), rows)


def _means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros_like(values[:1], dtype=np.float64) if len(values) else np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    sizes = np.maximum(np.diff(offsets), 1)
    return (sums[offsets[1:]] - sums[offsets[:-1]]) / sizes.reshape(-1, *[1] * (values.ndim - 1))


@dataclass
class ToxicityModel:
    vectors: np.ndarray
    softmax: np.ndarray
    bias: float = 0.0

    @property
    def gram_scores(self) -> np.ndarray:
        """What each n-gram adds to the difference of the two logits."""
        return self.vectors @ self.softmax

    def passages(self, bag: Bag, gram_scores: np.ndarray) -> np.ndarray:
        """The logit of each passage; a short one counts as filled up with neutral words."""
        words = _means(gram_scores[bag.grams], bag.gram_offsets)
        sums = np.concatenate([[0], np.cumsum(words[bag.words])])
        return GAIN * np.diff(sums[bag.passages]) / PASSAGE + self.bias

    def scores(self, bag: Bag, gram_scores: np.ndarray) -> np.ndarray:
        rows = int(bag.owners[-1]) + 1 if len(bag.owners) else 0
        most = np.full(rows, -np.inf)
        np.maximum.at(most, bag.owners, self.passages(bag, gram_scores))
        return 1 / (1 + np.exp(-np.clip(most, -30, 30)))


@dataclass
class Batch:
    """Texts with their labels; ``bag.grams`` are places in ``touched``, the n-grams they have."""

    bag: Bag
    touched: np.ndarray
    labels: np.ndarray


def _batches(table: pa.Table) -> list[Batch]:
    found = []
    for block in blocks(table.combine_chunks().to_batches(max_chunksize=BATCH_TEXTS)):
        bag = subwords(block)
        touched, bag.grams = np.unique(bag.grams, return_inverse=True)
        found.append(Batch(bag, touched, np.array([float(x) for x in block.rows.column("label").to_pylist()])))
    return found


def _evidence(batches: list[Batch]) -> np.ndarray:
    """How far each n-gram's share of toxic texts is from chance: twice the log likelihood ratio."""
    texts = np.zeros((2, BUCKETS))
    for x in batches:
        grams = np.diff(x.bag.gram_offsets)[x.bag.words]
        text = np.repeat(np.repeat(x.bag.owners, np.diff(x.bag.passages)), grams)
        gram = x.bag.grams[ragged(x.bag.gram_offsets[:-1][x.bag.words], grams)]
        text, gram = np.divmod(np.unique(text * len(x.touched) + gram), max(len(x.touched), 1))
        for label in (0, 1):
            texts[label, x.touched] += np.bincount(gram[x.labels[text] == label], minlength=len(x.touched))
    labels = np.bincount(np.concatenate([x.labels for x in batches]).astype(np.int64), minlength=2)[:, None]
    with_it, every = texts.sum(axis=0), labels.sum()
    ratio = 0.0
    for seen, of in ((texts, with_it), (labels - texts, every - with_it)):
        expected = of * labels / every
        ratio = ratio + 2 * (seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))).sum(axis=0)
    return ratio


def _telling_words(x: Batch, telling: np.ndarray) -> Batch:
    """The batch less words without any ``telling`` n-gram, which add nothing to a score."""
    bag, sizes = x.bag, np.diff(x.bag.gram_offsets)
    keep = np.bincount(np.repeat(np.arange(len(sizes)), sizes), telling[x.touched][bag.grams], minlength=len(sizes)) > 0
    touched, grams = np.unique(x.touched[bag.grams[ragged(bag.gram_offsets[:-1][keep], sizes[keep])]], return_inverse=True)
    inside = keep[bag.words]
    offsets, passages = np.concatenate([[0], np.cumsum(sizes[keep])]), np.concatenate([[0], np.cumsum(inside)])[bag.passages]
    return Batch(Bag(grams, offsets, (np.cumsum(keep) - 1)[bag.words[inside]], passages, bag.owners), touched, x.labels)


def _loss(model: ToxicityModel, batches: list[Batch]) -> float:
    """The mean log loss of texts."""
    losses = []
    for x in batches:
        right = np.abs(model.scores(x.bag, model.vectors[x.touched] @ model.softmax) - 1 + x.labels)
        losses.append(-np.log(np.maximum(right, 1e-12)))
    return float(np.concatenate(losses).mean())


def _learn(
    model: ToxicityModel, batches: list[Batch], telling: np.ndarray, rng: np.random.Generator, every: bool, damping: float = 0.2, decay: float = 1e-4
) -> None:
    """One epoch for the ``telling`` n-grams, from all passages or else from each text's most toxic one.

    Each n-gram's step is its gradient over a bound of its curvature, so frequent words
    do not overshoot; ``damping`` slows down rare ones.
    """
    for i in rng.permutation(len(batches)):
        bag, touched, labels = batches[i].bag, batches[i].touched, batches[i].labels
        vectors = model.vectors[touched]
        logits = model.passages(bag, (vectors * model.softmax).sum(axis=1))
        chosen = np.arange(len(logits))
        if not every:
            order = np.lexsort((-logits, bag.owners))
            chosen = order[np.unique(bag.owners[order], return_index=True)[1]]
        error = 1 / (1 + np.exp(-np.clip(logits[chosen], -30, 30))) - labels[bag.owners[chosen]]
        # Back from passages over words to n-grams, for the gradient and the curvature.
        sizes = bag.passages[chosen + 1] - bag.passages[chosen]
        words = bag.words[ragged(bag.passages[chosen], sizes)]
        grams = np.diff(bag.gram_offsets)
        slope, curve = (
            np.bincount(bag.grams, np.repeat(np.bincount(words, np.repeat(x, sizes), minlength=len(grams)) / grams, grams), minlength=len(touched))
            for x in (error, sizes / 4)
        )
        step = slope / (curve + damping) * telling[touched]
        model.vectors[touched] = (1 - decay) * vectors - step[:, None] * model.softmax / (model.softmax**2).sum()
        model.softmax -= 0.01 * (slope[:, None] * vectors).sum(axis=0) / len(chosen)
        model.bias -= 0.5 * error.mean()


def _kept_aside(labels: np.ndarray) -> np.ndarray:
    """One in `KEPT_ASIDE` texts of each label."""
    aside = np.zeros(len(labels), dtype=bool)
    for label in np.unique(labels):
        aside[np.flatnonzero(labels == label)[KEPT_ASIDE - 1 :: KEPT_ASIDE]] = True
    return aside


def train(table: pa.Table) -> ToxicityModel:
    """Fit a model to a table of ``text`` and ``label`` (0 or 1).

    The first epoch learns from all passages, the later ones from each text's most
    toxic passage, as only that one decides. Training ends when the loss on texts kept
    aside no longer falls, and the model with the least loss is taken.
    """
    rng = np.random.default_rng(5)
    model = ToxicityModel(rng.normal(0, 0.01, (BUCKETS, SIZE)), rng.normal(0, 1, SIZE), -1.0)
    aside = _kept_aside(np.array(table.column("label").to_pylist()))
    batches, kept = _batches(table.filter(pa.array(~aside))), _batches(table.filter(pa.array(aside)))
    if batches:
        telling = _evidence(batches) > EVIDENCE
        model.vectors[~telling] = 0
        batches, kept = ([_telling_words(x, telling) for x in part] for part in (batches, kept))
    best, least, waited, every = model, np.inf, 0, True
    while batches and waited < PATIENCE:
        _learn(model, batches, telling, rng, every)
        every, loss = False, _loss(model, kept) if kept else 0.0
        waited += 1
        if loss < least * (1 - LEAST_FALL):
            best, least, waited = ToxicityModel(model.vectors.copy(), model.softmax.copy(), model.bias), loss, 0
    return best


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the chance that a text is toxic, replacing a column of that name.

    Null and empty texts get the score of no words at all.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.gram_scores, model.bias))

    def score(block: Block) -> dict[str, object]:
        gram_scores, bias = shared.value
        return {"score": ToxicityModel(np.empty(0), np.empty(0), bias).scores(subwords(block), gram_scores)}

    return text_columns(docs, {"score": "double"}, score)


def fit_toxicity(docs: DataFrame, labels: DataFrame, held_out: int = 0, modulus: int = 5) -> ToxicityModel:
    """Train on a sample of each label, less documents with the held-out remainder."""
    usable = labels.filter(id_remainder(modulus) != held_out).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    parts = [sample_texts(docs, usable.filter(F.col("label") == k), rows, SAMPLE_CHARS) for k, rows in SAMPLE_ROWS.items()]
    both = pa.concat_tables(parts)
    return train(both.take(np.random.default_rng(3).permutation(both.num_rows)))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the ``labels`` table."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    held_out = F.coalesce(id_remainder(5) == 0, F.lit(True))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
