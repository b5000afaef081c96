"""Language identification from character n-grams.

A sparse multinomial logistic regression on TF-IDF weighted n-grams, trained with
follow-the-regularised-leader and elastic-net penalties on a bounded sample, then
calibrated by a temperature on rows kept out of the training.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.frames import documents, text_columns
from tracklens.llm.sampling import id_remainder, sample_texts
from tracklens.llm.textarrays import Block, blocks, mix

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
SAMPLE_ROWS = 3000
SAMPLE_CHARS = 50_000
#: Lengths of the snippets that calibrate scores, and the temperatures to choose from.
SNIPPETS = (8, 16, 32)
TEMPERATURES = np.geomspace(0.2, 5, 40)
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point, its lower-case letter, or 32 for what is no letter."""
    points = np.full(0x110000, 32, dtype=np.uint32)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            points[i] = ord(low) if len(low := c.lower()) == 1 else i
    return points


@dataclass
class Grams:
    """Sparse rows: for each (row, n-gram) its count; rows in order."""

    rows: np.ndarray
    grams: np.ndarray
    counts: np.ndarray
    lettered: np.ndarray


def char_grams(block: Block) -> Grams:
    """Counts of hashed letter n-grams of each text; anything but letters parts words."""
    n = len(block.offsets) - 1
    points = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    heads = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    offsets = heads[block.offsets]
    letters = _letters()[points].astype(np.uint64)
    owners = np.repeat(np.arange(n, dtype=np.uint64), np.diff(offsets))
    lettered = np.bincount(owners[letters != 32].astype(np.int64), minlength=n) > 0
    keys = []
    for order in ORDERS:
        if len(letters) < order:
            continue
        code = letters[: len(letters) - order + 1]
        for i in range(1, order):
            code = (code << np.uint64(21)) | letters[i : len(letters) - order + 1 + i]
        inside = (owners[: len(code)] == owners[order - 1 :]) & (letters[order // 2 : order // 2 + len(code)] != 32)
        keys.append((owners[: len(code)][inside] << np.uint64(16)) | (mix(code[inside], order) % np.uint64(BUCKETS)))
    flat = np.sort(np.concatenate(keys)) if keys else np.empty(0, np.uint64)
    first = np.flatnonzero(np.diff(flat, prepend=np.uint64(2**64 - 1)))
    found = flat[first]
    return Grams((found >> np.uint64(16)).astype(np.int64), (found & np.uint64(BUCKETS - 1)).astype(np.int64), np.diff(np.append(first, len(flat))), lettered)


@dataclass
class LanguageModel:
    """Weights by n-gram and language, already multiplied by the IDF where they apply."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def features(self, grams: Grams) -> np.ndarray:
        """TF-IDF of each entry, with rows of length one."""
        values = (1 + np.log(grams.counts)) * self.idf[grams.grams]
        norms = np.sqrt(np.bincount(grams.rows, values**2, minlength=len(grams.lettered)))
        return values / np.maximum(norms, 1e-12)[grams.rows]

    def logits(self, grams: Grams) -> np.ndarray:
        values, rows = self.features(grams), len(grams.lettered)
        columns = [np.bincount(grams.rows, values * self.weights[grams.grams, k], minlength=rows) for k in range(len(self.languages))]
        return (np.stack(columns, axis=1) if columns else np.empty((rows, 0))) + self.bias

    def predict(self, grams: Grams) -> tuple[np.ndarray, np.ndarray]:
        """Language and probability of each row; unknown without letters or training."""
        if not self.languages:
            return np.full(len(grams.lettered), UNKNOWN), np.zeros(len(grams.lettered))
        chances = softmax(self.logits(grams) / self.temperature)
        best = chances.argmax(axis=1)
        names = np.where(grams.lettered, np.array(self.languages)[best], UNKNOWN)
        return names, np.where(grams.lettered, chances[np.arange(len(best)), best], 0.0)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(table: pa.Table, epochs: int = 4, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.002, l2: float = 0.002) -> LanguageModel:
    """Fit a model to a table of ``text`` and ``label``; every fifth row calibrates it.

    Whole texts are hardly ever mistaken, and would make the model sure of everything. So
    it is calibrated on snippets of them, on which it does err.
    """
    languages = sorted(set(table["label"].to_pylist()))
    index = {name: k for k, name in enumerate(languages)}
    examples: list[tuple[np.ndarray, np.ndarray, int]] = []
    texts: list[str] = []
    for block in blocks(table.to_batches()):
        grams = char_grams(block)
        cuts = np.searchsorted(grams.rows, np.arange(len(grams.lettered) + 1))
        labels = block.rows.column("label").to_pylist()
        examples += [(grams.grams[a:b], grams.counts[a:b], index[y]) for a, b, y in zip(cuts, cuts[1:], labels) if b > a]
        texts += [t for a, b, t in zip(cuts, cuts[1:], block.rows.column("text").to_pylist()) if b > a]
    order = np.random.default_rng(7).permutation(len(examples))
    held, learn = order[::5], np.setdiff1d(order, order[::5] if len(order) >= 20 else [], assume_unique=True)
    seen = np.bincount(np.concatenate([examples[i][0] for i in learn]), minlength=BUCKETS) if len(learn) else np.zeros(BUCKETS)
    model = LanguageModel(languages, np.log((1 + len(learn)) / (1 + seen)) + 1, np.zeros((BUCKETS, len(languages))), np.zeros(len(languages)))

    def example(i: int) -> Grams:
        grams, counts, _ = examples[i]
        return Grams(np.zeros(len(grams), np.int64), grams, counts, np.ones(1, bool))

    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    rng = np.random.default_rng(11)
    for _ in range(epochs):
        for i in rng.permutation(learn):
            grams, _, label = examples[i]
            x = model.features(example(i))[:, None]
            w = -(z[grams] - np.sign(z[grams]) * l1) / ((beta + np.sqrt(n[grams])) / alpha + l2)
            w[np.abs(z[grams]) <= l1] = 0
            error = softmax((x * w).sum(axis=0))
            error[label] -= 1
            g = x * error
            z[grams] += g - (np.sqrt(n[grams] + g * g) - np.sqrt(n[grams])) / alpha * w
            n[grams] += g * g
    model.weights = -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2)
    model.weights[np.abs(z) <= l1] = 0

    middles = [len(texts[i]) // 2 for i in held]
    snippets = pa.record_batch({"text": [texts[i][m : m + n] for i, m in zip(held, middles) for n in SNIPPETS]})
    found = [char_grams(block) for block in blocks([snippets])]
    lettered = np.concatenate([np.empty(0, bool), *(grams.lettered for grams in found)])
    if lettered.any():
        logits = np.concatenate([model.logits(grams) for grams in found])[lettered]
        truth = np.repeat([examples[i][2] for i in held], len(SNIPPETS))[lettered]
        losses = {t: -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in TEMPERATURES}
        model.temperature = min(losses, key=losses.get)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents, replacing columns of those names.

    A null text and one without letters get `UNKNOWN` and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(block: Block) -> dict[str, object]:
        names, scores = shared.value.predict(char_grams(block))
        return {"lang_pred": pa.array(names.tolist(), pa.string()), "score": scores}

    return text_columns(docs, {"lang_pred": "string", "score": "double"}, predict)


def fit_languages(docs: DataFrame, held_out: int = 2, modulus: int = 4, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Train on a sample of documents with a ``lang``, less those with the held-out remainder."""
    labels = docs.filter((id_remainder(modulus) != held_out) & F.col("lang").isNotNull()).select("doc_id", F.col("lang").alias("label"))
    return train(sample_texts(docs, labels, rows, SAMPLE_CHARS))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = documents(spark, sf_dir)
    found = identify_languages(docs.select("doc_id", "text"), fit_languages(docs))
    held_out = F.coalesce(id_remainder(4) == 2, F.lit(True))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
