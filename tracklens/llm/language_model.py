"""Score documents by a word trigram model of the whole corpus.

Word counts are summed by shards of the vocabulary. Frequent words, of which there can
only be so many, are known to every task. For longer contexts, tokens go to a shard where
those to learn from build a trie and all are looked up in it. A rare word's tokens go to the
shard that has its count; those of a frequent one, whose count every task knows, are
spread over all shards by the word before. What comes back is summed by document, so
neither the model nor a text ever has to be in one place.

With c the count of a word, a pair or a triple, v the word before w, and u the one before v,

    P(w | u v) = (LONGER * c(u v w) + c(v w) + PRIOR * P(w)) / (LONGER * c(u v) + c(v) + PRIOR).

The numerator needs what lies below w in the trie. The divisor needs what lies below v, and
each word of a text is the nearer context of one other (its end is that of the first word,
which has no second one). So a text's divisors are summed where its words are looked up, and
no count ever has to be fetched from another shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.frames import (
    Dealer, bounded_batches, by_shard, documents, from_planes, gathered, in_planes, n_shards, note_rows, stored, widened,
)
from tracklens.llm.sampling import id_remainder
from tracklens.llm.textarrays import Block, blocks, mix
from tracklens.llm.trie import Level, NgramTrie

#: How many tokens a word's own probability weighs in each context.
PRIOR = 500.0
#: How much more what followed both words before counts than what followed the last one.
LONGER = 100.0
#: A word is frequent with at least one in so many tokens; there are no more such words.
FREQUENT = 1 << 20
#: Tokens of a shard that are looked up in one trie.
PAIRS_AT_ONCE = 400_000
_END = np.uint64(0x7EDCBA0987654321)
_NO_ID = -(1 << 63)
#: Codes of rare words have this bit and their key; those of frequent words are their numbers.
_RARE_BIT = np.uint64(1 << 63)

_COUNTS = {"key": "u8", "n": "i8"}
_PAIRS = {"context": "u8", "word": "u8", "owner": "i8", "n": "u4", "learn": "u1", "before": "u4"}
_SUMS = {"doc": "i8", "tokens": "i4", "known": "i4", "base": "f8", "score": "f8"}
#: All that goes to the shards at once: counts of words, pairs, and sums to pass on.
_SENT = {"counted": "u8", "count": "i8", **_PAIRS, **_SUMS}


@dataclass
class Frequent:
    """Counts of frequent words, and the totals over all words."""

    keys: np.ndarray
    counts: np.ndarray
    tokens: int
    words: int

    def __post_init__(self) -> None:
        # Numbers start with the most frequent word: small ones compress best.
        self._by_number = np.argsort(-self.counts, kind="stable")
        self._numbers = np.argsort(self._by_number).astype(np.uint64)

    def codes(self, keys: np.ndarray) -> np.ndarray:
        """A number for each word: a small one, from which `count` tells its count, or that of a rare word."""
        codes, distinct = pd.factorize(keys)
        found = distinct | _RARE_BIT
        at = np.minimum(np.searchsorted(self.keys, distinct), max(len(self.keys) - 1, 0))
        if len(self.keys):
            found = np.where(self.keys[at] == distinct, self._numbers[at], found)
        return found[codes]

    def count(self, codes: np.ndarray) -> np.ndarray:
        """The count of each frequent word by its code, 0 for others."""
        counts = np.zeros(len(codes), np.int64)
        frequent = codes < _RARE_BIT
        counts[frequent] = self.counts[self._by_number[codes[frequent]]]
        return counts

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 1) / (self.tokens + self.words + 1))

    def chance(self, counts: np.ndarray) -> np.ndarray:
        """A word's own probability; an unknown one counts as seen once."""
        return np.maximum(counts, 1) / (self.tokens + 1)


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Keys of 63 bits for the words of each text and its end, and the row of each."""
    words, rows = block.words, block.rows.num_rows
    codes = block.span_hashes(words.starts, words.ends, lower=True) >> np.uint64(1)
    owners = words.owners
    keys = np.full(len(codes) + rows, _END)
    keys[np.arange(len(codes)) + owners] = codes
    return keys, np.repeat(np.arange(rows), words.counts + 1)


def _doc_ids(block: Block) -> np.ndarray:
    return block.rows.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)


def _summed(key: np.ndarray, n: np.ndarray) -> dict[str, np.ndarray]:
    codes, keys = pd.factorize(key)
    return {"key": keys, "n": np.bincount(codes, n, minlength=len(keys)).astype(np.int64)}


def count_words(docs: DataFrame) -> DataFrame:
    """Packed (key, n) of all words and ends by shard, with their totals."""
    shards = n_shards(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealer = Dealer(shards, _COUNTS, merge=_summed)
        for block in blocks(batches):
            keys, _ = _tokens(block)
            yield from dealer.add(**_summed(keys, np.ones(len(keys))))
        yield from dealer.flush()

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, x in gathered(batches, _COUNTS):
            x = _summed(**x)
            order = np.argsort(x["key"])
            packed = [pa.array([in_planes(x[k][order])], pa.binary()) for k in _COUNTS]
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), *packed, pa.array([len(order)]), pa.array([int(x["n"].sum())])], names=["shard", *_COUNTS, "words", "tokens"]
            )

    dealt = docs.select("doc_id", "text").mapInArrow(count, Dealer.schema(_COUNTS))
    return by_shard(dealt, shards).mapInArrow(total, f"{Dealer.schema(_COUNTS)}, words long, tokens long")


def frequent_words(counts: DataFrame, share: int = FREQUENT) -> Frequent:
    """The words with at least one in ``share`` tokens, at most as many."""
    tokens, words = counts.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in gathered(batches, _COUNTS):
            keep = x["n"] * share >= tokens
            yield pa.RecordBatch.from_arrays([pa.array([in_planes(x[k][keep])], pa.binary()) for k in _COUNTS], names=list(_COUNTS))

    rows = counts.mapInArrow(frequent, "key binary, n binary").collect()
    keys, found = (from_planes((bytes(r[i]) for r in rows), kind) for i, kind in enumerate(_COUNTS.values()))
    order = np.argsort(keys)
    return Frequent(keys[order], found[order], int(tokens), int(words))


def _short(codes: np.ndarray) -> np.ndarray:
    """Codes of 32 bits, to tell apart the words before one pair; those of frequent words stay."""
    half = np.uint64(1 << 31)
    return np.where(codes < _RARE_BIT, codes, codes % half | half).astype(np.uint32)


def _route(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """What has to stay in one place: all tokens of a rare word, with its count, or one pair of a frequent one."""
    return np.where(word < _RARE_BIT, mix(word, 1) ^ mix(context, 2), word ^ _RARE_BIT)


def _same_pairs(route: np.ndarray, **x: np.ndarray) -> dict[str, np.ndarray]:
    """One entry for each three words in a document, however often they are there."""
    triple = mix(x["context"], 2) ^ mix(x["word"], 3) ^ mix(x["owner"].view(np.uint64), 4) ^ mix(x["before"].astype(np.uint64), 5)
    codes, _ = pd.factorize(triple)
    n = np.bincount(codes)
    first = np.empty(len(n), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return {"route": route[first], **{k: v[first] for k, v in x.items()}, "n": n.astype(np.uint32)}


def _word_counts(x: dict[str, np.ndarray], known: Frequent) -> np.ndarray:
    """The count of the word of each pair; those of rare words came to the same shard."""
    counts = known.count(x["word"])
    rare = np.flatnonzero(x["word"] >= _RARE_BIT)
    if len(x["counted"]):
        keys = x["word"][rare] ^ _RARE_BIT
        at = np.minimum(np.searchsorted(x["counted"], keys), len(x["counted"]) - 1)
        counts[rare] = np.where(x["counted"][at] == keys, x["count"][at], 0)
    return counts


def _edges(parents: np.ndarray, children: np.ndarray) -> np.ndarray:
    return (parents.astype(np.uint64) << np.uint64(32)) | children.astype(np.uint64)


def _weights(x: dict[str, np.ndarray], counts: np.ndarray, chance: np.ndarray, end: np.uint64) -> np.ndarray:
    """What each token adds to the score of its text, from a trie of those to learn.

    That is the numerator of its own probability less the divisor of the next word's.
    """
    context, word, learn = x["context"], x["word"], np.flatnonzero(x["learn"])
    words, node = np.unique(word, return_inverse=True)
    contexts, second = np.unique(context, return_inverse=True)
    pairs, at, pair = np.unique(_edges(node[learn], second[learn]), return_index=True, return_inverse=True)
    c_pair, c_word, prior = np.bincount(pair, x["n"][learn], minlength=len(pairs)), counts[learn][at], PRIOR * chance[learn][at]
    # The first word of a text has only the end before it.
    inner = context[learn] != end
    triples, triple = np.unique(_edges(pair[inner], x["before"][learn][inner]), return_inverse=True)
    c_triple, parent = np.bincount(triple, x["n"][learn][inner], minlength=len(triples)), (triples >> np.uint64(32)).astype(np.int64)
    longer = np.where(word[learn][at] == end, 0, LONGER)
    trie = NgramTrie(
        words, contexts,
        Level(len(words), pairs, seen=np.log10(c_pair + prior), divisor=np.log10(longer * c_pair + c_word + PRIOR)),
        Level(len(pairs), triples, seen=np.log10(LONGER * c_triple + c_pair[parent] + prior[parent])),
    )
    pair, triple = trie.find(x["before"], context, word)
    seen = trie.triples.weights("seen", triple, trie.pairs.weights("seen", pair, np.log10(PRIOR * chance)))
    return seen - trie.pairs.weights("divisor", pair, np.log10(counts + PRIOR))


def score_documents(docs: DataFrame, learn: DataFrame, share: int = FREQUENT) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of each document.

    ``learn`` has the ids and texts to learn from. Scores are log10 probabilities of the
    whole text and its end; a null text is only an end. Rows that share an id are one
    document, and so are those without id. Words with at least one in ``share`` tokens
    count as frequent.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    shards = n_shards(spark)
    counts = stored(count_words(learn), "word-counts")
    known = frequent_words(counts, share)
    shared = spark.sparkContext.broadcast(known)
    docs = docs.select(F.col("doc_id").cast("long"), "text", "learn")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = Dealer(shards, {"route": "u8", **_PAIRS}, limit=1_000_000, merge=_same_pairs)
        end = shared.value.codes(np.array([_END]))
        for block in blocks(batches):
            keys, rows = _tokens(block)
            doc, n = _doc_ids(block), block.rows.num_rows
            word = shared.value.codes(keys)
            counts = shared.value.count(word)
            frequent = counts > 0
            base = np.where(frequent, shared.value.base(counts), 0)
            yield from note_rows(
                _SUMS, shards, doc=doc, tokens=np.bincount(rows, minlength=n), known=np.bincount(rows, frequent, minlength=n),
                base=np.bincount(rows, base, minlength=n), score=np.zeros(n),
            )
            # The first word of a text follows the end of another; so all words have as many successors as tokens.
            firsts = np.flatnonzero(np.diff(rows, prepend=-1))
            context = np.concatenate([word[:1], word[:-1]])
            context[firsts] = end
            before = _short(np.concatenate([context[:1], context[:-1]]))
            before[firsts] = 0
            learnt = block.rows.column("learn").to_numpy(zero_copy_only=False)[rows]
            yield from pairs.add(route=_route(context, word), context=context, word=word, owner=doc[rows], n=np.ones(len(keys)), learn=learnt, before=before)
        yield from pairs.flush()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = shared.value.codes(np.array([_END]))[0]
        for _, x in gathered(batches, _SENT):
            yield from note_rows(_SUMS, shards, **{k: x[k] for k in _SUMS})
            counts, n, rare = _word_counts(x, shared.value), x["n"], x["word"] >= _RARE_BIT
            chance = shared.value.chance(counts)
            # Some words at a time bound the memory.
            parts = len(n) // PAIRS_AT_ONCE + 1
            turn = (mix(_route(x["context"], x["word"]), 2) % np.uint64(parts)).astype(np.uint32)
            found = np.zeros(len(turn))
            for part in range(parts):
                own = np.flatnonzero(turn == part)
                if len(own):
                    found[own] = _weights({k: x[k][own] for k in _PAIRS}, counts[own], chance[own], end)
            codes, ids = pd.factorize(x["owner"])
            known, base, score = (
                np.bincount(codes, v * n, minlength=len(ids)) for v in (rare & (counts > 0), np.where(rare, shared.value.base(counts), 0), found)
            )
            yield from note_rows(_SUMS, shards, doc=ids, tokens=np.zeros(len(ids)), known=known, base=base, score=score)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in gathered(batches, _SUMS):
            codes, ids = pd.factorize(x["doc"])
            columns = [np.bincount(codes, x[k], minlength=len(ids)) for k in ("tokens", "known", "base", "score")]
            kinds = [np.int64, np.int64, np.float64, np.float64]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, mask=ids == _NO_ID), *(pa.array(c.astype(k)) for c, k in zip(columns, kinds))],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score"],
            )

    asked = docs.mapInArrow(lambda batches: widened(ask(batches), _SENT), Dealer.schema(_SENT))
    counted = counts.select("shard", F.col("key").alias("counted"), F.col("n").alias("count"))
    sent = by_shard(asked.unionByName(counted, allowMissingColumns=True), shards)
    every = by_shard(sent.mapInArrow(answer, Dealer.schema(_SUMS)), shards)
    found = every.mapInArrow(finish, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return found.withColumn("train_tokens", F.lit(known.tokens).cast("long"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of every document by a model of those not held out."""
    held_out = F.coalesce(id_remainder(7) == 2, F.lit(True))
    docs = documents(spark, sf_dir).select("doc_id", "text", (~held_out).alias("learn"))
    found = score_documents(docs, docs.filter("learn"))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
