"""Text jobs against brute force on small made-up documents, odd rows included."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tracklens.llm import decontamination, language_model, lines, neardup, packing, passages, quality, substrings, toxicity
from tracklens.llm.textarrays import blocks, mix
from tracklens.llm.tokens import PieceTokenizer, tokenizer_folder

SCHEMA = "doc_id long, text string, key string, n_words string, row int"


def _rows() -> list[tuple]:
    # Made-up words; some texts are null, empty, repeated or very long.
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    base = [word() for _ in range(300)]
    texts = [None, "", "  \n ", "one", " ".join(base), " ".join(base), " ".join(base[100:200]), " ".join(base[:290] + [word()]),
             "\n".join(" ".join(word() for _ in range(30)) for _ in range(20)), " ".join(word() for _ in range(20_000)), "a" * 500]
    return [(i, t, "k", None, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*_rows(), (None, "no id at all", None, "x", 1)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


JOBS = [
    lines.drop_repeated_lines, passages.drop_repeated_passages, substrings.drop_repeated_strings, neardup.near_duplicates,
    quality.quality_ledger, lambda d: packing.pack_pieces(packing.document_pieces(d)),
    lambda d: language_model.score_documents(d.selectExpr("*", "true AS learn"), d),
    lambda d: decontamination.find_items(d, d.selectExpr("doc_id AS item_id", "text")),
]


@pytest.mark.parametrize("job", JOBS)
def test_odd_rows_and_empty_tables(job, docs, none):
    assert job(none).count() == 0
    assert job(docs).count() >= docs.count()


def test_passages_and_strings_match_brute_force(docs):
    texts = {i: t or "" for i, t, *_ in _rows()}
    first: dict[tuple, int] = {}
    starts: dict[bytes, int] = {}
    for i, t in texts.items():
        words, data = t.split(), t.encode()
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
        for k in range(len(data) - 199):
            starts[data[k : k + 200]] = starts.get(data[k : k + 200], 0) + 1
    removed = {r["doc_id"]: r["n_removed"] for r in passages.drop_repeated_passages(docs).collect()}
    cut = {r["doc_id"]: bytes(r["kept"]) for r in substrings.drop_repeated_strings(docs).collect()}
    for i, t in texts.items():
        words, data = t.split(), t.encode()
        gone = {j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < i for j in range(k, k + 50)}
        assert removed[i] == len(gone)
        lost = {j for k in range(len(data) - 199) if starts[data[k : k + 200]] > 1 for j in range(k, k + 200)}
        assert cut[i] == bytes(b for j, b in enumerate(data) if j not in lost)


def test_near_duplicates_form_one_group(docs):
    got = {r["doc_id"]: r["component_id"] for r in neardup.near_duplicates(docs).collect()}
    assert (got[4], got[5], got[7], got[6]) == (4, 4, 4, 6)


def test_packing_leaves_no_gap_and_keeps_all_ids(docs):
    packed = packing.pack_pieces(packing.document_pieces(docs, with_ids=True)).collect()
    ends: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0) and len(r["ids"]) == r["length"]
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= packing.CAPACITY
    bpe = PieceTokenizer.load(tokenizer_folder())._bpe
    for i, t, *_ in _rows():
        ids = [x for r in sorted((r for r in packed if r["doc_id"] == i), key=lambda r: r["piece"]) for x in r["ids"]]
        assert bpe.decode(ids[:-1]) == (t or "") and ids[-1] == packing.END_ID


@pytest.mark.parametrize("share", [language_model.FREQUENT, 1])
def test_scores_match_the_formula(spark, share):
    # Made-up texts; with a share of 1 no word is frequent, which must not change a score.
    texts = ["a b a b a b c", "b c a b", "A b\n c c", None, "", "a b new words a b"]
    learnt = [1, 1, 1, 1, 0, 0]
    docs = spark.createDataFrame([(i, t, bool(x)) for i, (t, x) in enumerate(zip(texts, learnt))], "doc_id long, text string, learn boolean")
    tokens = [["<", *(t or "").lower().split(), ">"] for t in texts]
    train = [t for t, x in zip(tokens, learnt) if x]
    counts = Counter(w for t in train for w in t[1:])
    pairs = Counter(p for t in train for p in zip(t, t[1:]))
    triples = Counter(p for t in train for p in zip(t, t[1:], t[2:]))
    contexts = Counter(w for t in train for w in t[:-1])
    total = sum(counts.values())

    def chance(word):
        return max(counts[word], 1) / (total + 1)

    got = {r["doc_id"]: r for r in language_model.score_documents(docs, docs.filter("learn"), share).collect()}
    prior, longer = language_model.PRIOR, language_model.LONGER
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t[1:])
        score = sum(
            math.log10((longer * triples[u, v, w] + pairs[v, w] + prior * chance(w)) / (longer * pairs[u, v] + contexts[v] + prior))
            for u, v, w in zip([None, *t], t, t[1:])
        )
        assert (got[i]["n_tokens"], got[i]["train_tokens"]) == (len(t) - 1, total)
        assert got[i]["base_score"] == pytest.approx(base, abs=1e-9)
        assert got[i]["score"] == pytest.approx(score, abs=0.001 * len(t))


def test_rare_contexts_are_told_apart():
    # Made-up keys; so many hashes of 31 bits would have some in common.
    keys = mix(np.arange(1_000_000, dtype=np.uint64)) >> np.uint64(1)
    none_frequent = language_model.Frequent(np.empty(0, np.uint64), np.empty(0, np.int64), len(keys), len(keys))
    codes = none_frequent.codes(keys)
    assert len(np.unique(codes.astype(language_model._PAIRS["context"]))) == len(keys)


def test_fifty_labels_are_enough_to_find_toxic_texts():
    # Made-up texts of random syllables; the toxic ones have some of ten insults among them.
    rng = random.Random(8)
    insults = "clown scum trash idiot moron loser stupid pathetic worthless disgusting".split()

    def text(toxic):
        words = ["".join(rng.choice(["the", "er", "an", "in", "ho", "st", "re", "ti"]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(50, 600))]
        for _ in range(rng.randint(2, 6) * toxic):
            words[rng.randrange(len(words))] = rng.choice(insults)
        return " ".join(words)

    labels = [int(i % 7 == 0) for i in range(700)]
    table = pa.table({"text": [text(x) for x in labels], "label": [str(x) for x in labels]})
    model = toxicity.train(table.slice(0, 350))
    scores = np.concatenate([model.scores(toxicity.subwords(b), model.gram_scores) for b in blocks(table.slice(350).to_batches())])
    toxic = np.array(labels[350:]) == 1
    assert (scores[toxic] >= 0.5).mean() > 0.9
    assert (scores[~toxic] >= 0.5).mean() < 0.02


def test_a_passage_of_very_many_documents_is_compared_once_a_task():
    # Made-up stretches: one passage in 5000 documents, the others different.
    n, told = 6000, substrings.Dealer(4, substrings._TOLD, limit=1 << 62)
    key = np.where(np.arange(n) < 5000, 7, np.arange(n)).astype(np.uint64)
    columns = {"gram": key, "key": key, "doc": np.arange(n), "at": np.arange(n), "size": np.full(n, 9)}
    once, _ = substrings._once(columns, told)
    assert len(once["key"]) == 1001 and told.size == 5000


def test_a_hot_passage_is_removed_everywhere(spark):
    # Made-up texts; a third of them share a passage, some of it only in part.
    rng = random.Random(9)
    noise = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    hot = noise(700)
    texts = [noise(300) + (hot[rng.choice([0, 0, 0, 150]) :] if i % 3 == 0 else "") + noise(100) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    cut = {r["doc_id"]: bytes(r["kept"]).decode() for r in substrings.drop_repeated_strings(docs).collect()}
    starts = Counter(text[k : k + 200] for text in texts for k in range(len(text) - 199))
    for i, text in enumerate(texts):
        lost = {j for k in range(len(text) - 199) if starts[text[k : k + 200]] > 1 for j in range(k, k + 200)}
        assert cut[i] == "".join(c for j, c in enumerate(text) if j not in lost)
        assert bool(lost) == (i % 3 == 0)
