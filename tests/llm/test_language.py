"""Language identification on made-up languages: held-out accuracy, long texts, rare languages."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tracklens.llm import language
from tracklens.llm.sampling import sample_texts

SYLLABLES = {"one": "ba do ke mi nu", "two": "sch ich ung ver ein", "three": "eau que oir lle ais", "long": "xq zw vv jk wx"}


def _text(name: str, words: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[name].split()) for _ in range(rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts; the last language is rare and only found in texts too long to be learnt from whole.
    rng = random.Random(6)
    rows = [(i, _text(n := ("one", "two", "three")[i % 3], rng.randint(1, 80), rng), n) for i in range(900)]
    rows += [(900 + i, "one\n" * 3000 + _text("long", 12_000, rng), "long") for i in range(12)]
    rows += [(920, None, "one"), (921, "", "two"), (922, "12 345 !?", "one"), (923, _text("two", 9, rng), None), (None, "ba do", "one")]
    return spark.createDataFrame([(*r, "x", 0.5) for r in rows], "doc_id long, text string, lang string, source string, score double")


def test_held_out_texts_and_unknown_ones(docs):
    model = language.fit_languages(docs, rows=300)
    found = language.identify_languages(docs, model).collect()
    got = {r["doc_id"]: r for r in found}
    assert len(found) == 917 and {got[i]["lang_pred"] for i in (920, 921, 922)} == {language.UNKNOWN}
    assert got[923]["lang_pred"] == "two" and all(0 <= r["score"] <= 1 for r in found)
    held = docs.filter((language.id_remainder(4) == 2) & (F.col("doc_id") < 912)).select("doc_id").collect()
    right = [got[r[0]]["lang_pred"] == (("one", "two", "three")[r[0] % 3] if r[0] < 900 else "long") for r in held]
    assert sum(right) / len(right) > 0.97
    # Short texts are less certain than long ones.
    sizes = {r["doc_id"]: len(r["text"] or "") for r in found}
    short, long = ([got[i]["score"] for i in range(900) if low <= sizes[i] < high] for low, high in ((1, 12), (200, 900)))
    assert sum(short) / len(short) < sum(long) / len(long)


def test_samples_are_bounded_and_span_long_texts(docs):
    labels = docs.filter("lang IS NOT NULL").select("doc_id", F.col("lang").alias("label"))
    table = sample_texts(docs, labels, 40, 1000).to_pydict()
    assert len(table["text"]) <= 40 and set(table["label"]) == set(SYLLABLES)
    assert max(map(len, table["text"])) <= 1000 + 8
    assert all("xq" in t or "zw" in t for t, n in zip(table["text"], table["label"]) if n == "long")


def test_empty_table(docs):
    none = docs.limit(0)
    assert language.identify_languages(none, language.fit_languages(none)).count() == 0


def test_sample_takes_the_smallest_hashes_of_each_label(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "if(id % 50 = 0, 'rare', 'frequent') AS label")
    hashed = sorted((r[1], r[0]) for r in docs.selectExpr("text", "xxhash64(doc_id)", "label").filter("label = 'frequent'").collect())
    found = sample_texts(docs, docs.select("doc_id", "label"), 400, 100).to_pylist()
    assert sum(r["label"] == "rare" for r in found) == 60
    assert sorted(r["text"] for r in found if r["label"] == "frequent") == sorted(t for _, t in hashed[:340])
