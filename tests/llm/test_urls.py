"""URL filters: rules against plain string operations, the classifier on URLs it has not seen."""

from __future__ import annotations

import pytest

from tracklens.llm import urls

# Invented URLs, odd ones included.
ODD = [None, "", "no scheme", "://", "HTTP://WWW.Example.COM/en/1?x=/en/", "http://example.com/en/", "http://a.example.com/en",
       "http://notexample.com/en/7", "http://net/es/x#y", "https://x.net?/es/", "a://b.net/fr/://c.com/en/", "http://É.com/É", "http://com/" + "a/" * 50_000]


@pytest.fixture(scope="module")
def model(spark):
    return urls.fit_urls(urls.labelled_urls(spark))


def _expected(url: str | None) -> tuple:
    rest = (url or "").partition("://")[2]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = rest[:end].translate({c: c + 32 for c in range(65, 91)})
    path = rest[end:].partition("?")[0].partition("#")[0]
    fits = [(len(r), r, v) for r, v in urls.RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_rules_match_string_operations(spark, model):
    rows = spark.createDataFrame([(i, u, "old") for i, u in enumerate(ODD * 2)], "page_id long, url string, verdict string")
    got = {r["page_id"]: r for r in urls.judge_urls(rows, model).collect()}
    assert len(got) == len(ODD * 2)
    for i, url in enumerate(ODD * 2):
        host, path, rule, verdict = _expected(url)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == (verdict or ("block" if got[i]["block_score"] >= urls.BLOCK_FROM else "allow"))
        assert 0 <= got[i]["block_score"] <= 1
    assert urls.judge_urls(rows.limit(0), model).count() == 0


def test_held_out_urls_are_told_apart(spark):
    # A fifth of the labelled URLs is kept from training, each in turn.
    labelled = sorted((r["url"], r["blocked"]) for r in urls.labelled_urls(spark).collect())
    right = 0
    for k in range(5):
        fitted = urls.fit_urls(spark.createDataFrame([x for i, x in enumerate(labelled) if i % 5 != k], "url string, blocked boolean"))
        rest = spark.createDataFrame([x for i, x in enumerate(labelled) if i % 5 == k], "url string, blocked boolean")
        right += sum((r["block_score"] >= 0.5) == r["blocked"] for r in urls.judge_urls(rest, fitted, []).collect())
    assert right / len(labelled) >= 0.75


def test_a_model_without_examples_blocks_nothing(spark):
    fitted = urls.fit_urls(urls.labelled_urls(spark).limit(0))
    rows = spark.createDataFrame([("http://a.org/b",)], "url string")
    assert [r["verdict"] for r in urls.judge_urls(rows, fitted).collect()] == ["allow"]
