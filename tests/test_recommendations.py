"""Ranked recommendations rebuilt in Python from their component results."""

from __future__ import annotations

import pytest

from tracklens.plans import jobs
from tracklens.sources.tables import read_table


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_recommendations_match_components(spark, dataset, sf001, odd):
    root = sf001 if dataset == "sf0.01" else odd
    vocab = {r["event_name"]: r for r in read_table(spark, root, "event_roles").collect()}

    def route(event):
        return vocab[event]["fix_route"] if event in vocab else None

    def fix_priority(event):
        stage = vocab[event]["stage"] if event in vocab else None
        return 1 if stage in ("cart", "checkout", "purchase") else 2

    expected = set()
    for r in jobs.missing_events(spark, root).collect():
        expected.add(("missing_event", 3, "ADD", route(r["event_type"]), r["event_type"], None))
    for r in jobs.param_coverage(spark, root).collect():
        if r["defect"]:
            expected.add(("param_coverage", fix_priority(r["event_type"]), "FIX", route(r["event_type"]),
                          r["event_type"], r["param"]))
    for r in jobs.step_through_flags(spark, root).collect():
        if r["suspect"]:
            expected.add(("step_through", fix_priority(r["step"]), "FIX", route(r["step"]), r["step"], None))
    if jobs.volume_ratio_check(spark, root).first()["result"] == "FAIL":
        expected.add(("volume_ratio", fix_priority("select_item"), "FIX", route("select_item"), "select_item", None))
    if jobs.identity_coverage(spark, root).first()["severity"] != "ok":
        expected.add(("identity", 2, "FIX", "schema", None, "user_id"))
    for r in jobs.classify_events(spark, root).collect():
        if r["class"] == "noise" and r["near_dead"]:
            expected.add(("near_dead", 4, "REMOVE", route(r["event_type"]), r["event_type"], None))

    rows = jobs.recommendations(spark, root).collect()
    got = [(r["check"], r["priority"], r["action"], r["route"], r["event_type"], r["param"]) for r in rows]
    assert len(got) == len(set(got))
    assert set(got) == expected
    assert [g[1] for g in got] == sorted(g[1] for g in got)
    assert all(r["evidence"] for r in rows)
