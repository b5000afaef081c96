"""Identity stitching against a brute-force union-find."""

from __future__ import annotations

import pytest

from tracklens.plans import jobs
from tracklens.plans.inputs import export_raw


def _brute_force(pairs, cookies, logins):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c in cookies:
        find(("c", c))
    for u in logins:
        find(("u", u))
    for c, u in pairs:
        a, b = find(("c", c)), find(("u", u))
        if a != b:
            parent[a] = b
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    out = {}
    for nodes in members.values():
        ls = sorted((v for k, v in nodes if k == "u"), key=lambda s: s.encode())
        cs = [v for k, v in nodes if k == "c"]
        for c in cs:
            out[c] = (ls[0] if ls else c, len(cs), len(ls))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_identity_stitching_matches_union_find(spark, dataset, sf001, odd):
    root = sf001 if dataset == "sf0.01" else odd
    rows = export_raw(spark, root).select("user_pseudo_id", "user_id").distinct().collect()
    cookies = {r[0] for r in rows if r[0] is not None}
    logins = {r[1] for r in rows if r[1] is not None}
    pairs = [(r[0], r[1]) for r in rows if r[0] is not None and r[1] is not None]
    expected = _brute_force(pairs, cookies, logins)
    got = {r["pseudo_id"]: (r["person_key"], r["cookies"], r["logins"])
           for r in jobs.identity_stitching(spark, root).collect()}
    assert got == expected


def test_chain_needs_several_rounds(spark):
    # A made-up chain c0-u0-c1-u1-...: the component spans every node.
    rows = []
    for i in range(12):
        rows.append((f"c{i}", f"u{i}"))
        rows.append((f"c{i + 1}", f"u{i}"))
    df = spark.createDataFrame(rows + [("lonely", None)], "user_pseudo_id string, user_id string")
    from tracklens.operators.identity import identity_stitching

    got = {r["pseudo_id"]: r for r in identity_stitching(df).collect()}
    assert len(got) == 14
    assert got["lonely"]["person_key"] == "lonely" and got["lonely"]["logins"] == 0
    assert {r["person_key"] for k, r in got.items() if k != "lonely"} == {"u0"}
    assert got["c5"]["cookies"] == 13 and got["c5"]["logins"] == 12
