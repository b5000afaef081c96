"""Approximate jobs against their exact counterparts."""

from __future__ import annotations

import pytest

from tracklens.plans import jobs
from tracklens.operators import quality


def _within(approx: int, exact: int, rel: float = 0.05) -> bool:
    if exact == 0:
        return approx == 0
    return abs(approx - exact) <= rel * exact


def test_approx_active_users_within_five_percent(spark, sf001):
    exact = {r["as_of"]: r for r in jobs.active_users(spark, sf001).collect()}
    approx = {r["as_of"]: r for r in jobs.approx_active_users(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for day, e in exact.items():
        for m in ("dau", "wau", "mau"):
            assert _within(approx[day][m], e[m]), (day, m, approx[day][m], e[m])


def test_approx_event_profile_within_five_percent(spark, odd):
    exact = {r["event_type"]: r for r in jobs.event_profile(spark, odd).collect()}
    approx = {r["event_type"]: r for r in jobs.approx_event_profile(spark, odd).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        assert approx[k]["n"] == e["n"]
        assert _within(approx[k]["users"], e["users"]) and _within(approx[k]["pages"], e["pages"])


def test_session_length_quantiles_rank_error(spark, odd):
    from tracklens.plans.inputs import export_events

    sizes = sorted(r["size"] for r in quality.session_sizes(export_events(spark, odd)).collect())
    n = len(sizes)
    got = {r["quantile"]: r for r in jobs.session_length_quantiles(spark, odd).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 1.0}
    assert got[1.0]["events"] == sizes[-1]
    for q, row in got.items():
        assert row["sessions"] == n
        if q == 1.0:
            continue
        lo, hi = (q - 0.01) * n, (q + 0.01) * n
        ranks = [i + 1 for i, s in enumerate(sizes) if s == row["events"]]
        assert ranks and ranks[0] <= hi + 1 and ranks[-1] >= lo - 1, (q, row["events"])


def test_session_duration_quantiles_rank_error(spark, odd):
    from pyspark.sql import functions as F

    from tracklens.plans.inputs import export_events

    ev = export_events(spark, odd).where(F.col("session_id").isNotNull())
    durs = sorted(r[1] for r in ev.groupBy("session_id").agg(
        ((F.unix_micros(F.max("ts").cast("timestamp")) - F.unix_micros(F.min("ts").cast("timestamp"))) / 1e6)).collect())
    got = {r["quantile"]: r for r in jobs.session_duration_quantiles(spark, odd).collect()}
    n = len(durs)
    assert got[1.0]["seconds"] == pytest.approx(durs[-1]) and all(r["sessions"] == n for r in got.values())
    for q in (0.5, 0.9, 0.99):
        v = got[q]["seconds"]
        ranks = [i + 1 for i, d in enumerate(durs) if abs(d - v) < 1e-6]
        assert ranks and ranks[0] <= (q + 0.01) * n + 1 and ranks[-1] >= (q - 0.01) * n - 1
