"""Invariants that must hold whatever the data: partitions of sessions, bounds, duplicates, layout."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tracklens.operators import funnel, kpi, segments
from tracklens.plans import jobs
from tracklens.plans.inputs import export_events, web_raw


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_segments_partition_all_sessions(spark, dataset, sf001, odd):
    root = sf001 if dataset == "sf0.01" else odd
    total = jobs.baseline_funnel(spark, root).first()["total_sessions"]
    for name in ("segment_browser", "segment_traffic", "dropoff_browser", "dropoff_traffic"):
        assert getattr(jobs, name)(spark, root).agg(F.sum("sessions")).first()[0] == total, name
    flags = jobs.session_flags(spark, root)
    assert flags.count() == total


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_reach_rates_are_shares(spark, dataset, sf001, odd):
    root = sf001 if dataset == "sf0.01" else odd
    for name in ("segment_browser", "segment_traffic", "segment_state", "new_vs_returning_funnel"):
        df = getattr(jobs, name)(spark, root)
        rates = [c for c in df.columns if c.endswith("_rate")]
        bad = df.where(" OR ".join(f"({c} < 0 OR {c} > 1)" for c in rates)).count()
        assert bad == 0, name
    matrix = jobs.segment_matrix(spark, root)
    assert matrix.where((F.col("reach_pct") < 0) | (F.col("reach_pct") > 100)).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_active_user_windows_nest(spark, dataset, sf001, odd):
    root = sf001 if dataset == "sf0.01" else odd
    rows = jobs.active_users(spark, root).collect()
    assert rows and all(r["dau"] <= r["wau"] <= r["mau"] for r in rows)


def test_repeated_rows_leave_session_flags_unchanged(spark, sf001):
    web = web_raw(spark, sf001)
    once = segments.session_flags(web, funnel.FLAT_STEPS, ("browser", "traffic_source"), order=("created_at", "id"))
    twice = segments.session_flags(web.unionByName(web), funnel.FLAT_STEPS, ("browser", "traffic_source"),
                                   order=("created_at", "id"))
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)


def test_layout_of_input_changes_nothing(spark, odd):
    ev = export_events(spark, odd)
    shuffled = ev.repartition(7, "event_type").sortWithinPartitions(F.rand(3))
    for op in (funnel.funnel_steps, kpi.active_users, segments.segment_matrix):
        assert sorted(op(ev).collect(), key=repr) == sorted(op(shuffled).collect(), key=repr), op.__name__
