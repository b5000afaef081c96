"""Ingestion, deduplication, incremental merge and the run results store."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tracklens.plans import jobs
from tracklens.plans.inputs import export_raw
from tracklens.plans.reference_sql import QUERIES
from tracklens.sources import export as export_source
from tracklens.sources import merge, runs, versions
from tracklens.sources.export import CANONICAL_NAMES
from tracklens.sources.tables import table_path
from tracklens.sources.versions import read_versions
from tracklens.sources.web import ingest_web_events


def test_dedupe_events_keeps_one_row_per_id_from_earliest_shard(spark, odd):
    ev = export_source.flatten_export(export_raw(spark, odd), keep=("event_date",))
    out = jobs.dedupe_events(spark, odd)
    assert out.columns == CANONICAL_NAMES
    rows = out.collect()
    ids = [r["event_id"] for r in rows if r["event_id"] is not None]
    assert len(ids) == len(set(ids))
    source = ev.collect()
    assert sum(r["event_id"] is None for r in rows) == sum(r["event_id"] is None for r in source)
    assert set(ids) == {r["event_id"] for r in source if r["event_id"] is not None}
    earliest = {}
    for r in source:
        if r["event_id"] is not None:
            earliest[r["event_id"]] = min(earliest.get(r["event_id"], "99999999"), r["event_date"])
    candidates = {}
    for r in source:
        if r["event_id"] is not None and r["event_date"] == earliest[r["event_id"]]:
            candidates.setdefault(r["event_id"], set()).add(tuple(r[c] for c in CANONICAL_NAMES))
    for r in rows:
        if r["event_id"] is not None:
            assert tuple(r[c] for c in CANONICAL_NAMES) in candidates[r["event_id"]]


def test_dedupe_summary_reports_dropped_rows(spark, odd):
    from tracklens.operators.quality import dedupe_events, dedupe_summary

    ev = export_source.flatten_export(export_raw(spark, odd), keep=("event_date",))
    summary = dedupe_summary(ev, dedupe_events(ev)).first()
    assert summary["rows_in"] == ev.count()
    assert summary["dropped"] == summary["rows_in"] - summary["rows_out"] > 0


def _expected_latest(root: str):
    con = duck(root)
    sql = QUERIES["ingest_export_shards"].replace(
        "WHERE event_date BETWEEN '20250901' AND '20251130'", "").replace(
        "SELECT * FROM ev WHERE event_day BETWEEN DATE '2025-09-01' AND DATE '2025-11-30'", "SELECT * FROM ev")
    sql = sql.replace("event_value_in_usd) AS value\n  FROM export_events",
                      "event_value_in_usd) AS value, event_date AS shard\n  FROM export_events")
    rows = con.execute(sql).fetchall()
    latest = {}
    for r in rows:
        if r[0] is None:
            continue
        shard = r[-1]
        if r[0] not in latest or shard > latest[r[0]][0]:
            latest[r[0]] = (shard, {r[:-1]})
        elif shard == latest[r[0]][0]:
            latest[r[0]][1].add(r[:-1])
    nulls = sum(1 for r in rows if r[0] is None)
    return latest, nulls


def test_incremental_merge_any_order_rerun_and_resume(spark, tiny, workdir):
    source = table_path(tiny, "export_events")
    target = os.path.join(workdir, "merged")
    shards = merge.source_shards(spark, source)
    order = shards[:]
    random.Random(7).shuffle(order)
    done = merge.merge_shards(spark, source, target, shards=order[:20], limit=10)
    assert done == order[:10]
    assert merge.merged_shards(spark, target) == sorted(order[:10])
    merge.merge_shard(spark, source, target, order[3])
    merge.merge_shards(spark, source, target, shards=order)
    merge.merge_shard(spark, source, target, order[0])
    got = merge.merged_events(spark, target).collect()
    latest, nulls = _expected_latest(tiny)
    ids = [r["event_id"] for r in got]
    assert len(ids) == len(set(ids)) == len(latest)
    for r in got:
        row = tuple(r[c] for c in CANONICAL_NAMES)
        assert row in latest[r["event_id"]][1]
    assert merge.quarantined_events(spark, target).count() == nulls


def test_a_merge_that_stops_before_its_log_entry_changes_nothing(spark, tiny, workdir, monkeypatch):
    source, target = table_path(tiny, "export_events"), os.path.join(workdir, "stopped")
    shards = merge.source_shards(spark, source)[:3]
    # The first shards of the export also hold late events of the same days, so a merge rewrites days of the one before.
    merge.merge_shards(spark, source, target, shards=shards[:2])
    before = sorted(merge.merged_events(spark, target).collect(), key=repr)
    files = {os.path.join(d, f) for d, _, names in os.walk(target) for f in names}

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(versions, "enter", stop)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            merge.merge_shards(spark, source, target, shards=shards)
    assert sorted(merge.merged_events(spark, target).collect(), key=repr) == before
    assert merge.merge_shards(spark, source, target, shards=shards) == shards[2:]
    ids = {r["event_id"] for r in merge.merged_events(spark, target).collect()}
    wanted = merge.canonical_source(spark, source).where(F.col("event_date").isin(shards) & F.col("event_id").isNotNull())
    assert ids == {r["event_id"] for r in wanted.select("event_id").distinct().collect()}
    assert all(os.path.exists(f) for f in files)


def test_merging_several_shards_reads_each_alone(spark, workdir, monkeypatch):
    source, seen = os.path.join(workdir, "export"), {}
    # Made-up events, one of them late.
    rows = [("20250901", 1756700000000000, "page_view", [], "c1"), ("20250902", 1756800000000000, "purchase", [], "c2"),
            ("20250902", 1756700000000001, "page_view", [], "c1")]
    params = "array<struct<key string, value struct<string_value string, int_value long, float_value float, double_value double>>>"
    spark.createDataFrame(rows, f"event_date string, event_timestamp long, event_name string, event_params {params}, user_pseudo_id string").write.parquet(source)
    monkeypatch.setattr(merge, "merge_shard", lambda spark, source, target, shard, canonical: seen.update({shard: canonical.where(F.col("event_date") == shard)}))
    assert merge.merge_shards(spark, source, os.path.join(workdir, "merged")) == ["20250901", "20250902"]
    wanted = merge.canonical_source(spark, source)
    for shard, found in seen.items():
        assert "PartitionFilters: [isnotnull(event_date" in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(found.collect(), key=repr) == sorted(wanted.where(F.col("event_date") == shard).collect(), key=repr)


def test_save_run_results_replaces_same_run_and_keeps_newest(spark, tiny, workdir):
    store = os.path.join(workdir, "runs")
    t1, t0 = dt.datetime(2025, 12, 1, 8), dt.datetime(2025, 11, 1, 8)
    first = jobs.save_run_results(spark, tiny, store=store, run_ts=t1).collect()
    again = jobs.save_run_results(spark, tiny, store=store, run_ts=t1).collect()
    older = jobs.save_run_results(spark, tiny, store=store, run_ts=t0).collect()
    assert sorted(first) == sorted(again) == sorted(older)
    assert {r["run_id"] for r in older} == {t1}
    stored = read_versions(spark, store)
    assert stored.where(F.col("run_key") == runs.run_key(t1)).count() == len(first)
    assert stored.select("run_key").distinct().count() == 2
    metrics = {(r["result"], r["metric"]) for r in first}
    assert ("quality_gate", "dup_id_rate") in metrics and ("baseline_funnel", "purchase_rate") in metrics


def test_run_history_after_appending_a_run(spark, tiny, workdir):
    log_path = os.path.join(workdir, "log")
    spark.read.parquet(table_path(tiny, "run_log")).write.parquet(log_path)
    metrics = spark.createDataFrame([("sessions", 10.0), ("cart_rate", None)], "metric string, value double")
    ts = dt.datetime(2026, 6, 1, 12, 0, 0)
    runs.append_run_metrics(spark, log_path, ts, "web_events", metrics)
    hist = runs.run_history(spark.read.parquet(log_path))
    new = {r["metric"]: r for r in hist.where(F.col("run_ts") == F.lit(ts)).collect()}
    assert new["sessions"]["value"] == 10.0 and new["cart_rate"]["value"] is None
    prev = (hist.where((F.col("source") == "web_events") & (F.col("metric") == "sessions") & (F.col("run_ts") < F.lit(ts)))
            .orderBy(F.col("run_ts").desc()).first())
    assert new["sessions"]["delta"] == pytest.approx(10.0 - prev["value"]) if prev["value"] is not None else True


def test_ingest_web_fails_by_name_and_writes_nothing(spark, workdir):
    src = os.path.join(workdir, "web_bad")
    spark.createDataFrame([(1, "s", "home")], "id long, session_id string, event_type string").write.parquet(src)
    out = os.path.join(workdir, "web_out")
    with pytest.raises(ValueError, match="created_at"):
        ingest_web_events(spark, src, output=out)
    assert not os.path.exists(out)


def test_ingest_export_prunes_shards_and_partitions_by_day(spark, tiny, workdir):
    out = os.path.join(workdir, "export_out")
    written = export_source.ingest_export_shards(spark, table_path(tiny, "export_events"),
                                                 dt.date(2025, 10, 1), dt.date(2025, 10, 7), output=out)
    days = {r["event_day"] for r in written.select("event_day").distinct().collect()}
    assert days and min(days) >= dt.date(2025, 10, 1) and max(days) <= dt.date(2025, 10, 7)
    assert all(d.startswith("event_day=") for d in os.listdir(out) if not d.startswith(("_", ".")))
    plan = export_source.scan_export_shards(spark, table_path(tiny, "export_events"),
                                            dt.date(2025, 10, 1), dt.date(2025, 10, 7))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "event_date" in plan and "event_timestamp" in plan


def test_export_missing_required_column_fails_by_name(spark, workdir):
    src = os.path.join(workdir, "export_bad")
    spark.createDataFrame([("20250901", 1, "page_view")], "event_date string, event_timestamp long, event_name string") \
        .write.parquet(src)
    with pytest.raises(ValueError, match="event_params"):
        export_source.scan_export_shards(spark, src)


def test_scan_window_is_inclusive_and_pushed_down(spark):
    from tracklens.sources.export import scan_window

    rows = [(1, dt.datetime(2025, 9, 30, 23, 59, 59)), (2, dt.datetime(2025, 10, 1, 0, 0)),
            (3, dt.datetime(2025, 10, 31, 23, 59, 59, 999999)), (4, dt.datetime(2025, 11, 1, 0, 0)), (5, None)]
    df = spark.createDataFrame(rows, "id long, created_at timestamp_ntz")
    got = scan_window(df, "2025-10-01", dt.date(2025, 10, 31))
    assert sorted(r["id"] for r in got.collect()) == [2, 3]
