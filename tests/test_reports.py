"""End-to-end runs: results saved per run id, reruns replace, earlier runs stay."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tracklens.plans import jobs, reports
from tracklens.sources import runs


def test_flat_report_saves_per_run_and_reruns_replace(spark, tiny, workdir):
    store = os.path.join(workdir, "flat")
    t1, t2 = dt.datetime(2025, 12, 1, 6), dt.datetime(2025, 12, 2, 6)
    first = {r["result"]: r["rows"] for r in reports.flat_funnel_report(spark, tiny, store=store, run_ts=t1).collect()}
    again = {r["result"]: r["rows"] for r in reports.flat_funnel_report(spark, tiny, store=store, run_ts=t1).collect()}
    reports.flat_funnel_report(spark, tiny, store=store, run_ts=t2)
    assert first == again and first["quality_gate"] == 1 and first["discover_steps"] > 0
    inventory = reports.saved_result(spark, store, "event_inventory")
    per_run = {r[0]: r[1] for r in inventory.groupBy("run_key").count().collect()}
    assert per_run == {runs.run_key(t1): first["event_inventory"], runs.run_key(t2): first["event_inventory"]}
    log = runs.run_history(spark.read.parquet(os.path.join(store, "run_log")))
    assert log.select("run_ts").distinct().count() == 2
    assert log.where(F.col("metric") == "events").select("value").distinct().count() == 1


def test_export_report_and_audit_suite_index(spark, tiny, workdir):
    idx = reports.export_funnel_report(spark, tiny, store=os.path.join(workdir, "export")).collect()
    assert {r["result"] for r in idx} >= {"event_inventory", "funnel_steps", "segment_traffic"}
    suite = reports.audit_suite_report(spark, tiny, store=os.path.join(workdir, "suite")).collect()
    sections = [r["section"] for r in suite]
    assert sections.index("audit") < sections.index("trend") < sections.index("kpi") < sections.index("recommendations")
    rows = {r["result"]: r for r in suite}
    assert rows["health_score"]["rows"] == 1
    assert rows["kpi_snapshot"]["rows"] == jobs.kpi_snapshot(spark, tiny).count() > 1
    stored = spark.read.parquet(os.path.join(workdir, "suite", "canonical"))
    assert stored.count() == spark.read.parquet(os.path.join(tiny, "export_events.parquet")).count()
    saved = spark.read.parquet(rows["funnel_steps"]["path"]).drop("run_key")
    assert sorted(saved.collect()) == sorted(jobs.funnel_steps(spark, tiny).collect())


def test_a_rerun_replaces_a_result_that_became_empty(spark, workdir):
    run_ts = dt.datetime(2025, 12, 1)
    for rows in (3, 0):
        path = reports.save_result(spark.range(rows), os.path.join(workdir, "empties"), "made_up", run_ts)
        assert spark.read.parquet(path).count() == rows
        assert reports.saved_result(spark, os.path.join(workdir, "empties"), "made_up").count() == rows
