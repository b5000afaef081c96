"""End-to-end runs: the flat-table report, the export report and the full audit suite.

A run computes its result tables, saves each one under the run id in a
results store (earlier runs are kept, a rerun of the same id replaces it) and
returns an index of what it saved. Expensive shared inputs are written once
(canonical rows) and read back, which cuts lineage and lets every result
reuse them.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tracklens.operators import discovery, funnel, kpi, quality, retention, segments, trend
from tracklens.plans.inputs import export_raw, roles, web_raw
from tracklens.session import scratch_path
from tracklens.sources import export as export_source
from tracklens.sources.runs import append_run_metrics, run_key
from tracklens.sources.tables import table_path
from tracklens.sources.versions import read_versions, write_version

log = logging.getLogger(__name__)

WEB_ORDER = ("created_at", "id")


def audit_gate(gate: DataFrame, max_dup_rate: float | None = None) -> Row:
    """Run the one-row quality gate before any funnel and log it.

    With ``max_dup_rate`` a duplicate-id rate above the limit stops the run.
    """
    row = gate.first()
    log.info("quality gate: %s", row.asDict() if row else None)
    if max_dup_rate is not None and row and row["dup_id_rate"] is not None and row["dup_id_rate"] > max_dup_rate:
        raise ValueError(f"duplicate id rate {row['dup_id_rate']:.4f} exceeds {max_dup_rate}")
    return row


def save_result(df: DataFrame, store: str, name: str, run_ts: dt.datetime) -> str:
    """Save one result table of a run, in place of what the run saved before; returns the folder written."""
    table = f"{store.rstrip('/')}/{name}"
    key = run_key(run_ts)
    return f"{table}/{write_version(df.withColumn('run_key', F.lit(key)), table, key)}"


def saved_result(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A result as every run has saved it, with the ``run_key`` of the run."""
    return read_versions(spark, f"{store.rstrip('/')}/{name}")


def _index(spark: SparkSession, saved: dict[str, str], run_ts: dt.datetime, section: dict[str, str]) -> DataFrame:
    parts = []
    for name, path in saved.items():
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(run_ts).cast("timestamp_ntz").alias("run_id"), F.lit(section.get(name, "")).alias("section"),
            F.lit(name).alias("result"), "rows", F.lit(path).alias("path")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _run(spark: SparkSession, results: list[tuple[str, str, DataFrame]], store: str, run_ts: dt.datetime) -> DataFrame:
    saved, section = {}, {}
    for sec, name, df in results:
        saved[name] = save_result(df, store, name, run_ts)
        section[name] = sec
    return _index(spark, saved, run_ts, section)


def flat_funnel_report(spark: SparkSession, root: str, start: dt.date = export_source.DEFAULT_START,
                       end: dt.date = export_source.DEFAULT_END, store: str | None = None,
                       run_ts: dt.datetime | None = None) -> DataFrame:
    """The flat-table run: window, gate, inventory, discovered steps, funnel and segments, saved per run.

    The run's baseline metrics are also appended to the store's text run log.
    """
    store = store or scratch_path(spark, "flat_funnel_report")
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    window = export_source.scan_window(web_raw(spark, root), start, end, "created_at")
    gate = quality.quality_gate(window)
    audit_gate(gate)
    inventory = discovery.event_inventory(window)
    steps = [r["step"] for r in discovery.discover_steps(inventory).collect()]
    baseline = funnel.funnel_steps(window, steps)
    state_top = segments.segment_reach(window, (), "state", order=WEB_ORDER, min_sessions=100, top=15).select("segment")
    results = [
        ("audit", "quality_gate", gate),
        ("discovery", "event_inventory", inventory),
        ("discovery", "discover_steps", discovery.discover_steps(inventory)),
        ("funnel", "baseline_funnel", baseline),
        ("segments", "segment_browser", segments.segment_reach_long(window, steps, "browser", order=WEB_ORDER)),
        ("segments", "segment_traffic", segments.segment_reach_long(window, steps, "traffic_source", order=WEB_ORDER)),
        ("segments", "segment_state", segments.segment_reach_long(
            window, steps, "state", order=WEB_ORDER).alias("s").join(
                state_top.alias("t"), F.col("s.segment").eqNullSafe(F.col("t.segment")), "left_semi")),
        ("segments", "dropoff_browser", segments.dropoff_long(window, steps, "browser", order=WEB_ORDER)),
        ("segments", "dropoff_traffic", segments.dropoff_long(window, steps, "traffic_source", order=WEB_ORDER)),
        ("segments", "user_conv_traffic", segments.user_conversion_by_segment(
            window, "traffic_source", final_step=steps[-1] if steps else "purchase")),
    ]
    index = _run(spark, results, store, run_ts)
    saved = saved_result(spark, store, "baseline_funnel").where(F.col("run_key") == run_key(run_ts))
    metrics = saved.select(F.concat(F.col("step"), F.lit("_rate")).alias("metric"),
                           (F.col("sessions_pct") / F.lit(100.0)).alias("value"))
    sessions = saved_result(spark, store, "quality_gate").where(F.col("run_key") == run_key(run_ts))
    metrics = sessions.select(F.lit("events").alias("metric"), F.col("total_events").cast("double").alias("value")
                              ).unionByName(metrics)
    append_run_metrics(spark, f"{store}/run_log", run_ts, "web_events", metrics)
    return index


def export_funnel_report(spark: SparkSession, root: str, start: dt.date = export_source.DEFAULT_START,
                         end: dt.date = export_source.DEFAULT_END, store: str | None = None,
                         run_ts: dt.datetime | None = None) -> DataFrame:
    """The nested-export run: prune shards, flatten once, then inventory, funnel and segments."""
    store = store or scratch_path(spark, "export_funnel_report")
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    canonical_path = f"{store}/canonical/{run_key(run_ts)}/{uuid.uuid4().hex}"
    ev = export_source.ingest_export_shards(spark, table_path(root, "export_events"), start, end, output=canonical_path)
    integrity = quality.session_integrity(ev).drop("single_sessions")
    audit_gate(integrity)
    inventory = discovery.event_inventory(ev)
    steps = [r["step"] for r in discovery.discover_steps(inventory).collect()]
    results = [
        ("audit", "session_integrity", integrity),
        ("discovery", "event_inventory", inventory),
        ("discovery", "discover_steps", discovery.discover_steps(inventory)),
        ("funnel", "funnel_steps", funnel.funnel_steps(ev, steps)),
        ("segments", "segment_traffic", segments.segment_reach_long(ev, steps, "traffic_source")),
        ("segments", "segment_device", segments.segment_reach_long(ev, steps, "device_category")),
        ("segments", "dropoff_traffic", segments.dropoff_long(ev, steps, "traffic_source")),
    ]
    return _run(spark, results, store, run_ts)


def audit_suite_report(spark: SparkSession, root: str, store: str | None = None,
                       run_ts: dt.datetime | None = None, as_of: dt.date = export_source.DEFAULT_END) -> DataFrame:
    """The full suite in order: audit, trend, events, segmentation, retention, KPIs, recommendations."""
    store = store or scratch_path(spark, "audit_suite_report")
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    raw, vocab = export_raw(spark, root), roles(spark, root)
    canonical_path = f"{store}/canonical/{run_key(run_ts)}/{uuid.uuid4().hex}"
    ev = export_source.ingest_export_shards(spark, table_path(root, "export_events"), None, None, output=canonical_path)
    ptype = discovery.infer_property_type(raw, vocab, type_col="event_name")
    coverage = quality.param_coverage(raw, vocab)
    steps_table = funnel.funnel_steps(ev)
    identity = quality.identity_coverage(ev, ptype)
    classes = discovery.classify_events(ev, vocab)
    missing = discovery.missing_events(raw, vocab, ptype, type_col="event_name")
    volume = quality.volume_ratio_check(raw, vocab)
    # A row for each week; the regression flags take them as saved, without reading all events again.
    q_trend, h_trend = trend.quality_trend(raw).cache(), trend.health_trend(raw, vocab).cache()
    results = [
        ("audit", "quality_checks", quality.quality_checks(raw)),
        ("audit", "session_integrity", quality.session_integrity(ev).drop("single_sessions")),
        ("audit", "param_coverage", coverage.drop("stage", "fix_route")),
        ("audit", "health_score", quality.health_score(coverage)),
        ("audit", "identity_coverage", identity),
        ("audit", "volume_ratio_check", volume),
        ("trend", "quality_trend", q_trend),
        ("trend", "health_trend", h_trend),
        ("trend", "regression_flags", trend.regression_flags(q_trend, h_trend)),
        ("trend", "volume_growth", trend.volume_growth(raw)),
        ("events", "assign_roles", discovery.assign_roles(ev, vocab)),
        ("events", "classify_events", classes),
        ("events", "missing_events", missing),
        ("segmentation", "funnel_steps", steps_table),
        ("segmentation", "segment_matrix", segments.segment_matrix(ev)),
        ("segmentation", "segment_verdict", segments.segment_verdict(segments.source_segments(ev))),
        ("retention", "cohort_retention", retention.cohort_retention(raw)),
        ("retention", "buyer_summary", retention.buyer_summary(ev)),
        ("kpi", "kpi_snapshot", kpi.kpi_snapshot(ev, vocab, as_of)),
        ("recommendations", "recommendations", quality.recommendations(
            missing, coverage, funnel.step_through_flags(steps_table), volume, identity, classes, vocab)),
    ]
    return _run(spark, results, store, run_ts)
