"""Reports across sessions, persons and dates against plain Python on small or regular tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tracklens.operators import identity, propensity
from tracklens.plans import jobs
from tracklens.plans.inputs import export_events
from tracklens.session import scratch_path
from tracklens.sources import export, versions
from tracklens.sources.product import first_copies
from tracklens.sources.tables import table_path

CLOCK = dt.datetime(2025, 9, 1)


def test_person_table_matches_plain_python(spark):
    # Made-up rows: cookies share logins, one login has no cookie, one row has neither, one cookie is named like a login.
    rows = [("a", None, 1, "page_view", None, "x"), ("a", "u2", 2, "purchase", 5.0, None), ("b", "u2", 2, "purchase", 7.0, "y"), ("b", "u1", 3, "scroll", None, "y"),
            ("c", None, 4, "purchase", None, None), (None, "u9", 5, "page_view", None, "z"), (None, None, 6, "purchase", 1.0, "z"), (None, "u1", 0, "scroll", None, "w"),
            ("u1", None, 8, "purchase", 2.0, "(direct)"), ("u1", None, 8, "purchase", 2.0, "(direct)")]
    ev = spark.createDataFrame([(p, u, CLOCK + dt.timedelta(hours=h), t, v, s, f"{p}:1" if p else None) for p, u, h, t, v, s in rows],
                               "pseudo_id string, user_id string, ts timestamp_ntz, event_type string, value double, traffic_source string, session_id string")
    got = {(r["person_key"], r["has_login"]): (r["cookies"], r["first_seen"].hour, r["last_seen"].hour, r["first_source"], r["sessions"], r["purchases"], r["revenue"])
           for r in identity.person_table(ev).collect()}
    assert got == {("u1", True): (2, 0, 3, "w", 2, 1, 7.0), ("c", False): (1, 4, 4, None, 1, 1, 0.0), ("u9", True): (0, 5, 5, "z", 0, 0, 0.0),
                   ("u1", False): (1, 8, 8, "(direct)", 1, 1, 2.0)}


def test_propensity_ignores_later_rows_and_finds_buyers(spark, sf001):
    ev = export_events(spark, os.path.join(os.path.dirname(sf001), "sf0.1"))
    as_of = jobs.PROPENSITY_AS_OF
    scored = {r["pseudo_id"]: r["score"] for r in propensity.purchase_propensity(ev, as_of).collect()}
    without = {r["pseudo_id"]: r["score"] for r in propensity.purchase_propensity(ev.where(F.col("event_day") <= F.lit(as_of)), as_of).collect()}
    assert scored.keys() == without.keys() and all(s == pytest.approx(without[p], abs=1e-9) for p, s in scored.items())
    assert all(0 <= s <= 1 for s in scored.values())
    later = ev.where((F.col("event_type") == "purchase") & (F.col("event_day") > F.lit(as_of)) & (F.col("event_day") <= F.lit(as_of + dt.timedelta(days=14))))
    buyers = {r[0] for r in later.select("pseudo_id").distinct().collect()} & scored.keys()
    top = sorted(scored, key=lambda p: (-scored[p], p))[: -(-len(scored) // 10)]
    assert len(buyers) >= 50
    assert len(buyers & set(top)) / len(top) >= 2 * len(buyers) / len(scored)


def test_propensity_without_history_is_zero(spark, tiny):
    ev = export_events(spark, tiny)
    assert {r["score"] for r in propensity.purchase_propensity(ev, dt.date(2025, 9, 3)).collect()} <= {0.0}


def test_daily_tables_of_different_columns_load_as_one(spark, tiny, workdir):
    raw = spark.read.parquet(table_path(tiny, "export_events"))
    day = lambda d: raw.where(F.col("event_date") == d)
    day("20250910").drop("event_value_in_usd", "platform").write.parquet(f"{workdir}/events_20250910")
    day("20251120").write.parquet(f"{workdir}/events_20251120")
    day("20251120").write.parquet(f"{workdir}/events_20251125")
    day("20251120").limit(0).write.parquet(f"{workdir}/events_20250911")
    report = export.backfill_daily_tables(spark, workdir, f"{workdir}/out", dt.date(2025, 9, 9), dt.date(2025, 11, 20)).collect()
    got = {str(r["shard_day"]): (r["found"], r["loaded_rows"]) for r in report}
    assert len(report) == 73 and got["2025-09-09"] == (False, 0) and got["2025-09-11"] == (True, 0)
    assert got["2025-09-10"] == (True, day("20250910").count()) and got["2025-11-20"] == (True, day("20251120").count())
    assert sum(n for _, n in got.values()) == spark.read.parquet(f"{workdir}/out").count()
    nothing = export.backfill_daily_tables(spark, workdir, f"{workdir}/none", dt.date(2024, 1, 1), dt.date(2024, 1, 3)).collect()
    assert [r["found"] for r in nothing] == [False] * 3 and not os.path.exists(f"{workdir}/none")


def test_a_stopped_write_leaves_the_current_version(spark, workdir):
    table = f"{workdir}/table"
    assert versions.read_versions(spark, table) is None
    versions.write_version(spark.range(3), table, "monday")
    versions.write_version(spark.range(5), table, "tuesday")
    # A write that stops before its entry.
    spark.range(100).write.parquet(f"{table}/data/stopped")
    assert versions.read_versions(spark, table).count() == 8
    versions.write_version(spark.range(1), table, "monday")
    assert versions.read_versions(spark, table).count() == 6
    assert versions.read_versions(spark, table, ["monday"]).count() == 1
    versions.write_version(spark.range(0), table, "tuesday")
    assert versions.read_versions(spark, table).count() == 1


def test_session_table_has_one_row_per_session_after_a_rerun(spark, tiny):
    table = scratch_path(spark, "sessions")
    first = jobs.session_table(spark, tiny, table).collect()
    again = jobs.session_table(spark, tiny, table).collect()
    assert sorted(first, key=lambda r: r["session_id"]) == sorted(again, key=lambda r: r["session_id"])
    assert len({r["session_id"] for r in again}) == len(again) > 0


def test_copies_received_at_once_are_compared_in_table_order(spark):
    # Made-up messages.
    rows = [("m", 5, "b", None, "z"), ("m", 5, "a", "u", "y"), ("m", 9, None, None, "a"), ("n", 1, "c", None, None)]
    kept = first_copies(spark.createDataFrame(rows, "id string, received_at long, anonymous_id string, user_id string, plan string"))
    assert sorted(map(tuple, kept.collect())) == [("m", 5, "a", "u", "y"), ("n", 1, "c", None, None)]


def test_a_run_appended_twice_leaves_one_copy(spark, tiny, workdir):
    log = f"{workdir}/log"
    for day in (1, 1, 2):
        last = jobs.append_run_metrics(spark, tiny, dt.datetime(2026, 6, day), log_path=log).collect()
    assert spark.read.parquet(log).count() == 14
    # The second run finds the first.
    assert len(last) == 7 and all(r["delta"] == 0 for r in last if r["value"] is not None)
