"""Operators on small hand-made frames with odd rows: NULLs, repeats, case variants, empty input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tracklens.functions.columns import first_non_null, ratio, round_half_away
from tracklens.functions.params import has_param, numeric_param, numeric_param_source, param_value
from tracklens.operators import discovery, funnel, kpi, quality, segments

T0 = dt.datetime(2025, 9, 1, 10, 0, 0)
WEB_SCHEMA = "id long, user_id long, session_id string, created_at timestamp_ntz, browser string, " \
             "traffic_source string, state string, event_type string"


def _t(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


@pytest.fixture()
def web(spark):
    # Made-up clickstream rows for the test, with a NULL session, an empty one, a NULL id and a repeat.
    rows = [
        (1, 10, "s1", _t(0), None, "Email", "Ohio", "home"),
        (2, 10, "s1", _t(1), "Chrome", "Email", "Ohio", "product"),
        (3, 10, "s1", _t(2), "Safari", "Email", "Ohio", "purchase"),
        (None, 11, "s2", _t(0), "Firefox", None, " Ohio", "product"),
        (4, 11, "s2", _t(0), "IE", None, "ohio", "Product"),
        (5, None, None, _t(3), "Chrome", "Organic", None, "cart"),
        (6, None, None, _t(4), "Chrome", "Organic", None, "purchase"),
        (7, None, "", _t(5), None, None, None, "department"),
        (7, None, "", _t(5), None, None, None, "department"),
    ]
    return spark.createDataFrame(rows, WEB_SCHEMA)


def test_round_half_away_and_ratio(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.125,), (-0.0001,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 0)).collect()]
    assert got == [3.0, -3.0, 0.0, 0.0, None]
    assert str(df.select(round_half_away("x", 0)).collect()[3][0]) == "0.0"
    r = spark.createDataFrame([(1, 0), (1, None), (1, 4)], "a long, b long").select(ratio("a", "b")).collect()
    assert [x[0] for x in r] == [None, None, 0.25]


def test_first_non_null_skips_nulls_and_orders_null_ids_last(spark, web):
    got = {r["session_id"]: r["b"] for r in web.groupBy("session_id").agg(
        first_non_null("browser", ["created_at", "id"]).alias("b")).collect()}
    assert got["s1"] == "Chrome"
    assert got["s2"] == "IE"
    assert got[""] is None
    assert got[None] == "Chrome"


def test_session_flags_null_and_empty_sessions_are_separate(spark, web):
    flags = segments.session_flags(web, funnel.FLAT_STEPS, ("browser", "traffic_source"),
                                   order=("created_at", "id")).collect()
    by = {r["session_id"]: r for r in flags}
    assert set(by) == {"s1", "s2", None, ""}
    assert by["s2"]["s_product"] == 1 and by["s2"]["traffic_source"] is None
    assert by[None]["s_cart"] == 1 and by[None]["s_purchase"] == 1
    assert by[""]["s_department"] == 1 and by[""]["s_product"] == 0


def test_inventory_is_case_sensitive_and_steps_skip_markers(spark, web):
    inv = {r["event_type"]: r for r in discovery.event_inventory(web).collect()}
    assert inv["product"]["n"] == 2 and inv["Product"]["n"] == 1
    assert sum(r["pct"] for r in inv.values()) == pytest.approx(100.0, abs=0.3)
    steps = [r["step"] for r in discovery.discover_steps(discovery.event_inventory(web)).collect()]
    assert "home" not in steps and steps[:2] == ["department", "product"]
    only_markers = web.where(F.col("event_type") == "home")
    assert [r["step"] for r in discovery.discover_steps(discovery.event_inventory(only_markers)).collect()] == ["home"]


def test_conversion_is_not_clamped(spark, web):
    rows = funnel.pair_conversion(web, funnel.FLAT_STEPS, [("cart", "purchase"), ("department", "cart")]).collect()
    got = {(r["from_step"], r["to_step"]): r["conv_rate"] for r in rows}
    assert got[("cart", "purchase")] == 2.0
    drop = segments.dropoff(web, funnel.FLAT_STEPS, "traffic_source", order=("created_at", "id")).collect()
    email = [r for r in drop if r["segment"] == "Email"][0]
    assert email["department_to_product_conv_pct"] is None
    assert email["cart_to_purchase_conv_pct"] is None


def test_quality_gate_counts_empty_session_and_null_ids(spark, web):
    g = quality.quality_gate(web).first()
    assert g["total_events"] == 9 and g["null_id"] == 1 and g["null_session"] == 4
    assert g["distinct_ids"] == 7 and g["dup_id_rate"] == pytest.approx(2 / 9)
    empty = quality.quality_gate(web.where(F.lit(False))).first()
    assert empty["total_events"] == 0 and empty["dup_id_rate"] is None


def test_segment_state_keeps_padded_names_apart(spark, web):
    rows = segments.segment_reach(web, funnel.FLAT_STEPS, "state", order=("created_at", "id"), min_sessions=1).collect()
    assert {r["segment"] for r in rows} == {"Ohio", "ohio", None}


PARAMS = "array<struct<key:string,value:struct<string_value:string,int_value:bigint,float_value:double,double_value:double>>>"


def test_param_helpers_take_the_first_entry(spark):
    df = spark.createDataFrame([
        ([("value", (None, None, 2.5, None)), ("value", (None, 7, None, None))], None),
        ([("value", (None, None, None, None))], 9.0),
        ([], None),
        ([("transaction_id", (None, None, None, None))], 1.0),
    ], f"event_params {PARAMS}, usd double")
    got = df.select(numeric_param("value", F.col("usd")).alias("v"),
                    numeric_param_source("value", F.col("usd")).alias("s"),
                    has_param("transaction_id").alias("k"),
                    param_value("transaction_id", "string_value").alias("t")).collect()
    assert [(r.v, r.s) for r in got] == [(2.5, "float"), (9.0, "usd"), (None, None), (1.0, "usd")]
    assert [r.k for r in got] == [False, False, False, True]
    assert all(r.t is None for r in got)


def test_active_users_matches_brute_force(spark):
    # Made-up activity days for the test.
    days = [dt.date(2025, 9, 1) + dt.timedelta(days=i) for i in range(60)]
    rows = []
    for u, active in {"a": [0, 1, 2, 40], "b": [5, 35], "c": [59], None: [3]}.items():
        for d in active:
            rows.append((u, days[d]))
    rows.append(("a", days[0]))
    ev = spark.createDataFrame(rows, "actor_id string, event_day date")
    got = {r["as_of"]: (r["dau"], r["wau"], r["mau"]) for r in kpi.active_users(ev).collect()}
    assert len(got) == 60
    for d in days:
        def count(width):
            return len({u for u, e in rows if u is not None and d - dt.timedelta(days=width - 1) <= e <= d})
        assert got[d] == (count(1), count(7), count(30)), d


def test_session_shapes_counts_repeats_and_breaks_ties(spark):
    rows = [("s1", _t(0), "b"), ("s1", _t(0), "a"), ("s1", _t(1), "c"), ("s1", _t(1), "c"),
            ("s2", _t(0), "a"), ("s2", _t(0), "b"), ("s2", _t(1), "c"), ("s2", _t(1), "c"),
            ("s3", _t(0), "x"), (None, _t(0), "z")]
    rows += [("bot", _t(i), "v") for i in range(50)]
    ev = spark.createDataFrame(rows, "session_id string, ts timestamp_ntz, event_type string")
    got = {r["shape"]: r for r in quality.session_shapes(ev, k=20, max_len=5).collect()}
    assert got["a > b > c > c"]["sessions"] == 2
    assert got["v > v > v > v > v"]["sessions"] == 1
    assert got["x"]["share_rate"] == pytest.approx(0.25)
    assert all("z" not in s for s in got)


def test_biggest_leak_ignores_empty_steps_and_prefers_earlier_ties(spark):
    rows = [(f"s{i}", t) for i, ts in enumerate([["view_item", "add_to_cart"], ["view_item"], ["view_item", "add_to_cart"],
                                                  ["view_item"]]) for t in ts]
    ev = spark.createDataFrame(rows, "session_id string, event_type string")
    leak = funnel.biggest_leak(ev).collect()
    assert len(leak) == 1 and leak[0]["from_step"] == "add_to_cart" and leak[0]["to_step"] == "begin_checkout"
    assert leak[0]["conv_pct"] == 0.0 and leak[0]["lost_sessions"] == 2
    nothing = funnel.biggest_leak(ev.where(F.col("event_type") == "purchase")).collect()
    assert nothing == []


def test_funnel_steps_on_empty_input_reports_zero(spark):
    ev = spark.createDataFrame([], "session_id string, event_type string")
    rows = funnel.funnel_steps(ev).collect()
    assert [r["sessions"] for r in rows] == [0, 0, 0, 0, 0]
    assert all(r["sessions_pct"] is None and r["step_pct"] is None for r in rows)


@pytest.mark.parametrize("values", [[], [3.0], [5.0, 1.0], [1.0, 2.0, 2.0, 2.0, 9.0, None],
                                    [float(i % 17) for i in range(1001)], [0.5 * i for i in range(2000)]])
def test_exact_median_matches_sorting(spark, values):
    from tracklens.functions.stats import exact_median

    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.limit(1).select(exact_median(df, "x", accuracy=100)).collect()
    vals = sorted(v for v in values if v is not None)
    if not vals:
        assert got == [] or got[0][0] is None
        return
    n = len(vals)
    expected = (vals[(n - 1) // 2] + vals[n // 2]) / 2
    assert got[0][0] == pytest.approx(expected)


def test_first_session_fallback_without_marker(spark):
    rows = [("u1", "s1", _t(0), "page_view"), ("u1", "s2", _t(60), "purchase"), ("u2", "s3", _t(5), "view_item"),
            (None, None, _t(9), "page_view")]
    ev = spark.createDataFrame(rows, "actor_id string, session_id string, ts timestamp_ntz, event_type string")
    got = {r["segment"]: r for r in segments.new_vs_returning_funnel(ev).collect()}
    assert got["new"]["sessions"] == 2 and got["returning"]["sessions"] == 2
    assert got["returning"]["purchase_rate"] == 0.5


def test_pair_conversion_by_segment(spark, web):
    rows = funnel.pair_conversion(web, funnel.FLAT_STEPS, [("product", "purchase")], dim="traffic_source",
                                  order=("created_at", "id")).collect()
    got = {r["segment"]: r["conv_rate"] for r in rows}
    assert got["Email"] == 1.0 and got[None] == 0.0


def test_scan_daily_shards_reads_only_the_window(spark, workdir):
    import os

    schema = f"event_timestamp long, event_name string, event_params {PARAMS}, user_pseudo_id string"
    for day in ("20250901", "20250902", "20250903"):
        spark.createDataFrame([(1, "page_view", [], "c1")], schema).write.parquet(os.path.join(workdir, f"events_{day}"))
    from tracklens.sources.export import scan_daily_shards

    got = scan_daily_shards(spark, workdir, "2025-09-02", "2025-09-05").select("event_date").collect()
    assert [r[0] for r in got] == ["20250902", "20250903"]


def test_exact_median_by_groups_with_null_keys(spark):
    from tracklens.functions.stats import exact_median_by

    rows = [("a", float(v)) for v in (5, 1, 3, 2)] + [(None, 7.0), (None, None), ("b", 4.0)]
    rows += [("c", float(i % 11)) for i in range(501)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r["median"] for r in exact_median_by(df, ["g"], "x", accuracy=50).collect()}
    c_vals = sorted(float(i % 11) for i in range(501))
    assert got == {"a": 2.5, None: 7.0, "b": 4.0, "c": c_vals[250]}


def test_repeated_rows_compares_whole_rows_where_hashes_agree(spark):
    from tracklens.operators.quality import repeated_rows

    # A NULL adds nothing to a row's hash, so the first two rows have the same one.
    rows = [(5, None), (None, 5), (7, 7), (7, 7), (7, 7), (None, None), (None, None), (8, 7)]
    got = repeated_rows(spark.createDataFrame(rows, "a long, b long")).collect()
    assert sorted(map(tuple, got), key=str) == [(7, 7, 3), (None, None, 2)]
