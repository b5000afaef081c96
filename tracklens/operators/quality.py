"""Data quality and tracking audit.

Data is audited before any funnel is reported. Exact whole-row duplicates are
found by a SHA-256 digest of each row, so that wide rows need not be exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.columns import pct, ratio, with_digest
from tracklens.functions.params import has_param, param_value
from tracklens.operators.vocabulary import small_lookup
from tracklens.sources.export import session_id_column

# Session integrity limits: share of one-event sessions and of sessions over 100 events.
SINGLE_EVENT_LIMIT = 0.10
LONG_SESSION_LIMIT = 0.05
LONG_SESSION_EVENTS = 100

# Parameter coverage below this share is a tracking defect.
COVERAGE_TARGET = 0.95

# Funnel stages whose tracking defects are fixed first.
CONVERSION_STAGES = ("cart", "checkout", "purchase")


def quality_gate(df: DataFrame, id_col: str = "id", session_col: str = "session_id",
                 user_col: str = "user_id") -> DataFrame:
    """``total_events, null_id, null_session, null_user, distinct_ids, dup_id_rate``.

    An empty-string session counts as missing (a space does not). NULL ids
    count as duplicates in ``(rows - distinct ids) / rows``.
    """
    s = F.col(session_col)
    agg = df.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col(id_col).isNull()).alias("null_id"),
        F.count_if(s.isNull() | (s == F.lit(""))).alias("null_session"),
        F.count_if(F.col(user_col).isNull()).alias("null_user"),
        F.count_distinct(F.col(id_col)).cast("long").alias("distinct_ids"),
    )
    return agg.select("*", ratio(F.col("total_events") - F.col("distinct_ids"), F.col("total_events")).alias("dup_id_rate"))


def session_sizes(ev: DataFrame, session_col: str = "session_id") -> DataFrame:
    """Rows per non-NULL session."""
    return (ev.where(F.col(session_col).isNotNull()).groupBy(session_col)
            .agg(F.count(F.lit(1)).alias("size")))


def session_integrity(ev: DataFrame, session_col: str = "session_id") -> DataFrame:
    """``sessions, single_event_rate, over_100_rate, max_events, passed``."""
    sizes = session_sizes(ev, session_col)
    agg = sizes.agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("size") == 1).alias("_single"),
                    F.count_if(F.col("size") > LONG_SESSION_EVENTS).alias("_long"),
                    F.max("size").cast("long").alias("max_events"))
    single, long = ratio(F.col("_single"), F.col("sessions")), ratio(F.col("_long"), F.col("sessions"))
    return agg.select("sessions", single.alias("single_event_rate"), long.alias("over_100_rate"), "max_events",
                      ((single <= F.lit(SINGLE_EVENT_LIMIT)) & (long <= F.lit(LONG_SESSION_LIMIT))).alias("passed"),
                      F.col("_single").alias("single_sessions"))


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Each distinct row that occurs more than once, with its number of ``_copies``.

    Rows meet by their digest. Only the columns that the caller goes on to use are exchanged with it.
    """
    return (with_digest(raw, "_digest").groupBy("_digest")
            .agg(*[F.any_value(c).alias(c) for c in raw.columns], F.count(F.lit(1)).alias("_copies"))
            .where(F.col("_copies") > 1).drop("_digest"))


def quality_checks(raw: DataFrame, session_col: str = "session_id") -> DataFrame:
    """``check, numerator, denominator, rate, result`` for six export tracking checks.

    duplicate_rows, null_cookie, null_session, zero_param and empty_user_id
    are over all rows; session_integrity compares one-event sessions with all
    sessions. A missing login id is only a NOTE.
    """
    per_session = raw.groupBy(session_id_column().alias(session_col)).agg(
        F.count(F.lit(1)).alias("size"), F.count_if(F.col("user_pseudo_id").isNull()).alias("null_pseudo"),
        F.count_if(F.size("event_params") == 0).alias("zero_param"), F.count_if(F.col("user_id").isNull()).alias("null_user"))
    dups = repeated_rows(raw).agg(F.sum(F.col("_copies") - 1).alias("dups"))
    known = F.col(session_col).isNotNull()
    counts = per_session.agg(
        F.sum("size").cast("long").alias("events"),
        F.sum("null_pseudo").cast("long").alias("null_pseudo"),
        F.coalesce(F.sum(F.when(~known, F.col("size"))), F.lit(0)).cast("long").alias("null_session"),
        F.sum("zero_param").cast("long").alias("zero_param"), F.sum("null_user").cast("long").alias("null_user"),
        F.count_if(known).alias("sessions"), F.count_if(known & (F.col("size") == 1)).alias("single"),
        F.count_if(known & (F.col("size") > LONG_SESSION_EVENTS)).alias("long")
    ).select("*", dups.scalar().alias("dups"))
    rows = F.coalesce(F.col("events"), F.lit(0))

    def check(name: str, numerator: str, note: bool = False) -> Column:
        num = F.coalesce(F.col(numerator), F.lit(0)).cast("long")
        rate = ratio(num, rows)
        bad = F.lit("NOTE") if note else F.lit("FAIL")
        return F.struct(F.lit(name).alias("check"), num.alias("numerator"), rows.cast("long").alias("denominator"),
                        rate.alias("rate"), F.when(rate > 0, bad).otherwise(F.lit("PASS")).alias("result"))

    single_rate, long_rate = ratio(F.col("single"), F.col("sessions")), ratio(F.col("long"), F.col("sessions"))
    passed = (single_rate <= F.lit(SINGLE_EVENT_LIMIT)) & (long_rate <= F.lit(LONG_SESSION_LIMIT))
    integrity = F.struct(F.lit("session_integrity").alias("check"), F.col("single").cast("long").alias("numerator"),
                         F.col("sessions").cast("long").alias("denominator"), single_rate.alias("rate"),
                         F.when(passed, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("result"))
    return counts.select(F.explode(F.array(
        check("duplicate_rows", "dups"), check("null_cookie", "null_pseudo"), check("null_session", "null_session"),
        check("zero_param", "zero_param"), check("empty_user_id", "null_user", note=True), integrity)).alias("r")
    ).select("r.*")


def dedupe_events(ev: DataFrame, shard_col: str = "event_date", id_col: str = "event_id") -> DataFrame:
    """Keep one row per event id, from the earliest shard; keep every row without an id.

    One aggregation keyed by id with a struct ``min_by``: a repeated event
    collapses map-side. ``shard_col`` is dropped from the result.
    """
    cols = [c for c in ev.columns if c != shard_col]
    keyed = ev.where(F.col(id_col).isNotNull())
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(shard_col).cast("string")).alias("_r")
    kept = keyed.groupBy(id_col).agg(first).select("_r.*")
    return kept.unionByName(ev.where(F.col(id_col).isNull()).select(*cols))


def dedupe_summary(ev: DataFrame, deduped: DataFrame) -> DataFrame:
    """``rows_in, rows_out, dropped``: how many rows deduplication removed."""
    a = ev.agg(F.count(F.lit(1)).alias("rows_in"))
    b = deduped.agg(F.count(F.lit(1)).alias("rows_out"))
    return a.select("rows_in", b.scalar().alias("rows_out")).select(
        "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("dropped"))


def identity_coverage(ev: DataFrame, property_type: DataFrame, purchase: str = "purchase") -> DataFrame:
    """``user_id_rate, buyer_id_rate, non_buyer_id_rate, mode, severity``.

    Detects a login id that is empty everywhere (``empty``) or filled only in
    buying sessions (``buyers_only``). That is a defect for SaaS, where users
    are the unit of analysis, and a note otherwise.
    """
    per_session = ev.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("user_id").alias("_uid"),
        F.max(F.when(F.col("event_type") == F.lit(purchase), 1).otherwise(0)).alias("_buy"))
    known = F.col("session_id").isNotNull()
    buying = known & (F.col("_buy") == 1)
    other = known & (F.col("_buy") == 0)
    agg = per_session.agg(
        ratio(F.sum("_uid"), F.sum("_rows")).alias("user_id_rate"),
        ratio(F.sum(F.when(buying, F.col("_uid"))), F.sum(F.when(buying, F.col("_rows")))).alias("buyer_id_rate"),
        ratio(F.sum(F.when(other, F.col("_uid"))), F.sum(F.when(other, F.col("_rows")))).alias("non_buyer_id_rate"))
    mode = (F.when(F.coalesce(F.col("user_id_rate"), F.lit(0.0)) == 0, F.lit("empty"))
            .when((F.col("buyer_id_rate") > 0) & (F.col("non_buyer_id_rate") == 0), F.lit("buyers_only"))
            .otherwise(F.lit("present")))
    ptype = property_type.select("property_type").scalar()
    severity = (F.when(F.col("mode") == "present", F.lit("ok"))
                .when(ptype == F.lit("saas"), F.lit("defect")).otherwise(F.lit("note")))
    return agg.select("*", mode.alias("mode")).select("*", severity.alias("severity"))


def column_completeness(ev: DataFrame, cols: Sequence[str] = ("browser", "traffic_source", "state", "country",
                                                              "device_category", "platform", "page", "user_id")
                        ) -> DataFrame:
    """``column, nulls, populated_rate``: NULL share of segment columns (placeholders count as filled)."""
    agg = ev.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                                                     for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls"),
                        (F.lit(1.0) - ratio(F.col(f"_n{i}"), F.col("_rows"))).alias("populated_rate"))
               for i, c in enumerate(cols)]
    return agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def expected_pairs(roles: DataFrame) -> DataFrame:
    """``event_type, role, stage, fix_route, param`` for every expected parameter of the vocabulary."""
    return (roles.where(F.size("expected_params") > 0)
            .select(F.col("event_name").alias("event_type"), "role", "stage", "fix_route",
                    F.explode("expected_params").alias("param")))


def param_coverage(raw: DataFrame, roles: DataFrame, by: Sequence[Column] = (), by_names: Sequence[str] = ()
                   ) -> DataFrame:
    """``event_type, role, param, coverage_rate, defect`` for observed events with expected parameters.

    Presence is by key (a NULL value still counts); ``items`` means a
    non-empty items array. A key never seen gives 0. Each row's distinct keys
    are matched with the vocabulary and counted, so it may expect any number
    of parameters.
    """
    inner = [f"_by{i}" for i in range(len(by))]
    keys = F.filter(F.transform("event_params", lambda p: p["key"]), lambda k: k != F.lit("items"))
    items = F.when(F.size("items") > 0, F.array(F.lit("items"))).otherwise(F.array().cast("array<string>"))
    sent = F.array_distinct(F.concat(F.coalesce(keys, F.array().cast("array<string>")), items))
    events = raw.select(F.col("event_name").alias("event_type"), *[b.alias(n) for b, n in zip(by, inner)], sent.alias("_sent"))
    expected = expected_pairs(roles)
    rows = events.groupBy("event_type", *inner).agg(F.count(F.lit(1)).alias("_rows"))
    wanted = small_lookup(expected.select("event_type", "param").distinct())
    has = (events.select("event_type", *inner, F.explode("_sent").alias("param")).join(wanted, ["event_type", "param"])
           .groupBy("event_type", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"{c}_k") for c in inner], "param")
           .agg(F.count(F.lit(1)).alias("_has")))
    pairs = rows.join(small_lookup(expected), "event_type")
    for c in inner:
        pairs = pairs.withColumn(f"{c}_k", F.coalesce(F.col(c).cast("string"), F.lit("")))
    pairs = pairs.join(has, ["event_type", "param", *[f"{c}_k" for c in inner]], "left")
    cov = F.coalesce(ratio(F.col("_has"), F.col("_rows")), F.lit(0.0))
    return pairs.select("event_type", *[F.col(c).alias(n) for c, n in zip(inner, by_names)], "role", "param",
                        cov.alias("coverage_rate"), (cov < F.lit(COVERAGE_TARGET)).alias("defect"), "stage", "fix_route")


def health_score(coverage: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``passed, expected, health_pct``: expected pairs at or above the coverage target."""
    aggs = [F.count_if(F.col("coverage_rate") >= F.lit(COVERAGE_TARGET)).alias("passed"),
            F.count(F.lit(1)).alias("expected")]
    agg = coverage.groupBy(*by).agg(*aggs) if by else coverage.agg(*aggs)
    return agg.select(*by, "passed", "expected", pct(F.col("passed"), F.col("expected")).alias("health_pct"))


def key_value_coverage(raw: DataFrame, key: str = "transaction_id", slot: str = "string_value") -> DataFrame:
    """``event_type, n, key_rate, value_rate, key_without_value``: having a key versus a usable value."""
    has_key, value = has_param(key), param_value(key, slot)
    agg = raw.groupBy(F.col("event_name").alias("event_type")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(has_key).alias("_k"), F.count_if(value.isNotNull()).alias("_v"),
        F.count_if(has_key & value.isNull()).alias("key_without_value"))
    return agg.select("event_type", "n", ratio(F.col("_k"), F.col("n")).alias("key_rate"),
                      ratio(F.col("_v"), F.col("n")).alias("value_rate"), "key_without_value")


def placeholder_check(raw: DataFrame, field: str = "ecommerce.transaction_id") -> DataFrame:
    """``event_type, non_null, distinct_values, is_placeholder``: one constant over many rows."""
    v = F.col(field)
    agg = raw.groupBy(F.col("event_name").alias("event_type")).agg(
        F.count(v).alias("non_null"), F.count_distinct(v).cast("long").alias("distinct_values"))
    return agg.select("*", ((F.col("distinct_values") == 1) & (F.col("non_null") > 1)).alias("is_placeholder"))


def volume_ratio_check(raw: DataFrame, roles: DataFrame, role: str = "item select", versus: str = "product view",
                       minimum: float = 0.10) -> DataFrame:
    """``n, versus_n, ratio, result``: an upstream event firing far less than its downstream event."""
    vocab = small_lookup(roles.select("event_name", "role"))
    tagged = raw.select("event_name").join(vocab, "event_name", "left")
    agg = tagged.agg(F.count_if(F.col("role") == F.lit(role)).alias("n"),
                     F.count_if(F.col("role") == F.lit(versus)).alias("versus_n"))
    r = ratio(F.col("n"), F.col("versus_n"))
    return agg.select("n", "versus_n", r.alias("ratio"),
                      F.when(r.isNull(), F.lit("NOTE")).when(r >= F.lit(minimum), F.lit("PASS"))
                      .otherwise(F.lit("FAIL")).alias("result"))


def item_cardinality(raw: DataFrame) -> DataFrame:
    """``event_type, events_with_items, avg_items, max_items`` over rows with a non-empty items array."""
    size = F.size("items")
    return (raw.where(size > 0).groupBy(F.col("event_name").alias("event_type"))
            .agg(F.count(F.lit(1)).alias("events_with_items"), F.avg(size).alias("avg_items"),
                 F.max(size).cast("int").alias("max_items")))


def session_shapes(ev: DataFrame, k: int = 20, max_len: int = 5) -> DataFrame:
    """``shape, sessions, share_rate``: the ``k`` most common opening sequences of sessions.

    ``row_number() <= max_len`` is planned with a partial window group limit
    before the shuffle, so even a bot session sends at most ``max_len`` rows
    per task; only those few rows are collected per session.
    """
    order = Window.partitionBy("session_id").orderBy("ts", "event_type")
    firsts = (ev.where(F.col("session_id").isNotNull())
              .select("session_id", "event_type", F.row_number().over(order).alias("_rn"))
              .where(F.col("_rn") <= F.lit(max_len)))
    seqs = firsts.groupBy("session_id").agg(F.array_sort(F.collect_list(F.struct("_rn", "event_type"))).alias("_seq"))
    shapes = seqs.select(F.array_join(F.transform("_seq", lambda x: x["event_type"]), " > ").alias("shape"))
    counts = shapes.groupBy("shape").agg(F.count(F.lit(1)).alias("sessions"))
    total = counts.agg(F.sum("sessions")).scalar()
    return (counts.orderBy(F.col("sessions").desc(), F.col("shape").asc()).limit(k)
            .select("shape", "sessions", ratio(F.col("sessions"), total).alias("share_rate")))


def orphan_events(ev: DataFrame, start_event: str = "session_start") -> DataFrame:
    """``event_type, no_session, no_start``: rows without a session, or in sessions never started."""
    pairs = ev.groupBy("session_id", "event_type").agg(F.count(F.lit(1)).alias("_n"))
    started = F.max(F.when(F.col("event_type") == F.lit(start_event), 1).otherwise(0)).over(
        Window.partitionBy("session_id"))
    marked = pairs.select("session_id", "event_type", "_n", started.alias("_started"))
    return marked.groupBy("event_type").agg(
        F.coalesce(F.sum(F.when(F.col("session_id").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("no_session"),
        F.coalesce(F.sum(F.when(F.col("session_id").isNotNull() & (F.col("_started") == 0), F.col("_n"))),
                   F.lit(0)).cast("long").alias("no_start"))


def transaction_duplicates(raw: DataFrame, purchase: str = "purchase") -> DataFrame:
    """``transaction_id, events, distinct_events, cookies``: order ids on two or more purchase rows."""
    tid = param_value("transaction_id", "string_value")
    rows = raw.where(F.col("event_name") == F.lit(purchase)).select(
        tid.alias("transaction_id"), "user_pseudo_id", "event_timestamp").where(F.col("transaction_id").isNotNull())
    agg = rows.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.struct("user_pseudo_id", "event_timestamp")).cast("long").alias("distinct_events"),
        F.count_distinct("user_pseudo_id").cast("long").alias("cookies"))
    return agg.where(F.col("events") >= 2)


def session_length_quantiles(ev: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """``quantile, events, sessions``: approximate percentiles of session size, and the exact maximum.

    ``percentile_approx`` merges bounded sketches, so no task ever holds all
    session sizes; its rank error is at most ``1 / accuracy``.
    """
    sizes = session_sizes(ev)
    agg = sizes.agg(F.percentile_approx("size", list(quantiles), accuracy).alias("_q"),
                    F.max("size").alias("_max"), F.count(F.lit(1)).alias("sessions"))
    structs = [F.struct(F.lit(float(q)).alias("quantile"), F.col("_q")[i].cast("long").alias("events"))
               for i, q in enumerate(quantiles)]
    structs.append(F.struct(F.lit(1.0).alias("quantile"), F.col("_max").cast("long").alias("events")))
    return agg.select(F.explode(F.array(*structs)).alias("r"), "sessions").select("r.quantile", "r.events", "sessions")


def recommendations(missing: DataFrame, coverage: DataFrame, step_flags: DataFrame, volume: DataFrame,
                    identity: DataFrame, classes: DataFrame, roles: DataFrame,
                    upstream_event: str = "select_item") -> DataFrame:
    """``check, priority, action, route, event_type, param, evidence``: ranked tracking fixes.

    ADD missing recommended events, FIX parameter, step-through, volume and
    identity defects, REMOVE near-dead noise. Routes come from the
    vocabulary (identity goes to the schema); defects on the conversion path
    (cart, checkout, purchase stages) rank first.
    """
    s = "string"
    rows = [
        missing.select(F.lit("missing_event").alias("check"), F.lit("ADD").alias("action"), "event_type",
                       F.lit(None).cast(s).alias("param"),
                       F.concat(F.lit("never observed; would unblock stage "),
                                F.coalesce(F.col("stage"), F.lit("n/a"))).alias("evidence")),
        coverage.where(F.col("defect")).select(
            F.lit("param_coverage").alias("check"), F.lit("FIX").alias("action"), "event_type", "param",
            F.format_string("coverage %.1f%% of events", F.col("coverage_rate") * 100).alias("evidence")),
        step_flags.where(F.col("suspect")).select(
            F.lit("step_through").alias("check"), F.lit("FIX").alias("action"), F.col("step").alias("event_type"),
            F.lit(None).cast(s).alias("param"),
            F.format_string("keeps %.1f%% of the previous step", F.col("step_pct")).alias("evidence")),
        volume.where(F.col("result") == "FAIL").select(
            F.lit("volume_ratio").alias("check"), F.lit("FIX").alias("action"), F.lit(upstream_event).alias("event_type"),
            F.lit(None).cast(s).alias("param"),
            F.format_string("%d events against %d downstream", F.col("n"), F.col("versus_n")).alias("evidence")),
        identity.where(F.col("severity") != "ok").select(
            F.lit("identity").alias("check"), F.lit("FIX").alias("action"), F.lit(None).cast(s).alias("event_type"),
            F.lit("user_id").alias("param"),
            F.concat(F.lit("user id mode "), F.col("mode"), F.lit(", severity "), F.col("severity")).alias("evidence")),
        classes.where((F.col("class") == "noise") & F.col("near_dead")).select(
            F.lit("near_dead").alias("check"), F.lit("REMOVE").alias("action"), "event_type",
            F.lit(None).cast(s).alias("param"), F.format_string("%d events", F.col("n")).alias("evidence")),
    ]
    found = rows[0]
    for r in rows[1:]:
        found = found.unionByName(r)
    vocab = small_lookup(roles.select(F.col("event_name").alias("event_type"), F.col("fix_route").alias("_route"),
                                      F.col("stage").alias("_stage")))
    joined = found.join(vocab, "event_type", "left")
    route = F.when(F.col("check") == "identity", F.lit("schema")).otherwise(F.col("_route"))
    priority = (F.when((F.col("action") == "FIX") & F.col("_stage").isin(list(CONVERSION_STAGES)), F.lit(1))
                .when(F.col("action") == "FIX", F.lit(2)).when(F.col("action") == "ADD", F.lit(3)).otherwise(F.lit(4)))
    return (joined.select("check", priority.cast("int").alias("priority"), "action", route.alias("route"),
                          "event_type", "param", "evidence")
            .orderBy("priority", "check", F.col("event_type").asc_nulls_last(), F.col("param").asc_nulls_last()))


def session_duration_quantiles(ev: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                               accuracy: int = 10_000) -> DataFrame:
    """``quantile, seconds, sessions``: approximate percentiles of session duration, and the exact maximum.

    Duration is the time from a session's first to its last row; one-row
    sessions last 0 seconds. Very long sessions point at bots or at a session
    key that does not reset.
    """
    per_session = (ev.where(F.col("session_id").isNotNull()).groupBy("session_id")
                   .agg(F.timestamp_diff("MICROSECOND", F.min("ts"), F.max("ts")).alias("_us")))
    secs = (F.col("_us") / F.lit(1_000_000.0))
    agg = per_session.agg(F.percentile_approx(secs, list(quantiles), accuracy).alias("_q"), F.max(secs).alias("_max"),
                          F.count(F.lit(1)).alias("sessions"))
    structs = [F.struct(F.lit(float(q)).alias("quantile"), F.col("_q")[i].alias("seconds")) for i, q in enumerate(quantiles)]
    structs.append(F.struct(F.lit(1.0).alias("quantile"), F.col("_max").alias("seconds")))
    return agg.select(F.explode(F.array(*structs)).alias("r"), "sessions").select("r.quantile", "r.seconds", "sessions")
