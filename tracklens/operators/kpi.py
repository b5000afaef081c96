"""KPI snapshot: daily series, active users, stickiness and period-over-period deltas.

Distinct users over trailing windows are computed without a distinct window
aggregate (Spark has none) and without exploding each activity 30-fold: each
distinct ``(user, day)`` opens a coverage interval that is closed at the
window end or at the user's next active day, whichever comes first. Summing
+1/-1 markers by date and taking a running total over the calendar gives the
exact count; the calendar is one row per date, so the running total is tiny.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.columns import pct, ratio
from tracklens.operators.vocabulary import small_lookup
from tracklens.sources.export import DEFAULT_END

ACTIVE_WINDOWS = (("dau", 1), ("wau", 7), ("mau", 30))


def with_engagement(ev: DataFrame, roles: DataFrame, role: str = "engagement") -> DataFrame:
    """Add ``_engaged``: the row's event name has the engagement role in the vocabulary."""
    names = small_lookup(roles.where(F.col("role") == F.lit(role)).select(
        F.col("event_name").alias("_eng_name")).distinct())
    joined = ev.join(names, ev["event_type"] == names["_eng_name"], "left")
    return joined.withColumn("_engaged", F.col("_eng_name").isNotNull()).drop("_eng_name")


def calendar(ev: DataFrame, day_col: str = "event_day") -> DataFrame:
    """One row per date from the first to the last day present."""
    bounds = ev.agg(F.min(day_col).alias("_lo"), F.max(day_col).alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(F.explode(F.sequence("_lo", "_hi")).alias(day_col))


def daily_kpis(ev: DataFrame, roles: DataFrame) -> DataFrame:
    """``event_day, dau, sessions, engagement_rate``; days without rows give zeros.

    A session crossing midnight counts on both days; it is engaged on a day if
    its rows of that day include an engagement event.
    """
    tagged = with_engagement(ev, roles)
    daily = tagged.groupBy("event_day").agg(
        F.count_distinct("actor_id").alias("_dau"), F.count_distinct("session_id").alias("_sessions"),
        F.count_distinct(F.when(F.col("_engaged"), F.col("session_id"))).alias("_engaged"))
    out = calendar(ev).join(daily, "event_day", "left")
    sessions = F.coalesce("_sessions", F.lit(0)).cast("long")
    return out.select("event_day", F.coalesce("_dau", F.lit(0)).cast("long").alias("dau"), sessions.alias("sessions"),
                      ratio(F.col("_engaged"), sessions).alias("engagement_rate"))


def _active_days(ev: DataFrame, identity: str) -> DataFrame:
    return ev.where(F.col(identity).isNotNull()).select(F.col(identity).alias("_u"), "event_day").distinct()


def active_users(ev: DataFrame, identity: str = "actor_id") -> DataFrame:
    """``as_of, dau, wau, mau``: distinct users active in the trailing 1, 7 and 30 days of each date."""
    days = _active_days(ev, identity).withColumn(
        "_next", F.lead("event_day").over(Window.partitionBy("_u").orderBy("event_day")))
    nxt = F.col("_next")
    marks = [F.struct(F.col("event_day").alias("d"), *[F.lit(1).alias(n) for n, _ in ACTIVE_WINDOWS])]
    for n, width in ACTIVE_WINDOWS:
        closes = F.date_add("event_day", width)
        end = F.when(nxt.isNull() | (closes < nxt), closes).otherwise(nxt)
        marks.append(F.struct(end.alias("d"), *[F.lit(-1 if m == n else 0).alias(m) for m, _ in ACTIVE_WINDOWS]))
    deltas = (days.select(F.explode(F.array(*marks)).alias("m")).groupBy(F.col("m.d").alias("event_day"))
              .agg(*[F.sum(f"m.{n}").alias(n) for n, _ in ACTIVE_WINDOWS]))
    running = Window.orderBy("event_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cal = calendar(ev).join(deltas, "event_day", "left")
    return cal.select(F.col("event_day").alias("as_of"),
                      *[F.sum(F.coalesce(F.col(n), F.lit(0))).over(running).cast("long").alias(n)
                        for n, _ in ACTIVE_WINDOWS])


def approx_active_users(ev: DataFrame, identity: str = "actor_id", lg_config_k: int = 14) -> DataFrame:
    """``as_of, dau, wau, mau`` from mergeable HyperLogLog sketches.

    One sketch per day (a few KB, whatever the traffic) is unioned over
    trailing calendar frames, so months of history never need a distinct
    shuffle of users. With ``lg_config_k=14`` the relative error is about 1%.
    """
    daily = (ev.where(F.col(identity).isNotNull()).groupBy("event_day")
             .agg(F.hll_sketch_agg(F.col(identity), lg_config_k).alias("_sk")))
    cal = calendar(ev).join(daily, "event_day", "left")
    order = Window.orderBy("event_day")
    cols = []
    for n, width in ACTIVE_WINDOWS:
        union = F.hll_union_agg("_sk", True).over(order.rowsBetween(-(width - 1), Window.currentRow))
        cols.append(F.coalesce(F.hll_sketch_estimate(union), F.lit(0)).cast("long").alias(n))
    return cal.select(F.col("event_day").alias("as_of"), *cols)


def _day_range(ev: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    return ev.where(F.col("event_day").between(F.lit(lo), F.lit(hi)))


def stickiness(ev: DataFrame, as_of: dt.date = DEFAULT_END, identity: str = "actor_id") -> DataFrame:
    """``avg_dau, wau, mau, wau_mau_pct, dau_mau_pct`` at ``as_of`` (30-day month, 7-day week)."""
    lo, week_lo = as_of - dt.timedelta(days=29), as_of - dt.timedelta(days=6)
    per_user = (_active_days(_day_range(ev, lo, as_of), identity).groupBy("_u")
                .agg(F.count(F.lit(1)).alias("_days"), F.max(F.col("event_day") >= F.lit(week_lo)).alias("_week")))
    agg = per_user.agg(F.count(F.lit(1)).alias("mau"), F.count_if("_week").alias("wau"),
                       F.coalesce(F.sum("_days"), F.lit(0)).alias("_user_days"))
    avg_dau = (F.col("_user_days") / F.lit(30.0))
    return agg.select(avg_dau.alias("avg_dau"), "wau", "mau", pct(F.col("wau"), F.col("mau")).alias("wau_mau_pct"),
                      pct(avg_dau, F.col("mau")).alias("dau_mau_pct"))


def session_totals(ev: DataFrame) -> DataFrame:
    """``daily_sum, unique_sessions, overcount``: summing daily sessions counts midnight-crossers twice."""
    per_session = (ev.where(F.col("session_id").isNotNull()).groupBy("session_id")
                   .agg(F.count_distinct("event_day").alias("_days")))
    agg = per_session.agg(F.coalesce(F.sum("_days"), F.lit(0)).cast("long").alias("daily_sum"),
                          F.count(F.lit(1)).alias("unique_sessions"))
    return agg.select("daily_sum", "unique_sessions", (F.col("daily_sum") - F.col("unique_sessions")).alias("overcount"))


def engagement_rate(ev: DataFrame, roles: DataFrame) -> DataFrame:
    """``sessions, engaged_sessions, engagement_rate`` over non-NULL sessions."""
    tagged = with_engagement(ev.where(F.col("session_id").isNotNull()), roles)
    per_session = tagged.groupBy("session_id").agg(F.max(F.col("_engaged").cast("int")).alias("_e"))
    agg = per_session.agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("_e") == 1).alias("engaged_sessions"))
    return agg.select("sessions", "engaged_sessions",
                      ratio(F.col("engaged_sessions"), F.col("sessions")).alias("engagement_rate"))


def acquisition_split(df: DataFrame, type_col: str = "event_type", new_marker: str = "first_visit",
                      start_marker: str = "session_start") -> DataFrame:
    """``new_sessions, returning_sessions, new_pct`` from visit marker events (repeats counted)."""
    agg = df.agg(F.count_if(F.col(type_col) == F.lit(new_marker)).alias("new_sessions"),
                 F.count_if(F.col(type_col) == F.lit(start_marker)).alias("_starts"))
    return agg.select("new_sessions", (F.col("_starts") - F.col("new_sessions")).alias("returning_sessions"),
                      pct(F.col("new_sessions"), F.col("_starts")).alias("new_pct"))


def top_values(df: DataFrame, col: str, k: int = 10, out_name: str | None = None) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``col`` with counts, ties by value."""
    name = out_name or col
    return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias(name)).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col(name).asc()).limit(k))


def top_pages(ev: DataFrame, k: int = 10, event: str | None = None) -> DataFrame:
    """``page, n``: the ``k`` most frequent pages, over all events or one event name."""
    src = ev if event is None else ev.where(F.col("event_type") == F.lit(event))
    return top_values(src, "page", k)


def daily_extremes(daily: DataFrame, metrics: Sequence[str] = ("dau", "sessions")) -> DataFrame:
    """``metric, min, min_date, max, max_date, weekday_avg, weekend_avg`` over a daily series."""
    long = daily.select("event_day", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics])).alias("r")
    ).select("event_day", "r.metric", "r.v")
    weekend = F.dayofweek("event_day").isin(1, 7)
    return long.groupBy("metric").agg(
        F.min("v").alias("min"), F.min_by("event_day", F.struct("v", "event_day")).alias("min_date"),
        F.max("v").alias("max"), F.min_by("event_day", F.struct((-F.col("v")).alias("k"), "event_day")).alias("max_date"),
        F.avg(F.when(~weekend, F.col("v"))).alias("weekday_avg"), F.avg(F.when(weekend, F.col("v"))).alias("weekend_avg"))


def _one_pass_totals(scoped: DataFrame, user_flags: dict[str, Column], session_flags: dict[str, Column],
                     row_counts: dict[str, Column]) -> DataFrame:
    """One row of totals from a single scan: distinct users and sessions per flag, and row counts.

    Every row becomes a user entry, a session entry and a row entry; one
    aggregation keyed by (kind, key) turns flags into "any row of this user
    or session", and a global aggregation adds them up. Row entries share
    the NULL key, so they combine map-side into one partial row per task.
    """
    def entry(kind: str, key: Column, flags: dict[str, Column], counts: dict[str, Column]) -> Column:
        fields = [F.lit(kind).alias("kind"), key.cast("string").alias("key")]
        fields += [(flags[n] if n in flags else F.lit(False)).cast("int").alias(n) for n in all_flags]
        fields += [(counts[n] if n in counts else F.lit(False)).cast("long").alias(n) for n in all_counts]
        return F.struct(*fields)

    all_flags, all_counts = list(user_flags) + list(session_flags), list(row_counts)
    entries = F.array(entry("u", F.col("actor_id"), user_flags, {}), entry("s", F.col("session_id"), session_flags, {}),
                      entry("r", F.lit(None), {}, row_counts))
    tagged = scoped.select(F.explode(entries).alias("e")).select("e.*").where(
        (F.col("kind") == "r") | F.col("key").isNotNull())
    per_key = tagged.groupBy("kind", "key").agg(*[F.max(n).alias(n) for n in all_flags],
                                                *[F.sum(n).alias(n) for n in all_counts])
    aggs = [F.coalesce(F.sum(F.when(F.col("kind") == "u", F.col(n))), F.lit(0)).alias(n) for n in user_flags]
    aggs += [F.coalesce(F.sum(F.when(F.col("kind") == "s", F.col(n))), F.lit(0)).alias(n) for n in session_flags]
    aggs += [F.coalesce(F.sum(F.when(F.col("kind") == "r", F.col(n))), F.lit(0)).alias(n) for n in row_counts]
    return per_key.agg(*aggs)


def _delta(current: Column, previous: Column, kind: Column) -> Column:
    relative = F.lit(100.0) * (F.try_divide(current, F.when(previous != 0, previous)) - F.lit(1.0))
    return F.when(kind == "count", relative).otherwise(current - previous)


def period_deltas(ev: DataFrame, as_of: dt.date = DEFAULT_END, days: int = 7,
                  purchase: str = "purchase") -> DataFrame:
    """``metric, current, previous, delta, unit``: this period against the one before.

    Counts change in percent (``pct``), the conversion rate (a percentage) in
    points (``pp``). Users, sessions and rows are counted in one scan.
    """
    cur_lo, prev_lo = as_of - dt.timedelta(days=days - 1), as_of - dt.timedelta(days=2 * days - 1)
    scoped = _day_range(ev, prev_lo, as_of)
    in_cur = F.col("event_day") >= F.lit(cur_lo)
    in_prev = ~in_cur
    buy = F.col("event_type") == F.lit(purchase)
    totals = _one_pass_totals(scoped, {"uc": in_cur, "up": in_prev},
                              {"sc": in_cur, "sp": in_prev, "bc": in_cur & buy, "bp": in_prev & buy},
                              {"ec": in_cur, "ep": in_prev})
    c = F.col
    metrics = [("events", c("ec"), c("ep"), "pct"), ("users", c("uc"), c("up"), "pct"),
               ("sessions", c("sc"), c("sp"), "pct"),
               ("purchase_conv_rate", pct(c("bc"), c("sc")), pct(c("bp"), c("sp")), "pp")]
    structs = [F.struct(F.lit(m).alias("metric"), cur.cast("double").alias("current"),
                        prev.cast("double").alias("previous"), F.lit(unit).alias("unit")) for m, cur, prev, unit in metrics]
    out = totals.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    kind = F.when(F.col("unit") == "pct", F.lit("count")).otherwise(F.lit("rate"))
    delta = F.when(F.col("previous").isNotNull() & (F.col("previous") != 0),
                   _delta(F.col("current"), F.col("previous"), kind))
    return out.select("metric", "current", "previous", delta.alias("delta"), "unit")


def kpi_snapshot(ev: DataFrame, roles: DataFrame, as_of: dt.date = DEFAULT_END, purchase: str = "purchase",
                 new_marker: str = "first_visit", start_marker: str = "session_start") -> DataFrame:
    """``metric, value, delta``: the headline KPIs of the week ending ``as_of`` against the week before.

    Counts (dau, wau, mau, sessions) change in percent; rates and percentages
    in points.
    """
    def d(n: int) -> dt.date:
        return as_of - dt.timedelta(days=n)

    scoped = with_engagement(_day_range(ev, d(36), as_of), roles)
    day = F.col("event_day")
    cur_week, prev_week = day >= F.lit(d(6)), day.between(F.lit(d(13)), F.lit(d(7)))
    user_flags = {
        "dau_c": day == F.lit(as_of), "dau_p": day == F.lit(d(7)),
        "wau_c": cur_week, "wau_p": prev_week,
        "mau_c": day >= F.lit(d(29)), "mau_p": day.between(F.lit(d(36)), F.lit(d(7))),
    }
    buy, eng = F.col("event_type") == F.lit(purchase), F.col("_engaged")
    session_flags = {"s_c": cur_week, "s_p": prev_week, "e_c": cur_week & eng, "e_p": prev_week & eng,
                     "b_c": cur_week & buy, "b_p": prev_week & buy}
    t = F.col("event_type")
    row_counts = {"n_c": cur_week & (t == F.lit(new_marker)), "n_p": prev_week & (t == F.lit(new_marker)),
                  "st_c": cur_week & (t == F.lit(start_marker)), "st_p": prev_week & (t == F.lit(start_marker))}
    totals = _one_pass_totals(scoped, user_flags, session_flags, row_counts)
    c = F.col
    metrics = [
        ("dau", c("dau_c"), c("dau_p"), "count"),
        ("wau", c("wau_c"), c("wau_p"), "count"),
        ("mau", c("mau_c"), c("mau_p"), "count"),
        ("dau_mau_pct", pct(c("dau_c"), c("mau_c")), pct(c("dau_p"), c("mau_p")), "rate"),
        ("wau_mau_pct", pct(c("wau_c"), c("mau_c")), pct(c("wau_p"), c("mau_p")), "rate"),
        ("sessions", c("s_c"), c("s_p"), "count"),
        ("engagement_rate", ratio(c("e_c"), c("s_c")), ratio(c("e_p"), c("s_p")), "rate"),
        ("new_pct", pct(c("n_c"), c("st_c")), pct(c("n_p"), c("st_p")), "rate"),
        ("purchase_conv_rate", ratio(c("b_c"), c("s_c")), ratio(c("b_p"), c("s_p")), "rate"),
    ]
    structs = [F.struct(F.lit(m).alias("metric"), cur.cast("double").alias("value"),
                        prev.cast("double").alias("_prev"), F.lit(kind).alias("_kind")) for m, cur, prev, kind in metrics]
    out = totals.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    return out.select("metric", "value", _delta(F.col("value"), F.col("_prev"), F.col("_kind")).alias("delta"))
