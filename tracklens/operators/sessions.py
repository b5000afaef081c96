"""Session-level building blocks shared by funnels and segments.

A session is the set of rows sharing a supplied session id; sessions are
never derived from time gaps. NULL ids form one session of their own. Every
funnel is presence-based: a session reaches a step if the event occurs in it at
all, whatever the order.

All per-session work is a single ``groupBy(session)``: flags are ``max`` of a
0/1 expression and segment values are the first non-NULL value by time, so
Spark combines map-side before the shuffle and a huge NULL or bot session
shrinks to one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.functions.columns import first_non_null

DEFAULT_ORDER = ("ts", "event_id")


def step_flag(step: str, type_col: str = "event_type") -> Column:
    """Aggregate: 1 if any row of the group is ``step`` (exact match), else 0."""
    return F.max(F.when(F.col(type_col) == F.lit(step), F.lit(1)).otherwise(F.lit(0))).cast("int")


def flag_name(i: int) -> str:
    """Internal positional alias of step ``i``; step names are data, not identifiers."""
    return f"_s{i}"


def session_frame(
    ev: DataFrame,
    steps: Sequence[str],
    dims: Sequence[str] = (),
    session_col: str = "session_id",
    type_col: str = "event_type",
    order: Sequence[str] = DEFAULT_ORDER,
    include_null: bool = True,
) -> DataFrame:
    """One row per session: ``session_col``, ``_rows``, each dim, and ``_s<i>`` flags."""
    src = ev if include_null else ev.where(F.col(session_col).isNotNull())
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [first_non_null(d, order).alias(d) for d in dims]
    aggs += [step_flag(s, type_col).alias(flag_name(i)) for i, s in enumerate(steps)]
    return src.groupBy(session_col).agg(*aggs)


def reach_totals(sessions: DataFrame, n_steps: int, by: Sequence[str] = ()) -> DataFrame:
    """Sessions and sessions reaching each step, overall or per ``by`` columns."""
    aggs = [F.count(F.lit(1)).alias("sessions")]
    aggs += [F.sum(flag_name(i)).cast("long").alias(flag_name(i)) for i in range(n_steps)]
    if by:
        return sessions.groupBy(*by).agg(*aggs)
    return sessions.agg(*aggs)


def session_table(ev: DataFrame) -> DataFrame:
    """One row per session: times, landing and exit page, source, device, purchases, revenue.

    Rows that share an event id are one event, worth the greatest of their values. Rows
    are first combined by event and then by session, so repeats change nothing and a
    session with very many rows is combined before it meets in one task.
    """
    is_type = lambda name: F.col("event_type") == name
    events = ev.where(F.col("session_id").isNotNull()).groupBy("session_id", "event_id").agg(
        F.max("pseudo_id").alias("pseudo_id"), F.min("ts").alias("ts"), F.max("event_type").alias("event_type"),
        F.min("page").alias("_first_page"), F.max("page").alias("_last_page"), F.min("traffic_source").alias("_source"),
        F.min("device_category").alias("_device"), F.max("value").alias("value"))
    at = F.struct("ts", "event_id")
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), at))
    sessions = events.groupBy("session_id").agg(
        F.max("pseudo_id").alias("pseudo_id"), F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("events"), F.count_if(is_type("page_view")).alias("page_views"),
        first("_first_page").alias("landing_page"),
        F.max_by("_last_page", F.when(F.col("_last_page").isNotNull(), at)).alias("exit_page"),
        first("_source").alias("traffic_source"), first("_device").alias("device_category"),
        F.max(is_type("first_visit")).alias("is_new"), F.count_if(is_type("purchase")).alias("purchases"),
        F.coalesce(F.sum(F.when(is_type("purchase"), F.col("value"))), F.lit(0.0)).alias("revenue"))
    return sessions.select("session_id", "pseudo_id", F.to_date("started_at").alias("start_day"), "started_at", "ended_at",
                           "events", "page_views", "landing_page", "exit_page", "traffic_source", "device_category",
                           "is_new", "purchases", "revenue")
