"""Session and user funnels.

Funnels are presence-based: a unit reaches a step if the event occurs at all,
regardless of order. Conversion between steps is the ratio of two
independent totals, so it can exceed 100% and drop-off can be negative; both
are reported as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.functions.columns import pct, ratio
from tracklens.functions.dates import week_start
from tracklens.operators.sessions import flag_name, reach_totals, session_frame

# Steps of the e-commerce funnel of the nested export.
ECOMMERCE_STEPS = ("view_item", "add_to_cart", "begin_checkout", "add_payment_info", "purchase")

# Steps of the flat clickstream funnel.
FLAT_STEPS = ("department", "product", "cart", "purchase")

# Steps of the subscription app funnel.
SAAS_STEPS = ("signed_up", "completed_tutorial", "started_trial", "subscribed")


def _explode_structs(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def baseline_funnel(ev: DataFrame, steps: Sequence[str], session_col: str = "session_id",
                    type_col: str = "event_type") -> DataFrame:
    """``total_sessions, <step>_rate…``: share of all sessions reaching each step."""
    sessions = session_frame(ev, steps, session_col=session_col, type_col=type_col, order=())
    totals = reach_totals(sessions, len(steps))
    return totals.select(
        F.col("sessions").alias("total_sessions"),
        *[ratio(F.col(flag_name(i)), F.col("sessions")).alias(f"{s}_rate") for i, s in enumerate(steps)])


def _step_table(totals: DataFrame, steps: Sequence[str], unit: str) -> DataFrame:
    structs = []
    for i, s in enumerate(steps):
        cur = F.col(flag_name(i))
        prev = F.col(flag_name(i - 1)) if i > 0 else F.lit(None).cast("long")
        structs.append(F.struct(
            F.lit(i + 1).cast("int").alias("step_no"),
            F.lit(s).alias("step"),
            F.coalesce(cur, F.lit(0)).cast("long").alias(unit),
            pct(F.coalesce(cur, F.lit(0)), F.col("sessions")).alias(f"{unit}_pct"),
            pct(F.coalesce(cur, F.lit(0)), prev).alias("step_pct"),
        ))
    return _explode_structs(totals, structs)


def funnel_steps(ev: DataFrame, steps: Sequence[str] = ECOMMERCE_STEPS, session_col: str = "session_id",
                 type_col: str = "event_type") -> DataFrame:
    """``step_no, step, sessions, sessions_pct, step_pct``: the long-form session funnel.

    ``sessions_pct`` is against all sessions (NULL session included),
    ``step_pct`` against the previous step; nothing is rounded or clamped.
    """
    sessions = session_frame(ev, steps, session_col=session_col, type_col=type_col, order=())
    return _step_table(reach_totals(sessions, len(steps)), steps, "sessions")


def user_funnel(ev: DataFrame, steps: Sequence[str] = ECOMMERCE_STEPS, identity: str = "actor_id",
                type_col: str = "event_type") -> DataFrame:
    """``step_no, step, users, users_pct, step_pct``: the funnel per user across sessions.

    Rows without an identity are dropped.
    """
    users = session_frame(ev, steps, session_col=identity, type_col=type_col, order=(), include_null=False)
    return _step_table(reach_totals(users, len(steps)), steps, "users")


def pair_conversion(ev: DataFrame, steps: Sequence[str], pairs: Sequence[tuple[str, str]],
                    session_col: str = "session_id", type_col: str = "event_type", dim: str | None = None,
                    order: Sequence[str] = ("ts", "event_id")) -> DataFrame:
    """``from_step, to_step, conv_rate``: sessions with ``to`` over sessions with ``from``.

    Steps may be non-adjacent; each total is counted independently. With
    ``dim`` the ratio is computed per session segment and a leading
    ``segment`` column is added.
    """
    needed = list(dict.fromkeys([s for p in pairs for s in p]))
    dims = (dim,) if dim else ()
    sessions = session_frame(ev, needed, dims, session_col=session_col, type_col=type_col, order=order if dim else ())
    if dim:
        sessions = sessions.withColumnRenamed(dim, "segment")
    totals = reach_totals(sessions, len(needed), by=("segment",) if dim else ())
    pos = {s: i for i, s in enumerate(needed)}
    structs = [F.struct(F.lit(a).alias("from_step"), F.lit(b).alias("to_step"),
                        ratio(F.col(flag_name(pos[b])), F.col(flag_name(pos[a]))).alias("conv_rate"))
               for a, b in pairs]
    if dim:
        return totals.select("segment", F.explode(F.array(*structs)).alias("r")).select("segment", "r.*")
    return _explode_structs(totals, structs)


def biggest_leak(ev: DataFrame, steps: Sequence[str] = ECOMMERCE_STEPS, skip: Sequence[str] = ("add_payment_info",),
                 session_col: str = "session_id", type_col: str = "event_type") -> DataFrame:
    """``from_step, to_step, conv_pct, lost_sessions``: the weakest adjacent pair.

    Steps known to be under-tracked are skipped first; pairs whose first step
    has no sessions are ignored; ties go to the earlier pair.
    """
    kept = [s for s in steps if s not in set(skip)]
    sessions = session_frame(ev, kept, session_col=session_col, type_col=type_col, order=())
    totals = reach_totals(sessions, len(kept))
    structs = []
    for i in range(len(kept) - 1):
        a, b = F.coalesce(F.col(flag_name(i)), F.lit(0)), F.coalesce(F.col(flag_name(i + 1)), F.lit(0))
        structs.append(F.struct(F.lit(i).alias("_pair"), F.lit(kept[i]).alias("from_step"),
                                F.lit(kept[i + 1]).alias("to_step"), a.alias("_from"),
                                pct(b, a).alias("conv_pct"), (a - b).cast("long").alias("lost_sessions")))
    if not structs:
        return totals.select(F.lit(None).cast("string").alias("from_step"), F.lit(None).cast("string").alias("to_step"),
                             F.lit(None).cast("double").alias("conv_pct"),
                             F.lit(None).cast("long").alias("lost_sessions")).where(F.lit(False))
    pairs = _explode_structs(totals, structs).where(F.col("_from") > 0)
    return (pairs.orderBy(F.col("conv_pct").asc(), F.col("_pair").asc()).limit(1)
            .select("from_step", "to_step", "conv_pct", "lost_sessions"))


def step_through_flags(steps_table: DataFrame, limit_pct: float = 90.0) -> DataFrame:
    """``step, step_pct, suspect, exceeds_previous`` from a long-form funnel.

    A mid-funnel step keeping more than ``limit_pct`` of the previous step
    probably fires on page load; over 100 means it fires without the previous.
    """
    sp = F.col("step_pct")
    return steps_table.select(
        "step", sp, F.coalesce(sp > F.lit(limit_pct), F.lit(False)).alias("suspect"),
        F.coalesce(sp > F.lit(100.0), F.lit(False)).alias("exceeds_previous"))


def weekly_funnel_trend(ev: DataFrame, steps: Sequence[str] = ECOMMERCE_STEPS, session_col: str = "session_id",
                        type_col: str = "event_type") -> DataFrame:
    """``bucket_start, step, sessions, reach_pct``: reach per Monday week of each session's first day."""
    sessions = (ev.where(F.col(session_col).isNotNull()).groupBy(session_col)
                .agg(F.min("event_day").alias("_first_day"),
                     *[F.max(F.when(F.col(type_col) == F.lit(s), 1).otherwise(0)).alias(flag_name(i))
                       for i, s in enumerate(steps)]))
    weekly = reach_totals(sessions.withColumn("bucket_start", week_start("_first_day")), len(steps), by=("bucket_start",))
    structs = [F.struct(F.lit(s).alias("step"), pct(F.col(flag_name(i)), F.col("sessions")).alias("reach_pct"))
               for i, s in enumerate(steps)]
    return (weekly.select("bucket_start", "sessions", F.explode(F.array(*structs)).alias("r"))
            .select("bucket_start", "r.step", "sessions", "r.reach_pct"))


def funnel_time_to_convert(ev: DataFrame, steps: Sequence[str] = ECOMMERCE_STEPS, session_col: str = "session_id",
                           type_col: str = "event_type") -> DataFrame:
    """``step_no, step, sessions, median_minutes, avg_minutes``: time from a session's start to each step.

    For every non-NULL session reaching a step, the minutes from its first
    row to its first row of that step. Medians are exact and computed per
    step without gathering a step's sessions into one task.
    """
    from tracklens.functions.stats import exact_median_by

    per_session = (ev.where(F.col(session_col).isNotNull()).groupBy(session_col)
                   .agg(F.min("ts").alias("_start"),
                        *[F.min(F.when(F.col(type_col) == F.lit(s), F.col("ts"))).alias(flag_name(i))
                          for i, s in enumerate(steps)]))
    structs = [F.struct(F.lit(i + 1).cast("int").alias("step_no"), F.lit(s).alias("step"),
                        (F.timestamp_diff("MICROSECOND", F.col("_start"), F.col(flag_name(i))).cast("double")
                         / F.lit(60_000_000.0)).alias("minutes")) for i, s in enumerate(steps)]
    long = (per_session.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
            .where(F.col("minutes").isNotNull()))
    stats = long.groupBy("step_no", "step").agg(F.count(F.lit(1)).alias("sessions"), F.avg("minutes").alias("avg_minutes"))
    medians = exact_median_by(long, ["step_no"], "minutes").withColumnRenamed("median", "median_minutes")
    return stats.join(medians, "step_no", "left").select("step_no", "step", "sessions", "median_minutes", "avg_minutes")
