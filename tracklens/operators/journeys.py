"""Journeys across sessions: funnels in order, and which sources lead to a purchase.

Both look back over a bounded time. A user's rows are cut into slots of that length, and
each row also counts in the next slot, so every stretch lies whole in one of them and a
cookie with very many rows is spread over many tasks. Within a slot all work is done by
running totals; no rows of a user are gathered or paired.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.columns import pct, ratio, typed_text
from tracklens.functions.dates import MICROS_PER_DAY

PURCHASE_STEPS = ("view_item", "add_to_cart", "begin_checkout", "purchase")


def _micros(ts: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))


def _in_slots(rows: DataFrame, micros: str, days: int, also_next: Column) -> DataFrame:
    """Rows with ``_slot``, those with ``also_next`` a second time in the slot after."""
    slot = F.floor(F.col(micros) / (days * MICROS_PER_DAY))
    return rows.withColumn("_slot", F.explode(F.when(also_next, F.array(slot, slot + 1)).otherwise(F.array(slot))))


def ordered_funnel(ev: DataFrame, steps: Sequence[str] = PURCHASE_STEPS, within_days: int = 7) -> DataFrame:
    """``step_no, step, users, users_pct, step_pct``: users who take the steps in this order.

    A user reaches a step through one row of each step up to it, in order of time (equal
    times count), from first to last within ``within_days``. Of all such chains the one
    that starts last is best, so each row carries the latest possible start of a chain
    that ends there, which is a running maximum over the rows of the step before.
    """
    named = ev.where(F.col("actor_id").isNotNull() & F.col("event_type").isin(*steps)).select("actor_id", "event_type", _micros("ts").alias("at"))
    flags = [F.max(F.col("event_type") == s).alias(f"_is{i}") for i, s in enumerate(steps)]
    slots = _in_slots(named, "at", within_days, F.lit(True)).groupBy("actor_id", "_slot", "at").agg(*flags)
    so_far = Window.partitionBy("actor_id", "_slot").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    chains = slots.withColumn("_start0", F.when(F.col("_is0"), F.col("at")))
    for i in range(1, len(steps)):
        chains = chains.withColumn(f"_start{i}", F.when(F.col(f"_is{i}"), F.max(f"_start{i - 1}").over(so_far)))
    reached = [F.max(F.coalesce(F.col("at") - F.col(f"_start{i}") <= within_days * MICROS_PER_DAY, F.lit(False))).alias(f"_r{i}") for i in range(len(steps))]
    users = chains.groupBy("actor_id").agg(*reached)
    totals = users.agg(*[F.count_if(f"_r{i}").alias(f"_u{i}") for i in range(len(steps))])
    rows = [F.struct(F.lit(i + 1).alias("step_no"), F.lit(s).alias("step"), F.col(f"_u{i}").alias("users"),
                     pct(F.col(f"_u{i}"), F.col("_u0")).alias("users_pct"),
                     (pct(F.col(f"_u{i}"), F.col(f"_u{i - 1}")) if i else F.lit(None).cast("double")).alias("step_pct")) for i, s in enumerate(steps)]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def source_attribution(sessions: DataFrame, ev: DataFrame, within_days: int = 30, direct: str = "(direct)",
                       purchase: str = "purchase") -> DataFrame:
    """``segment`` and the revenue credited to it by four rules: first, last, last non-direct, linear.

    An order's path is the sessions of its cookie (a session table) that started at most
    ``within_days`` before it. Sessions are numbered by start within a slot. An order only
    notes the numbers at which its path begins and ends, and running totals of what starts
    and ends there give each session its share, so a cookie with many sessions and orders
    does not multiply rows. Orders without a path count under a NULL segment, as do
    sessions without a source, so each column adds up to the total revenue.
    """
    span = within_days * MICROS_PER_DAY
    orders = ev.where((F.col("event_type") == purchase) & F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.max("pseudo_id").alias("pseudo_id"), F.min(_micros("ts")).alias("at"), F.coalesce(F.max("value"), F.lit(0.0)).alias("revenue"))
    buyers = orders.select("pseudo_id").distinct()
    starts = sessions.join(buyers, "pseudo_id", "left_semi").select("pseudo_id", _micros("started_at").alias("at"), "session_id", "traffic_source")
    starts = _in_slots(starts, "at", within_days, F.lit(True))
    # On one line of time: where an order's path opens, sessions, and where it closes.
    marks = F.explode(F.array(F.struct((F.col("at") - span).alias("at"), F.lit(0).alias("kind")), F.struct(F.col("at").alias("at"), F.lit(2).alias("kind")))).alias("m")
    ends = _in_slots(orders, "at", within_days, F.lit(False)).select("pseudo_id", "_slot", "event_id", "revenue", marks).select("pseudo_id", "_slot", "event_id", "revenue", "m.*")
    line = starts.withColumn("kind", F.lit(1)).unionByName(ends, allowMissingColumns=True)
    so_far = Window.partitionBy("pseudo_id", "_slot").orderBy("at", "kind", "session_id", "event_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_session = F.col("kind") == 1
    line = line.withColumn("_n", F.count_if(is_session).over(so_far))
    other = is_session & (F.coalesce(F.col("traffic_source"), F.lit("")) != direct)
    line = line.withColumn("_other", F.max(F.when(other, F.col("_n"))).over(so_far))
    paths = line.where(~is_session).groupBy("pseudo_id", "_slot", "event_id").agg(
        F.max("revenue").alias("revenue"), F.min("_n").alias("before"), F.max("_n").alias("last"), F.max(F.when(F.col("kind") == 2, F.col("_other"))).alias("other"))
    taken = paths.where("last > before")
    # Decimals, so that what ends takes away exactly what began.
    share = (F.col("revenue") / (F.col("last") - F.col("before"))).cast("decimal(38,12)")
    zero, none = F.lit(0.0), F.lit(0).cast("decimal(38,12)")

    def credit(n: Column, first=zero, last=zero, non_direct=zero, linear=none, paths=F.lit(0)) -> Column:
        return F.struct(n.alias("_n"), first.alias("first"), last.alias("last"), non_direct.alias("non_direct"), linear.alias("linear"), paths.alias("paths"))

    revenue, begin = F.col("revenue"), F.col("before") + 1
    last_other = F.when(F.col("other") > F.col("before"), F.col("other")).otherwise(F.col("last"))
    credits = taken.select("pseudo_id", "_slot", F.explode(F.array(
        credit(begin, first=revenue, linear=share, paths=F.lit(1)), credit(F.col("last"), last=revenue), credit(last_other, non_direct=revenue),
        credit(F.col("last") + 1, linear=-share, paths=F.lit(-1)))).alias("c")).select("pseudo_id", "_slot", "c.*")
    numbered = line.where(is_session).select("pseudo_id", "_slot", "_n", "traffic_source", F.lit(True).alias("real"))
    at_number = numbered.unionByName(credits, allowMissingColumns=True).groupBy("pseudo_id", "_slot", "_n").agg(
        F.max("traffic_source").alias("segment"), F.max("real").alias("real"), *[F.sum(c).alias(c) for c in ("first", "last", "non_direct", "linear", "paths")])
    by_number = Window.partitionBy("pseudo_id", "_slot").orderBy("_n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    credited = at_number.withColumn("linear", F.sum("linear").over(by_number).cast("double")).withColumn("paths", F.sum("paths").over(by_number))
    on_path = credited.where("real AND paths > 0").select("segment", "first", "last", "non_direct", "linear")
    without = paths.where("last = before").select(F.lit(None).cast("string").alias("segment"), *[revenue.alias(c) for c in ("first", "last", "non_direct", "linear")])
    return on_path.unionByName(without).groupBy("segment").agg(
        *[F.coalesce(F.sum(c), zero).alias(n) for c, n in (("first", "first_revenue"), ("last", "last_revenue"), ("non_direct", "last_non_direct_revenue"), ("linear", "linear_revenue"))])


def account_visits(web: DataFrame, app: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``user_id, visit_no, started_at, ended_at, web_events, app_events``: visits across devices.

    ``web`` are canonical product events, ``app`` raw events of the mobile client. A visit
    ends where nothing follows for ``gap_minutes``. Events are first joined to stretches
    within a day and then stretches to visits, so an account with very many events is
    spread over its days.
    """
    from_web = web.where("session_id IS NOT NULL AND user_id IS NOT NULL").select("user_id", "ts", F.lit(1).alias("web"), F.lit(0).alias("app"))
    from_app = (app.where("user_id IS NOT NULL").select("event_id", "user_id", F.col("created_at").cast("timestamp_ntz").alias("ts")).distinct()
                .select("user_id", "ts", F.lit(0).alias("web"), F.lit(1).alias("app")))
    moments = from_web.unionByName(from_app).groupBy("user_id", "ts").agg(F.sum("web").alias("web"), F.sum("app").alias("app"))
    stretches = moments.select("user_id", F.to_date("ts").alias("_day"), F.col("ts").alias("started_at"), F.col("ts").alias("ended_at"), "web", "app")
    for keys in (["user_id", "_day"], ["user_id"]):
        by_time = Window.partitionBy(*keys).orderBy("started_at")
        gap = F.timestamp_diff("MICROSECOND", F.lag("ended_at").over(by_time), F.col("started_at"))
        opens = F.coalesce(gap > gap_minutes * 60_000_000, F.lit(True)).cast("int")
        numbered = stretches.withColumn("_opens", opens).withColumn("visit_no", F.sum("_opens").over(by_time))
        stretches = numbered.groupBy(*keys, "visit_no").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("web").alias("web"), F.sum("app").alias("app"))
    return stretches.select("user_id", "visit_no", "started_at", "ended_at", F.col("web").alias("web_events"), F.col("app").alias("app_events"))


def page_paths(ev: DataFrame) -> DataFrame:
    """``from_path, to_path, moves, share_rate``: steps from page to page, with entries and exits.

    NULL as ``from_path`` is an entry, as ``to_path`` an exit. Query strings are left out.
    """
    path = F.regexp_extract("page", r"^[^?#]*", 0)
    views = (ev.where((F.col("event_type") == "page_view") & F.col("session_id").isNotNull() & F.col("page").isNotNull())
             .groupBy("session_id", "ts").agg(F.min(path).alias("path")))
    by_time = Window.partitionBy("session_id").orderBy("ts")
    onward = F.struct(F.col("path").alias("from_path"), F.lead("path").over(by_time).alias("to_path"))
    entry = F.when(F.row_number().over(by_time) == 1, F.struct(F.lit(None).cast("string").alias("from_path"), F.col("path").alias("to_path")))
    steps = views.select(onward.alias("onward"), entry.alias("entry")).select(F.explode(F.array("onward", "entry")).alias("m")).where("m IS NOT NULL")
    moves = steps.groupBy("m.from_path", "m.to_path").agg(F.count(F.lit(1)).alias("moves"))
    # Joined, not windowed: all entries share one from_path.
    totals = moves.groupBy(F.col("from_path").alias("_from")).agg(F.sum("moves").alias("_all"))
    return moves.join(totals, F.col("from_path").eqNullSafe(F.col("_from"))).select("from_path", "to_path", "moves", (F.col("moves") / F.col("_all")).alias("share_rate"))


def search_terms(ev: DataFrame, search: str = "view_search_results") -> DataFrame:
    """What visitors search for, and whether they then view, buy or search for something else.

    ``ev`` are canonical rows with the ``search_term`` typed. Sessions are summed up to the
    last time of each kind of event and compared with the first search for a term.
    """
    rows = ev.select("pseudo_id", "session_id", "ts", "event_type", typed_text("search_term").alias("term"))
    searches = rows.where(F.col("event_type") == search)
    counts = searches.select("term", "pseudo_id", "ts").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("searches"))
    per_term = searches.where("session_id IS NOT NULL").groupBy("session_id", "term").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    others = Window.partitionBy("session_id").orderBy(F.col("term").asc_nulls_first())
    before, after = others.rowsBetween(Window.unboundedPreceding, -1), others.rowsBetween(1, Window.unboundedFollowing)
    per_term = per_term.withColumn("other", F.greatest(F.max("last").over(before), F.max("last").over(after)))
    last = lambda name: F.max(F.when(F.col("event_type") == name, F.col("ts"))).alias(name)
    later = rows.where(F.col("session_id").isNotNull() & F.col("event_type").isin("view_item", "purchase")).groupBy("session_id").agg(last("view_item"), last("purchase"))
    found = per_term.join(later, "session_id", "left").groupBy("term").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("view_item") > F.col("first")).alias("viewed"),
        F.count_if(F.col("purchase") > F.col("first")).alias("bought"), F.count_if(F.col("other") > F.col("first")).alias("searched_again"))
    found = found.withColumnRenamed("term", "_term")
    none = F.lit(0).cast("long")
    joined = counts.join(found, F.col("term").eqNullSafe(F.col("_term")), "left")
    return joined.select("term", "searches", *[F.coalesce(c, none).alias(c) for c in ("sessions", "viewed", "bought", "searched_again")], ratio("bought", "sessions").alias("buy_rate"))
