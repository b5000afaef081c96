"""Segmentation: funnel reach and conversion split by a session attribute.

A session takes one value per dimension: that of its earliest row with a
non-NULL value (by time, then id). NULL is a segment like any other. Segment
results are aggregates of the one-row-per-session frame, so every step is a
pair of partial/final hash aggregates keyed by session and then by segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.columns import pct, ratio, round_half_away
from tracklens.operators.sessions import DEFAULT_ORDER, flag_name, reach_totals, session_frame

# Traffic sources that are collection artifacts rather than channels.
ARTIFACT_SOURCES = {"(data deleted)": "deleted", "(not set)": "not_set", "<Other>": "other"}


def _segment_order(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("sessions").desc(), F.col("segment").asc_nulls_last())


def session_flags(ev: DataFrame, steps: Sequence[str], dims: Sequence[str] = (), session_col: str = "session_id",
                  type_col: str = "event_type", order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """``session_id, dims…, s_<step>…``: one row per session with a 0/1 flag per step."""
    sf = session_frame(ev, steps, dims, session_col=session_col, type_col=type_col, order=order)
    return sf.select(session_col, *dims, *[F.col(flag_name(i)).alias(f"s_{s}") for i, s in enumerate(steps)])


def segment_reach(ev: DataFrame, steps: Sequence[str], dim: str, order: Sequence[str] = DEFAULT_ORDER,
                  min_sessions: int | None = None, top: int | None = None, session_col: str = "session_id",
                  type_col: str = "event_type") -> DataFrame:
    """``segment, sessions, <step>_rate…``: step reach per segment, largest first.

    ``min_sessions`` drops small segments and ``top`` keeps the largest ones
    (ties by name, NULL last), as in a top-k report.
    """
    sf = session_frame(ev, steps, (dim,), session_col=session_col, type_col=type_col, order=order)
    seg = reach_totals(sf.withColumnRenamed(dim, "segment"), len(steps), by=("segment",))
    if min_sessions is not None:
        seg = seg.where(F.col("sessions") >= F.lit(min_sessions))
    out = seg.select("segment", "sessions",
                     *[ratio(F.col(flag_name(i)), F.col("sessions")).alias(f"{s}_rate") for i, s in enumerate(steps)])
    out = _segment_order(out)
    return out.limit(top) if top is not None else out


def dropoff(ev: DataFrame, steps: Sequence[str], dim: str, order: Sequence[str] = DEFAULT_ORDER,
            session_col: str = "session_id", type_col: str = "event_type") -> DataFrame:
    """``segment, sessions, <a>_to_<b>_conv_pct, <a>_to_<b>_drop_pct…`` per adjacent pair.

    ``100·b/a`` and ``100·(1 − b/a)``, each rounded half away from zero to two
    decimals on its own; both NULL when ``a`` is 0.
    """
    sf = session_frame(ev, steps, (dim,), session_col=session_col, type_col=type_col, order=order)
    seg = reach_totals(sf.withColumnRenamed(dim, "segment"), len(steps), by=("segment",))
    cols = []
    for i in range(len(steps) - 1):
        a, b = F.col(flag_name(i)), F.col(flag_name(i + 1))
        name = f"{steps[i]}_to_{steps[i + 1]}"
        r = ratio(b, a)
        cols.append(round_half_away(F.lit(100.0) * r, 2).alias(f"{name}_conv_pct"))
        cols.append(round_half_away(F.lit(100.0) * (F.lit(1.0) - r), 2).alias(f"{name}_drop_pct"))
    return _segment_order(seg.select("segment", "sessions", *cols))


def user_conversion_by_segment(ev: DataFrame, dim: str, final_step: str = "purchase", user_col: str = "user_id",
                               type_col: str = "event_type") -> DataFrame:
    """``segment, users, converters, conv_rate`` with the row's own segment value.

    A user seen under two segments counts in both. Pre-grouping by
    ``(segment, user)`` replaces two distinct counts (which would expand every
    row) with one shuffle of already-combined pairs.
    """
    pairs = (ev.where(F.col(user_col).isNotNull())
             .groupBy(F.col(dim).alias("segment"), F.col(user_col).alias("_u"))
             .agg(F.max(F.when(F.col(type_col) == F.lit(final_step), 1).otherwise(0)).alias("_conv")))
    seg = pairs.groupBy("segment").agg(F.count(F.lit(1)).alias("users"), F.sum("_conv").cast("long").alias("converters"))
    return (seg.select("segment", "users", "converters", ratio(F.col("converters"), F.col("users")).alias("conv_rate"))
            .orderBy(F.col("users").desc(), F.col("segment").asc_nulls_last()))


def segment_vs_baseline(ev: DataFrame, dim: str = "device_category", from_step: str = "view_item",
                        to_step: str = "purchase", order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """``segment, sessions, reach_pct, reach_vs_baseline_pp, conv_pct, conv_vs_baseline_pp``.

    Gaps to the all-session figures are taken before any rounding.
    """
    sf = session_frame(ev, (from_step, to_step), (dim,), order=order)
    seg = reach_totals(sf.withColumnRenamed(dim, "segment"), 2, by=("segment",))
    totals = seg.agg(F.struct(F.sum("sessions").alias("n"), F.sum(flag_name(0)).alias("a"),
                              F.sum(flag_name(1)).alias("b"))).scalar()
    total, total_from, total_to = totals["n"], totals["a"], totals["b"]
    reach, conv = pct(F.col(flag_name(1)), F.col("sessions")), pct(F.col(flag_name(1)), F.col(flag_name(0)))
    return seg.select(
        "segment", "sessions", reach.alias("reach_pct"), (reach - pct(total_to, total)).alias("reach_vs_baseline_pp"),
        conv.alias("conv_pct"), (conv - pct(total_to, total_from)).alias("conv_vs_baseline_pp"))


def segment_matrix(ev: DataFrame, dims: Sequence[str] = ("device_category", "traffic_source", "country", "platform"),
                   steps: Sequence[str] = ("view_item", "add_to_cart", "begin_checkout", "add_payment_info", "purchase"),
                   top: dict[str, int] | None = None, order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """``dim, segment, step, sessions, reach_pct`` for several dimensions in one pass.

    Each session row is expanded into one row per dimension before the segment
    aggregation, so all dimensions share one scan and one session shuffle.
    ``top`` keeps the largest values of a dimension (ties by name, NULL last).
    """
    top = {"country": 12} if top is None else top
    sf = session_frame(ev, steps, dims, order=order)
    per_dim = F.array(*[F.struct(F.lit(d).alias("dim"), F.col(d).cast("string").alias("segment")) for d in dims])
    long = sf.select(F.explode(per_dim).alias("d"), *[flag_name(i) for i in range(len(steps))]).select(
        "d.dim", "d.segment", *[flag_name(i) for i in range(len(steps))])
    seg = reach_totals(long, len(steps), by=("dim", "segment"))
    if top:
        rank = F.row_number().over(Window.partitionBy("dim").orderBy(F.col("sessions").desc(),
                                                                     F.col("segment").asc_nulls_last()))
        limit = F.lit(None).cast("int")
        for d, k in top.items():
            limit = F.when(F.col("dim") == F.lit(d), F.lit(k)).otherwise(limit)
        seg = seg.withColumn("_rank", rank).where(limit.isNull() | (F.col("_rank") <= limit))
    structs = [F.struct(F.lit(s).alias("step"), pct(F.col(flag_name(i)), F.col("sessions")).alias("reach_pct"))
               for i, s in enumerate(steps)]
    return (seg.select("dim", "segment", "sessions", F.explode(F.array(*structs)).alias("r"))
            .select("dim", "segment", "r.step", "sessions", "r.reach_pct"))


def _visitor_sessions(ev: DataFrame, marker: str = "first_visit", extra_steps: Sequence[str] = (),
                      identity: str = "actor_id", fallback: bool = True) -> DataFrame:
    steps = (marker, *extra_steps)
    sf = session_frame(ev, steps, order=())
    label = F.when(F.col("session_id").isNotNull() & (F.col(flag_name(0)) == 1), F.lit("new")).otherwise(F.lit("returning"))
    # One cheap probe (it stops at the first marker row) decides whether the fallback join is needed.
    if not fallback or ev.where(F.col("event_type") == F.lit(marker)).limit(1).count() > 0:
        return sf.withColumn("segment", label)
    firsts = first_sessions(ev, identity).select("session_id", F.lit(True).alias("_first"))
    return (sf.join(firsts, "session_id", "left")
            .withColumn("segment", F.when(F.col("_first"), F.lit("new")).otherwise(F.lit("returning")))
            .drop("_first"))


def first_sessions(ev: DataFrame, identity: str = "actor_id") -> DataFrame:
    """``session_id``: each user's earliest session (by first row time, then id).

    One aggregation per user with ``min_by``; no window holds a user's
    sessions, however many a crawler has.
    """
    per_session = (ev.where(F.col("session_id").isNotNull() & F.col(identity).isNotNull())
                   .groupBy(identity, "session_id").agg(F.min("ts").alias("_t")))
    return (per_session.groupBy(identity).agg(F.min_by("session_id", F.struct("_t", "session_id")).alias("session_id"))
            .select("session_id").distinct())


def new_vs_returning_funnel(ev: DataFrame, steps: Sequence[str] = ("view_item", "add_to_cart", "purchase"),
                            marker: str = "first_visit", fallback: bool = True) -> DataFrame:
    """``segment, sessions, <step>_rate…`` for new and returning sessions.

    A session is new if it holds the first-visit marker event; the NULL
    session is returning. Data without any marker event falls back to the
    user's first session being new (``fallback``).
    """
    sf = _visitor_sessions(ev, marker, steps, fallback=fallback)
    seg = sf.groupBy("segment").agg(F.count(F.lit(1)).alias("sessions"),
                                    *[F.sum(flag_name(i + 1)).alias(flag_name(i + 1)) for i in range(len(steps))])
    return seg.select("segment", "sessions",
                      *[ratio(F.col(flag_name(i + 1)), F.col("sessions")).alias(f"{s}_rate") for i, s in enumerate(steps)])


def new_vs_returning_lift(ev: DataFrame, final_step: str = "purchase", marker: str = "first_visit",
                          identity: str = "actor_id") -> DataFrame:
    """``segment, users, converters, conv_rate, lift``: user conversion per visitor class.

    A user counts in every class they have a session in; ``lift`` is relative
    to new visitors.
    """
    per_pair = (ev.where(F.col(identity).isNotNull()).groupBy("session_id", identity)
                .agg(F.max(F.when(F.col("event_type") == F.lit(final_step), 1).otherwise(0)).alias("_c")))
    new_sessions = (ev.where(F.col("session_id").isNotNull()).groupBy("session_id")
                    .agg(F.max(F.when(F.col("event_type") == F.lit(marker), 1).otherwise(0)).alias("_m"))
                    .where(F.col("_m") == 1).select("session_id", F.lit("new").alias("_class")))
    # The NULL session is returning: a key per user, which no session has, spreads its rows over the tasks.
    spread = F.coalesce(F.col("session_id").cast("string"), F.concat(F.lit("\0"), F.col(identity).cast("string")))
    labelled = (per_pair.withColumn("_key", spread)
                .join(new_sessions.select(F.col("session_id").cast("string").alias("_key"), "_class"), "_key", "left")
                .withColumn("segment", F.coalesce(F.col("_class"), F.lit("returning"))))
    users = (labelled.where(F.col(identity).isNotNull()).groupBy("segment", identity).agg(F.max("_c").alias("_c"))
             .groupBy("segment").agg(F.count(F.lit(1)).alias("users"), F.sum("_c").cast("long").alias("converters")))
    conv = ratio(F.col("converters"), F.col("users"))
    new_conv = F.max(F.when(F.col("segment") == "new", conv)).over(Window.partitionBy())
    return users.select("segment", "users", "converters", conv.alias("conv_rate"),
                        F.when(F.col("segment") == "new", F.when(new_conv.isNotNull() & (new_conv != 0), F.lit(1.0)))
                        .otherwise(F.try_divide(conv, F.when(new_conv != 0, new_conv))).alias("lift"))


# Host part of an absolute URL: after the scheme and any user info, up to a port, path, query or fragment.
URL_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)"


def url_host(url: Column | str) -> Column:
    """Lower-cased host of an absolute URL; NULL when there is none.

    A pattern match rather than a URI parser, so long or loosely encoded URLs
    still yield their host.
    """
    u = F.col(url) if isinstance(url, str) else url
    host = F.lower(F.regexp_extract(u, URL_HOST_PATTERN, 1))
    return F.when(host != F.lit(""), host)


def own_hosts(ev: DataFrame, page_col: str = "page") -> DataFrame:
    """Distinct lower-cased hosts of all page URLs: the property's own domains."""
    return ev.select(url_host(page_col).alias("host")).where(F.col("host").isNotNull()).distinct()


def source_segments(ev: DataFrame, hosts: DataFrame | None = None, dim: str = "traffic_source",
                    final_step: str = "purchase", order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """``segment, sessions, reached, artifact_kind``: sessions per source and how many convert.

    ``deleted``, ``not_set`` (also NULL), ``other`` and ``self_referral`` (the
    source is one of the property's own hosts, compared case-insensitively)
    mark collection artifacts; real channels are ``none``. The host list is a
    distinct set joined to the per-segment aggregate, never to events.
    """
    sf = session_frame(ev, (final_step,), (dim,), order=order)
    seg = reach_totals(sf.withColumnRenamed(dim, "segment"), 1, by=("segment",))
    own = (hosts if hosts is not None else own_hosts(ev)).select(F.col("host").alias("_host"), F.lit(True).alias("_own"))
    joined = seg.join(own, F.lower(F.col("segment")) == F.col("_host"), "left")
    kind = F.when(F.col("segment").isNull(), F.lit("not_set"))
    for value, name in ARTIFACT_SOURCES.items():
        kind = kind.when(F.col("segment") == F.lit(value), F.lit(name))
    kind = kind.when(F.col("_own"), F.lit("self_referral")).otherwise(F.lit("none"))
    return joined.select("segment", "sessions", F.coalesce(F.col(flag_name(0)), F.lit(0)).alias("reached"),
                         kind.alias("artifact_kind"))


def attribution_artifacts(ev: DataFrame, hosts: DataFrame | None = None, dim: str = "traffic_source",
                          final_step: str = "purchase", order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """``segment, sessions, conv_rate, artifact_kind`` per traffic source (see ``source_segments``)."""
    seg = source_segments(ev, hosts, dim, final_step, order)
    return seg.select("segment", "sessions", ratio(F.col("reached"), F.col("sessions")).alias("conv_rate"),
                      "artifact_kind")


def segment_verdict(segments: DataFrame, min_sessions: int = 100, flat_pp: float = 2.0) -> DataFrame:
    """``best, worst, spread_pp, max_abs_dev_pp, is_flat`` over real, large enough segments.

    ``segments`` is the output of ``source_segments``; the baseline is taken
    over all its sessions, artifacts included. Flat means every kept segment
    is within ``flat_pp`` points of the baseline.
    """
    base = segments.agg(pct(F.sum("reached"), F.sum("sessions"))).scalar()
    scored = segments.select("segment", "sessions", "artifact_kind",
                             pct(F.col("reached"), F.col("sessions")).alias("reach_pct"), base.alias("_base"))
    real = scored.where((F.col("artifact_kind") == "none") & (F.col("sessions") >= F.lit(min_sessions)))
    best = F.min_by(F.struct("segment", "reach_pct"), F.struct((-F.col("reach_pct")).alias("k"), F.col("segment")))
    worst = F.min_by(F.struct("segment", "reach_pct"), F.struct(F.col("reach_pct"), F.col("segment")))
    agg = real.agg(best.alias("b"), worst.alias("w"), F.max(F.abs(F.col("reach_pct") - F.col("_base"))).alias("dev"))
    return agg.select(F.col("b.segment").alias("best"), F.col("w.segment").alias("worst"),
                      (F.col("b.reach_pct") - F.col("w.reach_pct")).alias("spread_pp"),
                      F.col("dev").alias("max_abs_dev_pp"), (F.col("dev") <= F.lit(flat_pp)).alias("is_flat"))


def segment_reach_long(ev: DataFrame, steps: Sequence[str], dim: str, order: Sequence[str] = DEFAULT_ORDER,
                       session_col: str = "session_id", type_col: str = "event_type") -> DataFrame:
    """``segment, step_no, step, sessions, reach_rate``: step reach per segment in long form.

    Long form suits discovered steps, whose names are data (two names may
    differ only in case) and may be many.
    """
    sf = session_frame(ev, steps, (dim,), session_col=session_col, type_col=type_col, order=order)
    seg = reach_totals(sf.withColumnRenamed(dim, "segment"), len(steps), by=("segment",))
    structs = [F.struct(F.lit(i + 1).cast("int").alias("step_no"), F.lit(s).alias("step"),
                        ratio(F.col(flag_name(i)), F.col("sessions")).alias("reach_rate")) for i, s in enumerate(steps)]
    if not structs:
        return seg.select("segment", F.lit(None).cast("int").alias("step_no"), F.lit(None).cast("string").alias("step"),
                          "sessions", F.lit(None).cast("double").alias("reach_rate")).where(F.lit(False))
    return (seg.select("segment", "sessions", F.explode(F.array(*structs)).alias("r"))
            .select("segment", "r.step_no", "r.step", "sessions", "r.reach_rate"))


def dropoff_long(ev: DataFrame, steps: Sequence[str], dim: str, order: Sequence[str] = DEFAULT_ORDER,
                 session_col: str = "session_id", type_col: str = "event_type") -> DataFrame:
    """``segment, sessions, from_step, to_step, conv_pct, drop_pct`` per adjacent pair, in long form."""
    sf = session_frame(ev, steps, (dim,), session_col=session_col, type_col=type_col, order=order)
    seg = reach_totals(sf.withColumnRenamed(dim, "segment"), len(steps), by=("segment",))
    structs = []
    for i in range(len(steps) - 1):
        r = ratio(F.col(flag_name(i + 1)), F.col(flag_name(i)))
        structs.append(F.struct(F.lit(steps[i]).alias("from_step"), F.lit(steps[i + 1]).alias("to_step"),
                                round_half_away(F.lit(100.0) * r, 2).alias("conv_pct"),
                                round_half_away(F.lit(100.0) * (F.lit(1.0) - r), 2).alias("drop_pct")))
    if not structs:
        return seg.select("segment", "sessions", F.lit(None).cast("string").alias("from_step"),
                          F.lit(None).cast("string").alias("to_step"), F.lit(None).cast("double").alias("conv_pct"),
                          F.lit(None).cast("double").alias("drop_pct")).where(F.lit(False))
    return seg.select("segment", "sessions", F.explode(F.array(*structs)).alias("r")).select(
        "segment", "sessions", "r.from_step", "r.to_step", "r.conv_pct", "r.drop_pct")


def sessions_by_dimension(ev: DataFrame, steps: Sequence[str], dims: Sequence[str], order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """``dim, segment, step_no, step, sessions, reached`` for every step, in long form.

    A session has one row for each dimension and step it reaches, not a column per step,
    so an export polluted with many event names only makes more rows. All dimensions come
    from one pass over the events; unreached steps have 0.
    """
    names = F.array(*[F.struct(F.lit(i + 1).alias("step_no"), F.lit(s).alias("step")) for i, s in enumerate(steps)]).cast("array<struct<step_no:int,step:string>>")
    values = lambda: F.explode(F.array(*[F.struct(F.lit(d).alias("dim"), F.col(d).alias("segment")) for d in dims])).alias("d")
    per_session = session_frame(ev, (), dims, order=order)
    totals = per_session.select(values()).groupBy("d.dim", "d.segment").agg(F.count(F.lit(1)).alias("sessions"))
    pairs = ev.select("session_id", F.col("event_type").alias("step")).distinct().alias("p")
    joined = pairs.join(per_session.alias("s"), F.col("p.session_id").eqNullSafe(F.col("s.session_id")))
    reached = joined.select("step", values()).groupBy("step", "d.dim", "d.segment").agg(F.count(F.lit(1)).alias("reached"))
    grid = totals.select("dim", "segment", "sessions", F.inline(names)).alias("g")
    same = (F.col("g.dim") == F.col("r.dim")) & F.col("g.segment").eqNullSafe(F.col("r.segment")) & (F.col("g.step") == F.col("r.step"))
    return grid.join(reached.alias("r"), same, "left").select(
        "g.dim", "g.segment", "g.step_no", "g.step", "g.sessions", F.coalesce("r.reached", F.lit(0).cast("long")).alias("reached"))


def reach_by_dimension(ev: DataFrame, steps: Sequence[str], dims: Sequence[str]) -> DataFrame:
    """``dim, segment, step_no, step, sessions, reach_rate``: share of sessions reaching each step."""
    found = sessions_by_dimension(ev, steps, dims)
    return found.select("dim", "segment", "step_no", "step", "sessions", ratio("reached", "sessions").alias("reach_rate"))


def dropoff_by_dimension(ev: DataFrame, steps: Sequence[str], dims: Sequence[str]) -> DataFrame:
    """Sessions of each step and the next per dimension and segment, with conversion and drop-off in per cent.

    Per cents are worked out in whole numbers, so that halves round away from zero exactly.
    """
    by_step = Window.partitionBy("dim", "segment").orderBy("step_no")
    pairs = sessions_by_dimension(ev, steps, dims).select(
        "dim", "segment", "step_no", F.col("step").alias("from_step"), F.lead("step").over(by_step).alias("to_step"),
        F.col("reached").alias("from_sessions"), F.lead("reached").over(by_step).alias("to_sessions")).where("to_step IS NOT NULL")

    def rounded(part: F.Column) -> F.Column:
        # |x| / from * 10,000 to the nearest whole number, halves up, then the sign.
        whole = F.floor((F.abs(part) * 20_000 + F.col("from_sessions")) / (F.col("from_sessions") * 2))
        return F.when(F.col("from_sessions") > 0, F.when(part < 0, -whole).otherwise(whole) / 100)

    return pairs.withColumn("conv_pct", rounded(F.col("to_sessions"))).withColumn("drop_pct", rounded(F.col("from_sessions") - F.col("to_sessions")))


# Path of a URL without scheme, host, query or fragment.
URL_PATH_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)"


def landing_page_funnel(ev: DataFrame, steps: Sequence[str], top: int = 20,
                        order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """``landing_page, sessions, step_no, step, reach_rate`` for the ``top`` landing pages.

    A session's landing page is the path of its earliest page, query string
    and fragment removed; sessions without a page form the NULL landing page.
    Only the ranking of the per-page aggregate is limited; every session is
    counted.
    """
    path = F.regexp_extract(F.col("page"), URL_PATH_PATTERN, 1)
    with_path = ev.withColumn("_landing", F.when(F.col("page").isNotNull(), F.when(path == "", F.lit("/")).otherwise(path)))
    sf = session_frame(with_path, steps, ("_landing",), order=order)
    seg = reach_totals(sf.withColumnRenamed("_landing", "landing_page"), len(steps), by=("landing_page",))
    kept = seg.orderBy(F.col("sessions").desc(), F.col("landing_page").asc_nulls_last()).limit(top)
    structs = [F.struct(F.lit(i + 1).cast("int").alias("step_no"), F.lit(s).alias("step"),
                        ratio(F.col(flag_name(i)), F.col("sessions")).alias("reach_rate")) for i, s in enumerate(steps)]
    return (kept.select("landing_page", "sessions", F.explode(F.array(*structs)).alias("r"))
            .select("landing_page", "sessions", "r.step_no", "r.step", "r.reach_rate"))


def checkout_abandonment(ev: DataFrame, dim: str = "traffic_source", cart: str = "add_to_cart",
                         checkout: str = "begin_checkout", purchase: str = "purchase",
                         order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """``segment, cart_sessions, checkout_sessions, abandoned_sessions, abandonment_rate`` per segment.

    A cart session added something to the cart; it is abandoned when it
    never purchased. ``checkout_sessions`` are cart sessions that began
    checkout, showing where abandoned carts stop.
    """
    sf = session_frame(ev, (cart, checkout, purchase), (dim,), order=order)
    carts = sf.where(F.col(flag_name(0)) == 1).withColumnRenamed(dim, "segment")
    agg = carts.groupBy("segment").agg(
        F.count(F.lit(1)).alias("cart_sessions"), F.sum(flag_name(1)).cast("long").alias("checkout_sessions"),
        F.count_if(F.col(flag_name(2)) == 0).alias("abandoned_sessions"))
    return agg.select("*", ratio(F.col("abandoned_sessions"), F.col("cart_sessions")).alias("abandonment_rate"))
