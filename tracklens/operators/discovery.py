"""Discovery: which events, pages and parameters exist, and what they mean.

Analyses use the events that are present; the role vocabulary only labels
them and suggests what is missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.columns import pct, ratio, round_half_away
from tracklens.functions.params import first_entries
from tracklens.operators.vocabulary import small_lookup

# Marker events that never become funnel steps.
DEFAULT_STEP_EXCLUDE = ("home", "page_view", "session_start", "user_engagement", "first_visit")

# A name below this share of all rows is near-dead.
NEAR_DEAD_SHARE = 0.001


def event_inventory(ev: DataFrame, type_col: str = "event_type") -> DataFrame:
    """``event_type, n, pct``: count and share (one decimal) per exact event name.

    The total is a scalar subquery over the grouped counts, so no task has to
    gather the per-name rows.
    """
    counts = ev.groupBy(F.col(type_col).alias("event_type")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return (counts.select("event_type", "n", round_half_away(pct(F.col("n"), total), 1).alias("pct"))
            .orderBy(F.col("n").desc(), F.col("event_type").asc_nulls_last()))


def discover_steps(inventory: DataFrame, exclude: Sequence[str] = DEFAULT_STEP_EXCLUDE) -> DataFrame:
    """``step_no, step``: inventory order minus marker events; all events if none remain.

    Order is count descending, then name. NULL is never a step.
    """
    inv = inventory.where(F.col("event_type").isNotNull())
    excluded = F.col("event_type").isin(list(exclude)) if exclude else F.lit(False)
    kept_total = F.sum(F.when(~excluded, 1).otherwise(0)).over(Window.partitionBy())
    marked = inv.select("event_type", "n", excluded.alias("_x"), kept_total.alias("_kept"))
    chosen = marked.where(~F.col("_x") | (F.col("_kept") == 0))
    order = Window.orderBy(F.col("n").desc(), F.col("event_type").asc())
    return chosen.select(F.row_number().over(order).cast("int").alias("step_no"),
                         F.col("event_type").alias("step"))


def event_profile(ev: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """``event_type, n, users, pages``: rows, distinct actors and distinct pages per event.

    ``approximate`` swaps the exact distinct counts for HyperLogLog++
    estimates with relative standard deviation ``rsd``, for histories too big
    to count exactly.
    """
    if approximate:
        users = F.approx_count_distinct("actor_id", rsd)
        pages = F.approx_count_distinct("page", rsd)
    else:
        users = F.count_distinct("actor_id")
        pages = F.count_distinct("page")
    return ev.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n"), users.cast("long").alias("users"), pages.cast("long").alias("pages"))


def event_page_map(ev: DataFrame) -> DataFrame:
    """``event_type, page, n, share_rate``: where each event fires; shares of an event sum to 1.

    Per-event totals are a second aggregation of the (event, page) counts
    joined back, rather than a window per event: one event can fire on
    millions of distinct URLs, and a window would put them all in one task. Both sides
    come from one shuffle of the export, and the few totals are broadcast once their size
    is known at run time.
    """
    counts = ev.groupBy("event_type", "page").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(F.col("event_type").alias("_et")).agg(F.sum("n").alias("_total"))
    joined = counts.join(totals, counts["event_type"].eqNullSafe(totals["_et"]), "inner")
    return joined.select("event_type", "page", "n", ratio(F.col("n"), F.col("_total")).alias("share_rate"))


def param_map(raw: DataFrame, type_col: str = "event_name") -> DataFrame:
    """``event_type, key, n_events, coverage_rate, n_string, n_int, n_float, n_double``.

    Each row contributes one entry per distinct key (its first entry) plus one
    marker entry with a NULL key that counts the event's rows; a single
    aggregation then yields both the per-key counts and the per-event totals,
    so the table is scanned once.
    """
    marker = F.array(F.struct(F.lit(None).cast("string").alias("key"),
                              F.lit(None).cast("struct<string_value:string,int_value:bigint,"
                                               "float_value:double,double_value:double>").alias("value")))
    entries = F.concat(marker, first_entries())
    exploded = raw.select(F.col(type_col).alias("event_type"), F.explode(entries).alias("e"))
    v = F.col("e.value")
    counts = exploded.groupBy("event_type", F.col("e.key").alias("key")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(v["string_value"].isNotNull()).alias("n_string"),
        F.count_if(v["int_value"].isNotNull()).alias("n_int"),
        F.count_if(v["float_value"].isNotNull()).alias("n_float"),
        F.count_if(v["double_value"].isNotNull()).alias("n_double"),
    )
    rows = F.max(F.when(F.col("key").isNull(), F.col("n_events"))).over(Window.partitionBy("event_type"))
    return (counts.select("*", rows.alias("_rows"))
            .where(F.col("key").isNotNull())
            .select("event_type", "key", "n_events", ratio(F.col("n_events"), F.col("_rows")).alias("coverage_rate"),
                    "n_string", "n_int", "n_float", "n_double"))


def observed_names(ev: DataFrame, type_col: str = "event_type") -> DataFrame:
    """Distinct event names with their row counts."""
    return ev.groupBy(F.col(type_col).alias("event_type")).agg(F.count(F.lit(1)).alias("n"))


def assign_roles(ev: DataFrame, roles: DataFrame, type_col: str = "event_type") -> DataFrame:
    """``event_type, n, role``: each observed event with its vocabulary role, else ``unmapped``."""
    vocab = small_lookup(roles.select(F.col("event_name").alias("event_type"), "role"))
    return (observed_names(ev, type_col).join(vocab, "event_type", "left")
            .select("event_type", "n", F.coalesce("role", F.lit("unmapped")).alias("role")))


def infer_property_type(ev: DataFrame, roles: DataFrame, hint: str | None = None,
                        type_col: str = "event_type") -> DataFrame:
    """``property_type, ecommerce_roles, saas_roles, inferred``.

    Counts distinct roles of observed events per property type; more roles
    wins, a positive tie is ecommerce, none is unknown. A ``hint`` overrides
    the decision (``inferred`` is then false).
    """
    names = ev.select(F.col(type_col).alias("event_name")).distinct()
    vocab = small_lookup(roles.select("event_name", "role", "property_type"))
    matched = names.join(vocab, "event_name", "inner")
    counts = matched.agg(
        F.count_distinct(F.when(F.col("property_type") == "ecommerce", F.col("role"))).cast("long").alias("ecommerce_roles"),
        F.count_distinct(F.when(F.col("property_type") == "saas", F.col("role"))).cast("long").alias("saas_roles"),
    )
    e, s = F.col("ecommerce_roles"), F.col("saas_roles")
    decided = (F.when((e == 0) & (s == 0), F.lit("unknown"))
               .when(e > s, F.lit("ecommerce"))
               .when(e < s, F.lit("saas"))
               .otherwise(F.lit("ecommerce")))
    if hint is not None:
        return counts.select(F.lit(hint).alias("property_type"), e, s, F.lit(False).alias("inferred"))
    return counts.select(decided.alias("property_type"), e, s, F.lit(True).alias("inferred"))


def classify_events(ev: DataFrame, roles: DataFrame, near_dead_share: float = NEAR_DEAD_SHARE,
                    type_col: str = "event_type") -> DataFrame:
    """``event_type, n, class, near_dead``: indicative, noise or unknown, and rare events."""
    vocab = small_lookup(roles.select(F.col("event_name").alias("event_type"), F.col("class").alias("_class")))
    counts = observed_names(ev, type_col).join(vocab, "event_type", "left")
    total = observed_names(ev, type_col).agg(F.sum("n")).scalar()
    return counts.select(
        "event_type", "n", F.coalesce("_class", F.lit("unknown")).alias("class"),
        (F.col("n") < F.lit(near_dead_share) * total).alias("near_dead"))


def missing_events(ev: DataFrame, roles: DataFrame, property_type: DataFrame | None = None,
                   type_col: str = "event_type") -> DataFrame:
    """``event_type, role, stage``: vocabulary events of the property's type that never occur.

    ``property_type`` is a one-row frame as returned by
    ``infer_property_type``; its value is applied as a scalar subquery.
    """
    ptype = property_type if property_type is not None else infer_property_type(ev, roles, type_col=type_col)
    chosen = ptype.select("property_type").scalar()
    names = ev.select(F.col(type_col).alias("event_name")).distinct()
    candidates = roles.where(F.col("property_type") == chosen)
    return (candidates.join(names, "event_name", "left_anti")
            .select(F.col("event_name").alias("event_type"), "role", "stage"))
