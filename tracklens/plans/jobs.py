"""Named analysis jobs over a dataset folder.

Every job reads whole tables (column pruning and filters reach the Parquet
scan) and returns a lazy DataFrame with a fixed set of columns.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.params import numeric_param, numeric_param_source, param_value
from tracklens.operators import (
    discovery, funnel, identity, journeys, kpi, products, propensity, quality, releases, retention, segments, sessions, trend,
)
from tracklens.plans.inputs import export_events, export_raw, product_events, roles, web_raw
from tracklens.sources import export as export_source
from tracklens.sources import product as product_source
from tracklens.session import lasting_path
from tracklens.sources import runs, versions
from tracklens.sources import web as web_source
from tracklens.sources.tables import read_table, table_path

WEB_ORDER = ("created_at", "id")
AS_OF = dt.date(2025, 11, 30)
RUN_TS = dt.datetime(2026, 6, 1)
PROPENSITY_AS_OF = dt.date(2025, 11, 16)

log = logging.getLogger(__name__)


# Flat clickstream -------------------------------------------------------

def event_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each event type of the flat clickstream, most frequent first."""
    return discovery.event_inventory(web_raw(spark, root))


def discover_steps(spark: SparkSession, root: str) -> DataFrame:
    """Funnel steps of the flat clickstream: inventory order minus marker events."""
    return discovery.discover_steps(discovery.event_inventory(web_raw(spark, root)))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Row count, missing ids/sessions/users, distinct ids and duplicate-id rate of the clickstream."""
    return quality.quality_gate(web_raw(spark, root))


def session_flags(spark: SparkSession, root: str) -> DataFrame:
    """One row per clickstream session with a reached flag per step, browser and traffic source."""
    return segments.session_flags(web_raw(spark, root), funnel.FLAT_STEPS, ("browser", "traffic_source"),
                                  order=WEB_ORDER)


def baseline_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Share of all clickstream sessions reaching each step."""
    return funnel.baseline_funnel(web_raw(spark, root), funnel.FLAT_STEPS)


def pair_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Conversion between chosen step pairs of the clickstream."""
    pairs = [("product", "purchase"), ("cart", "purchase"), ("department", "cart")]
    return funnel.pair_conversion(web_raw(spark, root), funnel.FLAT_STEPS, pairs)


def segment_browser(spark: SparkSession, root: str) -> DataFrame:
    """Step reach per browser."""
    return segments.segment_reach(web_raw(spark, root), funnel.FLAT_STEPS, "browser", order=WEB_ORDER)


def segment_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Step reach per traffic source."""
    return segments.segment_reach(web_raw(spark, root), funnel.FLAT_STEPS, "traffic_source", order=WEB_ORDER)


def segment_state(spark: SparkSession, root: str) -> DataFrame:
    """Step reach of the 15 largest states with at least 100 sessions."""
    return segments.segment_reach(web_raw(spark, root), funnel.FLAT_STEPS, "state", order=WEB_ORDER,
                                  min_sessions=100, top=15)


def dropoff_browser(spark: SparkSession, root: str) -> DataFrame:
    """Step-to-step conversion and drop-off per browser."""
    return segments.dropoff(web_raw(spark, root), funnel.FLAT_STEPS, "browser", order=WEB_ORDER)


def dropoff_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Step-to-step conversion and drop-off per traffic source."""
    return segments.dropoff(web_raw(spark, root), funnel.FLAT_STEPS, "traffic_source", order=WEB_ORDER)


def user_conv_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Registered users and purchasers per traffic source (a user counts in each source seen)."""
    return segments.user_conversion_by_segment(web_raw(spark, root), "traffic_source")


def discovered_funnel_by_source(spark: SparkSession, root: str, start: dt.date = export_source.DEFAULT_START,
                                end: dt.date = export_source.DEFAULT_END) -> DataFrame:
    """Share of sessions reaching each discovered step, by traffic source, for a date window.

    The window is audited first (the quality gate runs and is logged), then
    the steps are discovered from the window's own inventory. Only the step
    names (one per distinct event type) come back to the driver.
    """
    from tracklens.plans.reports import audit_gate

    window = export_source.scan_window(web_raw(spark, root), start, end, "created_at")
    audit_gate(quality.quality_gate(window))
    steps = [r["step"] for r in discovery.discover_steps(discovery.event_inventory(window)).collect()]
    return segments.segment_reach_long(window, steps, "traffic_source", order=WEB_ORDER)


# Nested export: discovery ------------------------------------------------

def event_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct users and distinct pages per event name."""
    return discovery.event_profile(export_events(spark, root))


def approx_event_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per event with approximate distinct users and pages."""
    return discovery.event_profile(export_events(spark, root), approximate=True)


def event_page_map(spark: SparkSession, root: str) -> DataFrame:
    """Which pages each event fires on, with shares."""
    return discovery.event_page_map(export_events(spark, root))


def param_map(spark: SparkSession, root: str) -> DataFrame:
    """Parameter keys each event carries, how often, and in which value slots."""
    return discovery.param_map(export_raw(spark, root))


def assign_roles(spark: SparkSession, root: str) -> DataFrame:
    """Observed events labelled with their vocabulary role."""
    return discovery.assign_roles(export_events(spark, root), roles(spark, root))


def infer_property_type(spark: SparkSession, root: str) -> DataFrame:
    """E-commerce or SaaS, from the roles of observed events."""
    return discovery.infer_property_type(export_raw(spark, root), roles(spark, root), type_col="event_name")


def classify_events(spark: SparkSession, root: str) -> DataFrame:
    """Indicative, noise or unknown per observed event, with near-dead flags."""
    return discovery.classify_events(export_events(spark, root), roles(spark, root))


def missing_events(spark: SparkSession, root: str) -> DataFrame:
    """Recommended events of the inferred property type that never occur."""
    return discovery.missing_events(export_raw(spark, root), roles(spark, root), type_col="event_name")


def session_param_extract(spark: SparkSession, root: str) -> DataFrame:
    """Session number and page location read from the parameter array of each event."""
    raw = export_raw(spark, root)
    return raw.select("event_timestamp", "user_pseudo_id", "event_name",
                      param_value("ga_session_id", "int_value").alias("ga_session_id"),
                      param_value("page_location", "string_value").alias("page_location"))


def purchase_rows(raw: DataFrame) -> DataFrame:
    """Purchase events with order id, numeric value, where the value came from, and source."""
    usd = F.col("event_value_in_usd")
    return raw.where(F.col("event_name") == F.lit("purchase")).select(
        "event_timestamp", "user_pseudo_id",
        param_value("transaction_id", "string_value").alias("transaction_id"),
        numeric_param("value", fallback=usd).alias("value"),
        numeric_param_source("value", fallback=usd).alias("value_source"),
        F.col("traffic_source.source").alias("source"))


def purchase_values(spark: SparkSession, root: str) -> DataFrame:
    """Numeric purchase value from whichever slot holds it, with the order id."""
    return purchase_rows(export_raw(spark, root)).drop("source")


def revenue_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and buyers per traffic source, each order counted once."""
    rows = purchase_rows(export_raw(spark, root))
    first = F.struct("event_timestamp", F.col("source").isNull(), "source", "user_pseudo_id")
    orders = (rows.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
              .agg(F.max("value").alias("value"),
                   F.min_by(F.struct("source", "user_pseudo_id"), first).alias("_o"))
              .select("value", "_o.source", "_o.user_pseudo_id"))
    singles = rows.where(F.col("transaction_id").isNull()).select("value", "source", "user_pseudo_id")
    allorders = orders.unionByName(singles)
    return allorders.groupBy(F.col("source").alias("segment")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_pseudo_id").cast("long").alias("buyers"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("revenue"), F.count("value").alias("valued_orders"))


def transaction_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Purchase order ids that occur on several purchase events."""
    return quality.transaction_duplicates(export_raw(spark, root))


def top_events(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent event names."""
    return kpi.top_values(export_raw(spark, root), "event_name", 10, out_name="event_type")


def top_pages(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent pages."""
    return kpi.top_pages(export_events(spark, root), 10)


def identity_stitching(spark: SparkSession, root: str) -> DataFrame:
    """Person key per cookie from connected cookies and logins."""
    return identity.identity_stitching(export_raw(spark, root))


# Nested export: quality --------------------------------------------------

def quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Pass, fail or note for each tracking check of the export."""
    return quality.quality_checks(export_raw(spark, root))


def session_integrity(spark: SparkSession, root: str) -> DataFrame:
    """One-event and over-100-event session shares, the largest session and a pass flag."""
    return quality.session_integrity(export_events(spark, root)).drop("single_sessions")


def dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    """Canonical export rows with one row per event id (earliest shard) and all id-less rows.

    How many rows were dropped is logged.
    """
    ev = export_source.flatten_export(export_raw(spark, root), keep=("event_date",))
    keyed = ev.agg(F.count("event_id").alias("rows"), F.count_distinct("event_id").alias("kept")).first()
    log.info("deduplication dropped %d of %d rows with an id", keyed["rows"] - keyed["kept"], keyed["rows"])
    return quality.dedupe_events(ev)


def dedupe_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after event deduplication of the export, and how many were dropped."""
    ev = export_source.flatten_export(export_raw(spark, root), keep=("event_date",))
    return quality.dedupe_summary(ev, quality.dedupe_events(ev))


def landing_page_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Funnel reach of the export by the landing page of each session, for the 20 busiest landing pages."""
    return segments.landing_page_funnel(export_events(spark, root), funnel.ECOMMERCE_STEPS)


def checkout_abandonment(spark: SparkSession, root: str) -> DataFrame:
    """Cart sessions that never purchase, per traffic source of the session."""
    return segments.checkout_abandonment(export_events(spark, root))


def session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of session duration in seconds, with the exact longest session."""
    return quality.session_duration_quantiles(export_events(spark, root))


def identity_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Whether login ids are missing everywhere or present only in buying sessions."""
    ptype = discovery.infer_property_type(export_raw(spark, root), roles(spark, root), type_col="event_name")
    return quality.identity_coverage(export_events(spark, root), ptype)


def column_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Populated share of each segment column."""
    return quality.column_completeness(export_events(spark, root))


def param_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of each expected parameter per observed event."""
    cov = quality.param_coverage(export_raw(spark, root), roles(spark, root))
    return cov.select("event_type", "role", "param", "coverage_rate", "defect")


def health_score(spark: SparkSession, root: str) -> DataFrame:
    """Expected event-parameter pairs at 95% coverage, over all expected pairs."""
    return quality.health_score(quality.param_coverage(export_raw(spark, root), roles(spark, root)))


def key_value_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Having the transaction_id key against having a usable value, per event."""
    return quality.key_value_coverage(export_raw(spark, root))


def placeholder_check(spark: SparkSession, root: str) -> DataFrame:
    """Order-id fields holding one constant value."""
    return quality.placeholder_check(export_raw(spark, root))


def volume_ratio_check(spark: SparkSession, root: str) -> DataFrame:
    """Item selections against product views."""
    return quality.volume_ratio_check(export_raw(spark, root), roles(spark, root))


def item_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Events carrying items, mean and largest array size."""
    return quality.item_cardinality(export_raw(spark, root))


def session_shapes(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most common opening sequences of sessions."""
    return quality.session_shapes(export_events(spark, root))


def orphan_events(spark: SparkSession, root: str) -> DataFrame:
    """Rows without a session, or in sessions without a start event."""
    return quality.orphan_events(export_events(spark, root))


def session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of events per session."""
    return quality.session_length_quantiles(export_events(spark, root))


def _step_table(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_steps(export_events(spark, root))


def recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ranked tracking fixes with where each fix belongs."""
    raw, vocab = export_raw(spark, root), roles(spark, root)
    ev = export_source.flatten_export(raw)
    ptype = discovery.infer_property_type(raw, vocab, type_col="event_name")
    return quality.recommendations(
        missing=discovery.missing_events(raw, vocab, ptype, type_col="event_name"),
        coverage=quality.param_coverage(raw, vocab),
        step_flags=funnel.step_through_flags(funnel.funnel_steps(ev)),
        volume=quality.volume_ratio_check(raw, vocab),
        identity=quality.identity_coverage(ev, ptype),
        classes=discovery.classify_events(ev, vocab),
        roles=vocab)


# Nested export: funnels and segments --------------------------------------

def funnel_steps(spark: SparkSession, root: str) -> DataFrame:
    """Long-form session funnel of the export."""
    return _step_table(spark, root)


def biggest_leak(spark: SparkSession, root: str) -> DataFrame:
    """The adjacent step pair with the lowest conversion."""
    return funnel.biggest_leak(export_events(spark, root))


def step_through_flags(spark: SparkSession, root: str) -> DataFrame:
    """Mid-funnel steps that keep almost every session of the previous step."""
    return funnel.step_through_flags(_step_table(spark, root))


def funnel_time_to_convert(spark: SparkSession, root: str) -> DataFrame:
    """Minutes from session start to each funnel step, median and mean, for sessions reaching it."""
    return funnel.funnel_time_to_convert(export_events(spark, root))


def user_funnel(spark: SparkSession, root: str) -> DataFrame:
    """The export funnel counted per user."""
    return funnel.user_funnel(export_events(spark, root))


def weekly_funnel_trend(spark: SparkSession, root: str) -> DataFrame:
    """Session funnel reach per week of each session's first day."""
    return funnel.weekly_funnel_trend(export_events(spark, root))


def segment_vs_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Purchase reach and product-to-purchase conversion per device against the baseline."""
    return segments.segment_vs_baseline(export_events(spark, root))


def segment_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Step reach for device, source, top-12 country and platform at once."""
    return segments.segment_matrix(export_events(spark, root))


def new_vs_returning_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Funnel reach of new against returning sessions."""
    return segments.new_vs_returning_funnel(export_events(spark, root), fallback=False)


def new_vs_returning_lift(spark: SparkSession, root: str) -> DataFrame:
    """User purchase conversion of new against returning visitors."""
    return segments.new_vs_returning_lift(export_events(spark, root))


def attribution_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Per traffic source, sessions and conversion, flagging collection artifacts."""
    return segments.attribution_artifacts(export_events(spark, root))


def segment_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Best and worst real traffic source for purchase reach, and whether the dimension is flat."""
    return segments.segment_verdict(segments.source_segments(export_events(spark, root)))


def session_table(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """One row per export session, written as a lasting table that other reports start from.

    Each run writes a new version and then makes it current, so that a rerun or a stop
    leaves one row per session.
    """
    table = table or lasting_path(spark, "sessions", root)
    versions.write_version(sessions.session_table(export_events(spark, root)), table)
    return versions.read_versions(spark, table)


def ordered_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Users who go through the purchase steps in order within seven days."""
    return journeys.ordered_funnel(export_events(spark, root))


def source_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Purchase revenue credited to the sources of each buyer's sessions over thirty days."""
    ev = export_events(spark, root)
    return journeys.source_attribution(sessions.session_table(ev), ev)


def page_paths(spark: SparkSession, root: str) -> DataFrame:
    """Where visitors enter, where they go from each page and where they leave."""
    return journeys.page_paths(export_events(spark, root))


def search_terms(spark: SparkSession, root: str) -> DataFrame:
    """What visitors search for, and whether they then view or buy something."""
    raw = export_raw(spark, root).withColumn("search_term", param_value("search_term", "string_value"))
    return journeys.search_terms(export_source.flatten_export(raw, keep=("search_term",)))


def person_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per person, across their cookies and logins."""
    return identity.person_table(export_events(spark, root))


def account_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits of each account across web and mobile app."""
    return journeys.account_visits(product_events(spark, root), read_table(spark, root, "app_events"))


def subscription_history(spark: SparkSession, root: str) -> DataFrame:
    """Each account's subscription over time, as periods without gaps."""
    return retention.subscription_history(product_events(spark, root))


def item_performance(spark: SparkSession, root: str) -> DataFrame:
    """Listings, views, cart additions, purchases and revenue per product."""
    return products.item_performance(export_raw(spark, root))


def purchase_propensity(spark: SparkSession, root: str, as_of: dt.date = PROPENSITY_AS_OF) -> DataFrame:
    """Each recent visitor's chance of buying in the two weeks after ``as_of``."""
    return propensity.purchase_propensity(export_events(spark, root), as_of)


def _discovered_steps(ev: DataFrame) -> list[str]:
    """Step names, most frequent first: one per distinct event type that isn't a marker."""
    return [r["step"] for r in discovery.discover_steps(discovery.event_inventory(ev)).collect()]


def segment_reach_long(spark: SparkSession, root: str) -> DataFrame:
    """Share of sessions reaching each discovered step, per browser, device category and state."""
    ev = export_events(spark, root)
    return segments.reach_by_dimension(ev, _discovered_steps(ev), ("browser", "device_category", "state"))


def dropoff_long(spark: SparkSession, root: str) -> DataFrame:
    """Conversion from each discovered step to the next, per browser, source, device category and state."""
    ev = export_events(spark, root)
    return segments.dropoff_by_dimension(ev, _discovered_steps(ev), ("browser", "traffic_source", "device_category", "state"))


# Nested export: trends -----------------------------------------------------

def quality_trend(spark: SparkSession, root: str) -> DataFrame:
    """The quality gate per week."""
    return trend.quality_trend(export_raw(spark, root))


def health_trend(spark: SparkSession, root: str) -> DataFrame:
    """The tracking health score per week."""
    return trend.health_trend(export_raw(spark, root), roles(spark, root))


def regression_flags(spark: SparkSession, root: str) -> DataFrame:
    """Week-over-week silent tracking regressions."""
    raw, vocab = export_raw(spark, root), roles(spark, root)
    return trend.regression_flags(trend.quality_trend(raw), trend.health_trend(raw, vocab))


def volume_growth(spark: SparkSession, root: str) -> DataFrame:
    """Weekly event volume and its growth."""
    return trend.volume_growth(export_raw(spark, root))


def event_share_breaks(spark: SparkSession, root: str, start: dt.date = export_source.DEFAULT_START,
                       end: dt.date = export_source.DEFAULT_END) -> DataFrame:
    """Events whose share of a day's traffic falls far below their usual share."""
    return trend.event_share_breaks(export_events(spark, root), start, end)


def release_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Events and properties that a release of the mobile app lost, per operating system."""
    return releases.release_regressions(read_table(spark, root, "app_events"))


# Retention ---------------------------------------------------------------

def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly first-touch cookie cohorts and their weekly activity."""
    return retention.cohort_retention(export_raw(spark, root))


def cohort_retention_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention of new cookies by their first traffic source."""
    return retention.cohort_retention_by_source(export_raw(spark, root))


def buyer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Share of users who buy, and of buyers who buy again."""
    return retention.buyer_summary(export_events(spark, root))


def time_to_first_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Days from first touch to first purchase."""
    return retention.time_to_first_purchase(export_raw(spark, root))


def activation_rate(spark: SparkSession, root: str) -> DataFrame:
    """Signed-up users completing the tutorial after signing up."""
    return retention.activation_rate(product_events(spark, root))


def trial_to_paid(spark: SparkSession, root: str) -> DataFrame:
    """Trial users who go on to pay, and how fast."""
    return retention.trial_to_paid(product_events(spark, root))


def churn(spark: SparkSession, root: str) -> DataFrame:
    """Cancellations and inactivity among paying users."""
    return retention.churn(product_events(spark, root))


def cancel_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Cancellations per plan and stated reason, and how long subscribers had been paying."""
    return retention.cancel_reasons(product_events(spark, root))


def saas_user_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Signup, activation, trial and paid funnel of the subscription app, per user."""
    return funnel.user_funnel(product_events(spark, root), funnel.SAAS_STEPS, identity="user_id")


# KPIs --------------------------------------------------------------------

def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily actives, sessions and engagement rate, empty days as zero."""
    return kpi.daily_kpis(export_events(spark, root), roles(spark, root))


def active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly active users per date."""
    return kpi.active_users(export_events(spark, root))


def approx_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly active users per date from sketches."""
    return kpi.approx_active_users(export_events(spark, root))


def _recent_export(spark: SparkSession, root: str, days: int) -> DataFrame:
    raw = export_raw(spark, root).where(export_source.event_day_filter(AS_OF - dt.timedelta(days=days), AS_OF))
    return export_source.flatten_export(raw)


def stickiness(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and average daily actives as a share of monthly actives."""
    return kpi.stickiness(_recent_export(spark, root, 29), AS_OF)


def session_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sum of daily sessions against unique sessions."""
    return kpi.session_totals(export_events(spark, root))


def engagement_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of engaged sessions."""
    return kpi.engagement_rate(export_events(spark, root), roles(spark, root))


def acquisition_split(spark: SparkSession, root: str) -> DataFrame:
    """New against returning sessions from visit markers."""
    return kpi.acquisition_split(export_raw(spark, root), type_col="event_name")


def period_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Week-over-week change of headline metrics."""
    return kpi.period_deltas(_recent_export(spark, root, 13), AS_OF)


def daily_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Range and weekday pattern of the daily series."""
    return kpi.daily_extremes(kpi.daily_kpis(export_events(spark, root), roles(spark, root)))


def kpi_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The headline KPI table with week-over-week deltas."""
    return kpi.kpi_snapshot(_recent_export(spark, root, 36), roles(spark, root), AS_OF)


# Ingestion ----------------------------------------------------------------

def ingest_export_shards(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Window the export, prune shards, validate, flatten and write by event day."""
    from tracklens.session import scratch_path

    out = output or scratch_path(spark, "export_events")
    return export_source.ingest_export_shards(spark, table_path(root, "export_events"), output=out)


def ingest_web_events(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Validate and map the clickstream onto canonical columns, and write it."""
    from tracklens.session import scratch_path

    out = output or scratch_path(spark, "web_events")
    return web_source.ingest_web_events(spark, table_path(root, "web_events"), output=out)


def ingest_product_events(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Load product events without redelivered copies, and write them."""
    from tracklens.session import scratch_path

    out = output or scratch_path(spark, "product_events")
    return product_source.ingest_product_events(spark, table_path(root, "product_events"), output=out)


# Runs and incremental loads ------------------------------------------------

def save_run_results(spark: SparkSession, root: str, store: str | None = None,
                     run_ts: dt.datetime | None = None) -> DataFrame:
    """Save the quality gate and baseline funnel of the clickstream under a run id; return the newest run."""
    from tracklens.session import scratch_path

    store = store or scratch_path(spark, "run_results")
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    web = web_raw(spark, root)
    runs.save_run_results({"quality_gate": quality.quality_gate(web),
                           "baseline_funnel": funnel.baseline_funnel(web, funnel.FLAT_STEPS)}, store, run_ts)
    return runs.latest_run(spark, store)


def append_run_metrics(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS, source: str = "web_events",
                       log_path: str | None = None) -> DataFrame:
    """This run's baseline funnel metrics against those of the previous run.

    They are appended to the log at ``log_path``, which lasts from run to run and continues
    the dataset's ``run_log``. Running the same ``run_ts`` again leaves one copy.
    """
    log_path = log_path or lasting_path(spark, "run_log", root)
    metrics = runs.baseline_metrics(web_raw(spark, root))
    runs.append_run_metrics(spark, log_path, run_ts, source, metrics)
    log = read_table(spark, root, "run_log").unionByName(spark.read.parquet(log_path), allowMissingColumns=True)
    return runs.against_previous(metrics, log, run_ts, source)


def run_history(spark: SparkSession, root: str, log_path: str | None = None, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Numeric history of past runs, each metric with its change since the run before.

    The baseline metrics of this run are appended to the log as `append_run_metrics` does;
    they are not part of the history returned.
    """
    append_run_metrics(spark, root, run_ts, log_path=log_path)
    return runs.run_history(read_table(spark, root, "run_log"))


def incremental_shard_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge every export shard, one run per shard, into a canonical table keyed by event id."""
    from tracklens.session import scratch_path
    from tracklens.sources import merge

    target = target or scratch_path(spark, "merged_events")
    merge.merge_shards(spark, table_path(root, "export_events"), target)
    return merge.merged_events(spark, target)


def flat_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    """The flat-table run, saved per run; returns the index of saved results."""
    from tracklens.plans import reports

    return reports.flat_funnel_report(spark, root)


def export_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    """The nested-export run, saved per run; returns the index of saved results."""
    from tracklens.plans import reports

    return reports.export_funnel_report(spark, root)


def audit_suite_report(spark: SparkSession, root: str) -> DataFrame:
    """The full analysis suite, saved per run; returns the index of saved results."""
    from tracklens.plans import reports

    return reports.audit_suite_report(spark, root)
