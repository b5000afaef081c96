"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each entry of ``QUERIES`` is a complete query over the input tables
registered as views under their own names (``export_events``,
``web_events``, ``product_events``, ``event_roles``, ``run_log``). The test
suite runs them with DuckDB and compares the results with the Spark jobs.
Rounding uses the same half-away-from-zero formula as the library, and
divisions guard against zero with ``NULLIF``.
"""

from __future__ import annotations


def _param(key: str) -> str:
    return f"list_filter(event_params, lambda p: p.key = '{key}')[1]"


# Canonical rows of the nested export (one per input row, no window).
CANONICAL_EXPORT = f"""
ev AS (
  SELECT
    user_pseudo_id || '|' || CAST(event_timestamp AS VARCHAR) || '|' || event_name AS event_id,
    make_timestamp(event_timestamp) AS ts,
    CAST(make_timestamp(event_timestamp) AS DATE) AS event_day,
    event_name AS event_type,
    user_id,
    user_pseudo_id AS pseudo_id,
    coalesce(user_id, user_pseudo_id) AS actor_id,
    user_pseudo_id || ':' || CAST({_param('ga_session_id')}.value.int_value AS VARCHAR) AS session_id,
    {_param('page_location')}.value.string_value AS page,
    device.web_info.browser AS browser,
    traffic_source.source AS traffic_source,
    geo.region AS state,
    geo.country AS country,
    device.category AS device_category,
    platform,
    CAST(len(items) AS INTEGER) AS n_items,
    ecommerce.transaction_id AS transaction_id,
    coalesce(CAST({_param('value')}.value.int_value AS DOUBLE), {_param('value')}.value.float_value,
             {_param('value')}.value.double_value, event_value_in_usd) AS value
  FROM export_events
)"""

WEB_STEPS = ("department", "product", "cart", "purchase")
EXPORT_STEPS = ("view_item", "add_to_cart", "begin_checkout", "add_payment_info", "purchase")


def _round(expr: str, digits: int) -> str:
    scale = 10**digits
    return f"(sign({expr}) * floor(abs({expr}) * {scale} + 0.5) / {scale} + 0.0)"


def _web_sessions(dim: str | None = None) -> str:
    flags = ",\n    ".join(f"MAX(CASE WHEN event_type = '{s}' THEN 1 ELSE 0 END) AS s_{s}" for s in WEB_STEPS)
    seg = ""
    if dim:
        seg = (f"arg_min({dim}, (CASE WHEN {dim} IS NULL THEN 1 ELSE 0 END, created_at, "
               f"CASE WHEN id IS NULL THEN 1 ELSE 0 END, id)) AS segment,\n    ")
    return f"""
sessions AS (
  SELECT session_id, {seg}{flags}
  FROM web_events
  GROUP BY session_id
)"""


def _web_segment_rates(dim: str) -> str:
    rates = ",\n  ".join(f"SUM(s_{s}) / COUNT(*) AS {s}_rate" for s in WEB_STEPS)
    return f"""WITH {_web_sessions(dim)}
SELECT segment, COUNT(*) AS sessions,
  {rates}
FROM sessions GROUP BY segment"""


def _web_dropoff(dim: str) -> str:
    cols = []
    for a, b in zip(WEB_STEPS, WEB_STEPS[1:]):
        r = f"(SUM(s_{b}) / NULLIF(SUM(s_{a}), 0))"
        cols.append(f"{_round('100 * ' + r, 2)} AS {a}_to_{b}_conv_pct")
        cols.append(f"{_round('100 * (1 - ' + r + ')', 2)} AS {a}_to_{b}_drop_pct")
    body = ",\n  ".join(cols)
    return f"""WITH {_web_sessions(dim)}
SELECT segment, COUNT(*) AS sessions,
  {body}
FROM sessions GROUP BY segment"""


def _export_session_steps(steps: tuple[str, ...], key: str = "session_id", where: str = "TRUE") -> str:
    flags = ",\n    ".join(f"MAX(CASE WHEN event_type = '{s}' THEN 1 ELSE 0 END) AS f{i}" for i, s in enumerate(steps))
    return f"""units AS (
  SELECT {key} AS unit, {flags}
  FROM ev WHERE {where} GROUP BY {key}
)"""


def _long_funnel(steps: tuple[str, ...], unit: str) -> str:
    parts = []
    for i, s in enumerate(steps):
        prev = f"SUM(f{i - 1})" if i else "NULL"
        parts.append(f"SELECT {i + 1} AS step_no, '{s}' AS step, CAST(SUM(f{i}) AS BIGINT) AS {unit}, "
                     f"100.0 * SUM(f{i}) / NULLIF(COUNT(*), 0) AS {unit}_pct, "
                     f"100.0 * SUM(f{i}) / NULLIF({prev}, 0) AS step_pct FROM units")
    return "\nUNION ALL\n".join(parts)


QUERIES: dict[str, str] = {
    "event_inventory": f"""
SELECT event_type, COUNT(*) AS n,
  {_round('100.0 * COUNT(*) / SUM(COUNT(*)) OVER ()', 1)} AS pct
FROM web_events GROUP BY event_type""",

    "discover_steps": """
WITH inv AS (SELECT event_type, COUNT(*) AS n FROM web_events WHERE event_type IS NOT NULL GROUP BY event_type),
kept AS (SELECT * FROM inv WHERE event_type NOT IN ('home', 'page_view', 'session_start', 'user_engagement', 'first_visit')),
chosen AS (SELECT * FROM kept UNION ALL SELECT * FROM inv WHERE (SELECT COUNT(*) FROM kept) = 0)
SELECT CAST(row_number() OVER (ORDER BY n DESC, event_type) AS INTEGER) AS step_no, event_type AS step FROM chosen""",

    "quality_gate": """
SELECT COUNT(*) AS total_events,
  COUNT(*) FILTER (WHERE id IS NULL) AS null_id,
  COUNT(*) FILTER (WHERE session_id IS NULL OR session_id = '') AS null_session,
  COUNT(*) FILTER (WHERE user_id IS NULL) AS null_user,
  COUNT(DISTINCT id) AS distinct_ids,
  (COUNT(*) - COUNT(DISTINCT id)) / NULLIF(COUNT(*), 0) AS dup_id_rate
FROM web_events""",

    "session_flags": f"""
WITH {_web_sessions(None)},
b AS (SELECT session_id,
        arg_min(browser, (CASE WHEN browser IS NULL THEN 1 ELSE 0 END, created_at, CASE WHEN id IS NULL THEN 1 ELSE 0 END, id)) AS browser,
        arg_min(traffic_source, (CASE WHEN traffic_source IS NULL THEN 1 ELSE 0 END, created_at, CASE WHEN id IS NULL THEN 1 ELSE 0 END, id)) AS traffic_source
      FROM web_events GROUP BY session_id)
SELECT s.session_id, b.browser, b.traffic_source,
  CAST(s_department AS INTEGER) AS s_department, CAST(s_product AS INTEGER) AS s_product,
  CAST(s_cart AS INTEGER) AS s_cart, CAST(s_purchase AS INTEGER) AS s_purchase
FROM sessions s JOIN b ON s.session_id IS NOT DISTINCT FROM b.session_id""",

    "baseline_funnel": f"""
WITH {_web_sessions(None)}
SELECT COUNT(*) AS total_sessions,
  {", ".join(f"SUM(s_{s}) / NULLIF(COUNT(*), 0) AS {s}_rate" for s in WEB_STEPS)}
FROM sessions""",

    "pair_conversion": f"""
WITH {_web_sessions(None)},
t AS (SELECT SUM(s_department) AS d, SUM(s_product) AS p, SUM(s_cart) AS c, SUM(s_purchase) AS u FROM sessions)
SELECT 'product' AS from_step, 'purchase' AS to_step, u / NULLIF(p, 0) AS conv_rate FROM t
UNION ALL SELECT 'cart', 'purchase', u / NULLIF(c, 0) FROM t
UNION ALL SELECT 'department', 'cart', c / NULLIF(d, 0) FROM t""",

    "segment_browser": _web_segment_rates("browser"),
    "segment_traffic": _web_segment_rates("traffic_source"),
    "segment_state": _web_segment_rates("state") + """
HAVING COUNT(*) >= 100 ORDER BY sessions DESC, segment ASC NULLS LAST LIMIT 15""",
    "dropoff_browser": _web_dropoff("browser"),
    "dropoff_traffic": _web_dropoff("traffic_source"),

    "user_conv_traffic": """
WITH u AS (SELECT traffic_source AS segment, user_id, MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS c
           FROM web_events WHERE user_id IS NOT NULL GROUP BY traffic_source, user_id)
SELECT segment, COUNT(*) AS users, CAST(SUM(c) AS BIGINT) AS converters, SUM(c) / COUNT(*) AS conv_rate
FROM u GROUP BY segment""",

    "discovered_funnel_by_source": """
WITH w AS (SELECT * FROM web_events WHERE CAST(created_at AS DATE) BETWEEN DATE '2025-09-01' AND DATE '2025-11-30'),
inv AS (SELECT event_type, COUNT(*) AS n FROM w WHERE event_type IS NOT NULL GROUP BY event_type),
kept AS (SELECT * FROM inv WHERE event_type NOT IN ('home', 'page_view', 'session_start', 'user_engagement', 'first_visit')),
chosen AS (SELECT * FROM kept UNION ALL SELECT * FROM inv WHERE (SELECT COUNT(*) FROM kept) = 0),
steps AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, event_type) AS INTEGER) AS step_no, event_type AS step FROM chosen),
sess AS (SELECT session_id,
           arg_min(traffic_source, (CASE WHEN traffic_source IS NULL THEN 1 ELSE 0 END, created_at,
                   CASE WHEN id IS NULL THEN 1 ELSE 0 END, id)) AS segment,
           list(DISTINCT event_type) AS types
         FROM w GROUP BY session_id),
seg AS (SELECT segment, COUNT(*) AS sessions FROM sess GROUP BY segment),
hits AS (SELECT segment, step, COUNT(*) AS n FROM sess, steps WHERE list_contains(types, step) GROUP BY segment, step)
SELECT seg.segment, steps.step_no, steps.step, seg.sessions, coalesce(h.n, 0) / seg.sessions AS reach_rate
FROM seg CROSS JOIN steps
LEFT JOIN hits h ON h.segment IS NOT DISTINCT FROM seg.segment AND h.step = steps.step""",

    "event_profile": f"""
WITH {CANONICAL_EXPORT}
SELECT event_type, COUNT(*) AS n, COUNT(DISTINCT actor_id) AS users, COUNT(DISTINCT page) AS pages
FROM ev GROUP BY event_type""",

    "event_page_map": f"""
WITH {CANONICAL_EXPORT}
SELECT event_type, page, COUNT(*) AS n, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY event_type) AS share_rate
FROM ev GROUP BY event_type, page""",

    "assign_roles": f"""
WITH {CANONICAL_EXPORT}
SELECT e.event_type, e.n, coalesce(r.role, 'unmapped') AS role
FROM (SELECT event_type, COUNT(*) AS n FROM ev GROUP BY event_type) e
LEFT JOIN event_roles r ON r.event_name = e.event_type""",

    "classify_events": f"""
WITH {CANONICAL_EXPORT}
SELECT e.event_type, e.n, coalesce(r.class, 'unknown') AS class, e.n < 0.001 * SUM(e.n) OVER () AS near_dead
FROM (SELECT event_type, COUNT(*) AS n FROM ev GROUP BY event_type) e
LEFT JOIN event_roles r ON r.event_name = e.event_type""",

    "infer_property_type": """
WITH m AS (SELECT DISTINCT r.role, r.property_type FROM (SELECT DISTINCT event_name FROM export_events) o
           JOIN event_roles r ON r.event_name = o.event_name),
c AS (SELECT COUNT(DISTINCT role) FILTER (WHERE property_type = 'ecommerce') AS e,
             COUNT(DISTINCT role) FILTER (WHERE property_type = 'saas') AS s FROM m)
SELECT CASE WHEN e = 0 AND s = 0 THEN 'unknown' WHEN e > s THEN 'ecommerce' WHEN e < s THEN 'saas' ELSE 'ecommerce' END
         AS property_type, e AS ecommerce_roles, s AS saas_roles, TRUE AS inferred
FROM c""",

    "missing_events": """
WITH m AS (SELECT DISTINCT r.role, r.property_type FROM (SELECT DISTINCT event_name FROM export_events) o
           JOIN event_roles r ON r.event_name = o.event_name),
c AS (SELECT COUNT(DISTINCT role) FILTER (WHERE property_type = 'ecommerce') AS e,
             COUNT(DISTINCT role) FILTER (WHERE property_type = 'saas') AS s FROM m),
t AS (SELECT CASE WHEN e = 0 AND s = 0 THEN 'unknown' WHEN e > s THEN 'ecommerce' WHEN e < s THEN 'saas'
                  ELSE 'ecommerce' END AS pt FROM c)
SELECT r.event_name AS event_type, r.role, r.stage FROM event_roles r, t
WHERE r.property_type = t.pt AND r.event_name NOT IN (SELECT DISTINCT event_name FROM export_events)""",

    "session_param_extract": f"""
SELECT event_timestamp, user_pseudo_id, event_name,
  {_param('ga_session_id')}.value.int_value AS ga_session_id,
  {_param('page_location')}.value.string_value AS page_location
FROM export_events""",

    "purchase_values": f"""
WITH p AS (SELECT event_timestamp, user_pseudo_id, {_param('transaction_id')}.value.string_value AS transaction_id,
                  {_param('value')}.value AS v, event_value_in_usd AS usd
           FROM export_events WHERE event_name = 'purchase')
SELECT event_timestamp, user_pseudo_id, transaction_id,
  coalesce(CAST(v.int_value AS DOUBLE), v.float_value, v.double_value, usd) AS value,
  CASE WHEN v.int_value IS NOT NULL THEN 'int' WHEN v.float_value IS NOT NULL THEN 'float'
       WHEN v.double_value IS NOT NULL THEN 'double' WHEN usd IS NOT NULL THEN 'usd' END AS value_source
FROM p""",

    "top_events": """
SELECT event_name AS event_type, COUNT(*) AS n FROM export_events GROUP BY event_name
ORDER BY n DESC, event_type LIMIT 10""",

    "top_pages": f"""
WITH {CANONICAL_EXPORT}
SELECT page, COUNT(*) AS n FROM ev WHERE page IS NOT NULL GROUP BY page ORDER BY n DESC, page LIMIT 10""",

    "key_value_coverage": f"""
WITH k AS (SELECT event_name, len(list_filter(event_params, lambda p: p.key = 'transaction_id')) > 0 AS has_key,
                  {_param('transaction_id')}.value.string_value AS v FROM export_events)
SELECT event_name AS event_type, COUNT(*) AS n,
  COUNT(*) FILTER (WHERE has_key) / COUNT(*) AS key_rate,
  COUNT(*) FILTER (WHERE v IS NOT NULL) / COUNT(*) AS value_rate,
  COUNT(*) FILTER (WHERE has_key AND v IS NULL) AS key_without_value
FROM k GROUP BY event_name""",

    "placeholder_check": """
SELECT event_name AS event_type, COUNT(ecommerce.transaction_id) AS non_null,
  COUNT(DISTINCT ecommerce.transaction_id) AS distinct_values,
  COUNT(DISTINCT ecommerce.transaction_id) = 1 AND COUNT(ecommerce.transaction_id) > 1 AS is_placeholder
FROM export_events GROUP BY event_name""",

    "item_cardinality": """
SELECT event_name AS event_type, COUNT(*) AS events_with_items, AVG(len(items)) AS avg_items,
  CAST(MAX(len(items)) AS INTEGER) AS max_items
FROM export_events WHERE len(items) > 0 GROUP BY event_name""",

    "volume_ratio_check": """
WITH t AS (SELECT COUNT(*) FILTER (WHERE r.role = 'item select') AS n, COUNT(*) FILTER (WHERE r.role = 'product view') AS v
           FROM export_events e LEFT JOIN event_roles r ON r.event_name = e.event_name)
SELECT n, v AS versus_n, n / NULLIF(v, 0) AS ratio,
  CASE WHEN v = 0 THEN 'NOTE' WHEN n / v >= 0.10 THEN 'PASS' ELSE 'FAIL' END AS result FROM t""",

    "acquisition_split": """
WITH t AS (SELECT COUNT(*) FILTER (WHERE event_name = 'first_visit') AS nv,
                  COUNT(*) FILTER (WHERE event_name = 'session_start') AS st FROM export_events)
SELECT nv AS new_sessions, st - nv AS returning_sessions, 100.0 * nv / NULLIF(st, 0) AS new_pct FROM t""",

    "session_integrity": f"""
WITH {CANONICAL_EXPORT},
s AS (SELECT session_id, COUNT(*) AS n FROM ev WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT COUNT(*) AS sessions,
  COUNT(*) FILTER (WHERE n = 1) / NULLIF(COUNT(*), 0) AS single_event_rate,
  COUNT(*) FILTER (WHERE n > 100) / NULLIF(COUNT(*), 0) AS over_100_rate,
  MAX(n) AS max_events,
  COUNT(*) FILTER (WHERE n = 1) / NULLIF(COUNT(*), 0) <= 0.10
    AND COUNT(*) FILTER (WHERE n > 100) / NULLIF(COUNT(*), 0) <= 0.05 AS passed
FROM s""",

    "session_totals": f"""
WITH {CANONICAL_EXPORT}
SELECT COUNT(DISTINCT (session_id, event_day)) AS daily_sum, COUNT(DISTINCT session_id) AS unique_sessions,
  COUNT(DISTINCT (session_id, event_day)) - COUNT(DISTINCT session_id) AS overcount
FROM ev WHERE session_id IS NOT NULL""",

    "funnel_steps": f"""
WITH {CANONICAL_EXPORT},
{_export_session_steps(EXPORT_STEPS)}
{_long_funnel(EXPORT_STEPS, 'sessions')}""",

    "user_funnel": f"""
WITH {CANONICAL_EXPORT},
{_export_session_steps(EXPORT_STEPS, 'actor_id', 'actor_id IS NOT NULL')}
{_long_funnel(EXPORT_STEPS, 'users')}""",

    "engagement_rate": f"""
WITH {CANONICAL_EXPORT},
s AS (SELECT session_id, bool_or(event_type IN (SELECT event_name FROM event_roles WHERE role = 'engagement')) AS e
      FROM ev WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT COUNT(*) AS sessions, COUNT(*) FILTER (WHERE e) AS engaged_sessions,
  COUNT(*) FILTER (WHERE e) / NULLIF(COUNT(*), 0) AS engagement_rate FROM s""",

    "buyer_summary": f"""
WITH {CANONICAL_EXPORT},
u AS (SELECT actor_id, COUNT(DISTINCT CASE WHEN event_type = 'purchase' THEN event_id END) AS p
      FROM ev WHERE actor_id IS NOT NULL GROUP BY actor_id)
SELECT COUNT(*) AS users, COUNT(*) FILTER (WHERE p >= 1) AS buyers,
  COUNT(*) FILTER (WHERE p >= 1) / NULLIF(COUNT(*), 0) AS buyer_rate,
  COUNT(*) FILTER (WHERE p >= 2) AS repeat_buyers,
  COUNT(*) FILTER (WHERE p >= 2) / NULLIF(COUNT(*) FILTER (WHERE p >= 1), 0) AS repeat_rate FROM u""",

    "time_to_first_purchase": """
WITH c AS (SELECT user_pseudo_id, coalesce(MIN(user_first_touch_timestamp), MIN(event_timestamp)) AS s,
                  MIN(CASE WHEN event_name = 'purchase' THEN event_timestamp END) AS e
           FROM export_events WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id),
d AS (SELECT (e - s) / 86400000000.0 AS days FROM c WHERE e IS NOT NULL)
SELECT COUNT(*) AS buyers, median(days) AS median_days, AVG(days) AS avg_days FROM d""",

    "orphan_events": f"""
WITH {CANONICAL_EXPORT},
st AS (SELECT DISTINCT session_id FROM ev WHERE event_type = 'session_start' AND session_id IS NOT NULL)
SELECT event_type, COUNT(*) FILTER (WHERE session_id IS NULL) AS no_session,
  COUNT(*) FILTER (WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM st)) AS no_start
FROM ev GROUP BY event_type""",

    "column_completeness": f"""
WITH {CANONICAL_EXPORT}
SELECT c AS "column", nulls, 1 - nulls / NULLIF(rows, 0) AS populated_rate FROM (
  SELECT COUNT(*) AS rows,
    COUNT(*) FILTER (WHERE browser IS NULL) AS browser, COUNT(*) FILTER (WHERE traffic_source IS NULL) AS traffic_source,
    COUNT(*) FILTER (WHERE state IS NULL) AS state, COUNT(*) FILTER (WHERE country IS NULL) AS country,
    COUNT(*) FILTER (WHERE device_category IS NULL) AS device_category,
    COUNT(*) FILTER (WHERE platform IS NULL) AS platform, COUNT(*) FILTER (WHERE page IS NULL) AS page,
    COUNT(*) FILTER (WHERE user_id IS NULL) AS user_id FROM ev
) UNPIVOT (nulls FOR c IN (browser, traffic_source, state, country, device_category, platform, page, user_id))""",

    "transaction_duplicates": f"""
WITH p AS (SELECT {_param('transaction_id')}.value.string_value AS tid, user_pseudo_id, event_timestamp
           FROM export_events WHERE event_name = 'purchase')
SELECT tid AS transaction_id, COUNT(*) AS events, COUNT(DISTINCT (user_pseudo_id, event_timestamp)) AS distinct_events,
  COUNT(DISTINCT user_pseudo_id) AS cookies
FROM p WHERE tid IS NOT NULL GROUP BY tid HAVING COUNT(*) >= 2""",

    "active_users": f"""
WITH {CANONICAL_EXPORT},
cal AS (SELECT CAST(unnest(generate_series(MIN(event_day), MAX(event_day), INTERVAL 1 DAY)) AS DATE) AS as_of FROM ev),
ud AS (SELECT DISTINCT actor_id, event_day FROM ev WHERE actor_id IS NOT NULL)
SELECT as_of,
  COUNT(DISTINCT actor_id) FILTER (WHERE event_day = as_of) AS dau,
  COUNT(DISTINCT actor_id) FILTER (WHERE event_day > as_of - 7) AS wau,
  COUNT(DISTINCT actor_id) AS mau
FROM cal LEFT JOIN ud ON ud.event_day BETWEEN cal.as_of - 29 AND cal.as_of
GROUP BY as_of""",

    "daily_kpis": f"""
WITH {CANONICAL_EXPORT},
cal AS (SELECT CAST(unnest(generate_series(MIN(event_day), MAX(event_day), INTERVAL 1 DAY)) AS DATE) AS event_day FROM ev),
t AS (SELECT ev.*, event_type IN (SELECT event_name FROM event_roles WHERE role = 'engagement') AS eng FROM ev),
d AS (SELECT event_day, COUNT(DISTINCT actor_id) AS dau, COUNT(DISTINCT session_id) AS sessions,
             COUNT(DISTINCT CASE WHEN eng THEN session_id END) AS engaged FROM t GROUP BY event_day)
SELECT cal.event_day, coalesce(d.dau, 0) AS dau, coalesce(d.sessions, 0) AS sessions,
  d.engaged / NULLIF(coalesce(d.sessions, 0), 0) AS engagement_rate
FROM cal LEFT JOIN d ON d.event_day = cal.event_day""",

    "stickiness": f"""
WITH {CANONICAL_EXPORT},
m AS (SELECT DISTINCT actor_id, event_day FROM ev
      WHERE actor_id IS NOT NULL AND event_day BETWEEN DATE '2025-11-30' - 29 AND DATE '2025-11-30'),
t AS (SELECT COUNT(DISTINCT actor_id) AS mau,
             COUNT(DISTINCT actor_id) FILTER (WHERE event_day >= DATE '2025-11-30' - 6) AS wau,
             COUNT(*) / 30.0 AS avg_dau FROM m)
SELECT avg_dau, wau, mau, 100.0 * wau / NULLIF(mau, 0) AS wau_mau_pct, 100.0 * avg_dau / NULLIF(mau, 0) AS dau_mau_pct
FROM t""",

    "activation_rate": """
WITH d AS (SELECT DISTINCT * FROM (SELECT * FROM product_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at NULLS FIRST, created_at NULLS FIRST, event_type NULLS FIRST, user_id NULLS FIRST) = 1)),
u AS (SELECT user_id, MIN(CASE WHEN event_type = 'signed_up' THEN created_at END) AS s,
             MAX(CASE WHEN event_type = 'completed_tutorial' THEN created_at END) AS a
      FROM d WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT COUNT(*) AS signups, COUNT(*) FILTER (WHERE a >= s) AS activated,
  COUNT(*) FILTER (WHERE a >= s) / NULLIF(COUNT(*), 0) AS activation_rate
FROM u WHERE s IS NOT NULL""",

    "trial_to_paid": """
WITH t AS (SELECT user_id, MIN(created_at) AS tr FROM (SELECT * FROM product_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at NULLS FIRST, created_at NULLS FIRST, event_type NULLS FIRST, user_id NULLS FIRST) = 1)
           WHERE user_id IS NOT NULL AND event_type = 'started_trial' GROUP BY user_id),
n AS (SELECT t.user_id, t.tr, MIN(p.created_at) AS paid FROM t LEFT JOIN (SELECT * FROM product_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at NULLS FIRST, created_at NULLS FIRST, event_type NULLS FIRST, user_id NULLS FIRST) = 1) p
        ON p.user_id = t.user_id AND p.event_type = 'subscribed' AND p.created_at >= t.tr GROUP BY t.user_id, t.tr)
SELECT COUNT(*) AS trials, COUNT(paid) AS converted, COUNT(paid) / NULLIF(COUNT(*), 0) AS conv_rate,
  median(epoch_us(paid) - epoch_us(tr)) / 86400000000.0 AS median_days FROM n""",

    "churn": """
WITH e AS (SELECT MAX(created_at) AS m, COUNT(*) FILTER (WHERE event_type = 'cancelled_subscription') > 0 AS tracked
           FROM (SELECT * FROM product_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at NULLS FIRST, created_at NULLS FIRST, event_type NULLS FIRST, user_id NULLS FIRST) = 1)),
u AS (SELECT user_id, MIN(CASE WHEN event_type = 'subscribed' THEN created_at END) AS paid,
             MAX(CASE WHEN event_type = 'cancelled_subscription' THEN created_at END) AS cancel, MAX(created_at) AS last
      FROM (SELECT * FROM product_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at NULLS FIRST, created_at NULLS FIRST, event_type NULLS FIRST, user_id NULLS FIRST) = 1) WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT COUNT(*) AS paid_users, COUNT(*) FILTER (WHERE cancel >= paid) AS cancelled,
  CASE WHEN ANY_VALUE(e.tracked) THEN COUNT(*) FILTER (WHERE cancel >= paid) / NULLIF(COUNT(*), 0) END AS cancel_rate,
  COUNT(*) FILTER (WHERE last <= e.m - INTERVAL 14 DAY) AS inactive,
  COUNT(*) FILTER (WHERE last <= e.m - INTERVAL 14 DAY) / NULLIF(COUNT(*), 0) AS inactive_rate,
  coalesce(ANY_VALUE(e.tracked), FALSE) AS tracked
FROM u, e WHERE u.paid IS NOT NULL""",

    "saas_user_funnel": """
WITH units AS (SELECT user_id AS unit,
    MAX(CASE WHEN event_type = 'signed_up' THEN 1 ELSE 0 END) AS f0,
    MAX(CASE WHEN event_type = 'completed_tutorial' THEN 1 ELSE 0 END) AS f1,
    MAX(CASE WHEN event_type = 'started_trial' THEN 1 ELSE 0 END) AS f2,
    MAX(CASE WHEN event_type = 'subscribed' THEN 1 ELSE 0 END) AS f3
  FROM (SELECT * FROM product_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at NULLS FIRST, created_at NULLS FIRST, event_type NULLS FIRST, user_id NULLS FIRST) = 1) WHERE user_id IS NOT NULL GROUP BY user_id)
""" + _long_funnel(("signed_up", "completed_tutorial", "started_trial", "subscribed"), "users"),

    "run_history": """
WITH p AS (SELECT strptime(run_date, '%Y-%m-%d %H:%M:%S') AS run_ts, source, metric,
                  MAX(TRY_CAST(trim(value) AS DOUBLE)) AS value FROM run_log GROUP BY ALL)
SELECT run_ts, source, metric, value,
  value - lag(value) OVER (PARTITION BY source, metric ORDER BY run_ts) AS delta FROM p""",

    "ingest_web_events": """
SELECT CAST(id AS VARCHAR) AS event_id, created_at AS ts, CAST(created_at AS DATE) AS event_day, event_type,
  CAST(user_id AS VARCHAR) AS user_id, CAST(NULL AS VARCHAR) AS pseudo_id, CAST(user_id AS VARCHAR) AS actor_id,
  session_id, uri AS page, browser, traffic_source, state
FROM web_events""",

    "ingest_product_events": """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at NULLS FIRST, created_at NULLS FIRST,
             CAST(created_at AS DATE) NULLS FIRST, event_type NULLS FIRST, user_id NULLS FIRST,
             anonymous_id NULLS FIRST, coalesce(user_id, anonymous_id) NULLS FIRST, session_id NULLS FIRST,
             plan NULLS FIRST, reason NULLS FIRST, amount_usd NULLS FIRST) AS rn FROM product_events)
SELECT id AS event_id, created_at AS ts, received_at, CAST(created_at AS DATE) AS event_day,
  event_type, user_id, anonymous_id AS pseudo_id, coalesce(user_id, anonymous_id) AS actor_id, session_id, plan,
  reason, amount_usd
FROM r WHERE rn = 1""",

    "ingest_export_shards": f"""
WITH {CANONICAL_EXPORT.replace('FROM export_events', "FROM export_events WHERE event_date BETWEEN '20250901' AND '20251130'")}
SELECT * FROM ev WHERE event_day BETWEEN DATE '2025-09-01' AND DATE '2025-11-30'""",

    "param_map": """
WITH r AS (SELECT event_name, event_params, list_distinct([p.key FOR p IN event_params]) AS keys FROM export_events),
k AS (SELECT event_name, unnest(keys) AS key, event_params FROM r),
f AS (SELECT event_name, key, list_filter(event_params, lambda p: p.key = key)[1].value AS v FROM k),
tot AS (SELECT event_name, COUNT(*) AS n FROM export_events GROUP BY event_name)
SELECT f.event_name AS event_type, f.key, COUNT(*) AS n_events, COUNT(*) / ANY_VALUE(tot.n) AS coverage_rate,
  COUNT(*) FILTER (WHERE v.string_value IS NOT NULL) AS n_string, COUNT(*) FILTER (WHERE v.int_value IS NOT NULL) AS n_int,
  COUNT(*) FILTER (WHERE v.float_value IS NOT NULL) AS n_float, COUNT(*) FILTER (WHERE v.double_value IS NOT NULL) AS n_double
FROM f JOIN tot ON tot.event_name = f.event_name WHERE f.key IS NOT NULL GROUP BY f.event_name, f.key""",

    "param_coverage": """
WITH obs AS (SELECT event_name, COUNT(*) AS n FROM export_events GROUP BY event_name),
exp AS (SELECT r.event_name, r.role, unnest(r.expected_params) AS param FROM event_roles r WHERE len(r.expected_params) > 0),
pairs AS (SELECT exp.*, obs.n FROM exp JOIN obs ON obs.event_name = exp.event_name),
hits AS (SELECT p.event_name, p.param, COUNT(e.event_name) AS h FROM pairs p LEFT JOIN export_events e
           ON e.event_name = p.event_name AND (CASE WHEN p.param = 'items' THEN len(e.items) > 0
                ELSE len(list_filter(e.event_params, lambda x: x.key = p.param)) > 0 END)
         GROUP BY p.event_name, p.param)
SELECT p.event_name AS event_type, p.role, p.param, coalesce(h.h, 0) / p.n AS coverage_rate,
  coalesce(h.h, 0) / p.n < 0.95 AS defect
FROM pairs p LEFT JOIN hits h ON h.event_name = p.event_name AND h.param = p.param""",

    "volume_growth": """
WITH w AS (SELECT CAST(date_trunc('week', CAST(make_timestamp(event_timestamp) AS DATE)) AS DATE) AS bucket_start
           FROM export_events
           WHERE CAST(make_timestamp(event_timestamp) AS DATE) BETWEEN DATE '2025-09-01' AND DATE '2025-11-30'),
c AS (SELECT bucket_start, COUNT(*) AS events FROM w
      WHERE bucket_start >= DATE '2025-09-01' AND bucket_start + 6 <= DATE '2025-11-30' GROUP BY bucket_start)
SELECT bucket_start, events,
  100.0 * events / lag(events) OVER (ORDER BY bucket_start) - 100 AS vs_previous_pct,
  100.0 * events / first_value(events) OVER (ORDER BY bucket_start) - 100 AS vs_first_pct
FROM c""",

    "new_vs_returning_funnel": f"""
WITH {CANONICAL_EXPORT},
s AS (SELECT session_id, MAX(CASE WHEN event_type = 'first_visit' THEN 1 ELSE 0 END) AS fv,
        MAX(CASE WHEN event_type = 'view_item' THEN 1 ELSE 0 END) AS a,
        MAX(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS b,
        MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS c FROM ev GROUP BY session_id)
SELECT CASE WHEN session_id IS NOT NULL AND fv = 1 THEN 'new' ELSE 'returning' END AS segment, COUNT(*) AS sessions,
  SUM(a) / COUNT(*) AS view_item_rate, SUM(b) / COUNT(*) AS add_to_cart_rate, SUM(c) / COUNT(*) AS purchase_rate
FROM s GROUP BY 1""",

    "segment_vs_baseline": f"""
WITH {CANONICAL_EXPORT},
s AS (SELECT session_id,
        arg_min(device_category, (CASE WHEN device_category IS NULL THEN 1 ELSE 0 END, ts,
                CASE WHEN event_id IS NULL THEN 1 ELSE 0 END, event_id)) AS segment,
        MAX(CASE WHEN event_type = 'view_item' THEN 1 ELSE 0 END) AS v,
        MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS p FROM ev GROUP BY session_id),
g AS (SELECT segment, COUNT(*) AS sessions, SUM(v) AS v, SUM(p) AS p FROM s GROUP BY segment),
b AS (SELECT 100.0 * SUM(p) / SUM(sessions) AS r, 100.0 * SUM(p) / NULLIF(SUM(v), 0) AS c FROM g)
SELECT segment, sessions, 100.0 * p / sessions AS reach_pct, 100.0 * p / sessions - b.r AS reach_vs_baseline_pp,
  100.0 * p / NULLIF(v, 0) AS conv_pct, 100.0 * p / NULLIF(v, 0) - b.c AS conv_vs_baseline_pp FROM g, b""",

    "weekly_funnel_trend": f"""
WITH {CANONICAL_EXPORT},
s AS (SELECT session_id, CAST(date_trunc('week', MIN(event_day)) AS DATE) AS bucket_start,
        {", ".join(f"MAX(CASE WHEN event_type = '{x}' THEN 1 ELSE 0 END) AS f{i}" for i, x in enumerate(EXPORT_STEPS))}
      FROM ev WHERE session_id IS NOT NULL GROUP BY session_id)
""" + "\nUNION ALL\n".join(
        f"SELECT bucket_start, '{x}' AS step, COUNT(*) AS sessions, 100.0 * SUM(f{i}) / COUNT(*) AS reach_pct "
        f"FROM s GROUP BY bucket_start" for i, x in enumerate(EXPORT_STEPS)),

    "session_shapes": f"""
WITH {CANONICAL_EXPORT},
r AS (SELECT session_id, event_type, row_number() OVER (PARTITION BY session_id ORDER BY ts, event_type) AS rn
      FROM ev WHERE session_id IS NOT NULL),
s AS (SELECT session_id, string_agg(event_type, ' > ' ORDER BY rn) AS shape FROM r WHERE rn <= 5 GROUP BY session_id),
c AS (SELECT shape, COUNT(*) AS sessions FROM s GROUP BY shape)
SELECT shape, sessions, sessions / SUM(sessions) OVER () AS share_rate FROM c
ORDER BY sessions DESC, shape LIMIT 20""",

    "identity_coverage": f"""
WITH {CANONICAL_EXPORT},
s AS (SELECT session_id, COUNT(*) AS n, COUNT(user_id) AS u, bool_or(event_type = 'purchase') AS buy
      FROM ev GROUP BY session_id),
m AS (SELECT r.role, r.property_type FROM (SELECT DISTINCT event_name FROM export_events) o
      JOIN event_roles r ON r.event_name = o.event_name),
c AS (SELECT COUNT(DISTINCT role) FILTER (WHERE property_type = 'ecommerce') AS e,
             COUNT(DISTINCT role) FILTER (WHERE property_type = 'saas') AS s FROM m),
t AS (SELECT CASE WHEN e = 0 AND s = 0 THEN 'unknown' WHEN e > s THEN 'ecommerce' WHEN e < s THEN 'saas'
                  ELSE 'ecommerce' END AS pt FROM c),
a AS (SELECT SUM(u) / NULLIF(SUM(n), 0) AS user_id_rate,
        SUM(u) FILTER (WHERE session_id IS NOT NULL AND buy) / NULLIF(SUM(n) FILTER (WHERE session_id IS NOT NULL AND buy), 0)
          AS buyer_id_rate,
        SUM(u) FILTER (WHERE session_id IS NOT NULL AND NOT buy)
          / NULLIF(SUM(n) FILTER (WHERE session_id IS NOT NULL AND NOT buy), 0) AS non_buyer_id_rate FROM s),
md AS (SELECT a.*, CASE WHEN coalesce(user_id_rate, 0) = 0 THEN 'empty'
                        WHEN buyer_id_rate > 0 AND non_buyer_id_rate = 0 THEN 'buyers_only' ELSE 'present' END AS mode
       FROM a)
SELECT md.*, CASE WHEN mode = 'present' THEN 'ok' WHEN t.pt = 'saas' THEN 'defect' ELSE 'note' END AS severity
FROM md, t""",
}


def _week(expr: str) -> str:
    return f"CAST(date_trunc('week', {expr}) AS DATE)"


_EVENT_DAY = "CAST(make_timestamp(event_timestamp) AS DATE)"
_SESSION = f"user_pseudo_id || ':' || CAST({_param('ga_session_id')}.value.int_value AS VARCHAR)"

_EXPECTED = """exp AS (SELECT event_name, role, unnest(expected_params) AS param FROM event_roles WHERE len(expected_params) > 0)"""

_HIT = ("(CASE WHEN x.param = 'items' THEN len(e.items) > 0 "
        "ELSE len(list_filter(e.event_params, lambda q: q.key = x.param)) > 0 END)")

_WEEKLY_COVERAGE = f"""
w AS (SELECT *, {_week(_EVENT_DAY)} AS wk FROM export_events
      WHERE {_EVENT_DAY} BETWEEN DATE '2025-09-01' AND DATE '2025-11-30'),
{_EXPECTED},
obs AS (SELECT wk, event_name, COUNT(*) AS n FROM w GROUP BY ALL),
x AS (SELECT obs.wk, exp.event_name, exp.param, obs.n FROM exp JOIN obs ON obs.event_name = exp.event_name),
hits AS (SELECT x.wk, x.event_name, x.param, COUNT(e.event_name) AS h FROM x LEFT JOIN w e
           ON e.wk = x.wk AND e.event_name = x.event_name AND {_HIT} GROUP BY ALL),
cov AS (SELECT x.wk, coalesce(hits.h, 0) / x.n AS c FROM x LEFT JOIN hits USING (wk, event_name, param)),
health AS (SELECT wk, COUNT(*) FILTER (WHERE c >= 0.95) AS passed, COUNT(*) AS expected FROM cov GROUP BY wk),
weeks AS (SELECT DISTINCT wk FROM w),
health_weeks AS (SELECT weeks.wk AS bucket_start, coalesce(passed, 0) AS passed, coalesce(expected, 0) AS expected,
                   100.0 * coalesce(passed, 0) / NULLIF(coalesce(expected, 0), 0) AS health_pct
                 FROM weeks LEFT JOIN health USING (wk))"""

_WEEKLY_QUALITY = f"""
qw AS (SELECT *, {_week(_EVENT_DAY)} AS wk FROM export_events
       WHERE {_EVENT_DAY} BETWEEN DATE '2025-09-01' AND DATE '2025-11-30'),
qd AS (SELECT wk, COUNT(*) AS d FROM (SELECT DISTINCT * FROM qw) GROUP BY wk),
quality AS (SELECT qw.wk AS bucket_start, COUNT(*) AS events, COUNT(*) - ANY_VALUE(qd.d) AS dups,
        COUNT(*) FILTER (WHERE user_pseudo_id IS NULL) AS null_pseudo,
        COUNT(*) FILTER (WHERE {_SESSION} IS NULL) AS null_session,
        COUNT(*) FILTER (WHERE len(event_params) = 0) AS zero_param,
        COUNT(DISTINCT event_name) AS event_types,
        qw.wk < DATE '2025-09-01' OR qw.wk + 6 > DATE '2025-11-30' AS partial
      FROM qw JOIN qd ON qd.wk = qw.wk GROUP BY qw.wk)"""

_EXPORT_SESSIONS_DIMS = f"""
s AS (SELECT session_id,
        {", ".join(f"arg_min({d}, (CASE WHEN {d} IS NULL THEN 1 ELSE 0 END, ts, CASE WHEN event_id IS NULL THEN 1 ELSE 0 END, event_id)) AS {d}" for d in ("device_category", "traffic_source", "country", "platform"))},
        {", ".join(f"MAX(CASE WHEN event_type = '{x}' THEN 1 ELSE 0 END) AS f{i}" for i, x in enumerate(EXPORT_STEPS))}
      FROM ev GROUP BY session_id)"""

_SOURCE_SEGMENTS = f"""
ss AS (SELECT session_id,
         arg_min(traffic_source, (CASE WHEN traffic_source IS NULL THEN 1 ELSE 0 END, ts,
                 CASE WHEN event_id IS NULL THEN 1 ELSE 0 END, event_id)) AS segment,
         MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS p
       FROM ev GROUP BY session_id),
hosts AS (SELECT DISTINCT lower(regexp_extract(page, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*@)?([^/?#:]*)', 2)) AS host
          FROM ev WHERE page IS NOT NULL),
seg AS (SELECT segment, COUNT(*) AS sessions, SUM(p) AS reached FROM ss GROUP BY segment),
art AS (SELECT seg.*, CASE WHEN segment IS NULL OR segment = '(not set)' THEN 'not_set'
                          WHEN segment = '(data deleted)' THEN 'deleted' WHEN segment = '<Other>' THEN 'other'
                          WHEN lower(segment) IN (SELECT host FROM hosts WHERE host <> '') THEN 'self_referral'
                          ELSE 'none' END AS artifact_kind FROM seg)"""

QUERIES.update({
    "cohort_retention": f"""
WITH c AS (SELECT user_pseudo_id, coalesce(MIN(user_first_touch_timestamp), MIN(event_timestamp)) AS ft
           FROM export_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1),
co AS (SELECT user_pseudo_id, {_week('CAST(make_timestamp(ft) AS DATE)')} AS cohort FROM c),
co2 AS (SELECT * FROM co WHERE cohort >= DATE '2025-09-01'),
w AS (SELECT DISTINCT user_pseudo_id, {_week(_EVENT_DAY)} AS week FROM export_events WHERE user_pseudo_id IS NOT NULL),
sizes AS (SELECT cohort, COUNT(*) AS size FROM co2 GROUP BY cohort),
grid AS (SELECT cohort, size, unnest(range(0, 13)) AS period FROM sizes),
act AS (SELECT co2.cohort, (w.week - co2.cohort) // 7 AS period, COUNT(*) AS a FROM co2 JOIN w USING (user_pseudo_id)
        GROUP BY 1, 2)
SELECT g.cohort, g.size, CAST(g.period AS INTEGER) AS period,
  CASE WHEN g.cohort + CAST(7 * g.period AS INTEGER) <= DATE '2025-11-30' THEN coalesce(act.a, 0) END AS active,
  CASE WHEN g.cohort + CAST(7 * g.period AS INTEGER) <= DATE '2025-11-30' THEN 100.0 * coalesce(act.a, 0) / g.size END
    AS retention_pct
FROM grid g LEFT JOIN act ON act.cohort = g.cohort AND act.period = g.period""",

    "cohort_retention_by_source": f"""
WITH c AS (SELECT user_pseudo_id, coalesce(MIN(user_first_touch_timestamp), MIN(event_timestamp)) AS ft,
             arg_min_null(traffic_source.source, (event_timestamp, CASE WHEN traffic_source.source IS NULL THEN 1 ELSE 0 END,
                          traffic_source.source)) AS segment
           FROM export_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1),
co AS (SELECT user_pseudo_id, segment, {_week('CAST(make_timestamp(ft) AS DATE)')} AS cohort FROM c),
co2 AS (SELECT * FROM co WHERE cohort >= DATE '2025-09-01'),
w AS (SELECT DISTINCT user_pseudo_id, {_week(_EVENT_DAY)} AS week FROM export_events WHERE user_pseudo_id IS NOT NULL),
grid AS (SELECT co2.*, unnest(range(0, 5)) AS period FROM co2),
el AS (SELECT * FROM grid WHERE cohort + CAST(7 * period AS INTEGER) <= DATE '2025-11-30'),
m AS (SELECT el.segment, el.period, COUNT(*) AS eligible, COUNT(w.week) AS active FROM el LEFT JOIN w
        ON w.user_pseudo_id = el.user_pseudo_id AND w.week = el.cohort + CAST(7 * el.period AS INTEGER)
      GROUP BY el.segment, el.period),
segs AS (SELECT DISTINCT segment FROM co2),
full_grid AS (SELECT segment, unnest(range(0, 5)) AS period FROM segs)
SELECT f.segment, CAST(f.period AS INTEGER) AS period, coalesce(m.eligible, 0) AS eligible, coalesce(m.active, 0) AS active,
  100.0 * coalesce(m.active, 0) / NULLIF(coalesce(m.eligible, 0), 0) AS retention_pct
FROM full_grid f LEFT JOIN m ON m.segment IS NOT DISTINCT FROM f.segment AND m.period = f.period""",

    "revenue_by_source": f"""
WITH p AS (SELECT event_timestamp, user_pseudo_id, {_param('transaction_id')}.value.string_value AS tid,
                  coalesce(CAST({_param('value')}.value.int_value AS DOUBLE), {_param('value')}.value.float_value,
                           {_param('value')}.value.double_value, event_value_in_usd) AS value,
                  traffic_source.source AS source
           FROM export_events WHERE event_name = 'purchase'),
o AS (SELECT MAX(value) AS value,
        arg_min_null(source, (event_timestamp, CASE WHEN source IS NULL THEN 1 ELSE 0 END, source, user_pseudo_id)) AS source,
        arg_min_null(user_pseudo_id, (event_timestamp, CASE WHEN source IS NULL THEN 1 ELSE 0 END, source, user_pseudo_id))
          AS user_pseudo_id
      FROM p WHERE tid IS NOT NULL GROUP BY tid
      UNION ALL SELECT value, source, user_pseudo_id FROM p WHERE tid IS NULL)
SELECT source AS segment, COUNT(*) AS orders, COUNT(DISTINCT user_pseudo_id) AS buyers,
  coalesce(SUM(value), 0.0) AS revenue, COUNT(value) AS valued_orders FROM o GROUP BY source""",

    "quality_checks": f"""
WITH {CANONICAL_EXPORT},
t AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE user_pseudo_id IS NULL) AS nc,
             COUNT(*) FILTER (WHERE {_SESSION} IS NULL) AS ns,
             COUNT(*) FILTER (WHERE len(event_params) = 0) AS zp, COUNT(*) FILTER (WHERE user_id IS NULL) AS nu
      FROM export_events),
d AS (SELECT COUNT(*) AS d FROM (SELECT DISTINCT * FROM export_events)),
s AS (SELECT session_id, COUNT(*) AS k FROM ev WHERE session_id IS NOT NULL GROUP BY session_id),
si AS (SELECT COUNT(*) AS sessions, COUNT(*) FILTER (WHERE k = 1) AS single, COUNT(*) FILTER (WHERE k > 100) AS long FROM s),
rows AS (
  SELECT 'duplicate_rows' AS "check", t.n - d.d AS numerator, t.n AS denominator, 'FAIL' AS bad FROM t, d
  UNION ALL SELECT 'null_cookie', nc, n, 'FAIL' FROM t
  UNION ALL SELECT 'null_session', ns, n, 'FAIL' FROM t
  UNION ALL SELECT 'zero_param', zp, n, 'FAIL' FROM t
  UNION ALL SELECT 'empty_user_id', nu, n, 'NOTE' FROM t)
SELECT "check", numerator, denominator, numerator / NULLIF(denominator, 0) AS rate,
  CASE WHEN numerator / NULLIF(denominator, 0) > 0 THEN bad ELSE 'PASS' END AS result FROM rows
UNION ALL
SELECT 'session_integrity', single, sessions, single / NULLIF(sessions, 0),
  CASE WHEN single / NULLIF(sessions, 0) <= 0.10 AND long / NULLIF(sessions, 0) <= 0.05 THEN 'PASS' ELSE 'FAIL' END FROM si""",

    "quality_trend": f"""
WITH {_WEEKLY_QUALITY.strip()}
SELECT * FROM quality""",

    "health_score": f"""
WITH {_EXPECTED},
obs AS (SELECT event_name, COUNT(*) AS n FROM export_events GROUP BY event_name),
x AS (SELECT exp.event_name, exp.param, obs.n FROM exp JOIN obs ON obs.event_name = exp.event_name),
hits AS (SELECT x.event_name, x.param, COUNT(e.event_name) AS h FROM x LEFT JOIN export_events e
           ON e.event_name = x.event_name AND {_HIT} GROUP BY ALL),
cov AS (SELECT coalesce(hits.h, 0) / x.n AS c FROM x LEFT JOIN hits USING (event_name, param))
SELECT COUNT(*) FILTER (WHERE c >= 0.95) AS passed, COUNT(*) AS expected,
  100.0 * COUNT(*) FILTER (WHERE c >= 0.95) / NULLIF(COUNT(*), 0) AS health_pct FROM cov""",

    "health_trend": f"""
WITH {_WEEKLY_COVERAGE.strip()}
SELECT * FROM health_weeks""",

    "regression_flags": f"""
WITH {_WEEKLY_COVERAGE.strip()},
{_WEEKLY_QUALITY.strip()},
m AS (SELECT q.bucket_start, h.health_pct, 100.0 * q.dups / q.events AS dup_rate,
             100.0 * q.null_session / q.events AS null_session_rate, 100.0 * q.zero_param / q.events AS zero_param_rate
      FROM quality q JOIN health_weeks h ON h.bucket_start = q.bucket_start),
l AS (SELECT bucket_start, metric, current FROM m
      UNPIVOT INCLUDE NULLS (current FOR metric IN (health_pct, dup_rate, null_session_rate, zero_param_rate))),
p AS (SELECT *, lag(current) OVER (PARTITION BY metric ORDER BY bucket_start) AS previous,
             row_number() OVER (PARTITION BY metric ORDER BY bucket_start) AS rn FROM l)
SELECT bucket_start, metric, previous, current,
  coalesce(CASE WHEN metric = 'health_pct' THEN current - previous <= -5 ELSE current - previous >= 1 END, FALSE) AS flagged
FROM p WHERE rn > 1""",

    "segment_matrix": f"""
WITH {CANONICAL_EXPORT},
{_EXPORT_SESSIONS_DIMS.strip()},
l AS (SELECT 'device_category' AS dim, device_category AS segment, * EXCLUDE (device_category, traffic_source, country, platform) FROM s
      UNION ALL SELECT 'traffic_source', traffic_source, * EXCLUDE (device_category, traffic_source, country, platform) FROM s
      UNION ALL SELECT 'country', country, * EXCLUDE (device_category, traffic_source, country, platform) FROM s
      UNION ALL SELECT 'platform', platform, * EXCLUDE (device_category, traffic_source, country, platform) FROM s),
g AS (SELECT dim, segment, COUNT(*) AS sessions, {", ".join(f"SUM(f{i}) AS f{i}" for i in range(5))} FROM l GROUP BY dim, segment),
r AS (SELECT *, row_number() OVER (PARTITION BY dim ORDER BY sessions DESC, segment ASC NULLS LAST) AS rk FROM g),
k AS (SELECT * FROM r WHERE dim <> 'country' OR rk <= 12)
""" + "\nUNION ALL\n".join(f"SELECT dim, segment, '{x}' AS step, sessions, 100.0 * f{i} / sessions AS reach_pct FROM k"
                           for i, x in enumerate(EXPORT_STEPS)),

    "new_vs_returning_lift": f"""
WITH {CANONICAL_EXPORT},
cls AS (SELECT session_id, CASE WHEN session_id IS NOT NULL AND bool_or(event_type = 'first_visit') THEN 'new'
                              ELSE 'returning' END AS segment FROM ev GROUP BY session_id),
u AS (SELECT cls.segment, ev.actor_id, MAX(CASE WHEN ev.event_type = 'purchase' THEN 1 ELSE 0 END) AS c
      FROM ev JOIN cls ON cls.session_id IS NOT DISTINCT FROM ev.session_id
      WHERE ev.actor_id IS NOT NULL GROUP BY cls.segment, ev.actor_id),
g AS (SELECT segment, COUNT(*) AS users, SUM(c) AS converters, SUM(c) / COUNT(*) AS conv_rate FROM u GROUP BY segment),
n AS (SELECT MAX(conv_rate) FILTER (WHERE segment = 'new') AS nc FROM g)
SELECT segment, users, converters, conv_rate,
  CASE WHEN segment = 'new' THEN CASE WHEN nc IS NOT NULL AND nc <> 0 THEN 1.0 END ELSE conv_rate / NULLIF(nc, 0) END AS lift
FROM g, n""",

    "attribution_artifacts": f"""
WITH {CANONICAL_EXPORT},
{_SOURCE_SEGMENTS.strip()}
SELECT segment, sessions, reached / sessions AS conv_rate, artifact_kind FROM art""",

    "segment_verdict": f"""
WITH {CANONICAL_EXPORT},
{_SOURCE_SEGMENTS.strip()},
b AS (SELECT 100.0 * SUM(reached) / SUM(sessions) AS base FROM art),
r AS (SELECT segment, 100.0 * reached / sessions AS reach FROM art WHERE artifact_kind = 'none' AND sessions >= 100),
best AS (SELECT segment, reach FROM r ORDER BY reach DESC, segment LIMIT 1),
worst AS (SELECT segment, reach FROM r ORDER BY reach ASC, segment LIMIT 1),
dev AS (SELECT MAX(abs(r.reach - b.base)) AS d FROM r, b)
SELECT (SELECT segment FROM best) AS best, (SELECT segment FROM worst) AS worst,
  (SELECT reach FROM best) - (SELECT reach FROM worst) AS spread_pp, dev.d AS max_abs_dev_pp, dev.d <= 2 AS is_flat
FROM dev""",

    "biggest_leak": f"""
WITH {CANONICAL_EXPORT},
{_export_session_steps(("view_item", "add_to_cart", "begin_checkout", "purchase"))},
t AS (SELECT SUM(f0) AS a, SUM(f1) AS b, SUM(f2) AS c, SUM(f3) AS d FROM units),
p AS (SELECT 0 AS i, 'view_item' AS from_step, 'add_to_cart' AS to_step, a AS x, b AS y FROM t
      UNION ALL SELECT 1, 'add_to_cart', 'begin_checkout', b, c FROM t
      UNION ALL SELECT 2, 'begin_checkout', 'purchase', c, d FROM t)
SELECT from_step, to_step, 100.0 * y / x AS conv_pct, CAST(x - y AS BIGINT) AS lost_sessions FROM p WHERE x > 0
ORDER BY conv_pct, i LIMIT 1""",

    "step_through_flags": f"""
WITH {CANONICAL_EXPORT},
{_export_session_steps(EXPORT_STEPS)},
f AS ({_long_funnel(EXPORT_STEPS, 'sessions')})
SELECT step, step_pct, coalesce(step_pct > 90, FALSE) AS suspect, coalesce(step_pct > 100, FALSE) AS exceeds_previous FROM f""",

    "period_deltas": f"""
WITH {CANONICAL_EXPORT},
sc AS (SELECT * FROM ev WHERE event_day BETWEEN DATE '2025-11-17' AND DATE '2025-11-30'),
l AS (SELECT *, CASE WHEN event_day >= DATE '2025-11-24' THEN 'c' ELSE 'p' END AS per FROM sc),
agg AS (SELECT per, COUNT(*) AS events, COUNT(DISTINCT actor_id) AS users, COUNT(DISTINCT session_id) AS sessions,
               100.0 * COUNT(DISTINCT CASE WHEN event_type = 'purchase' THEN session_id END)
                 / NULLIF(COUNT(DISTINCT session_id), 0) AS conv FROM l GROUP BY per),
c AS (SELECT * FROM agg WHERE per = 'c'), p AS (SELECT * FROM agg WHERE per = 'p'),
one AS (SELECT 1 AS k),
m AS (
  SELECT 'events' AS metric, CAST(c.events AS DOUBLE) AS current, CAST(p.events AS DOUBLE) AS previous, 'pct' AS unit
    FROM one LEFT JOIN c ON TRUE LEFT JOIN p ON TRUE
  UNION ALL SELECT 'users', c.users, p.users, 'pct' FROM one LEFT JOIN c ON TRUE LEFT JOIN p ON TRUE
  UNION ALL SELECT 'sessions', c.sessions, p.sessions, 'pct' FROM one LEFT JOIN c ON TRUE LEFT JOIN p ON TRUE
  UNION ALL SELECT 'purchase_conv_rate', c.conv, p.conv, 'pp' FROM one LEFT JOIN c ON TRUE LEFT JOIN p ON TRUE)
SELECT metric, current, previous,
  CASE WHEN previous IS NULL OR previous = 0 THEN NULL WHEN unit = 'pct' THEN 100.0 * (current / previous - 1)
       ELSE current - previous END AS delta, unit FROM m""",

    "kpi_snapshot": f"""
WITH {CANONICAL_EXPORT},
sc AS (SELECT *, event_type IN (SELECT event_name FROM event_roles WHERE role = 'engagement') AS eng FROM ev
       WHERE event_day BETWEEN DATE '2025-11-30' - 36 AND DATE '2025-11-30'),
wk AS (SELECT 'c' AS per, DATE '2025-11-30' AS last UNION ALL SELECT 'p', DATE '2025-11-23'),
v AS (SELECT wk.per,
        (SELECT COUNT(DISTINCT actor_id) FROM sc WHERE event_day = wk.last) AS dau,
        (SELECT COUNT(DISTINCT actor_id) FROM sc WHERE event_day BETWEEN wk.last - 6 AND wk.last) AS wau,
        (SELECT COUNT(DISTINCT actor_id) FROM sc WHERE event_day BETWEEN wk.last - 29 AND wk.last) AS mau,
        (SELECT COUNT(DISTINCT session_id) FROM sc WHERE event_day BETWEEN wk.last - 6 AND wk.last) AS sessions,
        (SELECT COUNT(DISTINCT CASE WHEN eng THEN session_id END) FROM sc WHERE event_day BETWEEN wk.last - 6 AND wk.last)
          AS engaged,
        (SELECT COUNT(DISTINCT CASE WHEN event_type = 'purchase' THEN session_id END) FROM sc
          WHERE event_day BETWEEN wk.last - 6 AND wk.last) AS buyers,
        (SELECT COUNT(*) FILTER (WHERE event_type = 'first_visit') FROM sc WHERE event_day BETWEEN wk.last - 6 AND wk.last)
          AS nv,
        (SELECT COUNT(*) FILTER (WHERE event_type = 'session_start') FROM sc WHERE event_day BETWEEN wk.last - 6 AND wk.last)
          AS st
      FROM wk),
r AS (SELECT per, CAST(dau AS DOUBLE) AS dau, CAST(wau AS DOUBLE) AS wau, CAST(mau AS DOUBLE) AS mau,
        100.0 * dau / NULLIF(mau, 0) AS dau_mau_pct, 100.0 * wau / NULLIF(mau, 0) AS wau_mau_pct,
        CAST(sessions AS DOUBLE) AS sessions, engaged / NULLIF(sessions, 0) AS engagement_rate,
        100.0 * nv / NULLIF(st, 0) AS new_pct, buyers / NULLIF(sessions, 0) AS purchase_conv_rate FROM v),
l AS (SELECT per, metric, val FROM r UNPIVOT INCLUDE NULLS (val FOR metric IN
        (dau, wau, mau, dau_mau_pct, wau_mau_pct, sessions, engagement_rate, new_pct, purchase_conv_rate)))
SELECT c.metric, c.val AS value,
  CASE WHEN c.metric IN ('dau', 'wau', 'mau', 'sessions') THEN 100.0 * (c.val / NULLIF(p.val, 0) - 1)
       ELSE c.val - p.val END AS delta
FROM l c JOIN l p ON p.metric = c.metric AND p.per = 'p' WHERE c.per = 'c'""",

    "daily_extremes": f"""
WITH {CANONICAL_EXPORT},
cal AS (SELECT CAST(unnest(generate_series(MIN(event_day), MAX(event_day), INTERVAL 1 DAY)) AS DATE) AS event_day FROM ev),
d AS (SELECT event_day, COUNT(DISTINCT actor_id) AS dau, COUNT(DISTINCT session_id) AS sessions FROM ev GROUP BY event_day),
k AS (SELECT cal.event_day, CAST(coalesce(d.dau, 0) AS DOUBLE) AS dau, CAST(coalesce(d.sessions, 0) AS DOUBLE) AS sessions
      FROM cal LEFT JOIN d USING (event_day)),
l AS (SELECT event_day, metric, v FROM k UNPIVOT (v FOR metric IN (dau, sessions)))
SELECT metric, MIN(v) AS "min", arg_min(event_day, (v, event_day)) AS min_date, MAX(v) AS "max",
  arg_min(event_day, (-v, event_day)) AS max_date,
  AVG(v) FILTER (WHERE dayofweek(event_day) NOT IN (0, 6)) AS weekday_avg,
  AVG(v) FILTER (WHERE dayofweek(event_day) IN (0, 6)) AS weekend_avg
FROM l GROUP BY metric""",

    "dedupe_summary": f"""
WITH {CANONICAL_EXPORT.replace("FROM export_events", "FROM export_events")},
k AS (SELECT COUNT(DISTINCT event_id) AS ids, COUNT(*) FILTER (WHERE event_id IS NULL) AS nulls, COUNT(*) AS n FROM ev)
SELECT n AS rows_in, ids + nulls AS rows_out, n - ids - nulls AS dropped FROM k""",

    "landing_page_funnel": f"""
WITH {CANONICAL_EXPORT},
l AS (SELECT *, CASE WHEN page IS NULL THEN NULL
                     WHEN regexp_extract(page, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)', 2) = '' THEN '/'
                     ELSE regexp_extract(page, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)', 2) END AS landing FROM ev),
s AS (SELECT session_id,
        arg_min(landing, (CASE WHEN landing IS NULL THEN 1 ELSE 0 END, ts, CASE WHEN event_id IS NULL THEN 1 ELSE 0 END,
                event_id, landing)) AS landing_page,
        {", ".join(f"MAX(CASE WHEN event_type = '{x}' THEN 1 ELSE 0 END) AS f{i}" for i, x in enumerate(EXPORT_STEPS))}
      FROM l GROUP BY session_id),
g AS (SELECT landing_page, COUNT(*) AS sessions, {", ".join(f"SUM(f{i}) AS f{i}" for i in range(5))} FROM s
      GROUP BY landing_page ORDER BY sessions DESC, landing_page ASC NULLS LAST LIMIT 20)
""" + "\nUNION ALL\n".join(
        f"SELECT landing_page, sessions, {i + 1} AS step_no, '{x}' AS step, f{i} / sessions AS reach_rate FROM g"
        for i, x in enumerate(EXPORT_STEPS)),

    "checkout_abandonment": f"""
WITH {CANONICAL_EXPORT},
s AS (SELECT session_id,
        arg_min(traffic_source, (CASE WHEN traffic_source IS NULL THEN 1 ELSE 0 END, ts,
                CASE WHEN event_id IS NULL THEN 1 ELSE 0 END, event_id, traffic_source)) AS segment,
        MAX(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS c,
        MAX(CASE WHEN event_type = 'begin_checkout' THEN 1 ELSE 0 END) AS k,
        MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS p FROM ev GROUP BY session_id)
SELECT segment, COUNT(*) AS cart_sessions, SUM(k) AS checkout_sessions, COUNT(*) FILTER (WHERE p = 0) AS abandoned_sessions,
  COUNT(*) FILTER (WHERE p = 0) / COUNT(*) AS abandonment_rate
FROM s WHERE c = 1 GROUP BY segment""",

    "funnel_time_to_convert": f"""
WITH {CANONICAL_EXPORT},
s AS (SELECT session_id, MIN(ts) AS st,
        {", ".join(f"MIN(CASE WHEN event_type = '{x}' THEN ts END) AS t{i}" for i, x in enumerate(EXPORT_STEPS))}
      FROM ev WHERE session_id IS NOT NULL GROUP BY session_id),
l AS (""" + "\nUNION ALL\n".join(
        f"SELECT {i + 1} AS step_no, '{x}' AS step, (epoch_us(t{i}) - epoch_us(st)) / 60000000.0 AS minutes FROM s "
        f"WHERE t{i} IS NOT NULL" for i, x in enumerate(EXPORT_STEPS)) + """)
SELECT step_no, step, COUNT(*) AS sessions, median(minutes) AS median_minutes, AVG(minutes) AS avg_minutes
FROM l GROUP BY step_no, step""",
})

_SESSIONS = """
rows_of AS (SELECT session_id, event_id, ts, event_type, pseudo_id, page, traffic_source, device_category, value FROM ev WHERE session_id IS NOT NULL),
worth AS (SELECT session_id, event_id, any_value(event_type) AS event_type, MAX(value) AS value FROM rows_of GROUP BY session_id, event_id),
sums AS (SELECT session_id, COUNT(*) AS events, COUNT(*) FILTER (WHERE event_type = 'page_view') AS page_views,
    COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases, coalesce(SUM(value) FILTER (WHERE event_type = 'purchase'), 0.0) AS revenue
  FROM worth GROUP BY session_id),
s AS (SELECT session_id, any_value(pseudo_id) AS pseudo_id, MIN(ts) AS started_at, MAX(ts) AS ended_at,
    first(page ORDER BY ts, event_id, page) FILTER (WHERE page IS NOT NULL) AS landing_page,
    last(page ORDER BY ts, event_id, page) FILTER (WHERE page IS NOT NULL) AS exit_page,
    first(traffic_source ORDER BY ts, event_id, traffic_source) FILTER (WHERE traffic_source IS NOT NULL) AS traffic_source,
    first(device_category ORDER BY ts, event_id, device_category) FILTER (WHERE device_category IS NOT NULL) AS device_category,
    bool_or(event_type = 'first_visit') AS is_new
  FROM rows_of GROUP BY session_id)"""

_LONG_SEGMENTS = f"""
WITH {CANONICAL_EXPORT},
inv AS (SELECT event_type, COUNT(*) AS n FROM ev WHERE event_type IS NOT NULL GROUP BY event_type),
kept AS (SELECT * FROM inv WHERE event_type NOT IN ('home', 'page_view', 'session_start', 'user_engagement', 'first_visit')),
steps AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, event_type) AS INTEGER) AS step_no, event_type AS step
  FROM (SELECT * FROM kept UNION ALL SELECT * FROM inv WHERE (SELECT COUNT(*) FROM kept) = 0)),
sess AS (SELECT session_id, list(DISTINCT event_type) AS seen, """ + ", ".join(
    f"first({d} ORDER BY ts, event_id NULLS LAST, {d}) FILTER (WHERE {d} IS NOT NULL) AS {d}"
    for d in ("browser", "device_category", "state", "traffic_source")) + """ FROM ev GROUP BY session_id),
d AS (""" + " UNION ALL ".join(
    f"SELECT '{d}' AS dim, {d} AS segment, seen FROM sess" for d in ("browser", "device_category", "state", "traffic_source")) + """),
reach AS (SELECT dim, segment, step_no, step, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE list_contains(seen, step)) AS reached
  FROM d, steps GROUP BY dim, segment, step_no, step)"""


def _exact_pct(part: str) -> str:
    """100 * part / a, halves away from zero, from whole numbers."""
    return f"CASE WHEN a > 0 THEN sign({part}) * ((abs({part}) * 20000 + a) // (2 * a)) / 100.0 END"


QUERIES.update({
    "session_table": f"""
WITH {CANONICAL_EXPORT}, {_SESSIONS}
SELECT session_id, pseudo_id, CAST(started_at AS DATE) AS start_day, started_at, ended_at, events, page_views, landing_page, exit_page,
  traffic_source, device_category, is_new, purchases, revenue FROM s JOIN sums USING (session_id)""",

    # Every chain of rows is listed.
    "ordered_funnel": f"""
WITH {CANONICAL_EXPORT},
r AS (SELECT DISTINCT actor_id, event_type, ts FROM ev WHERE actor_id IS NOT NULL),
c1 AS (SELECT actor_id, ts AS a, ts AS z FROM r WHERE event_type = 'view_item'),
c2 AS (SELECT DISTINCT actor_id, a, ts AS z FROM c1 JOIN r USING (actor_id) WHERE event_type = 'add_to_cart' AND ts >= z AND ts <= a + INTERVAL 7 DAY),
c3 AS (SELECT DISTINCT actor_id, a, ts AS z FROM c2 JOIN r USING (actor_id) WHERE event_type = 'begin_checkout' AND ts >= z AND ts <= a + INTERVAL 7 DAY),
c4 AS (SELECT DISTINCT actor_id, a, ts AS z FROM c3 JOIN r USING (actor_id) WHERE event_type = 'purchase' AND ts >= z AND ts <= a + INTERVAL 7 DAY),
n AS (SELECT 1 AS step_no, 'view_item' AS step, COUNT(DISTINCT actor_id) AS users FROM c1
  UNION ALL SELECT 2, 'add_to_cart', COUNT(DISTINCT actor_id) FROM c2
  UNION ALL SELECT 3, 'begin_checkout', COUNT(DISTINCT actor_id) FROM c3
  UNION ALL SELECT 4, 'purchase', COUNT(DISTINCT actor_id) FROM c4)
SELECT step_no, step, users, 100.0 * users / NULLIF(first_value(users) OVER (ORDER BY step_no), 0) AS users_pct,
  100.0 * users / NULLIF(lag(users) OVER (ORDER BY step_no), 0) AS step_pct FROM n""",

    # Every order is joined with each session on its path.
    "source_attribution": f"""
WITH {CANONICAL_EXPORT}, {_SESSIONS},
o AS (SELECT event_id, any_value(pseudo_id) AS pseudo_id, MIN(ts) AS ts, coalesce(MAX(value), 0.0) AS revenue
  FROM ev WHERE event_type = 'purchase' AND event_id IS NOT NULL GROUP BY event_id),
p AS (SELECT o.event_id, o.revenue, s.session_id, s.traffic_source AS segment, s.session_id IS NOT NULL AS on_path,
    row_number() OVER w AS k, COUNT(*) OVER (PARTITION BY o.event_id) AS n,
    last_value(CASE WHEN coalesce(s.traffic_source, '') <> '(direct)' THEN s.session_id END IGNORE NULLS) OVER (
      PARTITION BY o.event_id ORDER BY s.started_at, s.session_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS other
  FROM o LEFT JOIN s ON s.pseudo_id = o.pseudo_id AND s.started_at <= o.ts AND s.started_at >= o.ts - INTERVAL 30 DAY
  WINDOW w AS (PARTITION BY o.event_id ORDER BY s.started_at, s.session_id))
SELECT segment, SUM(CASE WHEN k = 1 THEN revenue ELSE 0 END) AS first_revenue, SUM(CASE WHEN k = n THEN revenue ELSE 0 END) AS last_revenue,
  SUM(CASE WHEN session_id = other OR (other IS NULL OR NOT on_path) AND k = n THEN revenue ELSE 0 END) AS last_non_direct_revenue,
  SUM(revenue / n) AS linear_revenue FROM p GROUP BY segment""",

    "item_performance": """
WITH r AS (SELECT row_number() OVER () AS row_id, event_name, items,
    coalesce(user_pseudo_id || '|' || CAST(event_timestamp AS VARCHAR) || '|' || event_name, 'row ' || CAST(row_number() OVER () AS VARCHAR)) AS event
  FROM export_events),
i AS (SELECT row_id, event, event_name, unnest(items) AS i FROM r),
per_row AS (SELECT row_id, event, event_name, i.item_id AS item_id, MAX(i.item_name) AS item_name, SUM(coalesce(i.price * i.quantity, 0.0)) AS revenue
  FROM i WHERE i.item_id IS NOT NULL GROUP BY ALL),
e AS (SELECT event, event_name, item_id, MAX(item_name) AS item_name, MAX(revenue) AS revenue FROM per_row GROUP BY ALL),
t AS (SELECT item_id, MAX(item_name) AS item_name, COUNT(*) FILTER (WHERE event_name = 'view_item_list') AS list_views,
    COUNT(*) FILTER (WHERE event_name = 'view_item') AS views, COUNT(*) FILTER (WHERE event_name = 'add_to_cart') AS cart_adds,
    COUNT(*) FILTER (WHERE event_name = 'purchase') AS purchases, coalesce(SUM(revenue) FILTER (WHERE event_name = 'purchase'), 0.0) AS revenue
  FROM e GROUP BY item_id)
SELECT *, purchases / NULLIF(views, 0) AS buy_rate FROM t""",

    "release_regressions": r"""
WITH a AS (SELECT os, app_version AS v, event_name, list_distinct(list_transform(properties, lambda p: p.key)) AS keys
  FROM app_events WHERE regexp_full_match(app_version, '(0|[1-9][0-9]*)\.(0|[1-9][0-9]*)\.(0|[1-9][0-9]*)')),
rel AS (SELECT os, v, lag(v) OVER (PARTITION BY os ORDER BY CAST(split_part(v, '.', 1) AS BIGINT), CAST(split_part(v, '.', 2) AS BIGINT),
  CAST(split_part(v, '.', 3) AS BIGINT)) AS prev FROM (SELECT DISTINCT os, v FROM a)),
c AS (SELECT os, v, event_name, NULL AS property, COUNT(*) AS n FROM a GROUP BY ALL
  UNION ALL SELECT os, v, event_name, property, COUNT(*) FROM (SELECT os, v, event_name, unnest(keys) AS property FROM a) WHERE property IS NOT NULL GROUP BY ALL),
grid AS (SELECT DISTINCT rel.os, rel.v, rel.prev, c.event_name, c.property FROM rel JOIN c ON c.os = rel.os AND (c.v = rel.v OR c.v = rel.prev) WHERE prev IS NOT NULL),
g AS (SELECT grid.*, coalesce((SELECT n FROM c WHERE c.os = grid.os AND c.v = grid.v AND c.event_name = grid.event_name AND property IS NULL), 0) AS events,
    coalesce((SELECT n FROM c WHERE c.os = grid.os AND c.v = grid.prev AND c.event_name = grid.event_name AND property IS NULL), 0) AS previous_events,
    coalesce((SELECT n FROM c WHERE c.os = grid.os AND c.v = grid.v AND c.event_name = grid.event_name AND c.property = grid.property), 0) AS k,
    coalesce((SELECT n FROM c WHERE c.os = grid.os AND c.v = grid.prev AND c.event_name = grid.event_name AND c.property = grid.property), 0) AS pk FROM grid),
q AS (SELECT *, CASE WHEN property IS NOT NULL THEN k / NULLIF(events, 0) END AS rate, CASE WHEN property IS NOT NULL THEN pk / NULLIF(previous_events, 0) END AS prate FROM g)
SELECT os, v AS app_version, event_name, property, events, previous_events, rate AS coverage_rate, prate AS previous_rate,
  CASE WHEN events = 0 THEN 'lost event' WHEN prate >= 0.95 AND rate < 0.95 THEN 'lost property' ELSE 'ok' END AS finding FROM q""",

    "event_share_breaks": f"""
WITH {CANONICAL_EXPORT},
w AS (SELECT event_day, event_type FROM ev WHERE event_day BETWEEN DATE '2025-09-01' AND DATE '2025-11-30'),
d AS (SELECT event_day, COUNT(*) AS rows FROM w GROUP BY event_day),
g AS (SELECT d.event_day, t.event_type, d.rows, (SELECT COUNT(*) FROM w WHERE w.event_day = d.event_day AND w.event_type = t.event_type) AS events
  FROM d, (SELECT DISTINCT event_type FROM w) t),
u AS (SELECT g.*, events / rows AS share, (SELECT median(b.events / b.rows) FROM g b WHERE b.event_type = g.event_type
    AND b.event_day BETWEEN g.event_day - 28 AND g.event_day - 1) AS usual_share FROM g)
SELECT event_day, event_type, events, share, usual_share, coalesce(share < usual_share / 2 AND usual_share * rows >= 20, FALSE) AS broken
FROM u WHERE event_day >= DATE '2025-09-29'""",

    "cancel_reasons": """
WITH m AS (SELECT * FROM product_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, created_at, anonymous_id, user_id NULLS FIRST,
    session_id NULLS FIRST, event_type, plan NULLS FIRST, reason NULLS FIRST, amount_usd NULLS FIRST) = 1),
c AS (SELECT plan, NULLIF(trim(regexp_replace(lower(reason), '[ \\t\\n\\r]+', ' ', 'g')), '') AS reason, user_id, created_at,
    (SELECT MIN(created_at) FROM m s WHERE s.event_type = 'subscribed' AND s.user_id = m.user_id) AS paid FROM m WHERE event_type = 'cancelled_subscription')
SELECT plan, reason, COUNT(*) AS cancellations, COUNT(DISTINCT user_id) AS users,
  median((epoch_us(created_at) - epoch_us(paid)) / 86400000000.0) FILTER (WHERE paid <= created_at) AS median_days FROM c GROUP BY plan, reason""",

    "append_run_metrics": """
WITH s AS (SELECT session_id, bool_or(event_type = 'product') AS p, bool_or(event_type = 'cart') AS c, bool_or(event_type = 'purchase') AS b,
    bool_or(event_type = 'cancel') AS x FROM web_events GROUP BY session_id),
t AS (SELECT COUNT(*) AS n, count_if(p) AS p, count_if(c) AS c, count_if(b) AS b, count_if(x) AS x FROM s),
m AS (SELECT 'sessions' AS metric, CAST(n AS DOUBLE) AS value FROM t UNION ALL SELECT 'product_view_rate', p / NULLIF(n, 0) FROM t
  UNION ALL SELECT 'cart_rate', c / NULLIF(n, 0) FROM t UNION ALL SELECT 'purchase_rate', b / NULLIF(n, 0) FROM t
  UNION ALL SELECT 'cancel_rate', x / NULLIF(n, 0) FROM t UNION ALL SELECT 'cart_to_purchase_rate', b / NULLIF(c, 0) FROM t
  UNION ALL SELECT 'product_to_purchase_rate', b / NULLIF(p, 0) FROM t),
h AS (SELECT CAST(run_date AS TIMESTAMP) AS run_ts, metric, MAX(TRY_CAST(trim(value) AS DOUBLE)) AS value FROM run_log
  WHERE source = 'web_events' AND CAST(run_date AS TIMESTAMP) < TIMESTAMP '2026-06-01' GROUP BY ALL),
l AS (SELECT metric, value AS previous FROM h QUALIFY row_number() OVER (PARTITION BY metric ORDER BY run_ts DESC) = 1)
SELECT TIMESTAMP '2026-06-01' AS run_ts, 'web_events' AS source, metric, value, previous, value - previous AS delta FROM m LEFT JOIN l USING (metric)""",

    "segment_reach_long": _LONG_SEGMENTS + """
SELECT dim, segment, step_no, step, sessions, reached / sessions AS reach_rate FROM reach WHERE dim <> 'traffic_source'""",

    "dropoff_long": _LONG_SEGMENTS + f"""
, pairs AS (SELECT dim, segment, step_no, step AS from_step, lead(step) OVER w AS to_step, reached AS a, lead(reached) OVER w AS b
  FROM reach WINDOW w AS (PARTITION BY dim, segment ORDER BY step_no))
SELECT dim, segment, step_no, from_step, to_step, a AS from_sessions, b AS to_sessions, {_exact_pct('b')} AS conv_pct, {_exact_pct('(a - b)')} AS drop_pct
FROM pairs WHERE to_step IS NOT NULL""",
})

_MESSAGES = """
m AS (SELECT * FROM product_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, created_at, anonymous_id, user_id NULLS FIRST,
    session_id NULLS FIRST, event_type, plan NULLS FIRST, reason NULLS FIRST, amount_usd NULLS FIRST) = 1)"""

QUERIES.update({
    "account_visits": f"""
WITH {_MESSAGES},
a AS (SELECT user_id, created_at AS ts, 1 AS web, 0 AS app FROM m WHERE session_id IS NOT NULL AND user_id IS NOT NULL
  UNION ALL SELECT user_id, created_at, 0, 1 FROM (SELECT DISTINCT event_id, user_id, created_at FROM app_events WHERE user_id IS NOT NULL)),
g AS (SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM a),
v AS (SELECT *, SUM(opens) OVER (PARTITION BY user_id ORDER BY ts, opens DESC ROWS UNBOUNDED PRECEDING) AS visit_no FROM g)
SELECT user_id, CAST(visit_no AS BIGINT) AS visit_no, MIN(ts), MAX(ts), SUM(web), SUM(app) FROM v GROUP BY user_id, visit_no""",

    "page_paths": f"""
WITH {CANONICAL_EXPORT},
v AS (SELECT session_id, ts, MIN(regexp_extract(page, '^[^?#]*')) AS path FROM ev
  WHERE event_type = 'page_view' AND session_id IS NOT NULL AND page IS NOT NULL GROUP BY session_id, ts),
n AS (SELECT path AS f, lead(path) OVER (PARTITION BY session_id ORDER BY ts) AS t FROM v
  UNION ALL SELECT NULL, arg_min(path, ts) FROM v GROUP BY session_id)
SELECT f, t, COUNT(*), COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY f) FROM n GROUP BY f, t""",

    "search_terms": f"""
WITH {CANONICAL_EXPORT.replace("FROM export_events", f", NULLIF(trim(regexp_replace(lower({_param('search_term')}.value.string_value), '[ \\t\\n\\r]+', ' ', 'g')), '') AS term FROM export_events")},
q AS (SELECT *, coalesce(term, '<none>') AS k FROM ev WHERE event_type = 'view_search_results'),
f AS (SELECT session_id, k, MIN(ts) AS ts FROM q WHERE session_id IS NOT NULL GROUP BY session_id, k),
s AS (SELECT k, COUNT(*) AS sessions,
    COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM ev WHERE ev.session_id = f.session_id AND event_type = 'view_item' AND ev.ts > f.ts)) AS viewed,
    COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM ev WHERE ev.session_id = f.session_id AND event_type = 'purchase' AND ev.ts > f.ts)) AS bought,
    COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM q WHERE q.session_id = f.session_id AND q.k <> f.k AND q.ts > f.ts)) AS again FROM f GROUP BY k)
SELECT NULLIF(k, '<none>') AS term, searches, coalesce(sessions, 0), coalesce(viewed, 0), coalesce(bought, 0), coalesce(again, 0), bought / NULLIF(sessions, 0)
FROM (SELECT k, COUNT(DISTINCT (coalesce(pseudo_id, '<none>'), ts)) AS searches FROM q GROUP BY k) LEFT JOIN s USING (k)""",

    "subscription_history": f"""
WITH {_MESSAGES},
r AS (SELECT user_id, created_at AS ts, id, plan, list_position(['signed_up', 'started_trial', 'subscribed', 'cancelled_subscription'], event_type) AS k
  FROM m WHERE user_id IS NOT NULL AND event_type IN ('signed_up', 'started_trial', 'subscribed', 'cancelled_subscription')
  QUALIFY row_number() OVER (PARTITION BY user_id, created_at ORDER BY k DESC, id DESC) = 1),
c AS (SELECT *, lag(k) OVER w IS DISTINCT FROM k OR lag(plan) OVER w IS DISTINCT FROM plan AS starts FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts))
SELECT user_id, row_number() OVER w AS period_no, ['free', 'trial', 'paid', 'cancelled'][k] AS status, plan, ts AS valid_from, lead(ts) OVER w AS valid_to
FROM c WHERE starts WINDOW w AS (PARTITION BY user_id ORDER BY ts)""",
})
