"""Identity stitching: cookies and login ids that belong to one person.

Cookies and logins are nodes of an undirected graph; a row carrying both
links them. People are the connected components. The distinct links are written
once, so the rounds that find the components never read the export again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.operators.components import connected_components

COOKIE, LOGIN = "c", "u"


def _node(kind: str, value) -> F.Column:
    return F.concat(F.lit(kind + ":"), value)


def links(raw: DataFrame, cookie_col: str = "user_pseudo_id", login_col: str = "user_id") -> DataFrame:
    """Distinct ``(a, b)`` pairs of a cookie and a login seen in one row."""
    both = raw.where(F.col(cookie_col).isNotNull() & F.col(login_col).isNotNull())
    return both.select(_node(COOKIE, F.col(cookie_col)).alias("a"), _node(LOGIN, F.col(login_col)).alias("b")).distinct()


def identity_stitching(raw: DataFrame, cookie_col: str = "user_pseudo_id", login_col: str = "user_id") -> DataFrame:
    """``pseudo_id, person_key, cookies, logins``: one row per cookie with its person.

    ``person_key`` is the smallest login id of the component (byte order), or
    the cookie itself when the component has no login.
    """
    cookies = raw.where(F.col(cookie_col).isNotNull()).select(_node(COOKIE, F.col(cookie_col)).alias("node"))
    logins = raw.where(F.col(login_col).isNotNull()).select(_node(LOGIN, F.col(login_col)).alias("node"))
    found = connected_components(links(raw, cookie_col, login_col))
    labels = (cookies.unionByName(logins).distinct().join(found, "node", "left")
              .select("node", F.coalesce("component", "node").alias("label")))
    kind = F.substring("node", 1, 1)
    value = F.expr("substring(node, 3)")
    per_component = labels.groupBy("label").agg(
        F.min(F.when(kind == LOGIN, value)).alias("_login"),
        F.count_if(kind == COOKIE).alias("cookies"), F.count_if(kind == LOGIN).alias("logins"))
    cookie_rows = labels.where(kind == COOKIE).select("label", value.alias("pseudo_id"))
    return (cookie_rows.join(per_component, "label")
            .select("pseudo_id", F.coalesce(F.col("_login"), F.col("pseudo_id")).alias("person_key"),
                    "cookies", "logins"))


def persons(raw: DataFrame, cookie_col: str = "user_pseudo_id", login_col: str = "user_id") -> DataFrame:
    """``node, person_key, has_login``: the person of every cookie and login, each as a node."""
    nodes = raw.select(F.explode(F.array(_node(COOKIE, F.col(cookie_col)), _node(LOGIN, F.col(login_col)))).alias("node")).where("node IS NOT NULL").distinct()
    labels = nodes.join(connected_components(links(raw, cookie_col, login_col)), "node", "left").select("node", F.coalesce("component", "node").alias("label"))
    login = F.when(F.substring("node", 1, 1) == LOGIN, F.expr("substring(node, 3)"))
    keys = labels.groupBy("label").agg(F.min(login).alias("_login"))
    # Without a login the person is a single cookie.
    return labels.join(keys, "label").select("node", F.coalesce("_login", F.expr("substring(node, 3)")).alias("person_key"), F.col("_login").isNotNull().alias("has_login"))


def person_table(ev: DataFrame, purchase: str = "purchase") -> DataFrame:
    """One row per person: cookies, first and last visit, first source, sessions, purchases, revenue.

    Events are summed up per cookie first, so a crawler's rows are combined before persons
    are joined. Purchases at the same time are one, worth the greatest of their values.
    """
    of_row = F.coalesce(_node(COOKIE, F.col("pseudo_id")), _node(LOGIN, F.col("user_id")))
    seen = ev.withColumn("node", of_row).where("node IS NOT NULL")
    source = F.min(F.when(F.col("traffic_source").isNotNull(), F.struct("ts", "traffic_source"))).alias("_source")
    # A session belongs to one cookie, so sessions of several cookies can be added up.
    nodes = seen.groupBy("node").agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), source, F.count_distinct("session_id").alias("sessions"))
    who = persons(ev, "pseudo_id", "user_id")
    key = ["person_key", "has_login"]
    people = nodes.join(who, "node").groupBy(*key).agg(
        F.count_if(F.substring("node", 1, 1) == COOKIE).alias("cookies"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.min("_source").alias("_source"), F.sum("sessions").alias("sessions"))
    orders = seen.where(F.col("event_type") == purchase).groupBy("node", "ts").agg(F.max("value").alias("value")).join(who, "node")
    bought = (orders.groupBy(*key, "ts").agg(F.max("value").alias("value")).groupBy(*key)
              .agg(F.count(F.lit(1)).alias("purchases"), F.sum("value").alias("revenue")))
    return people.join(bought, key, "left").select(
        *key, "cookies", "first_seen", "last_seen", F.col("_source.traffic_source").alias("first_source"), "sessions",
        F.coalesce("purchases", F.lit(0).cast("long")).alias("purchases"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
