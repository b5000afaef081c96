"""Tracking that breaks with a release of the mobile app."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.columns import ratio

#: Three whole numbers without leading zeros; betas and development builds don't match.
RELEASE_PATTERN = r"^(0|[1-9][0-9]*)\.(0|[1-9][0-9]*)\.(0|[1-9][0-9]*)\z"
COVERED = 0.95


def _in_order(version: Column) -> Column:
    """Sorts releases by their numbers, however long: a longer number is greater."""
    return F.transform(F.split(version, r"\."), lambda part: F.struct(F.length(part).alias("digits"), part.alias("number")))


def release_regressions(app: DataFrame, covered: float = COVERED) -> DataFrame:
    """Events and their properties in each release against the one before, per operating system.

    ``property`` NULL stands for the event itself. An event found only in the previous
    release is lost; a property is lost when its coverage falls under ``covered``. Only
    counts per release are compared, so each row of the input is read and combined once.
    """
    released = app.where(F.col("app_version").rlike(RELEASE_PATTERN))
    keys = F.array_distinct(F.filter(F.transform("properties", lambda p: p["key"]), lambda k: k.isNotNull()))
    found = released.select("os", "app_version", "event_name", F.explode(F.concat(F.array(F.lit(None).cast("string")), F.coalesce(keys, F.array().cast("array<string>")))).alias("property"))
    counts = found.groupBy("os", "app_version", "event_name", "property").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("os").orderBy(_in_order(F.col("app_version")))
    releases = released.select("os", "app_version").distinct().withColumn("previous_version", F.lag("app_version").over(order)).where("previous_version IS NOT NULL")
    now = counts.join(releases, ["os", "app_version"]).select("os", "app_version", "event_name", "property", "n", F.lit(0).cast("long").alias("before"))
    then = counts.withColumnRenamed("app_version", "previous_version").join(releases, ["os", "previous_version"]).select(
        "os", "app_version", "event_name", "property", F.lit(0).cast("long").alias("n"), F.col("n").alias("before"))
    both = now.unionByName(then).groupBy("os", "app_version", "event_name", "property").agg(F.sum("n").alias("n"), F.sum("before").alias("before"))
    event = Window.partitionBy("os", "app_version", "event_name")
    itself = F.col("property").isNull()
    rated = both.select("os", "app_version", "event_name", "property", F.max(F.when(itself, F.col("n"))).over(event).alias("events"),
                        F.max(F.when(itself, F.col("before"))).over(event).alias("previous_events"), "n", "before")
    rate = lambda part, whole: F.when(~itself, ratio(F.col(part), F.col(whole)))
    rated = rated.withColumn("coverage_rate", rate("n", "events")).withColumn("previous_rate", rate("before", "previous_events"))
    lost = (F.col("previous_rate") >= covered) & (F.col("coverage_rate") < covered)
    finding = F.when(F.col("events") == 0, "lost event").when(lost, "lost property").otherwise("ok")
    return rated.select("os", "app_version", "event_name", "property", "events", "previous_events", "coverage_rate", "previous_rate", finding.alias("finding"))
