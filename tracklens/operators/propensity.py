"""Who is likely to buy: a model of recent behaviour, trained on the cluster.

What a cookie did up to a date is summed up in a few numbers. The model learns from the
period before the scored one: numbers as of ``horizon`` days earlier, and whether a
purchase followed by now. No row after ``as_of`` is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECENT_DAYS = 28
HORIZON_DAYS = 14
INTEREST = ("view_item", "add_to_cart", "begin_checkout", "purchase")


def behaviour(ev: DataFrame, as_of: dt.date, recent_days: int = RECENT_DAYS) -> DataFrame:
    """One row per cookie seen on the ``recent_days`` days that end at ``as_of``, with its features.

    Counts enter as logarithms, so that a crawler's many rows don't drown the others.
    """
    age = F.date_diff(F.lit(as_of), F.col("event_day"))
    past = ev.where(F.col("pseudo_id").isNotNull() & (F.col("event_day") <= F.lit(as_of))).withColumn("_age", age)
    log = lambda condition: F.log1p(F.count_if(condition).cast("double"))
    named = {f"{name}_{days}": log((F.col("event_type") == name) & (F.col("_age") < days)) for name in INTEREST for days in (7, recent_days)}
    # Distinct days and sessions are counted from sketches, which combine before the shuffle.
    features = {"days_since": F.min("_age").cast("double"), "rows": log(F.col("_age") < recent_days), "bought_before": log(F.col("event_type") == "purchase"),
                "sessions": F.log1p(F.approx_count_distinct("session_id").cast("double")), **named}
    rows = past.groupBy("pseudo_id").agg(*[c.alias(n) for n, c in features.items()])
    return rows.where(F.col("days_since") < recent_days)


def purchase_propensity(ev: DataFrame, as_of: dt.date, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """``pseudo_id, score``: the chance that a recent visitor buys within ``horizon_days`` of ``as_of``.

    Without any earlier visitors to learn from, all scores are 0.
    """
    then = as_of - dt.timedelta(days=horizon_days)
    bought = ev.where((F.col("event_type") == "purchase") & (F.col("event_day") > F.lit(then)) & (F.col("event_day") <= F.lit(as_of)))
    bought = bought.select("pseudo_id", F.lit(1.0).alias("label")).distinct()
    examples = behaviour(ev, then).join(bought, "pseudo_id", "left").fillna(0.0, ["label"])
    visitors = behaviour(ev, as_of)
    if examples.isEmpty():
        return visitors.select("pseudo_id", F.lit(0.0).alias("score"))
    gather = VectorAssembler(inputCols=[c for c in visitors.columns if c != "pseudo_id"], outputCol="features")
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(gather.transform(examples))
    return model.transform(gather.transform(visitors)).select("pseudo_id", vector_to_array("probability")[1].alias("score"))
