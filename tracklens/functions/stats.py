"""Exact order statistics without gathering a column into one task.

``percentile_approx`` returns a value whose rank is within ``N / accuracy``
of the requested rank. Asking for the ranks just below and above the median
(by three times that error) therefore brackets the true middle values. Only
the values inside the bracket (a ``6 / accuracy`` share of the rows, grouped
by value) are ordered to find the exact middle; everything else is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 1_000_000


def exact_median(df: DataFrame, col: str, accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Scalar Column: the exact median of ``col`` (mean of the two middle values for an even count).

    NULL values are ignored; the result is NULL when there are none.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    eps = 3.0 / accuracy
    bounds = values.agg(F.count(F.lit(1)).alias("n"),
                        F.percentile_approx("v", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("b"))
    packed = bounds.select(F.struct(F.col("n").alias("n"), F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi"))).scalar()
    n, lo, hi = packed["n"], packed["lo"], packed["hi"]
    below = values.where(F.col("v") < lo).agg(F.count(F.lit(1))).scalar()
    bracket = (values.where((F.col("v") >= lo) & (F.col("v") <= hi)).groupBy("v").agg(F.count(F.lit(1)).alias("c")))
    running = F.sum("c").over(Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = bracket.select("v", (running + below).alias("upto"), (running + below - F.col("c")).alias("before"))
    low_rank, high_rank = F.floor((n + 1) / 2), F.ceil((n + 1) / 2)
    picked = ranked.agg(
        F.min(F.when((F.col("before") < low_rank) & (F.col("upto") >= low_rank), F.col("v"))).alias("a"),
        F.min(F.when((F.col("before") < high_rank) & (F.col("upto") >= high_rank), F.col("v"))).alias("b"))
    return picked.select((F.col("a") + F.col("b")) / F.lit(2.0)).scalar()


def exact_median_by(df: DataFrame, keys: list[str], col: str, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``keys…, median``: the exact median of ``col`` per group, NULL values ignored.

    Same bracketing as ``exact_median``, per group: a sketch per group finds
    each group's bracket, rows below it are counted, and only bracketed values
    are ordered (per group). Group keys may be NULL.
    """
    values = df.select(*keys, F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    eps = 3.0 / accuracy
    bounds = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_b"))
    bounds = bounds.select(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)], "_n",
                           F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    cond = [values[k].eqNullSafe(bounds[f"_g{i}"]) for i, k in enumerate(keys)]
    tagged = values.join(bounds, cond, "inner")
    below = tagged.groupBy(*keys).agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
                                      F.first("_n").alias("_n"))
    bracket = (tagged.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
               .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))
    ranked = bracket.join(below, [bracket[k].eqNullSafe(below[k]) for k in keys], "inner").select(
        *[bracket[k] for k in keys], "_v", "_c", "_below", "_n")
    running = F.sum("_c").over(Window.partitionBy(*keys).orderBy("_v")
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = ranked.select(*keys, "_v", (running + F.col("_below")).alias("_upto"),
                           (running + F.col("_below") - F.col("_c")).alias("_before"),
                           F.floor((F.col("_n") + 1) / 2).alias("_lr"), F.ceil((F.col("_n") + 1) / 2).alias("_hr"))
    picked = ranked.groupBy(*keys).agg(
        F.min(F.when((F.col("_before") < F.col("_lr")) & (F.col("_upto") >= F.col("_lr")), F.col("_v"))).alias("_a"),
        F.min(F.when((F.col("_before") < F.col("_hr")) & (F.col("_upto") >= F.col("_hr")), F.col("_v"))).alias("_z"))
    return picked.select(*keys, ((F.col("_a") + F.col("_z")) / F.lit(2.0)).alias("median"))
