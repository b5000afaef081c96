"""Run results store and run history.

Every run's result tables are kept, in one folder for each run; saving a run
again adds a version that takes the place of that run's earlier one, and the
newest run is the greatest run timestamp present, whatever the order runs
were saved in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklens.functions.columns import ratio
from tracklens.sources.tables import read_if_written
from tracklens.sources.versions import current_folders, read_versions, write_version

RUN_KEY_FORMAT = "%Y%m%d%H%M%S"


def run_key(run_ts: dt.datetime) -> str:
    """Partition value of a run: its timestamp as ``YYYYMMDDhhmmss`` (safe in any path)."""
    return run_ts.strftime(RUN_KEY_FORMAT)


def to_long(result: DataFrame, name: str) -> DataFrame:
    """``result, metric, value``: every numeric or boolean column of a one-row result as a double."""
    numeric = [f.name for f in result.schema.fields
               if f.dataType.typeName() in ("long", "integer", "short", "byte", "double", "float", "decimal", "boolean")]
    structs = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in numeric]
    return result.select(F.lit(name).alias("result"), F.explode(F.array(*structs)).alias("m")).select(
        "result", "m.metric", "m.value")


def save_run_results(results: dict[str, DataFrame], store: str, run_ts: dt.datetime) -> None:
    """Write one-row results in long form under ``run_ts``, replacing only that run."""
    frames = [to_long(df, name) for name, df in results.items()]
    long = frames[0]
    for f in frames[1:]:
        long = long.unionByName(f)
    out = long.select(F.lit(run_ts).cast("timestamp_ntz").alias("run_id"), "result", "metric", "value",
                      F.lit(run_key(run_ts)).alias("run_key"))
    write_version(out, store, run_key(run_ts))


def latest_run(spark: SparkSession, store: str) -> DataFrame:
    """``run_id, result, metric, value`` of the newest run in the store."""
    newest = max(current_folders(spark, store))
    return read_versions(spark, store, [newest]).select("run_id", "result", "metric", "value")


def parse_run_log(log: DataFrame) -> DataFrame:
    """``run_ts, source, metric, value`` from the text log, one row per run, source and metric.

    Values are trimmed and parsed as doubles; empty or unparsable text is
    NULL. Identical re-logged rows count once; if a run logged conflicting
    values for one metric, the greatest parsed value is kept.
    """
    parsed = log.select(
        F.to_timestamp_ntz(F.col("run_date"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("run_ts"), "source", "metric",
        F.expr("try_cast(trim(value) AS DOUBLE)").alias("value"))
    return parsed.groupBy("run_ts", "source", "metric").agg(F.max("value").alias("value"))


def run_history(log: DataFrame) -> DataFrame:
    """``run_ts, source, metric, value, delta``: each metric against the previous run of its source."""
    parsed = parse_run_log(log)
    prev = F.lag("value").over(Window.partitionBy("source", "metric").orderBy("run_ts"))
    return parsed.select("run_ts", "source", "metric", "value", (F.col("value") - prev).alias("delta"))


def append_run_metrics(spark: SparkSession, log_path: str, run_ts: dt.datetime, source: str,
                       metrics: DataFrame) -> None:
    """Append a run's baseline metrics (``metric, value`` rows) to a text run log.

    The log keeps the text layout of past runs (``run_date, source, metric,
    value`` as strings), so old and new runs parse the same way. What the log
    already has of this run stays as it is, so running it again adds nothing.
    """
    rows = metrics.select(F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S")).alias("run_date"), F.lit(source).alias("source"),
                          F.col("metric").cast("string").alias("metric"),
                          F.coalesce(F.col("value").cast("string"), F.lit("")).alias("value"))
    logged = read_if_written(spark, log_path)
    if logged is not None:
        rows = rows.join(logged, ["run_date", "source", "metric"], "left_anti")
    rows.write.mode("append").parquet(log_path)


def baseline_metrics(web: DataFrame) -> DataFrame:
    """``metric, value``: sessions of the clickstream and the shares that reach each kind of event.

    A NULL session id counts as one session. Rates over no sessions are NULL.
    """
    names = {"product": "product_view_rate", "cart": "cart_rate", "purchase": "purchase_rate", "cancel": "cancel_rate"}
    reached = web.groupBy("session_id").agg(*[F.max(F.coalesce(F.col("event_type") == n, F.lit(False))).alias(n) for n in names])
    totals = reached.agg(F.count(F.lit(1)).alias("sessions"), *[F.count_if(n).alias(n) for n in names])
    rates = {"sessions": F.col("sessions").cast("double"), **{out: ratio(n, "sessions") for n, out in names.items()},
             "cart_to_purchase_rate": ratio("purchase", "cart"), "product_to_purchase_rate": ratio("purchase", "product")}
    return totals.select(F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), c.alias("value")) for n, c in rates.items()])).alias("m")).select("m.*")


def against_previous(metrics: DataFrame, log: DataFrame, run_ts: dt.datetime, source: str) -> DataFrame:
    """``run_ts, source, metric, value, previous, delta``: a run's metrics against the run before it."""
    at = F.lit(run_ts).cast("timestamp_ntz")
    earlier = (parse_run_log(log).where((F.col("source") == source) & (F.col("run_ts") < at)).groupBy("metric")
               .agg(F.max_by("value", "run_ts").alias("previous")))
    return metrics.join(earlier, "metric", "left").select(
        at.alias("run_ts"), F.lit(source).alias("source"), "metric", "value", "previous", (F.col("value") - F.col("previous")).alias("delta"))
