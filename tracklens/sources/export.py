"""The nested, daily-sharded event export and its canonical flat form.

One input row is one event with struct and array columns. ``flatten_export``
maps it onto the canonical event columns shared by every analysis:

* ``event_id``: cookie id, event time and event name joined by ``|`` (the
  export has no event id of its own); NULL when the cookie is NULL.
* ``session_id``: cookie id and the ``ga_session_id`` parameter joined by
  ``:``; the parameter alone repeats across cookies. NULL if either is NULL.
* ``page``: the ``page_location`` parameter; ``value``: the first numeric slot
  of the ``value`` parameter, else ``event_value_in_usd``.

Optional nested columns that a particular export lacks become typed NULLs, so
older exports still flatten; the required columns fail by name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.dates import MICROS_PER_DAY, micros_to_ts
from tracklens.functions.params import NUMERIC_SLOTS, param_entry, param_value
from tracklens.sources.tables import has_field, require_columns

REQUIRED_EXPORT_COLUMNS = ("event_date", "event_timestamp", "event_name", "event_params", "user_pseudo_id")

DEFAULT_START = dt.date(2025, 9, 1)
DEFAULT_END = dt.date(2025, 11, 30)

# Canonical event columns and their types, in output order.
CANONICAL_COLUMNS = [
    ("event_id", "string"),
    ("ts", "timestamp_ntz"),
    ("event_day", "date"),
    ("event_type", "string"),
    ("user_id", "string"),
    ("pseudo_id", "string"),
    ("actor_id", "string"),
    ("session_id", "string"),
    ("page", "string"),
    ("browser", "string"),
    ("traffic_source", "string"),
    ("state", "string"),
    ("country", "string"),
    ("device_category", "string"),
    ("platform", "string"),
    ("n_items", "int"),
    ("transaction_id", "string"),
    ("value", "double"),
]
CANONICAL_NAMES = [name for name, _ in CANONICAL_COLUMNS]

# Where each segment column lives in the export; configurable per export.
DEFAULT_PATHS = {
    "browser": "device.web_info.browser",
    "traffic_source": "traffic_source.source",
    "state": "geo.region",
    "country": "geo.country",
    "device_category": "device.category",
    "platform": "platform",
    "transaction_id": "ecommerce.transaction_id",
}


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _optional(raw: DataFrame, path: str, dtype: str) -> Column:
    if has_field(raw.schema, path):
        return F.col(path).cast(dtype)
    return F.lit(None).cast(dtype)


def shard_filter(start: dt.date | str, end: dt.date | str) -> Column:
    """Keep shards whose ``YYYYMMDD`` suffix lies in ``[start, end]``.

    On a date-partitioned layout this prunes partitions; on a single file it
    becomes a pushed-down range filter on ``event_date``.
    """
    a, b = _as_date(start).strftime("%Y%m%d"), _as_date(end).strftime("%Y%m%d")
    return F.col("event_date").cast("string").between(a, b)


def event_day_filter(start: dt.date | str, end: dt.date | str, micros: str = "event_timestamp") -> Column:
    """Keep events whose UTC day lies in ``[start, end]``, as a pushable range on microseconds."""
    epoch = dt.date(1970, 1, 1)
    lo = (_as_date(start) - epoch).days * MICROS_PER_DAY
    hi = ((_as_date(end) - epoch).days + 1) * MICROS_PER_DAY
    return (F.col(micros) >= F.lit(lo)) & (F.col(micros) < F.lit(hi))


def scan_export_shards(
    spark: SparkSession,
    path: str,
    start: dt.date | str | None = DEFAULT_START,
    end: dt.date | str | None = DEFAULT_END,
) -> DataFrame:
    """Read the export, keeping only shards and event days inside the window.

    ``start``/``end`` of None read everything. The schema is validated before
    any data is touched.
    """
    raw = spark.read.parquet(path)
    require_columns(raw, REQUIRED_EXPORT_COLUMNS, "export")
    if start is not None and end is not None:
        raw = raw.where(shard_filter(start, end) & event_day_filter(start, end))
    return raw


def scan_window(df: DataFrame, start: dt.date | str, end: dt.date | str, ts_col: str = "created_at") -> DataFrame:
    """Rows whose calendar day of ``ts_col`` lies in ``[start, end]``, both ends inclusive.

    Written as a half-open timestamp range so Parquet receives it as a pushed
    filter instead of a per-row date conversion.
    """
    lo = dt.datetime.combine(_as_date(start), dt.time())
    hi = dt.datetime.combine(_as_date(end) + dt.timedelta(days=1), dt.time())
    t = F.col(ts_col)
    dtype = dict(df.dtypes).get(ts_col, "timestamp_ntz")
    return df.where((t >= F.lit(lo).cast(dtype)) & (t < F.lit(hi).cast(dtype)))


def scan_daily_shards(spark: SparkSession, root: str, start: dt.date | str, end: dt.date | str,
                      prefix: str = "events_") -> DataFrame:
    """Read only the ``<prefix>YYYYMMDD`` shard folders of the window, as one frame.

    The folder list is a glob of the window's dates, so shards outside the
    window are never listed or opened; schemas of older and newer shards are
    merged. The shard date becomes the ``event_date`` column when the files
    do not carry it.
    """
    a, b = _as_date(start), _as_date(end)
    days = [(a + dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((b - a).days + 1)]
    if not days:
        raise ValueError("empty shard window")
    pattern = f"{root.rstrip('/')}/{prefix}{{{','.join(days)}}}"
    raw = spark.read.option("mergeSchema", "true").parquet(pattern)
    if "event_date" not in raw.columns:
        raw = raw.withColumn("event_date", F.regexp_extract(F.col("_metadata.file_path"),
                                                            prefix + r"(\d{8})", 1))
    require_columns(raw, REQUIRED_EXPORT_COLUMNS, "export")
    return raw


def backfill_daily_tables(spark: SparkSession, root: str, output: str, start: dt.date, end: dt.date,
                          prefix: str = "events_") -> DataFrame:
    """Load the window's daily folders as canonical rows, and say what each day held.

    Writes every row of the folders in ``[start, end]`` to ``output``, partitioned by
    ``shard_day``, whatever its event time. Columns that older folders lack are NULL.
    ``output`` must not exist yet. Returns one row per calendar day: ``shard_day, found,
    loaded_rows, late_rows, null_ids``; days without a folder are listed, not an error.
    """
    days = spark.sql(f"SELECT explode(sequence(DATE '{_as_date(start)}', DATE '{_as_date(end)}')) AS shard_day")
    empty = days.select("shard_day", F.lit(False).alias("found"), *[F.lit(0).cast("long").alias(c) for c in ("loaded_rows", "late_rows", "null_ids")])
    try:
        raw = scan_daily_shards(spark, root, start, end, prefix)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty
    # The folder says which day a row belongs to; a folder can have files without rows.
    day_of = lambda path: F.to_date(F.regexp_extract(path, prefix + r"(\d{8})/", 1), "yyyyMMdd")
    files = spark.createDataFrame([(f,) for f in raw.inputFiles()], "path string")
    found = files.select(day_of(F.col("path")).alias("shard_day"), F.lit(True).alias("found")).distinct()
    loaded = flatten_export(raw.withColumn("shard_day", day_of(F.col("_metadata.file_path"))), keep=("shard_day",))
    loaded.write.mode("errorifexists").partitionBy("shard_day").parquet(output)
    counts = (spark.read.schema(loaded.schema).parquet(output).groupBy("shard_day").agg(
        F.count(F.lit(1)).alias("loaded_rows"), F.count_if(F.col("event_day") < F.col("shard_day")).alias("late_rows"),
        F.count_if(F.col("event_id").isNull()).alias("null_ids")))
    return (days.join(found, "shard_day", "left").join(counts, "shard_day", "left")
            .fillna(False, ["found"]).fillna(0, ["loaded_rows", "late_rows", "null_ids"]))


def session_id_column(session_key: str = "cookie") -> Column:
    """Session key: cookie-qualified (default) or the bare ``ga_session_id``."""
    ga = param_value("ga_session_id", "int_value")
    if session_key == "cookie":
        return F.concat(F.col("user_pseudo_id"), F.lit(":"), ga.cast("string"))
    if session_key == "param_only":
        return ga.cast("string")
    raise ValueError("session_key must be 'cookie' or 'param_only'")


def flatten_export(
    raw: DataFrame,
    session_key: str = "cookie",
    paths: dict[str, str] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Map raw export rows onto the canonical event columns, one row per input row.

    ``keep`` names raw columns to carry along after the canonical ones (for
    example ``event_date`` when the source shard matters).
    """
    require_columns(raw, REQUIRED_EXPORT_COLUMNS, "export")
    p = {**DEFAULT_PATHS, **(paths or {})}
    # Each parameter entry is looked up once per row; the outer projection reads its slots.
    entries = raw.select("*", param_entry("value").alias("_pv"), param_entry("ga_session_id").alias("_pg"),
                         param_entry("page_location").alias("_pp"))
    usd = _optional(raw, "event_value_in_usd", "double")
    user_id = _optional(raw, "user_id", "string")
    pseudo = F.col("user_pseudo_id").cast("string")
    items = (F.when(F.col("items").isNotNull(), F.size("items")).cast("int")
             if has_field(raw.schema, "items") else F.lit(None).cast("int"))
    ts = micros_to_ts("event_timestamp")
    ga = F.col("_pg.value.int_value")
    if session_key == "cookie":
        session = F.concat(pseudo, F.lit(":"), ga.cast("string"))
    elif session_key == "param_only":
        session = ga.cast("string")
    else:
        raise ValueError("session_key must be 'cookie' or 'param_only'")
    value = F.coalesce(*[F.col(f"_pv.value.{slot}").cast("double") for slot in NUMERIC_SLOTS], usd)
    cols = [
        F.concat(pseudo, F.lit("|"), F.col("event_timestamp").cast("string"), F.lit("|"), F.col("event_name")).alias("event_id"),
        ts.alias("ts"),
        F.to_date(ts).alias("event_day"),
        F.col("event_name").alias("event_type"),
        user_id.alias("user_id"),
        pseudo.alias("pseudo_id"),
        F.coalesce(user_id, pseudo).alias("actor_id"),
        session.alias("session_id"),
        F.col("_pp.value.string_value").alias("page"),
        _optional(raw, p["browser"], "string").alias("browser"),
        _optional(raw, p["traffic_source"], "string").alias("traffic_source"),
        _optional(raw, p["state"], "string").alias("state"),
        _optional(raw, p["country"], "string").alias("country"),
        _optional(raw, p["device_category"], "string").alias("device_category"),
        _optional(raw, p["platform"], "string").alias("platform"),
        items.alias("n_items"),
        _optional(raw, p["transaction_id"], "string").alias("transaction_id"),
        value.alias("value"),
    ]
    return entries.select(*cols, *[F.col(k) for k in keep])


def ingest_export_shards(
    spark: SparkSession,
    path: str,
    start: dt.date | str | None = DEFAULT_START,
    end: dt.date | str | None = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Prune shards to the window, validate, flatten and (optionally) write by ``event_day``.

    ``start``/``end`` of None load everything.
    With ``output`` the canonical rows are written as Parquet partitioned by
    ``event_day`` into that new folder and the written table is returned;
    otherwise the lazy canonical frame is returned.
    """
    ev = flatten_export(scan_export_shards(spark, path, start, end))
    if output is None:
        return ev
    ev.write.partitionBy("event_day").parquet(output)
    written = spark.read.parquet(output)
    return written.select(*[F.col(n).cast(t).alias(n) for n, t in CANONICAL_COLUMNS])
