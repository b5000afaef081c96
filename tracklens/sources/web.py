"""The flat clickstream table and its canonical form.

A flat table has one row per event with scalar columns. ``adapt_web`` maps
whichever of the known columns exist onto the canonical columns; the columns
every analysis needs are required and fail by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.sources.tables import require_columns

REQUIRED_WEB_COLUMNS = ("id", "created_at", "session_id", "event_type")

# Canonical name -> flat-table column for the optional columns.
DEFAULT_WEB_MAPPING = {
    "user_id": "user_id",
    "page": "uri",
    "browser": "browser",
    "traffic_source": "traffic_source",
    "state": "state",
}

WEB_CANONICAL = [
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
]


def adapt_web(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Canonical rows of a flat clickstream, one per input row, values unchanged.

    Text is not trimmed or case-folded: padded or differently cased values
    stay distinct, as they are in the source.
    """
    require_columns(df, REQUIRED_WEB_COLUMNS, "flat event table")
    m = {**DEFAULT_WEB_MAPPING, **(mapping or {})}

    def opt(name: str):
        src = m.get(name)
        if src and src in df.columns:
            return F.col(src).cast("string")
        return F.lit(None).cast("string")

    ts = F.col("created_at").cast("timestamp_ntz")
    user = opt("user_id")
    return df.select(
        F.col("id").cast("string").alias("event_id"),
        ts.alias("ts"),
        F.to_date(ts).alias("event_day"),
        F.col("event_type").cast("string").alias("event_type"),
        user.alias("user_id"),
        F.lit(None).cast("string").alias("pseudo_id"),
        user.alias("actor_id"),
        F.col("session_id").cast("string").alias("session_id"),
        opt("page").alias("page"),
        opt("browser").alias("browser"),
        opt("traffic_source").alias("traffic_source"),
        opt("state").alias("state"),
    )


def ingest_web_events(spark: SparkSession, path: str, output: str | None = None,
                      mapping: dict[str, str] | None = None) -> DataFrame:
    """Read a flat clickstream, map it to canonical columns and optionally write it.

    Validation happens before anything is written, so a missing required
    column leaves no partial output behind. ``output`` must not exist yet;
    existing data is never replaced.
    """
    ev = adapt_web(spark.read.parquet(path), mapping)
    if output is None:
        return ev
    ev.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)
