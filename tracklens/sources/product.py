"""Subscription app events: at-least-once delivered messages.

The collector may deliver a message more than once (same id and payload, a
later ``received_at``). The canonical table keeps one row per message id, the
copy received first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.sources.tables import require_columns

REQUIRED_PRODUCT_COLUMNS = ("id", "created_at", "received_at", "anonymous_id", "event_type")

PRODUCT_CANONICAL = [
    ("event_id", "string"),
    ("ts", "timestamp_ntz"),
    ("received_at", "timestamp_ntz"),
    ("event_day", "date"),
    ("event_type", "string"),
    ("user_id", "string"),
    ("pseudo_id", "string"),
    ("actor_id", "string"),
    ("session_id", "string"),
    ("plan", "string"),
    ("reason", "string"),
    ("amount_usd", "double"),
]


def product_rows(df: DataFrame) -> DataFrame:
    """Canonical columns of every delivered copy (redeliveries still present)."""
    require_columns(df, REQUIRED_PRODUCT_COLUMNS, "product events")

    def opt(name: str, dtype: str = "string"):
        return F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)

    ts = F.col("created_at").cast("timestamp_ntz")
    user = opt("user_id")
    return df.select(
        F.col("id").cast("string").alias("event_id"),
        ts.alias("ts"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        F.to_date(ts).alias("event_day"),
        F.col("event_type").alias("event_type"),
        user.alias("user_id"),
        F.col("anonymous_id").cast("string").alias("pseudo_id"),
        F.coalesce(user, F.col("anonymous_id").cast("string")).alias("actor_id"),
        opt("session_id").alias("session_id"),
        opt("plan").alias("plan"),
        opt("reason").alias("reason"),
        opt("amount_usd", "double").alias("amount_usd"),
    )


def first_copies(messages: DataFrame) -> DataFrame:
    """One delivered row per ``id``, kept whole: the copy with the earliest ``received_at``.

    Copies received at once are compared column by column in the table's order, NULL
    first. A single aggregation keyed by message id; ``min`` over a struct led by
    ``received_at`` combines map-side, so redelivery storms shrink before the shuffle.
    """
    others = [c for c in messages.columns if c not in ("id", "received_at")]
    first = F.min(F.struct("received_at", *[F.col(f"`{c}`") for c in others])).alias("r")
    return messages.groupBy("id").agg(first).select("id", *[F.col(f"r.`{c}`") for c in messages.columns if c != "id"])


def dedupe_product_events(messages: DataFrame) -> DataFrame:
    """Canonical rows of delivered messages, each message once."""
    require_columns(messages, REQUIRED_PRODUCT_COLUMNS, "product events")
    return product_rows(first_copies(messages))


def ingest_product_events(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Load product events, drop redelivered copies and optionally write the canonical table.

    ``output`` must not exist yet; existing data is never replaced.
    """
    ev = dedupe_product_events(spark.read.parquet(path))
    if output is None:
        return ev
    ev.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)
