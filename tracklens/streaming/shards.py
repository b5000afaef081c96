"""Streaming over the nested export as daily shards arrive.

Shards land as Parquet files in a folder; the file source picks them up in
arrival order, ``max_files_per_trigger`` at a time. Every sink is
exactly-once across restarts:

* row sinks write each micro-batch into its own ``batch_id`` partition with
  dynamic overwrite, so a batch replayed after a failure replaces its own
  output instead of adding to it;
* daily counts keep the distinct keys they count, each batch's in its own
  partition of the day, and are counted when read. Nothing written before is
  read or replaced, so a stop at any moment loses nothing.

Late rows (an event landing in a later shard) are credited to their own day,
however late: no watermark drops them, and no row with a date in the future
can shut out others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tracklens.sources.export import CANONICAL_NAMES, flatten_export


def export_stream(spark: SparkSession, landing: str, schema: StructType | None = None,
                  max_files_per_trigger: int = 1) -> DataFrame:
    """Raw export rows of a landing folder as a stream (schema read once from the files present)."""
    schema = schema or spark.read.parquet(landing).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing))


def _batch_writer(target: str, *partitions: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partitions, "batch_id").parquet(target))
    return write


def _key_writer(target: str):
    """Sink for the distinct keys of each day in a batch."""
    write = _batch_writer(target, "event_day")
    return lambda batch, batch_id: write(batch.distinct(), batch_id)


def stream_shard_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep a canonical event table current as shards arrive.

    Rows are flattened exactly as in batch ingestion; repeated input rows stay
    repeated and late rows are kept whatever their lateness.
    """
    rows = flatten_export(export_stream(spark, landing, max_files_per_trigger=max_files_per_trigger))
    writer = rows.writeStream.foreachBatch(_batch_writer(target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_events(spark: SparkSession, target: str) -> DataFrame:
    """Canonical rows written so far by ``stream_shard_ingest``."""
    return spark.read.parquet(target).select(*CANONICAL_NAMES)


def stream_daily_event_counts(spark: SparkSession, landing: str, target: str, checkpoint: str,
                              max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the event ids of each UTC day and event name, to be counted by ``daily_event_counts``."""
    ev = flatten_export(export_stream(spark, landing, max_files_per_trigger=max_files_per_trigger))
    keys = ev.where(F.col("pseudo_id").isNotNull()).select("event_day", "event_type", "event_id")
    writer = keys.writeStream.foreachBatch(_key_writer(target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_event_counts(spark: SparkSession, target: str) -> DataFrame:
    """``event_day, event_type, events``: distinct event ids so far; a filter on days reads only those."""
    keys = spark.read.parquet(target)
    return keys.groupBy("event_day", "event_type").agg(F.count_distinct("event_id").alias("events"))


def stream_daily_kpis(spark: SparkSession, landing: str, target: str, checkpoint: str,
                      max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the pairs of user and session of each UTC day, to be counted by ``daily_kpis``."""
    ev = flatten_export(export_stream(spark, landing, max_files_per_trigger=max_files_per_trigger))
    keys = ev.select("event_day", "actor_id", "session_id")
    writer = keys.writeStream.foreachBatch(_key_writer(target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_kpis(spark: SparkSession, target: str) -> DataFrame:
    """``event_day, dau, sessions``: distinct users and sessions so far; a filter on days reads only those."""
    return spark.read.parquet(target).groupBy("event_day").agg(
        F.count_distinct("actor_id").alias("dau"), F.count_distinct("session_id").alias("sessions"))
