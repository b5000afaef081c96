"""Streaming load of subscription app events that drops redelivered messages.

Copies of a message can arrive minutes or months apart, so a time-bounded
deduplication state would let late copies through. The output table itself
is the state: each micro-batch keeps the earliest-received copy per message
id within the batch, drops ids already written by earlier batches (an
anti-join on the id column only), and writes into its own ``batch_id``
partition. A batch replayed after a restart sees only earlier batches and
overwrites its own partition, so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tracklens.sources.product import dedupe_product_events
from tracklens.sources.tables import read_if_written

OUTPUT_COLUMNS = ("event_id", "ts", "received_at", "event_type", "user_id", "pseudo_id")


def product_stream(spark: SparkSession, landing: str, schema: StructType | None = None,
                   max_files_per_trigger: int = 1) -> DataFrame:
    """Product events of a landing folder as a stream, files in arrival order."""
    schema = schema or spark.read.parquet(landing).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)


def _dedupe_writer(spark: SparkSession, target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        firsts = dedupe_product_events(batch).select(*OUTPUT_COLUMNS)
        written = read_if_written(spark, target)
        if written is not None:
            seen = written.where(F.col("batch_id") < F.lit(batch_id)).select("event_id")
            firsts = firsts.join(seen, "event_id", "left_anti")
        (firsts.withColumn("batch_id", F.lit(batch_id))
               .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("batch_id").parquet(target))
    return write


def stream_product_dedupe(spark: SparkSession, landing: str, target: str, checkpoint: str,
                          max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Load product events as they arrive, keeping the first-received copy of each message."""
    stream = product_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_dedupe_writer(spark, target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def deduped_product_events(spark: SparkSession, target: str) -> DataFrame:
    """Rows written so far by ``stream_product_dedupe``."""
    return spark.read.parquet(target).select(*OUTPUT_COLUMNS)
