"""Streaming jobs: final results equal the batch results, across a stop and restart."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from tracklens.plans import jobs
from tracklens.plans.inputs import export_events
from tracklens.sources.tables import read_table
from tracklens.streaming import product as product_streaming
from tracklens.streaming import shards as shard_streaming


def _land(spark, df, folder: str, partition: str, values: list[str]) -> None:
    """Write the rows of the given partition values as arriving folders, oldest first."""
    part = df.where(F.col(partition).cast("string").isin(values))
    part.repartition(partition).write.mode("append").partitionBy(partition).parquet(folder)
    base = time.time() - 1_000_000
    for i, d in enumerate(sorted(os.listdir(folder))):
        if d.startswith(partition + "="):
            for f in os.listdir(os.path.join(folder, d)):
                os.utime(os.path.join(folder, d, f), (base + i, base + i))


def _shards(spark, root):
    return sorted(r[0] for r in read_table(spark, root, "export_events").select("event_date").distinct().collect())


def _canonical_rows(df):
    cols = sorted(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def test_shard_ingest_and_counts_survive_restart(spark, tiny, workdir):
    raw = read_table(spark, tiny, "export_events")
    shards = _shards(spark, tiny)
    landing = os.path.join(workdir, "landing")
    ingest_t, ingest_ck = os.path.join(workdir, "ingest"), os.path.join(workdir, "ingest_ck")
    count_t, count_ck = os.path.join(workdir, "counts"), os.path.join(workdir, "counts_ck")
    kpi_t, kpi_ck = os.path.join(workdir, "kpis"), os.path.join(workdir, "kpis_ck")

    def run_all():
        shard_streaming.stream_shard_ingest(spark, landing, ingest_t, ingest_ck, max_files_per_trigger=16).awaitTermination()
        shard_streaming.stream_daily_event_counts(spark, landing, count_t, count_ck,
                                                  max_files_per_trigger=16).awaitTermination()
        shard_streaming.stream_daily_kpis(spark, landing, kpi_t, kpi_ck, max_files_per_trigger=16).awaitTermination()

    half = len(shards) // 2
    _land(spark, raw, landing, "event_date", shards[:half])
    run_all()
    partial = shard_streaming.ingested_events(spark, ingest_t).count()
    assert 0 < partial < raw.count()
    _land(spark, raw, landing, "event_date", shards[half:])
    run_all()
    run_all()

    batch = export_events(spark, tiny)
    assert _canonical_rows(shard_streaming.ingested_events(spark, ingest_t)) == _canonical_rows(batch)

    expected_counts = (batch.where(F.col("pseudo_id").isNotNull()).groupBy("event_day", "event_type")
                       .agg(F.count_distinct("event_id").alias("events")))
    got_counts = shard_streaming.daily_event_counts(spark, count_t)
    assert sorted(got_counts.collect()) == sorted(expected_counts.collect())

    expected_kpis = batch.groupBy("event_day").agg(F.count_distinct("actor_id").alias("dau"),
                                                   F.count_distinct("session_id").alias("sessions"))
    got_kpis = shard_streaming.daily_kpis(spark, kpi_t)
    assert sorted(got_kpis.collect()) == sorted(expected_kpis.collect())


def test_rows_of_any_lateness_count_towards_their_day(spark, tiny, workdir):
    raw = read_table(spark, tiny, "export_events")
    shards = _shards(spark, tiny)
    landing, target, ck = (os.path.join(workdir, n) for n in ("late", "late_kpis", "late_ck"))
    # The newest shard arrives first, so all others are late, by up to three months; one row is made up to lie far ahead.
    ahead = raw.limit(1).withColumn("event_timestamp", F.col("event_timestamp") + F.lit(400 * 86_400_000_000))
    for part in (raw.where(F.col("event_date") == shards[-1]).unionByName(ahead), raw.where(F.col("event_date") != shards[-1])):
        part.write.mode("append").parquet(landing)
        shard_streaming.stream_daily_kpis(spark, landing, target, ck, max_files_per_trigger=16).awaitTermination()
    expected = export_events(spark, tiny).groupBy("event_day").agg(
        F.count_distinct("actor_id").alias("dau"), F.count_distinct("session_id").alias("sessions")).collect()
    got = shard_streaming.daily_kpis(spark, target).collect()
    assert set(map(tuple, expected)) < set(map(tuple, got)) and len(got) == len(expected) + 1


def test_product_dedupe_stream_keeps_first_copy(spark, odd, workdir):
    raw = read_table(spark, odd, "product_events").withColumn("received_day", F.date_format("received_at", "yyyyMMdd"))
    days = sorted(r[0] for r in raw.select("received_day").distinct().collect())
    landing, target, ck = (os.path.join(workdir, n) for n in ("landing", "target", "ck"))
    third = len(days) // 3
    for chunk in (days[:third], days[third:2 * third], days[2 * third:]):
        _land(spark, raw, landing, "received_day", chunk)
        product_streaming.stream_product_dedupe(spark, landing, target, ck, max_files_per_trigger=20).awaitTermination()
    got = product_streaming.deduped_product_events(spark, target)
    expected = jobs.ingest_product_events(spark, odd, output=os.path.join(workdir, "batch")).select(
        *product_streaming.OUTPUT_COLUMNS)
    ids = [r["event_id"] for r in got.collect()]
    assert len(ids) == len(set(ids))
    assert _canonical_rows(got) == _canonical_rows(expected)
