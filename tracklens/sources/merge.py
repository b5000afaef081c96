"""Incremental merge of daily export shards into a canonical event table.

Each run takes one shard, flattens it and upserts it by ``event_id``. The
target is kept by the event's own day; an event id always maps to one
day (the id contains the event time), so an upsert reads and rewrites only the
few days the shard touches, never the whole table. When rows of one id
differ between shards, the row from the latest shard wins, so shards may be
merged in any order and any number of times.

Days are written as new versions (`tracklens.sources.versions`) that become
current together once all are complete: a merge that stops at any moment leaves
the table as it was, and no earlier file is replaced.

A ledger of merged shards makes the job resumable: after a stop, the next
call merges the first shard not in the ledger. The ledger is written after
the data, so a shard interrupted between the two is simply merged again,
which changes nothing. When several shards are due, the export is first laid
out by shard, so that it is read once and not once for each of them.

Under the target folder, ``events/`` has the canonical rows plus ``_shard``,
``quarantine/`` the rows without an event id by shard, and ``ledger/`` the shards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.session import scratch_path
from tracklens.sources.export import CANONICAL_COLUMNS, CANONICAL_NAMES, flatten_export, scan_export_shards
from tracklens.sources.tables import read_if_written
from tracklens.sources.versions import read_versions, write_parts, write_version

#: Part of the events whose time is missing.
NO_DAY = "none"


def _paths(target: str) -> tuple[str, str, str]:
    t = target.rstrip("/")
    return f"{t}/events", f"{t}/quarantine", f"{t}/ledger"


def merged_shards(spark: SparkSession, target: str) -> list[str]:
    """Shards already recorded in the ledger, ascending."""
    ledger = read_if_written(spark, _paths(target)[2])
    return sorted(r["shard"] for r in ledger.select("shard").distinct().collect()) if ledger is not None else []


def source_shards(spark: SparkSession, source: str) -> list[str]:
    """Distinct shard names of the source export (one per day), ascending."""
    shards = spark.read.parquet(source).select(F.col("event_date").cast("string").alias("s")).distinct()
    return sorted(r["s"] for r in shards.collect())


def canonical_source(spark: SparkSession, source: str) -> DataFrame:
    """Canonical rows of the whole source export with the shard each came from (lazy)."""
    return flatten_export(scan_export_shards(spark, source, None, None), keep=("event_date",))


def laid_out_by_shard(flat: DataFrame, shards: list[str]) -> DataFrame:
    """The canonical rows of ``shards``, written once with a folder for each, so that a merge reads its own shard alone."""
    path = scratch_path(flat.sparkSession, "shards")
    rows = flat.where(F.col("event_date").cast("string").isin(shards))
    rows.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(path)
    return flat.sparkSession.read.schema(flat.schema).parquet(path)


def merge_shard(spark: SparkSession, source: str, target: str, shard: str, canonical: DataFrame | None = None) -> None:
    """Upsert one shard into the target table; rerunning the same shard changes nothing."""
    events_path, quarantine_path, ledger_path = _paths(target)
    flat = canonical if canonical is not None else canonical_source(spark, source)
    rows = (flat.where(F.col("event_date").cast("string") == F.lit(shard))
            .drop("event_date").withColumn("_shard", F.lit(shard)))
    day = F.coalesce(F.col("event_day").cast("string"), F.lit(NO_DAY))
    touched = rows.groupBy(day.alias("day")).agg(F.count("event_id").alias("with_id"), F.count(F.lit(1)).alias("rows")).collect()
    days = [r["day"] for r in touched if r["with_id"]]
    if days:
        # The shard comes first, so the greatest row is one of the latest shard, and ties are always settled alike.
        payload = F.struct("_shard", *[c for c in CANONICAL_NAMES if c != "event_id"]).alias("_r")
        combined = rows.where(F.col("event_id").isNotNull()).select("event_id", payload)
        existing = read_versions(spark, events_path, days)
        if existing is not None:
            combined = combined.unionByName(existing.select("event_id", payload))
        latest = combined.groupBy("event_id").agg(F.max("_r").alias("_r")).select("event_id", "_r.*")
        write_parts(latest.withColumn("day", day), events_path, "day", days)
    if any(r["rows"] > r["with_id"] for r in touched):
        write_version(rows.where(F.col("event_id").isNull()), quarantine_path, shard)
    entry = (shard, dt.datetime.strptime(shard, "%Y%m%d").date(), dt.datetime.now())
    spark.createDataFrame([entry], "shard string, shard_day date, merged_at timestamp_ntz").write.mode("append").parquet(ledger_path)


def merge_shards(spark: SparkSession, source: str, target: str, shards: list[str] | None = None,
                 limit: int | None = None) -> list[str]:
    """Merge every shard not yet in the ledger, oldest first; returns the shards merged.

    ``shards`` restricts the candidates (for example one shard for a daily
    run); ``limit`` stops after that many shards, as a scheduler would.
    """
    done = set(merged_shards(spark, target))
    todo = [s for s in (shards if shards is not None else source_shards(spark, source)) if s not in done]
    if limit is not None:
        todo = todo[:limit]
    flat = canonical_source(spark, source)
    if len(todo) > 1:
        flat = laid_out_by_shard(flat, todo)
    for shard in todo:
        merge_shard(spark, source, target, shard, canonical=flat)
    return todo


def _rows(spark: SparkSession, table: str, *more: str) -> DataFrame:
    found = read_versions(spark, table)
    schema = ", ".join([f"{n} {t}" for n, t in CANONICAL_COLUMNS] + [f"{n} string" for n in more])
    return found.select(*CANONICAL_NAMES, *more) if found is not None else spark.createDataFrame([], schema)


def merged_events(spark: SparkSession, target: str) -> DataFrame:
    """The canonical event table as merged so far (empty before the first shard)."""
    return _rows(spark, _paths(target)[0])


def quarantined_events(spark: SparkSession, target: str) -> DataFrame:
    """Rows without an event id, with the shard they came from (empty if none were quarantined)."""
    return _rows(spark, _paths(target)[1], "_shard")
