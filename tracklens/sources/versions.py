"""Tables written in versions: a stopped or repeated write never harms what is there.

A table has parts (a day, a run, or one for the whole table). A write puts its rows in a
new folder and then adds an entry for it to the table's log; only folders with an entry
are read, the newest of each part. A write that stops before its entry changes nothing,
and no file of an earlier write is touched. One writer at a time is assumed.

Layout: ``data/part=<part>/<version>/``, or ``data/<version>/<column>=<part>/`` for parts
written together, and ``log/``. Folders that are no longer current can be archived at any time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.sources.tables import read_if_written

WHOLE = "whole"


def write_version(df: DataFrame, table: str, part: str = WHOLE) -> str:
    """Write all rows of one part and make them current; returns the version's folder."""
    folder = f"data/part={part}/{uuid.uuid4().hex}"
    df.write.parquet(f"{table.rstrip('/')}/{folder}")
    enter(df.sparkSession, table, {part: folder})
    return folder


def write_parts(df: DataFrame, table: str, column: str, parts: list[str]) -> None:
    """Write several parts in one job and make them current together.

    ``column`` names the part of each row and is not kept; ``parts`` has all its values.
    """
    folder = f"data/{uuid.uuid4().hex}"
    df.write.partitionBy(column).parquet(f"{table.rstrip('/')}/{folder}")
    enter(df.sparkSession, table, {part: f"{folder}/{column}={part}" for part in parts})


def enter(spark: SparkSession, table: str, folders: dict[str, str]) -> None:
    """Make the written folders current for their parts, all at once."""
    log = read_if_written(spark, f"{table.rstrip('/')}/log")
    turn = 1 + ((log.agg(F.max("turn")).first()[0] or 0) if log is not None else 0)
    rows = [(part, folder, turn) for part, folder in folders.items()]
    spark.createDataFrame(rows, "part string, folder string, turn long").coalesce(1).write.mode("append").parquet(f"{table.rstrip('/')}/log")


def current_folders(spark: SparkSession, table: str) -> dict[str, str]:
    """The newest entered folder of each part."""
    log = read_if_written(spark, f"{table.rstrip('/')}/log")
    if log is None:
        return {}
    return {r["part"]: r["folder"] for r in log.groupBy("part").agg(F.max_by("folder", "turn").alias("folder")).collect()}


def read_versions(spark: SparkSession, table: str, parts: list[str] | None = None) -> DataFrame | None:
    """The current rows of the named parts, or of all; None if there are none."""
    found = current_folders(spark, table)
    paths = [f"{table.rstrip('/')}/{folder}" for part, folder in sorted(found.items()) if parts is None or part in parts]
    return spark.read.parquet(*paths) if paths else None
