"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.session import checkpoint_root


def _written(links: DataFrame, folder: str) -> DataFrame:
    links.write.parquet(folder)
    return links.sparkSession.read.schema(links.schema).parquet(folder)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the least node it reaches.

    Alternates two steps until nothing changes: every node's larger neighbours move to
    its least neighbour, then its smaller ones do. The number of rounds grows with the
    logarithm of the longest path, and no group of neighbours has to fit in one task.
    Rows with a null end are left out. Each round is written to the checkpoint folder.
    """
    spark = links.sparkSession
    root = f"{checkpoint_root(spark)}/components-{uuid.uuid4().hex[:12]}"
    # All that follows starts from this copy, so that the links are worked out once.
    usable = _written(links.select("a", "b").filter("a IS NOT NULL AND b IS NOT NULL"), f"{root}/links")
    alone = usable.filter("a = b").select("a").distinct()
    down = usable.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    down, before, turn = _written(down, f"{root}/0"), None, 0
    while (state := _state(down)) != before:
        before, turn = state, turn + 1
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        # A node with no smaller neighbour is the least of its own neighbourhood.
        moved = down.join(least.select(F.col("a").alias("b"), "m"), "b", "left").select("a", F.coalesce("m", "b").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
        lowest = moved.groupBy("a").agg(F.min("b").alias("m"))
        joined = moved.join(lowest, "a")
        smaller = joined.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = _written(smaller.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct(), f"{root}/{turn}")
    members = down.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    lone = alone.join(down.select("a").unionByName(down.select(F.col("b").alias("a"))).distinct(), "a", "left_anti")
    return members.unionByName(roots).unionByName(lone.select(F.col("a").alias("node"), F.col("a").alias("component")))
