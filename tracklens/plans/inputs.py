"""Input frames shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklens.sources.export import flatten_export, scan_export_shards
from tracklens.sources.product import dedupe_product_events
from tracklens.sources.tables import read_table, table_path


def export_raw(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row of the nested export (schema validated)."""
    return scan_export_shards(spark, table_path(root, "export_events"), None, None)


def export_events(spark: SparkSession, root: str) -> DataFrame:
    """Canonical rows of the whole export, no window."""
    return flatten_export(export_raw(spark, root))


def web_raw(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the flat clickstream."""
    return read_table(spark, root, "web_events")


def product_events(spark: SparkSession, root: str) -> DataFrame:
    """Canonical product events, each message once however often it was delivered."""
    return dedupe_product_events(read_table(spark, root, "product_events"))


def roles(spark: SparkSession, root: str) -> DataFrame:
    """The role vocabulary."""
    return read_table(spark, root, "event_roles")
