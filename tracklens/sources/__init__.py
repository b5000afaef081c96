"""Readers, canonical adapters and result sinks."""

from tracklens.sources.export import (
    CANONICAL_COLUMNS,
    flatten_export,
    ingest_export_shards,
    scan_export_shards,
)
from tracklens.sources.product import dedupe_product_events, ingest_product_events, product_rows
from tracklens.sources.tables import read_table, table_path
from tracklens.sources.web import adapt_web, ingest_web_events

__all__ = [
    "CANONICAL_COLUMNS",
    "adapt_web",
    "dedupe_product_events",
    "flatten_export",
    "ingest_export_shards",
    "ingest_product_events",
    "ingest_web_events",
    "product_rows",
    "read_table",
    "scan_export_shards",
    "table_path",
]
