"""Locating and reading the input tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a dataset folder."""
    return spark.read.parquet(table_path(root, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet.

    Any other fault, such as a broken schema, is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def has_field(schema: StructType, path: str) -> bool:
    """True when the dotted ``path`` exists in ``schema`` (through nested structs)."""
    current = schema
    for part in path.split("."):
        if not isinstance(current, StructType) or part not in current.fieldNames():
            return False
        current = current[part].dataType
    return True


def require_columns(df: DataFrame, required: tuple[str, ...], what: str) -> None:
    """Fail naming every missing required column, before any data is read or written."""
    missing = [c for c in required if not has_field(df.schema, c)]
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")
