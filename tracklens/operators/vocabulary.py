"""The role vocabulary: labels, classes, expected parameters and fix routes of events.

The vocabulary is data (a small table), never a list of required events. It
is joined as a broadcast lookup only after its size has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def small_lookup(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    The check is one cheap count of the (small) lookup. A larger lookup is
    returned unhinted and Spark plans an ordinary shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
