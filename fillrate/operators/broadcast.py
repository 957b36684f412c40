"""Broadcast a join side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is ever shipped whole to every executor.
# Calendars and capacity lookups stay far below it; beyond it the join falls
# back to a shuffle join planned by Spark (with adaptive skew handling).
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` if ``df`` has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the side turns out to be large.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_if(df: DataFrame, rows: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when an already measured row count is small enough."""
    return F.broadcast(df) if rows <= max_rows else df
