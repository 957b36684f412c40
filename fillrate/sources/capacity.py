"""The bath capacity lookup as a literal table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fillrate.schemas import BATH_CAPACITY

# Default capacity lookup rows as (product_size, fixture_type, bath_capacity).
# The key (1, 2) appears twice and (1, 1) is missing; the rows are kept as
# they were first entered, and callers can pass a corrected lookup instead.
SHIPPED_CAPACITY = [
    (3, 2, 960),
    (3, 1, 440),
    (2, 2, 960),
    (2, 1, 696),
    (1, 2, 960),
    (1, 2, 720),
]


def capacity_table(spark: SparkSession, rows: Iterable[tuple] = SHIPPED_CAPACITY) -> DataFrame:
    """Build the capacity lookup from ``(product_size, fixture_type, capacity)``
    rows, numbering them from 1 in the given order (the lookup's ``uid``)."""
    numbered = [(i, *row) for i, row in enumerate(rows, start=1)]
    return spark.createDataFrame(numbered, BATH_CAPACITY)
