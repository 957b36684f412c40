"""Reporting calendar: labels and closed periods.

The calendar lists period starts of several types ('Shiftly', 'Weekly',
'Monthly'); a period lasts until the next start of exactly the same type.
It is a small dimension (a few hundred rows per year), so its one window
has at most one partition per type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillrate.functions import minutes_between, period_id

PERIOD_COLUMNS = ["period_id", "period_start", "period_end", "period_minutes",
                  "period_type", "period_year", "period_interval", "period_name"]


def period_labels(timeline: DataFrame) -> DataFrame:
    """Each calendar row with its ``period_id`` label."""
    return timeline.withColumn("period_id", period_id())


def reporting_periods(timeline: DataFrame) -> DataFrame:
    """Calendar rows as periods with an end and a length in minutes.

    ``period_end`` is the next start of the identical type (so 'Shiftly '
    with a trailing space is a calendar of its own), NULL for the last one;
    rows sharing a start end at that start, except the last of them in
    (year, interval, name) order.  Rows without a start come before all others.  ``period_minutes``
    counts minute boundaries crossed.
    """
    # Ties on the start are broken by the remaining columns so the one row
    # of a tie that reaches the next start is always the same.
    w = Window.partitionBy("period_type").orderBy("period_start", "period_year", "period_interval", "period_name")
    periods = (timeline
               .withColumn("period_end", F.lead("period_start").over(w))
               .withColumn("period_minutes", minutes_between("period_start", "period_end"))
               .withColumn("period_id", period_id()))
    return periods.select(*PERIOD_COLUMNS)


def closed_periods(periods: DataFrame) -> DataFrame:
    """Periods that have an end; the last period of each type never matches runs."""
    return periods.where(F.col("period_end").isNotNull() & F.col("period_start").isNotNull())


def open_periods(timeline: DataFrame) -> DataFrame:
    """The last period of each type, which has no end and receives no runs."""
    return reporting_periods(timeline).where(F.col("period_end").isNull())


def zero_length_periods(timeline: DataFrame) -> DataFrame:
    """Closed periods of zero minutes; weighting by them divides by zero."""
    return reporting_periods(timeline).where(
        F.col("period_end").isNotNull() & (F.col("period_minutes") == 0))


def period_label_collisions(timeline: DataFrame) -> DataFrame:
    """Labels carried by more than one calendar row."""
    return (period_labels(timeline).where(F.col("period_id").isNotNull())
            .groupBy("period_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("period_start").alias("first_start"),
                 F.max("period_start").alias("last_start"))
            .where(F.col("rows") >= 2))
