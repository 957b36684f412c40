"""From run-period allocations to the bath productivity reports.

``productivity`` of a bath in a period is the sum over its allocation rows
of ``contributing_minutes / period_minutes x run productivity``: idle time
counts as 0, simultaneous runs add up and values above 1 stay.  Quantity is
the run's whole quantity in every period it meets, so it cannot be summed
across periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillrate.functions import period_id, stable_sum
from fillrate.functions import run_id as run_id_col
from fillrate.operators.broadcast import bounded_broadcast, broadcast_if
from fillrate.operators.intervals import DAY_MINUTES, allocate_runs, calendar_stats
from fillrate.operators.periods import reporting_periods
from fillrate.operators.runs import run_details, run_productivity, run_productivity_by_tag
from fillrate.schemas import BATH_KEY, RUN_KEY

REPORT_COLUMNS = [
    "period_id", "period_start", "period_end", "period_minutes", "period_type", "period_year",
    "period_interval", "period_name", "equipment_id", "bath_no", "quantity", "productivity",
]
DENSE_COLUMNS = [
    "period_id", "period_start", "period_type", "period_year", "period_interval", "period_name",
    "equipment_id", "bath_no", "quantity", "productivity",
]
REPORT_ORDER = ["period_type", "period_year", "period_interval", "period_start",
                "equipment_id", "bath_no"]
TOTALS_KEY = ["period_id", "equipment_id", "bath_no"]


def weight_runs(allocations: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Share of the period each allocation row covers, times run productivity.

    A zero-minute period that a run touches has no defined share and raises
    an error instead of producing a value.  ``keep`` names further columns for
    the result.
    """
    cm = F.col("contributing_minutes").cast("double")
    pm = F.col("period_minutes").cast("double")
    weighting = F.when(pm == 0, F.raise_error(F.concat(
        F.lit("zero-minute reporting period "), F.coalesce(F.col("period_id"), F.lit("NULL")),
        F.lit(" meets a run")))).otherwise(cm / pm)
    return (allocations
            .withColumn("weighting", weighting)
            .select("run_id", "equipment_id", "bath_no", "period_id", "productivity", "quantity",
                    "weighting", (F.col("weighting") * F.col("productivity")).alias("weighted_productivity"), *keep))


def bath_period_totals(weighted: DataFrame) -> DataFrame:
    """Per period label, bench and bath: summed quantity and weighted productivity.

    A NULL label forms its own group.  The hash aggregate is partial on the
    map side, so a bench that holds a large share of all runs only adds a
    few rows per partition to the shuffle.
    """
    return weighted.groupBy(*TOTALS_KEY).agg(
        F.sum("quantity").alias("quantity"),
        stable_sum("weighted_productivity").alias("productivity"),
    )


def attach_periods(totals: DataFrame, periods: DataFrame, calendar_rows: int | None = None) -> DataFrame:
    """Bath totals with the full columns of every period carrying their label.

    A label shared by two calendar rows gives two rows per totals row; NULL
    labels match nothing.  The calendar side is broadcast after a size check
    (``calendar_rows``, an upper bound on its rows, when already known).
    """
    cal = periods.where(F.col("period_id").isNotNull())
    cal = bounded_broadcast(cal) if calendar_rows is None else broadcast_if(cal, calendar_rows)
    return totals.join(cal, "period_id", "inner").select(*REPORT_COLUMNS)


def order_report(report: DataFrame) -> DataFrame:
    """Report order: type, year, interval, start, bench, bath; NULLs first."""
    return report.orderBy(*[F.col(c).asc_nulls_first() for c in REPORT_ORDER])


def allocations_from(runs: DataFrame, tags: DataFrame, timeline: DataFrame, capacity: DataFrame,
                     by_tag: bool = False, bin_minutes: int = DAY_MINUTES,
                     stats: dict | None = None) -> DataFrame:
    """Run-period allocation rows computed from the four input tables."""
    productivity = run_productivity(tags, capacity)
    if by_tag:
        productivity = run_productivity_by_tag(tags, capacity).select(
            run_id_col().alias("run_id"), *RUN_KEY, "quantity", "productivity")
    details = run_details(productivity, runs)
    return allocate_runs(details, reporting_periods(timeline), bin_minutes, stats)


def bath_totals_from(runs: DataFrame, tags: DataFrame, timeline: DataFrame, capacity: DataFrame,
                     by_tag: bool = False, bin_minutes: int = DAY_MINUTES,
                     stats: dict | None = None) -> DataFrame:
    """Bath totals per (period_id, equipment_id, bath_no) from the input tables."""
    return bath_period_totals(weight_runs(
        allocations_from(runs, tags, timeline, capacity, by_tag, bin_minutes, stats)))


def bath_productivity_report(runs: DataFrame, tags: DataFrame, timeline: DataFrame,
                             capacity: DataFrame, by_tag: bool = False,
                             bin_minutes: int = DAY_MINUTES) -> DataFrame:
    """Quantity and time-weighted productivity of each bath in each period
    with activity, one row per bath totals row and calendar row of its label.

    With ``by_tag`` run productivity is the sum of each tag's own fill ratio
    instead of total quantity over the smallest capacity.  Unordered; apply
    :func:`order_report` for the presentation order.  The calendar is sized
    once and the same check serves both joins with it.
    """
    periods = reporting_periods(timeline)
    stats = calendar_stats(periods, bin_minutes=bin_minutes)
    totals = bath_totals_from(runs, tags, timeline, capacity, by_tag, bin_minutes, stats)
    return attach_periods(totals, periods, stats["all_rows"])


def distinct_baths(runs: DataFrame) -> DataFrame:
    """Every (bench, bath) of any run header, invalid and open ones included."""
    return runs.select(*BATH_KEY).distinct()


def _numbered_calendar(timeline: DataFrame) -> tuple[DataFrame, int]:
    """Calendar rows numbered 0..n-1 (the calendar is a small dimension)."""
    labelled = timeline.withColumn("period_id", period_id())
    numbered = labelled.withColumn(
        "_row", F.row_number().over(Window.orderBy("period_type", "period_start", "period_year",
                                                   "period_interval", "period_name")) - 1)
    return numbered, numbered.count()


def period_bath_grid(timeline: DataFrame, runs: DataFrame) -> DataFrame:
    """Every calendar row paired with every distinct (bench, bath).

    The grid is by definition calendar rows x baths.  Each bath row expands
    locally into calendar row numbers, and the calendar's columns are then
    attached by a broadcast hash join on the row number, so the (possibly
    large) bath side is never shuffled and no nested-loop join is planned.
    """
    calendar, n = _numbered_calendar(timeline)
    baths = distinct_baths(runs)
    if n == 0:
        return baths.join(calendar, F.lit(False)).select(
            "period_id", "period_start", "period_type", "period_year", "period_interval",
            "period_name", *BATH_KEY)
    expanded = baths.withColumn("_row", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    grid = expanded.join(bounded_broadcast(calendar), "_row", "inner")
    return grid.select("period_id", "period_start", "period_type", "period_year", "period_interval",
                       "period_name", *BATH_KEY)


def dense_productivity_report(runs: DataFrame, tags: DataFrame, timeline: DataFrame,
                              capacity: DataFrame, fill: bool = True,
                              bin_minutes: int = DAY_MINUTES) -> DataFrame:
    """The report for every calendar row and every bath seen in the headers.

    Each grid row pairs with the bath's totals under its label once per
    calendar row carrying that label.  With ``fill`` a grid row without
    activity appears once with quantity 0 and productivity 0; without it,
    such rows are dropped (the earlier, inner-join form of this report).
    """
    totals = bath_totals_from(runs, tags, timeline, capacity, bin_minutes=bin_minutes)
    labels = bounded_broadcast(timeline.select(period_id().alias("period_id"))
                               .where(F.col("period_id").isNotNull()))
    active = totals.join(labels, "period_id", "inner")
    grid = period_bath_grid(timeline, runs)
    how = "left" if fill else "inner"
    joined = grid.join(active, [grid.period_id == active.period_id,
                                grid.equipment_id == active.equipment_id,
                                grid.bath_no == active.bath_no], how)
    return joined.select(
        grid.period_id, "period_start", "period_type", "period_year", "period_interval",
        "period_name", grid.equipment_id, grid.bath_no,
        F.coalesce(active.quantity, F.lit(0)).cast("long").alias("quantity"),
        F.coalesce(active.productivity, F.lit(0.0)).alias("productivity"))
