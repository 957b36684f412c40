"""Interval join of runs with reporting periods.

A run ``[s, e]`` and a period ``[a, b]`` are both closed; they overlap when
``s <= b`` and ``e >= a``.  Spark has no range-join operator and would plan
a nested loop (every run against every period), so the join is done on
time bins: both sides are exploded into the bins they touch, joined on the
bin with a hash join, and a pair is kept only in the bin that holds
``greatest(s, a)``, so it appears exactly once with no ``distinct`` (which
would also collapse genuinely repeated runs).

The work is proportional to the output: a run touches about
``duration / bin + 1`` bins and each bin holds a handful of periods.  Run
bins are clamped to the calendar's range, so a run left open for months
costs no more bins than the calendar has.  The calendar side is small and
broadcast after a size check; above the limit Spark shuffles on the bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillrate.functions import minute_index, minutes_between
from fillrate.operators.broadcast import broadcast_if

DAY_MINUTES = 1440

# Labels of the four ways a run can meet a period.
FULL_RUN = "Full Run"
STARTS_IN_PERIOD = "Partial Run. Start in Period"
ENDS_IN_PERIOD = "Partial Run. End in Period"
FULL_PERIOD = "Full Reporting Period"

ALLOCATION_COLUMNS = [
    "period_id", "period_start", "period_end", "period_minutes", "run_id", "equipment_id",
    "bath_no", "run_number", "quantity", "productivity", "start_time", "stop_time",
    "run_minutes", "overlap_type", "contributing_minutes",
]


def _bin_of(c, bin_minutes: int):
    return F.floor(minute_index(c) / F.lit(bin_minutes)).cast("long")


def calendar_stats(right: DataFrame, right_start: str = "period_start", right_end: str = "period_end",
                   bin_minutes: int = DAY_MINUTES) -> dict:
    """Row count, exploded bin count and bin range of the closed intervals of
    a small calendar, in one pass (the size check behind its broadcast)."""
    closed = (F.col(right_start).isNotNull() & F.col(right_end).isNotNull()
              & (F.col(right_end) >= F.col(right_start)))
    row = right.agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count(F.when(closed, 1)).alias("rows"),
        F.sum(F.when(closed, _bin_of(right_end, bin_minutes) - _bin_of(right_start, bin_minutes) + 1))
        .alias("bins"),
        F.min(F.when(closed, _bin_of(right_start, bin_minutes))).alias("lo"),
        F.max(F.when(closed, _bin_of(right_end, bin_minutes))).alias("hi"),
    ).first()
    return row.asDict()


def overlap_join(left: DataFrame, right: DataFrame, left_start: str, left_end: str,
                 right_start: str, right_end: str, bin_minutes: int = DAY_MINUTES,
                 stats: dict | None = None) -> DataFrame:
    """All pairs of a ``left`` and a ``right`` row whose closed intervals meet.

    ``right`` is the small side (a calendar); ``stats`` may pass its
    :func:`calendar_stats` when they are already known.  Rows of either side
    with a NULL bound or an end before the start match nothing.
    """
    def bin_of(c):
        return _bin_of(c, bin_minutes)

    if stats is None:
        stats = calendar_stats(right, right_start, right_end, bin_minutes)
    right = right.where(F.col(right_start).isNotNull() & F.col(right_end).isNotNull()
                        & (F.col(right_end) >= F.col(right_start)))
    left = left.where(F.col(left_end) >= F.col(left_start))
    if not stats["rows"]:
        return left.join(right, F.lit(False), "inner")
    lo, hi = int(stats["lo"]), int(stats["hi"])

    first = F.greatest(bin_of(left_start), F.lit(lo))
    last = F.least(bin_of(left_end), F.lit(hi))
    left_bins = (left.where((bin_of(left_end) >= lo) & (bin_of(left_start) <= hi))
                 .withColumn("_bin", F.explode(F.sequence(first, last))))
    right_bins = right.withColumn("_bin", F.explode(F.sequence(bin_of(right_start), bin_of(right_end))))
    right_bins = broadcast_if(right_bins, int(stats["bins"]))

    s, e = F.col(left_start), F.col(left_end)
    a, b = F.col(right_start), F.col(right_end)
    pairs = left_bins.join(right_bins, "_bin", "inner").where(
        (s <= b) & (e >= a) & (F.col("_bin") == bin_of(F.greatest(s, a))))
    return pairs.drop("_bin")


def allocate_runs(details: DataFrame, periods: DataFrame, bin_minutes: int = DAY_MINUTES,
                  stats: dict | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split each valid run over every closed period it meets.

    One row per case that holds for a run-period pair: 'Full Run' (the run
    lies within the period), 'Partial Run. Start in Period', 'Partial Run.
    End in Period' and 'Full Reporting Period' (the run spans the period).
    The last case overlaps the other three on shared edges, so such a pair
    yields two rows, one per case.  Contributing
    minutes run from ``max(s, a)`` to ``min(e, b)``; quantity is not prorated.
    ``keep`` names further columns of either side for the result.
    """
    pairs = overlap_join(details, periods, "start_time", "stop_time",
                         "period_start", "period_end", bin_minutes, stats)
    s, e = F.col("start_time"), F.col("stop_time")
    a, b = F.col("period_start"), F.col("period_end")
    cases = F.array_compact(F.array(
        F.when((a <= s) & (e <= b), F.lit(FULL_RUN)),
        F.when((a <= s) & (s <= b) & (b < e), F.lit(STARTS_IN_PERIOD)),
        F.when((s < a) & (a <= e) & (e <= b), F.lit(ENDS_IN_PERIOD)),
        F.when((s <= a) & (b <= e), F.lit(FULL_PERIOD)),
    ))
    return (pairs
            .withColumn("overlap_type", F.explode(cases))
            .withColumn("run_minutes", minutes_between(s, e))
            .withColumn("contributing_minutes", minutes_between(F.greatest(s, a), F.least(e, b)))
            .select(*ALLOCATION_COLUMNS, *keep))


def allocations_of_type(allocations: DataFrame, overlap_type: str) -> DataFrame:
    """The allocation rows of one overlap case."""
    return allocations.where(F.col("overlap_type") == overlap_type)
