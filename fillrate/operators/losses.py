"""Why baths were not fuller: idle time, part-filled runs, unknown capacities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillrate.functions import run_id, stable_sum
from fillrate.operators.broadcast import bounded_broadcast
from fillrate.operators.intervals import allocate_runs
from fillrate.operators.periods import reporting_periods
from fillrate.operators.reports import TOTALS_KEY
from fillrate.operators.runs import productivity_of, run_totals, valid_runs
from fillrate.schemas import RUN_KEY


def productivity_losses(runs: DataFrame, tags: DataFrame, timeline: DataFrame, capacity: DataFrame) -> DataFrame:
    """Each active bath's minutes in a period, split by what they were used for.

    ``idle_minutes`` are the label's minutes without a run (negative where runs
    overlap enough), ``unrated_minutes`` those of runs whose capacity is 0 or
    missing from the lookup, and ``filled_minutes`` the minutes that full baths
    would have needed for the same work.  ``mean_fill`` is how full the rated runs
    were.  ``filled_minutes / period_minutes`` is the productivity of the report
    wherever one calendar row carries the label.
    """
    productivity = productivity_of(F.col("quantity"), F.col("capacity"))
    rated = run_totals(tags, capacity).select(run_id().alias("run_id"), *RUN_KEY, "quantity", "capacity",
                                              productivity.alias("productivity"))
    details = rated.join(valid_runs(runs).select(*RUN_KEY, "start_time", "stop_time"), RUN_KEY)
    periods = reporting_periods(timeline)
    minutes, used = F.col("contributing_minutes"), F.col("capacity") != 0
    found = (allocate_runs(details, periods, keep=("capacity",)).where(F.col("period_id").isNotNull())
             .groupBy(*TOTALS_KEY).agg(
                 F.sum(minutes).alias("_busy"), F.sum(F.when(used, 0).otherwise(minutes)).alias("unrated_minutes"),
                 stable_sum(minutes * F.col("productivity")).alias("filled_minutes")))
    lengths = periods.groupBy("period_id").agg(F.sum("period_minutes").alias("period_minutes"))
    rated_minutes = F.col("_busy") - F.col("unrated_minutes")
    return found.join(bounded_broadcast(lengths), "period_id").select(
        *TOTALS_KEY, "period_minutes", (F.col("period_minutes") - F.col("_busy")).alias("idle_minutes"),
        "unrated_minutes", "filled_minutes",
        F.when(rated_minutes != 0, F.col("filled_minutes") / rated_minutes).alias("mean_fill"))
