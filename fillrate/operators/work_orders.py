"""Work orders over their runs: rework after failed runs, lead and waiting times.

A work order's runs are ordered in time within one day each; what a day needs
from the others comes from a table with one row per work order and day.  So a
work order with very many runs is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillrate.functions import micros_of
from fillrate.operators.analytics import run_spans
from fillrate.schemas import BATH_KEY, RUN_KEY


def _next_moments(moments: DataFrame) -> DataFrame:
    """``(wo, start_time, rework)`` rows, one per moment, with the rework flag of
    the work order's next moment as ``redone``."""
    moments = moments.withColumn("_day", F.to_date("start_time"))
    days = moments.groupBy("wo", "_day").agg(F.min_by("rework", "start_time").alias("_first"))
    days = days.withColumn("_after", F.lead("_first").over(Window.partitionBy("wo").orderBy("_day")))
    in_day = Window.partitionBy("wo", "_day").orderBy("start_time")
    return (moments.withColumn("_next", F.lead("rework").over(in_day)).join(days, ["wo", "_day"])
            .select("wo", "start_time", F.coalesce("_next", "_after", F.lit(False)).alias("redone")))


def process_failure_rates(runs: DataFrame, tags: DataFrame,
                          stored: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Per bath: how many runs never completed or had to be redone.

    A run is unfinished if no header of it is 'Completed'.  It is redone if, at the
    next moment when runs with one of its work orders start, one of them carries
    that work order as rework.  Several runs that start together can all be redone
    by one later run; a run without a start can't be redone nor redo another.
    Headers and tags count once, however often they are repeated.

    Only work orders with a rework tag can show that a run was redone, so the tags of
    all others are dropped first.  ``stored`` writes the runs of those left and reads
    them back, as they are needed several times.
    """
    known = runs.dropna(subset=RUN_KEY).groupBy(*RUN_KEY).agg(
        F.min("start_time").alias("start_time"),
        F.max(F.coalesce(F.col("status") == "Completed", F.lit(False))).alias("_completed"))
    loaded = tags.dropna(subset=[*RUN_KEY, "wo"]).select(
        *RUN_KEY, "wo", F.coalesce(F.col("wo_releach") == 1, F.lit(False)).alias("rework"))
    # Repeated tags stay in: grouping them here would bring all tags of a work order together.
    orders = stored(loaded.join(loaded.where("rework").select("wo"), "wo", "left_semi")
                    .join(known.where(F.col("start_time").isNotNull()).select(*RUN_KEY, "start_time"), RUN_KEY))
    moments = _next_moments(orders.groupBy("wo", "start_time").agg(F.max("rework").alias("rework")))
    redone = (orders.join(moments.where("redone"), ["wo", "start_time"], "left_semi")
              .select(*RUN_KEY).distinct().withColumn("_redone", F.lit(True)))
    unfinished, again = ~F.col("_completed"), F.col("_redone").isNotNull()
    return (known.join(redone, RUN_KEY, "left").groupBy(*BATH_KEY)
            .agg(F.count(F.lit(1)).alias("runs"), F.count_if(unfinished).alias("unfinished_runs"),
                 F.count_if(again).alias("redone_runs"), F.count_if(unfinished | again).alias("failed_runs"))
            .withColumn("failure_rate", F.col("failed_runs") / F.col("runs")))


def work_order_lead_times(runs: DataFrame, tags: DataFrame) -> DataFrame:
    """Per work order: time from its first start to its last stop, busy and waiting.

    A run lasts from the earliest start to the latest stop of its valid headers.
    Time in which several runs of a work order overlap is busy once: each run adds
    what lies beyond the furthest stop of all runs that started before it, those of
    earlier days included.  Times are whole microseconds.
    """
    spans = run_spans(runs).select(*RUN_KEY, "start_time", "stop_time", micros_of("start_time").alias("_start"),
                                   micros_of("stop_time").alias("_stop"), F.to_date("start_time").alias("_day"))
    orders = tags.dropna(subset=[*RUN_KEY, "wo"]).select("wo", *RUN_KEY).distinct().join(spans, RUN_KEY)
    before = (Window.unboundedPreceding, -1)
    days = orders.groupBy("wo", "_day").agg(F.max("_stop").alias("_stop"))
    days = days.select("wo", "_day", F.max("_stop").over(
        Window.partitionBy("wo").orderBy("_day").rowsBetween(*before)).alias("_carried"))
    in_day = Window.partitionBy("wo", "_day").orderBy("_start", "_stop").rowsBetween(*before)
    free = F.greatest("_start", "_reached", "_carried")  # greatest() skips NULLs
    pieces = (orders.withColumn("_reached", F.max("_stop").over(in_day)).join(days, ["wo", "_day"])
              .withColumn("_busy", F.greatest(F.col("_stop") - free, F.lit(0))))
    lead = F.col("_last") - F.col("_first")
    # first per bath, so that baths are counted without holding a work order's runs together
    per_bath = pieces.groupBy("wo", *BATH_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("start_time").alias("start"), F.max("stop_time").alias("stop"),
        F.min("_start").alias("_first"), F.max("_stop").alias("_last"), F.sum("_busy").alias("_busy"))
    return per_bath.groupBy("wo").agg(
        F.sum("n").alias("runs"), F.count(F.lit(1)).alias("baths"), F.min("start").alias("first_start"),
        F.max("stop").alias("last_stop"), F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.sum("_busy").alias("busy_us")).select(
        "wo", "runs", "baths", "first_start", "last_stop", lead.alias("lead_us"), "busy_us",
        (lead - F.col("busy_us")).alias("waiting_us"))
