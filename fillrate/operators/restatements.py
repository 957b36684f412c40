"""How late arrivals change figures that were already published.

Headers and tags come in separate extracts, so a run's productivity can change
when more of its tags arrive.  Each run is kept as versions, one from every
arrival of tags to the next; a period's first figures take the version that was
valid when the period was published, its final figures take the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillrate.functions import run_id, stable_sum
from fillrate.operators.intervals import allocate_runs
from fillrate.operators.periods import reporting_periods
from fillrate.operators.reports import TOTALS_KEY, weight_runs
from fillrate.operators.runs import productivity_of, run_totals, valid_runs
from fillrate.schemas import RUN_KEY

PUBLISHED_AFTER_HOURS = 48


def run_versions(tags: DataFrame, deliveries: DataFrame, capacity: DataFrame) -> DataFrame:
    """Quantity and productivity of each run from ``valid_from`` until ``valid_to``.

    Tags count from the first delivery of their uid, or always (NULL
    ``valid_from``) if no delivery of it has a time; repeated deliveries change
    nothing.  The last version of a run has no ``valid_to``.  Tags are summed per
    run and arrival first, so a window holds no more rows than a run has arrivals.
    """
    first = deliveries.groupBy("uid").agg(F.min("extracted_at").alias("valid_from"))
    keyed = tags.dropna(subset=RUN_KEY)
    parts = (run_totals(keyed, capacity, ("uid",)).join(first, "uid", "left")
             .groupBy(*RUN_KEY, "valid_from").agg(F.sum("quantity").alias("quantity"), F.min("capacity").alias("capacity")))
    by_arrival = Window.partitionBy(*RUN_KEY).orderBy(F.col("valid_from").asc_nulls_first())
    so_far = by_arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (parts.withColumn("valid_to", F.lead("valid_from").over(by_arrival))
            .withColumn("quantity", F.sum("quantity").over(so_far))
            .withColumn("capacity", F.min("capacity").over(so_far))
            .select(run_id().alias("run_id"), *RUN_KEY, "quantity",
                    productivity_of(F.col("quantity"), F.col("capacity")).alias("productivity"), "valid_from", "valid_to"))


def report_restatements(runs: DataFrame, tags: DataFrame, deliveries: DataFrame, timeline: DataFrame,
                        capacity: DataFrame, published_after_hours: int = PUBLISHED_AFTER_HOURS) -> DataFrame:
    """First and final bath totals of every period label.

    The first figures rest on the headers and tags known ``published_after_hours``
    after the latest end of the label's calendar rows; a header without an
    extraction time was always known.  A group that only late rows fill has 0 as
    its first figures.  All versions of a run meet the calendar in one join.
    """
    label = Window.partitionBy("period_id")
    periods = reporting_periods(timeline).withColumn(
        "published", F.max("period_end").over(label) + F.make_dt_interval(hours=F.lit(published_after_hours)))
    headers = valid_runs(runs).select(*RUN_KEY, "start_time", "stop_time", "extracted_at")
    versions = run_versions(tags, deliveries, capacity).join(headers, RUN_KEY)
    state = ("extracted_at", "valid_from", "valid_to", "published")
    rows = weight_runs(allocate_runs(versions, periods, keep=state), state)

    def known(time: str) -> F.Column:
        return F.col(time).isNull() | (F.col(time) <= F.col("published"))

    final = F.col("valid_to").isNull()
    first = known("extracted_at") & known("valid_from") & (final | (F.col("valid_to") > F.col("published")))
    rows = rows.withColumn("_first", first).withColumn("_final", final)

    def figures(name: str) -> list[F.Column]:
        counts = F.col(f"_{name}")
        return [F.coalesce(F.sum(F.when(counts, F.col("quantity"))), F.lit(0)).alias(f"{name}_quantity"),
                F.coalesce(stable_sum(F.when(counts, F.col("weighted_productivity"))), F.lit(0.0))
                .alias(f"{name}_productivity")]

    return (rows.where(F.col("period_id").isNotNull() & (F.col("_first") | F.col("_final")))
            .groupBy(*TOTALS_KEY).agg(*figures("first"), *figures("final"))
            .select(*TOTALS_KEY, "first_quantity", "final_quantity", "first_productivity", "final_productivity"))
