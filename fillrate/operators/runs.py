"""Run-level operators: capacity lookup, run totals, productivity, details.

A run is identified by ``(equipment_id, bath_no, run_number)``; text keys are
compared exactly and a NULL key part never equals anything in a join, but
NULL parts do form their own groups when aggregating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillrate.functions import run_id, stable_sum
from fillrate.operators.broadcast import bounded_broadcast
from fillrate.schemas import RUN_KEY, RUN_TAGS


def _capacity_side(capacity: DataFrame) -> DataFrame:
    cap = capacity.select(F.col("uid").alias("capacity_uid"), "fixture_type",
                          "product_size", "bath_capacity")
    return bounded_broadcast(cap)


def attach_capacity(tags: DataFrame, capacity: DataFrame) -> DataFrame:
    """Each tag with every capacity row of equal fixture type and product size.

    Left join: a tag without a match keeps NULL ``capacity_uid`` and
    ``bath_capacity``; a key entered twice in the lookup yields two rows.
    The lookup is a small dimension, broadcast after a size check so the tag
    table is never shuffled for it.
    """
    cap = _capacity_side(capacity)
    joined = tags.join(cap, ["fixture_type", "product_size"], "left")
    return joined.select(*[f.name for f in RUN_TAGS.fields], "capacity_uid", "bath_capacity")


def run_totals(tags: DataFrame, capacity: DataFrame, part: tuple[str, ...] = ()) -> DataFrame:
    """Per run: summed quantity and smallest capacity over tag-capacity pairs.

    NULL quantities and NULL or missing capacities count as 0 before
    aggregating, so a single unmatched tag makes the run's capacity 0.  The
    aggregation is partial on the map side, so a busy bench costs no skew.
    ``part`` names further tag columns to split each run by.
    """
    pairs = capacity_pairs(tags, capacity, part)
    return pairs.groupBy(*RUN_KEY, *part).agg(
        F.sum(F.coalesce("wo_quantity", F.lit(0))).alias("quantity"),
        F.min(F.coalesce("bath_capacity", F.lit(0))).alias("capacity"),
    )


def capacity_pairs(tags: DataFrame, capacity: DataFrame, part: tuple[str, ...] = ()) -> DataFrame:
    """Run key, ``part``, quantity and capacity of every tag-capacity pair (left join)."""
    cap = _capacity_side(capacity).select("fixture_type", "product_size", "bath_capacity")
    slim = tags.select(*RUN_KEY, *part, "fixture_type", "product_size", "wo_quantity")
    return slim.join(cap, ["fixture_type", "product_size"], "left")


def productivity_of(quantity: Column, capacity: Column) -> Column:
    """``quantity / capacity`` as a double, 0 when the capacity is 0."""
    return F.when(capacity != 0, quantity.cast("double") / capacity.cast("double")).otherwise(F.lit(0.0))


def run_productivity(tags: DataFrame, capacity: DataFrame) -> DataFrame:
    """How full each run was: total quantity over the smallest capacity.

    Not capped at 1 and may be negative (negative quantities are summed as
    they are).  Columns: run_id, run key, quantity, productivity.
    """
    totals = run_totals(tags, capacity)
    return totals.select(
        run_id().alias("run_id"), *RUN_KEY, "quantity",
        productivity_of(F.col("quantity"), F.col("capacity")).alias("productivity"),
    )


def run_productivity_by_tag(tags: DataFrame, capacity: DataFrame) -> DataFrame:
    """The alternative measure: the sum of each tag's own quantity / capacity.

    A pair with NULL, zero or no capacity adds 0.  The ratio sum uses the
    reproducible fixed-point sum (see :mod:`fillrate.functions.sums`).
    """
    pairs = capacity_pairs(tags, capacity)
    qty = F.coalesce("wo_quantity", F.lit(0))
    ratio = F.when(F.coalesce("bath_capacity", F.lit(0)) != 0,
                   qty.cast("double") / F.col("bath_capacity").cast("double")).otherwise(F.lit(0.0))
    return pairs.groupBy(*RUN_KEY).agg(F.sum(qty).alias("quantity"),
                                       stable_sum(ratio).alias("productivity"))


def run_keys(runs: DataFrame) -> DataFrame:
    """Every run header with its text ``run_id``."""
    return runs.withColumn("run_id", run_id())


def valid_runs(runs: DataFrame) -> DataFrame:
    """Headers whose interval is possible: both times set and stop >= start.

    Status is not filtered; a NULL time fails the comparison and drops out.
    """
    return runs.where(F.col("stop_time") >= F.col("start_time"))


def run_details(productivity: DataFrame, runs: DataFrame) -> DataFrame:
    """Run productivity joined to each valid header with an equal run key.

    Two equal headers give two rows; runs without a header and headers
    without tags drop out.  Both sides are large, so Spark plans a
    sort-merge join on the run key (adaptive execution splits a skewed key).
    """
    headers = valid_runs(runs).select(*RUN_KEY, "start_time", "stop_time", "status")
    return productivity.join(headers, RUN_KEY, "inner").select(
        "run_id", *RUN_KEY, "quantity", "productivity", "start_time", "stop_time", "status")
