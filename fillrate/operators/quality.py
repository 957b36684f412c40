"""Data-quality checks over the loaded tables.

Each check returns the offending rows or keys, so a data team can inspect
them; :func:`data_quality_summary` counts them all in one scorecard.  Keys
compare exactly (case and trailing spaces matter).  Checks over NULL-equal
groupings aggregate in two steps (first per distinct row, then per key), so
a key carrying a large share of all rows is pre-aggregated on the map side
instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillrate.functions import minutes_between, run_id, seconds_between
from fillrate.operators.broadcast import bounded_broadcast
from fillrate.operators.periods import (closed_periods, open_periods, period_label_collisions,
                                        reporting_periods, zero_length_periods)
from fillrate.operators.runs import capacity_pairs, productivity_of, run_totals, valid_runs
from fillrate.schemas import BENCH_RUNS, RUN_KEY, RUN_TAGS

__all__ = [
    "data_quality_summary", "duplicate_capacity_keys", "duplicate_run_headers",
    "headers_without_tags", "inverted_runs", "mixed_fixture_runs", "open_periods", "open_runs",
    "over_capacity_runs", "period_label_collisions", "repeated_tag_rows", "runs_outside_calendar",
    "tags_without_header", "unmatched_capacity_tags", "zero_length_periods", "late_header_arrivals",
    "run_status_mix", "capacity_coverage_by_bench",
]


def _key_present() -> F.Column:
    return F.col("equipment_id").isNotNull() & F.col("bath_no").isNotNull() & F.col("run_number").isNotNull()


def inverted_runs(runs: DataFrame) -> DataFrame:
    """Headers that stop before they start (NULL times are not inverted)."""
    return (runs.where(F.col("stop_time") < F.col("start_time"))
            .withColumn("run_id", run_id())
            .withColumn("minutes_inverted", minutes_between("stop_time", "start_time")))


def open_runs(runs: DataFrame) -> DataFrame:
    """Headers missing a start or a stop time, with which one is missing."""
    start_null, stop_null = F.col("start_time").isNull(), F.col("stop_time").isNull()
    missing = (F.when(start_null & stop_null, F.lit("both"))
               .when(start_null, F.lit("start")).otherwise(F.lit("stop")))
    return runs.where(start_null | stop_null).withColumn("missing", missing)


def duplicate_run_headers(runs: DataFrame) -> DataFrame:
    """Run keys with two or more header rows, how many are exact copies and
    how many distinct statuses they carry."""
    cols = [f.name for f in BENCH_RUNS.fields]
    per_row = runs.where(_key_present()).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy(*RUN_KEY)
            .agg(F.sum("n").alias("headers"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct("status").alias("statuses"))
            .where(F.col("headers") >= 2)
            .select(*RUN_KEY, "headers", (F.col("headers") - F.col("distinct_rows")).alias("exact_copies"),
                    "statuses"))


def headers_without_tags(runs: DataFrame, tags: DataFrame) -> DataFrame:
    """Run keys of the headers for which no tag line exists."""
    headers = runs.where(_key_present()).groupBy(*RUN_KEY).agg(F.count(F.lit(1)).alias("headers"))
    tag_keys = tags.select(*RUN_KEY).distinct()
    return headers.join(tag_keys, RUN_KEY, "left_anti")


def tags_without_header(runs: DataFrame, tags: DataFrame) -> DataFrame:
    """Runs with tag lines but no header; their quantity never reaches the report."""
    per_run = tags.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("tags"), F.sum(F.coalesce("wo_quantity", F.lit(0))).alias("quantity"))
    header_keys = runs.select(*RUN_KEY).distinct()
    return per_run.join(header_keys, RUN_KEY, "left_anti")


def mixed_fixture_runs(tags: DataFrame) -> DataFrame:
    """Runs whose tags use two or more fixture types (ambiguous capacity)."""
    return (tags.groupBy(*RUN_KEY)
            .agg(F.count_distinct("fixture_type").alias("fixture_types"), F.count(F.lit(1)).alias("tags"))
            .where(F.col("fixture_types") >= 2))


def over_capacity_runs(tags: DataFrame, capacity: DataFrame) -> DataFrame:
    """Runs loaded beyond the bath's capacity (productivity above 1)."""
    totals = run_totals(tags, capacity)
    return (totals.withColumn("productivity", productivity_of(F.col("quantity"), F.col("capacity")))
            .where(F.col("productivity") > 1))


def unmatched_capacity_tags(tags: DataFrame, capacity: DataFrame) -> DataFrame:
    """(fixture type, product size) combinations with no capacity entry."""
    per_run = tags.groupBy("fixture_type", "product_size", *RUN_KEY).agg(F.count(F.lit(1)).alias("n"))
    combos = per_run.groupBy("fixture_type", "product_size").agg(
        F.sum("n").alias("tags"), F.count(F.lit(1)).alias("runs"))
    keys = bounded_broadcast(capacity.select("fixture_type", "product_size"))
    return combos.join(keys, ["fixture_type", "product_size"], "left_anti")


def duplicate_capacity_keys(capacity: DataFrame) -> DataFrame:
    """Capacity keys entered more than once."""
    return (capacity.where(F.col("product_size").isNotNull() & F.col("fixture_type").isNotNull())
            .groupBy("product_size", "fixture_type")
            .agg(F.count(F.lit(1)).alias("entries"), F.min("bath_capacity").alias("min_capacity"),
                 F.max("bath_capacity").alias("max_capacity"))
            .where(F.col("entries") >= 2))


def repeated_tag_rows(tags: DataFrame) -> DataFrame:
    """Tag rows present more than once (equal in every column, NULLs equal).

    Nearly all rows are there once, so grouping whole rows would hold the table
    in memory.  Only rows whose digest occurs again are compared in full.
    """
    cols = RUN_TAGS.names
    digest = F.xxhash64(*cols).alias("_digest")
    again = tags.groupBy(digest).agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("_digest")
    return (tags.select(*cols, digest).join(bounded_broadcast(again), "_digest", "left_semi")
            .groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def calendar_coverage(timeline: DataFrame) -> DataFrame:
    """The time covered by closed periods of any type, as disjoint spans.

    Closed periods that overlap or touch merge into one span (gaps and
    islands over the small calendar), so a calendar without holes is a
    single span however many periods it lists.
    """
    spans = closed_periods(reporting_periods(timeline)).select(
        F.col("period_start").alias("a"), F.col("period_end").alias("b"))
    order = Window.orderBy("a", "b")
    reach = F.max("b").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = (spans.withColumn("_new", F.when(reach.isNull() | (F.col("a") > reach), 1).otherwise(0))
               .withColumn("_island", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return islands.groupBy("_island").agg(F.min("a").alias("cover_start"), F.max("b").alias("cover_end"))


def runs_outside_calendar(runs: DataFrame, timeline: DataFrame) -> DataFrame:
    """Valid headers that meet no closed period of any type.

    The calendar is first merged into the disjoint spans it covers; each
    run is then tested against those few spans (broadcast after a size
    check) with the closed-overlap condition, stopping at the first hit.
    """
    cover = bounded_broadcast(calendar_coverage(timeline))
    cond = (F.col("start_time") <= F.col("cover_end")) & (F.col("stop_time") >= F.col("cover_start"))
    return valid_runs(runs).join(cover, cond, "left_anti")


def _checks_per_run(runs: DataFrame, tags: DataFrame, capacity: DataFrame) -> DataFrame:
    """Findings of the seven checks that need no more than one row per run.

    Headers and tags are aggregated by run key and joined once.  A key with a
    NULL part matches nothing, so its headers and tags stay apart.
    """
    start, stop = F.col("start_time"), F.col("stop_time")
    headers = runs.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("headers"), F.count_if(stop < start).alias("inverted"),
        F.count_if(start.isNull() | stop.isNull()).alias("open"))
    loaded = capacity_pairs(tags, capacity).groupBy(*RUN_KEY).agg(
        F.sum(F.coalesce("wo_quantity", F.lit(0))).alias("quantity"),
        F.min(F.coalesce("bath_capacity", F.lit(0))).alias("capacity"),
        (F.min("fixture_type") < F.max("fixture_type")).alias("mixed"), F.count(F.lit(1)).alias("tags"))
    found = {
        "inverted_runs": F.coalesce(F.sum("inverted"), F.lit(0)),
        "open_runs": F.coalesce(F.sum("open"), F.lit(0)),
        "duplicate_run_headers": F.count_if(_key_present() & (F.col("headers") >= 2)),
        "headers_without_tags": F.count_if(_key_present() & F.col("tags").isNull()),
        "tags_without_header": F.count_if(F.col("headers").isNull()),
        "mixed_fixture_runs": F.count_if("mixed"),
        "over_capacity_runs": F.count_if(productivity_of(F.col("quantity"), F.col("capacity")) > 1),
    }
    return (headers.join(loaded, RUN_KEY, "full_outer").agg(*[n.alias(name) for name, n in found.items()])
            .unpivot([], list(found), "check_name", "findings"))


def data_quality_summary(runs: DataFrame, tags: DataFrame, capacity: DataFrame,
                         timeline: DataFrame) -> DataFrame:
    """One row per check with the number of findings."""
    checks = {
        "unmatched_capacity_tags": unmatched_capacity_tags(tags, capacity),
        "duplicate_capacity_keys": duplicate_capacity_keys(capacity),
        "period_label_collisions": period_label_collisions(timeline),
        "zero_length_periods": zero_length_periods(timeline),
        "open_periods": open_periods(timeline),
        "repeated_tag_rows": repeated_tag_rows(tags),
        "runs_outside_calendar": runs_outside_calendar(runs, timeline),
    }
    counts = [df.agg(F.count(F.lit(1)).alias("findings")).select(F.lit(name).alias("check_name"), "findings")
              for name, df in checks.items()]
    out = _checks_per_run(runs, tags, capacity)
    for c in counts:
        out = out.unionByName(c)
    return out


def late_header_arrivals(runs: DataFrame, late_after_hours: float = 48.0) -> DataFrame:
    """Per site and week of extraction: headers and how many arrived late.

    The site is the part of ``equipment_id`` before the first '-'.  A header
    is late when it was extracted more than ``late_after_hours`` after its
    stop time; late headers revise periods that were already reported, so
    their share says how much incremental rework the report needs.  Weeks
    start on Monday (of the extraction date).
    """
    rows = runs.where(F.col("stop_time").isNotNull() & F.col("extracted_at").isNotNull())
    day = F.to_date("extracted_at")
    delay_h = seconds_between("stop_time", "extracted_at") / 3600.0
    keyed = rows.select(F.substring_index("equipment_id", "-", 1).alias("site"),
                        F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7))).alias("week_start"),
                        delay_h.alias("delay_hours"))
    late = F.col("delay_hours") > late_after_hours
    return (keyed.groupBy("site", "week_start")
            .agg(F.count(F.lit(1)).alias("headers"), F.count(F.when(late, 1)).alias("late_headers"),
                 F.max("delay_hours").alias("max_delay_hours"))
            .withColumn("late_share", F.col("late_headers") / F.col("headers")))


def run_status_mix(runs: DataFrame) -> DataFrame:
    """Per bench and week of the run start: headers by status and how many
    are still open.

    Runs that never close keep a ``Running`` header and a NULL stop; a bench
    whose old weeks still carry them has runs stuck in the extract, which
    the report leaves out.  Statuses compare exactly; anything other than
    ``Completed`` or ``Running`` (NULL included) counts as ``other_status``.
    Weeks start on Monday; headers without a start fall in a NULL week.
    """
    day = F.to_date("start_time")
    status = F.col("status")
    keyed = runs.select("equipment_id", F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7))).alias("week_start"),
                        "status", "stop_time")
    return (keyed.groupBy("equipment_id", "week_start")
            .agg(F.count(F.lit(1)).alias("headers"),
                 F.count(F.when(status == "Completed", 1)).alias("completed"),
                 F.count(F.when(status == "Running", 1)).alias("running"),
                 F.count(F.when(status.isNull() | ~status.isin("Completed", "Running"), 1)).alias("other_status"),
                 F.count(F.when(F.col("stop_time").isNull(), 1)).alias("open_headers"))
            .withColumn("running_share", F.col("running") / F.col("headers")))


def capacity_coverage_by_bench(tags: DataFrame, capacity: DataFrame) -> DataFrame:
    """Per bench: loaded tag quantity and the part of it whose (fixture type,
    product size) has no capacity entry.

    Such a tag gives its run capacity 0 and so productivity 0, so a bench
    with a large uncovered share reports far less than it loaded; the share
    says where the lookup needs new rows.  A NULL quantity counts 0; a tag
    with a NULL key part is uncovered.  The lookup's distinct keys are
    broadcast after a size check and the per-bench sums are combined on the
    map side, so a bench carrying most tags is not gathered in one task.
    """
    keys = bounded_broadcast(capacity.select("fixture_type", "product_size").distinct()
                             .withColumn("_known", F.lit(True)))
    quantity = F.coalesce(F.col("wo_quantity"), F.lit(0).cast("long"))
    uncovered = F.col("_known").isNull()
    return (tags.join(keys, ["fixture_type", "product_size"], "left")
            .groupBy("equipment_id")
            .agg(F.count(F.lit(1)).alias("tags"), F.sum(quantity).alias("quantity"),
                 F.count(F.when(uncovered, 1)).alias("uncovered_tags"),
                 F.sum(F.when(uncovered, quantity).otherwise(F.lit(0).cast("long"))).alias("uncovered_quantity"))
            .withColumn("uncovered_share",
                        F.when(F.col("quantity") != 0, F.col("uncovered_quantity") / F.col("quantity"))))
