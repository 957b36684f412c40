"""Analyses built on the run table and the bath totals.

Windows are only ever partitioned by a key whose groups stay bounded (a
period, a bath-week, a bath-day); where a natural group is a bath's whole
history (gaps between runs, union of busy time) the work is split by day
and stitched back, so a bath holding a large share of all runs never lands
whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillrate.functions import micros_of, minutes_between, period_id, run_id, stable_sum
from fillrate.operators.broadcast import bounded_broadcast
from fillrate.operators.components import linked_components
from fillrate.operators.intervals import overlap_join
from fillrate.operators.periods import closed_periods, reporting_periods
from fillrate.operators.runs import run_totals, valid_runs
from fillrate.schemas import BATH_KEY, RUN_KEY

DAY_MICROS = 86_400_000_000
# How many runs of a bath, one after the other by start, are searched together for overlaps.
RANK_BLOCK = 32


def _key_present(cols=RUN_KEY) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _durations(runs: DataFrame) -> DataFrame:
    """Valid headers of known benches and baths with their length in minutes."""
    return (valid_runs(runs).where(_key_present(BATH_KEY))
            .withColumn("run_minutes", minutes_between("start_time", "stop_time")))


# ------------------------------------------------------------ run lengths

def run_duration_stats(runs: DataFrame) -> DataFrame:
    """Per bath: number of valid runs and their total, shortest, longest and
    mean length in minutes (repeated rows each count)."""
    return (_durations(runs).groupBy(*BATH_KEY).agg(
        F.count(F.lit(1)).alias("runs"), F.sum("run_minutes").alias("total_minutes"),
        F.min("run_minutes").alias("min_minutes"), F.max("run_minutes").alias("max_minutes"))
        .withColumn("mean_minutes", F.col("total_minutes").cast("double") / F.col("runs")))


def approx_run_minutes_quantiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per bath: approximate 50th, 90th and 99th percentile of run length.

    ``percentile_approx`` keeps a mergeable sketch per group, so no group is
    ever sorted whole; each result is one of the group's actual lengths with
    a rank error of at most ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx("run_minutes", [0.5, 0.9, 0.99], accuracy)
    return (_durations(runs).groupBy(*BATH_KEY)
            .agg(F.count(F.lit(1)).alias("runs"), q.alias("q"))
            .select(*BATH_KEY, "runs", F.col("q")[0].alias("p50_minutes"),
                    F.col("q")[1].alias("p90_minutes"), F.col("q")[2].alias("p99_minutes")))


def run_length_outliers(runs: DataFrame, fence: float = 3.0, accuracy: int = 10000) -> DataFrame:
    """Runs whose length is implausible for their bath.

    Per bath the quartiles of valid run lengths give Tukey's far-out fences
    ``q1 - fence x IQR`` and ``q3 + fence x IQR``.  A run is flagged
    ``'too_long'`` above the upper fence (runs left open for days or weeks),
    ``'instant'`` when it lasts zero minutes (closed at once) and
    ``'too_short'`` below the lower fence.  The fences come from a sketch per
    bath joined back on the bath key.
    """
    d = _durations(runs).where(_key_present())
    q = F.percentile_approx("run_minutes", [0.25, 0.5, 0.75], accuracy)
    stats = (d.groupBy(*BATH_KEY).agg(q.alias("q"), F.count(F.lit(1)).alias("bath_runs"))
             .select(*BATH_KEY, "bath_runs", F.col("q")[0].alias("q1"),
                     F.col("q")[1].alias("bath_median_minutes"), F.col("q")[2].alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    stats = stats.select(*BATH_KEY, "bath_runs", "bath_median_minutes",
                         (F.col("q1") - fence * iqr).alias("lower_fence"),
                         (F.col("q3") + fence * iqr).alias("upper_fence"))
    flagged = d.join(stats, BATH_KEY, "inner").withColumn(
        "flag", F.when(F.col("run_minutes") == 0, F.lit("instant"))
        .when(F.col("run_minutes") > F.col("upper_fence"), F.lit("too_long"))
        .when(F.col("run_minutes") < F.col("lower_fence"), F.lit("too_short")))
    return flagged.where(F.col("flag").isNotNull()).select(
        *RUN_KEY, "start_time", "stop_time", "status", "run_minutes", "bath_runs",
        "bath_median_minutes", "lower_fence", "upper_fence", "flag")


# ------------------------------------------------------------ run productivity

def productivity_histogram(tags: DataFrame, capacity: DataFrame) -> DataFrame:
    """Runs per bench and tenth of fill ratio, from exact integer division.

    ``k = floor(10 x quantity / capacity)`` rounds toward minus infinity and
    is 0 when the capacity is 0; the bucket is its lower edge ``k / 10``.
    """
    t = run_totals(tags, capacity).where(_key_present())
    cap = F.col("capacity")
    t = t.select("equipment_id", "capacity",
                 F.when(cap < 0, -10 * F.col("quantity")).otherwise(10 * F.col("quantity")).alias("_num"),
                 F.abs(cap).alias("_den"))
    k = F.when(cap == 0, F.lit(0)).otherwise(F.expr("(_num - pmod(_num, _den)) div _den"))
    return (t.withColumn("k", k.cast("long"))
            .groupBy("equipment_id", "k").agg(F.count(F.lit(1)).alias("runs"))
            .select("equipment_id", (F.col("k") / 10.0).alias("bucket"), "runs"))


def approx_distinct_work_orders(tags: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per bench: tag rows (exact) and distinct work orders (HyperLogLog++).

    At ``rsd = 0.01`` the 5 % tolerance is five standard errors; the sketch
    is a few kilobytes per bench and merges on the map side.
    """
    return tags.groupBy("equipment_id").agg(
        F.count(F.lit(1)).alias("tag_rows"), F.approx_count_distinct("wo", rsd).alias("work_orders"))


def wo_item_volume_top(tags: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` items with the largest total loaded quantity.

    Aggregated in two steps (per item and run, then per item) so a very
    common item is pre-combined; the top ``n`` is taken per partition and
    merged, never sorting all items in one place.
    """
    per_run = tags.groupBy("wo_item", *RUN_KEY).agg(
        F.sum(F.coalesce("wo_quantity", F.lit(0))).alias("q"), F.count(F.lit(1)).alias("n"))
    per_item = per_run.groupBy("wo_item").agg(
        F.sum("q").alias("quantity"), F.sum("n").alias("tags"), F.count(F.lit(1)).alias("runs"))
    top = per_item.orderBy(F.col("quantity").desc(), F.col("wo_item").asc_nulls_last()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("quantity").desc(), F.col("wo_item").asc_nulls_last()))
    return top.select(rank.cast("int").alias("rank"), "wo_item", "quantity", "tags", "runs")


# ------------------------------------------------------------ bath totals

def approx_period_productivity_quantiles(totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per period label: active baths, mean and approximate median and 90th
    percentile of bath productivity."""
    q = F.percentile_approx("productivity", [0.5, 0.9], accuracy)
    return (totals.where(F.col("period_id").isNotNull()).groupBy("period_id")
            .agg(F.count(F.lit(1)).alias("baths"), stable_sum("productivity").alias("total"), q.alias("q"))
            .select("period_id", "baths", (F.col("total") / F.col("baths")).alias("mean"),
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def bench_period_productivity(totals: DataFrame, runs: DataFrame) -> DataFrame:
    """Per period and bench: quantity, active baths, the bench's known baths
    and the average bath productivity with idle baths counting as 0."""
    per_bench = (totals.where(F.col("period_id").isNotNull())
                 .groupBy("period_id", "equipment_id")
                 .agg(F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("active_baths"),
                      stable_sum("productivity").alias("total")))
    baths = (runs.where(F.col("bath_no").isNotNull()).select("equipment_id", "bath_no").distinct()
             .groupBy("equipment_id").agg(F.count(F.lit(1)).alias("baths")))
    joined = per_bench.join(baths, "equipment_id", "left")
    return joined.select("period_id", "equipment_id", "quantity", "active_baths",
                         F.coalesce("baths", F.lit(0)).cast("long").alias("baths"),
                         F.when(F.col("baths") > 0, F.col("total") / F.col("baths")).alias("productivity"))


def top_baths_per_period(totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most productive baths of each period label.

    ``row_number() <= n`` lets Spark insert a partial per-partition limit
    before the shuffle, so a period with very many baths is cut down early.
    """
    w = Window.partitionBy("period_id").orderBy(
        F.col("productivity").desc(), F.col("equipment_id").asc_nulls_last(), F.col("bath_no").asc_nulls_last())
    return (totals.where(F.col("period_id").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("period_id", F.col("rank").cast("int").alias("rank"), "equipment_id", "bath_no",
                    "quantity", "productivity"))


def _numbered(df: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    numbered = df.withColumn("_row", F.row_number().over(Window.orderBy(*order)) - 1)
    return numbered, numbered.count()


def _expand(baths: DataFrame, calendar: DataFrame, order: list[str]) -> DataFrame:
    """Every bath row with every calendar row, generated per bath and joined
    to the (small, broadcast) calendar on the row number."""
    numbered, n = _numbered(calendar, order)
    if n == 0:
        return baths.join(numbered.drop("_row"), F.lit(False))
    expanded = baths.withColumn("_row", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return expanded.join(bounded_broadcast(numbered), "_row", "inner").drop("_row")


def idle_bath_periods(totals: DataFrame, runs: DataFrame, timeline: DataFrame) -> DataFrame:
    """Baths that did nothing in a closed, labelled period."""
    cal = (closed_periods(reporting_periods(timeline)).where(F.col("period_id").isNotNull())
           .select("period_id", "period_type", "period_start", "period_year", "period_interval", "period_name"))
    baths = runs.where(F.col("bath_no").isNotNull()).select(*BATH_KEY).distinct()
    grid = _expand(baths, cal, ["period_type", "period_start", "period_year", "period_interval", "period_name"])
    active = totals.select("period_id", *BATH_KEY)
    return (grid.join(active, ["period_id", *BATH_KEY], "left_anti")
            .select("period_id", "period_type", "period_start", *BATH_KEY))


def _weekly_series(totals: DataFrame, timeline: DataFrame) -> DataFrame:
    """Productivity of every active bath in every closed week, 0 when idle."""
    weeks = (closed_periods(reporting_periods(timeline)).where(F.col("period_type") == "Weekly")
             .select("period_start", "period_id").distinct())  # a calendar row may be repeated
    labels = bounded_broadcast(weeks.select("period_id").where(F.col("period_id").isNotNull()).distinct())
    baths = totals.join(labels, "period_id", "left_semi").select(*BATH_KEY).distinct()
    grid = _expand(baths, weeks, ["period_start", "period_id"])
    t = totals.select("period_id", *BATH_KEY, F.col("productivity").alias("_p"))
    return (grid.join(t, ["period_id", *BATH_KEY], "left")
            .withColumn("productivity", F.coalesce("_p", F.lit(0.0))).drop("_p"))


def weekly_productivity_change(totals: DataFrame, timeline: DataFrame) -> DataFrame:
    """Week-on-week change of each bath's productivity, idle weeks as 0."""
    w = Window.partitionBy(*BATH_KEY).orderBy("period_start")
    return (_weekly_series(totals, timeline)
            .withColumn("previous", F.lag("productivity").over(w))
            .withColumn("change", F.col("productivity") - F.col("previous"))
            .select("period_start", "period_id", *BATH_KEY, "productivity", "previous", "change"))


def weekly_productivity_forecast(totals: DataFrame, timeline: DataFrame) -> DataFrame:
    """Forecast each bath's productivity in the last complete week.

    The forecast is the median of the bath's productivity over all earlier
    weeks, idle weeks counting as 0: a robust level that a single unusual
    week (a breakdown, a catch-up rush) does not move, unlike repeating the
    previous week.  Nothing from the target week or later is used; a bath
    without earlier weeks is forecast 0.  Weeks per bath are bounded by the
    calendar, so the per-bath median is a small grouped aggregate.
    """
    series = _weekly_series(totals, timeline)
    target_start = series.agg(F.max("period_start")).first()[0]
    if target_start is None:
        return series.select(*BATH_KEY, "period_id", F.col("productivity").alias("actual"),
                             F.col("productivity").alias("predicted"))
    level = (series.where(F.col("period_start") < F.lit(target_start))
             .groupBy(*BATH_KEY).agg(F.median("productivity").alias("level")))
    target = series.where(F.col("period_start") == F.lit(target_start)).join(level, BATH_KEY, "left")
    return target.select(*BATH_KEY, "period_id", F.col("productivity").alias("actual"),
                         F.coalesce("level", F.lit(0.0)).alias("predicted"))


def shift_name_comparison(totals: DataFrame, timeline: DataFrame) -> DataFrame:
    """Mean productivity of each bath per kind of shift, idle shifts as 0."""
    shifts = (closed_periods(reporting_periods(timeline)).where(F.col("period_type") == "Shiftly")
              .select("period_id", F.trim("period_name").alias("shift_name")))
    per_name = shifts.groupBy("shift_name").agg(F.count(F.lit(1)).alias("shifts"))
    active = totals.join(bounded_broadcast(shifts.where(F.col("period_id").isNotNull())), "period_id", "inner")
    agg = active.groupBy(*BATH_KEY, "shift_name").agg(
        F.count(F.lit(1)).alias("active_shifts"), stable_sum("productivity").alias("total"))
    joined = agg.join(bounded_broadcast(per_name), agg.shift_name.eqNullSafe(per_name.shift_name), "inner")
    return joined.select(*BATH_KEY, agg.shift_name, "active_shifts", "shifts",
                         (F.col("total") / F.col("shifts")).alias("mean_productivity"))


# ------------------------------------------------------------ time within a bath

def run_spans(runs: DataFrame) -> DataFrame:
    """Each run key's earliest start and latest stop over its valid headers."""
    return (valid_runs(runs).where(_key_present()).groupBy(*RUN_KEY)
            .agg(F.min("start_time").alias("start_time"), F.max("stop_time").alias("stop_time")))


def run_gaps(runs: DataFrame) -> DataFrame:
    """Idle time between each run and the next run (by start, then number)
    of the same bath.

    The next run is found within the day of a run's start; the last run of a
    day takes the first run of the bath's next day with any start, from a
    small per-day summary.  No task ever holds a bath's whole history.
    """
    spans = run_spans(runs).withColumn("_day", F.unix_date(F.to_date("start_time")))
    order = F.struct("start_time", "run_number")
    in_day = Window.partitionBy(*BATH_KEY, "_day").orderBy("start_time", "run_number")
    local = spans.withColumn("_next", F.lead(order).over(in_day))
    days = spans.groupBy(*BATH_KEY, "_day").agg(F.min(order).alias("_first"))
    days = days.withColumn("_next_day_first", F.lead("_first").over(
        Window.partitionBy(*BATH_KEY).orderBy("_day"))).drop("_first")
    joined = local.join(days, [*BATH_KEY, "_day"], "inner")
    nxt = F.coalesce("_next", "_next_day_first")
    return (joined.where(nxt.isNotNull())
            .select(*RUN_KEY, nxt.getField("run_number").alias("next_run_number"),
                    ((micros_of(nxt.getField("start_time")) - micros_of("stop_time")).cast("double") / 1e6)
                    .alias("gap_seconds")))


def overlapping_runs(runs: DataFrame, stored: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Pairs of runs of one bath whose times overlap for a positive time.

    Runs of a bath are ranked by (start, run number).  The runs that start
    while run ``a`` is open are exactly those ranked after ``a`` up to the
    number of runs that start before ``a`` stops.  Both come from one count of
    starts over all starts and stops, taken per bath-day and stitched with
    per-day offsets, so no task ever sorts a bath's whole history.  ``a`` meets
    its partners in blocks of ranks, so it is shuffled once per block and not
    once per partner, and is compared with few others.  ``stored`` writes the
    ranked runs and reads them back, as both sides of the join need them.
    """
    def moment(time: str, starts: int) -> F.Column:
        return F.struct(micros_of(time).alias("_time"), F.lit(starts).alias("_starts"))

    # A stop sorts before a start at the same instant.
    moments = (run_spans(runs).select(*RUN_KEY, F.inline(F.array(moment("start_time", 1), moment("stop_time", 0))))
               .withColumn("_day", F.floor(F.col("_time") / DAY_MICROS)))
    in_day = Window.partitionBy(*BATH_KEY, "_day").orderBy("_time", "_starts", "run_number")
    earlier = Window.partitionBy(*BATH_KEY).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (moments.groupBy(*BATH_KEY, "_day").agg(F.sum("_starts").alias("_n"))
               .select(*BATH_KEY, "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    counted = (moments.withColumn("_seen", F.sum("_starts").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
               .join(offsets, [*BATH_KEY, "_day"]).withColumn("_seen", F.col("_before") + F.col("_seen")))
    ranked = stored(counted.groupBy(*RUN_KEY).agg(
        F.min("_time").alias("_start"), F.max("_time").alias("_stop"),
        F.max(F.when(F.col("_starts") == 1, F.col("_seen"))).alias("_rank"),
        F.max(F.when(F.col("_starts") == 0, F.col("_seen"))).alias("_last")))

    def block(rank: F.Column) -> F.Column:
        return F.floor(rank / RANK_BLOCK)

    a = ranked.where("_last > _rank").select(
        *BATH_KEY, F.col("run_number").alias("_ra"), F.col("_stop").alias("_ea"), F.col("_rank").alias("_first"), "_last",
        F.explode(F.sequence(block(F.col("_rank") + 1), block(F.col("_last")))).alias("_block"))
    b = ranked.where("_start < _stop").select(
        *BATH_KEY, F.col("run_number").alias("_rb"), F.col("_start").alias("_sb"), F.col("_stop").alias("_eb"), "_rank",
        block(F.col("_rank")).alias("_block"))
    pairs = a.join(b, [*BATH_KEY, "_block"]).where("_rank > _first AND _rank <= _last")
    return pairs.select(
        *BATH_KEY, F.least("_ra", "_rb").alias("run_number_a"), F.greatest("_ra", "_rb").alias("run_number_b"),
        ((F.least("_ea", "_eb") - F.col("_sb")).cast("double") / 1e6).alias("overlap_seconds"))


def bath_occupancy_minutes(runs: DataFrame, timeline: DataFrame) -> DataFrame:
    """Busy time of each bath in each closed period, overlapping runs once.

    Runs are clipped to the period and then cut at day boundaries; the union
    of the pieces is measured per (period, bath, day) with a sweep over the
    pieces in start order (each piece adds what reaches past the furthest
    end seen so far), and the days are summed.
    """
    valid = valid_runs(runs).where(_key_present()).select(*RUN_KEY, "start_time", "stop_time")
    periods = (closed_periods(reporting_periods(timeline))
               .where("period_end > period_start").select("period_type", "period_start", "period_end").distinct())
    pairs = overlap_join(valid, periods, "start_time", "stop_time", "period_start", "period_end")
    cs = F.greatest(micros_of("start_time"), micros_of("period_start"))
    ce = F.least(micros_of("stop_time"), micros_of("period_end"))
    pieces = (pairs.select("period_type", "period_start", "period_end", *BATH_KEY,
                           cs.alias("cs"), ce.alias("ce"))
              .withColumn("_day", F.explode(F.sequence(F.floor(F.col("cs") / DAY_MICROS),
                                                       F.floor(F.col("ce") / DAY_MICROS))))
              .withColumn("cs", F.greatest("cs", F.col("_day") * DAY_MICROS))
              .withColumn("ce", F.least("ce", (F.col("_day") + 1) * DAY_MICROS)))
    group = ["period_type", "period_start", "period_end", *BATH_KEY]
    w = (Window.partitionBy(*group, "_day").orderBy("cs", "ce")
         .rowsBetween(Window.unboundedPreceding, -1))
    reach = F.max("ce").over(w)
    added = F.greatest(F.col("ce") - F.greatest("cs", F.coalesce(reach, F.col("cs"))), F.lit(0))
    busy = pieces.withColumn("added", added).groupBy(*group).agg(F.sum("added").alias("busy"))
    period_s = (micros_of("period_end") - micros_of("period_start")).cast("double") / 1e6
    return busy.select(*group, (F.col("busy").cast("double") / 1e6).alias("busy_seconds"),
                       period_s.alias("period_seconds")).withColumn(
        "occupancy", F.when(F.col("period_seconds") != 0, F.col("busy_seconds") / F.col("period_seconds")))


# ------------------------------------------------------------ work-order lineage

def work_order_lineage(tags: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Connected components of runs linked through shared work orders.

    Each run of a work order is linked to one of them, never all to each other.
    Runs go by a number until their components are known, as their keys are
    several times as long.  A component is named after its smallest run id.
    ``stored`` writes a table and reads it back.
    """
    keyed = tags.where(_key_present())
    numbered = stored(keyed.select(*RUN_KEY).distinct().withColumn("node", F.monotonically_increasing_id()))
    orders = stored(keyed.where(F.col("wo").isNotNull()).select(*RUN_KEY, "wo").join(numbered, RUN_KEY).select("wo", "node"))
    first = stored(orders.groupBy("wo").agg(F.min("node").alias("b")))
    links = orders.join(first, "wo").select(F.col("node").alias("a"), "b")
    parts = stored(numbered.join(linked_components(links, stored), "node", "left")
                   .select(*RUN_KEY, F.coalesce("label", "node").alias("label")))
    named = stored(parts.groupBy("label").agg(F.min(run_id()).alias("component"), F.count(F.lit(1)).alias("component_runs")))
    return parts.join(named, "label").select(*RUN_KEY, run_id().alias("run_id"), "component", "component_runs")
