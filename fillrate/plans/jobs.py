"""Batch jobs over an input folder holding the Parquet tables.

Every job takes ``(spark, data_dir)``, reads ``bench_runs``, ``run_tags``,
``report_timeline``, ``bath_capacity`` and/or ``extract_lines`` from
``data_dir`` and returns a DataFrame.  Jobs that keep a stage or report
table write it under the session's shared checkpoint folder (see
:mod:`fillrate.sources.store`) and return the table read back, which also
cuts the lineage for whatever reads it next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillrate.operators import (
    analytics, bench_names, headers, intervals, losses, periods, quality, reconciliation, reports, restatements, runs,
    work_orders,
)
from fillrate.plans import ingest, refresh
from fillrate.sources import extracts
from fillrate.sources.store import job_store
from fillrate.sources.tables import load_tables, read_table


def _stage(spark: SparkSession, data_dir: str, job: str, name: str, df: DataFrame) -> DataFrame:
    return job_store(spark, job, data_dir).replace(name, df)


# ---------------------------------------------------------------- run level

def attach_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return runs.attach_capacity(t.tags, t.capacity)


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return runs.run_totals(t.tags, t.capacity)


def run_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    df = runs.run_productivity(t.tags, t.capacity)
    return _stage(spark, data_dir, "report", "run_productivity", df)


def run_productivity_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return runs.run_productivity_by_tag(t.tags, t.capacity)


def run_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_keys(read_table(spark, data_dir, "bench_runs"))


def valid_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.valid_runs(read_table(spark, data_dir, "bench_runs"))


def run_details(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    df = runs.run_details(runs.run_productivity(t.tags, t.capacity), t.runs)
    return _stage(spark, data_dir, "report", "run_details", df)


# ---------------------------------------------------------------- calendar

def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.period_labels(read_table(spark, data_dir, "report_timeline"))


def reporting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    df = periods.reporting_periods(read_table(spark, data_dir, "report_timeline"))
    return _stage(spark, data_dir, "report", "reporting_periods", df)


# ---------------------------------------------------------------- allocation

def _allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reports.allocations_from(t.runs, t.tags, t.timeline, t.capacity)


def run_period_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "report", "run_period_allocations", _allocations(spark, data_dir))


def runs_inside_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.allocations_of_type(_allocations(spark, data_dir), intervals.FULL_RUN)


def runs_starting_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.allocations_of_type(_allocations(spark, data_dir), intervals.STARTS_IN_PERIOD)


def runs_ending_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.allocations_of_type(_allocations(spark, data_dir), intervals.ENDS_IN_PERIOD)


def runs_covering_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.allocations_of_type(_allocations(spark, data_dir), intervals.FULL_PERIOD)


def weighted_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weight_runs(_allocations(spark, data_dir))


# ---------------------------------------------------------------- reports

def bath_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reports.bath_totals_from(t.runs, t.tags, t.timeline, t.capacity)


def bath_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "report", "bath_period_totals", bath_totals(spark, data_dir))


def attach_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reports.attach_periods(reports.bath_totals_from(t.runs, t.tags, t.timeline, t.capacity),
                                  periods.reporting_periods(t.timeline))


def bath_productivity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report, written as the report table and returned in order."""
    t = load_tables(spark, data_dir)
    report = reports.bath_productivity_report(t.runs, t.tags, t.timeline, t.capacity)
    return reports.order_report(_stage(spark, data_dir, "report", "bath_productivity_report", report))


def productivity_by_tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reports.order_report(
        reports.bath_productivity_report(t.runs, t.tags, t.timeline, t.capacity, by_tag=True))


def distinct_baths(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_baths(read_table(spark, data_dir, "bench_runs"))


def period_bath_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.period_bath_grid(read_table(spark, data_dir, "report_timeline"),
                                    read_table(spark, data_dir, "bench_runs"))


def dense_productivity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reports.order_report(
        reports.dense_productivity_report(t.runs, t.tags, t.timeline, t.capacity, fill=True))


def dense_report_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reports.order_report(
        reports.dense_productivity_report(t.runs, t.tags, t.timeline, t.capacity, fill=False))


def materialize_report_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five report stages, each replacing its previous version and
    built from the stored stage before it; returns rows written per stage."""
    t = load_tables(spark, data_dir)
    store = job_store(spark, "stages", data_dir)
    refresh.rebuild_stages(store, t.runs, t.tags, t.timeline, t.capacity)
    return spark.createDataFrame(refresh.stage_counts(store), "stage string, rows_written bigint")


# ---------------------------------------------------------------- data quality

def inverted_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.inverted_runs(read_table(spark, data_dir, "bench_runs"))


def open_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.open_runs(read_table(spark, data_dir, "bench_runs"))


def duplicate_run_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_run_headers(read_table(spark, data_dir, "bench_runs"))


def headers_without_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.headers_without_tags(t.runs, t.tags)


def tags_without_header(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.tags_without_header(t.runs, t.tags)


def mixed_fixture_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.mixed_fixture_runs(read_table(spark, data_dir, "run_tags"))


def over_capacity_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.over_capacity_runs(t.tags, t.capacity)


def unmatched_capacity_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.unmatched_capacity_tags(t.tags, t.capacity)


def duplicate_capacity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_capacity_keys(read_table(spark, data_dir, "bath_capacity"))


def period_label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.period_label_collisions(read_table(spark, data_dir, "report_timeline"))


def zero_length_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.zero_length_periods(read_table(spark, data_dir, "report_timeline"))


def open_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.open_periods(read_table(spark, data_dir, "report_timeline"))


def repeated_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_tag_rows(read_table(spark, data_dir, "run_tags"))


def runs_outside_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.runs_outside_calendar(t.runs, t.timeline)


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.data_quality_summary(t.runs, t.tags, t.capacity, t.timeline)


# ---------------------------------------------------------------- analyses

def _totals(spark: SparkSession, data_dir: str):
    t = load_tables(spark, data_dir)
    return t, reports.bath_totals_from(t.runs, t.tags, t.timeline, t.capacity)


def run_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.run_duration_stats(read_table(spark, data_dir, "bench_runs"))


def approx_run_minutes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_run_minutes_quantiles(read_table(spark, data_dir, "bench_runs"))


def run_length_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.run_length_outliers(read_table(spark, data_dir, "bench_runs"))


def productivity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return analytics.productivity_histogram(t.tags, t.capacity)


def approx_distinct_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_work_orders(read_table(spark, data_dir, "run_tags"))


def wo_item_volume_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.wo_item_volume_top(read_table(spark, data_dir, "run_tags"))


def approx_period_productivity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    _, totals = _totals(spark, data_dir)
    return analytics.approx_period_productivity_quantiles(totals)


def bench_period_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    t, totals = _totals(spark, data_dir)
    return analytics.bench_period_productivity(totals, t.runs)


def top_baths_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    _, totals = _totals(spark, data_dir)
    return analytics.top_baths_per_period(totals)


def idle_bath_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    t, totals = _totals(spark, data_dir)
    return analytics.idle_bath_periods(totals, t.runs, t.timeline)


def weekly_productivity_change(spark: SparkSession, data_dir: str) -> DataFrame:
    t, totals = _totals(spark, data_dir)
    return analytics.weekly_productivity_change(totals, t.timeline)


def weekly_productivity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t, totals = _totals(spark, data_dir)
    # The weekly series feeds both the backtest and the forecast; keep the
    # totals as a stored stage so they are computed once.
    totals = job_store(spark, "forecast", data_dir).replace("bath_period_totals", totals)
    return analytics.weekly_productivity_forecast(totals, t.timeline)


def shift_name_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    t, totals = _totals(spark, data_dir)
    return analytics.shift_name_comparison(totals, t.timeline)


def run_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.run_gaps(read_table(spark, data_dir, "bench_runs"))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_store(spark, "overlaps", data_dir)
    return analytics.overlapping_runs(read_table(spark, data_dir, "bench_runs"), store.scratch)


def bath_occupancy_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return analytics.bath_occupancy_minutes(t.runs, t.timeline)


def work_order_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of runs linked by work orders; each round's labels are a
    stored table in the shared folder."""
    store = job_store(spark, "lineage", data_dir)
    return analytics.work_order_lineage(read_table(spark, data_dir, "run_tags"), store.scratch)


def process_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return work_orders.process_failure_rates(t.runs, t.tags, job_store(spark, "failures", data_dir).scratch)


def work_order_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return work_orders.work_order_lead_times(t.runs, t.tags)


def productivity_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return losses.productivity_losses(t.runs, t.tags, t.timeline, t.capacity)


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return restatements.report_restatements(t.runs, t.tags, read_table(spark, data_dir, "tag_deliveries"),
                                            t.timeline, t.capacity)


def untidy_bench_name_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    headers_, tags = bench_names.tidy_bench_names(t.runs, t.tags)
    return reports.order_report(reports.bath_productivity_report(headers_, tags, t.timeline, t.capacity))


# ---------------------------------------------------------------- extracts

def _ingest(spark: SparkSession, data_dir: str, job: str, kinds: tuple[str, ...]):
    store = job_store(spark, job, data_dir)
    ingest.ingest_extracts(store, read_table(spark, data_dir, "extract_lines"), kinds)
    return store


def ingest_run_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.loaded_table(_ingest(spark, data_dir, "ingest_runs", ("runs",)), "runs")


def ingest_tag_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.loaded_table(_ingest(spark, data_dir, "ingest_tags", ("tags",)), "tags")


def ingest_timeline_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.loaded_table(_ingest(spark, data_dir, "ingest_timeline", ("timeline",)), "timeline")


def ingest_all_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.file_ledger(_ingest(spark, data_dir, "ingest_all", ("runs", "tags", "timeline")))


def rejected_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.rejected_extract_lines(read_table(spark, data_dir, "extract_lines"))


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered lines by whether the tables hold them; the changed and
    missing ones are kept, by file and line number, as ``lines_to_load``."""
    t = load_tables(spark, data_dir)
    lines = read_table(spark, data_dir, "extract_lines")
    store = job_store(spark, "reconciliation", data_dir)
    states = store.scratch(reconciliation.line_states(lines, t.runs, "runs").unionByName(
        reconciliation.line_states(lines, t.tags, "tags")))
    store.replace("lines_to_load", states.where(F.col("state") != reconciliation.PRESENT))
    return reconciliation.extract_reconciliation(lines, states)


def report_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled refresh: append new run and tag extracts, rebuild the report."""
    t = load_tables(spark, data_dir)
    store = job_store(spark, "refresh", data_dir)
    return refresh.refresh_report(store, read_table(spark, data_dir, "extract_lines"),
                                  t.runs, t.tags, t.timeline, t.capacity)


# ---------------------------------------------------------------- current state

def merge_run_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored table of current headers up to date with all header
    rows, the latest extract winning; without new rows it stays the same."""
    return job_store(spark, "current_headers", data_dir).replace(
        "run_headers", headers.merge_run_headers(read_table(spark, data_dir, "bench_runs")))


def late_header_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_header_arrivals(read_table(spark, data_dir, "bench_runs"))


def run_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.run_status_mix(read_table(spark, data_dir, "bench_runs"))


def capacity_coverage_by_bench(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.capacity_coverage_by_bench(read_table(spark, data_dir, "run_tags"),
                                              read_table(spark, data_dir, "bath_capacity"))
