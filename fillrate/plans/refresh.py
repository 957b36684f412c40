"""The scheduled report refresh: load new extracts, rebuild every stage.

Stages are written in order, each read back from its stored table by the
next one, so any stage can be inspected and a failed refresh simply rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fillrate.operators import intervals, periods, reports, runs
from fillrate.plans.ingest import ingest_extracts, loaded_table
from fillrate.schemas import RUN_EXTRACT, RUN_TAGS
from fillrate.sources.store import TableStore

STAGES = ["run_productivity", "run_details", "reporting_periods", "run_period_allocations",
          "bath_period_totals"]


def rebuild_stages(store: TableStore, run_headers: DataFrame, tags: DataFrame, timeline: DataFrame,
                   capacity: DataFrame) -> dict[str, DataFrame]:
    """Write the five report stages, each replacing its previous version."""
    out = {}
    out["run_productivity"] = store.replace("run_productivity", runs.run_productivity(tags, capacity), True)
    out["run_details"] = store.replace(
        "run_details", runs.run_details(out["run_productivity"], run_headers), True)
    out["reporting_periods"] = store.replace("reporting_periods", periods.reporting_periods(timeline), True)
    out["run_period_allocations"] = store.replace(
        "run_period_allocations", intervals.allocate_runs(out["run_details"], out["reporting_periods"]), True)
    out["bath_period_totals"] = store.replace(
        "bath_period_totals", reports.bath_period_totals(reports.weight_runs(out["run_period_allocations"])),
        True)
    return out


def refresh_report(store: TableStore, extract_lines: DataFrame, run_headers: DataFrame, tags: DataFrame,
                   timeline: DataFrame, capacity: DataFrame) -> DataFrame:
    """Append newly delivered run and tag extracts, then rebuild the report
    from the stored tables plus everything loaded so far.

    A header present both in ``run_headers`` and in an extract counts twice,
    as two headers of the run.
    """
    ingest_extracts(store, extract_lines, kinds=("runs", "tags"))
    all_runs = run_headers.select(*[f.name for f in RUN_EXTRACT.fields]).unionByName(
        loaded_table(store, "runs").select(*[f.name for f in RUN_EXTRACT.fields]))
    all_tags = tags.select(*[f.name for f in RUN_TAGS.fields]).unionByName(
        loaded_table(store, "tags").select(*[f.name for f in RUN_TAGS.fields]))
    stages = rebuild_stages(store, all_runs, all_tags, timeline, capacity)
    report = reports.attach_periods(stages["bath_period_totals"], stages["reporting_periods"])
    return reports.order_report(store.replace("bath_productivity_report", report))


def stage_counts(store: TableStore) -> list[tuple[str, int]]:
    """Rows written by the last version of each stage."""
    return [(name, store.rows_written(name)) for name in STAGES]


__all__ = ["STAGES", "rebuild_stages", "refresh_report", "stage_counts"]
