"""The report straight from a folder of raw CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fillrate.operators import reports
from fillrate.plans.ingest import load_folder, loaded_table
from fillrate.sources.capacity import capacity_table
from fillrate.sources.csv import SOURCE_FILES, load_csv
from fillrate.sources.store import job_store


def report_from_csv(spark: SparkSession, data_dir: str, capacity: DataFrame | None = None) -> DataFrame:
    """The bath productivity report over the run, tag and calendar files in ``data_dir``.

    The files are named in :data:`fillrate.sources.csv.SOURCE_FILES`; a row that
    doesn't fit its schema stops the job.  Without ``capacity`` the shipped
    lookup is used.
    """
    runs, tags, timeline = (load_csv(spark, f"{data_dir.rstrip('/')}/{SOURCE_FILES[name][0]}", SOURCE_FILES[name][1])
                            for name in ("runs", "tags", "timeline"))
    return reports.order_report(reports.bath_productivity_report(
        runs, tags, timeline, capacity_table(spark) if capacity is None else capacity))


def report_from_extracts(spark: SparkSession, data_dir: str, capacity: DataFrame | None = None) -> DataFrame:
    """The bath productivity report over all daily extract files under ``data_dir``.

    Nothing has to be loaded beforehand.  The typed run, tag and calendar rows, the
    lines that don't parse (with file, line number and reason) and the report are
    stored tables that replace those of the previous call; rejected lines never
    stop the job.  A run or tag that stands in two files counts twice.  Without
    ``capacity`` the shipped lookup is used.
    """
    store = job_store(spark, "report_from_extracts", data_dir)
    load_folder(store, data_dir)
    report = reports.bath_productivity_report(
        *(loaded_table(store, kind) for kind in ("runs", "tags", "timeline")),
        capacity_table(spark) if capacity is None else capacity)
    return reports.order_report(store.replace("bath_productivity_report", report))
