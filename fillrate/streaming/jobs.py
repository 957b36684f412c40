"""Streaming jobs over an input folder, run until the available data is drained.

Each job treats a table file of ``data_dir`` as the stream's source folder,
processes everything available (``availableNow``) and returns the
maintained table.  Rerunning resumes from the checkpoint and loads nothing
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fillrate.plans.incremental import IncrementalReport
from fillrate.schemas import BENCH_RUNS, EXTRACT_LINES, RUN_TAGS
from fillrate.sources.store import job_store
from fillrate.sources.tables import read_table
from fillrate.streaming import streams
from fillrate.operators import reports
from fillrate.plans import ingest


def _source(data_dir: str, table: str) -> str:
    # A glob that matches exactly the table's file, which the file source
    # then watches like a folder of arriving files.
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def _drain(query) -> None:
    query.awaitTermination()


def streaming_run_header_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_store(spark, "stream_headers", data_dir)
    runs = streams.table_stream(spark, _source(data_dir, "bench_runs"), BENCH_RUNS)
    _drain(streams.start_header_merge(runs, store, available_now=True))
    return streams.current_headers(store)


def streaming_run_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_store(spark, "stream_productivity", data_dir)
    capacity = read_table(spark, data_dir, "bath_capacity")
    tags = streams.table_stream(spark, _source(data_dir, "run_tags"), RUN_TAGS)
    _drain(streams.start_run_productivity(tags, capacity, store, available_now=True))
    return streams.current_run_productivity(store, capacity)


def streaming_tag_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_store(spark, "stream_tag_ingest", data_dir)
    lines = streams.table_stream(spark, _source(data_dir, "extract_lines"), EXTRACT_LINES)
    _drain(streams.start_tag_ingest(lines, store, available_now=True))
    return ingest.loaded_table(store, "tags")


def streaming_bath_report(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_store(spark, "stream_report", data_dir)
    report = IncrementalReport(store, read_table(spark, data_dir, "report_timeline"),
                               read_table(spark, data_dir, "bath_capacity"))
    runs = streams.table_stream(spark, _source(data_dir, "bench_runs"), BENCH_RUNS)
    tags = streams.table_stream(spark, _source(data_dir, "run_tags"), RUN_TAGS)
    _drain(streams.start_bath_report(runs, tags, report, available_now=True))
    return reports.order_report(report.report())
