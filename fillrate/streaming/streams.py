"""Streaming maintenance of headers, run productivity, tags and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fillrate.operators import headers
from fillrate.plans.incremental import IncrementalReport
from fillrate.schemas import BENCH_RUNS, RUN_TAGS
from fillrate.sources import extracts
from fillrate.sources.store import TableStore


def table_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder or a glob) as a stream."""
    return spark.readStream.schema(schema).parquet(path)


def _start(stream: DataFrame, store: TableStore, name: str, handler, available_now: bool) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", f"{store.root}/_checkpoints/{name}"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_header_merge(run_stream: DataFrame, store: TableStore, available_now: bool = False) -> StreamingQuery:
    """Upsert arriving header snapshots into the current-state run table.

    Each micro-batch appends its per-run partial (best header, rows seen);
    :func:`current_headers` merges them, so late and repeated rows need no
    cut-off and no streaming state.
    """
    def handle(df: DataFrame, epoch: int) -> None:
        store.append("header_partials", headers.header_partials(df), f"headers-{epoch}")

    return _start(run_stream, store, "header_merge", handle, available_now)


def current_headers(store: TableStore) -> DataFrame:
    if not store.exists("header_partials"):
        return headers.merge_run_headers(store.spark.createDataFrame([], BENCH_RUNS))
    return headers.merge_header_partials(store.read("header_partials"))


def start_run_productivity(tag_stream: DataFrame, capacity: DataFrame, store: TableStore,
                           available_now: bool = False) -> StreamingQuery:
    """Keep run productivity current as tag lines arrive (static capacity)."""
    def handle(df: DataFrame, epoch: int) -> None:
        store.append("run_total_partials", headers.run_total_partials(df, capacity), f"totals-{epoch}")

    return _start(tag_stream, store, "run_productivity", handle, available_now)


def current_run_productivity(store: TableStore, capacity: DataFrame) -> DataFrame:
    if not store.exists("run_total_partials"):
        empty = store.spark.createDataFrame([], RUN_TAGS)
        return headers.merge_run_total_partials(headers.run_total_partials(empty, capacity))
    return headers.merge_run_total_partials(store.read("run_total_partials"))


def start_tag_ingest(line_stream: DataFrame, store: TableStore, available_now: bool = False) -> StreamingQuery:
    """Parse arriving tag extract lines into the tag table and quarantine.

    Lines that are stored already, because their file was delivered again, are
    skipped.  The stream itself keeps no state.
    """
    tags = line_stream.where(extracts.extract_kind() == "tags")

    def handle(df: DataFrame, epoch: int) -> None:
        lines = extracts.unique_lines(df)
        for name in ("tags", "quarantine"):
            if store.exists(name):
                lines = lines.join(store.read(name).select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
        parsed = extracts.parse_lines(lines, "tags")
        store.commit({"tags": extracts.loaded_rows(parsed, "tags"),
                      "quarantine": extracts.rejected_rows(parsed)}, "append", f"tag-lines-{epoch}")

    return _start(tags, store, "tag_ingest", handle, available_now)


def start_bath_report(run_stream: DataFrame, tag_stream: DataFrame, report: IncrementalReport,
                      available_now: bool = False) -> StreamingQuery:
    """Maintain the bath productivity report as headers and tags arrive.

    Both streams are merged into one stream of changes; each micro-batch is
    applied to the incremental report, which revises only the periods and
    baths it touches.  Headers and tags may come in any order and any delay.
    """
    changes = (run_stream.withColumn("_kind", F.lit("runs"))
               .unionByName(tag_stream.withColumn("_kind", F.lit("tags")), allowMissingColumns=True))

    def handle(df: DataFrame, epoch: int) -> None:
        report.apply(df.where(F.col("_kind") == "runs"), df.where(F.col("_kind") == "tags"), epoch)

    return _start(changes, report.store, "bath_report", handle, available_now)
