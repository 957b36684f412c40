"""Typed CSV files: reading with an explicit schema and loading a folder.

The three source files -- run headers, work-order tags and the reporting
calendar -- are comma-separated with one header row, fields in double
quotes where needed (a doubled quote inside is one quote) and timestamps
written ``yyyy-MM-dd HH:mm:ss.SSS``.  Columns bind by position to the
given schema; nothing is inferred.  By default a malformed row fails the
load; the extract pipeline in :mod:`fillrate.sources.extracts` quarantines
bad lines instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fillrate.schemas import REPORT_TIMELINE, RUN_EXTRACT, RUN_TAGS
from fillrate.sources.store import TableStore

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# File name and schema of each source table, in file column order.
SOURCE_FILES = {
    "runs": ("ftWetbench.csv", RUN_EXTRACT),
    "tags": ("ftWetbenchWO.csv", RUN_TAGS),
    "timeline": ("ftWetBenchReportingTimeline.csv", REPORT_TIMELINE),
}


def load_csv(spark: SparkSession, path: str, schema: T.StructType, mode: str = "FAILFAST",
             multiline: bool = False) -> DataFrame:
    """Read CSV file(s) at ``path`` with ``schema``, skipping one header row.

    ``mode='FAILFAST'`` stops at the first row that does not fit the schema.
    ``multiline`` allows newlines inside quoted fields, at the price of not
    splitting files across tasks, so it is off by default.
    """
    return (spark.read.schema(schema)
            .option("header", True).option("sep", ",").option("quote", '"').option("escape", '"')
            .option("mode", mode).option("multiLine", multiline)
            .option("timestampNTZFormat", TIMESTAMP_FORMAT).option("timestampFormat", TIMESTAMP_FORMAT)
            .csv(path))


def ingest_sources(spark: SparkSession, base_dir: str, store: TableStore,
                   files: dict | None = None) -> dict[str, DataFrame]:
    """Append the run, tag and calendar files in ``base_dir`` to ``store``.

    All three loads commit together.  Running it again appends the same
    rows again (each call is a new batch); use the extract ingestion for
    loads that must happen once per file.
    """
    files = files or SOURCE_FILES
    writes = {name: load_csv(spark, f"{base_dir.rstrip('/')}/{fname}", schema)
              for name, (fname, schema) in files.items()}
    store.commit(writes, "append", batch=uuid.uuid4().hex)
    return {name: store.read(name, schema) for name, (_, schema) in files.items()}


def materialize_stage(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Replace the stored stage ``name`` with ``df`` and scan it back."""
    return store.replace(name, df)
