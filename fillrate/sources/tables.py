"""Typed access to the input tables stored as Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillrate.schemas import TABLES


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df``'s columns to ``schema`` (zone-free timestamps)."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return conform(df, TABLES[name])


@dataclass
class Tables:
    """The job's inputs: run headers, tag lines, calendar, capacity lookup."""

    runs: DataFrame
    tags: DataFrame
    timeline: DataFrame
    capacity: DataFrame


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the four report inputs from ``data_dir``."""
    return Tables(
        runs=read_table(spark, data_dir, "bench_runs"),
        tags=read_table(spark, data_dir, "run_tags"),
        timeline=read_table(spark, data_dir, "report_timeline"),
        capacity=read_table(spark, data_dir, "bath_capacity"),
    )
