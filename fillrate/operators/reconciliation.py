"""Delivered extract lines against the rows that the loaded tables already hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillrate.functions import micros_of
from fillrate.schemas import RUN_KEY
from fillrate.sources.extracts import EXTRACT_SCHEMAS, extract_kind, loaded_rows, parse_lines

LINE_KEYS = {"runs": RUN_KEY, "tags": ["uid", "nth_tag"]}
LINE = ["file_name", "line_no"]
PRESENT, CHANGED, MISSING = "present", "changed", "missing"


def _comparable(df: DataFrame, kind: str, *extra: str) -> DataFrame:
    """The fields of ``kind`` with moments cut to milliseconds, all that extracts carry."""
    def value(field: T.StructField) -> Column:
        if isinstance(field.dataType, T.TimestampNTZType):
            micros = micros_of(field.name)
            return (micros - F.pmod(micros, F.lit(1000))).alias(field.name)
        return F.col(field.name)

    return df.select(*extra, *[value(f) for f in EXTRACT_SCHEMAS[kind].fields])


def _marked(rows: DataFrame, others: DataFrame, columns: list[str], mark: str) -> DataFrame:
    """``rows`` with a flag that says if ``others`` has a row with the same ``columns``."""
    others = others.select(*[F.col(c).alias(f"_{c}") for c in columns]).distinct().withColumn(mark, F.lit(True))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    return rows.join(others, same, "left").drop(*[f"_{c}" for c in columns])


def line_states(lines: DataFrame, table: DataFrame, kind: str) -> DataFrame:
    """Each parsed line of ``kind`` ('runs' or 'tags') with its ``state``.

    'present' if a row of ``table`` equals it in every field, 'changed' if one has
    only its key, else 'missing'.  NULL equals NULL.  Lines repeated under one
    number count once for each different set of values.
    """
    fields, key = EXTRACT_SCHEMAS[kind].fieldNames(), LINE_KEYS[kind]
    found = _comparable(loaded_rows(parse_lines(lines, kind), kind), kind, *LINE).distinct()
    rows = _comparable(table, kind)
    marked = _marked(_marked(found, rows, fields, "_equal"), rows, key, "_keyed")
    state = F.when(F.col("_equal"), PRESENT).when(F.col("_keyed"), CHANGED).otherwise(MISSING)
    return marked.select(*LINE, state.alias("state"))


def extract_reconciliation(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Per run or tag file: its lines by state, zeros where none of them parses."""
    files = lines.where(extract_kind().isin(*LINE_KEYS)).select("file_name").distinct()
    counts = states.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_if(F.col("state") == s).alias(s) for s in (PRESENT, CHANGED, MISSING)])
    return files.join(counts, "file_name", "left").fillna(0)
