"""Parsing the daily CSV extract files, line by line, with Spark's CSV reader.

Extracts arrive as text lines ``(file_name, line_no, line)``.  A file's name
says what it holds: ``wetbench_runs_`` files carry run headers,
``wetbench_tags_`` files work-order tags and ``reporting_timeline.csv`` the
calendar.  Line 1 is the header.  Each line loses one trailing carriage
return and a leading byte-order mark and is parsed with ``from_csv`` against
the target's explicit schema (comma-separated, double quotes, a doubled
quote inside quotes is one quote, an empty field is NULL, nothing trimmed).
A line loads when it has exactly the schema's number of fields and every
non-empty field parses; otherwise it goes to quarantine with the reason
``'field_count'`` or ``'bad_value'``.  A file delivered twice repeats its
lines under the same name and numbers; each (file, line) counts once.
"""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillrate.operators.broadcast import bounded_broadcast
from fillrate.schemas import RUN_EXTRACT, TAG_EXTRACT, TIMELINE_EXTRACT

# Target of each extract file kind and the schema of its fields in order.
EXTRACT_SCHEMAS = {"runs": RUN_EXTRACT, "tags": TAG_EXTRACT, "timeline": TIMELINE_EXTRACT}

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

_CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("line", T.StringType()),
])

FILE_SUMMARY_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("data_lines", T.LongType()),
    T.StructField("loaded", T.LongType()),
    T.StructField("rejected", T.LongType()),
])


def extract_kind(file_name: Column | None = None) -> Column:
    """'runs', 'tags' or 'timeline' by the file name; NULL for other files."""
    fn = F.col("file_name") if file_name is None else file_name
    return (F.when(fn.contains("wetbench_runs_"), F.lit("runs"))
            .when(fn.contains("wetbench_tags_"), F.lit("tags"))
            .when(fn.endswith("reporting_timeline.csv"), F.lit("timeline")))


def clean_line(line: Column) -> Column:
    """The line without one trailing carriage return and a leading BOM."""
    return F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), r"\A\x{FEFF}", "")


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); a repeated delivery counts once."""
    return lines.groupBy("file_name", "line_no").agg(F.min("line").alias("line"))


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("_corrupt", T.StringType())])


def _as_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def parse_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Lines of one kind with their parsed fields and a reject reason.

    ``lines`` must already hold one row per (file_name, line_no).  The
    result has ``file_name, line_no, line, is_data, reason`` and the typed
    fields; header lines (line 1) have ``is_data`` false and no reason.
    """
    schema = EXTRACT_SCHEMAS[kind]
    of_kind = lines.where(extract_kind() == kind)
    text = clean_line(F.col("line"))
    typed = F.from_csv(text, _with_corrupt(schema).simpleString(), _CSV_OPTIONS)
    fields = F.from_csv(text, _with_corrupt(_as_text(schema)).simpleString(), _CSV_OPTIONS)
    parsed = of_kind.select("file_name", "line_no", "line", (F.col("line_no") > 1).alias("is_data"),
                            typed.alias("_t"), fields.alias("_s"), (text == "").alias("_empty"))
    # the parser would take " 0.5" and "0.5d" for doubles
    plain = F.lit(True)
    for f in schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            plain &= F.coalesce(F.col(f"_s.{f.name}").rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), F.lit(True))
    reason = (F.when(~F.col("is_data"), F.lit(None).cast("string"))
              .when(F.col("_empty") | F.col("_s._corrupt").isNotNull(), F.lit("field_count"))
              .when(F.col("_t._corrupt").isNotNull() | ~plain, F.lit("bad_value")))
    return parsed.select("file_name", "line_no", "line", "is_data", reason.alias("reason"),
                         *[F.col(f"_t.{f.name}").alias(f.name) for f in schema.fields])


def loaded_rows(parsed: DataFrame, kind: str) -> DataFrame:
    """Lines that parsed, as typed rows with their file and line number."""
    return parsed.where(F.col("is_data") & F.col("reason").isNull()).select(
        "file_name", "line_no", *[f.name for f in EXTRACT_SCHEMAS[kind].fields])


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Lines that did not parse, with the reason and the line as stored."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def file_summary(parsed_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Per file: target, data lines, loaded and rejected counts."""
    parts = [p.groupBy("file_name").agg(
        F.lit(kind).alias("target"), F.count(F.when(F.col("is_data"), 1)).alias("data_lines"),
        F.count(F.when(F.col("is_data") & F.col("reason").isNull(), 1)).alias("loaded"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"))
        for kind, p in parsed_by_kind.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejected_extract_lines(lines: DataFrame) -> DataFrame:
    """The quarantine over all extract files, once per (file, line)."""
    uniq = unique_lines(lines)
    out = None
    for kind in EXTRACT_SCHEMAS:
        r = rejected_rows(parse_lines(uniq, kind))
        out = r if out is None else out.unionByName(r)
    return out


def read_extract_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Extract files under ``folder`` as ``(file_name, line_no, line)`` rows.

    Files of any size are read in splits.  A line's number is its place in its
    split plus the lines of the file's earlier splits, which a small table with
    one row per split holds, so the lines themselves are never shuffled or
    sorted.  Both reads cut the same files into the same splits.  File names are
    relative to ``folder``, e.g. ``S01/wetbench_runs_20250101.csv``.
    """
    base = folder.rstrip("/")
    split = ["_path", "_split"]
    lines = (spark.read.text(base, lineSep="\n", recursiveFileLookup=True)
             .select("value", F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_id")))
    sizes = lines.groupBy(*split).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*split, (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1)
                           .alias("_offset"))
    # the first place where the whole base path stands: a subfolder may repeat its last name
    inside = quote(re.sub(r"^[a-z0-9]+:(//[^/]*)?", "", base).lstrip("./"))
    name = F.regexp_replace("_path", "^.*?/" + re.escape(inside) + "/", "")
    return lines.join(bounded_broadcast(offsets), split).select(
        name.alias("file_name"), (F.col("_id") + F.col("_offset")).cast("int").alias("line_no"),
        F.col("value").alias("line"))
