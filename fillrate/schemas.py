"""Explicit schemas of the input tables; nothing is ever inferred."""

from pyspark.sql import types as T

RUN_KEY = ["equipment_id", "bath_no", "run_number"]
BATH_KEY = ["equipment_id", "bath_no"]

BENCH_RUNS = T.StructType([
    T.StructField("equipment_id", T.StringType()),
    T.StructField("bath_no", T.IntegerType()),
    T.StructField("run_number", T.IntegerType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("stop_time", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

RUN_TAGS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("equipment_id", T.StringType()),
    T.StructField("bath_no", T.IntegerType()),
    T.StructField("run_number", T.IntegerType()),
    T.StructField("nth_tag", T.IntegerType()),
    T.StructField("wo", T.LongType()),
    T.StructField("leach_depth", T.DoubleType()),
    T.StructField("fixture_type", T.IntegerType()),
    T.StructField("wo_item", T.StringType()),
    T.StructField("wo_quantity", T.LongType()),
    T.StructField("wo_releach", T.IntegerType()),
    T.StructField("product_size", T.IntegerType()),
])

REPORT_TIMELINE = T.StructType([
    T.StructField("period_start", T.TimestampNTZType()),
    T.StructField("period_type", T.StringType()),
    T.StructField("period_year", T.IntegerType()),
    T.StructField("period_interval", T.IntegerType()),
    T.StructField("period_name", T.StringType()),
])

BATH_CAPACITY = T.StructType([
    T.StructField("uid", T.IntegerType(), False),
    T.StructField("product_size", T.IntegerType()),
    T.StructField("fixture_type", T.IntegerType()),
    T.StructField("bath_capacity", T.LongType()),
])

TAG_DELIVERIES = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

EXTRACT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Field layout of the CSV extract files: run headers (no extraction time in
# the file), tag lines and the reporting calendar, in file column order.
RUN_EXTRACT = T.StructType(BENCH_RUNS.fields[:6])
TAG_EXTRACT = RUN_TAGS
TIMELINE_EXTRACT = REPORT_TIMELINE

TABLES = {
    "bench_runs": BENCH_RUNS,
    "run_tags": RUN_TAGS,
    "report_timeline": REPORT_TIMELINE,
    "bath_capacity": BATH_CAPACITY,
    "extract_lines": EXTRACT_LINES,
    "tag_deliveries": TAG_DELIVERIES,
}
