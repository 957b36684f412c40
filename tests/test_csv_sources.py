"""CSV sources: a typed round trip, strict failure, and the report from CSV."""

import pytest
from pyspark.sql import functions as F

from fillrate.__main__ import available_jobs
from fillrate.operators import reports
from fillrate.sources.capacity import capacity_table
from fillrate.sources.csv import SOURCE_FILES, TIMESTAMP_FORMAT, ingest_sources, load_csv
from fillrate.sources.store import TableStore
from fillrate.sources.tables import load_tables
from tests.compare import rows_of_spark


def _write_csv(df, path):
    out = df
    for f in df.schema.fields:
        if f.dataType.simpleString().startswith("timestamp"):
            out = out.withColumn(f.name, F.date_format(F.col(f.name), TIMESTAMP_FORMAT))
    (out.coalesce(1).write.option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def _to_millis(df):
    """The file format keeps milliseconds; cut the source to that precision."""
    for f in df.schema.fields:
        if f.dataType.simpleString().startswith("timestamp"):
            df = df.withColumn(f.name, F.to_timestamp_ntz(F.date_format(f.name, TIMESTAMP_FORMAT),
                                                          F.lit(TIMESTAMP_FORMAT)))
    return df


def test_report_from_csv_equals_report_from_tables(spark, sf0001, tmp_path):
    t = load_tables(spark, sf0001)
    base = tmp_path / "csv"
    frames = {"runs": _to_millis(t.runs.drop("extracted_at")), "tags": t.tags, "timeline": _to_millis(t.timeline)}
    for name, (fname, _) in SOURCE_FILES.items():
        _write_csv(frames[name], str(base / fname))
    loaded = ingest_sources(spark, str(base), TableStore(spark, str(tmp_path / "store")))
    for name, df in frames.items():
        assert sorted(rows_of_spark(loaded[name]), key=str) == sorted(rows_of_spark(df), key=str)
    got = reports.bath_productivity_report(loaded["runs"], loaded["tags"], loaded["timeline"], t.capacity)
    want = reports.bath_productivity_report(frames["runs"], t.tags, frames["timeline"], t.capacity)
    assert sorted(rows_of_spark(got), key=str) == sorted(rows_of_spark(want), key=str)
    job = available_jobs()["report_from_csv"]
    assert rows_of_spark(job(spark, str(base), t.capacity)) == rows_of_spark(reports.order_report(want))
    shipped = reports.bath_productivity_report(frames["runs"], t.tags, frames["timeline"], capacity_table(spark))
    assert rows_of_spark(job(spark, str(base))) == rows_of_spark(reports.order_report(shipped))


def test_load_csv_parses_quotes_crlf_and_empty_fields(spark, tmp_path):
    from fillrate.schemas import RUN_EXTRACT
    path = tmp_path / "runs.csv"
    # Made-up rows: a quoted comma, a doubled quote, CRLF endings and empty fields.
    path.write_bytes(b"EquipmentID,BathNo,RunNumber,StartTime,StopTime,Status\r\n"
                     b'"B,1",2,3,2025-01-01 08:00:00.000,,"Run ""A"""\r\n'
                     b"B2,,4,,2025-01-01 09:30:00.250,Completed\r\n")
    rows = sorted(load_csv(spark, str(path), RUN_EXTRACT).collect(), key=lambda r: r.run_number)
    assert rows[0].equipment_id == "B,1" and rows[0].status == 'Run "A"' and rows[0].stop_time is None
    assert rows[1].bath_no is None and rows[1].stop_time.microsecond == 250000


def test_load_csv_fails_on_text_in_an_integer_column(spark, tmp_path):
    from fillrate.schemas import RUN_EXTRACT
    path = tmp_path / "bad.csv"
    path.write_text("EquipmentID,BathNo,RunNumber,StartTime,StopTime,Status\nB,two,3,,,Completed\n")
    with pytest.raises(Exception):
        load_csv(spark, str(path), RUN_EXTRACT).collect()


def test_capacity_seed_numbers_rows_in_order(spark):
    rows = capacity_table(spark).orderBy("uid").collect()
    assert [(r.uid, r.product_size, r.fixture_type, r.bath_capacity) for r in rows] == [
        (1, 3, 2, 960), (2, 3, 1, 440), (3, 2, 2, 960), (4, 2, 1, 696), (5, 1, 2, 960), (6, 1, 2, 720)]
