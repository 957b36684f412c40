"""From a folder of raw extract files to the report; all files are made up for the tests."""

import pytest

from fillrate.__main__ import main
from fillrate.plans import ingest
from fillrate.plans.folder import report_from_extracts
from fillrate.sources.extracts import read_extract_folder
from fillrate.sources.store import job_store
from tests.compare import rows_of_spark

RUNS = "EquipmentID,BathNo,RunNumber,StartTime,StopTime,Status\n"
RUN = "B,1,1,2025-01-06 08:00:00.000,2025-01-06 14:00:00.000,Completed\n"
TAGS = ("UID,EquipmentID,BathNo,RunNumber,NthTag,WO,LeachDepth,FixtureType,WO_ITEM,WO_Quantity,WO_Releach,ProductSize\n"
        "1,B,1,1,1,7,0.0,2,I,480,0,2\n")
CALENDAR = ("Date,Type,Year,Interval,Name\n2025-01-06 07:00:00.000,Shiftly,2025,1,Day\n"
            "2025-01-06 19:00:00.000,Shiftly,2025,2,Night\n")


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "S01").mkdir()
    (tmp_path / "S01" / "wetbench_runs_20250106.csv").write_text(RUNS + "B,x\n\n" + RUN)
    (tmp_path / "S01" / "wetbench_tags_20250106.csv").write_text(TAGS)
    (tmp_path / "reporting_timeline.csv").write_text(CALENDAR)
    return tmp_path


def figures(report):
    return [(r.period_id, r.equipment_id, r.bath_no, r.quantity, r.productivity) for r in report.collect()]


def test_rejected_lines_are_kept_and_do_not_stop_the_report(spark, folder):
    want = [("2025.01.06 AM", "B", 1, 480, 0.25)]
    assert figures(report_from_extracts(spark, str(folder))) == want
    assert figures(report_from_extracts(spark, str(folder))) == want
    store = job_store(spark, "report_from_extracts", str(folder))
    assert sorted((r.file_name, r.line_no, r.reason) for r in ingest.quarantine(store).collect()) == [
        ("S01/wetbench_runs_20250106.csv", 2, "field_count"), ("S01/wetbench_runs_20250106.csv", 3, "field_count")]


def test_report_follows_files_that_grow_and_shrink(spark, folder):
    report_from_extracts(spark, str(folder))
    more = folder / "S01" / "wetbench_runs_20250107.csv"
    more.write_text(RUNS + RUN)
    assert figures(report_from_extracts(spark, str(folder))) == [("2025.01.06 AM", "B", 1, 960, 0.5)]
    more.write_text(RUNS)
    assert figures(report_from_extracts(spark, str(folder))) == [("2025.01.06 AM", "B", 1, 480, 0.25)]


def test_folder_without_lines_gives_an_empty_report(spark, tmp_path):
    (tmp_path / "wetbench_runs_20250106.csv").write_text("")
    assert report_from_extracts(spark, str(tmp_path)).collect() == []


def test_line_numbers_of_files_read_in_many_splits(spark, tmp_path):
    texts = {f"S/{n}.csv": [f"{n} line {i} " + "x" * (i * n % 97) for i in range(1, 400 * n)] for n in (1, 2, 5)}
    (tmp_path / "S").mkdir()
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    settings = {"spark.sql.files.maxPartitionBytes": "7000", "spark.sql.files.openCostInBytes": "10"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = read_extract_folder(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() > 10
        got = sorted(rows_of_spark(found))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert got == sorted((name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1))


def test_command_line_takes_another_capacity_table(spark, folder, tmp_path_factory):
    other = tmp_path_factory.mktemp("other")
    capacity, out = str(other / "capacity.parquet"), str(other / "out")
    spark.sql("SELECT 1 AS uid, 2 AS product_size, 2 AS fixture_type, 480L AS bath_capacity").write.parquet(capacity)
    main(["report_from_extracts", str(folder), "--capacity", capacity, "--out", out])
    assert figures(spark.read.parquet(out)) == [("2025.01.06 AM", "B", 1, 480, 0.5)]
