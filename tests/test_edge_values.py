"""Values at the edge of what the jobs accept; all rows are made up for the tests."""

import datetime as dt

from fillrate.operators import analytics, runs
from fillrate.schemas import BATH_CAPACITY, BENCH_RUNS, REPORT_TIMELINE, RUN_TAGS
from fillrate.sources import extracts

DAY = dt.datetime(2025, 1, 1, 7)


def hours(n):
    return DAY + dt.timedelta(hours=n)


def rows(spark, schema, *values):
    return spark.createDataFrame([tuple(v.get(f, None) for f in schema.fieldNames()) for v in values], schema)


def test_very_large_quantities_are_summed(spark):
    tag = {"uid": 1, "equipment_id": "B", "bath_no": 1, "run_number": 1, "fixture_type": 1, "product_size": 1, "wo_quantity": 50_000_000}
    capacity = rows(spark, BATH_CAPACITY, {"uid": 1, "fixture_type": 1, "product_size": 1, "bath_capacity": 1})
    found = runs.run_productivity_by_tag(rows(spark, RUN_TAGS, tag, tag), capacity).first()
    assert (found.quantity, found.productivity) == (100_000_000, 1e8)


def test_shared_period_starts_make_no_empty_period(spark):
    starts = [{"period_start": hours(n), "period_type": "Shiftly"} for n in (0, 0, 12)]
    run = {"equipment_id": "B", "bath_no": 1, "run_number": 1, "start_time": hours(0), "stop_time": hours(6)}
    found = analytics.bath_occupancy_minutes(rows(spark, BENCH_RUNS, run), rows(spark, REPORT_TIMELINE, *starts)).collect()
    assert [(r.period_end, r.occupancy) for r in found] == [(hours(12), 0.5)]


def test_doubles_are_plain_numbers(spark):
    line = "7,B,1,1,1,9,{},1,I,10,0,1"
    depths = ["0.5", "-1e3", ".5", "", " 0.5", "0.5d", "0.5 ", "x"]
    lines = spark.createDataFrame([("S/wetbench_tags_20250101.csv", n, line.format(d)) for n, d in enumerate(depths, 2)],
                                  "file_name string, line_no int, line string")
    found = extracts.loaded_rows(extracts.parse_lines(lines, "tags"), "tags").orderBy("line_no").collect()
    assert [r.leach_depth for r in found] == [0.5, -1000.0, 0.5, None]


def test_subfolders_may_repeat_the_base_folders_name(spark, tmp_path):
    base = tmp_path / "in"
    for site in ("A/in", "B/in"):
        (base / site).mkdir(parents=True)
        (base / site / "x.csv").write_text("head\n")
    found = extracts.read_extract_folder(spark, str(base)).collect()
    assert sorted(r.file_name for r in found) == ["A/in/x.csv", "B/in/x.csv"]
