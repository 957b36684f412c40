"""Hand-worked cases: runs on period edges, overlap cases, minute counting, labels.

All inputs are made up for the test.  One calendar of 2024-01-01/02 holds
four shifts (the last without an end), one closed and one open week and
one closed and one open month; every run loads a single tag of 480 pieces
on a 960-piece capacity, so its productivity is 0.5.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fillrate.operators import intervals, periods, reports, runs
from fillrate.schemas import BENCH_RUNS, REPORT_TIMELINE, RUN_TAGS
from fillrate.sources.capacity import capacity_table


def T(day, h, m=0, s=0, us=0):
    return dt.datetime(2024, 1, day, h, m, s, us)


CALENDAR = [
    (T(1, 7), "Shiftly", 2024, 1, "Day"), (T(1, 19), "Shiftly", 2024, 2, "Night"),
    (T(2, 7), "Shiftly", 2024, 3, "Day"), (T(2, 19), "Shiftly", 2024, 4, "Night"),
    (T(1, 7), "Weekly", 2024, 1, " Week 1  "), (T(8, 7), "Weekly", 2024, 2, "Week 2"),
    (T(1, 7), "Monthly", 2024, 1, "January"), (dt.datetime(2024, 2, 1, 7), "Monthly", 2024, 2, "February"),
]

RUNS = {  # bath: (start, stop)
    1: (T(1, 8), T(1, 14)), 2: (T(1, 16), T(1, 22)), 3: (T(1, 13), T(2, 13)),
    4: (T(1, 19), T(2, 7)), 5: (T(1, 7), T(1, 22)), 6: (T(1, 16), T(2, 7)),
    7: (T(1, 10, 0, 59), T(1, 10, 1, 0)), 8: (T(1, 19), T(1, 19)), 9: (T(1, 12), T(1, 11)),
    10: (T(1, 12), None), 11: (T(2, 20), T(2, 21)),
}
RUN_MINUTES = {1: 360, 2: 360, 3: 1440, 4: 720, 5: 900, 6: 900, 7: 1, 8: 0, 11: 60}

SH1, SH2, SH3 = "2024.01.01 AM", "2024.01.01 PM", "2024.01.02 AM"
SHIFT_REPORT = {  # (bath, label): (quantity, productivity)
    (1, SH1): (480, 0.25),
    (2, SH1): (480, 0.125), (2, SH2): (480, 0.125),
    (3, SH1): (480, 0.25), (3, SH2): (480, 0.5), (3, SH3): (480, 0.25),
    (4, SH1): (480, 0.0), (4, SH2): (960, 1.0), (4, SH3): (480, 0.0),
    (5, SH1): (960, 1.0), (5, SH2): (480, 0.125),
    (6, SH1): (480, 0.125), (6, SH2): (960, 1.0), (6, SH3): (480, 0.0),
    (7, SH1): (480, 1 / 1440),
    (8, SH1): (480, 0.0), (8, SH2): (480, 0.0),
}


@pytest.fixture(scope="module")
def inputs(spark):
    timeline = spark.createDataFrame(CALENDAR, REPORT_TIMELINE)
    headers = spark.createDataFrame(
        [("Bench_1", b, 1, s, e, "Completed", T(3, 6)) for b, (s, e) in RUNS.items()], BENCH_RUNS)
    tags = spark.createDataFrame(
        [(b, "Bench_1", b, 1, 1, 4000 + b, 0.0, 2, "100-200-3000-00", 480, 0, 2) for b in RUNS], RUN_TAGS)
    return headers, tags, timeline, capacity_table(spark)


def test_allocation_rows(inputs):
    headers, tags, timeline, capacity = inputs
    alloc = reports.allocations_from(headers, tags, timeline, capacity)
    rows = alloc.collect()
    assert len(rows) == 38
    shift = sorted((r.bath_no, r.period_id, r.overlap_type, r.contributing_minutes)
                   for r in rows if r.period_id.startswith("2024."))
    assert shift == sorted([
        (1, SH1, intervals.FULL_RUN, 360),
        (2, SH1, intervals.STARTS_IN_PERIOD, 180), (2, SH2, intervals.ENDS_IN_PERIOD, 180),
        (3, SH1, intervals.STARTS_IN_PERIOD, 360), (3, SH2, intervals.FULL_PERIOD, 720),
        (3, SH3, intervals.ENDS_IN_PERIOD, 360),
        (4, SH1, intervals.STARTS_IN_PERIOD, 0), (4, SH2, intervals.FULL_RUN, 720),
        (4, SH2, intervals.FULL_PERIOD, 720), (4, SH3, intervals.ENDS_IN_PERIOD, 0),
        (5, SH1, intervals.STARTS_IN_PERIOD, 720), (5, SH1, intervals.FULL_PERIOD, 720),
        (5, SH2, intervals.ENDS_IN_PERIOD, 180),
        (6, SH1, intervals.STARTS_IN_PERIOD, 180), (6, SH2, intervals.ENDS_IN_PERIOD, 720),
        (6, SH2, intervals.FULL_PERIOD, 720), (6, SH3, intervals.ENDS_IN_PERIOD, 0),
        (7, SH1, intervals.FULL_RUN, 1),
        (8, SH1, intervals.FULL_RUN, 0), (8, SH2, intervals.FULL_RUN, 0),
    ])
    other = sorted((r.bath_no, r.period_id, r.overlap_type, r.run_minutes)
                   for r in rows if not r.period_id.startswith("2024."))
    want = sorted([(b, label, intervals.FULL_RUN, m) for b, m in RUN_MINUTES.items()
                   for label in ("Week 1 | 2024", "Month 1 | 2024")])
    assert other == want


def test_report_rows(inputs):
    headers, tags, timeline, capacity = inputs
    rows = reports.bath_productivity_report(headers, tags, timeline, capacity).collect()
    assert len(rows) == 35
    got = {(r.bath_no, r.period_id): (r.quantity, r.productivity) for r in rows}
    for key, (q, p) in SHIFT_REPORT.items():
        assert got[key][0] == q and got[key][1] == pytest.approx(p, abs=1e-11)
    for b, m in RUN_MINUTES.items():
        assert got[(b, "Week 1 | 2024")][1] == pytest.approx(m / 10080 * 0.5, abs=1e-11)
        assert got[(b, "Month 1 | 2024")][1] == pytest.approx(m / 44640 * 0.5, abs=1e-11)
    week = next(r for r in rows if r.period_id == "Week 1 | 2024")
    assert (week.period_minutes, week.period_name, week.period_end) == (10080, " Week 1  ", T(8, 7))


def test_dense_report_fills_every_period_and_bath(inputs):
    headers, tags, timeline, capacity = inputs
    dense = reports.dense_productivity_report(headers, tags, timeline, capacity).collect()
    assert len(dense) == 88
    idle = [r for r in dense if r.bath_no in (9, 10)]
    assert len(idle) == 16 and all(r.quantity == 0 and r.productivity == 0.0 for r in idle)
    written = reports.dense_productivity_report(headers, tags, timeline, capacity, fill=False).collect()
    assert len(written) == 35


def test_report_order_puts_nulls_first(spark):
    rows = [("b", 1, None), ("a", None, 2), ("a", 2, 1)]
    df = spark.createDataFrame(rows, "equipment_id string, bath_no int, x int")
    for c in ["period_type", "period_year", "period_interval", "period_start"]:
        df = df.withColumn(c, F.lit(1))
    assert [(r.equipment_id, r.bath_no) for r in reports.order_report(df).collect()] == [
        ("a", None), ("a", 2), ("b", 1)]


def test_shift_labels_at_seven(spark):
    rows = [(dt.datetime(2025, 1, 14, 7), "Shiftly", 2025, 1, "Day"),
            (dt.datetime(2025, 1, 14, 7, 0, 0, 500000), "Shiftly", 2025, 2, "Day"),
            (dt.datetime(2025, 1, 14, 7, 0, 1), "Shiftly", 2025, 3, "Day"),
            (dt.datetime(2025, 1, 14, 14), "Shiftly", 2025, 4, "Late"),
            (dt.datetime(2025, 1, 14, 14), "Daily", 2025, 5, "Day"),
            (dt.datetime(2025, 1, 14, 14), "Shiftly ", 2025, 6, "Day")]
    labels = [r.period_id for r in periods.period_labels(spark.createDataFrame(rows, REPORT_TIMELINE))
              .orderBy("period_interval").collect()]
    assert labels == ["2025.01.14 AM", "2025.01.14 PM", "2025.01.14 PM", "2025.01.14 PM", None, None]


@pytest.mark.parametrize("lines,quantity,productivity", [
    ([(2, 2, 192), (2, 2, 288), (1, 1, 40), (2, 1, 39)], 598, 0.0),
    ([(1, 2, 720)], 720, 720 / 696),
    ([(2, 3, 992)], 992, 992 / 960),
    ([(2, 1, 100)], 200, 200 / 720),
    ([(2, 2, None)], 0, 0.0),
    ([(2, 3, 110), (1, 3, 110)], 220, 0.5),
    ([(None, 2, 50)], 50, 0.0),
])
def test_run_productivity_with_the_shipped_seed(spark, lines, quantity, productivity):
    tags = spark.createDataFrame(
        [(1, "B", 1, 1, i, 1, 0.0, ft, "x", q, 0, ps) for i, (ft, ps, q) in enumerate(lines)], RUN_TAGS)
    (row,) = runs.run_productivity(tags, capacity_table(spark)).collect()
    assert (row.run_id, row.quantity) == ("B | 1 | 1", quantity)
    assert row.productivity == pytest.approx(productivity, rel=1e-15)


def test_zero_minute_period_touched_by_a_run_raises(spark):
    timeline = spark.createDataFrame([(T(1, 7), "Shiftly", 2024, 1, "Day"), (T(1, 7), "Shiftly", 2024, 2, "Day"),
                                      (T(1, 19), "Shiftly", 2024, 3, "Night")], REPORT_TIMELINE)
    headers = spark.createDataFrame([("B", 1, 1, T(1, 6), T(1, 8), "Completed", T(2, 6))], BENCH_RUNS)
    tags = spark.createDataFrame([(1, "B", 1, 1, 1, 1, 0.0, 2, "x", 480, 0, 2)], RUN_TAGS)
    with pytest.raises(Exception, match="zero-minute reporting period"):
        reports.bath_productivity_report(headers, tags, timeline, capacity_table(spark)).collect()


def test_flagship_plan_has_no_nested_loop_or_python(inputs, capsys):
    headers, tags, timeline, capacity = inputs
    reports.bath_productivity_report(headers, tags, timeline, capacity).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_results_do_not_depend_on_the_session_time_zone(spark, inputs):
    headers, tags, timeline, capacity = inputs
    # Shift the made-up calendar onto the 2024 spring clock change in New York.
    shift = F.expr("INTERVAL 68 DAYS")
    moved = [df.withColumn(c, F.col(c) + shift) for df, c in ((headers, "start_time"),)]
    h = moved[0].withColumn("stop_time", F.col("stop_time") + shift)
    cal = timeline.withColumn("period_start", F.col("period_start") + shift)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = sorted(reports.bath_productivity_report(h, tags, cal, capacity).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local = sorted(reports.bath_productivity_report(h, tags, cal, capacity).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == local
    assert any(r.period_minutes == 720 and r.period_start.month == 3 and r.period_start.day == 9
               and r.period_start.hour == 19 for r in utc)
