"""Run status mix and capacity coverage: hand-made rows and the SQL
statements on real tables."""

import datetime as dt
import os

import pytest

from fillrate.operators.quality import capacity_coverage_by_bench, run_status_mix
from fillrate.plans import jobs, sql
from fillrate.schemas import BATH_CAPACITY, BENCH_RUNS, RUN_TAGS
from tests.compare import assert_same_rows, duck


def test_status_mix_counts_each_status_per_bench_and_week(spark):
    t = dt.datetime
    # Made-up headers: Monday and Sunday of one week, a run left open, a
    # status in other case, a NULL status and a header without a start.
    rows = [("WB-1", 1, 1, t(2025, 1, 6, 8), t(2025, 1, 6, 9), "Completed", None),
            ("WB-1", 1, 2, t(2025, 1, 12, 23), None, "Running", None),
            ("WB-1", 2, 3, t(2025, 1, 8, 8), t(2025, 1, 8, 9), "running", None),
            ("WB-1", 2, 4, t(2025, 1, 9, 8), t(2025, 1, 9, 9), None, None),
            ("WB-1", 2, 5, t(2025, 1, 13, 0), t(2025, 1, 13, 1), "Running", None),
            ("WB-1", 2, 6, None, None, "Completed", None)]
    out = {r.week_start: r for r in run_status_mix(spark.createDataFrame(rows, BENCH_RUNS)).collect()}
    assert set(out) == {dt.date(2025, 1, 6), dt.date(2025, 1, 13), None}
    w = out[dt.date(2025, 1, 6)]
    assert (w.headers, w.completed, w.running, w.other_status, w.open_headers) == (4, 1, 1, 2, 1)
    assert w.running_share == 0.25
    n = out[dt.date(2025, 1, 13)]
    assert (n.headers, n.running, n.open_headers, n.running_share) == (1, 1, 0, 1.0)
    u = out[None]
    assert (u.headers, u.completed, u.open_headers) == (1, 1, 1)


def test_coverage_counts_tags_without_capacity_entry(spark):
    # Made-up lookup with a repeated key, and tags on a known key, an
    # unknown key, a NULL key part and a NULL quantity.
    capacity = spark.createDataFrame([(1, 10, 1, 100), (2, 10, 1, 120), (3, 20, 2, 50)], BATH_CAPACITY)
    tags = spark.createDataFrame([
        (1, "WB-1", 1, 1, 1, 7, 1.0, 1, "A", 30, 0, 10),
        (2, "WB-1", 1, 1, 2, 7, 1.0, 3, "A", 10, 0, 10),
        (3, "WB-1", 1, 2, 1, 8, 1.0, None, "B", 5, 0, 20),
        (4, "WB-1", 1, 2, 2, 8, 1.0, 1, "B", None, 0, 10),
        (5, "WB-2", 1, 1, 1, 9, 1.0, 9, "C", 0, 0, 99),
    ], RUN_TAGS)
    out = {r.equipment_id: r for r in capacity_coverage_by_bench(tags, capacity).collect()}
    a = out["WB-1"]
    assert (a.tags, a.quantity, a.uncovered_tags, a.uncovered_quantity) == (4, 45, 2, 15)
    assert a.uncovered_share == pytest.approx(15 / 45)
    b = out["WB-2"]
    assert (b.tags, b.quantity, b.uncovered_tags, b.uncovered_share) == (1, 0, 1, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_mix_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same_rows(jobs.run_status_mix(spark, d), duck(d), sql.RUN_STATUS_MIX_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coverage_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same_rows(jobs.capacity_coverage_by_bench(spark, d), duck(d), sql.CAPACITY_COVERAGE_BY_BENCH_SQL)
