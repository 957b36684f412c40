"""Late header arrivals: hand-made rows and the SQL statement on real tables."""

import datetime as dt
import os

import pytest

from fillrate.operators.quality import late_header_arrivals
from fillrate.plans import jobs, sql
from fillrate.schemas import BENCH_RUNS
from tests.compare import assert_same_rows, duck


def test_counts_late_headers_per_site_and_week(spark):
    t = dt.datetime
    # Made-up headers: one on time, one three days late, one without a stop.
    rows = [("S01-WBN-01", 1, 1, t(2025, 1, 6, 8), t(2025, 1, 6, 9), "Completed", t(2025, 1, 7, 6)),
            ("S01-WBN-02", 1, 2, t(2025, 1, 3, 8), t(2025, 1, 3, 9), "Completed", t(2025, 1, 6, 21)),
            ("S01-WBN-02", 1, 3, t(2025, 1, 8, 8), None, "Running", t(2025, 1, 9, 6))]
    out = late_header_arrivals(spark.createDataFrame(rows, BENCH_RUNS)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.site, r.week_start, r.headers, r.late_headers) == ("S01", dt.date(2025, 1, 6), 2, 1)
    assert r.max_delay_hours == pytest.approx(84.0) and r.late_share == 0.5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same_rows(jobs.late_header_arrivals(spark, d), duck(d), sql.LATE_HEADER_ARRIVALS_SQL)
