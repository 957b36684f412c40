"""Analyses with a fully determined result equal their reference SQL or plain stage."""

import os

import pytest

from fillrate.plans import jobs, sql
from tests.compare import assert_same_rows, duck
from tests.stages import add_stages

CHECKED = [
    "run_productivity_by_tag", "productivity_by_tag_report", "materialize_report_stages",
    "run_duration_stats", "productivity_histogram", "wo_item_volume_top",
    "bench_period_productivity", "top_baths_per_period", "idle_bath_periods",
    "weekly_productivity_change", "shift_name_comparison", "run_gaps", "overlapping_runs",
    "bath_occupancy_minutes",
]
# Analyses that weight by period length cannot run on the odd tables, whose
# zero-minute periods are touched by runs.
WEIGHTED = {"productivity_by_tag_report", "materialize_report_stages", "bench_period_productivity",
            "top_baths_per_period", "idle_bath_periods", "weekly_productivity_change",
            "shift_name_comparison"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_analysis_matches_sql(spark, data_root, folder, name):
    if folder == "odd" and name in WEIGHTED:
        pytest.skip("divides by zero-minute periods on the odd tables")
    d = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, d)
    con = duck(d)
    add_stages(con)
    assert_same_rows(df, con, getattr(sql, name.upper() + "_SQL", f"SELECT * FROM {name}"))
