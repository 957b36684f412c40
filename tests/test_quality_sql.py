"""Data-quality checks equal their reference SQL, on clean and odd tables."""

import os

import pytest

from fillrate.plans import jobs, sql
from tests.compare import assert_same_rows, duck
from tests.stages import add_stages

CHECKS = [
    "inverted_runs", "open_runs", "duplicate_run_headers", "headers_without_tags",
    "tags_without_header", "mixed_fixture_runs", "over_capacity_runs", "unmatched_capacity_tags",
    "duplicate_capacity_keys", "period_label_collisions", "zero_length_periods", "open_periods",
    "repeated_tag_rows", "runs_outside_calendar", "data_quality_summary",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKS)
def test_check_matches_sql(spark, data_root, folder, name):
    d = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, d)
    con = duck(d)
    add_stages(con)
    assert_same_rows(df, con, getattr(sql, name.upper() + "_SQL"))
