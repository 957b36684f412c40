"""Each job of the report equals the plain computation of its stage."""

import os

import pytest

from fillrate.plans import jobs, sql
from tests.compare import assert_same_rows, duck
from tests.stages import add_stages

CHECKED = [
    "attach_capacity", "run_totals", "run_productivity", "run_keys", "valid_runs", "run_details",
    "period_labels", "reporting_periods", "run_period_allocations", "runs_inside_period",
    "runs_starting_in_period", "runs_ending_in_period", "runs_covering_period",
    "weighted_allocations", "bath_period_totals", "attach_periods", "bath_productivity_report",
    "distinct_baths", "period_bath_grid", "dense_productivity_report", "dense_report_as_written",
]


# Jobs that divide by period length; the odd tables hold zero-minute periods
# that runs touch, so there these jobs must fail rather than return values.
WEIGHTED = {"weighted_allocations", "bath_period_totals", "attach_periods",
            "bath_productivity_report", "dense_productivity_report", "dense_report_as_written"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_plain_stage(spark, data_root, folder, name):
    d = os.path.join(data_root, folder)
    con = duck(d)
    if folder == "odd" and name in WEIGHTED:
        with pytest.raises(Exception, match="zero-minute reporting period"):
            getattr(jobs, name)(spark, d).collect()
        return
    add_stages(con)
    stated = {"valid_runs": sql.VALID_RUNS_SQL, "distinct_baths": sql.DISTINCT_BATHS_SQL}
    assert_same_rows(getattr(jobs, name)(spark, d), con, stated.get(name, f"SELECT * FROM {name}"))
