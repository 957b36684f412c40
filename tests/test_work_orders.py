"""Failure rates and lead times of work orders; hand-made rows are made up for the tests."""

import datetime as dt
import os

import pytest

from fillrate.operators.work_orders import process_failure_rates, work_order_lead_times
from fillrate.plans import jobs, sql
from fillrate.schemas import BENCH_RUNS, RUN_TAGS
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["process_failure_rates", "work_order_lead_times"])
def test_matches_sql(spark, data_root, folder, name):
    d = os.path.join(data_root, folder)
    assert_same_rows(getattr(jobs, name)(spark, d), duck(d), getattr(sql, name.upper() + "_SQL"))


def at(hour):
    return dt.datetime(2025, 1, 6) + dt.timedelta(hours=hour)


def tables(spark, runs):
    """Headers and tags of runs given as (bath, start, stop, status, work order, rework)."""
    headers = [("B", bath, n, at(start) if start is not None else None, at(stop), status, None)
               for n, (bath, start, stop, status, _, _) in enumerate(runs)]
    tags = [(n, "B", r[0], n, 1, r[4], 0.0, 1, "I", 1, r[5], 1) for n, r in enumerate(runs)]
    return spark.createDataFrame(headers * 2, BENCH_RUNS), spark.createDataFrame(tags * 2, RUN_TAGS)


def test_only_the_next_start_can_redo_a_run(spark):
    runs = [(1, 0, 1, "Completed", 7, 0), (2, 0, 2, "Running", 7, 0),  # both redone days later
            (3, 90, 91, "Completed", 7, 1), (4, 95, 96, "Completed", 7, 0),  # redone by nothing
            (5, 97, 98, None, 7, None), (6, None, 99, "Completed", 7, 1)]
    found = {r.bath_no: tuple(r)[2:] for r in process_failure_rates(*tables(spark, runs)).collect()}
    assert found == {1: (1, 0, 1, 1, 1.0), 2: (1, 1, 1, 1, 1.0), 3: (1, 0, 0, 0, 0.0), 4: (1, 0, 0, 0, 0.0),
                     5: (1, 1, 0, 1, 1.0), 6: (1, 0, 0, 0, 0.0)}


def test_failure_rates_follow_only_reworked_orders(spark):
    runs = [(1, 0, 1, "Completed", 7, 0), (2, 5, 6, "Completed", 7, 1), (3, 0, 1, "Completed", 8, 0),
            (4, 5, 6, "Running", 8, 0), (5, 0, 1, "Completed", None, 1), (6, 5, 6, "Completed", None, 1)]
    kept = []

    def stored(df):
        kept.append(df)
        return df

    found = {r.bath_no: tuple(r)[2:] for r in process_failure_rates(*tables(spark, runs), stored).collect()}
    assert found == {1: (1, 0, 1, 1, 1.0), 4: (1, 1, 0, 1, 1.0)} | {n: (1, 0, 0, 0, 0.0) for n in (2, 3, 5, 6)}
    assert [{(r.wo, r.bath_no) for r in df.collect()} for df in kept] == [{(7, 1), (7, 2)}]


def test_a_long_run_covers_those_of_later_days(spark):
    runs = [(1, 0, 100, "Completed", 7, 0), (2, 30, 31, "Completed", 7, 0), (1, 60, 110, "Completed", 7, 0),
            (3, 120, 121, "Completed", 7, 0)]
    (row,) = work_order_lead_times(*tables(spark, runs)).collect()
    hour = 3_600_000_000
    assert tuple(row) == (7, 4, 3, at(0), at(121), 121 * hour, 111 * hour, 10 * hour)


def test_empty_tables(spark):
    none = spark.createDataFrame([], BENCH_RUNS), spark.createDataFrame([], RUN_TAGS)
    assert process_failure_rates(*none).collect() == work_order_lead_times(*none).collect() == []
