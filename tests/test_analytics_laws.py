"""Queries without a single exact answer, checked against brute force or their laws."""

import os
from collections import defaultdict

import duckdb
import pytest

from fillrate.plans import jobs
from tests.compare import duck
from tests.stages import add_stages


def test_approx_distinct_work_orders_within_tolerance(spark, sf001):
    got = {r.equipment_id: r for r in jobs.approx_distinct_work_orders(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT equipment_id, COUNT(*), COUNT(DISTINCT wo) FROM run_tags GROUP BY equipment_id").fetchall()
    assert len(got) == len(exact)
    for eq, rows, distinct in exact:
        r = got[eq]
        assert r.tag_rows == rows
        assert abs(r.work_orders - distinct) <= max(2, 0.05 * distinct)


def _rank_ok(values, q, v):
    values = sorted(values)
    n = len(values)
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_run_minute_quantiles_are_members_within_rank_error(spark, sf001):
    rows = duck(sf001).execute("""
        SELECT equipment_id, bath_no, date_diff('minute', start_time, stop_time) FROM bench_runs
        WHERE equipment_id IS NOT NULL AND bath_no IS NOT NULL AND stop_time >= start_time""").fetchall()
    groups = defaultdict(list)
    for eq, bath, m in rows:
        groups[(eq, bath)].append(m)
    got = jobs.approx_run_minutes_quantiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.equipment_id, r.bath_no)]
        assert r.runs == len(vals)
        assert r.p50_minutes <= r.p90_minutes <= r.p99_minutes
        for q, v in ((0.5, r.p50_minutes), (0.9, r.p90_minutes), (0.99, r.p99_minutes)):
            assert _rank_ok(vals, q, v)


def test_period_productivity_quantiles(spark, sf001):
    con = duck(sf001)
    add_stages(con)
    totals = con.execute("SELECT * FROM bath_period_totals").fetchall()
    groups = defaultdict(list)
    for pid, _eq, _bath, _q, p in totals:
        if pid is not None:
            groups[pid].append(p)
    got = jobs.approx_period_productivity_quantiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[r.period_id]
        assert r.baths == len(vals)
        assert r.mean == pytest.approx(sum(vals) / len(vals), rel=1e-9, abs=1e-9)
        assert r.p50 <= r.p90
        assert _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.9, r.p90)


def _components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_wo = defaultdict(list)
    for run, wo in pairs:
        by_wo[wo].append(run)
    for runs in by_wo.values():
        for other in runs[1:]:
            a, b = find(runs[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    return {n: (min(m), len(m)) for m in members.values() for n in m}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_work_order_lineage_equals_union_find(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    con = duck(d)
    keyed = """FROM run_tags WHERE equipment_id IS NOT NULL AND bath_no IS NOT NULL AND run_number IS NOT NULL"""
    rid = "equipment_id || ' | ' || CAST(bath_no AS VARCHAR) || ' | ' || CAST(run_number AS VARCHAR)"
    nodes = [r[0] for r in con.execute(f"SELECT DISTINCT {rid} {keyed}").fetchall()]
    pairs = con.execute(f"SELECT DISTINCT {rid}, wo {keyed} AND wo IS NOT NULL").fetchall()
    want = _components(pairs, nodes)
    got = jobs.work_order_lineage(spark, d).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r.component, r.component_runs) == want[r.run_id]


def test_lineage_links_a_chain_of_split_lots(spark):
    from fillrate.operators.analytics import work_order_lineage
    from fillrate.schemas import RUN_TAGS
    from fillrate.sources.store import TableStore, shared_root
    stored = TableStore(spark, f"{shared_root(spark)}/lineage-test").scratch
    # Made-up tags: a chain of 1,000 runs whose numbers rise and fall along it.
    long = [(1, "L", 1, (n * 617) % 1000, 1, 5000 + n + i, 0.0, 1, "I", 10, 0, 1) for n in range(1000) for i in (0, 1)]
    chain = work_order_lineage(spark.createDataFrame(long, RUN_TAGS), stored)
    assert [tuple(r) for r in chain.select("component", "component_runs").distinct().collect()] == [("L | 1 | 0", 1000)]
    # Made-up tags: runs 1-2-3-4 share work orders pairwise (a chain), run 5 stands alone.
    rows = [(1, "B", 1, n, 1, wo, 0.0, 1, "I", 10, 0, 1)
            for n, wo in [(1, 100), (2, 100), (2, 200), (3, 200), (3, 300), (4, 300), (5, None)]]
    out = {r.run_number: (r.component, r.component_runs)
           for r in work_order_lineage(spark.createDataFrame(rows, RUN_TAGS), stored).collect()}
    assert out == {1: ("B | 1 | 1", 4), 2: ("B | 1 | 1", 4), 3: ("B | 1 | 1", 4),
                   4: ("B | 1 | 1", 4), 5: ("B | 1 | 5", 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_weekly_forecast_beats_previous_week(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = jobs.weekly_productivity_forecast(spark, d).collect()
    change = {(r.equipment_id, r.bath_no, r.period_id): r
              for r in jobs.weekly_productivity_change(spark, d).collect()}
    assert rows
    model, naive = 0.0, 0.0
    for r in rows:
        c = change[(r.equipment_id, r.bath_no, r.period_id)]
        assert r.actual == pytest.approx(c.productivity)
        assert r.predicted is not None and r.predicted == r.predicted
        model += abs(r.predicted - r.actual)
        naive += abs((c.previous or 0.0) - r.actual)
    assert model <= naive


def test_run_length_outliers_flags_instant_and_week_long_runs(spark):
    import datetime as dt

    from fillrate.operators.analytics import run_length_outliers
    from fillrate.schemas import BENCH_RUNS
    t0 = dt.datetime(2025, 1, 1, 8)
    rows = [("B", 1, n, t0 + dt.timedelta(hours=n), t0 + dt.timedelta(hours=n, minutes=90 + n % 7),
             "Completed", t0) for n in range(1, 41)]
    rows.append(("B", 1, 98, t0, t0, "Completed", t0))
    rows.append(("B", 1, 99, t0, t0 + dt.timedelta(days=20), "Completed", t0))
    out = {r.run_number: r.flag for r in run_length_outliers(spark.createDataFrame(rows, BENCH_RUNS)).collect()}
    assert out == {98: "instant", 99: "too_long"}


def test_overlapping_runs_equal_brute_force(spark):
    import datetime as dt
    import random

    from fillrate.operators.analytics import overlapping_runs
    from fillrate.schemas import BENCH_RUNS
    rng = random.Random(7)
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    # Made-up runs of two baths: random intervals, equal starts, zero-length
    # runs and one run left open for days.
    for bath in (1, 2):
        for n in range(1, 60):
            s = t0 + dt.timedelta(minutes=rng.randrange(0, 6 * 1440))
            e = s + dt.timedelta(minutes=rng.choice([0, 5, 30, 90, 600]))
            rows.append(("B", bath, n, s, e, "Completed", t0))
        rows.append(("B", bath, 100, t0 + dt.timedelta(hours=3), t0 + dt.timedelta(days=5), "Completed", t0))
        rows.append(("B", bath, 101, t0 + dt.timedelta(hours=3), t0 + dt.timedelta(hours=4), "Completed", t0))
    want = set()
    for x in rows:
        for y in rows:
            if x[1] == y[1] and x[2] < y[2]:
                later, earlier = max(x[3], y[3]), min(x[4], y[4])
                if later < earlier:
                    want.add((x[1], x[2], y[2], round((earlier - later).total_seconds(), 6)))
    got = {(r.bath_no, r.run_number_a, r.run_number_b, round(r.overlap_seconds, 6))
           for r in overlapping_runs(spark.createDataFrame(rows, BENCH_RUNS)).collect()}
    assert got == want and len(want) > 50


def test_overlapping_runs_read_the_headers_once(spark, tmp_path):
    import datetime as dt

    from fillrate.operators.analytics import overlapping_runs
    from fillrate.schemas import BENCH_RUNS

    def at(hour):
        return dt.datetime(2025, 1, 1) + dt.timedelta(hours=hour)

    # made up for the test: a run over midnight, a repeated header, missing keys and times, an impossible run
    rows = [("B", 1, 1, at(20), at(30), "Completed", None), ("B", 1, 2, at(29), at(31), None, None),
            ("B", 1, 2, at(29), at(31), None, None), ("B", None, 3, at(20), at(30), None, None),
            ("B", 1, None, at(20), at(30), None, None), ("B", 1, 4, None, at(30), None, None),
            ("B", 1, 5, at(30), at(20), None, None), ("B", 2, 1, at(20), at(30), None, None)]
    spark.createDataFrame(rows, BENCH_RUNS).write.parquet(str(tmp_path / "runs"))
    ranked = []

    def stored(df):
        found = df.collect()
        ranked.append(df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0])
        return spark.createDataFrame(found, df.schema)

    got = overlapping_runs(spark.read.parquet(str(tmp_path / "runs")), stored).collect()
    assert [tuple(r) for r in got] == [("B", 1, 1, 2, 3600.0)]
    assert len(ranked) == 1 and ranked[0].count("ReusedExchange") == 1
    assert overlapping_runs(spark.createDataFrame([], BENCH_RUNS)).collect() == []
