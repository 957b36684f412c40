"""Restatements, losses and tidy bench names against plain computations of the report."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fillrate.operators.restatements import report_restatements
from fillrate.plans import jobs, sql
from fillrate.sources.tables import load_tables, read_table
from tests.compare import assert_same_rows, duck, rows_of_spark
from tests.stages import add_stages, periods_of

LATE = dt.timedelta(hours=48)


def totals(con):
    add_stages(con)
    return {r[:3]: r[3:] for r in con.execute("SELECT * FROM bath_period_totals").fetchall() if r[0] is not None}


def test_first_figures_are_those_of_the_rows_known_then(spark, sf0001):
    kept = "period_type = 'Monthly' OR (period_type = 'Weekly' AND period_interval % 3 = 0)"
    t = load_tables(spark, sf0001)
    found = report_restatements(t.runs, t.tags, read_table(spark, sf0001, "tag_deliveries"),
                                t.timeline.where(kept), t.capacity).collect()

    def tables(known=None):
        con = duck(sf0001)
        con.execute(f"CREATE OR REPLACE VIEW report_timeline AS FROM '{sf0001}/report_timeline.parquet' WHERE {kept}")
        if known:
            con.execute(f"CREATE OR REPLACE VIEW bench_runs AS FROM '{sf0001}/bench_runs.parquet' "
                        f"WHERE extracted_at IS NULL OR extracted_at <= '{known}'")
            con.execute(f"""CREATE OR REPLACE VIEW run_tags AS FROM '{sf0001}/run_tags.parquet' t WHERE NOT EXISTS (
                FROM tag_deliveries d WHERE d.uid = t.uid AND extracted_at IS NOT NULL) OR EXISTS (
                FROM tag_deliveries d WHERE d.uid = t.uid AND extracted_at <= '{known}')""")
        return con

    calendar = tables().execute("SELECT period_start, period_type, period_year, period_interval, period_name "
                                "FROM report_timeline").fetchall()
    final, first = totals(tables()), {}
    for label, end in {(p[0], p[2]) for p in periods_of(calendar) if p[2]}:
        first |= {group: v for group, v in totals(tables(end + LATE)).items() if group[0] == label}
    none = (0, 0.0)
    want = {g: (first.get(g, none)[0], final.get(g, none)[0], first.get(g, none)[1], final.get(g, none)[1])
            for g in first | final}
    assert len(found) == len(want) and any(v[0] != v[1] for v in want.values())
    for r in found:
        assert tuple(r)[3:] == pytest.approx(want[tuple(r)[:3]], abs=1e-9)


def test_a_repeated_delivery_restates_nothing(spark, sf0001):
    t = load_tables(spark, sf0001)
    deliveries = read_table(spark, sf0001, "tag_deliveries")
    again = deliveries.unionByName(deliveries.withColumn("extracted_at", F.col("extracted_at") + F.expr("INTERVAL 90 DAYS")))
    once, twice = (sorted(rows_of_spark(report_restatements(t.runs, t.tags, d, t.timeline, t.capacity)), key=str)
                   for d in (deliveries, again))
    assert once == twice


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_losses_match_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    con = duck(d)
    add_stages(con)
    # sums of the report are rounded to twelve decimals
    columns = "* REPLACE (round(filled_minutes, 6) AS filled_minutes, round(mean_fill, 6) AS mean_fill)"
    found = jobs.productivity_losses(spark, d)
    assert_same_rows(found.withColumns({c: F.round(c, 6) for c in ("filled_minutes", "mean_fill")}), con,
                     f"SELECT {columns} FROM ({sql.PRODUCTIVITY_LOSSES_SQL})")


def test_untidy_names_count_as_one_bench(spark, sf001):
    con = duck(sf001)
    con.execute("""CREATE TABLE names AS SELECT lower(rtrim(equipment_id, ' ')) AS bench, min(rtrim(equipment_id, ' ')) AS name
        FROM (SELECT equipment_id FROM bench_runs UNION ALL SELECT equipment_id FROM run_tags) GROUP BY 1""")
    for table in ("bench_runs", "run_tags"):
        con.execute(f"""CREATE OR REPLACE VIEW {table} AS SELECT t.* REPLACE (n.name AS equipment_id)
            FROM '{sf001}/{table}.parquet' t LEFT JOIN names n ON lower(rtrim(t.equipment_id, ' ')) = n.bench""")
    add_stages(con)
    assert_same_rows(jobs.untidy_bench_name_report(spark, sf001), con, "SELECT * FROM bath_productivity_report")
