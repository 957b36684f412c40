"""Inputs that grow or repeat between two runs of a job."""

import datetime as dt

from pyspark.sql import functions as F

from fillrate.operators import analytics
from fillrate.plans import ingest
from fillrate.schemas import REPORT_TIMELINE
from fillrate.sources.store import TableStore
from fillrate.sources.tables import read_table
from tests.compare import rows_of_spark


def _tables(store):
    tables = [ingest.loaded_table(store, k) for k in ("runs", "tags", "timeline")]
    return [sorted(rows_of_spark(t), key=str) for t in (*tables, ingest.quarantine(store), ingest.file_ledger(store))]


def test_added_lines_of_known_files_load_once(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "extract_lines")
    once, grown = (TableStore(spark, str(tmp_path / name)) for name in ("once", "grown"))
    assert ingest.ingest_extracts(once, lines)
    assert ingest.ingest_extracts(grown, lines.where(F.col("line_no") <= 5))
    assert ingest.ingest_extracts(grown, lines)
    assert _tables(grown) == _tables(once)
    assert not ingest.ingest_extracts(grown, lines)


def test_repeated_calendar_rows_count_once(spark):
    weeks = [(dt.datetime(2025, 1, 6 + 7 * i), "Weekly", 2025, i + 2, f"Week {i + 2}") for i in range(3)]
    totals = spark.createDataFrame([("Week 2 | 2025", "B", 1, 5, 0.5), ("Week 3 | 2025", "B", 1, 5, 0.75)],
                                   "period_id string, equipment_id string, bath_no int, quantity long, productivity double")
    timeline = spark.createDataFrame(weeks + weeks[1:2], REPORT_TIMELINE)
    got = analytics.weekly_productivity_change(totals, timeline).orderBy("period_start").collect()
    assert [(r.period_id, r.previous, r.change) for r in got] == [("Week 2 | 2025", None, None), ("Week 3 | 2025", 0.5, 0.25)]
    assert analytics.weekly_productivity_forecast(totals, timeline).count() == 1
