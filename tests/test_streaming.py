"""Current-state and streaming jobs end where the batch definitions do."""

import os

import pytest

from fillrate.plans import jobs, sql
from fillrate.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows, duck, rows_of_spark
from tests.stages import add_stages


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_run_headers_matches_sql_and_is_idempotent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same_rows(jobs.merge_run_headers(spark, d), duck(d), sql.MERGE_RUN_HEADERS_SQL)
    assert_same_rows(jobs.merge_run_headers(spark, d), duck(d), sql.MERGE_RUN_HEADERS_SQL)


@pytest.mark.parametrize("name,result", [
    ("streaming_run_header_merge", sql.MERGE_RUN_HEADERS_SQL),
    ("streaming_run_productivity", "SELECT * EXCLUDE run_id FROM run_productivity"),
    ("streaming_bath_report", "SELECT * FROM bath_productivity_report")])
def test_stream_drains_to_batch_result(spark, sf0001, name, result):
    con = duck(sf0001)
    add_stages(con)
    first = getattr(stream_jobs, name)(spark, sf0001)
    assert_same_rows(first, con, result)
    # A rerun resumes from the checkpoint: nothing new, nothing repeated.
    assert_same_rows(getattr(stream_jobs, name)(spark, sf0001), con, result)


def test_streaming_tag_ingest_equals_batch_load(spark, sf0001):
    streamed = sorted(rows_of_spark(stream_jobs.streaming_tag_ingest(spark, sf0001)), key=str)
    batch = sorted(rows_of_spark(jobs.ingest_tag_extract(spark, sf0001)), key=str)
    assert streamed == batch
    assert sorted(rows_of_spark(stream_jobs.streaming_tag_ingest(spark, sf0001)), key=str) == batch


def test_report_stream_keeps_no_batch_in_memory(spark, sf0001, tmp_path):
    from fillrate.schemas import BENCH_RUNS, RUN_TAGS
    from fillrate.sources.store import TableStore
    from fillrate.streaming import streams

    class Recorder:
        store, cached, rows = TableStore(spark, str(tmp_path)), [], []

        def apply(self, runs, tags, seq):
            self.cached.append(not spark._jsparkSession.sharedState().cacheManager().isEmpty())
            self.rows.append((runs.count(), tags.count()))

    spark.catalog.clearCache()
    runs, tags = (streams.table_stream(spark, f"{sf0001}/{name}.parque[t]", schema)
                  for name, schema in (("bench_runs", BENCH_RUNS), ("run_tags", RUN_TAGS)))
    streams.start_bath_report(runs, tags, Recorder(), available_now=True).awaitTermination()
    assert not any(Recorder.cached)
    assert [sum(n) for n in zip(*Recorder.rows, strict=True)] == [
        spark.read.parquet(f"{sf0001}/{name}.parquet").count() for name in ("bench_runs", "run_tags")]
