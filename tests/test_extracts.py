"""Extract parsing equals a plain-Python parse; ingestion loads each file once."""

import os

import pytest

from fillrate.plans import ingest, jobs
from fillrate.sources.extracts import read_extract_folder
from fillrate.sources.store import TableStore
from tests.compare import canon, duck
from tests.extract_reference import kind_of, parse


def _expected(data_dir):
    con = duck(data_dir)
    lines = con.execute("SELECT file_name, line_no, min(line) FROM extract_lines GROUP BY ALL").fetchall()
    loaded, rejected, files = {}, {}, {}
    for name, no, line in lines:
        kind = kind_of(name)
        if kind is None:
            continue
        f = files.setdefault(name, [kind, 0, 0, 0])
        if no <= 1:
            continue
        reason, values = parse(kind, line)
        f[1] += 1
        if reason is None:
            f[2] += 1
            loaded.setdefault(kind, {})[(name, no)] = tuple(canon(v) for v in values)
        else:
            f[3] += 1
            rejected[(name, no)] = (reason, line)
    return loaded, rejected, files


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, _expected(d)


@pytest.mark.parametrize("kind,job", [("runs", "ingest_run_extract"), ("tags", "ingest_tag_extract"),
                                      ("timeline", "ingest_timeline_extract")])
def test_loaded_rows_equal_python_parse(spark, case, kind, job):
    d, (loaded, _, _) = case
    got = {(r[0], r[1]): tuple(canon(v) for v in r[2:]) for r in getattr(jobs, job)(spark, d).collect()}
    assert got == loaded.get(kind, {})


def test_rejected_lines_equal_python_parse(spark, case):
    d, (_, rejected, _) = case
    got = {(r.file_name, r.line_no): (r.reason, r.line) for r in jobs.rejected_extract_lines(spark, d).collect()}
    assert got == rejected


def test_file_ledger_counts(spark, case):
    d, (_, _, files) = case
    got = {r.file_name: [r.target, r.data_lines, r.loaded, r.rejected]
           for r in jobs.ingest_all_extracts(spark, d).collect()}
    assert got == files
    assert all(r[1] == r[2] + r[3] for r in got.values())


def test_rerun_loads_nothing_twice(spark, sf0001, tmp_path):
    from fillrate.sources.tables import read_table
    lines = read_table(spark, sf0001, "extract_lines")
    store = TableStore(spark, str(tmp_path / "store"))
    assert ingest.ingest_extracts(store, lines)
    first = ingest.loaded_table(store, "tags").count()
    assert not ingest.ingest_extracts(store, lines)
    assert ingest.loaded_table(store, "tags").count() == first
    # A half-written batch (data written, never committed) stays invisible.
    ingest.loaded_table(store, "tags").write.parquet(str(tmp_path / "store" / "tags" / "orphan"))
    assert ingest.loaded_table(store, "tags").count() == first


def test_read_extract_folder_numbers_lines(spark, tmp_path):
    site = tmp_path / "extracts" / "S01"
    site.mkdir(parents=True)
    (site / "wetbench_runs_20250101.csv").write_bytes(
        b"\xef\xbb\xbfEquipmentID,BathNo,RunNumber,StartTime,StopTime,Status\r\n"
        b"S01-WBN-01,1,5,2025-01-01 08:00:00.000,2025-01-01 09:00:00.000,Completed\r\n"
        b'"S01-WBN-01",2,x,,,"Run,""A"""\n')
    rows = sorted(read_extract_folder(spark, str(tmp_path / "extracts")).collect())
    assert [(r.file_name, r.line_no) for r in rows] == [("S01/wetbench_runs_20250101.csv", i) for i in (1, 2, 3)]
    from fillrate.sources import extracts
    parsed = extracts.parse_lines(read_extract_folder(spark, str(tmp_path / "extracts")), "runs")
    reasons = {r.line_no: r.reason for r in parsed.collect()}
    assert reasons == {1: None, 2: None, 3: "bad_value"}
