"""The refresh job equals the report over stored tables plus parsed extracts."""

import duckdb
import pandas as pd

from fillrate.plans import jobs
from tests.compare import TABLES, assert_same_rows
from tests.extract_reference import kind_of, parse
from tests.stages import add_stages

RUN_COLS = ["equipment_id", "bath_no", "run_number", "start_time", "stop_time", "status"]
TAG_COLS = ["uid", "equipment_id", "bath_no", "run_number", "nth_tag", "wo", "leach_depth", "fixture_type",
            "wo_item", "wo_quantity", "wo_releach", "product_size"]


def test_refresh_job_matches_report_over_all_sources(spark, sf0001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW src_{t} AS SELECT * FROM read_parquet('{sf0001}/{t}.parquet')")
    lines = con.execute("SELECT file_name, line_no, min(line) FROM src_extract_lines GROUP BY ALL").fetchall()
    parsed = {"runs": [], "tags": []}
    for name, no, line in lines:
        kind = kind_of(name)
        if kind in parsed and no > 1:
            reason, values = parse(kind, line)
            if reason is None:
                parsed[kind].append(values)
    ext_runs = pd.DataFrame(parsed["runs"], columns=RUN_COLS)
    ext_tags = pd.DataFrame(parsed["tags"], columns=TAG_COLS)
    con.register("ext_runs", ext_runs)
    con.register("ext_tags", ext_tags)
    con.execute(f"""CREATE VIEW bench_runs AS
        SELECT {', '.join(RUN_COLS)} FROM src_bench_runs UNION ALL
        SELECT equipment_id, CAST(bath_no AS INTEGER), CAST(run_number AS INTEGER), CAST(start_time AS TIMESTAMP),
               CAST(stop_time AS TIMESTAMP), status FROM ext_runs""")
    casts = {"uid": "BIGINT", "bath_no": "INTEGER", "run_number": "INTEGER", "nth_tag": "INTEGER", "wo": "BIGINT",
             "leach_depth": "DOUBLE", "fixture_type": "INTEGER", "wo_quantity": "BIGINT", "wo_releach": "INTEGER",
             "product_size": "INTEGER"}
    tag_sel = ", ".join(f"CAST({c} AS {casts[c]})" if c in casts else c for c in TAG_COLS)
    con.execute(f"CREATE VIEW run_tags AS SELECT {', '.join(TAG_COLS)} FROM src_run_tags "
                f"UNION ALL SELECT {tag_sel} FROM ext_tags")
    con.execute("CREATE VIEW report_timeline AS SELECT * FROM src_report_timeline")
    con.execute("CREATE VIEW bath_capacity AS SELECT * FROM src_bath_capacity")
    add_stages(con)
    assert_same_rows(jobs.report_refresh_job(spark, sf0001), con, "SELECT * FROM bath_productivity_report")
    # A rerun loads no file twice and gives the same report.
    assert_same_rows(jobs.report_refresh_job(spark, sf0001), con, "SELECT * FROM bath_productivity_report")
