"""Order-insensitive comparison of a Spark result with a DuckDB query."""

import datetime
import math

import duckdb

TABLES = ["bench_runs", "run_tags", "report_timeline", "bath_capacity", "extract_lines", "tag_deliveries"]


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def canon(v, digits=9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def rows_of_spark(df):
    return [tuple(canon(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(canon(v) for v in r) for r in con.execute(sql).fetchall()]


def key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, con, sql):
    got = sorted(rows_of_spark(spark_df), key=key)
    want = sorted(rows_of_duck(con, sql), key=key)
    cols = [d[0] for d in con.execute(sql).description]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:5]
