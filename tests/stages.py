"""The report and its stages worked out row by row in plain Python.

``add_stages(con)`` applies the report's rules to the input tables of a DuckDB
connection, one run, tag and period at a time, and adds a table for each job it
states, under the job's name.  It tries every run against every period, so it
is for small tables only.
"""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa

TAG = ["uid", "equipment_id", "bath_no", "run_number", "nth_tag", "wo", "leach_depth", "fixture_type", "wo_item",
       "wo_quantity", "wo_releach", "product_size"]
TIMELINE = ["period_start", "period_type", "period_year", "period_interval", "period_name"]
PERIOD = ["period_id", "period_start", "period_end", "period_minutes", "period_type", "period_year",
          "period_interval", "period_name"]
RUN = ["equipment_id", "bath_no", "run_number"]
GRID = ["period_id", "period_start", "period_type", "period_year", "period_interval", "period_name"]
OVERLAP = {(True, True): "Full Run", (True, False): "Partial Run. Start in Period",
           (False, True): "Partial Run. End in Period"}


def exact_sum(values):
    """Sum of doubles, each rounded to twelve decimals as the report does."""
    return float(sum(Decimal(repr(v)).quantize(Decimal("1e-12"), ROUND_HALF_UP) for v in values))


def minutes(start, end):
    """Minute boundaries between two moments."""
    if start is None or end is None:
        return None
    return (end.replace(second=0, microsecond=0) - start.replace(second=0, microsecond=0)) // dt.timedelta(minutes=1)


def joined(*parts):
    return None if None in parts else "".join(str(p) for p in parts)


def label(row):
    start, kind, year, number, name = row
    if kind == "Shiftly" and start is not None:
        return f"{start:%Y.%m.%d} {'AM' if start.time() <= dt.time(7) else 'PM'}"
    if kind == "Weekly":
        return joined(name and name.strip(" "), " | ", year)
    return joined("Month ", number, " | ", year) if kind == "Monthly" else None


def periods_of(timeline):
    """Calendar rows as periods; each ends where the next one of its type starts."""
    by_type = defaultdict(list)
    for row in timeline:
        by_type[row[1]].append(row)
    out = []
    for rows in by_type.values():
        rows.sort(key=lambda r: [(v is not None, v) for v in (r[0], *r[2:])])
        for row, after in zip(rows, [*rows[1:], (None,)]):
            out.append((label(row), row[0], after[0], minutes(row[0], after[0]), *row[1:]))
    return out


def add_stages(con):
    def read(table, columns="*"):
        return con.execute(f"SELECT {columns} FROM {table}").fetchall()

    def add(name, columns, rows):
        con.register(name, pa.table({c: [r[i] for r in rows] for i, c in enumerate(columns)}))

    headers = read("bench_runs", ", ".join(RUN) + ", start_time, stop_time, status")
    timeline = read("report_timeline", ", ".join(TIMELINE))
    capacities = defaultdict(list)
    for uid, size, fixture, pieces in read("bath_capacity", "uid, product_size, fixture_type, bath_capacity"):
        if size is not None and fixture is not None:
            capacities[fixture, size].append((uid, pieces))

    pairs = [(*tag, *found) for tag in read("run_tags", ", ".join(TAG))
             for found in capacities.get((tag[7], tag[11]), [(None, None)])]
    add("attach_capacity", [*TAG, "capacity_uid", "bath_capacity"], pairs)
    loads = defaultdict(list)
    for p in pairs:
        loads[p[1:4]].append((p[9] or 0, p[13] or 0))
    totals = {run: (sum(q for q, _ in load), min(c for _, c in load)) for run, load in loads.items()}
    fill = {run: q / c if c else 0.0 for run, (q, c) in totals.items()}
    by_tag = {run: exact_sum(q / c if c else 0.0 for q, c in load) for run, load in loads.items()}

    def run_id(run):
        return joined(run[0], " | ", run[1], " | ", run[2])

    add("run_totals", [*RUN, "quantity", "capacity"], [(*run, *t) for run, t in totals.items()])
    add("run_productivity", ["run_id", *RUN, "quantity", "productivity"],
        [(run_id(run), *run, totals[run][0], fill[run]) for run in totals])
    add("run_productivity_by_tag", [*RUN, "quantity", "productivity"],
        [(*run, totals[run][0], by_tag[run]) for run in totals])
    columns = [c[0] for c in con.execute("SELECT * FROM bench_runs LIMIT 0").description]
    at = [columns.index(c) for c in RUN]
    add("run_keys", [*columns, "run_id"], [(*h, run_id([h[i] for i in at])) for h in read("bench_runs")])

    periods = periods_of(timeline)
    add("period_labels", [*TIMELINE, "period_id"], [(*row, label(row)) for row in timeline])
    add("reporting_periods", PERIOD, periods)

    details = [(run_id(h[:3]), *h[:3], totals[h[:3]][0], fill[h[:3]], *h[3:]) for h in headers
               if None not in h[:5] and h[3] <= h[4] and h[:3] in totals]
    add("run_details", ["run_id", *RUN, "quantity", "productivity", "start_time", "stop_time", "status"], details)

    closed = [p for p in periods if p[1] is not None and p[2] is not None]
    shares = []
    for run in details:
        start, stop = run[6:8]
        for period in closed:
            since, until = max(start, period[1]), min(stop, period[2])
            if since > until:
                continue
            ways = [OVERLAP.get((start >= period[1], stop <= period[2]))]
            if (since, until) == period[1:3]:
                ways.append("Full Reporting Period")
            shares += [(*period[:4], *run[:8], minutes(start, stop), way, minutes(since, until)) for way in ways if way]
    add("run_period_allocations", [*PERIOD[:4], "run_id", *RUN, "quantity", "productivity", "start_time", "stop_time",
                                   "run_minutes", "overlap_type", "contributing_minutes"], shares)
    for name, way in [("runs_inside_period", "Full Run"), ("runs_covering_period", "Full Reporting Period"),
                      ("runs_starting_in_period", OVERLAP[True, False]), ("runs_ending_in_period", OVERLAP[False, True])]:
        con.execute(f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT * FROM run_period_allocations WHERE overlap_type = '{way}'")
    baths = sorted({h[:2] for h in headers}, key=str)
    grid = [((label(row), *row), bath) for row in timeline for bath in baths]
    add("period_bath_grid", [*GRID, *RUN[:2]], [(*cell, *bath) for cell, bath in grid])
    if any(s[3] == 0 for s in shares):
        return  # a share of no time has no value, so there is no report

    weighted = [(s[4], s[5], s[6], s[0], s[9], s[8], s[14] / s[3], s[14] / s[3] * s[9]) for s in shares]
    add("weighted_allocations", ["run_id", *RUN[:2], "period_id", "productivity", "quantity", "weighting",
                                 "weighted_productivity"], weighted)

    def report(name, rows):
        """Totals of (period_id, bench, bath, quantity, productivity) rows, and the report that shows them."""
        groups = defaultdict(list)
        for row in rows:
            groups[row[:3]].append(row[3:])
        found = {g: (sum(q for q, _ in v), exact_sum(p for _, p in v)) for g, v in groups.items()}
        shown = defaultdict(list)
        for group in found:
            shown[group[0]].append(group)
        add(name, [*PERIOD, *RUN[:2], "quantity", "productivity"],
            [(*p, *g[1:], *found[g]) for p in periods if p[0] is not None for g in shown[p[0]]])
        return found

    report("productivity_by_tag_report", [(*s[:1], *s[5:7], s[8], s[14] / s[3] * by_tag[s[5:8]]) for s in shares])
    found = report("bath_productivity_report", [(w[3], w[1], w[2], w[5], w[7]) for w in weighted])
    con.execute("CREATE OR REPLACE TEMP VIEW attach_periods AS SELECT * FROM bath_productivity_report")
    add("bath_period_totals", ["period_id", *RUN[:2], "quantity", "productivity"], [(*g, *v) for g, v in found.items()])

    labels = [p[0] for p in periods]
    active, dense = [], []
    for cell, bath in grid:
        # a label that several calendar rows carry shows a bath once for each of them
        times = labels.count(cell[0]) if cell[0] is not None and None not in bath and (cell[0], *bath) in found else 0
        active += [(*cell, *bath, *found[cell[0], *bath])] * times if times else []
        dense += [] if times else [(*cell, *bath, 0, 0.0)]
    columns = [*GRID, *RUN[:2], "quantity", "productivity"]
    add("dense_report_as_written", columns, active)
    add("dense_productivity_report", columns, active + dense)
    stages = ["run_productivity", "run_details", "reporting_periods", "run_period_allocations", "bath_period_totals"]
    add("materialize_report_stages", ["stage", "rows_written"],
        [(s, read(s, "count(*)")[0][0]) for s in stages])
