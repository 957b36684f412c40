"""Reference SQL (DuckDB dialect) stating what batch jobs return.

The statements read the input tables under their names.  Those of later
analyses also read the stages that the report is built from, again under the
names of the jobs that return them (``run_totals``, ``run_productivity``,
``run_keys``, ``period_labels``, ``reporting_periods``, ``run_period_allocations``,
``bath_period_totals``).
"""

VALID_RUNS_SQL = "SELECT * FROM bench_runs WHERE stop_time >= start_time"

DISTINCT_BATHS_SQL = "SELECT DISTINCT equipment_id, bath_no FROM bench_runs"

# ---------------------------------------------------------------- data quality

INVERTED_RUNS_SQL = """
SELECT *, date_diff('minute', stop_time, start_time)::BIGINT AS minutes_inverted
FROM run_keys WHERE stop_time < start_time"""

OPEN_RUNS_SQL = """
SELECT *, CASE WHEN start_time IS NULL AND stop_time IS NULL THEN 'both'
               WHEN start_time IS NULL THEN 'start' ELSE 'stop' END AS missing
FROM bench_runs WHERE start_time IS NULL OR stop_time IS NULL"""

DUPLICATE_RUN_HEADERS_SQL = """
WITH keyed AS (
  SELECT * FROM bench_runs
  WHERE equipment_id IS NOT NULL AND bath_no IS NOT NULL AND run_number IS NOT NULL
), distinct_rows AS (SELECT DISTINCT * FROM keyed)
SELECT k.equipment_id, k.bath_no, k.run_number, k.headers,
       k.headers - d.n AS exact_copies, k.statuses
FROM (SELECT equipment_id, bath_no, run_number, COUNT(*) AS headers, COUNT(DISTINCT status) AS statuses
      FROM keyed GROUP BY ALL) k
JOIN (SELECT equipment_id, bath_no, run_number, COUNT(*) AS n FROM distinct_rows GROUP BY ALL) d
  USING (equipment_id, bath_no, run_number)
WHERE k.headers >= 2"""

HEADERS_WITHOUT_TAGS_SQL = """
SELECT equipment_id, bath_no, run_number, COUNT(*) AS headers
FROM bench_runs r
WHERE equipment_id IS NOT NULL AND bath_no IS NOT NULL AND run_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM run_tags t WHERE t.equipment_id = r.equipment_id
                  AND t.bath_no = r.bath_no AND t.run_number = r.run_number)
GROUP BY equipment_id, bath_no, run_number"""

TAGS_WITHOUT_HEADER_SQL = """
SELECT equipment_id, bath_no, run_number, COUNT(*) AS tags, SUM(COALESCE(wo_quantity, 0))::BIGINT AS quantity
FROM run_tags t
WHERE NOT EXISTS (SELECT 1 FROM bench_runs r WHERE t.equipment_id = r.equipment_id
                  AND t.bath_no = r.bath_no AND t.run_number = r.run_number)
GROUP BY equipment_id, bath_no, run_number"""

MIXED_FIXTURE_RUNS_SQL = """
SELECT equipment_id, bath_no, run_number, COUNT(DISTINCT fixture_type) AS fixture_types, COUNT(*) AS tags
FROM run_tags GROUP BY equipment_id, bath_no, run_number HAVING COUNT(DISTINCT fixture_type) >= 2"""

OVER_CAPACITY_RUNS_SQL = """
SELECT t.*, productivity
FROM run_totals t JOIN run_productivity p
  ON t.equipment_id IS NOT DISTINCT FROM p.equipment_id AND t.bath_no IS NOT DISTINCT FROM p.bath_no
  AND t.run_number IS NOT DISTINCT FROM p.run_number
WHERE productivity > 1"""

UNMATCHED_CAPACITY_TAGS_SQL = """
WITH combos AS (
  SELECT fixture_type, product_size, COUNT(*) AS tags,
         COUNT(DISTINCT (equipment_id, bath_no, run_number)) AS runs
  FROM run_tags GROUP BY fixture_type, product_size
)
SELECT * FROM combos c
WHERE NOT EXISTS (SELECT 1 FROM bath_capacity b
                  WHERE b.fixture_type = c.fixture_type AND b.product_size = c.product_size)"""

DUPLICATE_CAPACITY_KEYS_SQL = """
SELECT product_size, fixture_type, COUNT(*) AS entries, MIN(bath_capacity) AS min_capacity,
       MAX(bath_capacity) AS max_capacity
FROM bath_capacity WHERE product_size IS NOT NULL AND fixture_type IS NOT NULL
GROUP BY product_size, fixture_type HAVING COUNT(*) >= 2"""

PERIOD_LABEL_COLLISIONS_SQL = """
SELECT period_id, COUNT(*) AS rows, MIN(period_start) AS first_start, MAX(period_start) AS last_start
FROM period_labels WHERE period_id IS NOT NULL GROUP BY period_id HAVING COUNT(*) >= 2"""

ZERO_LENGTH_PERIODS_SQL = """
SELECT * FROM reporting_periods rp WHERE period_end IS NOT NULL AND period_minutes = 0"""

OPEN_PERIODS_SQL = "SELECT * FROM reporting_periods WHERE period_end IS NULL"

REPEATED_TAG_ROWS_SQL = """
SELECT uid, equipment_id, bath_no, run_number, nth_tag, wo, leach_depth, fixture_type, wo_item,
       wo_quantity, wo_releach, product_size, COUNT(*) AS copies
FROM run_tags GROUP BY ALL HAVING COUNT(*) >= 2"""

RUNS_OUTSIDE_CALENDAR_SQL = """
SELECT * FROM bench_runs r
WHERE r.stop_time >= r.start_time
  AND NOT EXISTS (SELECT 1 FROM reporting_periods rp WHERE rp.period_end IS NOT NULL
                  AND r.start_time <= rp.period_end AND r.stop_time >= rp.period_start)"""

_CHECK_SQL = {
    "inverted_runs": INVERTED_RUNS_SQL, "open_runs": OPEN_RUNS_SQL,
    "duplicate_run_headers": DUPLICATE_RUN_HEADERS_SQL, "headers_without_tags": HEADERS_WITHOUT_TAGS_SQL,
    "tags_without_header": TAGS_WITHOUT_HEADER_SQL, "mixed_fixture_runs": MIXED_FIXTURE_RUNS_SQL,
    "over_capacity_runs": OVER_CAPACITY_RUNS_SQL, "unmatched_capacity_tags": UNMATCHED_CAPACITY_TAGS_SQL,
    "duplicate_capacity_keys": DUPLICATE_CAPACITY_KEYS_SQL,
    "period_label_collisions": PERIOD_LABEL_COLLISIONS_SQL,
    "zero_length_periods": ZERO_LENGTH_PERIODS_SQL, "open_periods": OPEN_PERIODS_SQL,
    "repeated_tag_rows": REPEATED_TAG_ROWS_SQL, "runs_outside_calendar": RUNS_OUTSIDE_CALENDAR_SQL,
}

DATA_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, (SELECT COUNT(*) FROM ({q.strip()})) AS findings"
    for name, q in _CHECK_SQL.items())

# ---------------------------------------------------------------- analyses

_DURATIONS_CTE = """
durations AS (
  SELECT *, date_diff('minute', start_time, stop_time)::BIGINT AS run_minutes FROM bench_runs
  WHERE equipment_id IS NOT NULL AND bath_no IS NOT NULL AND stop_time >= start_time
)"""

RUN_DURATION_STATS_SQL = "WITH" + _DURATIONS_CTE + """
SELECT equipment_id, bath_no, COUNT(*) AS runs, SUM(run_minutes)::BIGINT AS total_minutes,
       MIN(run_minutes) AS min_minutes, MAX(run_minutes) AS max_minutes,
       SUM(run_minutes)::DOUBLE / COUNT(*) AS mean_minutes
FROM durations GROUP BY equipment_id, bath_no"""

PRODUCTIVITY_HISTOGRAM_SQL = """
WITH fractions AS (
  SELECT equipment_id, capacity,
         CASE WHEN capacity < 0 THEN -10 * quantity ELSE 10 * quantity END AS num, abs(capacity) AS den
  FROM run_totals WHERE equipment_id IS NOT NULL AND bath_no IS NOT NULL AND run_number IS NOT NULL
), buckets AS (
  SELECT equipment_id,
         CASE WHEN capacity = 0 THEN 0 ELSE (num - ((num % den) + den) % den) // den END AS k
  FROM fractions
)
SELECT equipment_id, k / 10.0 AS bucket, COUNT(*) AS runs FROM buckets GROUP BY equipment_id, k"""

WO_ITEM_VOLUME_TOP_SQL = """
WITH items AS (
  SELECT wo_item, SUM(COALESCE(wo_quantity, 0))::BIGINT AS quantity, COUNT(*) AS tags,
         COUNT(DISTINCT (equipment_id, bath_no, run_number)) AS runs
  FROM run_tags GROUP BY wo_item
)
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, wo_item ASC NULLS LAST) AS INTEGER) AS rank,
       wo_item, quantity, tags, runs
FROM items ORDER BY quantity DESC, wo_item ASC NULLS LAST LIMIT 20"""

BENCH_PERIOD_PRODUCTIVITY_SQL = """
WITH bench_baths AS (
  SELECT equipment_id, COUNT(DISTINCT bath_no) AS baths FROM bench_runs
  WHERE bath_no IS NOT NULL GROUP BY equipment_id
), per_bench AS (
  SELECT period_id, equipment_id, SUM(quantity)::BIGINT AS quantity, COUNT(*) AS active_baths,
         SUM((productivity)::DECIMAL(38,12))::DOUBLE AS total
  FROM bath_period_totals WHERE period_id IS NOT NULL GROUP BY period_id, equipment_id
)
SELECT p.period_id, p.equipment_id, p.quantity, p.active_baths, COALESCE(b.baths, 0) AS baths,
       CASE WHEN b.baths > 0 THEN p.total / b.baths END AS productivity
FROM per_bench p LEFT JOIN bench_baths b USING (equipment_id)"""

TOP_BATHS_PER_PERIOD_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY period_id ORDER BY productivity DESC,
                               equipment_id ASC NULLS LAST, bath_no ASC NULLS LAST) AS rank
  FROM bath_period_totals WHERE period_id IS NOT NULL
)
SELECT period_id, CAST(rank AS INTEGER) AS rank, equipment_id, bath_no, quantity, productivity
FROM ranked WHERE rank <= 10"""

IDLE_BATH_PERIODS_SQL = """
WITH baths AS (SELECT DISTINCT equipment_id, bath_no FROM bench_runs WHERE bath_no IS NOT NULL)
SELECT rp.period_id, rp.period_type, rp.period_start, b.equipment_id, b.bath_no
FROM reporting_periods rp, baths b
WHERE rp.period_end IS NOT NULL AND rp.period_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bath_period_totals t WHERE t.period_id = rp.period_id
                  AND t.equipment_id = b.equipment_id AND t.bath_no = b.bath_no)"""

_WEEKLY_CTE = """
WITH weeks AS (SELECT DISTINCT period_start, period_id FROM reporting_periods rp WHERE period_type = 'Weekly' AND period_end IS NOT NULL),
week_baths AS (
  SELECT DISTINCT t.equipment_id, t.bath_no FROM bath_period_totals t
  WHERE t.period_id IN (SELECT period_id FROM weeks)
),
series AS (
  SELECT w.period_start, w.period_id, b.equipment_id, b.bath_no, COALESCE(t.productivity, 0.0) AS productivity
  FROM weeks w CROSS JOIN week_baths b
  LEFT JOIN bath_period_totals t ON t.period_id = w.period_id AND t.equipment_id = b.equipment_id
                         AND t.bath_no = b.bath_no
)"""

WEEKLY_PRODUCTIVITY_CHANGE_SQL = _WEEKLY_CTE + """
SELECT period_start, period_id, equipment_id, bath_no, productivity,
       lag(productivity) OVER (PARTITION BY equipment_id, bath_no ORDER BY period_start) AS previous,
       productivity - lag(productivity) OVER (PARTITION BY equipment_id, bath_no ORDER BY period_start) AS change
FROM series"""

SHIFT_NAME_COMPARISON_SQL = """
WITH shifts AS (SELECT period_id, trim(period_name) AS shift_name FROM reporting_periods rp
           WHERE period_type = 'Shiftly' AND period_end IS NOT NULL),
per_name AS (SELECT shift_name, COUNT(*) AS shifts FROM shifts GROUP BY shift_name),
active AS (
  SELECT t.equipment_id, t.bath_no, s.shift_name, COUNT(*) AS active_shifts,
         SUM((t.productivity)::DECIMAL(38,12))::DOUBLE AS total
  FROM bath_period_totals t JOIN shifts s ON t.period_id = s.period_id
  GROUP BY t.equipment_id, t.bath_no, s.shift_name
)
SELECT a.equipment_id, a.bath_no, a.shift_name, a.active_shifts, p.shifts, a.total / p.shifts AS mean_productivity
FROM active a JOIN per_name p ON a.shift_name IS NOT DISTINCT FROM p.shift_name"""

_SPANS_CTE = """
spans AS (
  SELECT equipment_id, bath_no, run_number, MIN(start_time) AS start_time, MAX(stop_time) AS stop_time
  FROM bench_runs
  WHERE equipment_id IS NOT NULL AND bath_no IS NOT NULL AND run_number IS NOT NULL
    AND stop_time >= start_time
  GROUP BY equipment_id, bath_no, run_number
)"""

RUN_GAPS_SQL = "WITH" + _SPANS_CTE + """,
ordered AS (
  SELECT *, lead(run_number) OVER w AS next_run_number, lead(start_time) OVER w AS next_start
  FROM spans WINDOW w AS (PARTITION BY equipment_id, bath_no ORDER BY start_time, run_number)
)
SELECT equipment_id, bath_no, run_number, next_run_number,
       (epoch_us(next_start) - epoch_us(stop_time))::DOUBLE / 1e6 AS gap_seconds
FROM ordered WHERE next_run_number IS NOT NULL"""

OVERLAPPING_RUNS_SQL = "WITH" + _SPANS_CTE + """
SELECT a.equipment_id, a.bath_no, a.run_number AS run_number_a, b.run_number AS run_number_b,
       (epoch_us(least(a.stop_time, b.stop_time)) - epoch_us(greatest(a.start_time, b.start_time)))::DOUBLE / 1e6
         AS overlap_seconds
FROM spans a JOIN spans b ON a.equipment_id = b.equipment_id AND a.bath_no = b.bath_no
  AND a.run_number < b.run_number
  AND greatest(a.start_time, b.start_time) < least(a.stop_time, b.stop_time)"""

BATH_OCCUPANCY_MINUTES_SQL = """
WITH closed AS (SELECT DISTINCT period_type, period_start, period_end FROM reporting_periods rp WHERE period_end > period_start),
runs AS (
  SELECT * FROM bench_runs
  WHERE equipment_id IS NOT NULL AND bath_no IS NOT NULL AND run_number IS NOT NULL
    AND stop_time >= start_time
),
pieces AS (
  SELECT c.period_type, c.period_start, c.period_end, r.equipment_id, r.bath_no,
         greatest(epoch_us(r.start_time), epoch_us(c.period_start)) AS cs,
         least(epoch_us(r.stop_time), epoch_us(c.period_end)) AS ce
  FROM closed c JOIN runs r ON r.start_time <= c.period_end AND r.stop_time >= c.period_start
),
swept AS (
  SELECT *, max(ce) OVER (PARTITION BY period_type, period_start, period_end, equipment_id, bath_no
                          ORDER BY cs, ce ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM pieces
)
SELECT period_type, period_start, period_end, equipment_id, bath_no,
       SUM(greatest(ce - greatest(cs, COALESCE(reach, cs)), 0))::DOUBLE / 1e6 AS busy_seconds,
       (epoch_us(period_end) - epoch_us(period_start))::DOUBLE / 1e6 AS period_seconds,
       CASE WHEN epoch_us(period_end) <> epoch_us(period_start)
            THEN SUM(greatest(ce - greatest(cs, COALESCE(reach, cs)), 0))::DOUBLE
                 / (epoch_us(period_end) - epoch_us(period_start))::DOUBLE END AS occupancy
FROM swept GROUP BY period_type, period_start, period_end, equipment_id, bath_no"""

PROCESS_FAILURE_RATES_SQL = """
WITH runs AS (
  SELECT equipment_id, bath_no, run_number, min(start_time) AS start_time,
         coalesce(bool_or(status = 'Completed'), false) AS completed
  FROM bench_runs
  WHERE equipment_id IS NOT NULL AND bath_no IS NOT NULL AND run_number IS NOT NULL
  GROUP BY ALL
), orders AS (
  SELECT DISTINCT equipment_id, bath_no, run_number, start_time, wo, wo_releach
  FROM run_tags JOIN runs USING (equipment_id, bath_no, run_number)
  WHERE wo IS NOT NULL AND start_time IS NOT NULL
), redone AS (
  SELECT DISTINCT a.equipment_id, a.bath_no, a.run_number, true AS again
  FROM orders a JOIN orders b ON a.wo = b.wo AND b.start_time > a.start_time AND b.wo_releach = 1
  WHERE NOT EXISTS (SELECT 1 FROM orders c
                    WHERE c.wo = a.wo AND c.start_time > a.start_time AND c.start_time < b.start_time)
)
SELECT equipment_id, bath_no, count(*) AS runs, count(*) FILTER (WHERE NOT completed) AS unfinished_runs,
       count(again) AS redone_runs, count(*) FILTER (WHERE again OR NOT completed) AS failed_runs,
       failed_runs / count(*) AS failure_rate
FROM runs LEFT JOIN redone USING (equipment_id, bath_no, run_number) GROUP BY equipment_id, bath_no"""

# Waiting time is counted directly: from each stop at which nothing goes on to the next start.
WORK_ORDER_LEAD_TIMES_SQL = "WITH" + _SPANS_CTE + """,
orders AS (
  SELECT DISTINCT wo, equipment_id, bath_no, run_number, epoch_us(start_time) AS s, epoch_us(stop_time) AS e,
         start_time, stop_time
  FROM run_tags JOIN spans USING (equipment_id, bath_no, run_number) WHERE wo IS NOT NULL
), waits AS (
  SELECT a.wo, a.e, min(b.s) - a.e AS gap
  FROM (SELECT DISTINCT wo, e FROM orders) a JOIN orders b ON a.wo = b.wo AND b.s > a.e
  WHERE NOT EXISTS (SELECT 1 FROM orders c WHERE c.wo = a.wo AND c.s <= a.e AND c.e > a.e)
  GROUP BY a.wo, a.e
), waiting AS (SELECT wo, sum(gap)::BIGINT AS gaps FROM waits GROUP BY wo)
SELECT wo, count(*) AS runs, count(DISTINCT (equipment_id, bath_no)) AS baths, min(start_time) AS first_start,
       max(stop_time) AS last_stop, max(e) - min(s) AS lead_us, lead_us - coalesce(any_value(gaps), 0) AS busy_us,
       coalesce(any_value(gaps), 0) AS waiting_us
FROM orders LEFT JOIN waiting USING (wo) GROUP BY wo"""

PRODUCTIVITY_LOSSES_SQL = """
WITH lengths AS (SELECT period_id, sum(period_minutes)::BIGINT AS period_minutes FROM reporting_periods GROUP BY period_id),
used AS (
  SELECT a.period_id, a.equipment_id, a.bath_no, sum(contributing_minutes)::BIGINT AS busy,
         coalesce(sum(contributing_minutes) FILTER (WHERE capacity = 0), 0)::BIGINT AS unrated_minutes,
         sum(contributing_minutes * productivity) AS filled_minutes
  FROM run_period_allocations a JOIN run_totals USING (equipment_id, bath_no, run_number) GROUP BY ALL
)
SELECT period_id, equipment_id, bath_no, period_minutes, period_minutes - busy AS idle_minutes, unrated_minutes,
       filled_minutes, filled_minutes / nullif(busy - unrated_minutes, 0) AS mean_fill
FROM used JOIN lengths USING (period_id)"""

# ---------------------------------------------------------------- current state

MERGE_RUN_HEADERS_SQL = """
WITH keyed AS (
  SELECT * FROM bench_runs
  WHERE equipment_id IS NOT NULL AND bath_no IS NOT NULL AND run_number IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY equipment_id, bath_no, run_number
             ORDER BY extracted_at DESC NULLS LAST, (status IS NOT DISTINCT FROM 'Completed') DESC,
                      stop_time DESC NULLS LAST, start_time DESC NULLS LAST, status DESC NULLS LAST) AS rn,
         COUNT(*) OVER (PARTITION BY equipment_id, bath_no, run_number) AS versions
  FROM keyed
)
SELECT equipment_id, bath_no, run_number, start_time, stop_time, status, extracted_at, versions
FROM ranked WHERE rn = 1"""

STREAMING_RUN_HEADER_MERGE_SQL = MERGE_RUN_HEADERS_SQL

LATE_HEADER_ARRIVALS_SQL = """
WITH rows AS (
  SELECT split_part(equipment_id, '-', 1) AS site,
         CAST(extracted_at AS DATE) - CAST((dayofweek(extracted_at) + 6) % 7 AS INTEGER) AS week_start,
         (epoch_us(extracted_at) - epoch_us(stop_time))::DOUBLE / 1e6 / 3600.0 AS delay_hours
  FROM bench_runs WHERE stop_time IS NOT NULL AND extracted_at IS NOT NULL
)
SELECT site, week_start, COUNT(*) AS headers, COUNT(*) FILTER (WHERE delay_hours > 48.0) AS late_headers,
       MAX(delay_hours) AS max_delay_hours,
       (COUNT(*) FILTER (WHERE delay_hours > 48.0))::DOUBLE / COUNT(*) AS late_share
FROM rows GROUP BY site, week_start"""

RUN_STATUS_MIX_SQL = """
SELECT equipment_id,
       CAST(start_time AS DATE) - CAST((dayofweek(start_time) + 6) % 7 AS INTEGER) AS week_start,
       COUNT(*) AS headers,
       COUNT(*) FILTER (WHERE status = 'Completed') AS completed,
       COUNT(*) FILTER (WHERE status = 'Running') AS running,
       COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('Completed', 'Running')) AS other_status,
       COUNT(*) FILTER (WHERE stop_time IS NULL) AS open_headers,
       (COUNT(*) FILTER (WHERE status = 'Running'))::DOUBLE / COUNT(*) AS running_share
FROM bench_runs GROUP BY 1, 2"""

CAPACITY_COVERAGE_BY_BENCH_SQL = """
WITH keys AS (SELECT DISTINCT fixture_type, product_size FROM bath_capacity),
t AS (
  SELECT r.equipment_id, COALESCE(r.wo_quantity, 0) AS q, k.fixture_type IS NULL AS uncovered
  FROM run_tags r LEFT JOIN keys k ON r.fixture_type = k.fixture_type AND r.product_size = k.product_size
)
SELECT equipment_id, COUNT(*) AS tags, SUM(q) AS quantity,
       COUNT(*) FILTER (WHERE uncovered) AS uncovered_tags,
       SUM(CASE WHEN uncovered THEN q ELSE 0 END) AS uncovered_quantity,
       CASE WHEN SUM(q) <> 0 THEN SUM(CASE WHEN uncovered THEN q ELSE 0 END)::DOUBLE / SUM(q) END AS uncovered_share
FROM t GROUP BY equipment_id"""
