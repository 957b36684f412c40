"""Time arithmetic on wall-clock (TIMESTAMP_NTZ) columns.

Every expression reads calendar fields directly, so results never depend on
the session time zone (a daylight-saving change cannot add or lose an hour).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def minute_index(ts) -> Column:
    """Whole minutes since 1970-01-01 00:00 of the wall-clock time ``ts``."""
    ts = _col(ts)
    return (F.unix_date(F.to_date(ts)).cast("long") * 1440
            + F.hour(ts) * 60 + F.minute(ts))


def minutes_between(start, end) -> Column:
    """Number of minute boundaries crossed from ``start`` to ``end``.

    10:00:59 -> 10:01:00 is 1 minute and 10:00:00 -> 10:00:59 is 0, which is
    how the report counts run and period lengths.  NULL if either is NULL.
    """
    return minute_index(end) - minute_index(start)


def micros_of(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of the wall-clock time ``ts``."""
    ts = _col(ts)
    whole = (F.unix_date(F.to_date(ts)).cast("long") * 86400
             + F.hour(ts) * 3600 + F.minute(ts) * 60)
    frac = (F.extract(F.lit("SECOND"), ts) * 1000000).cast("long")
    return whole * 1000000 + frac


def seconds_between(start, end) -> Column:
    """Exact elapsed seconds (microsecond precision) from ``start`` to ``end``."""
    return (micros_of(end) - micros_of(start)).cast("double") / 1e6
