"""Text keys of runs and reporting periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_id(equipment="equipment_id", bath="bath_no", run="run_number") -> Column:
    """``'<equipment> | <bath> | <run>'``; NULL when any part is NULL."""
    return F.concat(F.col(equipment), F.lit(" | "), F.col(bath).cast("string"),
                    F.lit(" | "), F.col(run).cast("string"))


def period_id(start="period_start", ptype="period_type", year="period_year",
              interval="period_interval", name="period_name") -> Column:
    """Label of a calendar row, the key the report groups and joins on.

    Monthly rows read ``Month <interval> | <year>``, weekly rows
    ``<name without outer spaces> | <year>`` and shifts ``yyyy.MM.dd AM``
    when they start at or before 07:00:00 (fractions count), else
    ``yyyy.MM.dd PM``.  Any other type (compared exactly) gives NULL, as does
    a NULL part.  Labels are not unique: two shifts starting after 07:00 on
    one date share the ``PM`` label.
    """
    start, ptype = F.col(start), F.col(ptype)
    year_s = F.col(year).cast("string")
    day = F.to_date(start)
    day_text = F.format_string("%04d.%02d.%02d", F.year(day), F.month(day), F.dayofmonth(day))
    seven = day.cast("timestamp_ntz") + F.expr("INTERVAL 7 HOURS")
    side = F.when(start <= seven, F.lit(" AM")).when(start > seven, F.lit(" PM"))
    return (F.when(ptype == "Monthly",
                   F.concat(F.lit("Month "), F.col(interval).cast("string"), F.lit(" | "), year_s))
            .when(ptype == "Shiftly", F.concat(F.when(start.isNotNull(), day_text), side))
            .when(ptype == "Weekly", F.concat(F.trim(F.col(name)), F.lit(" | "), year_s)))
