"""Column expressions shared by the operators (all JVM-side built-ins)."""

from fillrate.functions.labels import period_id, run_id
from fillrate.functions.sums import stable_sum
from fillrate.functions.time import micros_of, minute_index, minutes_between, seconds_between

__all__ = [
    "micros_of", "minute_index", "minutes_between", "period_id", "run_id",
    "seconds_between", "stable_sum",
]
