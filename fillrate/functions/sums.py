"""Sums of doubles that don't depend on the order of the terms.

A plain floating-point sum depends on how partitions combine, so the same
report on another cluster layout can differ in the last bits.  Decimal sums
are exact: each term is rounded to 1e-12, and totals up to 1e26 fit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_sum(x) -> Column:
    """Aggregate: reproducible double sum of ``x`` (NULL terms are skipped)."""
    x = F.col(x) if isinstance(x, str) else x
    return F.sum(x.cast("decimal(38,12)")).cast("double")
