"""fillrate: how fully batch-processing equipment was used, computed with Spark.

A wet bench (``equipment_id``) has numbered baths; each run of a bath loads
one or more work-order tags.  The library turns run headers, tag lines, a
capacity lookup and a reporting calendar into time-weighted productivity per
bath and reporting period (shift, week, month), plus data-quality checks,
ingestion of raw CSV extracts and incremental / streaming maintenance of the
report.  Every operator is a ``DataFrame -> DataFrame`` transformation built
from Spark's built-in expressions, so Catalyst plans and distributes the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
