"""Bench names that differ only in case or trailing spaces, brought to one spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillrate.operators.broadcast import bounded_broadcast


def tidy_bench_names(runs: DataFrame, tags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with each ``equipment_id`` in the one spelling of its bench.

    Names belong together if they are equal in lower case without the spaces at
    their end.  The spelling is the smallest of them by code point, without those
    spaces.  Accents, inner and leading spaces and other white space still tell
    benches apart.  Of the tables only the distinct names are shuffled.
    """
    name = F.rtrim("equipment_id")
    names = runs.select("equipment_id").union(tags.select("equipment_id")).distinct()
    spelling = bounded_broadcast(names.dropna().groupBy(F.lower(name).alias("_bench")).agg(F.min(name).alias("_name")))

    def tidy(df: DataFrame) -> DataFrame:
        return (df.join(spelling, F.lower(name) == F.col("_bench"), "left")
                .withColumn("equipment_id", F.col("_name")).select(*df.columns))

    return tidy(runs), tidy(tags)
