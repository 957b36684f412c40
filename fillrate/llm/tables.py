"""Intermediate tables and joins shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillrate.sources.store import TableStore, shared_root

#: Most rows of a slim table (a few dozen bytes each) that a join broadcasts.
BROADCAST_ROWS = 200_000
SALTS = 64


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it
    back: computed once, and safe when an executor is lost."""
    spark = df.sparkSession
    return TableStore(spark, f"{shared_root(spark)}/fillrate/llm").scratch(df)


def join_lookup(df: DataFrame, lookup: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join a slim table with one row per ``key`` (null keys match) to ``df``.

    Up to ``BROADCAST_ROWS`` rows it is broadcast.  Beyond that each of its
    rows is copied to every salt, so a key that many rows of ``df`` share is
    spread over ``SALTS`` tasks.
    """
    lookup = lookup.withColumnRenamed(key, "_lookup_key")
    match = df[key].eqNullSafe(lookup["_lookup_key"])
    if lookup.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), match, how).drop("_lookup_key")
    salted = df.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"))
    lookup = lookup.withColumn("_lookup_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    match = salted[key].eqNullSafe(lookup["_lookup_key"]) & (F.col("_salt") == F.col("_lookup_salt"))
    return salted.join(lookup, match, how).drop("_lookup_key", "_lookup_salt", "_salt")


def uniform(*columns: str | Column, seed: int = 0) -> Column:
    """A number in (0, 1] that depends only on the columns' values and ``seed``."""
    h = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (h.cast("double") + 1) / F.lit(float(1 << 53))
