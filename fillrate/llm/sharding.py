"""Assign documents to numbered shards by jump consistent hashing.

The shard depends on the document's key and the number of shards alone.  When
a shard is appended, a document either stays or moves to the new shard, so
only about one in ``shards + 1`` moves.  There is no table of ring positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillrate.llm.tables import uniform

#: Parts that a shard's rows are numbered in; each is one unit of work.
SLOT_PARTS = 1024


def jump_hash(key: str, shards: int) -> tuple[Column, Column]:
    """The shard of ``key`` among ``shards`` shards, and among one more.

    A key's shard changes only at certain shard counts.  From its present
    shard ``b`` the next count at which it moves is drawn as
    ``(b + 1) / u``, where ``u`` is a uniform number made from the key and
    ``b``; the last move below ``shards`` gives the shard.  The expected
    number of moves is the logarithm of ``shards``.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def after(shard: Column) -> Column:
        return F.struct(shard.alias("shard"),
                        F.floor((shard + 1) / uniform(key, shard)).cast("double").alias("next"))

    last = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), after(F.lit(0.0)),
                       lambda at, _: F.when(at["next"] < shards, after(at["next"])).otherwise(at))
    return (last["shard"].cast("int"),
            F.when(last["next"] == shards, shards).otherwise(last["shard"]).cast("int"))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to every row of ``docs``.

    ``slot`` numbers the rows of a shard from 0 without gaps.  ``grown_shard``
    is the shard the row would have with one shard more.  All rows with a null
    key share one shard, as do rows with equal keys.  Columns of these names
    that ``docs`` already has are replaced; an empty table gives no rows.

    Rows are numbered in parts: each part's rows are counted first, so no task
    ever holds a whole shard.  The counts are at most ``shards * SLOT_PARTS``
    rows.
    """
    shard, grown = jump_hash(key, shards)
    part = F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(SLOT_PARTS)).cast("int")
    docs = docs.drop("shard", "slot", "grown_shard")
    counts = (docs.select(shard.alias("_at_shard"), part.alias("_at_part"))
              .groupBy("_at_shard", "_at_part").agg(F.count("*").alias("_rows")))
    earlier = Window.partitionBy("_at_shard").orderBy("_at_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_at_shard", "_at_part",
                            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    placed = docs.withColumns({"shard": shard, "grown_shard": grown, "_part": part})
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(key))
    return (placed.withColumn("_within", within)
            .join(F.broadcast(offsets), (F.col("shard") == F.col("_at_shard")) & (F.col("_part") == F.col("_at_part")))
            .withColumn("slot", F.col("_offset") + F.col("_within") - 1)
            .drop("_at_shard", "_at_part", "_part", "_offset", "_within"))
