from pyspark.sql import functions as F

from fillrate.llm import sharding
from tests.llm.rows import DOCUMENTS, ODD, clashing


def test_appending_a_shard_moves_only_its_share(spark):
    docs = spark.range(48_000).withColumnRenamed("id", "doc_id")
    now = sharding.assign_shards(docs, 24)
    assert now.where("grown_shard <> shard and grown_shard <> 24").isEmpty()
    assert 1600 < now.where("grown_shard = 24").count() < 2250
    grown = sharding.assign_shards(docs, 25).select("doc_id", F.col("shard").alias("then"))
    assert now.join(grown, "doc_id").where("then <> grown_shard").isEmpty()
    counts = [r["count"] for r in now.groupBy("shard").count().collect()]
    assert len(counts) == 24 and min(counts) > 1800 and max(counts) < 2200


def test_slots_have_no_gaps(spark):
    docs = clashing(spark.createDataFrame(ODD * 30, DOCUMENTS))
    for r in sharding.assign_shards(docs, 3).groupBy("shard").agg(
            F.min("slot").alias("low"), F.max("slot").alias("high"), F.countDistinct("slot").alias("n"), F.count("*").alias("rows")).collect():
        assert (r.low, r.high, r.n) == (0, r.rows - 1, r.rows)
    assert sharding.assign_shards(docs, 3).count() == len(ODD) * 30
    assert sharding.assign_shards(docs.limit(0), 3).count() == 0
