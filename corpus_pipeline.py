"""From raw documents to sharded training data.

``STAGES`` lists the steps in order.  Each is a function of
``(spark, docs, data_dir)`` that works on all documents the step before kept;
all but the last return the columns of ``documents``.  :func:`run` writes every
step's result under ``spark.checkpoint.dir`` and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillrate.llm import decontamination, jobs, mixing, near_duplicates, sharding, toxicity
from fillrate.llm.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the severity model doesn't call toxic."""
    judged = toxicity.severity(jobs.severity_model(spark, data_dir, docs))
    return docs.withColumn("_judged", judged).where(~F.col("_judged.toxic")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.drop_leaks(docs, jobs.read(spark, data_dir, "benchmark")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    whole = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("_document"))
    return mixing.repeat_documents(mixing.mix_sources(whole)).select("_document.*")


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return sharding.assign_shards(docs, jobs.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = jobs.read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
