import os

import corpus_pipeline


def test_stages_keep_columns_and_shard_what_is_left(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, sf0001))
        assert kept.columns == docs.columns, name
        assert name == "source mix" or 0 < kept.count() <= docs.count()
        assert kept.select("doc_id").distinct().join(docs, "doc_id", "left_anti").isEmpty()
        docs = kept
    assert corpus_pipeline.shard(spark, docs, sf0001).count() == docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf0001).count() == 0
