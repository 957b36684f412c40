from pyspark.sql import functions as F

from fillrate.llm import importance
from tests.llm.rows import DOCUMENTS, ODD, clashing, text


def test_draws_what_resembles_the_target(spark):
    rows = [(i, "a", text(i, 60, 500) if i % 4 == 0 else text(i, 60, 500).replace("w", "v")) for i in range(2000)]
    docs = clashing(spark.createDataFrame(rows, DOCUMENTS))
    drawn = importance.resample(docs, docs.where("doc_id % 4 = 0 and doc_id < 800"), 0.25)
    assert drawn.count() == 500 and drawn.where("doc_id % 4 = 0").count() >= 475
    assert {r.doc_id for r in importance.resample(docs.repartition(5), docs.where("doc_id % 4 = 0 and doc_id < 800"), 0.25).collect()} \
        == {r.doc_id for r in drawn.collect()}


def test_largest_equals_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(importance, "SORT_ROWS", 50)
    scored = spark.range(5000).select(F.col("id").alias("doc_id"), F.floor(F.exp(F.rand(1) * 5)).cast("double").alias("score"))
    rows = sorted(scored.collect(), key=lambda r: (-r.score, r.doc_id))
    for n in (0, 1, 777, 4999, 5000, 6000):
        assert {r.doc_id for r in importance.largest(scored, n).collect()} == {r.doc_id for r in rows[:n]}


def test_odd_rows(spark):
    docs = spark.createDataFrame(ODD, DOCUMENTS)
    assert importance.resample(docs, docs.limit(0), 1.0).count() == len(ODD)
    assert importance.resample(docs, docs, 0.0).count() == importance.resample(docs.limit(0), docs, 0.5).count() == 0
