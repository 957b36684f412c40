import numpy as np
from pyspark.sql import functions as F

from fillrate.llm import toxicity
from tests.llm.rows import DOCUMENTS, ODD, clashing, words


def labelled(n, seed):
    """Made-up texts; those of grade g hold 2 * g made-up insults."""
    rng, rows = np.random.default_rng(seed), []
    for i in range(n):
        grade = int(rng.integers(0, 4)) if i % 3 == 0 else 0
        said = words(seed * n + i, 50) + [f"insult{rng.integers(0, 12)}" for _ in range(2 * grade)]
        rng.shuffle(said)
        rows.append((" ".join(said), grade))
    return rows


def test_held_out_accuracy_and_order(spark):
    model = toxicity.fit_severity(spark.createDataFrame(labelled(900, 1), "text string, grade int"))
    assert (np.diff(model.thresholds) > 0).all()
    tested = (spark.createDataFrame(labelled(600, 2), "text string, grade int")
              .withColumn("judged", toxicity.severity(model)).select("grade", "judged.*"))
    assert tested.where((F.col("grade") > 0) == F.col("toxic")).count() >= 0.97 * 600
    means = [r[0] for r in tested.groupBy("grade").agg(F.avg("severity").alias("mean")).orderBy("grade").select("mean").collect()]
    assert means == sorted(means)


def test_odd_rows_and_missing_labels(spark):
    model = toxicity.fit_severity(spark.createDataFrame([*labelled(300, 1), (None, 1), ("", None), ("", 0)], "text string, grade int"))
    docs = clashing(spark.createDataFrame(ODD, DOCUMENTS))
    assert [r.toxic for r in docs.select(toxicity.severity(model).alias("j")).select("j.toxic").collect()] == [False] * len(ODD)
    blank = toxicity.fit_severity(spark.createDataFrame([], "text string, grade int"))
    assert docs.select(toxicity.severity(blank).alias("j")).where("j.toxic or j.severity > 0.01").count() == 0
