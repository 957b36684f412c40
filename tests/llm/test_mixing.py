import math
import re

from pyspark.sql import functions as F

from fillrate.llm import mixing
from tests.llm.rows import DOCUMENTS, ODD, clashing, text


def targets(sizes, weights=(5, 2, 1), passes=3):
    """Share out by weight, again and again, what full sources can't take."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, full = {s: weights[i % len(weights)] for i, s in enumerate(order)}, set()
    while True:
        left = sum(sizes.values()) - sum(passes * sizes[s] for s in full)
        share = sum(weight[s] for s in sizes if s not in full)
        new = {s for s in sizes if s not in full and left * weight[s] / share > passes * sizes[s]}
        if not new:
            return {s: passes * sizes[s] if s in full else left * weight[s] / share for s in sizes}
        full |= new


def test_mix_meets_its_targets(spark):
    rows = [(i, "abcde"[min(i % 11, 4)] if i % 13 else None, text(i, 20 + i % 60)) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    got = mixing.mix_sources(docs).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0d]+", t)) for i, _, t in rows}
    sizes = {s: sum(size[i] for i, t, _ in rows if t == s) for _, s, _ in rows}
    want = targets(sizes)
    for s in sizes:
        of = [r for r in got if r.source == s]
        assert {r.source_size for r in of} == {sizes[s]} and math.isclose(of[0].target, want[s], rel_tol=1e-9)
        assert abs(sum(r.taken for r in of) - want[s]) <= 80
        assert max(r.copies for r in of) - min(r.copies for r in of) <= 1  # complete passes first
    assert all(r.size == size[r.doc_id] and r.taken == r.copies * r.size <= 3 * r.size for r in got)
    again = {(r.doc_id, r.taken) for r in mixing.mix_sources(docs.repartition(7)).collect()}
    assert again == {(r.doc_id, r.taken) for r in got}


def test_better_documents_are_taken_more_often(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("source"),
                                      F.lit("one two three").alias("text"), (1.0 + F.col("id") % 4).alias("worth"))
    taken = mixing.mix_sources(docs, weights=(1, 7), quality=F.col("worth")).where("source = 'a' and copies > 0")
    n = {r.worth: r["count"] for r in taken.groupBy("worth").count().collect()}
    assert n[3.0] > 1.8 * n[1.0]


def test_odd_rows(spark):
    docs = clashing(spark.createDataFrame(ODD, DOCUMENTS))
    mixed = mixing.mix_sources(docs)
    assert mixed.count() == len(ODD) and mixed.where("size is null or taken is null or taken > 3 * size").count() == 0
    assert mixing.repeat_documents(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mix_sources(docs.where("text is null")).first().taken == 0
