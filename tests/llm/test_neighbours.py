import numpy as np

from fillrate.llm import neighbours


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 32))
    v = centres[rng.integers(0, 40, 6000)] + 0.7 * rng.standard_normal((6000, 32))
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    vectors = neighbours.usable_vectors(table, "vec_id", "embedding")
    found = neighbours.search(neighbours.build_index(vectors), vectors.where("id % 20 = 0"), k=20).collect()
    scores, hits = v[::20] @ v.T, 0
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    for r in found:
        assert np.isclose(r.score, scores[r.query_id // 20, r.vec_id], rtol=1e-12)
        hits += r.vec_id in best[r.query_id // 20]
    assert len(found) == 6000 and hits >= 0.9 * 6000


def test_recall_with_uneven_lengths(spark):
    rng = np.random.default_rng(4)
    v = rng.standard_normal((8000, 64))
    v *= np.exp(0.5 * rng.standard_normal((8000, 1))) / np.linalg.norm(v, axis=1, keepdims=True)
    v[77] *= 20 / np.linalg.norm(v[77])  # one far longer than all others
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    vectors = neighbours.usable_vectors(table, "vec_id", "embedding")
    found = neighbours.search(neighbours.build_index(vectors), vectors.where("id % 40 = 0"), k=20).collect()
    scores = v[::40] @ v.T
    scores[np.arange(200), np.arange(0, 8000, 40)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert len(found) == 4000 and sum(r.vec_id in best[r.query_id // 40] for r in found) >= 0.9 * 4000


def test_ties_odd_vectors_and_small_tables(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 5.0]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]),
            (6, [1.0, float("nan")]), (7, [1.0, float("inf")]), (8, []), (None, [1.0, 1.0]), (9, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = neighbours.usable_vectors(table, "vec_id", "embedding")
    found = neighbours.search(neighbours.build_index(vectors), vectors.where("id = 0")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 2.0), (2, 2, 2.0), (3, 9, -1.0)]
    none = vectors.limit(0)
    assert neighbours.search(neighbours.build_index(none), none).count() == 0
