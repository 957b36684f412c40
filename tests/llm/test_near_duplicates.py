import numpy as np

from fillrate.llm import near_duplicates as nd
from tests.llm.rows import DOCUMENTS, ODD, clashing, text, words


def runs(value):
    w = value.lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def brute_force(rows):
    """Smallest id reachable over pairs of similarity 0.8 or more."""
    sets, label = {i: runs(t) for i, _, t in rows}, {i: i for i, _, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def edited(base, seed, edits):
    w = list(base)
    for at in np.random.default_rng(seed).integers(0, len(w), edits):
        w[at] = f"x{seed}_{at}"
    return " ".join(w)


def test_classes_equal_brute_force(spark):
    base = words(1, 150)
    rows = [(i, "a", text(i)) for i in range(40)]
    rows += [(100 + i, "a", edited(base, i, i % 7)) for i in range(90)]  # a group whose members differ more and more
    rows += [(300 + i, "a", text(7)) for i in range(30)]
    got = {r.doc_id: r.class_id for r in nd.near_duplicates(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert got == brute_force(rows)


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_TEXTS", 16)  # so that groups span several blocks
    base = words(2, 150)
    rows = [(i, "a", edited(base, i, i % 7)) for i in range(90)] + [(300 + i, "a", text(7)) for i in range(5)]
    sets = {i: runs(t) for i, _, t in rows}
    wanted = {a: sum(a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) for b in sets) for a in sets}
    assert {r.doc_id: r.links for r in nd.near_duplicates(spark.createDataFrame(rows, DOCUMENTS)).collect()} == wanted


def test_bands_reach_the_recall():
    bands, rows = nd.choose_bands(0.8, 0.999, 128)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999 and bands * rows <= 128


def test_odd_rows(spark):
    docs = clashing(spark.createDataFrame([*ODD, (1, "a", "Told TWICE word, for word"), (2, "a", text(3)), (3, "a", text(3))], DOCUMENTS))
    kept = nd.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 901, 902, 903, 904, 905, 906]
    assert nd.near_duplicates(docs.limit(0)).count() == nd.keep_one_of_each(docs.limit(0)).count() == 0


def test_a_number_used_twice_keeps_its_own_text(spark):
    docs = spark.createDataFrame([(1, "a", text(1)), (5, "a", text(1)), (5, "a", text(2)), (5, "a", text(2))], DOCUMENTS)
    assert sorted((r.doc_id, r.text) for r in nd.keep_one_of_each(docs).collect()) == sorted(
        [(1, text(1)), (5, text(1)), (5, text(2))])
