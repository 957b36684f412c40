import random

from fillrate.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words):
    forms = {}
    for w, n in words.items():
        near = [v for v in words if one_edit(w, v)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        forms[w] = (len(near), best if best and words[best] >= 10 * n else None)
    out = {}
    for w, n in words.items():
        root = w
        while forms[root][1]:
            root = forms[root][1]
        form = forms[w][1]
        out[w] = (form, root, n, forms[w][0], words[form] if form else None)
    return out


def test_matches_comparing_all_pairs(spark, monkeypatch):
    rng = random.Random(3)  # made-up words over few letters, so that many are close
    words = {"".join(rng.choices("abé", k=rng.randint(3, 8))): 10 ** rng.randint(0, 5) for _ in range(900)}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    for block in (spelling.BLOCK, 20):  # also with split buckets
        monkeypatch.setattr(spelling, "BLOCK", block)
        got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(table).collect()}
        assert got == expected(words)
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_roots_need_no_broadcast(spark, monkeypatch):
    plans, stored = [], spelling.stored

    def recorded(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df)

    monkeypatch.setattr(spelling, "stored", recorded)
    words = spark.createDataFrame([("letters", 1000), ("lettters", 100), ("letttters", 10), ("lettttters", 1)], "word string, n long")
    found = spelling.group_variants(words)
    assert {r.word: r.root for r in found.collect()} == dict.fromkeys([r.word for r in words.collect()], "letters")
    plans = [p for p in plans if "_next" in p] + [found._jdf.queryExecution().executedPlan().toString()]
    assert len(plans) > 1 and not any("Broadcast" in p for p in plans)


def test_word_runs(spark):
    rows = [(1, "Écoliers ÉCOLIERS écoliers short, Straßen2straßen"), (2, None), (3, ""), (3, "longest " * 70_000)]
    runs = spelling.word_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {(r.doc_id, r.word, r.times) for r in runs.collect()}
    assert got == {(1, "Écoliers", 2), (1, "écoliers", 1), (1, "straßen", 2), (3, "longest", 70_000)}
    assert {tuple(r) for r in spelling.vocabulary(runs).collect()} == {("Écoliers", 2), ("straßen", 2), ("longest", 70_000)}
