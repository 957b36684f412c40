from fillrate.llm import decontamination as dc
from tests.llm.rows import DOCUMENTS, ODD, clashing, text, words


def test_finds_exact_and_reworded_items_only(spark):
    items = [(i, " ".join(words(10_000 + i, 30)) + f". the answer is w{i} indeed w{i + 1}") for i in range(20)]
    rows = [(i, "a", text(i, 400)) for i in range(300)]
    rows += [(1000 + i, "a", f"{text(2000 + i, 150 + 7 * i)} {item} {text(3000 + i, 200)}") for i, item in items]
    for i, item in items:  # every eighth word replaced
        said = [f"other{k}" if k % 8 == 3 and k < 30 else w for k, w in enumerate(item.split())]
        rows.append((1100 + i, "a", f"{text(4000 + i, 90)} {' '.join(said).upper()} {text(5000 + i, 90)}"))
    benchmark = spark.createDataFrame([*items, (50, None), (51, "")], "item_id long, text string")
    docs = clashing(spark.createDataFrame([*rows, *ODD], DOCUMENTS))
    found = {(r.doc_id, r.item_id) for r in dc.find_leaks(docs, benchmark).collect()}
    assert found == {(k + i, i) for i in range(20) for k in (1000, 1100)}
    kept = dc.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == 300 + len(ODD)


def test_finds_short_items_at_any_place(spark):
    items = [(i, " ".join(words(20_000 + i, 15))) for i in range(300)]
    rows = []
    for i, item in items:  # among words of other items
        around = words(30_000 + i, 200)
        rows.append((i, "a", " ".join([*around[:40 + i % 64], item, *around[40 + i % 64:]])))
    found = dc.find_leaks(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i, _ in items}


def test_finds_an_item_that_a_third_of_all_documents_hold(spark):
    item = words(40_000, 30)
    said = [f"other{k}" if k % 4 == 1 and k < 28 else w for k, w in enumerate(item)]
    benchmark = spark.createDataFrame([(1, f"{' '.join(item)}. so it is")], "item_id long, text string")
    rows = [(i, "a", f"{text(i, 20)} {' '.join(item if i % 2 else said)}. so it is" if i % 3 == 0 else text(i, 50)) for i in range(90)]
    found = dc.find_leaks(spark.createDataFrame(rows, DOCUMENTS), benchmark)
    assert {r.doc_id for r in found.collect()} == set(range(0, 90, 3))


def test_empty_tables(spark):
    docs = spark.createDataFrame(ODD, DOCUMENTS)
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "told twice, word for word")], none.schema)
    assert dc.find_leaks(docs, none).count() == dc.find_leaks(docs.limit(0), some).count() == 0


def test_common_subsequence():
    import numpy as np
    assert dc.common_subsequence(np.array([1, 2, 3, 2, 4]), np.array([9, 1, 3, 2, 2, 4, 1])) == 4
    assert dc.common_subsequence(np.array([], int), np.array([1])) == 0
