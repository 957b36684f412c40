from collections import defaultdict

import numpy as np

from fillrate.llm import lines
from tests.llm.rows import DOCUMENTS, ODD, clashing

SHARED = ["  This line is long enough to count as one that documents share", "Another line that very many of the documents have in common\r",
          "short shared line", "One line that only a few of all the documents have in common"]


def made(n, start=0):
    rng, rows = np.random.default_rng(n), []
    for i in range(start, start + n):
        held = [s.upper() if rng.random() < .3 else s for j, s in enumerate(SHARED) if rng.random() < (.5 if j < 3 else .03)]
        rows.append((i, "a", "\n".join([*held, f"A line of document {i} alone that is surely long enough", *held[:1]])))
    return rows


def cleaned(rows, of=None):
    """Line by line with dictionaries."""
    key = lambda x: "".join(c.lower() if "A" <= c <= "Z" else c for c in x.strip(" \t\n\x0b\x0c\r"))
    held = defaultdict(set)
    for i, _, t in rows:
        if i is not None:
            for x in (t or "").split("\n"):
                held[key(x)].add(i)
    gone = lambda x, i: i is not None and len(k := key(x)) >= 40 and len(held[k]) >= 5 and max(held[k]) != i
    return sorted(((i or -1, "\n".join(x for x in (t or "").split("\n") if not gone(x, i))) for i, _, t in of or rows))


def result(index, docs):
    return sorted((r.doc_id or -1, r.text) for r in index.clean(docs).collect())


def test_equals_dictionaries_and_is_reversible(spark):
    first, second = [*made(60), *ODD], made(50, 1000)
    docs, more = (spark.createDataFrame(x, DOCUMENTS) for x in (first, second))
    index = lines.LineIndex.build(docs)
    assert result(index, clashing(docs)) == cleaned(first)
    grown = index.insert(more)
    assert result(grown, docs.unionByName(more)) == cleaned(first + second)
    assert result(grown.delete(more), docs) == cleaned(first)
    assert result(index.delete(docs.where("doc_id < 50")), docs.where("doc_id >= 50")) == cleaned([r for r in first if r[0] and r[0] >= 50])
    assert lines.LineIndex.build(docs.limit(0)).clean(docs.limit(0)).count() == 0


def test_cuckoo_filter_forgets():
    keys = [lines.line_key(f"line number {i} of some text that is long", 10) for i in range(20_000)]
    held = lines.CuckooFilter.of(keys[:10_000])
    assert held.contains(keys[:10_000]).all() and held.contains(keys[10_000:]).mean() < 0.001
    for k in keys[:5_000]:
        held.delete(k)
    assert held.contains(keys[5_000:10_000]).all() and held.contains(keys[:5_000]).mean() < 0.001
