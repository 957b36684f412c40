"""Made-up texts and tables for the tests of the corpus operators."""

import numpy as np

DOCUMENTS = "doc_id long, source string, text string"
#: Rows that every operator has to bear: nulls, blanks, a very long text and a repeated row.
ODD = [(901, None, None), (902, "b", ""), (903, "a", " \t\n"), (904, None, "word"), (905, "a", "!!!"),
       (906, "c", "long tale " * 30_000), (907, "b", "told twice, word for word"), (907, "b", "told twice, word for word"),
       (None, "a", "nobody knows this one's number")]


def words(seed: int, n: int, size: int = 3000) -> list[str]:
    """``n`` made-up words drawn from a vocabulary of ``size``."""
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, size, n)]


def text(seed: int, n: int = 60, size: int = 3000) -> str:
    return " ".join(words(seed, n, size))


def clashing(docs):
    """``docs`` with more columns, named like some that operators add."""
    from pyspark.sql import functions as F

    names = ["size", "target", "copies", "shard", "slot", "band", "key", "grade", "class_id", "label", "n", "_key", "toxic"]
    return docs.withColumns({c: F.lit("mine") for c in names})
