"""Group spelling variants: words one letter apart, tied to the common form.

Two words one edit apart share the first half or the rest of the shorter one.
Words meet in buckets by these parts.  In a bucket, one bitset per position and
letter tells which words have the letter there, so a few bit operations compare
a word with all others at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillrate.llm.tables import join_lookup, stored

#: Words in one set of bitsets; larger buckets are split into several.
BLOCK = 32_768
#: How many times as frequent the common form has to be.
RATIO = 10
BATCH_ROWS = 20_000
PIECE = 1 << 20
_UPPER = {i: i + 32 for i in range(65, 91)}
_LETTER = r"[A-Za-zÀ-ÿ]"


def word_runs(docs: DataFrame, least: int = 7) -> DataFrame:
    """Distinct words of at least ``least`` letters in each text: ``doc_id``, ``word``, ``times``.

    A word is a longest run of Latin letters; only A-Z are lower-cased.  Null
    and empty texts have none.
    """
    run = re.compile(rf"{_LETTER}{{{least},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found: Counter = Counter()
                for word, n in Counter(m[0] for m in run.finditer(text.as_py() or "")).items():
                    found[word.translate(_UPPER)] += n
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc] * len(found), pa.int64()), pa.array(list(found), pa.string()),
                         pa.array(list(found.values()), pa.int64())], ["doc_id", "word", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, word string, times long")


def vocabulary(runs: DataFrame, least: int = 7, occurrences: int = 2) -> DataFrame:
    """``word`` and ``n`` of all words with enough letters and occurrences."""
    return (runs.where(F.length("word") >= least).groupBy("word").agg(F.sum("times").alias("n"))
            .where(F.col("n") >= occurrences))


class _Index:
    """Bitsets over words in order of preference: the lowest bit set is the best word."""

    def __init__(self, words: list[tuple[str, int]], short: int):
        self.words, self.short = words, short
        self.longer = 0
        places: dict[tuple[int, str], bytearray] = {}
        size = len(words) // 8 + 1
        for i, (word, _) in enumerate(words):
            for place in enumerate(word):
                if place not in places:
                    places[place] = bytearray(size)
                places[place][i >> 3] |= 1 << (i & 7)
            if len(word) > short:
                self.longer |= 1 << i
        self.at = {place: int.from_bytes(bits, "little") for place, bits in places.items()}
        self.all = (1 << len(words)) - 1

    def near(self, word: str, half: int, rest: bool) -> int:
        """Words one edit away.  ``same`` holds those without an error so far;
        the others those with one letter replaced, missing or added.  In a
        bucket of equal ends (``rest``), words of equal beginnings are left out:
        they meet elsewhere."""
        get = self.at.get
        same, replaced, missing, added, begin = self.all, 0, 0, 0, 0
        for i, letter in enumerate(word):
            if i == half:
                begin = same
            here = get((i, letter), 0)
            missing = (missing & get((i - 1, letter), 0)) | same
            added = (added | same) & get((i + 1, letter), 0)
            replaced = (replaced & here) | (same & ~here)
            same &= here
        added |= same  # one more letter at the end
        if len(word) == self.short:
            found = replaced & ~self.longer | added & self.longer
        else:
            found = missing & ~self.longer
        return found & ~begin if rest else found


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each bucket; its indexed words come first, best ones ahead."""
    bucket, words, index, out = None, [], None, []

    def judge(word: str) -> None:
        hits = index.near(word, bucket[1] // 2, bucket[0])
        if hits:
            best, n = index.words[(hits & -hits).bit_length() - 1]
            out.append((word, hits.bit_count(), n, best))

    def build() -> None:
        nonlocal index
        if index is None and bucket is not None:
            index = _Index(words, bucket[1])
            if len(words) > 1:
                for word, _ in words:
                    judge(word)

    def flush() -> pa.RecordBatch:
        columns = list(zip(*out, strict=True)) or [()] * 4
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)], ["word", "near", "best_n", "best"])

    for batch in batches:
        for rest, short, part, block, word, n, indexed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (rest, short, part, block) != bucket:
                build()
                bucket, words, index = (rest, short, part, block), [], None
            if indexed:
                words.append((word, n))
            else:
                build()
                judge(word)
            if len(out) >= BATCH_ROWS:
                yield flush()
    build()
    yield flush()


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has any: ``n_near`` words one edit away and the most
    frequent of them (``best``, ``best_n``; ties go to the smallest word)."""
    keys = []
    for short in (F.length("word"), F.length("word") - 1):
        half = F.floor(short / 2).cast("int")
        for rest, part in ((False, F.substring("word", F.lit(1), half)), (True, F.right("word", short - half))):
            keys.append(F.struct(F.lit(rest).alias("rest"), short.alias("short"), part.alias("part")))
    keyed = words.select("word", "n", F.explode(F.array(*keys)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    large = stored(sizes.where("blocks > 1").select("key", "blocks"))
    split = join_lookup(keyed, large, "key").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    rows = (split.withColumn("own", own).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("key.rest", "key.short", "key.part", "block", "word", "n", (F.col("own") == F.col("block")).alias("indexed")))
    bucket = ["rest", "short", "part", "block"]
    found = (rows.repartition(*bucket).sortWithinPartitions(*bucket, F.desc("indexed"), F.desc("n"), "word")
             .mapInArrow(_search, "word string, near long, best_n long, best string"))
    best = F.min(F.struct((-F.col("best_n")).alias("n"), "best")).alias("b")
    return (found.groupBy("word").agg(F.sum("near").alias("n_near"), best)
            .select("word", "n_near", F.col("b.best").alias("best"), (-F.col("b.n")).alias("best_n")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """The ``root`` that each ``word`` reaches by following ``form`` to the last one.

    Forms grow in frequency, so they never lead back, and few doublings reach
    every root.  The vocabulary grows with the texts: both sides of the join are
    shuffled, as a broadcast would gather one of them in the driver.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("_via"), F.col("root").alias("_next"))
        moved = stored(roots.withColumn("_via", F.col("root")).join(further.hint("merge"), "_via", "left"))
        if moved.where("_next is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("_next", "root").alias("root"))


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each word's common ``form`` and the ``root`` that its forms lead to.

    ``words`` has ``word`` (unique, not null) and ``n``.  The form is the most frequent
    near word, if it is ``ratio`` times as frequent as the word; otherwise null.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.  An empty
    vocabulary gives an empty table.
    """
    words = stored(words.select("word", "n"))
    common = F.col("best_n") >= ratio * F.col("n")
    judged = stored(words.join(near_words(words).hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best")).alias("form"),
        F.when(common, F.col("best_n")).alias("form_n")))
    roots = follow_forms(judged.where("form is not null"))
    return judged.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
