"""Join documents whose sets of five-word runs overlap by a given share.

MinHash banding proposes the pairs: a document's smallest hashes under several
permutations are cut into bands, and documents that agree in a whole band meet
in a bucket.  Every proposed pair is verified on the full sets.  Documents with
equal sets form one class of copies beforehand, so copies cost nothing.

A bucket of many similar texts would hold a square number of pairs.  There each
text is first compared with the bucket's leader and then, if it is still apart
from others there, with the text that has most links.  What is apart after that
is compared with every text that shares a rare enough word run, a condition that
similar texts always meet.  So no link between two groups is missed.

How many texts each one resembles is counted afterwards within the groups, block
by block, without a row for any pair.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillrate.llm.tables import stored
from fillrate.llm.words import Words, mix, text_column, word_blocks
from fillrate.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 128
#: Buckets of up to so many texts are compared in full.
SMALL_BUCKET = 4
#: Texts, and bytes of their sets, that a block of a group holds on average.
BLOCK_TEXTS, BLOCK_BYTES = 1024, 1 << 21


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band that let a pair of just this similarity meet with
    a chance of at least ``recall``; as many rows as ``max_hashes`` allow, for
    few needless meetings."""
    best = None
    for rows in range(1, max_hashes + 1):
        chance = similarity ** rows
        bands = 1 if chance >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - chance))
        if bands * rows > max_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("max_hashes is too small for this similarity and recall")
    return best


def signatures(docs: DataFrame, bands: int, rows: int, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``size`` (number of different word runs), ``digest`` (of the
    set), ``bands`` and ``shingles`` (the sorted set, 32 bits each).

    A text of fewer words than a run has one run, all its words.  One without
    words counts as a single word unless it is blank; a blank or null text has
    an empty set, size 0.
    """
    draw = np.random.default_rng(11)
    factors = draw.integers(1, 1 << 32, bands * rows, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
    shifts = draw.integers(0, 1 << 32, bands * rows, dtype=np.uint64).astype(np.uint32)

    def sign(ids: pa.Array, texts: pa.Array, block: Words) -> pa.RecordBatch:
        runs, first = block.ngrams(words)
        row = np.repeat(np.arange(block.rows, dtype=np.uint64), np.diff(first))
        both = np.unique(row << np.uint64(32) | runs >> np.uint64(32))
        for r in np.flatnonzero(block.counts == 0):
            mark = texts[block.row + int(r)].as_py().strip()
            if mark:
                code = int.from_bytes(hashlib.md5(mark.encode()).digest()[:4], "little")
                both = np.append(both, np.uint64(int(r) << 32 | code))
        both.sort()
        starts = np.searchsorted(both, np.arange(block.rows + 1, dtype=np.uint64) << np.uint64(32))
        shingles, counts = both.astype(np.uint32), np.diff(starts)
        full = np.flatnonzero(counts)
        keys = np.zeros((len(full), bands), np.uint64)
        for i in range(bands * rows if len(full) else 0):
            least = np.minimum.reduceat(shingles * factors[i] + shifts[i], starts[full])
            keys[:, i // rows] = mix(keys[:, i // rows] + least + np.uint64(i + 1))
        data = pa.py_buffer(shingles.tobytes())
        sets = pa.Array.from_buffers(pa.binary(), block.rows, [None, pa.py_buffer((starts * 4).astype(np.int32)), data])
        digests = [hashlib.md5(x.as_buffer()).digest() for x in sets]
        offsets = np.concatenate([[0], np.cumsum((counts > 0) * bands)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.view(np.int64).ravel()))
        return pa.RecordBatch.from_arrays(
            [ids.slice(block.row, block.rows), pa.array(counts.astype(np.int32)), pa.array(digests, pa.binary()), lists, sets],
            ["doc_id", "size", "digest", "bands", "shingles"])

    def sign_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1)):
                yield sign(batch.column(0), batch.column(1), block)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column("text").alias("text"))
            .mapInArrow(sign_all, "doc_id long, size int, digest binary, bands array<long>, shingles binary"))


@F.arrow_udf(T.DoubleType())
def _jaccard(one: pa.Array, other: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(one, other, strict=True):
        a, b = (np.frombuffer(x.as_buffer(), np.uint32) for x in (a, b))
        both = np.concatenate([a, b])
        both.sort()
        common = np.count_nonzero(both[1:] == both[:-1])
        out.append(common / (len(both) - common))
    return pa.array(out, pa.float64())


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets overlap by ``similarity`` or more."""
    pairs = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_one")), "a")
    pairs = pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_other")), "b")
    # a deterministic function would run twice, for the filter and for the column
    return (pairs.select("a", "b", _jaccard.asNondeterministic()("_one", "_other").alias("similarity"))
            .where(F.col("similarity") >= similarity).dropDuplicates(["a", "b"]))


def _apart(large: DataFrame, groups: DataFrame) -> DataFrame:
    """Texts of the buckets that still hold several groups, with their group
    (``component``) and the one that most texts of the bucket are in (``main``)."""
    placed = stored(large.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                    .withColumn("component", F.coalesce("component", "doc_id")))
    parts = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    main = parts.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                     F.count("*").alias("parts"))
    return placed.join(stored(main.where("parts > 1").drop("parts")), "band")


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _runs(sets: pa.Array) -> pa.Array:
    return pa.array([np.frombuffer(x.as_buffer(), np.int32) for x in sets], pa.list_(pa.int32()))


def _sharing_rare_runs(apart: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of texts from different groups that may still be similar, at least
    one of them outside its bucket's main group.

    Sort the word runs of both texts in one order.  If the sets overlap enough,
    the first run they share stands near the start of both, or too much would
    differ before it.  With the rarest runs first, a text that has enough runs
    of its own meets no other at all.
    """
    texts = stored(apart.groupBy("doc_id").agg(F.first("size").alias("size"), F.first("component").alias("component"),
                                               F.max(F.col("component") != F.col("main")).alias("outside")))
    runs = stored(texts.join(sets, "doc_id").select("doc_id", F.explode(_runs("shingles")).alias("run")))
    held = stored(runs.groupBy("run").agg(F.count("*").alias("held")))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("held", "run"))
    first = stored(runs.join(held, "run").withColumn("place", place).join(texts, "doc_id")
                   .where((F.col("held") > 1) & (F.col("place") <= (1 - similarity) * F.col("size") + 1.001)))
    other = first.select("run", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "size", "component", "place")])
    differ = (F.col("size") + F.col("size_b")) * similarity / (1 + similarity) - 1.001
    return (first.where("outside").join(other, "run").where("component <> component_b")
            .where((F.col("size") - F.col("place") >= differ) & (F.col("size_b") - F.col("place_b") >= differ))
            .select(F.least("doc_id", "doc_id_b").alias("a"), F.greatest("doc_id", "doc_id_b").alias("b")).distinct())


def _partners(one: tuple, other: tuple, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For the texts of two blocks, each a pair of copies and sets, the copies of
    similar texts in the other block."""
    (copies, sets), (copies_b, sets_b) = one, other
    sizes, sizes_b = (np.array([len(x) for x in y]) for y in (sets, sets_b))
    runs, runs_b = np.concatenate(sets), np.concatenate(sets_b)
    shared = np.intersect1d(runs, runs_b)
    common = np.zeros((len(sets), len(sets_b)), np.float32)
    places = []
    for x, n in ((runs, sizes), (runs_b, sizes_b)):
        at = np.searchsorted(shared, x)
        known = np.flatnonzero(shared[np.minimum(at, len(shared) - 1)] == x) if len(shared) else np.zeros(0, int)
        known = known[np.argsort(at[known], kind="stable")]
        places.append((np.repeat(np.arange(len(n)), n)[known], at[known]))
    for lo in range(0, len(shared), 4096):
        held = []
        for (row, at), n in zip(places, (len(sets), len(sets_b)), strict=True):
            part = slice(*np.searchsorted(at, [lo, lo + 4096]))
            held.append(np.zeros((n, min(4096, len(shared) - lo)), np.float32))
            held[-1][row[part], at[part] - lo] = 1
        common += held[0] @ held[1].T
    common = common.astype(np.float64)
    alike = common / (sizes[:, None] + sizes_b - common) >= similarity
    return alike @ copies_b, copies @ alike


def _linked(grouped: DataFrame, similarity: float) -> DataFrame:
    """``digest`` and ``linked``, the documents with a similar but different text.

    ``grouped`` has ``digest``, ``component``, ``copies`` and ``shingles`` of all
    texts in groups.  Every group is cut into blocks.  The pairs of blocks are
    spread over all tasks, and each returns one sum per text.
    """
    size = grouped.groupBy("component").agg(F.count("*").alias("n"), F.sum(F.length("shingles")).alias("bytes"))
    parts = stored(size.select("component", F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("bytes") / BLOCK_BYTES)).alias("parts")))
    text = F.struct("digest", "copies", "shingles")
    blocks = stored(grouped.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("digest"), "parts"))
                    .groupBy("component", "parts", "part").agg(F.collect_list(text).alias("texts")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    met = (blocks.select("component", "part", "texts", other)
           .groupBy("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
           .agg(F.collect_list("texts").alias("blocks")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, linked = [pa.array([], pa.binary())], [np.zeros(0, np.int64)]
            for pair in batch.column(0):
                read = []
                for texts in pair.values:
                    id_, copies, sets = texts.values.flatten()
                    read.append((id_, (copies.to_numpy(), [np.frombuffer(x.as_buffer(), np.uint32) for x in sets])))
                (a, one), (b, two) = read[0], read[-1]
                if len(read) == 1:
                    ids.append(a)
                    linked.append(_partners(one, one, similarity)[0] - one[0])
                else:
                    ids += [a, b]
                    linked += _partners(one, two, similarity)
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(ids), pa.array(np.concatenate(linked))], ["digest", "linked"])

    return met.select("blocks").mapInArrow(count, "digest binary, linked long").groupBy("digest").agg(F.sum("linked").alias("linked"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                    words: int = SHINGLE_WORDS, count_links: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``links``.

    Documents that a chain of pairs of at least ``similarity`` connects share a
    ``class_id``, the smallest ``doc_id`` among them.  ``links`` counts the
    documents of at least ``similarity`` to this one, its copies included.  Blank and null texts resemble nothing.  Rows that share a
    ``doc_id`` count as one document but get a result each; rows without one are
    left out, as nothing can name them.  Without ``count_links`` there is no ``links``.
    """
    bands, rows = choose_bands(similarity, recall)
    signed = stored(signatures(docs.where(F.col("doc_id").isNotNull()), bands, rows, words))
    filled = signed.where("size > 0")
    copies = stored(filled.groupBy("digest").agg(F.min("doc_id").alias("text_id"), F.count("*").alias("copies")))
    texts = copies.select(F.col("text_id").alias("doc_id"), "copies")
    # texts that share no band with another one need no further work
    spread = filled.join(texts, "doc_id").select("doc_id", "size", F.explode("bands").alias("band"))
    leader = F.min_by(F.struct("doc_id", "size"), F.xxhash64("band", "doc_id"))
    buckets = stored(spread.groupBy("band").agg(F.count("*").alias("texts"), leader.alias("leader")).where("texts > 1"))
    members = stored(spread.join(buckets, "band"))

    alike = F.least("size", "size_b") >= similarity * F.greatest("size", "size_b")
    ordered = [F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")]
    to_leader = members.select("doc_id", "size", F.col("leader.doc_id").alias("b"), F.col("leader.size").alias("size_b"))
    small = members.where(F.col("texts") <= SMALL_BUCKET).select("band", "doc_id", "size")
    in_small = small.join(small.select("band", F.col("doc_id").alias("b"), F.col("size").alias("size_b")), "band")
    pairs = stored(to_leader.unionByName(in_small.drop("band")).where("doc_id <> b").where(alike).select(*ordered).distinct())
    sets = filled.select("doc_id", "shingles")
    links = stored(_verified(pairs, sets, similarity))
    groups = connected_components(links.select("a", "b"), stored)

    large = members.where(F.col("texts") > SMALL_BUCKET).select("band", "doc_id", "size")
    apart = stored(_apart(large, groups))
    ends = links.select(F.col("a").alias("doc_id")).unionByName(links.select(F.col("b").alias("doc_id")))
    known = stored(ends.groupBy("doc_id").agg(F.count("*").alias("links")))
    hubs = stored(apart.join(known, "doc_id").groupBy("band").agg(F.max_by(
        F.struct(F.col("doc_id").alias("b"), F.col("size").alias("size_b"), F.col("component").alias("component_b")),
        F.struct("links", "doc_id")).alias("hub")))
    to_hub = (apart.join(hubs, "band").select("doc_id", "size", "component", "hub.*")
              .where("component <> component_b").where(alike).select(*ordered).distinct())
    for find in (lambda: to_hub, lambda: _sharing_rare_runs(_apart(large, groups), sets, similarity)):
        new = stored(find().join(pairs, ["a", "b"], "left_anti"))
        pairs = pairs.unionByName(new)
        more = stored(_verified(new, sets, similarity))
        if not more.isEmpty():
            links = links.unionByName(more)
            joined = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
            groups = connected_components(joined.unionByName(more.select("a", "b")), stored)

    classes = copies.join(groups.withColumnRenamed("node", "text_id"), "text_id", "left")
    done = signed.select("doc_id", F.when(F.col("size") > 0, F.col("digest")).alias("digest"))
    same = F.coalesce("component", "text_id").alias("class_id")
    if not count_links:
        return (done.join(stored(classes.select("digest", same)), "digest", "left")
                .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))
    grouped = (classes.where("component is not null")
               .join(filled.select(F.col("doc_id").alias("text_id"), "digest", "shingles"), ["text_id", "digest"])
               .dropDuplicates(["digest"]))
    linked = _linked(stored(grouped), similarity)
    classes = (classes.join(linked, "digest", "left")
               .select("digest", same, (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("links")))
    return (done.join(stored(classes), "digest", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without near duplicates: of each group the smallest ``doc_id``
    stays, and so does every row without a ``doc_id``.

    Rows that repeat both ``doc_id`` and ``text`` count as one document.  A
    ``doc_id`` with several texts names none of them, so they all stay.
    """
    text = F.xxhash64("text")
    repeated = stored(docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id")
                      .agg(F.count("*").alias("rows"), (F.min(text) != F.max(text)).alias("several")).where("rows > 1"))
    groups = near_duplicates(docs.join(repeated.where("several"), "doc_id", "left_anti"), similarity, count_links=False)
    extra = stored(groups.where("class_id <> doc_id").select("doc_id").distinct())
    again = repeated.select("doc_id").join(extra, "doc_id", "left_anti")
    return (docs.join(stored(extra.union(again)), "doc_id", "left_anti")
            .unionByName(docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])))
