"""Approximate nearest neighbours by a forest of hash strings.

Every tree of the forest gives each vector a string of bits, one for each
random plane that the vector lies above or below, and keeps the strings in a
sorted array.  Vectors that share a long prefix with a query are likely close
to it.  A search goes down each tree to the longest match and then up, in all
trees at once and one bit at a time, until enough vectors share the prefix.
These are compared with the query exactly.

The index is a table with one row per block of vectors of similar length, each
with its own forest, so a search needs one block at a time.  Queries are broadcast in bounded batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
#: The longest vector of a block may be so many times as long as its shortest.
LENGTHS = 1.25
TREES = 48
BITS = 24
#: Share of a block's vectors that a search wants from a tree on average.  It
#: gives a recall of 0.94 where 64 dimensions are nearly independent.
PER_TREE = 0.01
QUERY_BATCH = 50_000
_INDEX = "ids binary, vectors binary, strings binary, orders binary"


def _planes(size: int, trees: int, bits: int) -> np.ndarray:
    """Random planes, the same on every executor; one more dimension than the vectors."""
    return np.random.default_rng(7).standard_normal((size + 1, trees * bits)).astype(np.float32)


def _strings(vectors: np.ndarray, extra: np.ndarray, trees: int, bits: int) -> np.ndarray:
    """The hash string of every vector in every tree, as an integer of ``bits`` bits."""
    points = np.hstack([vectors, extra[:, None]]).astype(np.float32)
    above = (points @ _planes(vectors.shape[1], trees, bits) > 0).reshape(len(vectors), trees, bits)
    return above @ (1 << np.arange(bits - 1, -1, -1)).astype(np.int64)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (``id``, ``vector`` of doubles) without null, empty or zero vectors
    and without null, NaN or infinite components."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("vector"))
            .where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0)))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def build_index(vectors: DataFrame, trees: int = TREES, bits: int = BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per block of up to ``block_rows`` vectors (from :func:`usable_vectors`, all of one length).

    Largest inner product is turned into smallest angle by one more dimension
    that brings all vectors of a block to the length of its longest.  That
    dimension would hide the others if lengths differed much, so vectors are
    dealt out by length first.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(ids: np.ndarray, v: np.ndarray) -> pa.RecordBatch:
            squares = (v * v).sum(1)
            strings = _strings(v, np.sqrt(squares.max() - squares), trees, bits)
            orders = np.argsort(strings, axis=0, kind="stable")
            ordered = np.take_along_axis(strings, orders, 0)
            values = ids, v, ordered.T.astype(np.int32), orders.T.astype(np.int32)
            return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in values],
                                              ["ids", "vectors", "strings", "orders"])

        ids, held, n, band = [], [], 0, None
        for batch in batches:
            bands, at = batch.column(2).to_numpy(), 0
            for end in [*(np.flatnonzero(np.diff(bands)) + 1).tolist(), batch.num_rows]:
                while at < end:
                    if n and (n == block_rows or bands[at] != band):
                        yield block(np.concatenate(ids), np.concatenate(held))
                        ids, held, n = [], [], 0
                    part = batch.slice(at, min(end - at, block_rows - n))
                    ids.append(part.column(0).to_numpy())
                    held.append(_matrix(part.column(1)))
                    n, at, band = n + part.num_rows, at + part.num_rows, bands[at]
        if n:
            yield block(np.concatenate(ids), np.concatenate(held))

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    length = F.greatest(F.least(length, F.lit(1e150)), F.lit(1e-150))
    # some room, as ranges are estimated; equal lengths are told apart by id
    parts = max(1, math.ceil(vectors.count() / (0.8 * block_rows)))
    return (vectors.select("id", "vector", F.round(F.log(length) / math.log(LENGTHS)).cast("int").alias("band"))
            .repartitionByRange(parts, "band", "id").sortWithinPartitions("band", "id").mapInArrow(blocks, _INDEX))


def _climb(strings: np.ndarray, orders: np.ndarray, queries: np.ndarray, bits: int, wanted: float) -> Iterator:
    """For each query string, the block's vectors with the longest common
    prefix at which the trees together hold ``wanted`` vectors per tree."""
    trees, n = strings.shape
    low = np.zeros((trees, len(queries)), np.int64)
    high = np.full((trees, len(queries)), n)
    open_ = np.ones(len(queries), bool)
    for depth in range(bits, -1, -1):
        width = bits - depth
        at = np.flatnonzero(open_)
        for t in range(trees):
            start = queries[at, t] >> width << width
            low[t, at] = np.searchsorted(strings[t], start)
            high[t, at] = np.searchsorted(strings[t], start + (1 << width))
        open_[at] = (high[:, at] - low[:, at]).sum(0) < wanted * trees
        if not open_.any():
            break
    for q in range(len(queries)):
        found = np.zeros(n, bool)
        for t in range(trees):
            found[orders[t, low[t, q]:high[t, q]]] = True
        yield np.flatnonzero(found)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, best first, ties to smaller ids."""
    if len(scores) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]
    return np.lexsort((ids, -scores))


def search(index: DataFrame, queries: DataFrame, k: int = 20, trees: int = TREES, bits: int = BITS,
           per_tree: float = PER_TREE, query_batch: int = QUERY_BATCH) -> DataFrame:
    """The ``k`` best vectors found for each query by inner product.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.  A query
    doesn't find its own id; ties go to the smaller id; a query gets all
    vectors if there are no more than ``k``.  ``index`` must be built with the
    same ``trees`` and ``bits``.
    """
    spark = queries.sparkSession
    n = queries.count()
    batches = max(1, -(-n // query_batch))
    found = None
    for b in range(batches):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == b).toArrow()
        ids = part.column("id").to_numpy()
        wanted = spark.sparkContext.broadcast((ids, _matrix(part.column("vector").combine_chunks()) if len(ids) else None))

        def look(blocks: Iterator[pa.RecordBatch], wanted=wanted) -> Iterator[pa.RecordBatch]:
            q_ids, q = wanted.value
            if not len(q_ids):
                return
            top = [(np.zeros(0), np.zeros(0, np.int64))] * len(q_ids)
            q_strings = _strings(q, np.zeros(len(q)), trees, bits)
            for batch in blocks:
                for row in batch.to_pylist():
                    v_ids = np.frombuffer(row["ids"], np.int64)
                    v = np.frombuffer(row["vectors"]).reshape(len(v_ids), -1)
                    strings, orders = (np.frombuffer(row[c], np.int32).reshape(trees, -1) for c in ("strings", "orders"))
                    least = max(per_tree * len(v_ids), k + 1)
                    for i, near in enumerate(_climb(strings, orders, q_strings, bits, least)):
                        near = near[v_ids[near] != q_ids[i]]
                        scores = np.concatenate([top[i][0], np.einsum("ij,j->i", v[near], q[i])])
                        found_ids = np.concatenate([top[i][1], v_ids[near]])
                        best = _best(scores, found_ids, k)
                        top[i] = scores[best], found_ids[best]
            counts = [len(x[0]) for x in top]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(q_ids, counts)), pa.array(np.concatenate([x[1] for x in top])),
                 pa.array(np.concatenate([x[0] for x in top]))], ["query_id", "vec_id", "score"])

        part = index.mapInArrow(look, "query_id long, vec_id long, score double")
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
