"""Find documents that hold passages of a benchmark, also reworded ones.

Passages of all documents are weighted by TF-IDF over the benchmark's words, and
a randomised singular value decomposition gives the directions in which they
vary most.  Near a benchmark item in that space lie passages that share its
subject matter.  Passages that hold nearly all of an item's words count wherever
they lie, as the words around a short copy move it away.  Both are compared with
the item word by word: by their longest common subsequence, and by whether they
give the item's answer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillrate.llm.tables import stored
from fillrate.llm.words import Words, text_column, word_blocks

PASSAGE_WORDS = 32
DIMENSIONS, OVERSAMPLED = 128, 150
#: Low enough for copies with three words in ten replaced; unrelated passages are
#: turned away by their words.
COSINE = 0.2
#: Share of an item's words that must be in a candidate passage;
#: less for items that are longer than ``PASSAGE_WORDS``.
SHARED = 0.4
#: Share of an item's words found in order that proves a leak by itself, and
#: the share that is enough if the answer is there too.
VERBATIM, REWORDED, ANSWERED = 0.8, 0.6, 0.8
#: Benchmark items handled at once; more are searched in several turns.
ITEMS = 20_000
CHUNK_ROWS = 512


@dataclass
class Benchmark:
    """Items as word hashes, with their last sentence taken as the answer."""

    ids: list
    words: list
    answers: list
    terms: np.ndarray  # sorted hashes of all their words

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Benchmark:
        def hashed(parts: list[str]) -> list[np.ndarray]:
            out = []
            for block in word_blocks(pa.array([p.lower() + "\n" for p in parts], pa.string())):
                out += np.split(block.hashes, block.first[1:-1])
            return out

        texts = [t or "" for t in texts]
        answers = [([s for s in re.split(r"[.!?\n]+", t) if s.strip()] or [""])[-1] for t in texts]
        words = hashed(texts)
        return cls(ids, words, hashed(answers), np.unique(np.concatenate([*words, np.zeros(0, np.uint64)])))


class _Terms:
    """Finds the benchmark's words among others."""

    def __init__(self, terms: np.ndarray):
        self.terms = terms
        self.bits = np.zeros(1 << 20, bool)
        self.bits[terms & np.uint64((1 << 20) - 1)] = True

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage and term of each known word, once per passage and with its
        count there.  Passages are numbered through the block's texts."""
        at = np.flatnonzero(self.bits[words.hashes & np.uint64((1 << 20) - 1)])
        place = np.minimum(np.searchsorted(self.terms, words.hashes[at]), len(self.terms) - 1)
        same = self.terms[place] == words.hashes[at]
        at, place = at[same], place[same]
        row = np.searchsorted(words.first, at, "right") - 1
        passage = passages(words)[row] + (at - words.first[row]) // PASSAGE_WORDS
        keys, n = np.unique(passage * len(self.terms) + place, return_counts=True)
        return keys // len(self.terms), keys % len(self.terms), n


def passages(words: Words) -> np.ndarray:
    """Number of the first passage of each text, and of all passages."""
    return np.concatenate([[0], np.cumsum(-(-words.counts // PASSAGE_WORDS))])


def _sums(docs: DataFrame, shape: tuple[int, int], add: Callable[[np.ndarray, Words], None]) -> np.ndarray:
    """Sum over all documents of what ``add`` puts into a matrix of ``shape``.

    Each partition fills a matrix of its own.  These are added up by groups of
    rows, one matrix at a time.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for words in word_blocks(batch.column(0)):
                if len(words.hashes):
                    add(total, words)
        parts = [total[i:i + CHUNK_ROWS].tobytes() for i in range(0, shape[0], CHUNK_ROWS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["part", "sums"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = np.frombuffer(values.as_buffer())
                sums[part] = sums[part] + values if part in sums else values.copy()
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
                                         ["part", "sums"])

    schema = "part int, sums binary"
    parts = -(-shape[0] // CHUNK_ROWS)
    rows = docs.select(text_column("text").alias("text")).mapInArrow(fill, schema)
    done = {r.part: np.frombuffer(r.sums) for r in rows.repartition(min(parts, 64), "part").mapInArrow(merge, schema).collect()}
    return np.concatenate([done[i] for i in range(parts)]).reshape(shape) if done else np.zeros(shape)


def _weighted_sums(values: np.ndarray, rows: np.ndarray, at: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` times ``rows[at]`` over the stretches that begin at ``starts``."""
    out = np.empty((len(starts), rows.shape[1]), np.float32)
    for i, (lo, hi) in enumerate(zip(starts.tolist(), [*starts[1:].tolist(), len(at)], strict=True)):
        out[i] = values[lo:hi] @ rows[at[lo:hi]]
    return out


def latent_space(docs: DataFrame, terms: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """For each benchmark word its place among the main directions of all
    passages, times its weight.  Common words weigh little but never nothing, as
    a leak that many documents hold makes its words common.

    One pass counts passages per word.  A second one multiplies the TF-IDF
    matrix, both ways, with random vectors; their image holds the main
    directions, which a small decomposition takes out.
    """
    def count(total: np.ndarray, words: Words) -> None:
        total[:-1, 0] += np.bincount(_Terms(terms).find(words)[1], minlength=len(terms))
        total[-1, 0] += passages(words)[-1]

    counted = _sums(docs, (len(terms) + 1, 1), count)[:, 0]
    n, held = counted[-1], counted[:-1]
    weights = np.log((n + 1) / (held + 0.5))
    random = np.random.default_rng(5).standard_normal((len(terms), OVERSAMPLED), np.float32)

    def multiply(total: np.ndarray, words: Words) -> None:
        passage, term, n = _Terms(terms).find(words)
        if not len(term):
            return
        value = (n * weights[term]).astype(np.float32)
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        sizes = np.diff(np.append(starts, len(passage)))
        value /= np.repeat(np.sqrt(np.maximum(np.add.reduceat(value ** 2, starts), 1e-12)), sizes)
        image = _weighted_sums(value, random, term, starts)
        order = np.argsort(term, kind="stable")
        first = np.flatnonzero(np.diff(term[order], prepend=-1))
        at = np.repeat(np.arange(len(starts)), sizes)
        total[term[order][first]] += _weighted_sums(value[order], image, at[order], first)

    image = _sums(docs, random.shape, multiply)
    size, turn = np.linalg.eigh(random.T @ image)
    used = size > 1e-9 * max(size.max(), 1e-300)
    directions = np.linalg.svd(image @ (turn[:, used] / np.sqrt(size[used])), full_matrices=False)[0][:, :dimensions]
    return (directions * weights[:, None]).astype(np.float32)


def common_subsequence(one: np.ndarray, other: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of ``one``."""
    places: dict[int, int] = {}
    for i, w in enumerate(one.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    everything = row = (1 << len(one)) - 1
    for w in other.tolist():
        if w in places:
            hit = row & places[w]
            row = (row + hit | row - hit) & everything
    return len(one) - row.bit_count()


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _search(words: Words, known: _Terms, space: np.ndarray, items: Benchmark, places: np.ndarray,
            telling: list[np.ndarray]) -> Iterator[tuple]:
    """Row, item, first word, cosine, overlap and answer share of the block's leaks."""
    passage, term, n = known.find(words)
    begins = passages(words)
    vectors = np.zeros((begins[-1] + 1, space.shape[1]), np.float32)
    if not len(passage):
        return
    starts = np.flatnonzero(np.diff(passage, prepend=-1))
    vectors[passage[starts]] = _weighted_sums(n.astype(np.float32), space, term, starts)
    last = np.zeros(len(vectors), bool)
    last[begins[1:] - 1] = True
    row_of = np.repeat(np.arange(words.rows), np.diff(begins))
    times: dict[int, Counter] = {}
    best: dict[tuple, tuple] = {}
    step = min(4096, max(256, (1 << 25) // len(known.terms)))
    for lo in range(0, len(vectors) - 1, step):
        # short items fill much of one passage, longer ones most of two side by side
        one, after, alone = vectors[lo:-1][:step], vectors[lo + 1:][:step], last[lo:-1][:step]
        two = one + np.where(alone[:, None], 0, after)
        cosines = np.maximum(places @ _unit(one).T, places @ _unit(two).T)
        held = np.zeros((len(known.terms), len(one) + 1), np.uint8)
        inside = slice(*np.searchsorted(passage, [lo, lo + held.shape[1]]))
        held[term[inside], passage[inside] - lo] = 1
        held = held[:, :-1] | held[:, 1:] * ~alone
        chosen = []
        for i, item in enumerate(items.words):
            if len(item):
                shared = np.add.reduce(held[telling[i]], 0, np.uint8 if len(item) < 256 else np.uint32)
                part = min(1, PASSAGE_WORDS / len(item))
                verbatim = max(1, part * (len(telling[i]) - (1 - VERBATIM) * len(item)))
                least = part * SHARED * len(telling[i])
                chosen += [(w, i) for w in np.flatnonzero((shared >= verbatim) | (shared >= least) & (cosines[i] >= COSINE))]
        for w, i in chosen:
            item, answer = items.words[i], items.answers[i]
            row = int(row_of[lo + w])
            at = (lo + int(w) - begins[row]) * PASSAGE_WORDS
            reach = max(PASSAGE_WORDS, len(item))
            start = max(words.first[row], words.first[row] + at - reach)
            near = words.hashes[start:min(words.first[row + 1], words.first[row] + at + 2 * PASSAGE_WORDS + reach)]
            if i not in times:
                times[i] = Counter(item.tolist())
            # in whatever order, too few of its words are there
            if sum(map(times[i].get, times[i].keys() & near.tolist())) < REWORDED * len(item):
                continue
            overlap = common_subsequence(item, near) / len(item)
            if overlap < REWORDED:
                continue
            answered = common_subsequence(answer, near) / max(len(answer), 1)
            if overlap >= VERBATIM or answered >= ANSWERED:
                found = overlap, answered, float(cosines[i, w]), int(at)
                best[row, int(i)] = max(best.get((row, int(i)), found), found)
    for (row, i), (overlap, answered, cosine, at) in best.items():
        yield words.row + row, i, at, cosine, overlap, answered


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Returns ``doc_id``, ``item_id``, ``word`` (about where, counted
    from 0), ``cosine``, ``overlap`` and ``answered``.  Null and empty texts hold
    nothing and are held by none.  Rows of equal ``doc_id`` are judged one by one.
    """
    spark, found = docs.sparkSession, None
    turns = max(1, -(-benchmark.count() // ITEMS))
    schema = "doc_id long, item_id long, word long, cosine double, overlap double, answered double"
    for turn in range(turns):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).select("item_id", "text").collect()
        items = Benchmark.of([r.item_id for r in part], [r.text for r in part])
        if not len(items.terms):
            continue
        space = latent_space(docs, items.terms)
        held = [np.searchsorted(items.terms, item) for item in items.words]
        places = np.stack([space[at].sum(0) for at in held])
        sent = spark.sparkContext.broadcast((items, space, _unit(places), [np.unique(at) for at in held]))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            items, space, places, telling = sent.value
            known = _Terms(items.terms)
            for batch in batches:
                ids = batch.column(0)
                leaks = [x for words in word_blocks(batch.column(1)) for x in _search(words, known, space, items, places, telling)]
                columns = list(zip(*leaks, strict=True)) or [()] * 6
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(columns[0], pa.int64())), pa.array([items.ids[i] for i in columns[1]], pa.int64()),
                     pa.array(columns[2], pa.int64()), *(pa.array(c, pa.float64()) for c in columns[3:])],
                    ["doc_id", "item_id", "word", "cosine", "overlap", "answered"])

        leaks = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column("text").alias("text")).mapInArrow(search, schema)
        found = leaks if found is None else found.unionByName(leaks)
    return spark.createDataFrame([], schema) if found is None else found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item; rows without a ``doc_id`` stay."""
    leaked = stored(find_leaks(docs, benchmark).select("doc_id").distinct())
    return docs.join(leaked, "doc_id", "left_anti")
